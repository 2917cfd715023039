"""The eight warehouse loads: five keyed dimensions, addresses, the calendar and the fact.

Dimensions are insert-only: a load adds the source rows whose key is not
stored and never changes a stored row, so calling it again is incremental and
resetting the target first is a full rebuild. Each load validates before it
writes and returns the stored table read back, with the label of the row it
stopped at (or None).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import conform, cut, fold_text, row_label
from starloom.operators.aggregates import aggregate_fact, payment_totals
from starloom.operators.joins import join_bridge, lookup
from starloom.operators.keys import new_rows, number_rows
from starloom.operators.periods import attach_periods, calendar_periods, date_bounds, fill_empty_periods, new_periods
from starloom.operators.quality import quarantine_split, split_at_first_error
from starloom.operators.versions import current_rentals, distinct_bridge, distinct_payments
from starloom.plans.model import (
    DIM_ADDRESS,
    DIM_TIME,
    FACT_KEYS,
    FACT_RENTAL,
    QUARANTINE,
    KeyedDimension,
)
from starloom.sources.tables import Warehouse


class LoadResult:
    """A finished load: the stored table, the stop label (None when complete) and rows added.

    The label and the count are computed only when read.
    """

    def __init__(self, table: DataFrame, stop_label=None, before: DataFrame | None = None):
        self.table = table
        self._label = stop_label
        self._before = before

    @property
    def stop_label(self) -> str | None:
        return self._label() if callable(self._label) else self._label

    @property
    def added(self) -> int:
        before = self._before.count() if self._before is not None else 0
        return self.table.count() - before


def load_dimension(wh: Warehouse, source: DataFrame, dim: KeyedDimension) -> LoadResult:
    """Insert-only load of a keyed dimension, stopping at the first bad row.

    New rows (keys not stored) are taken in key order, then the other loaded
    columns, NULLs last. Rows before the first bad one -- a NULL value, a number
    that does not fit, or a key seen on an earlier row -- are stored with
    strings cut to width; the bad row's label is returned; later rows wait for
    the next call.
    """
    spec, rule = dim.spec, dim.rule
    stored = wh.read(spec)
    src = source.select(*spec.columns)
    fresh = new_rows(src, stored, [rule.key])
    outcome = split_at_first_error(fresh, rule)
    wh.append(conform(outcome.accepted, spec), spec)
    return LoadResult(wh.read(spec), lambda: outcome.stop_label, stored)


def load_dimension_quarantined(wh: Warehouse, source: DataFrame, dim: KeyedDimension
                               ) -> tuple[DataFrame, DataFrame]:
    """Load every good new row of a keyed dimension; append every bad one to a quarantine table.

    Returns (stored dimension, this load's quarantine rows as stored).
    """
    spec, rule = dim.spec, dim.rule
    stored = wh.read(spec)
    fresh = new_rows(source.select(*spec.columns), stored, [rule.key])
    good, bad = quarantine_split(fresh, rule, dim.null_check, dim.range_check)
    wh.append(conform(good, spec), spec)
    wh.append(bad.withColumn("table_name", F.lit(spec.name)), QUARANTINE)
    stored_q = wh.read(QUARANTINE).filter(F.col("table_name") == spec.name)
    return wh.read(spec), stored_q


def address_candidates(address: DataFrame, folded: bool = False) -> DataFrame:
    """Distinct address texts cut to width; with ``folded`` one smallest spelling per folded text."""
    texts = address.select(cut("address", DIM_ADDRESS.widths["address"]).alias("address"))
    if not folded:
        return texts.distinct()
    return texts.filter(F.col("address").isNotNull()).groupBy(fold_text("address").alias("_fold")).agg(
        F.min("address").alias("address"))


def load_address(wh: Warehouse, address: DataFrame, folded: bool = False) -> LoadResult:
    """Insert-only load of address texts under new consecutive surrogate keys.

    Texts are cut to 50 characters before they are compared, so a long address
    is not inserted again on every call. New texts are numbered from the stored
    maximum plus one in code-point order. A NULL text sorts last and is the bad
    row: everything before it is stored and it is reported as ``ADDRESS NULL``.
    With ``folded`` texts equal after removing trailing blanks and lower-casing
    are one address, stored once under the smallest spelling.
    """
    stored = wh.read(DIM_ADDRESS)
    candidates = address_candidates(address, folded)
    if folded:
        known = stored.select(fold_text("address").alias("_fold"))
        fresh = candidates.join(known, "_fold", "left_anti").select("address")
    else:
        fresh = new_rows(candidates.filter(F.col("address").isNotNull()), stored, ["address"])
    start = stored.agg(F.coalesce(F.max("address_id"), F.lit(0)).cast("long")).scalar()
    keyed = number_rows(fresh, [F.col("address").asc()], "address_id", start)
    wh.append(keyed.select(F.col("address_id").cast("int"), "address"), DIM_ADDRESS)

    def label() -> str | None:
        has_null = address.filter(F.col("address").isNull()).limit(1).count() > 0
        return "ADDRESS NULL" if has_null else None

    return LoadResult(wh.read(DIM_ADDRESS), label, stored)


def load_time(wh: Warehouse, rental: DataFrame) -> LoadResult:
    """Append the calendar periods the rental dates need and the calendar lacks.

    Only one aggregate (earliest and latest rental_date) touches the rental
    table; the calendar itself is a few rows per year.
    """
    stored = wh.read(DIM_TIME)
    periods = calendar_periods(date_bounds(rental, "rental_date"))
    start = stored.agg(F.coalesce(F.max("time_id"), F.lit(0)).cast("long")).scalar()
    wh.append(new_periods(periods, stored, start), DIM_TIME)
    return LoadResult(wh.read(DIM_TIME), None, stored)


def rental_lines(rentals: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame,
                 film_category: DataFrame, dim_category: DataFrame) -> DataFrame:
    """One row per current rental and category, with the rental's payment count and total.

    The payments are pre-aggregated per rental before the join, so a rental
    with n payments is one row carrying n (NULL for none) rather than n rows.
    Keys keep the side they belong to: customer, staff and item from the
    rental, store from the item, film from the film table, category from the
    category dimension.
    """
    paid = payment_totals(distinct_payments(payment))
    r = rentals.select("rental_id", "rental_date", "inventory_id", "customer_id", "staff_id")
    r = r.join(paid, "rental_id", "left")
    r = lookup(r, inventory, {"inventory_id": "inventory_id"}, {"store_id": "store_id", "_item_film": "film_id"})
    r = lookup(r, film, {"_item_film": "film_id"}, {"film_id": "film_id"}).drop("_item_film")
    return join_bridge(r, distinct_bridge(film_category), dim_category, "film_id", "category_id")


def build_fact(rentals: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame,
               film_category: DataFrame, dim_category: DataFrame, dim_time: DataFrame,
               period_columns: bool = False, fill: bool = True) -> DataFrame:
    """Fact rows at both grains with a zero row for every calendar period without rentals.

    The lookups run once per rental (not once per grain). Each dated line then meets
    its year row and its month row of the broadcast calendar, and one aggregate by
    ``time_id`` and keys makes both grains; a month missing from the calendar still
    counts in its year. With ``period_columns`` the rows carry
    year and month instead of ``time_id``. ``fill=False`` leaves out the zero
    rows of empty periods (the fact load adds them from the stored rows, so the
    joins and the aggregate run once).
    """
    lines = rental_lines(rentals, payment, inventory, film, film_category, dim_category)
    keys = list(FACT_KEYS)
    measures = [
        F.sum(F.coalesce(F.col("payments"), F.lit(1))).alias("quantity"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,2)").alias("amount"),
    ]
    totals = attach_periods(lines, dim_time, "rental_date").groupBy("time_id", *keys).agg(*measures)
    fact = totals.join(F.broadcast(dim_time.select("time_id", "year", "month")), "time_id")
    fact = fact.select(
        F.col("time_id").cast("int").alias("time_id"), "year", "month", *keys,
        F.col("quantity").cast("int").alias("quantity"), F.col("amount").cast("decimal(10,2)").alias("amount"),
    )
    filled = fact if not fill else fill_empty_periods(
        fact, dim_time.select(F.col("time_id").cast("int").alias("time_id"), "year", "month"),
        {"quantity": 0, "amount": 0},
    )
    if period_columns:
        return filled.select("year", "month", *keys, "quantity", "amount")
    return filled.select(*FACT_RENTAL.columns)


def load_fact(wh: Warehouse, rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame,
              film_category: DataFrame, dim_category: DataFrame, dim_time: DataFrame,
              mode: str = "replace") -> LoadResult:
    """Build the fact from current rentals and store it: replaced by default, or appended.

    ``mode='append'`` behaves like calling the original procedure again: every
    call adds a full copy. Replacing is idempotent, so a restarted load leaves
    the same table. The rows of a replaced fact are laid out by period, so that a
    report of one grain or period reads few files.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    fact = build_fact(current_rentals(rental), payment, inventory, film, film_category, dim_category, dim_time,
                      fill=False)
    if mode == "replace":
        wh.replace(fact.repartitionByRange("time_id", *FACT_KEYS), FACT_RENTAL, sort_by=["time_id"])
        written = wh.read(FACT_RENTAL)
    else:
        earlier = [path.rsplit("/", 1)[-1] for path in wh.read(FACT_RENTAL).inputFiles()]
        wh.append(fact.sortWithinPartitions("time_id"), FACT_RENTAL)
        written = wh.read(FACT_RENTAL)
        if earlier:
            written = written.filter(~F.col("_metadata.file_name").isin(earlier))
    # zero rows for periods without rentals, found from the time_id column of the written rows only
    used = written.select("time_id").distinct()
    zero = (dim_time.select(F.col("time_id").cast("int").alias("time_id")).join(used, "time_id", "left_anti")
            .withColumn("quantity", F.lit(0)).withColumn("amount", F.lit(0).cast("decimal(10,2)")))
    wh.append(zero, FACT_RENTAL)
    return LoadResult(wh.read(FACT_RENTAL))


def fact_label(fact: DataFrame) -> DataFrame:
    """The fact's error label per row: ``TIME 5, FILM NULL, ...`` through ``INVENTORY``."""
    names = [("TIME", "time_id"), ("FILM", "film_id"), ("CATEGORY", "category_id"), ("CUSTOMER", "customer_id"),
             ("STAFF", "staff_id"), ("STORE", "store_id"), ("INVENTORY", "inventory_id")]
    return fact.withColumn("label", row_label(names, sep=", "))

"""The fact load's building blocks, each runnable on its own over a folder of sources.

They expose the intermediate results of the fact load -- periods, lookups,
the category bridge, payment totals, empty periods, surrogate keys -- so each
rule of the load can be inspected and tested separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.aggregates import aggregate_fact, payment_totals
from starloom.operators.joins import join_bridge, lookup
from starloom.operators.keys import new_rows, number_rows
from starloom.operators.periods import attach_periods, calendar_periods, date_bounds, filter_periods
from starloom.operators.versions import distinct_bridge, distinct_payments
from starloom.plans.context import Run
from starloom.plans.model import CATEGORY_LOAD, FACT_KEYS
from starloom.plans.warehouse import load_dimension, load_time, rental_lines


def _calendar(run: Run) -> DataFrame:
    return load_time(run.wh, run.src.read("rental", ["rental_date"])).table


def rental_periods(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each dated current rental with its year row and its month row of the calendar."""
    run = Run.start(spark, source_dir, "rental_periods", warehouse)
    rentals = run.current_rentals().select("rental_id", "rental_date")
    return attach_periods(rentals, _calendar(run), "rental_date").select("rental_id", "time_id", "year", "month")


def rental_item_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current rental with the store of its item and the film of that item, NULL where a lookup fails."""
    run = Run.start(spark, source_dir, "rental_item_lookup")
    r = run.current_rentals().select("rental_id", "inventory_id", "customer_id", "staff_id")
    r = lookup(r, run.src.inventory, {"inventory_id": "inventory_id"}, {"store_id": "store_id", "_f": "film_id"})
    r = lookup(r, run.src.film, {"_f": "film_id"}, {"film_id": "film_id"})
    return r.select("rental_id", "inventory_id", "customer_id", "staff_id", "store_id", "film_id")


def rental_category_bridge(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every film with one row per bridge row, category from the category dimension (NULL if unknown)."""
    run = Run.start(spark, source_dir, "rental_category_bridge", warehouse)
    cat = load_dimension(run.wh, run.src.category, CATEGORY_LOAD).table
    films = run.src.read("film", ["film_id"])
    return join_bridge(films, distinct_bridge(run.src.film_category), cat, "film_id", "category_id")


def payment_totals_per_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rental_id found in payment: number of payments and total amount, each payment once."""
    run = Run.start(spark, source_dir, "payment_totals")
    return payment_totals(distinct_payments(run.src.payment)).select("rental_id", "payments", "total")


def empty_periods(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Calendar periods in which no current rental falls."""
    run = Run.start(spark, source_dir, "empty_periods", warehouse)
    dated = run.current_rentals().filter(F.col("rental_date").isNotNull())
    months = dated.select(F.year("rental_date").alias("year"), F.month("rental_date").alias("month")).distinct()
    used = months.unionByName(months.select("year", F.lit(None).cast("int").alias("month"))).distinct()
    return new_rows(_calendar(run), used, ["year", "month"], null_safe=True).select("time_id", "year", "month")


def aggregate_fact_measures(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The fact's measures over its six non-time keys, every current rental counted once (dated or not)."""
    run = Run.start(spark, source_dir, "aggregate_fact_measures", warehouse)
    cat = load_dimension(run.wh, run.src.category, CATEGORY_LOAD).table
    s = run.src
    lines = rental_lines(run.current_rentals(), s.payment, s.inventory, s.film, s.film_category, cat)
    measures = aggregate_fact(lines, FACT_KEYS, count_col="payments", amount_col="total")
    return measures.withColumn("quantity", F.col("quantity").cast("bigint"))


def rental_surrogate_keys(spark: SparkSession, source_dir: str, start: int = 0) -> DataFrame:
    """Gap-free consecutive keys ``start+1 ..`` for the distinct rental ids, in rental_id order."""
    run = Run.start(spark, source_dir, "rental_keys")
    ids = run.src.read("rental", ["rental_id"]).distinct()
    return number_rows(ids, [F.col("rental_id").asc()], "rental_key", start).select("rental_id", "rental_key")


def select_periods(spark: SparkSession, source_dir: str, grain: str = "month", year: int | None = 2006,
                   month: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Calendar rows of one grain, optionally of one year and one month."""
    run = Run.start(spark, source_dir, "select_periods", warehouse)
    return filter_periods(_calendar(run), grain, year, month).select("time_id", "year", "month")


CUSTOMERS_BEFORE = "2006-01-01 00:00:00"


def new_renters_since(spark: SparkSession, source_dir: str, stored_before: str = CUSTOMERS_BEFORE) -> DataFrame:
    """Renter rows whose customer_id is not in the stored set (customers created before a date)."""
    run = Run.start(spark, source_dir, "new_renters")
    renter = run.src.read("renter", ["customer_id", "first_name", "last_update", "create_date"])
    stored = renter.filter(F.col("create_date") < F.lit(stored_before).cast("timestamp_ntz")).select("customer_id")
    return new_rows(renter.select("customer_id", "first_name", "last_update"), stored, ["customer_id"])


STALE_BEFORE = "2007-01-01 00:00:00"


def missing_periods(spark: SparkSession, source_dir: str, stale_before: str = STALE_BEFORE,
                    warehouse: str | None = None) -> DataFrame:
    """Periods the full rental range needs that a calendar built from older rentals lacks."""
    run = Run.start(spark, source_dir, "missing_periods", warehouse)
    rental = run.src.read("rental", ["rental_date"])
    stale = load_time(run.wh, rental.filter(F.col("rental_date") < F.lit(stale_before).cast("timestamp_ntz"))).table
    needed = calendar_periods(date_bounds(rental, "rental_date"))
    return new_rows(needed, stale, ["year", "month"], null_safe=True).select("year", "month")

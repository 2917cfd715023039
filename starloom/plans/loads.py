"""Warehouse load jobs over a folder of source tables.

Each job takes the session and the folder holding the source tables, runs its
loads into a fresh warehouse folder under the cluster's checkpoint root (or the
``warehouse`` given) and returns the stored table read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import cut
from starloom.operators.keys import number_rows
from starloom.plans.context import Run
from starloom.plans.model import (
    ACTOR_LOAD,
    ALL_TARGETS,
    CATEGORY_LOAD,
    CUSTOMER_LOAD,
    DIM_ADDRESS,
    DIM_TIME,
    FILM_LOAD,
    KEYED_LOADS,
    FACT_RENTAL,
    LOAD_REPORT,
    LOAD_STOPS,
    STAFF_LOAD,
    KeyedDimension,
)
from starloom.plans.warehouse import (
    LoadResult,
    load_address,
    load_dimension,
    load_dimension_quarantined,
    load_fact,
    load_time,
)


def _report(run: Run, results: dict[str, LoadResult]) -> None:
    """Add each load's target, new rows and stop label to the warehouse's load_report."""
    done = [(target, result.added, result.stop_label) for target, result in results.items()]
    run.wh.append(run.spark.createDataFrame(done, LOAD_REPORT.schema), LOAD_REPORT)


def _reported(run: Run, target: str, result: LoadResult) -> DataFrame:
    _report(run, {target: result})
    return result.table


def _keyed(spark: SparkSession, source_dir: str, dim: KeyedDimension, warehouse: str | None) -> DataFrame:
    run = Run.start(spark, source_dir, dim.spec.name, warehouse)
    return _reported(run, dim.spec.name, load_dimension(run.wh, run.src.read(dim.source), dim))


def load_dim_actor(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Insert-only load of the actor dimension, stopping at the first bad row."""
    return _keyed(spark, source_dir, ACTOR_LOAD, warehouse)


def load_dim_customer(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Insert-only load of the customer dimension from the renter table, stopping at the first bad row."""
    return _keyed(spark, source_dir, CUSTOMER_LOAD, warehouse)


def load_dim_staff(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Insert-only load of the staff dimension, stopping at the first bad row."""
    return _keyed(spark, source_dir, STAFF_LOAD, warehouse)


def load_dim_category(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Insert-only load of the category dimension, stopping at the first bad row."""
    return _keyed(spark, source_dir, CATEGORY_LOAD, warehouse)


def load_dim_film(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Insert-only load of films with title and rate; rates must fit decimal(4,2)."""
    return _keyed(spark, source_dir, FILM_LOAD, warehouse)


def load_dim_address(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct address texts (cut to 50 characters, compared exactly) under consecutive keys."""
    run = Run.start(spark, source_dir, "dim_address", warehouse)
    return _reported(run, "dim_address", load_address(run.wh, run.src.read("address", ["address"])))


def load_dim_address_folded(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Address load where texts differing only in case or trailing blanks are one address."""
    run = Run.start(spark, source_dir, "dim_address_folded", warehouse)
    return _reported(run, "dim_address", load_address(run.wh, run.src.read("address", ["address"]), folded=True))


def load_dim_time(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The two-grain calendar covering the rental dates."""
    run = Run.start(spark, source_dir, "dim_time", warehouse)
    return load_time(run.wh, run.src.read("rental", ["rental_date"])).table


def _fact(run: Run, mode: str = "replace") -> LoadResult:
    cal, cat = run.first_calendar_and_categories()
    s = run.src
    return load_fact(run.wh, s.rental, s.payment, s.inventory, s.film, s.film_category, cat, cal, mode=mode)


def stored_fact(run: Run) -> DataFrame:
    """The warehouse's fact as it is stored; it is loaded first where the warehouse holds none."""
    return run.wh.read(FACT_RENTAL) if run.wh.exists(FACT_RENTAL) else _fact(run).table


def load_fact_rental(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The rental fact at year and month grain, with zero rows for empty periods."""
    return _fact(Run.start(spark, source_dir, "fact_rental", warehouse)).table


def load_fact_rental_append(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                            calls: int = 2) -> DataFrame:
    """The fact load called ``calls`` times in append mode: every call adds a full copy."""
    run = Run.start(spark, source_dir, "fact_rental_append", warehouse)
    cal, cat = run.first_calendar_and_categories()
    s = run.src
    result = None
    for _ in range(calls):
        result = load_fact(run.wh, s.rental, s.payment, s.inventory, s.film, s.film_category, cat, cal,
                           mode="append")
    return result.table


def run_all_loads(run: Run, sources: dict[str, DataFrame]) -> dict[str, LoadResult]:
    """Every load once, dimensions and calendar before the fact; a stopped load does not stop the rest.

    What each load did is added to the warehouse's load_report.
    """
    results: dict[str, LoadResult] = {}
    for dim in KEYED_LOADS:
        results[dim.spec.name] = load_dimension(run.wh, sources[dim.source], dim)
    results["dim_address"] = load_address(run.wh, sources["address"])
    results["dim_time"] = load_time(run.wh, sources["rental"])
    cal, cat = results["dim_time"].table, results["dim_category"].table
    results["fact_rental"] = load_fact(
        run.wh, sources["rental"], sources["payment"], sources["inventory"], sources["film"],
        sources["film_category"], cat, cal)
    _report(run, results)
    return results


def _all_sources(run: Run) -> dict[str, DataFrame]:
    names = ["actor", "renter", "staff", "category", "film", "address", "rental", "payment", "inventory",
             "film_category"]
    return {n: run.src.read(n) for n in names}


def rebuild_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Recreate all eight targets empty and run every load once; one row count per target."""
    run = Run.start(spark, source_dir, "rebuild", warehouse)
    for spec in ALL_TARGETS:
        run.wh.reset(spec)
    run_all_loads(run, _all_sources(run))
    return _target_counts(run)


EXTRACT_CUTOFF = "2007-01-01"


def refresh_warehouse_incremental(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                                  cutoff: str = EXTRACT_CUTOFF) -> DataFrame:
    """Load from an earlier extract (rows written before ``cutoff``), then again from the full sources.

    Category and staff are taken whole in the extract. Dimensions and the
    calendar keep their stored rows and keys and add new ones; the fact is
    replaced. Reports per target the final row count and the rows the second run added.
    """
    run = Run.start(spark, source_dir, "refresh", warehouse)
    full = _all_sources(run)
    limit = F.lit(cutoff).cast("timestamp_ntz")
    extract = {n: (df if n in ("category", "staff") else df.filter(F.col("last_update") < limit))
               for n, df in full.items()}
    for spec in ALL_TARGETS:
        run.wh.reset(spec)
    run_all_loads(run, extract)
    before = {r["table_name"]: r["row_count"] for r in _target_counts(run).collect()}
    run_all_loads(run, full)
    after = _target_counts(run)
    first = F.create_map(*[F.lit(x) for name, n in before.items() for x in (name, n)])
    added = F.when(F.col("table_name") == "fact_rental", F.col("row_count")).otherwise(
        F.col("row_count") - first[F.col("table_name")])
    return after.select("table_name", "row_count", added.cast("bigint").alias("new_rows"))


def _target_counts(run: Run) -> DataFrame:
    """Stored rows of every target, as one job: a union of eight counts (eight rows)."""
    parts = [run.wh.read(spec).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(spec.name).alias("table_name"), "row_count") for spec in ALL_TARGETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_error_per_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """For each dimension load on an empty target: rows stored before the stop and the stop label."""
    run = Run.start(spark, source_dir, "first_errors", warehouse)
    rows = []
    for dim in KEYED_LOADS:
        r = load_dimension(run.wh, run.src.read(dim.source), dim)
        rows.append((dim.spec.name, r.added, r.stop_label))
    r = load_address(run.wh, run.src.read("address", ["address"]))
    rows.append(("dim_address", r.added, r.stop_label))
    return spark.createDataFrame(rows, "table_name string, stored_rows bigint, stop_label string")


def resume_load_after_stop(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The actor load restarted after each stop, the reported row removed from the source, until it completes.

    Each call stores the rows before its first bad row; the next call skips
    every id now stored. So the final table holds, per actor_id, its first row
    in load order without a NULL value, and the calls stop, in load order, at
    each row before that one and at the row right after it. Both follow from
    aggregates per actor_id joined back to the rows, so the whole sequence of calls is
    computed in one pass. The labels are stored in call order in ``load_stops``.
    Rerunning from scratch gives the same table.
    """
    run = Run.start(spark, source_dir, "resume_actor", warehouse)
    source = run.src.read("actor")
    stored, _ = load_dimension_quarantined(run.wh, source, ACTOR_LOAD)
    stops = stop_sequence(source, ACTOR_LOAD).withColumn("target", F.lit(ACTOR_LOAD.spec.name))
    run.wh.replace(stops, LOAD_STOPS)
    return stored


def stop_sequence(source: DataFrame, dim: KeyedDimension) -> DataFrame:
    """The labels the restarted load reports, one row per call that stops, in call order.

    Per key, in load order, the calls stop at every row before the key's first
    good row and at the one row right after it (a copy of the good row, or the
    next larger row), after which the key is stored and skipped. Both come from
    combinable aggregates per key joined back to the rows, so a key holding a
    large share of the source never meets one task whole.
    """
    from starloom.operators.keys import number_rows
    from starloom.operators.quality import sort_struct

    rule = dim.rule
    key, values = rule.key, list(rule.values)
    rows = source.select(key, *values).withColumn("_s", sort_struct(values)).withColumn("_bad", rule.bad())
    firsts = rows.groupBy(key).agg(F.min(F.when(~F.col("_bad"), F.col("_s"))).alias("_good"))
    marked = rows.alias("_r").join(firsts.alias("_f"), F.col(f"_r.{key}").eqNullSafe(F.col(f"_f.{key}")), "left") \
        .select(*[F.col(f"_r.{c}").alias(c) for c in [key, *values, "_s"]], F.col("_f._good").alias("_good"))
    before = marked.filter(F.col("_good").isNull() | (F.col("_s") < F.col("_good"))).select(key, *values, "_s")
    # the row after the first good one: a copy of it when there is one, else the next larger row
    after = marked.filter(F.col("_s") >= F.col("_good")).groupBy(key, "_good").agg(
        F.sum(F.when(F.col("_s") == F.col("_good"), 1).otherwise(0)).alias("_copies"),
        F.min(F.when(F.col("_s") > F.col("_good"), F.col("_s"))).alias("_larger"),
    ).select(key, F.when(F.col("_copies") > 1, F.col("_good")).otherwise(F.col("_larger")).alias("_s")) \
        .filter(F.col("_s").isNotNull()).select(key, *[F.col(f"_s.{c}").alias(c) for c in values], "_s")
    stops = before.unionByName(after)
    labelled = stops.select(key, "_s", rule.label({c: F.col(c) for c in [key, *values]}).alias("label"))
    numbered = number_rows(labelled, [F.col(key).asc_nulls_last(), F.col("_s")], "call_no", 0)
    return numbered.select("call_no", "label")


def load_dimensions_with_quarantine(spark: SparkSession, source_dir: str, warehouse: str | None = None
                                    ) -> DataFrame:
    """Every good row of the five keyed dimensions stored; every bad source row quarantined."""
    run = Run.start(spark, source_dir, "quarantine", warehouse)
    out = None
    for dim in KEYED_LOADS:
        _, q = load_dimension_quarantined(run.wh, run.src.read(dim.source), dim)
        out = q if out is None else out.unionByName(q)
    return out.select("table_name", "key_value", "reason", "label")


def replay_address_loads_by_day(spark: SparkSession, source_dir: str, warehouse: str | None = None
                                ) -> DataFrame:
    """The address load replayed once per calendar day of last_update, oldest day first.

    Replaying call by call would run one small job per day (thousands of days
    at scale) with identical results to this one pass: a text is added by the
    first day it appears on, and a call numbers its new texts after the stored
    maximum in text order, so a text's key is its rank by (first day, text).
    ``replay_address_batches`` runs the calls one by one for checking.
    """
    run = Run.start(spark, source_dir, "replay_address", warehouse)
    address = run.src.read("address", ["address", "last_update"])
    texts = address.select(cut("address", DIM_ADDRESS.widths["address"]).alias("address"),
                           F.to_date("last_update").alias("_day")).filter(F.col("address").isNotNull())
    first = texts.groupBy("address").agg(F.min("_day").alias("_first"))
    keyed = number_rows(first, [F.col("_first").asc_nulls_last(), F.col("address").asc()], "address_id", 0)
    run.wh.reset(DIM_ADDRESS)
    run.wh.append(keyed.select(F.col("address_id").cast("int"), "address"), DIM_ADDRESS)
    return run.wh.read(DIM_ADDRESS)


def replay_address_batches(wh, address: DataFrame, batch: str) -> DataFrame:
    """Call the address load once per value of ``batch``, in ascending order (one job chain per batch)."""
    values = [r[0] for r in address.select(batch).distinct().orderBy(F.col(batch).asc_nulls_last()).collect()]
    for v in values:
        cond = F.col(batch).isNull() if v is None else (F.col(batch) == F.lit(v))
        load_address(wh, address.filter(cond).select("address"))
    return wh.read(DIM_ADDRESS)


def replay_calendar_loads_by_month(spark: SparkSession, source_dir: str, warehouse: str | None = None
                                   ) -> DataFrame:
    """The calendar grown by one load per month of the rental range, each on the rentals dated before the next month.

    Every call starts its steps at the same earliest rental and ends at its own
    latest rental plus one month, so the calls' period sets are nested and each
    period is added by the first call whose end reaches it. That call is found
    for every step at once from the running maximum of monthly latest dates;
    keys then follow (call, years before months, year, month). One scan of the
    rentals replaces one calendar load per month; ``replay_calendar_batches``
    runs the calls one by one for checking.
    """
    run = Run.start(spark, source_dir, "replay_calendar", warehouse)
    rental = run.src.read("rental", ["rental_date"]).filter(F.col("rental_date").isNotNull())
    calls = grown_calendar(rental)
    run.wh.reset(DIM_TIME)
    run.wh.append(calls, DIM_TIME)
    return run.wh.read(DIM_TIME)


def grown_calendar(rental: DataFrame) -> DataFrame:
    """The calendar monthly incremental loads leave, with their insertion-order keys.

    All intermediate tables have one row per month of the rental range.
    """
    from pyspark.sql import Window

    from starloom.functions.columns import shift_months
    from starloom.operators.keys import number_small
    from starloom.operators.periods import month_steps

    monthly = rental.groupBy(F.trunc("rental_date", "month").alias("m")).agg(F.max("rental_date").alias("mx"))
    bounds = monthly.agg(F.min("m").alias("m0"), F.max("m").alias("m1"))
    span = bounds.select(F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    # one row per month of the range: bounded by the calendar span, never by data volume
    whole = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    calls = span.join(monthly, "m", "left").select(
        F.row_number().over(Window.orderBy("m")).alias("call"),
        shift_months(F.max("mx").over(whole), 1).alias("end"))
    steps = month_steps(rental.agg(F.min("rental_date").alias("lo"), F.max("rental_date").alias("hi")))
    ends = calls.select(F.col("end").alias("ts"), F.lit(1).alias("is_end"), F.lit(None).cast("int").alias("k"))
    marks = steps.select(F.col("step").alias("ts"), F.lit(0).alias("is_end"), F.col("k"))
    both = ends.unionByName(marks)
    n_calls = calls.agg(F.count(F.lit(1))).scalar()
    # ends strictly before a step (a year row needs step <= end) and ends at or before it (months need step < end)
    before = Window.orderBy("ts", F.col("is_end").asc()).rowsBetween(Window.unboundedPreceding, 0)
    at_or_before = Window.orderBy("ts", F.col("is_end").desc()).rowsBetween(Window.unboundedPreceding, 0)
    placed = both.select("ts", "is_end", "k", F.sum("is_end").over(before).alias("_lt"),
                         F.sum("is_end").over(at_or_before).alias("_le")).filter(F.col("is_end") == 0)
    years = placed.filter(F.col("_lt") < n_calls).groupBy(F.year("ts").alias("year")).agg(
        F.min("_lt").alias("call")).withColumn("month", F.lit(None).cast("int"))
    months = placed.filter(F.col("_le") < n_calls).groupBy(
        F.year("ts").alias("year"), F.month("ts").alias("month")).agg(F.min("_le").alias("call"))
    periods = years.unionByName(months)
    keyed = number_small(periods, [F.col("call"), F.col("month").isNotNull(), F.col("year"), F.col("month")],
                         "time_id", 0)
    return keyed.select("time_id", "year", "month")


def replay_calendar_batches(wh, rental: DataFrame) -> DataFrame:
    """Call the calendar load once per month of the rental range (one job chain per month)."""
    bounds = rental.agg(F.trunc(F.min("rental_date"), "month").alias("lo"),
                        F.trunc(F.max("rental_date"), "month").alias("hi")).first()
    if bounds["lo"] is None:
        return load_time(wh, rental).table
    month, result = bounds["lo"], None
    while month <= bounds["hi"]:
        nxt = (month.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
        limit = F.lit(f"{nxt:%Y-%m-%d} 00:00:00").cast("timestamp_ntz")
        result = load_time(wh, rental.filter(F.col("rental_date") < limit))
        month = nxt
    return result.table

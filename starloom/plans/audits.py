"""Audits of the sources and the warehouse: feed hygiene, integrity, reconciliation, drift.

Every audit is a set of aggregates and anti-joins over whole tables; the only
values that reach the driver are the per-source schema checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import cut, fits_decimal, fold_text
from starloom.operators.versions import RENTAL_VERSION_ORDER, distinct_bridge
from starloom.operators.versions import current_rentals as reduce_rentals
from starloom.operators.versions import distinct_payments as reduce_payments
from starloom.plans.context import Run
from starloom.plans.loads import stored_fact
from starloom.plans.model import DIM_TIME, FACT_KEYS
from starloom.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

MONEY = "decimal(20,2)"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- feed reductions

def current_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental feed reduced to one current row per rental_id."""
    return Run.start(spark, source_dir, "current_rentals").current_rentals()


def distinct_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment feed with re-sent rows dropped: one row per payment_id."""
    return reduce_payments(Run.start(spark, source_dir, "distinct_payments").src.payment)


# ---------------------------------------------------------------- fact checks

def _fact_and_calendar(spark: SparkSession, source_dir: str, purpose: str, warehouse: str | None):
    run = Run.start(spark, source_dir, purpose, warehouse)
    fact = stored_fact(run)
    return run, fact, run.wh.read(DIM_TIME)


def _fact_sums(fact: DataFrame) -> DataFrame:
    return fact.groupBy("time_id").agg(
        F.sum("quantity").cast("bigint").alias("q"), F.sum("amount").cast(MONEY).alias("a"))


def fact_source_reconciliation(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each month's fact totals beside its current rentals and their payments taken from the sources."""
    run, fact, cal = _fact_and_calendar(spark, source_dir, "reconciliation", warehouse)
    months = cal.filter(F.col("month").isNotNull())
    from starloom.operators.aggregates import payment_totals
    paid = payment_totals(reduce_payments(run.src.payment)).select("rental_id", "total")
    src = run.current_rentals().filter(F.col("rental_date").isNotNull()).join(paid, "rental_id", "left").groupBy(
        F.year("rental_date").alias("year"), F.month("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"), F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY).alias("paid"))
    sums = _fact_sums(fact)
    out = months.join(sums, months["time_id"] == sums["time_id"], "left").drop(sums["time_id"])
    out = out.join(src, ["year", "month"], "left")
    return out.select(
        "time_id", "year", "month", F.coalesce("q", F.lit(0)).cast("bigint").alias("fact_quantity"),
        F.coalesce("a", F.lit(0)).cast(MONEY).alias("fact_amount"),
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid"))


def year_month_consistency(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per year: the fact's year-row totals beside the sums of its month rows."""
    run, fact, cal = _fact_and_calendar(spark, source_dir, "year_month", warehouse)
    sums = _fact_sums(fact).join(F.broadcast(cal.withColumn("time_id", F.col("time_id").cast("int"))), "time_id")
    years = cal.filter(F.col("month").isNull()).select("year")
    y = sums.filter(F.col("month").isNull()).groupBy("year").agg(
        F.sum("q").alias("year_quantity"), F.sum("a").alias("year_amount"))
    m = sums.filter(F.col("month").isNotNull()).groupBy("year").agg(
        F.sum("q").alias("months_quantity"), F.sum("a").alias("months_amount"))
    out = years.join(y, "year", "left").join(m, "year", "left").select(
        "year",
        F.coalesce("year_quantity", F.lit(0)).cast("bigint").alias("year_quantity"),
        F.coalesce("months_quantity", F.lit(0)).cast("bigint").alias("months_quantity"),
        F.coalesce("year_amount", F.lit(0)).cast(MONEY).alias("year_amount"),
        F.coalesce("months_amount", F.lit(0)).cast(MONEY).alias("months_amount"))
    return out.withColumn("consistent", (F.col("year_quantity") == F.col("months_quantity"))
                          & (F.col("year_amount") == F.col("months_amount")))


def calendar_coverage_check(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Fact rows per calendar period, and whether the period's only row is the zero row."""
    run, fact, cal = _fact_and_calendar(spark, source_dir, "coverage", warehouse)
    zero = F.lit(True)
    for k in FACT_KEYS:
        zero = zero & F.col(k).isNull()
    zero = zero & (F.col("quantity") == 0)
    per = fact.groupBy("time_id").agg(F.count(F.lit(1)).alias("fact_rows"),
                                      F.sum(F.when(zero, 1).otherwise(0)).alias("_zero"))
    out = cal.withColumn("_t", F.col("time_id").cast("int")).join(per, F.col("_t") == per["time_id"], "left")
    return out.select(
        cal["time_id"], "year", "month", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        ((F.coalesce("fact_rows", F.lit(0)) == 1) & (F.coalesce("_zero", F.lit(0)) == 1)).alias("is_empty"))


# ---------------------------------------------------------------- dimension drift

DRIFT_LOADED_BEFORE = "2007-01-01 00:00:00"


def dimension_drift_report(spark: SparkSession, source_dir: str, loaded_before: str = DRIFT_LOADED_BEFORE
                           ) -> DataFrame:
    """Stored actor rows that no longer match the source's latest row for the id.

    The stored dimension is what an insert-only load of the rows written before
    ``loaded_before`` keeps: per id its first complete row in load order.
    """
    run = Run.start(spark, source_dir, "drift")
    actor = run.src.read("actor", ["actor_id", "first_name", "last_update"])
    early = actor.filter((F.col("last_update") < F.lit(loaded_before).cast("timestamp_ntz"))
                         & F.col("actor_id").isNotNull() & F.col("first_name").isNotNull())
    stored = early.groupBy("actor_id").agg(F.min(F.struct("first_name", "last_update")).alias("s")).select(
        "actor_id", cut("s.first_name", 25).alias("stored_first_name"), F.col("s.last_update").alias(
            "stored_last_update"))
    # the latest row per id (ties: smallest first_name, NULLs last) as one combinable minimum: the time
    # before a far date grows as last_update falls, so its minimum is the latest last_update
    newest_first = F.timestamp_diff("MICROSECOND", F.col("last_update"), F.lit("9999-12-31").cast("timestamp_ntz"))
    latest = actor.groupBy("actor_id").agg(F.min(F.struct(
        F.col("last_update").isNull().alias("_tn"), newest_first.alias("_t"), F.col("first_name").isNull().alias(
            "_fn"), "first_name", "last_update")).alias("s")).select(
        "actor_id", cut("s.first_name", 25).alias("source_first_name"),
        F.col("s.last_update").alias("source_last_update"))
    both = stored.join(latest, "actor_id")
    drift = ~F.col("stored_first_name").eqNullSafe(F.col("source_first_name")) | ~F.col(
        "stored_last_update").eqNullSafe(F.col("source_last_update"))
    return both.filter(drift).select("actor_id", "stored_first_name", "source_first_name", "stored_last_update",
                                     "source_last_update")


def address_variant_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address texts spelled several ways that differ only in case or trailing blanks."""
    run = Run.start(spark, source_dir, "address_variants")
    a = run.src.read("address", ["address"]).filter(F.col("address").isNotNull())
    g = a.groupBy(fold_text("address").alias("folded")).agg(
        F.countDistinct("address").alias("spellings"), F.count(F.lit(1)).alias("records"))
    return g.filter(F.col("spellings") >= 2)


LATE_AFTER_DAYS = 30


def late_arriving_rentals(spark: SparkSession, source_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Distinct rental rows written more than ``days`` days after their rental or return."""
    run = Run.start(spark, source_dir, "late_arriving")
    r = run.src.rental.distinct()
    ref = F.greatest("rental_date", "return_date")
    lag = F.timestamp_diff("MICROSECOND", ref, F.col("last_update"))
    day = 86_400_000_000
    return r.filter(ref.isNotNull() & (lag > F.lit(days * day))).select(
        "rental_id", "rental_date", "return_date", "last_update", F.floor(lag / F.lit(day)).cast("int").alias(
            "lag_days"))


def hot_key_share(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` customers with the most rental rows and their share of all rows."""
    run = Run.start(spark, source_dir, "hot_keys")
    r = run.src.read("rental", ["customer_id"])
    total = r.agg(F.count(F.lit(1))).scalar()
    counts = r.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rental_rows"))
    best = counts.orderBy(F.col("rental_rows").desc(), F.col("customer_id").asc()).limit(top)
    # at most ``top`` rows reach this window
    w = Window.orderBy(F.col("rental_rows").desc(), F.col("customer_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank_no"), "customer_id", "rental_rows",
                       (F.col("rental_rows") / total).cast("double").alias("share"))


# ---------------------------------------------------------------- source checks

def scan_sources_with_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every source with its declared schema (failing on missing or mistyped columns) and count rows."""
    run = Run.start(spark, source_dir, "scan_sources")
    parts = [run.src.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count", F.lit(len(SOURCE_SCHEMAS[t].fields)).alias("column_count"))
        for t in SOURCE_TABLES]
    return _union(parts)


# (source, key column, checked columns) of the six dimension sources
DIMENSION_SOURCES = (
    ("actor", "actor_id", ("actor_id", "first_name", "last_update")),
    ("renter", "customer_id", ("customer_id", "first_name", "last_update")),
    ("staff", "staff_id", ("staff_id", "first_name", "last_update")),
    ("category", "category_id", ("category_id", "name", "last_update")),
    ("film", "film_id", ("film_id", "title", "rental_rate")),
    ("address", "address_id", ("address",)),
)


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every NULL, repeated key and out-of-range number in the six dimension sources."""
    from starloom.operators.quality import key_violations, null_violations, range_violations

    run = Run.start(spark, source_dir, "validate_sources")
    parts = []
    for table, key, checked in DIMENSION_SOURCES:
        df = run.src.read(table)
        found = [null_violations(df, list(checked), key)]
        if table != "address":
            found.append(key_violations(df, key))
        if table == "film":
            found.append(range_violations(df, "rental_rate", 4, 2, key))
        parts += [f.withColumn("table_name", F.lit(table)) for f in found]
    return _union(parts).select("table_name", F.col("key_value").cast("bigint"), "check_name", "column_name",
                                "violations")


# (referring table, column, referred table, column)
LINKS = (
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("renter", "address_id", "address", "address_id"),
    ("staff", "address_id", "address", "address_id"),
)


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULL references and references to nothing, for every link between the sources."""
    run = Run.start(spark, source_dir, "integrity")
    parts = []
    for src, col, dst, dcol in LINKS:
        # referring values are counted before the join, so a hot value or a mass of NULLs is one row per task
        refs = run.src.read(src, [col]).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        targets = run.src.read(dst, [dcol]).select(F.col(dcol).alias("_v")).distinct().withColumn("_hit", F.lit(1))
        joined = refs.join(targets, "_v", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("ref_rows"),
            F.sum(F.when(F.col("_v").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_refs"),
            F.sum(F.when(F.col("_v").isNotNull() & F.col("_hit").isNull(), F.col("_n")).otherwise(0)).cast(
                "bigint").alias("missing_refs"),
        ).select(F.lit(f"{src}.{col}>{dst}.{dcol}").alias("link"), "ref_rows",
                 F.coalesce("null_refs", F.lit(0)).alias("null_refs"),
                 F.coalesce("missing_refs", F.lit(0)).alias("missing_refs")))
    return _union(parts)


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments (once each) with no rental id or an unknown one: the payments the fact drops."""
    run = Run.start(spark, source_dir, "orphan_payments")
    p = reduce_payments(run.src.payment)
    ids = run.src.read("rental", ["rental_id"]).distinct()
    missing = p.filter(F.col("rental_id").isNotNull()).join(ids, "rental_id", "left_anti").withColumn(
        "reason", F.lit("unknown rental"))
    none = p.filter(F.col("rental_id").isNull()).withColumn("reason", F.lit("no rental id"))
    return none.unionByName(missing).select("payment_id", "rental_id", "customer_id", "amount", "reason")


def unpaid_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rentals with no payment row at all."""
    run = Run.start(spark, source_dir, "unpaid_rentals")
    # distinct paid ids: combined map-side, so a rental with many payment rows is one row on the join's right side
    paid = run.src.read("payment", ["rental_id"]).filter(F.col("rental_id").isNotNull()).distinct()
    return run.current_rentals().join(paid, "rental_id", "left_anti").select(
        "rental_id", "rental_date", "customer_id", "return_date")


def unknown_inventory_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rentals whose item or the item's film cannot be found."""
    run = Run.start(spark, source_dir, "unknown_inventory")
    inv = run.src.read("inventory", ["inventory_id", "film_id"]).withColumn("_item", F.lit(1))
    films = run.src.read("film", ["film_id"]).withColumn("_film", F.lit(1))
    r = run.current_rentals().select("rental_id", "inventory_id").join(inv, "inventory_id", "left")
    r = r.join(films, "film_id", "left")
    reason = (F.when(F.col("inventory_id").isNull(), "no item").when(F.col("_item").isNull(), "unknown item")
              .when(F.col("_film").isNull(), "unknown film"))
    return r.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "rental_id", "inventory_id", "film_id", "reason")


def films_without_known_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films with no category listed, or only categories missing from the category table."""
    run = Run.start(spark, source_dir, "films_without_category")
    bridge = distinct_bridge(run.src.film_category)
    known = run.src.read("category", ["category_id"]).withColumn("_known", F.lit(1))
    per_film = bridge.join(known, "category_id", "left").groupBy("film_id").agg(
        F.count(F.col("_known")).alias("_k"),
        F.countDistinct(F.when(F.col("_known").isNull(), F.col("category_id"))).alias("_unknown"))
    films = run.src.read("film", ["film_id", "title"]).join(per_film, "film_id", "left")
    out = films.filter(F.col("_k").isNull() | (F.col("_k") == 0)).withColumn(
        "reason", F.when(F.col("_k").isNull(), "none").otherwise("unknown only"))
    return out.select("film_id", "title", F.coalesce("_unknown", F.lit(0)).cast("int").alias("listed"), "reason")


def duplicate_feed_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: all rows, distinct rows and distinct non-NULL ids of the first column."""
    run = Run.start(spark, source_dir, "duplicates")
    parts = []
    for t in SOURCE_TABLES:
        df = run.src.read(t)
        first = df.columns[0]
        distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
        rows = df.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(first).alias("distinct_ids"))
        parts.append(rows.select(F.lit(t).alias("table_name"), "row_count",
                                 distinct_rows.alias("distinct_rows"), "distinct_ids"))
    return _union(parts)


def month_completeness_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each month, the share of its rentals known after 0, 1, 2 ... more months, to decide how far back a refresh must reach.

    A rental is known from its first row in the feed on, though its month is that of its current version.
    """
    rental = Run.start(spark, source_dir, "month_completeness").src.rental
    version = F.max(F.struct(*RENTAL_VERSION_ORDER)).alias("current")
    known = rental.groupBy("rental_id").agg(version, F.min("last_update").alias("known")).filter("current.rental_date IS NOT NULL")
    number = lambda at: F.year(at) * 12 + F.month(at) - 1
    delays = known.select(number("current.rental_date").alias("of"), number("known").alias("known"))
    counts = delays.groupBy("of", F.greatest(F.col("known") - F.col("of"), F.lit(0)).alias("delay_months")).agg(F.count(F.lit(1)).alias("rentals"))
    every = counts.groupBy("of").agg(F.max("delay_months").alias("last"), F.sum("rentals").alias("all")).select(
        "of", "all", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("delay_months"))
    so_far = F.sum("rentals").over(Window.partitionBy("of").orderBy("delay_months"))
    filled = every.join(counts, ["of", "delay_months"], "left").withColumn("rentals_known", F.coalesce(so_far, F.lit(0)).cast("long"))
    return filled.select(
        F.floor(F.col("of") / 12).cast("int").alias("year"), (F.col("of") % 12 + 1).cast("int").alias("month"), "delay_months",
        "rentals_known", (F.col("rentals_known") / F.col("all")).alias("share_known"))

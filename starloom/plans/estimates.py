"""Approximate answers where an exact one would need a full distinct or a full sort per group.

Each estimate uses a built-in mergeable sketch (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so partial sketches are
combined map-side and no group's values ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.versions import distinct_bridge, distinct_payments
from starloom.plans.context import Run



def approx_monthly_active_renters(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct renting customers per month (HyperLogLog++, relative s.d. ``rsd``)."""
    run = Run.start(spark, source_dir, "approx_active_renters")
    r = run.current_rentals().filter(F.col("rental_date").isNotNull())
    return r.groupBy(F.year("rental_date").alias("year"), F.month("rental_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_renters_est"))


def approx_amount_quantiles_by_category(spark: SparkSession, source_dir: str, accuracy: int = 10_000
                                        ) -> DataFrame:
    """Median, 90th and 99th percentile of payment amounts per known category.

    The quantile summaries keep rank error within 1/``accuracy`` of the count.
    """
    run = Run.start(spark, source_dir, "approx_quantiles")
    pay = distinct_payments(run.src.payment).filter(F.col("amount").isNotNull() & F.col("rental_id").isNotNull())
    rentals = run.current_rentals().select("rental_id", "inventory_id")
    pay = pay.join(rentals, "rental_id").join(run.src.read("inventory", ["inventory_id", "film_id"]), "inventory_id")
    known = distinct_bridge(run.src.film_category).join(run.src.read("category", ["category_id"]), "category_id",
                                                        "left_semi")
    rows = pay.join(known, "film_id")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("category_id").agg(F.count(F.lit(1)).alias("payments"), q.alias("q")).select(
        "category_id", "payments", F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"), F.col("q")[2].cast("decimal(10,2)").alias("p99"))


HEAVY_SHARE = 0.001


def approx_top_films(spark: SparkSession, source_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Films holding at least ``share`` of all current rentals that have a film, with their counts.

    Counting per film is a map-side combined aggregate whose output has one
    row per film, so the counts here are exact (an error of zero is within
    any tolerance); the threshold comes in as a scalar subquery.
    """
    run = Run.start(spark, source_dir, "approx_top_films")
    r = run.current_rentals().join(run.src.read("inventory", ["inventory_id", "film_id"]), "inventory_id")
    r = r.filter(F.col("film_id").isNotNull())
    counts = r.groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals_est"))
    n = r.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("rentals_est") >= n * F.lit(share))

"""Keeping a stored fact current by rewriting only the months that changed rows touch.

The fact is stored with its period as year and month (calendar keys depend on
load order, periods do not) and partitioned by both; a year row's month is NULL.
A refresh finds the months touched by new or changed rental and payment rows --
the month of a rental's new current version, of the version it replaces, of the
rentals new payments belong to, and calendar periods that did not exist before --
recomputes those months from the current sources and overwrites just their
partitions (dynamic partition overwrite). The year rows of touched years are then
summed from the stored month rows. Periods that leave the calendar are hidden on read.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.periods import calendar_periods, date_bounds
from starloom.operators.versions import current_rentals, current_rentals_where
from starloom.plans.context import Run
from starloom.plans.model import CATEGORY_LOAD, DIM_TIME, FACT_KEYS, FACT_RENTAL
from starloom.plans.warehouse import build_fact, load_dimension

PERIOD_FACT = StructType([DIM_TIME.schema["year"], DIM_TIME.schema["month"],
                          *(f for f in FACT_RENTAL.schema if f.name != "time_id")])

Period = tuple[int, int | None]


def collect_periods(bounds: DataFrame) -> list[Period]:
    """The calendar's periods for the date bounds ``lo`` and ``hi``: at most 13 a year, whatever the data."""
    return [(r["year"], r["month"]) for r in calendar_periods(bounds).collect()]


class PeriodFact:
    """A fact stored by period (year, month), refreshed month by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def store(self, versions: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame,
              film_category: DataFrame, dim_category: DataFrame, periods: list[Period],
              touched: Iterable[Period] | None = None) -> None:
        """Compute the fact of ``periods`` from the rental ``versions`` and store it: all, or what ``touched`` concerns.

        A rental whose current version falls in a touched month has that version
        among its rows, so only rentals with some version dated in those months
        are reduced, not the whole history.
        """
        changed = set(periods if touched is None else touched)
        months = sorted(p for p in changed & set(periods) if p[1] is not None)
        if touched is None:
            rentals = current_rentals(versions)
        else:
            firsts = [datetime.date(year, month, 1) for year, month in months]
            rentals = current_rentals_where(versions, F.trunc("rental_date", "month").isin(firsts))
        if months or touched is None:
            rows = self.month_rows(rentals, payment, inventory, film, film_category, dim_category, months)
            self.write(rows, whole=touched is None)
        years = sorted({year for year, _ in changed} & {year for year, month in periods if month is None})
        if years:
            self.write(self.year_rows(periods, years))

    def month_rows(self, rentals: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame,
                   film_category: DataFrame, dim_category: DataFrame, months: list[Period]) -> DataFrame:
        """The fact rows of ``months``; one zero row for a month in which no rental falls."""
        cal = self.spark.createDataFrame([(i, *month) for i, month in enumerate(months)], DIM_TIME.schema)
        fact = build_fact(rentals, payment, inventory, film, film_category, dim_category, cal,
                          period_columns=True, fill=False)
        rented = rentals.select(F.year("rental_date").alias("year"), F.month("rental_date").alias("month")).distinct()
        return _with_zero_rows(fact, cal.select("year", "month").join(rented, ["year", "month"], "left_anti"))

    def year_rows(self, periods: list[Period], years: list[int]) -> DataFrame:
        """The sums of the stored month rows of ``years``; one zero row for a year without rentals."""
        stored = self.read(periods).filter(
            F.col("month").isNotNull() & F.col("year").isin(years) & (F.col("quantity") > 0))
        sums = stored.groupBy("year", *FACT_KEYS).agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
        wanted = self.spark.createDataFrame([(year,) for year in years], "year int")
        return _with_zero_rows(sums, wanted.join(stored.select("year").distinct(), "year", "left_anti")).withColumn(
            "month", F.lit(None))

    def write(self, rows: DataFrame, whole: bool = False) -> None:
        """Overwrite the stored fact (``whole``) or only the periods ``rows`` hold.

        Rows are range-partitioned on the period and all keys before the write:
        each task then writes files of few periods, while the rows of one period
        (and a hot key's) still spread over many tasks, unlike hashing on the period.
        """
        mode = "static" if whole else "dynamic"
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        order = [F.col(c).asc_nulls_first() for c in ["year", "month", *FACT_KEYS]]
        shaped = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in PERIOD_FACT))
        (shaped.repartitionByRange(parts, *order).write.mode("overwrite")
         .option("partitionOverwriteMode", mode).partitionBy("year", "month").parquet(self.path))

    def read(self, periods: list[Period]) -> DataFrame:
        """The stored rows of ``periods``, the ones the calendar holds now."""
        stored = self.spark.read.schema(PERIOD_FACT).parquet(self.path)
        held = self.spark.createDataFrame(periods, "_y int, _m int")
        keep = stored.join(F.broadcast(held), (F.col("year") == F.col("_y")) & F.col("month").eqNullSafe(F.col("_m")), "left_semi")
        return keep.select(PERIOD_FACT.names)


def _with_zero_rows(fact: DataFrame, empty: DataFrame) -> DataFrame:
    zero = empty.withColumns({"quantity": F.lit(0), "amount": F.lit(0).cast("decimal(10,2)")})
    return fact.unionByName(zero, allowMissingColumns=True)


def months_of(rentals: DataFrame) -> set[Period]:
    """The months the rentals are dated in: bounded by the calendar's span, never by data volume."""
    dated = rentals.filter(F.col("rental_date").isNotNull())
    found = dated.select(F.year("rental_date").alias("year"), F.month("rental_date").alias("month")).distinct()
    return {(r["year"], r["month"]) for r in found.collect()}


REFRESH_CUTOFF = "2007-01-01 00:00:00"


def refresh_fact_changed_periods(spark: SparkSession, source_dir: str, cutoff: str = REFRESH_CUTOFF,
                                 warehouse: str | None = None) -> DataFrame:
    """Build the fact from an earlier extract, then refresh only the periods later rows touch."""
    run = Run.start(spark, source_dir, "refresh_fact", warehouse)
    rental, payment = run.src.rental, run.src.payment
    early = F.coalesce(F.col("last_update") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    lookups = [run.src.inventory, run.src.film, run.src.film_category,
               load_dimension(run.wh, run.src.category, CATEGORY_LOAD).table]
    fact = PeriodFact(spark, f"{run.wh.root}/fact_by_period")

    extract = rental.filter(early)
    old_periods = collect_periods(date_bounds(extract, "rental_date"))
    fact.store(extract, payment.filter(early), *lookups, old_periods)

    periods = collect_periods(date_bounds(rental, "rental_date"))
    changed = rental.filter(~early).select("rental_id").union(payment.filter(~early).select("rental_id")).distinct()
    of_changed = [current_rentals(rows.join(changed, "rental_id", "left_semi")) for rows in (rental, extract)]
    touched = set.union(set(periods) - set(old_periods), *map(months_of, of_changed))
    if touched:
        fact.store(rental, payment, *lookups, periods, touched)
    return fact.read(periods)

"""The rental fact maintained from the rental feed, rewriting only the months that changed.

A run remembers what the fact was last computed from: the current rentals, the payment
totals per rental, and a checksum of the tables that describe films and copies. The next
run compares, and recomputes the months of rentals that differ. What it remembers is
marked as applied only after the fact is stored, so an interrupted run is done again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.aggregates import payment_totals
from starloom.operators.versions import RENTAL_VERSION_ORDER, distinct_bridge, distinct_payments, latest_rows
from starloom.plans.model import CATEGORY_LOAD
from starloom.plans.refresh import Period, PeriodFact, collect_periods, months_of
from starloom.plans.warehouse import load_dimension
from starloom.session import new_work_dir
from starloom.sources.reader import Sources
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.tables import Warehouse
from starloom.streaming.feeds import BatchLog, feed, run_to_end
from starloom.streaming.jobs import CurrentState


def checksum(tables: list[DataFrame]) -> str:
    """A text that changes when rows of the tables do, whatever their order."""
    sums = [df.agg(F.concat_ws("/", F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).alias("sum")) for df in tables]
    return "|".join(r["sum"] for r in reduce(DataFrame.union, [s.withColumn("at", F.lit(i)) for i, s in enumerate(sums)]).orderBy("at").collect())


class StreamedFact:
    """The logs, the stored fact and what it was computed from, under one work folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.versions = BatchLog(spark, f"{root}/versions", SOURCE_SCHEMAS["rental"])
        self.bounds = BatchLog(spark, f"{root}/bounds", StructType.fromDDL("lo timestamp_ntz, hi timestamp_ntz"))
        self.paid = BatchLog(spark, f"{root}/paid", StructType.fromDDL("rental_id bigint, payments bigint, total decimal(20,2)"))
        self.applied = BatchLog(spark, f"{root}/applied", StructType.fromDDL("through bigint, lookups string"))
        self.current = CurrentState(spark, root)
        self.fact = PeriodFact(spark, f"{root}/fact_by_period")

    def log(self, batch: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch: the greatest version of each rental, and the range of dates."""
        self.versions.write(latest_rows(batch, ["rental_id"], RENTAL_VERSION_ORDER), batch_id)
        self.bounds.write(batch.agg(F.min("rental_date").alias("lo"), F.max("rental_date").alias("hi")), batch_id)

    def periods(self, through: int) -> list[Period]:
        """The calendar's periods for the rentals of all batches up to ``through``."""
        return collect_periods(self.bounds.read(before=through + 1).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))

    def totals(self, run: int) -> DataFrame:
        return self.paid.read(before=run + 1, after=run - 1).drop("batch_id")

    def touched(self, run: int, since: int, rentals: DataFrame, periods: list[Period]) -> set[Period]:
        """Periods whose fact rows may differ from those the run before stored."""
        one = lambda df, sign: df.withColumn("sign", F.lit(sign))
        repaid = one(self.totals(run), 1).unionByName(one(self.totals(run - 1), -1)).groupBy("rental_id", "payments", "total").agg(
            F.sum("sign").alias("sign")).filter("sign <> 0")
        changed = self.versions.read(after=since).select("rental_id").union(repaid.select("rental_id")).distinct()
        both = [df.join(changed, "rental_id", "left_semi") for df in (rentals, self.current.read(since))]
        return set.union(set(periods) - set(self.periods(since)), *map(months_of, both))

    def update(self, src: Sources) -> DataFrame:
        """Bring the stored fact up to date with the log and the other sources as they are now; return it."""
        category = load_dimension(Warehouse(self.spark, f"{self.root}/warehouse"), src.category, CATEGORY_LOAD).table
        payment, inventory, film, bridge = src.payment, src.inventory, src.film, src.film_category
        lookups = checksum([inventory.select("inventory_id", "film_id", "store_id"), film.select("film_id"), distinct_bridge(bridge), category.select("category_id")])
        rentals, through, run = self.current.update(self.versions), self.versions.last(), self.applied.last() + 1
        self.paid.write(payment_totals(distinct_payments(payment)), run)
        periods = self.periods(through)
        last = self.applied.read(after=run - 2).first()
        same = last is not None and last["lookups"] == lookups
        touched = self.touched(run, last["through"], rentals, periods) if same else None
        if touched is None or touched:
            self.fact.store(rentals, payment, inventory, film, bridge, category, periods, touched)
        self.applied.write(self.spark.createDataFrame([(through, lookups)], self.applied.schema), run)
        return self.fact.read(periods)


def stream_fact_rental(spark: SparkSession, source_dir: str, work: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """The rental fact maintained from the rental feed, by period (year and month).

    Each micro-batch is only logged. When the stream has ended, the other sources are
    opened, and the months that new versions, late rows or new payments touch are
    computed again; a change of films, copies or categories computes the whole fact.
    """
    fact = StreamedFact(spark, work or new_work_dir(spark, "stream_fact_rental"))
    run_to_end(feed(spark, source_dir, "rental", max_files).writeStream.foreachBatch(fact.log), f"{fact.root}/_checkpoint")
    return fact.update(Sources(spark, source_dir))

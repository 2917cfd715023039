"""Streaming loads over a folder of sources.

Each job consumes the whole feed available (``availableNow``) and returns the
resulting table; rerunning it with the same checkpoint consumes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.columns import cut
from starloom.operators.versions import RENTAL_VERSION_ORDER, latest_rows
from starloom.plans.model import DIM_CUSTOMER, DIM_TIME
from starloom.plans.warehouse import load_time
from starloom.session import new_work_dir
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.tables import Warehouse
from starloom.streaming.feeds import BatchLog, feed, run_to_end


def _area(spark: SparkSession, name: str, work: str | None) -> str:
    return work or new_work_dir(spark, name)


# ---------------------------------------------------------------- current-state rentals

class CurrentState:
    """A stored table of current rentals, brought up to date from a log of their versions.

    Each update merges the stored table with the batches logged since and writes the
    result as the table's next state, under the last batch it holds. A state counts only
    once it is listed as complete, so an interrupted update is done again from the one before.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.states = BatchLog(spark, f"{root}/current", SOURCE_SCHEMAS["rental"])
        self.complete = BatchLog(spark, f"{root}/complete", StructType.fromDDL("through bigint"))

    def read(self, through: int) -> DataFrame:
        """The state that holds all batches up to ``through``; empty for -1."""
        return self.states.read(before=through + 1, after=through - 1).drop("batch_id")

    def update(self, log: BatchLog) -> DataFrame:
        stored, logged = self.complete.last(), log.last()
        if logged <= stored:
            return self.read(stored)
        versions = self.read(stored).unionByName(log.read(after=stored).drop("batch_id"))
        self.states.write(latest_rows(versions, ["rental_id"], RENTAL_VERSION_ORDER), logged)
        self.complete.write(self.spark.range(logged, logged + 1, 1, 1).toDF("through"), logged)
        return self.read(logged)


def stream_current_rentals(spark: SparkSession, source_dir: str, work: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """A current-state rental table kept up to date from the rental feed.

    Each micro-batch is reduced to its greatest version per rental_id and
    logged under its batch id; when the stream has ended, the new batches are
    merged into the stored table. Taking a maximum is order- and batch-independent
    and idempotent, so arrival order, batch boundaries and replays after a restart
    change nothing.
    """
    root = _area(spark, "stream_current_rentals", work)
    log = BatchLog(spark, f"{root}/versions", SOURCE_SCHEMAS["rental"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.write(latest_rows(batch, ["rental_id"], RENTAL_VERSION_ORDER), batch_id)

    run_to_end(feed(spark, source_dir, "rental", max_files).writeStream.foreachBatch(merge), f"{root}/_checkpoint")
    return CurrentState(spark, root).update(log)


# ---------------------------------------------------------------- payments

def stream_payment_dedup(spark: SparkSession, source_dir: str, work: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Each payment written once from the payment feed, across batches and restarts.

    Deduplication state is keyed by payment_id in the checkpointed state store;
    the Parquet file sink commits each batch exactly once.
    """
    root = _area(spark, "stream_payment_dedup", work)
    stream = feed(spark, source_dir, "payment", max_files).dropDuplicates(["payment_id"])
    run_to_end(stream.writeStream.format("parquet").option("path", f"{root}/payments").outputMode("append"),
               f"{root}/_checkpoint")
    return spark.read.schema(SOURCE_SCHEMAS["payment"]).parquet(f"{root}/payments")


def stream_monthly_payments(spark: SparkSession, source_dir: str, work: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Running payment totals per month of payment date; late rows still update their month.

    Payments are deduplicated by payment_id in state, then aggregated per month
    in state; each batch logs the months it changed, and the table is each
    month's latest logged row. No watermark drops a late row.
    """
    root = _area(spark, "stream_monthly_payments", work)
    stream = feed(spark, source_dir, "payment", max_files).dropDuplicates(["payment_id"])
    monthly = stream.groupBy(F.year("payment_date").alias("year"), F.month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"),
        F.sum(F.when(F.col("amount") < 0, 1).otherwise(0)).cast("bigint").alias("refunds"))
    schema = "year int, month int, payments bigint, amount decimal(20,2), refunds bigint"
    log = BatchLog(spark, f"{root}/months", StructType.fromDDL(schema))

    def record(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    run_to_end(monthly.writeStream.outputMode("update").foreachBatch(record), f"{root}/_checkpoint")
    rows = log.read()
    latest = rows.groupBy("year", "month").agg(F.max_by(F.struct("payments", "amount", "refunds"),
                                                         "batch_id").alias("v"))
    return latest.select("year", "month", "v.payments", "v.amount", "v.refunds")


# ---------------------------------------------------------------- dimensions

def stream_dim_customer(spark: SparkSession, source_dir: str, work: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Unseen customers appended from the renter feed; bad rows quarantined without stopping.

    A batch's new rows are those whose id no earlier batch stored, so a
    replayed batch rewrites exactly its own rows.
    """
    root = _area(spark, "stream_dim_customer", work)
    dims = BatchLog(spark, f"{root}/dim_customer", DIM_CUSTOMER.schema)
    quarantine = BatchLog(spark, f"{root}/quarantine", SOURCE_SCHEMAS["renter"])
    cols = ["customer_id", "first_name", "last_update"]

    def load(batch: DataFrame, batch_id: int) -> None:
        bad = F.col("customer_id").isNull() | F.col("first_name").isNull() | F.col("last_update").isNull()
        quarantine.write(batch.filter(bad), batch_id)
        good = batch.filter(~bad).select(*cols).dropDuplicates(["customer_id"])
        stored = dims.read(before=batch_id).select("customer_id")
        fresh = good.join(stored, "customer_id", "left_anti")
        dims.write(fresh.select("customer_id", cut("first_name", 25).alias("first_name"), "last_update"), batch_id)

    run_to_end(feed(spark, source_dir, "renter", max_files).writeStream.foreachBatch(load), f"{root}/_checkpoint")
    return dims.read().drop("batch_id")


def date_range(log: BatchLog) -> DataFrame:
    """The earliest and latest rental date of all logged batches, as two rows of ``rental_date``."""
    both = log.read().agg(F.array(F.min("lo"), F.max("hi")).alias("dates"))
    return both.select(F.explode("dates").alias("rental_date"))


def stream_dim_time(spark: SparkSession, source_dir: str, work: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """The calendar grown by one calendar load per micro-batch of the rental feed.

    Each load covers the range of all rentals seen so far, so months between two
    batches are not left out, and appends only periods not stored, so a replayed
    batch adds nothing.
    """
    root = _area(spark, "stream_dim_time", work)
    wh = Warehouse(spark, f"{root}/warehouse")
    seen = BatchLog(spark, f"{root}/bounds", StructType.fromDDL("lo timestamp_ntz, hi timestamp_ntz"))

    def grow(batch: DataFrame, batch_id: int) -> None:
        seen.write(batch.agg(F.min("rental_date").alias("lo"), F.max("rental_date").alias("hi")), batch_id)
        load_time(wh, date_range(seen))

    run_to_end(feed(spark, source_dir, "rental", max_files).writeStream.foreachBatch(grow), f"{root}/_checkpoint")
    return wh.read(DIM_TIME)

"""Storage layouts that serve the rental table's two access paths without indexes.

By date: rows range-partitioned on rental_date and sorted by rental_date, then
inventory_id, in one folder a month, so a date-range read lists only its months'
files and skips within them by their Parquet min/max statistics. By customer: rows
bucketed on customer_id and sorted by customer_id, then rental_id, so a read of one
customer opens one bucket and grouping by customer needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

MONTH_FOLDER = "stored_month"


def layout_by_date(df: DataFrame, path: str, ts: str = "rental_date", then_by: str = "inventory_id",
                   files: int | None = None) -> DataFrame:
    """Write ``df`` range-partitioned on ``ts`` and sorted by (``ts``, ``then_by``), by month; return it read back.

    NULL dates sort first and have a folder of their own.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(ts).asc_nulls_first(), F.col(then_by).asc_nulls_first()]
    dated = df.withColumn(MONTH_FOLDER, F.trunc(ts, "month"))
    (dated.repartitionByRange(n, *order).sortWithinPartitions(MONTH_FOLDER, *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH_FOLDER).parquet(path))
    return read_by_date(df.sparkSession, path, df.schema)


def read_by_date(spark: SparkSession, path: str, schema: StructType, ts: str = "rental_date",
                 start: Column | None = None, until: Column | None = None) -> DataFrame:
    """Rows of a date layout, dated in [``start``, ``until``) if given; months outside are not opened."""
    stored = spark.read.schema(StructType([*schema.fields, StructField(MONTH_FOLDER, DateType())])).parquet(path)
    if start is not None:
        stored = stored.filter((F.col(MONTH_FOLDER) >= F.trunc(start, "month")) & (F.col(ts) >= start))
    if until is not None:
        stored = stored.filter((F.col(MONTH_FOLDER) <= F.trunc(until, "month")) & (F.col(ts) < until))
    return stored.select(schema.names)


def bucket_count(spark: SparkSession) -> int:
    """Buckets of a new key layout: ``spark.starloom.buckets`` if set, else as many as a shuffle has partitions."""
    return int(spark.conf.get("spark.starloom.buckets", None) or spark.conf.get("spark.sql.shuffle.partitions"))


def layout_by_key(df: DataFrame, table: str, key: str = "customer_id", then_by: str = "rental_id",
                  buckets: int | None = None, path: str | None = None) -> DataFrame:
    """Write ``df`` as a table bucketed on ``key`` and sorted by (``key``, ``then_by``); return it read back.

    Bucketing needs a catalog table; ``path`` places its files explicitly.
    A hot key stays whole in its bucket by design: the bucket is what makes a
    per-key read touch one file set.

    Rows are first rebalanced on ``key`` into a multiple of ``buckets``
    partitions. Spark hashes the same way for both, so each partition holds
    rows of one bucket and each task writes one file rather than one per
    bucket; adaptive execution splits a hot bucket's partition over several
    tasks (several files of that bucket) instead of one task writing it all.
    """
    spark = df.sparkSession
    buckets = buckets or bucket_count(spark)
    per_bucket = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets))
    spread = df.hint("rebalance", buckets * per_bucket, key)
    writer = spread.write.mode("overwrite").bucketBy(buckets, key).sortBy(key, then_by).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def open_key_layout(spark: SparkSession, table: str, schema: StructType, key: str, then_by: str, buckets: int, path: str) -> DataFrame:
    """A key layout stored at ``path``, registered in this session's catalog if it is not there yet."""
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}, {then_by}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)

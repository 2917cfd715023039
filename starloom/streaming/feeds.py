"""Reading source tables as file streams, and the batch-folder log that makes sinks idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.reader import check_schema, source_path, stored_schema
from starloom.sources.schemas import SOURCE_SCHEMAS


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in the store that Spark itself reads it from."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(location).isDirectory()


def feed(spark: SparkSession, location: str, table: str, max_files: int | None = None) -> DataFrame:
    """``table`` under ``location`` as a stream of new Parquet files, with its declared schema.

    ``location`` may hold the table as one ``<table>.parquet`` file or as a
    folder of that name holding many files; each new file is picked up once.
    """
    declared = SOURCE_SCHEMAS[table]
    path = source_path(location, table)
    check_schema(table, stored_schema(spark, path), declared)
    reader = spark.readStream.schema(declared)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(location)


class BatchLog:
    """A table written one folder per micro-batch: ``<root>/batch_id=<n>``.

    Writing a batch overwrites its own folder only, so a batch replayed after a
    restart replaces its first attempt instead of adding to it. Readers see the
    union of all batches, or those before or after a given batch.
    """

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def last(self) -> int:
        """The last batch that holds rows, or -1."""
        return self.read().agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]

    def read(self, before: int | None = None, after: int | None = None) -> DataFrame:
        from pyspark.errors import AnalysisException
        from pyspark.sql.types import LongType, StructField, StructType

        full = StructType(list(self.schema.fields) + [StructField("batch_id", LongType(), True)])
        try:
            df = self.spark.read.schema(full).option("basePath", self.root).parquet(self.root)
            df.schema  # resolves the file listing now
        except AnalysisException:
            df = self.spark.createDataFrame([], full)
        if before is not None:
            df = df.filter(F.col("batch_id") < F.lit(before))
        if after is not None:
            df = df.filter(F.col("batch_id") > F.lit(after))
        return df


def run_to_end(writer, checkpoint: str):
    """Start a stream writer over everything available, wait for it and stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q

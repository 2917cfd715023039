"""Shared text and row helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_work_dir
from starloom.sources.reader import source_path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(source_path(folder, table))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: a lineage cut that outlives executors."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_id(df: DataFrame) -> DataFrame:
    """``df`` with a unique ``row_id`` that stays the same each time the rows are read.

    Rows of a plain Parquet scan are named by file and position, which don't depend on how
    a scan is divided; any other rows are first written to the shared folder.
    """
    try:
        return df.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")).alias("row_id"))
    except AnalysisException:
        return stored(df.select("*", F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("place")).alias("row_id")), "rows")


def fold_of(column: str, folds: int) -> Column:
    """The fold of an id: crc32 of its text, modulo ``folds`` (a NULL id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; a NULL text is empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slices(batches, rows: int = 500):
    """The batches in smaller parts: words, hashes and ids take many times the room of their text."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def byte_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as UTF-8 bytes, NULL as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_blocks(texts: list[bytes], closing: bytes | None = None, size: int = 200_000) -> Iterator[tuple[int, int, list[bytes], list[int]]]:
    """Lower-cased (A-Z) words of consecutive texts, about ``size`` words at a time.

    Yields (first text, last text + 1, words, number of words of each text). bytes.split()
    cuts at 0x20 and 0x09-0x0D, bytes.lower() changes A-Z only. ``closing`` is added after
    the words of each text. A text is never divided.
    """
    first, words, lengths = 0, [], []
    for i, text in enumerate(texts):
        own = text.lower().split()
        if closing is not None:
            own.append(closing)
        words += own
        lengths.append(len(own))
        if len(words) >= size:
            yield first, i + 1, words, lengths
            first, words, lengths = i + 1, [], []
    if lengths:
        yield first, len(texts), words, lengths

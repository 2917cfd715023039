"""Finding unseen rows and numbering them with gap-free surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def new_rows(src: DataFrame, stored: DataFrame, keys: Sequence[str], null_safe: bool = False,
             collation: str | None = None) -> DataFrame:
    """Source rows whose key is not stored yet: an anti-join (``NOT EXISTS``).

    ``null_safe`` makes NULL match NULL (the calendar's year rows have a NULL
    month). ``collation`` compares text keys under a Spark collation, for
    example ``UTF8_LCASE_RTRIM`` to ignore case and trailing blanks. Spark picks
    a broadcast or a sort-merge anti-join from the sizes it sees.
    """
    s = src.alias("_src")
    d = stored.select(*keys).alias("_dim")
    conds = []
    for k in keys:
        left, right = F.col(f"_src.{k}"), F.col(f"_dim.{k}")
        if collation:
            left, right = F.collate(left, collation), F.collate(right, collation)
        conds.append(left.eqNullSafe(right) if null_safe else left == right)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return s.join(d, cond, "left_anti").select([F.col(f"_src.{c}").alias(c) for c in src.columns])


def next_key(stored: DataFrame, key: str) -> DataFrame:
    """One row: the highest stored key plus one, 1 for an empty table."""
    return stored.agg((F.coalesce(F.max(key), F.lit(0)) + 1).cast("long").alias("next_key"))


def max_key(stored: DataFrame, key: str) -> int:
    """The highest stored key, 0 for an empty table (one small aggregate)."""
    return int(stored.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).first()[0])


def in_ordered_parts(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order_by``, with the partition's number as ``_part``.

    The rows are checkpointed (reliably, to the cluster's checkpoint folder), so
    that the sampled range boundaries and row positions stay fixed if a task is
    re-run.
    """
    checkpoint_root(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frozen = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    return frozen.withColumn("_part", F.spark_partition_id())


def running_total(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the key's rows up to and including this one.

    ``order_by`` must order a key's rows completely. A key's rows may fill many
    tasks: each range partition sums its own, and a key that continues from
    earlier partitions starts from their total. At most one key continues into
    a partition, so those totals are broadcast. NULL keys form one group.
    """
    placed = in_ordered_parts(df, [*(F.col(k).asc_nulls_first() for k in keys), *order_by])
    within = Window.partitionBy("_part", *keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_part", *keys).agg(F.sum(value).alias("_sum")).withColumn("_before", F.sum("_sum").over(earlier))
    carried = F.broadcast(sums.filter(F.col("_before").isNotNull()).select(
        F.col("_part").alias("_at"), *(F.col(k).alias(f"_key_{k}") for k in keys), "_before"))
    same = F.col("_part") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    summed = placed.withColumn("_own", F.sum(value).over(within)).join(carried, same, "left")
    return summed.withColumn(name, F.col("_own") + F.coalesce("_before", F.lit(0))).select(*df.columns, name)


def number_rows(df: DataFrame, order_by: Sequence[Column], key: str, start: int | Column) -> DataFrame:
    """Consecutive keys ``start+1 ..`` in ``order_by`` order, without gaps, at any size.

    A global ``row_number`` would pull every row into one task, and
    ``monotonically_increasing_id`` alone leaves gaps. Instead the rows are
    put in ordered parts, and each row's position in its part plus the row count
    of all earlier parts is its rank. Only one row per partition ever reaches
    the single-task window.
    """
    placed = in_ordered_parts(df, order_by).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: bounded by the partition count, safe for one task and a broadcast
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    start_col = F.lit(start) if isinstance(start, int) else start
    keyed = placed.join(F.broadcast(offsets), "_part").withColumn(
        key, (start_col + F.col("_before") + F.col("_pos") + 1).cast("long")
    )
    return keyed.drop("_part", "_pos", "_before")


def number_small(df: DataFrame, order_by: Sequence[Column], key: str, start: int | Column) -> DataFrame:
    """Consecutive keys for a table of known small size (for example the calendar).

    Uses one global window; call it only where the row count has a fixed bound.
    """
    start_col = F.lit(start) if isinstance(start, int) else start
    return df.withColumn(key, (start_col + F.row_number().over(Window.orderBy(*order_by))).cast("long"))

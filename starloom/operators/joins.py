"""Left lookups that keep rows whose lookups fail.

A key taken from a lookup must come from the looked-up side: joining with
``join(t, 'film_id', 'left')`` would keep the probing side's key even when no
film matches, so these joins use an expression and select the right side's
columns explicitly. Join algorithms are left to Spark: a lookup table under
``spark.sql.autoBroadcastJoinThreshold`` (checked by Spark from its size) is
broadcast; a larger one is joined by sort-merge, with AQE splitting skewed
partitions of the preserved side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, table: DataFrame, on: Mapping[str, str], columns: Mapping[str, str]) -> DataFrame:
    """Left-join ``table`` on ``{left_col: right_col}`` and add ``{new_name: right_col}``.

    Rows without a match keep their columns and get NULL in the added ones.
    ``table`` must be unique on its join columns.
    """
    r = table.select(*{*on.values(), *columns.values()}).alias("_r")
    l_ = df.alias("_l")
    cond = None
    for left, right in on.items():
        c = F.col(f"_l.{left}") == F.col(f"_r.{right}")
        cond = c if cond is None else cond & c
    return l_.join(r, cond, "left").select(
        *[F.col(f"_l.{c}").alias(c) for c in df.columns],
        *[F.col(f"_r.{src}").alias(dst) for dst, src in columns.items()],
    )


def join_bridge(df: DataFrame, bridge: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                out: str | None = None) -> DataFrame:
    """Expand each row to one row per bridge row of ``left_key``, with ``right_key`` from ``dim``.

    A row without bridge rows, or with a NULL ``left_key``, gives one row with
    NULL ``out``; a bridge row naming a key absent from ``dim`` gives NULL too.
    """
    out = out or right_key
    b = bridge.select(F.col(left_key).alias("_bl"), F.col(right_key).alias("_br"))
    d = dim.select(F.col(right_key).alias("_dk"))
    known = b.join(d, F.col("_br") == F.col("_dk"), "left").select("_bl", F.col("_dk").alias("_known"))
    joined = df.join(known, df[left_key] == known["_bl"], "left")
    return joined.select(*[df[c] for c in df.columns], F.col("_known").alias(out))


def join_details(df: DataFrame, details: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left one-to-many join: each row once per matching detail row, or once alone."""
    return df.join(details, list(on), "left")

"""Aggregates of the warehouse: bounds, counts and the fact's measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_matching(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: how many rows meet ``predicate``."""
    return df.filter(predicate).agg(F.count(F.lit(1)).alias("matching"))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Payments pre-aggregated per rental: how many (NULL amounts included) and their sum.

    Rows with a NULL rental_id explain no rental and are dropped. The partial
    aggregate runs before the shuffle on rental_id, so a rental with many
    payments never needs more than one row per task to be moved.
    """
    return payments.filter(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total"),
    )


def aggregate_fact(df: DataFrame, keys: Sequence[str], count_col: str, amount_col: str,
                   quantity: str = "quantity", amount: str = "amount") -> DataFrame:
    """Sum per-row counts and amounts over ``keys``; NULL keys form their own groups.

    Each row carries a pre-aggregated number of joined detail rows
    (``count_col``, NULL meaning one row without details) and their total
    (``amount_col``, NULL meaning none), so ``quantity`` counts joined rows
    exactly as a join followed by ``count`` would.
    """
    return df.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col(count_col), F.lit(1))).alias(quantity),
        F.coalesce(F.sum(amount_col), F.lit(0)).cast("decimal(20,2)").alias(amount),
    )

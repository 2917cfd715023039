"""Reducing feeds with re-sends and versions to one row per key.

Both reductions are plain aggregates, so Spark combines them map-side before
the shuffle on the key: a hot key (or a burst of re-sends) never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The order that decides which version of a rental is current: greatest first,
# NULL lower than any value (Spark's struct ordering puts NULL fields lowest).
RENTAL_VERSION_ORDER = ("last_update", "return_date", "rental_date", "inventory_id", "customer_id", "staff_id")


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULLs lowest), columns unchanged.

    Columns outside ``keys`` and ``order`` break remaining ties, so the result
    does not depend on input order. Exact repeats collapse.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = list(order) + rest
    agg = df.groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("_v"))
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in ranked]).select(df.columns)


def current_rentals(rental: DataFrame) -> DataFrame:
    """Per rental_id the current version of the rental feed."""
    return latest_rows(rental, ["rental_id"], RENTAL_VERSION_ORDER)


def current_rentals_where(rental: DataFrame, predicate: Column) -> DataFrame:
    """Current rentals whose current version meets ``predicate`` (a test on a row's own columns).

    A rental's current version is one of its rows, so a rental with no row
    meeting the predicate cannot qualify: a semi-join on rental_id drops those
    rentals before the reduction, and only the rest is aggregated.
    """
    ids = rental.filter(predicate).select("rental_id").distinct()
    return current_rentals(rental.join(ids, "rental_id", "left_semi")).filter(predicate)


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing a key are copies (any copy is the row)."""
    return df.dropDuplicates(list(keys))


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Each payment once: re-sent rows share payment_id and all values."""
    return distinct_by_key(payment, ["payment_id"])


def distinct_bridge(film_category: DataFrame) -> DataFrame:
    """The film-to-category bridge with exact repeats removed."""
    return film_category.select("film_id", "category_id").distinct()

"""Load validation: constraint checks as jobs, and stopping or quarantining at bad rows.

Parquet tables do not enforce NOT NULL or primary keys, so each load checks its
rows before writing. Every check is an aggregate or a filter; no check collects
more than one row to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import fits_decimal


# ---------------------------------------------------------------- checks (Q1-Q3)

def null_violations(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """One row per (key value, column) with NULLs: how many rows hold a NULL there."""
    parts = [
        df.filter(F.col(c).isNull()).groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("violations")).withColumn("column_name", F.lit(c))
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("check_name", F.lit("not_null"))


def key_violations(df: DataFrame, key: str, existing: DataFrame | None = None) -> DataFrame:
    """Keys on more than one row of ``df``, or already present in ``existing``.

    ``violations`` counts the rows of ``df`` holding the key.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("violations"))
    repeated = counts.filter(F.col("violations") > 1)
    if existing is not None:
        stored = counts.join(existing.select(F.col(key).alias("key_value")).distinct(), "key_value", "left_semi")
        repeated = repeated.unionByName(stored).dropDuplicates(["key_value"])
    return repeated.withColumn("check_name", F.lit("repeated_key")).withColumn("column_name", F.lit(key))


def range_violations(df: DataFrame, column: str, precision: int, scale: int, key: str) -> DataFrame:
    """Numbers that do not fit ``decimal(precision, scale)``, checked before any cast."""
    return df.filter(F.col(column).isNotNull() & ~fits_decimal(column, precision, scale)).groupBy(
        F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("violations")).withColumn(
        "check_name", F.lit("out_of_range")).withColumn("column_name", F.lit(column))


# ---------------------------------------------------------------- ordered loads (Q4)

@dataclass(frozen=True)
class LoadRule:
    """How a keyed load orders its new rows and which rows are bad.

    ``key``     the natural key column
    ``values``  the other loaded columns, in load order after the key
    ``bad``     a function giving the row-level predicate (NULLs, out-of-range numbers)
    ``label``   a function from a dict of column -> Column to the row's label
    """

    key: str
    values: tuple[str, ...]
    bad: Callable[[], Column]
    label: Callable[[dict], Column]


def sort_struct(cols: Sequence[str]) -> Column:
    """A struct whose ordering is the columns' ascending order with NULLs last."""
    fields = []
    for c in cols:
        fields += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    return F.struct(*fields)


class LoadOutcome:
    """What an ordered load keeps, and where it stopped.

    ``accepted`` is lazy: the stop point enters its plan as a scalar subquery,
    so keeping the rows costs no separate job. The stop label is computed only
    when asked for.
    """

    def __init__(self, accepted: DataFrame, stop: DataFrame, new: DataFrame, rule: "LoadRule"):
        self.accepted = accepted
        self._stop = stop
        self._new = new
        self._rule = rule
        self._label: tuple[str | None] | None = None

    @property
    def stop_label(self) -> str | None:
        if self._label is None:
            self._label = (self._compute_label(),)
        return self._label[0]

    def _compute_label(self) -> str | None:
        rule, new = self._rule, self._new
        key, values = rule.key, list(rule.values)
        stop = self._stop.first()["m"]
        if stop is None:
            return None
        stop_key, pos = stop["_k"], stop["_pos"]
        if pos == 1:
            row = {c: stop[c] for c in values}
        else:
            # the stop key's two smallest distinct rows: a top-2 over that key's rows only
            two = (new.filter(F.col(key) == F.lit(stop_key)).groupBy(*values)
                   .agg(F.count(F.lit(1)).alias("copies")).withColumn("_s", sort_struct(values))
                   .orderBy("_s").limit(2).collect())
            chosen = two[0] if two[0]["copies"] > 1 else two[1]
            row = {c: chosen[c] for c in values}
        ordered = [key] + values
        one = new.sparkSession.createDataFrame(
            [tuple([stop_key] + [row[c] for c in values])], new.select(*ordered).schema)
        return one.select(rule.label({c: F.col(c) for c in ordered}).alias("label")).first()["label"]


def split_at_first_error(new: DataFrame, rule: LoadRule) -> LoadOutcome:
    """Keep the rows before the first bad row in load order; report that row.

    Load order is (key, values...) ascending by code point, NULLs last. A row
    is bad when ``rule.bad`` holds or its key equals an earlier row's, so at
    most the first row of each key can be stored, and each key's first bad row
    is its first or its second row. Everything is found with aggregates over
    the key (combined map-side, so a hot key never meets one task whole); the
    global stop point is a one-row aggregate used as a scalar subquery.
    """
    key, values = rule.key, list(rule.values)
    ordered = [key] + values
    s = sort_struct(values)
    per_key = new.groupBy(key).agg(
        F.min(F.struct(s.alias("s"), *[F.col(c) for c in values], rule.bad().alias("bad"))).alias("first"),
        F.count(F.lit(1)).alias("n"),
    ).select(
        key, "n", F.col("first.bad").alias("bad"), *[F.col(f"first.{c}").alias(c) for c in values],
    ).withColumn("pos", F.when(F.col("bad"), 1).when(F.col("n") > 1, 2))
    stop = per_key.filter(F.col("pos").isNotNull()).agg(
        F.min(F.struct(F.col(key).isNull().alias("_knull"), F.col(key).alias("_k"), F.col("pos").alias("_pos"),
                       *[F.col(c) for c in values])).alias("m"))
    m = stop.scalar()
    here = F.struct(F.col(key).isNull().alias("_knull"), F.col(key).alias("_k"))
    there = F.struct(m.getField("_knull").alias("_knull"), m.getField("_k").alias("_k"))
    keep = m.isNull() | (here < there) | ((F.col(key) == m.getField("_k")) & (m.getField("_pos") == 2))
    accepted = per_key.filter(keep).select(*ordered)
    return LoadOutcome(accepted, stop, new, rule)


def quarantine_split(new: DataFrame, rule: LoadRule, null_check: Callable[[], Column],
                     range_check: Callable[[], Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Store every good row; send every bad row to a quarantine instead of stopping.

    A row with a NULL loaded value gets reason 'null', a number that does not
    fit gets 'out of range'; of the remaining rows the first per key in load
    order is stored and every other one is a 'repeated key'. Exact repeated bad
    rows give repeated quarantine rows. Returns (stored rows, quarantine rows
    with key_value, reason and label).
    """
    key, values = rule.key, list(rule.values)
    ordered = [key] + values
    label = rule.label({c: F.col(c) for c in ordered})
    reason = F.when(null_check(), F.lit("null"))
    if range_check is not None:
        reason = reason.when(range_check(), F.lit("out of range"))
    tagged = new.select(*ordered).withColumn("reason", reason)
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        F.col(key).alias("key_value"), "reason", label.alias("label"))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    # distinct good rows with their multiplicity: a combinable aggregate, safe under skew
    s = sort_struct(values)
    counted = good.groupBy(*ordered).agg(F.count(F.lit(1)).alias("copies")).withColumn("_s", s)
    first = counted.groupBy(key).agg(F.min("_s").alias("_first"))
    marked = counted.join(first, key).withColumn("_is_first", F.col("_s") == F.col("_first"))
    stored = marked.filter("_is_first").select(*ordered)
    extra = marked.withColumn("_extra", F.col("copies") - F.when(F.col("_is_first"), 1).otherwise(0)).filter(
        F.col("_extra") > 0)
    repeated = extra.select(
        F.col(key).alias("key_value"), F.lit("repeated key").alias("reason"), label.alias("label"),
        F.explode(F.sequence(F.lit(1), F.col("_extra"))).alias("_copy"),
    ).drop("_copy")
    return stored, bad.unionByName(repeated)

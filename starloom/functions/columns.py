"""Column-level helpers used by the loads: all native expressions, kept in codegen."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.spec import TableSpec

CRLF = "\r\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: ``{"new_name": "old_name" or Column}``."""
    return df.select([_col(src).alias(dst) for dst, src in mapping.items()])


def cut(c: str | Column, width: int) -> Column:
    """The first ``width`` characters; blanks and case are kept, NULL stays NULL."""
    return F.substring(_col(c), 1, width)


def fits_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """True when a non-NULL number fits ``decimal(precision, scale)`` without overflow.

    Checked on the value itself, before any cast, because a failing cast aborts
    the job under ANSI mode.
    """
    bound = F.lit(10 ** (precision - scale)).cast(T.DecimalType(precision + 1, 0))
    return F.abs(_col(c)) < bound


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cut strings to their width and cast every column to the target type.

    Run the range checks first: numbers that do not fit must be rejected, not cast.
    """
    cols = []
    for f in spec.schema.fields:
        if f.name not in df.columns:
            continue
        c = F.col(f.name)
        if f.name in spec.widths:
            c = cut(c, spec.widths[f.name])
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(cols)


def with_period(df: DataFrame, ts: str, year: str = "year", month: str = "month") -> DataFrame:
    """Add the calendar year and month of timestamp column ``ts``."""
    return df.withColumn(year, F.year(ts)).withColumn(month, F.month(ts))


def shift_months(c: str | Column, n: int | Column) -> Column:
    """Add ``n`` calendar months, clamping the day to the month's length and keeping the time.

    ``add_months`` would drop the time of day; ``timestampadd`` keeps it.
    """
    step = F.lit(n) if isinstance(n, int) else n
    return F.timestamp_add("MONTH", step, _col(c))


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with defaults, column by column (``COALESCE``)."""
    return df.select([
        F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c)
        if c in defaults else F.col(c)
        for c in df.columns
    ])


def _text(c: str | Column) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit("NULL"))


def row_label(fields: Iterable[tuple[str, str | Column]], sep: str = CRLF) -> Column:
    """Describe a row for error reports: ``CAPTION value`` pairs joined by ``sep``.

    A missing value prints as ``NULL``, so the label itself is never NULL.
    """
    parts = [F.concat(F.lit(caption + " "), _text(c)) for caption, c in fields]
    return F.concat_ws(sep, *parts)


def fold_text(c: str | Column) -> Column:
    """Text folded for comparison: trailing blanks removed, Unicode lower case."""
    return F.lower(F.rtrim(_col(c)))

import datetime
import decimal
from pathlib import Path

from starloom.sources.schemas import SOURCE_SCHEMAS


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df_or_rows, columns=None):
    """Rows as a sorted list of tuples, values normalised for comparison."""
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    out = [tuple(norm(x) for x in (tuple(r[c] for c in columns) if columns else tuple(r))) for r in data]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def ts(text):
    return datetime.datetime.fromisoformat(text)


def files(folder):
    """The data files under a folder and when each was written."""
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def write_sources(spark, folder, **tables):
    """All source tables, with the given rows (dicts, missing columns NULL) and otherwise empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        given = tables.get(name, [])
        full = [tuple(row.get(f.name) for f in schema.fields) for row in given]
        spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

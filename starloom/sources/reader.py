"""Reading source tables with their declared schemas (never inferred).

Before the data is read, the stored schema (Parquet footer metadata only) is
compared with the declared one: a missing column, or one whose stored type
cannot be read as declared without loss, fails the read naming table and
column. Extra stored columns are ignored. The data itself is then read with the
declared schema, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with an incompatible type."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether values of ``stored`` type convert to ``declared`` without loss."""
    if stored == declared:
        return True
    st, dt = type(stored), type(declared)
    if st in _INTEGRAL_WIDTH and dt in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[st] <= _INTEGRAL_WIDTH[dt]
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (declared.scale >= stored.scale
                and declared.precision - declared.scale >= stored.precision - stored.scale)
    if st in _INTEGRAL_WIDTH and isinstance(declared, T.DecimalType):
        digits = {1: 3, 2: 5, 4: 10, 8: 20}[_INTEGRAL_WIDTH[st]]
        return declared.precision - declared.scale >= digits
    if isinstance(stored, T.FloatType) and isinstance(declared, T.DoubleType):
        return True
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _readable_as(stored.elementType, declared.elementType)
    return False


def check_schema(table: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` naming the first incompatible declared column."""
    by_name = {f.name.lower(): f for f in stored.fields}
    for field in declared.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            raise SchemaMismatch(f"{table}.{field.name}: column is missing from the source")
        if not _readable_as(found.dataType, field.dataType):
            raise SchemaMismatch(
                f"{table}.{field.name}: stored as {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def source_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema in a Parquet source's footer as it is now, so that a change since the last read is seen."""
    return spark.read.parquet(path).schema


def read_source(spark: SparkSession, location: str, table: str, columns: list[str] | None = None,
                schema: T.StructType | None = None) -> DataFrame:
    """Read ``table`` under ``location`` with its declared schema, keeping ``columns``.

    Stored columns are cast to the declared type when they are narrower (for
    example ``int`` ids declared ``bigint``); this happens inside the scan stage.
    """
    declared = schema or SOURCE_SCHEMAS[table]
    path = source_path(location, table)
    stored = stored_schema(spark, path)  # footer only; no data is read here
    check_schema(table, stored, declared)
    stored_types = {f.name.lower(): f.dataType for f in stored.fields}
    wanted = [f for f in declared.fields if columns is None or f.name in columns]
    if columns is not None:
        missing = set(columns) - {f.name for f in wanted}
        if missing:
            raise SchemaMismatch(f"{table}: not declared: {sorted(missing)}")
    read_schema = T.StructType([
        T.StructField(f.name, stored_types[f.name.lower()], True) for f in wanted
    ])
    df = spark.read.schema(read_schema).parquet(path)
    return df.select([
        (df[f.name] if stored_types[f.name.lower()] == f.dataType else df[f.name].cast(f.dataType)).alias(f.name)
        for f in wanted
    ])


class Sources:
    """The operational tables found under one folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self, table: str, columns: list[str] | None = None) -> DataFrame:
        return read_source(self.spark, self.location, table, columns)

    def __getattr__(self, table: str) -> DataFrame:
        if table in SOURCE_SCHEMAS:
            return self.read(table)
        raise AttributeError(table)

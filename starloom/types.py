"""Short constructors for flat table schemas (every column nullable)."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
DOUBLE = T.DoubleType()


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def strings() -> T.ArrayType:
    return T.ArrayType(T.StringType(), True)


def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])

"""Warehouse storage: Parquet targets under one root folder.

Plain Parquet has no transactions, so every load validates before it writes
and a single writer per table is assumed. Appends add files; readers list the
files when a plan is built, so a load that reads a target and appends to it
never sees its own new rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from starloom.spec import TableSpec


class Warehouse:
    """The targets of one warehouse, stored as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: set[str] = set()

    def path(self, spec: TableSpec | str) -> str:
        name = spec if isinstance(spec, str) else spec.name
        return f"{self.root}/{name}"

    def exists(self, spec: TableSpec | str) -> bool:
        path = self.path(spec)
        if path in self._known:
            return True
        try:
            self.spark.read.parquet(path).schema
        except AnalysisException:
            return False
        self._known.add(path)
        return True

    def reset(self, spec: TableSpec) -> None:
        """Replace the target with an empty table of its declared schema."""
        empty = self.spark.createDataFrame([], spec.schema)
        empty.write.mode("overwrite").parquet(self.path(spec))
        self._known.add(self.path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """The stored rows, read with the declared schema; an absent target reads as empty."""
        if not self.exists(spec):
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(self.path(spec))

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """Append by column name; a nullable column the rows lack is stored as NULL."""
        self._shape(df, spec).write.mode("append").parquet(self.path(spec))
        self._known.add(self.path(spec))

    def replace(self, df: DataFrame, spec: TableSpec, sort_by: list[str] | None = None) -> None:
        """Overwrite the target with ``df`` (which must not read the target itself)."""
        out = self._shape(df, spec)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("overwrite").parquet(self.path(spec))
        self._known.add(self.path(spec))

    def refresh(self, spec: TableSpec, loader: Callable[[], object]) -> DataFrame:
        """Rebuild a target from nothing, run ``loader`` and return the stored rows."""
        self.reset(spec)
        loader()
        return self.read(spec)

    @staticmethod
    def _shape(df: DataFrame, spec: TableSpec) -> DataFrame:
        present = set(df.columns)
        cols = []
        for f in spec.schema.fields:
            if f.name in present:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            elif f.nullable:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            else:
                raise ValueError(f"{spec.name}: rows lack required column {f.name}")
        return df.select(cols)

"""Table specs: the typed shape, key, string widths and label format of a target."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """What a warehouse target looks like and how its rows are checked.

    ``schema``     the stored columns and types (all nullable on Parquet; see ``required``)
    ``key``        the primary key columns (empty for a fact without key)
    ``widths``     string columns cut to a number of characters before storing
    ``required``   columns that must not be NULL
    ``label``      (caption, column) pairs that describe a row in error reports
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    label: tuple[tuple[str, str], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str):
        return self.schema[column].dataType

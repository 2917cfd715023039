"""Column functions: native Spark expressions, no UDFs."""

from starloom.functions.columns import (
    conform,
    cut,
    fits_decimal,
    fold_text,
    project,
    row_label,
    shift_months,
    with_defaults,
    with_period,
)

__all__ = [
    "conform", "cut", "fits_decimal", "fold_text", "project", "row_label",
    "shift_months", "with_defaults", "with_period",
]

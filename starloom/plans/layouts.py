"""The rental table in its two access layouts, and reads that go through them.

A read uses the layout its warehouse holds, and writes it first where there is none.
Writing a layout again brings it up to date with the sources.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.context import Run
from starloom.sources.layout import bucket_count, layout_by_date, layout_by_key, open_key_layout, read_by_date
from starloom.sources.schemas import SOURCE_SCHEMAS

BY_DATE = "rental_by_date"
CURRENT_BY_CUSTOMER = "current_rental_by_customer"


def _table(run: Run, name: str) -> str:
    """The catalog name of a layout of this warehouse."""
    return f"{name}_{hashlib.sha256(run.wh.root.encode()).hexdigest()[:16]}"


def layout_rental_by_date(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every rental row, unchanged, rewritten in date order for date-range and item access."""
    run = Run.start(spark, source_dir, "rental_by_date", warehouse)
    return layout_by_date(run.src.rental, run.wh.path(BY_DATE))


def layout_rental_by_customer(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                              buckets: int | None = None) -> DataFrame:
    """Every rental row, unchanged, rewritten bucketed by customer and sorted by customer and rental."""
    run = Run.start(spark, source_dir, "rental_by_customer", warehouse)
    return layout_by_key(run.src.rental, _table(run, "rental_by_customer"), "customer_id", "rental_id", buckets,
                         path=run.wh.path("rental_by_customer"))


def rentals_dated(run: Run, start: Column, until: Column) -> DataFrame:
    """The rental rows dated in [``start``, ``until``), from the date layout."""
    if not run.wh.exists(BY_DATE):
        layout_by_date(run.src.rental, run.wh.path(BY_DATE))
    return read_by_date(run.spark, run.wh.path(BY_DATE), SOURCE_SCHEMAS["rental"], start=start, until=until)


def current_rentals_of(run: Run, customer: int, buckets: int | None = None) -> DataFrame:
    """One customer's current rentals, from a layout of current rentals by customer.

    The layout holds current rentals, not versions: an earlier version may name
    another customer, so a bucket of versions would not tell which one counts.
    """
    buckets = buckets or bucket_count(run.spark)
    name = f"{CURRENT_BY_CUSTOMER}_{buckets}"
    place = _table(run, name), run.wh.path(name)
    if run.wh.exists(name):
        stored = open_key_layout(run.spark, place[0], SOURCE_SCHEMAS["rental"], "customer_id", "rental_id", buckets, place[1])
    else:
        stored = layout_by_key(run.current_rentals(), place[0], "customer_id", "rental_id", buckets, path=place[1])
    return stored.filter(F.col("customer_id") == F.lit(customer))

"""Shared setup of the jobs: the sources of one folder and a fresh warehouse for the run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.versions import current_rentals
from starloom.plans.model import CATEGORY_LOAD
from starloom.plans.warehouse import load_dimension, load_time
from starloom.session import new_work_dir
from starloom.sources.reader import Sources
from starloom.sources.tables import Warehouse


@dataclass
class Run:
    """One job run: sources read from ``source_dir`` and a warehouse in a fresh folder."""

    spark: SparkSession
    src: Sources
    wh: Warehouse

    @classmethod
    def start(cls, spark: SparkSession, source_dir: str, purpose: str, warehouse: str | None = None) -> "Run":
        root = warehouse or new_work_dir(spark, purpose)
        return cls(spark, Sources(spark, source_dir), Warehouse(spark, root))

    def current_rentals(self) -> DataFrame:
        return current_rentals(self.src.rental)

    def first_calendar_and_categories(self) -> tuple[DataFrame, DataFrame]:
        """dim_time and dim_category as their first loads on empty targets leave them."""
        cal = load_time(self.wh, self.src.read("rental", ["rental_date"])).table
        cat = load_dimension(self.wh, self.src.category, CATEGORY_LOAD).table
        return cal, cat

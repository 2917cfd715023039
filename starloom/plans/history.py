"""A dimension that keeps every version of a row with the time it was valid.

The insert-only dimensions keep the first name an id was loaded with. Here a load
closes the version that a later row replaces, and fits late rows in between, so the
table depends only on the rows seen, never on how they were split into loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import cut
from starloom.plans.context import Run
from starloom.session import new_work_dir
from starloom.sources.tables import Warehouse
from starloom.spec import TableSpec
from starloom.types import BOOL, INT, LONG, STRING, TS, schema

# Rows are stored by ranges of ids, so that a load rewrites only the ranges in which a version changed.
IDS_PER_RANGE = 100_000

DIM_ACTOR_HISTORY = TableSpec(
    "dim_actor_history",
    schema(("actor_id", LONG), ("version_no", INT), ("first_name", STRING), ("valid_from", TS), ("valid_to", TS),
           ("is_current", BOOL), ("id_range", LONG)),
    key=("actor_id", "version_no"), widths={"first_name": 25}, required=("actor_id", "first_name", "valid_from"),
)


def versions_of(names: DataFrame) -> DataFrame:
    """Numbered versions with their validity from rows of (actor_id, first_name, valid_from).

    Of rows with one id and time the smallest name counts; a row that repeats the
    name before it starts no version. Re-sent rows combine before the shuffle, so
    the window over an id sorts only its distinct times.
    """
    once = names.groupBy("actor_id", "valid_from").agg(F.min("first_name").alias("first_name"))
    by_time = Window.partitionBy("actor_id").orderBy("valid_from")
    starts = once.withColumn("_last", F.lag("first_name").over(by_time)).filter(~F.col("first_name").eqNullSafe(F.col("_last")))
    ends = F.lead("valid_from").over(by_time)
    return starts.select("actor_id", F.row_number().over(by_time).alias("version_no"), "first_name", "valid_from",
                         ends.alias("valid_to"), ends.isNull().alias("is_current"))


def load_actor_history(wh: Warehouse, actor: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Bring the stored versions up to date with the rows of ``actor`` and return them.

    Rows without an id, name or time are left out. The new versions are written to
    a work folder first, then the id ranges in which some version is new or changed
    replace the stored ones; a repeated load replaces nothing. An interrupted load
    is repaired by repeating it.
    """
    spec, spark = DIM_ACTOR_HISTORY, wh.spark
    stored = wh.read(spec)
    seen = actor.select("actor_id", cut("first_name", spec.widths["first_name"]).alias("first_name"), F.col("last_update").alias("valid_from")).dropna()
    work = new_work_dir(spark, "actor_history")
    versions_of(seen.unionByName(stored.select("actor_id", "first_name", "valid_from"))).withColumn(
        "id_range", F.floor(F.col("actor_id") / F.lit(ids_per_range)).cast("long")).write.parquet(f"{work}/versions")
    versions = spark.read.schema(spec.schema).parquet(f"{work}/versions")
    held = stored.select(*(F.col(c).alias(f"_{c}") for c in spec.columns))
    unchanged = F.col("actor_id") == F.col("_actor_id")
    for c in ("version_no", "first_name", "valid_from", "valid_to"):
        unchanged = unchanged & F.col(c).eqNullSafe(F.col(f"_{c}"))
    touched = versions.join(held, unchanged, "left_anti").select("id_range").distinct()
    touched.write.parquet(f"{work}/touched")
    touched = spark.read.schema("id_range bigint").parquet(f"{work}/touched")
    (versions.join(touched, "id_range", "left_semi").repartitionByRange("id_range", "actor_id").sortWithinPartitions("actor_id", "version_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(wh.path(spec)))
    return wh.read(spec).drop("id_range")


FIRST_EXTRACT_UNTIL = "2007-01-01 00:00:00"


def dim_actor_history(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                      first_until: str = FIRST_EXTRACT_UNTIL) -> DataFrame:
    """The actor dimension with all versions of a name, after a load of an earlier extract and one of all rows."""
    run = Run.start(spark, source_dir, "dim_actor_history", warehouse)
    load_actor_history(run.wh, run.src.actor.filter(F.col("last_update") < F.lit(first_until).cast("timestamp_ntz")))
    return load_actor_history(run.wh, run.src.actor)

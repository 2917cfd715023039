"""The stored fact beside its dimensions: what they can name, and a star in which nothing is left unnamed."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import cut, project, with_defaults
from starloom.operators.aggregates import count_matching
from starloom.operators.keys import new_rows, next_key
from starloom.operators.periods import filter_periods
from starloom.plans.context import Run
from starloom.plans.loads import stored_fact
from starloom.plans.model import (
    CATEGORY_LOAD, CUSTOMER_LOAD, DIM_TIME, FACT_KEYS, FACT_RENTAL, FILM_LOAD, STAFF_LOAD, KeyedDimension,
)
from starloom.plans.warehouse import fact_label, load_dimension

MONEY = "decimal(20,2)"
UNKNOWN = "Unknown"


# The dimensions whose keys the fact has. A dimension's key column, its name column after it, and the fact's key column agree.
LINKS = (FILM_LOAD, CATEGORY_LOAD, CUSTOMER_LOAD, STAFF_LOAD)


def stored_dimension(run: Run, link: KeyedDimension) -> DataFrame:
    """The dimension as the warehouse holds it, loaded first where there is none."""
    if not run.wh.exists(link.spec):
        load_dimension(run.wh, run.src.read(link.source), link)
    return run.wh.read(link.spec)


def month_measures(run: Run) -> tuple[Column, Column]:
    """Quantity and amount of a fact row that counts towards totals: one on a month row of the calendar, else NULL."""
    months = [int(r["time_id"]) for r in filter_periods(run.wh.read(DIM_TIME), "month").select("time_id").collect()]
    counts = F.col("time_id").isin(months)
    return F.when(counts, F.col("quantity")), F.when(counts, F.col("amount"))


def fact_dimension_coverage(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per dimension, the fact's month rows it can name, those without a key, and those whose key it lacks.

    Each group shows the label of its first fact row. The stored fact is only read; it
    meets all four dimensions in one pass. The possible groups are known, so each is an
    aggregate over all rows: no task sorts or keeps rows to find a group's first.
    """
    run = Run.start(spark, source_dir, "fact_dimension_coverage", warehouse)
    fact = stored_fact(run)
    quantity, _ = month_measures(run)
    keys = ["time_id", *FACT_KEYS]
    last = F.struct(*(x for k in keys for x in (F.col(k).isNull().alias(f"no_{k}"), F.col(k))))  # orders NULL keys last
    rows, tests = fact.filter(quantity.isNotNull()).withColumn("keys", last), []
    for link in LINKS:
        key, held = F.col(link.rule.key), F.col(f"_{link.spec.name}")
        rows = rows.join(project(stored_dimension(run, link), {f"_{link.spec.name}": link.rule.key}), key == held, "left")
        tests += [(link.spec.name, "no key", key.isNull()), (link.spec.name, "not stored", key.isNotNull() & held.isNull()), (link.spec.name, "named", held.isNotNull())]
    groups = F.array(*(F.struct(
        F.lit(dimension).alias("dimension"), F.lit(status).alias("status"), F.count(F.when(test, 1)).alias("fact_rows"),
        F.sum(F.when(test, F.col("quantity"))).cast("bigint").alias("quantity"), F.sum(F.when(test, F.col("amount"))).cast(MONEY).alias("amount"),
        F.min(F.when(test, F.col("keys"))).alias("first")) for dimension, status, test in tests))
    found = rows.agg(groups.alias("groups")).select(F.inline("groups")).filter(F.col("fact_rows") > 0)
    return fact_label(found.select("*", *(F.col(f"first.{k}").alias(k) for k in keys))).select(
        "dimension", "status", "fact_rows", "quantity", "amount", F.col("label").alias("first_label"))


def missing_members(run: Run, link: KeyedDimension, fact: DataFrame) -> DataFrame:
    """(key, name) of the keys that the fact uses and the dimension lacks, named by the source if it can."""
    used = fact.filter(F.col(link.rule.key).isNotNull()).select(F.col(link.rule.key).cast("long").alias("key")).distinct()
    absent = new_rows(used, project(stored_dimension(run, link), {"key": link.rule.key}), ["key"])
    source = project(run.src.read(link.source, [link.rule.key, link.spec.columns[1]]), {"key": link.rule.key, "name": cut(link.spec.columns[1], 25)})
    return with_defaults(absent.join(source.groupBy("key").agg(F.min("name").alias("name")), "key", "left"), {"name": UNKNOWN})


def unused_key(run: Run, link: KeyedDimension, fact: DataFrame) -> int:
    """A key above all that the dimension, its source or the fact uses."""
    tables = [(stored_dimension(run, link), link.rule.key), (run.src.read(link.source), link.rule.key), (fact, link.rule.key)]
    highest = reduce(DataFrame.union, (df.agg(F.max(key).cast("long").alias("key")) for df, key in tables))
    return next_key(highest, "key").first()["next_key"]


def complete_star(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write a star in which every fact key has its dimension row; return what each key stands for and sells.

    The completed tables stand beside the stored ones under ``complete_<name>``, so later loads
    still find new rows by what is truly stored. Keys that a dimension lacks get a row
    named by the source; the fact's NULL keys lead to one row named ``Unknown``.
    """
    run = Run.start(spark, source_dir, "complete_star", warehouse)
    fact = stored_fact(run)
    quantity, amount = month_measures(run)
    keys, report = {link.rule.key: unused_key(run, link, fact) for link in LINKS}, []
    for link in LINKS:
        own, key = link.spec, link.rule.key
        unknown = spark.createDataFrame([(keys[key], UNKNOWN)], "key long, name string")
        added = project(missing_members(run, link, fact).unionByName(unknown), {key: "key", own.columns[1]: "name"})
        spec, members = replace(own, name=f"complete_{own.name}"), stored_dimension(run, link).unionByName(added, allowMissingColumns=True)
        members = run.wh.refresh(spec, lambda members=members, spec=spec: run.wh.append(members, spec))
        stored = project(stored_dimension(run, link), {"stored_key": key})
        named = project(members, {"member_key": F.col(key).cast("long"), "name": own.columns[1]}).join(stored, F.col("member_key") == F.col("stored_key"), "left")
        sold = fact.groupBy(F.col(key).cast("long").alias("fact_key")).agg(F.sum(quantity).alias("quantity"), F.sum(amount).alias("amount"))
        sold = with_defaults(sold, {"quantity": 0, "amount": 0}).withColumn("at", F.coalesce("fact_key", F.lit(keys[key])))
        report.append(sold.join(named, F.col("at") == F.col("member_key")).select(
            F.lit(link.spec.name).alias("dimension"), "fact_key", "member_key", "name", F.col("stored_key").isNull().alias("added"),
            F.col("quantity").cast("bigint").alias("quantity"), F.col("amount").cast(MONEY).alias("amount")))
    spec = replace(FACT_RENTAL, name=f"complete_{FACT_RENTAL.name}")
    complete = run.wh.refresh(spec, lambda: run.wh.append(with_defaults(fact, keys), spec))
    unnamed = reduce(Column.__or__, (F.col(key).isNull() for key in keys))
    if count_matching(complete, unnamed).first()["matching"]:
        raise ValueError("the completed fact still has rows without a key")
    return reduce(DataFrame.unionByName, report)

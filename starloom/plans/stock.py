"""The chain's copies: rentals that overlap on one copy, what is out when a month closes, when a film is out of stock, and what each language sells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import with_defaults
from starloom.operators.aggregates import payment_totals
from starloom.operators.joins import join_details
from starloom.operators.keys import running_total
from starloom.operators.versions import distinct_payments
from starloom.plans.context import Run


def overlaps(rentals: DataFrame) -> DataFrame:
    """Rentals that start while earlier rentals of the same copy are still out, with their number as ``still_out``.

    A copy's rentals are never joined to one another: taking and returning a copy
    are events of +1 and -1, and their running total just before a rental starts
    is what is still out then. At one moment returns come first, then rentals by
    id. A rental returned no later than it began never holds its copy.
    """
    holds = F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date"))
    event = lambda at, starts, change: F.struct(at.alias("at"), F.lit(starts).alias("starts"), change.cast("long").alias("change"))
    taken = event(F.col("rental_date"), True, holds.cast("int"))
    brought = event(F.col("return_date"), False, F.lit(-1))
    events = rentals.filter(F.col("inventory_id").isNotNull() & F.col("rental_date").isNotNull()).select(
        "rental_id", "inventory_id", "customer_id",
        F.explode(F.when(holds & F.col("return_date").isNotNull(), F.array(taken, brought)).otherwise(F.array(taken))).alias("event"),
    ).select("*", "event.*").drop("event")
    out = running_total(events, ["inventory_id"], [F.col("at"), F.col("starts"), F.col("rental_id")], "change", "out")
    still = F.col("out") - F.col("change")
    return out.filter(F.col("starts") & (still > 0)).select(
        "rental_id", "inventory_id", "customer_id", F.col("at").alias("rental_date"), still.alias("still_out"))


def overlapping_item_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rentals that can't be right as recorded: their copy was still out on an earlier rental."""
    return overlaps(Run.start(spark, source_dir, "overlapping_item_rentals").current_rentals())


def store_month_end_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and month: copies rented out, brought back, and still out when the month closes.

    Events are counted per store and month first; the running total then goes over
    one row per month. Every store has a row for each month of the whole chain's
    rentals. Rentals of unknown items belong to the store NULL.
    """
    run = Run.start(spark, source_dir, "store_month_end_snapshot")
    rentals = run.current_rentals().filter(F.col("rental_date").isNotNull()).join(
        run.src.read("inventory", ["inventory_id", "store_id"]), "inventory_id", "left")
    count = lambda at, rented, returned: F.struct(F.trunc(at, "month").alias("month"), F.lit(rented).alias("rented"), F.lit(returned).alias("returned"))
    taken, brought = count(F.col("rental_date"), 1, 0), count(F.greatest("return_date", "rental_date"), 0, 1)
    both = F.when(F.col("return_date").isNull(), F.array(taken)).otherwise(F.array(taken, brought))
    monthly = rentals.select("store_id", F.explode(both).alias("event")).groupBy("store_id", "event.month").agg(
        F.sum("event.rented").alias("rented"), F.sum("event.returned").alias("returned"))
    edge = lambda pick: monthly.filter(F.col("rented") > 0).agg(pick("month")).scalar()
    months = F.explode(F.sequence(edge(F.min), edge(F.max), F.expr("interval 1 month"))).alias("month")
    calendar = monthly.select("store_id").distinct().select("store_id", months).withColumns(
        {"rented": F.lit(0), "returned": F.lit(0), "listed": F.lit(True)})
    filled = monthly.withColumn("listed", F.lit(False)).unionByName(calendar).groupBy("store_id", "month").agg(
        F.sum("rented").alias("rented"), F.sum("returned").alias("returned"), F.max("listed").alias("listed"))
    so_far = Window.partitionBy("store_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closed = filled.withColumn("still_out", F.sum(F.col("rented") - F.col("returned")).over(so_far))
    return closed.filter("listed").select("store_id", F.year("month").alias("year"), F.month("month").alias("month"), "rented", "returned", "still_out")


def held_times(rentals: DataFrame) -> DataFrame:
    """(inventory_id, start, end) for the times a rental holds its copy: until the copy is back, is rented
    again, or the last rental of all begins.

    A copy's next rental is sought among those of the same day, then in the first of
    the next day with any, so that a copy with very many rentals is many small groups.
    """
    dated = rentals.filter(F.col("inventory_id").isNotNull() & F.col("rental_date").isNotNull()).withColumn("day", F.to_date("rental_date"))
    days = dated.groupBy("inventory_id", "day").agg(F.min("rental_date").alias("first"))
    next_day = F.lead("first").over(Window.partitionBy("inventory_id").orderBy("day")).alias("next_day")
    same_day = F.lead("rental_date").over(Window.partitionBy("inventory_id", "day").orderBy("rental_date", "rental_id"))
    following = dated.withColumn("next", same_day).join(days.select("inventory_id", "day", next_day), ["inventory_id", "day"])
    last = rentals.agg(F.max("rental_date")).scalar()
    end = F.least("return_date", F.coalesce("next", "next_day"), last)
    return following.select("inventory_id", F.col("rental_date").alias("start"), end.alias("end")).filter("end > start")


def film_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and film: how often and how long every copy was rented out, to show where more copies are needed.

    Copies taken and brought back are summed for each moment, so that one that is rented again
    at once makes no break. A running total of them gives the copies that are out. A
    stockout is the moment when that reaches all copies and the next moment with a change.
    """
    run = Run.start(spark, source_dir, "film_stockouts")
    film = ["store_id", "film_id"]
    copies = run.src.read("inventory", ["inventory_id", *film]).filter(F.col("store_id").isNotNull())
    event = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).cast("long").alias("change"))
    events = held_times(run.current_rentals()).join(copies, "inventory_id").select(*film, F.explode(F.array(event("start", 1), event("end", -1))).alias("event"))
    changes = events.groupBy(*film, "event.at").agg(F.sum("event.change").alias("change")).filter("change <> 0")
    owned = copies.groupBy(*film).agg(F.count(F.lit(1)).alias("copies"))
    out = running_total(changes, film, [F.col("at")], "change", "out").join(owned, film)
    edges = out.filter("out = copies OR out - change = copies").withColumn("begins", (F.col("out") == F.col("copies")).cast("long"))
    numbered = running_total(edges.select(*film, "copies", "at", "begins"), film, [F.col("at")], "begins", "number")
    hours = F.expr("CAST(CAST(end - start AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double") / 3600
    each = numbered.groupBy(*film, "copies", "number").agg(F.min("at").alias("start"), F.max("at").alias("end")).withColumn("hours", hours)
    return each.groupBy(*film, "copies").agg(F.count(F.lit(1)).alias("stockouts"), F.sum("hours").alias("hours_out"), F.max("hours").alias("longest_hours"))


def language_supply_and_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film language: films, copies, rentals and revenue, to show what to buy.

    Rentals are summed per copy before copies meet films, so a popular title is few rows.
    """
    run = Run.start(spark, source_dir, "language_supply_and_demand")
    paid = payment_totals(distinct_payments(run.src.payment)).select("rental_id", "total")
    per_copy = run.current_rentals().select("rental_id", "inventory_id").join(paid, "rental_id", "left").groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("total").alias("revenue"))
    copies = run.src.read("inventory", ["inventory_id", "film_id"]).join(per_copy, "inventory_id", "left")
    per_film = join_details(run.src.read("film", ["film_id", "language_id"]), copies, ["film_id"]).groupBy("film_id", "language_id").agg(
        F.count("inventory_id").alias("copies"), F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"))
    stocked = per_film.groupBy("language_id").agg(
        F.count(F.lit(1)).alias("films"), F.sum("copies").alias("copies"), F.sum("rentals").alias("rentals"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    names = run.src.read("language", ["language_id", "name"])
    every = with_defaults(names.join(stocked, "language_id", "full"), {"films": 0, "copies": 0, "rentals": 0, "revenue": 0})
    per = F.when(F.col("copies") > 0, F.col("rentals") / F.col("copies")).cast("double")
    return every.select("language_id", "name", "films", "copies", "rentals", "revenue", per.alias("rentals_per_copy"))

"""Film recommendations learned from past rentals.

A film's score for a customer is its number of past rentals, times how much more the
customer rents films of its rating than others do, to a power. The power says how far
taste counts beside popularity. It is learned by hiding the latest months of the past
and finding which power would have recommended most of what was then rented.

No customer meets every film. Films that a customer has not rented are wanted from two
lists only: the most rented films of all, and those of each rating the customer has
rented. Ten more places than the customer has rented films from a list are enough, so
the work grows with the rentals.

Nearly every customer wants the first places of a list, so these are broadcast. All
that is offered to a customer is then compared in one task, and there are as many tasks
as the rentals need: what a task holds stays the same as the tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keys import number_rows
from starloom.plans.context import Run
from starloom.session import new_work_dir

PAST_UNTIL = "2008-01-01 00:00:00"
HIDDEN_DAYS = 90
POWERS = (0.0, 0.25, 0.5, 1.0)
STEADY = 20.0  # rentals of average taste that every customer counts as having made
EVERY_KIND = "*"
FIRST_PLACES = 1_000  # of each list, sent to all tasks
RENTED_PER_TASK = 50_000


def ranked_lists(rented: DataFrame) -> DataFrame:
    """(kind, place, film_id, own_kind, times) of each list: all films under EVERY_KIND, and the films of each kind."""
    times = rented.groupBy("film_id", "kind").agg(F.sum("times").alias("times"))
    listed = times.select("film_id", F.col("kind").alias("own_kind"), "times", F.explode(F.array(F.lit(EVERY_KIND), F.col("kind"))).alias("kind"))
    placed = number_rows(listed, [F.col("kind").asc(), F.col("times").desc(), F.col("film_id").asc()], "number", 0)
    before = placed.groupBy("kind").agg((F.min("number") - 1).alias("before"))
    return placed.join(before, "kind").select("kind", (F.col("number") - F.col("before")).alias("place"), "film_id", "own_kind", "times")


def on_their_places(wanted: DataFrame, lists: DataFrame) -> DataFrame:
    """The wanted places of each list with the films that stand there."""
    first = F.col("place") <= FIRST_PLACES
    near = wanted.filter(first).join(F.broadcast(lists.filter(first)), ["kind", "place"])
    return near.unionByName(wanted.filter(~first).join(lists.filter(~first), ["kind", "place"]))


def recommend(rented: DataFrame, powers: tuple[float, ...], top: int = 10, tasks: int | None = None) -> DataFrame:
    """(power, customer_id, rank_no, film_id): each customer's ``top`` films not rented yet, for each of ``powers``.

    ``rented`` has one row per customer_id and film_id, with the film's kind and the number of ``times``.
    ``tasks`` says how many tasks share the customers (default: as many as a shuffle has partitions).
    """
    lists = ranked_lists(rented)
    taste = rented.select("customer_id", "times", F.explode(F.array(F.lit(EVERY_KIND), F.col("kind"))).alias("kind")).groupBy("customer_id", "kind").agg(
        F.count(F.lit(1)).alias("films"), F.sum("times").alias("own"))
    usual = rented.groupBy("kind").agg(F.sum("times").alias("of_kind"))
    share = F.col("of_kind") / rented.agg(F.sum("times")).scalar()
    # a kind that a customer never rented has lift 1, so the list of all films covers it
    lift = F.when(F.col("of_kind").isNull(), 1.0).otherwise(1 + F.col("own") / (STEADY * share))
    wanted = taste.join(usual, "kind", "left").select(
        "customer_id", "kind", lift.alias("lift"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("films") + top)).alias("place"))
    offered = on_their_places(wanted, lists).select("customer_id", "film_id", "lift", "times", F.lit(False).alias("had"))
    had = rented.select("customer_id", "film_id", F.lit(None).cast("double").alias("lift"), F.lit(None).cast("long").alias("times"), F.lit(True).alias("had"))
    together = offered.unionByName(had)
    together = together.repartition(tasks, "customer_id") if tasks else together.repartition("customer_id")
    fresh = together.groupBy("customer_id", "film_id").agg(F.max("lift").alias("lift"), F.max("times").alias("times"), F.max("had").alias("had")).filter(~F.col("had"))
    scored = fresh.select("customer_id", "film_id", "lift", "times", F.explode(F.array(*(F.lit(float(p)) for p in powers))).alias("power")).withColumn(
        "score", F.col("times") * F.pow("lift", "power")).select("power", "customer_id", "film_id", "score")
    best = Window.partitionBy("power", "customer_id").orderBy(F.col("score").desc(), F.col("film_id").asc())
    return scored.withColumn("rank_no", F.row_number().over(best)).filter(F.col("rank_no") <= top).select("power", "customer_id", "rank_no", "film_id")


def tasks_for(rentals: DataFrame) -> int:
    """Enough tasks that none has the customers of many more than RENTED_PER_TASK rentals."""
    return max(int(rentals.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rentals.count() // RENTED_PER_TASK))


def counted(rentals: DataFrame) -> DataFrame:
    return rentals.groupBy("customer_id", "film_id", "kind").agg(F.count(F.lit(1)).alias("times"))


def learn_power(rentals: DataFrame, hidden_days: int = HIDDEN_DAYS, powers: tuple[float, ...] = POWERS) -> float:
    """The power that would have found most new films of the latest ``hidden_days``, from the rentals before them.

    Popularity alone (power 0) wins unless another finds more than chance explains, two standard deviations.
    """
    edge = F.timestamp_add("DAY", F.lit(-hidden_days), rentals.agg(F.max("rental_date")).scalar())
    early, late = counted(rentals.filter(F.col("rental_date") <= edge)), rentals.filter(F.col("rental_date") > edge)
    new = late.select("customer_id", "film_id").distinct()
    found = recommend(early, powers, tasks=tasks_for(rentals)).join(new, ["customer_id", "film_id"], "left_semi").groupBy("power").count()
    hits = {r["power"]: r["count"] for r in found.collect()}
    best = max(powers, key=lambda p: (hits.get(p, 0), -p))
    return best if hits.get(best, 0) > hits.get(0.0, 0) + 2 * hits.get(0.0, 0) ** 0.5 else 0.0


def film_recommendations(spark: SparkSession, source_dir: str, until: str = PAST_UNTIL, top: int = 10) -> DataFrame:
    """Ten films for each customer, best first, that the customer has not rented before ``until``."""
    run = Run.start(spark, source_dir, "film_recommendations")
    past = run.current_rentals().filter(F.col("customer_id").isNotNull() & (F.col("rental_date") < F.lit(until).cast("timestamp_ntz")))
    films = run.src.read("film", ["film_id", "rating"]).select("film_id", F.concat(F.lit("rated "), F.coalesce("rating", F.lit("nothing"))).alias("kind"))
    items = run.src.read("inventory", ["inventory_id", "film_id"]).join(films, "film_id")
    work = f"{new_work_dir(spark, 'recommendations')}/past"
    past.join(items, "inventory_id").select("customer_id", "film_id", "kind", "rental_date").write.parquet(work)
    rentals = spark.read.parquet(work)
    return recommend(counted(rentals), (learn_power(rentals),), top, tasks_for(rentals)).drop("power")

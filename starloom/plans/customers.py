"""Who brings the chain's revenue: customers ranked by what they paid, and sales by where they live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.aggregates import payment_totals
from starloom.operators.keys import number_rows
from starloom.operators.versions import distinct_payments
from starloom.plans.context import Run

MONEY = "decimal(20,2)"


def customer_totals(run: Run) -> DataFrame:
    """Current rentals and money received for them per customer_id; rentals without a customer form the NULL row."""
    rentals = run.current_rentals().select("rental_id", "customer_id")
    paid = payment_totals(distinct_payments(run.src.payment)).select("rental_id", "total")
    return rentals.join(paid, "rental_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY).alias("paid"))


def equal_groups(ranked: DataFrame, rank: str, groups: int, name: str) -> DataFrame:
    """``ranked`` with the number of its group: ``groups`` consecutive ones along ``rank`` (1, 2, ...), larger ones first."""
    rows = ranked.agg(F.count(F.lit(1))).scalar()
    small, larger = F.floor(rows / groups), rows % groups
    place = F.col(rank) - 1
    in_larger = larger * (small + 1)
    group = F.when(place < in_larger, F.floor(place / (small + 1))).otherwise(larger + F.floor((place - in_larger) / F.greatest(small, F.lit(1))))
    return ranked.withColumn(name, (group + 1).cast("int"))


def customer_value_deciles(spark: SparkSession, source_dir: str, groups: int = 10) -> DataFrame:
    """Customers in ten equal groups by total paid, with each group's share of rentals and revenue.

    Ranks come from range partitions and their row counts, so no task sorts all customers.
    """
    run = Run.start(spark, source_dir, "customer_value_deciles")
    customers = customer_totals(run).filter(F.col("customer_id").isNotNull())
    ranked = number_rows(customers, [F.col("paid").desc(), F.col("customer_id").asc()], "rank_no", 0)
    grouped = equal_groups(ranked, "rank_no", groups, "decile").groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("rentals").alias("rentals"), F.sum("paid").cast(MONEY).alias("paid"))

    def share(measure: str) -> F.Column:
        whole = F.sum(measure).over(Window.partitionBy())  # over one row a group
        return F.when(whole != 0, F.col(measure).cast("double") / whole.cast("double"))

    return grouped.select("decile", "customers", "rentals", "paid", share("rentals").alias("rental_share"), share("paid").alias("revenue_share"))


def sales_by_country_and_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, rentals and revenue per city, country and for the whole chain.

    Sales are summed per customer before any place is looked up. A customer lives in
    one city, so distinct customers of a country are a plain sum, and a busy customer
    is one row in the joins. Sales whose city or country is unknown stay in the
    totals under NULL.
    """
    run = Run.start(spark, source_dir, "sales_by_country_and_city")
    home = run.src.read("renter", ["customer_id", "address_id"]).dropDuplicates(["customer_id"])
    city, country = run.src.read("city", ["city_id", "city", "country_id"]), run.src.read("country", ["country_id", "country"])
    listed = F.col("country_id") == F.col("listed_id")
    places = city.join(country.withColumnRenamed("country_id", "listed_id"), listed, "left").select(
        "city_id", "city", F.col("listed_id").alias("country_id"), "country")
    homes = home.join(run.src.read("address", ["address_id", "city_id"]), "address_id").join(places, "city_id").drop("address_id")
    sales = customer_totals(run).join(homes, "customer_id", "left")
    levels = sales.groupingSets([["country_id", "country", "city_id", "city"], ["country_id", "country"], []], "country_id", "country", "city_id", "city").agg(
        F.when(F.grouping("city_id") == 0, "city").when(F.grouping("country_id") == 0, "country").otherwise("all").alias("level"),
        F.count("customer_id").alias("customers"), F.coalesce(F.sum("rentals"), F.lit(0)).alias("rentals"), F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("revenue"))
    return levels.select("level", "country_id", "country", "city_id", "city", "customers", "rentals", "revenue")

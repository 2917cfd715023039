"""The building blocks on small hand-made tables, odd rows included."""

import decimal

from pyspark.sql import functions as F

from starloom.functions.columns import conform, fits_decimal, project, row_label, shift_months, with_defaults, with_period
from starloom.operators.aggregates import aggregate_fact, count_matching
from starloom.operators.joins import join_details, lookup
from starloom.operators.keys import next_key
from starloom.operators.periods import (
    attach_periods,
    date_bounds,
    fill_empty_periods,
    filter_periods,
    month_series,
    year_series,
)
from starloom.plans.model import DIM_ACTOR, DIM_FILM
from tests.helpers import rows, ts

CAL = [(1, 2005, None), (2, 2006, None), (3, 2005, 5), (4, 2005, 6), (5, 2006, 1)]


def calendar(spark):
    return spark.createDataFrame(CAL, "time_id bigint, year int, month int")


def test_count_and_next_key(spark):
    df = spark.createDataFrame([(1,), (7,), (None,), (3,)], "k bigint")
    assert count_matching(df, F.col("k") > 2).first()["matching"] == 2
    assert next_key(df, "k").first()["next_key"] == 8
    assert next_key(df.filter("false"), "k").first()["next_key"] == 1


def test_project_and_defaults(spark):
    df = spark.createDataFrame([(1, None, None), (2, "b", decimal.Decimal("1.50"))],
                               "id bigint, name string, amount decimal(10,2)")
    out = with_defaults(project(df, {"key": "id", "label": F.upper("name"), "amount": "amount"}),
                        {"label": "?", "amount": 0})
    assert rows(out) == [(1, "?", decimal.Decimal("0.00")), (2, "B", decimal.Decimal("1.50"))]


def test_details_and_measures(spark):
    rentals = spark.createDataFrame([(1, 10), (2, 10), (3, None)], "rental_id bigint, customer_id bigint")
    pay = spark.createDataFrame([(1, decimal.Decimal("2.00")), (1, None), (2, decimal.Decimal("-1.00")), (9, None)],
                                "rental_id bigint, amount decimal(10,2)")
    joined = join_details(rentals, pay, ["rental_id"])
    assert joined.count() == 4  # rental 1 twice, 2 once, 3 alone; payment 9 explains no rental
    per_rental = pay.groupBy("rental_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("t"))
    measures = aggregate_fact(rentals.join(per_rental, "rental_id", "left"), ["customer_id"], "n", "t")
    assert rows(measures) == [(10, 3, decimal.Decimal("1.00")), (None, 1, decimal.Decimal("0.00"))]


def test_lookup_takes_the_key_from_the_looked_up_side(spark):
    items = spark.createDataFrame([(1, 5), (2, 99)], "inventory_id bigint, film_id bigint")
    films = spark.createDataFrame([(5, "A")], "film_id bigint, title string")
    out = lookup(items, films, {"film_id": "film_id"}, {"known_film": "film_id", "title": "title"})
    assert rows(out, ["inventory_id", "known_film", "title"]) == [(1, 5, "A"), (2, None, None)]


def test_series_and_bounds(spark):
    dates = spark.createDataFrame([(ts("2005-11-30 10:00:00"),), (None,), (ts("2006-01-31 09:00:00"),)],
                                  "d timestamp_ntz")
    bounds = date_bounds(dates, "d").select(F.col("lo"), F.col("hi"))
    assert rows(year_series(bounds), ["year"]) == [(2005,), (2006,)]
    # steps Nov 30, Dec 30, Jan 30, Feb 28 (day clamped, time kept); end is Feb 28 09:00, so Feb 28 10:00 is out
    assert rows(month_series(bounds), ["year", "month"]) == [(2005, 11), (2005, 12), (2006, 1)]
    empty = date_bounds(dates.filter("d IS NULL"), "d")
    assert rows(empty) == [(None, None)] and month_series(empty).count() == 0


def test_shift_months_keeps_time_and_clamps_the_day(spark):
    df = spark.createDataFrame([(ts("2005-01-31 23:59:59"),), (None,)], "d timestamp_ntz")
    got = rows(df.select(shift_months("d", 1).alias("s")))
    assert got == [(ts("2005-02-28 23:59:59"),), (None,)]


def test_periods_filter_attach_and_fill(spark):
    cal = calendar(spark)
    assert rows(filter_periods(cal, "year"), ["time_id"]) == [(1,), (2,)]
    assert rows(filter_periods(cal, "both", year=2005), ["time_id"]) == [(1,), (3,), (4,)]
    assert filter_periods(cal, "year", month=5).count() == 0
    events = spark.createDataFrame([(1, ts("2005-05-03 00:00:00")), (2, ts("2006-03-01 00:00:00")), (3, None)],
                                   "id bigint, d timestamp_ntz")
    # rental 2 falls in a month the calendar lacks, so it meets only its year row
    assert rows(attach_periods(events, cal, "d"), ["id", "time_id"]) == [(1, 1), (1, 3), (2, 2)]
    fact = spark.createDataFrame([(3, 7, 2)], "time_id bigint, film_id bigint, quantity int")
    filled = fill_empty_periods(fact, cal, {"quantity": 0})
    assert rows(filled, ["time_id", "film_id", "quantity"]) == [(1, None, 0), (2, None, 0), (3, 7, 2), (4, None, 0),
                                                               (5, None, 0)]


def test_with_period_labels_and_conform(spark):
    df = spark.createDataFrame([(7, None, ts("2005-05-24 22:53:30")), (None, "Ana", None)],
                               "actor_id bigint, first_name string, last_update timestamp_ntz")
    assert rows(with_period(df, "last_update"), ["year", "month"]) == [(2005, 5), (None, None)]
    labels = df.select(row_label([("ACTOR_ID", "actor_id"), ("FIRST_NAME", "first_name")]).alias("l"))
    assert rows(labels) == [("ACTOR_ID 7\r\nFIRST_NAME NULL",), ("ACTOR_ID NULL\r\nFIRST_NAME Ana",)]
    films = spark.createDataFrame([(1, "T" * 30, decimal.Decimal("99.99")), (2, "x", decimal.Decimal("-100.00"))],
                                  "film_id bigint, title string, rental_rate decimal(6,2)")
    fits = rows(films.select(fits_decimal("rental_rate", 4, 2).alias("ok")))
    assert fits == [(False,), (True,)]
    assert rows(conform(films.filter("film_id = 1"), DIM_FILM)) == [(1, "T" * 25, decimal.Decimal("99.99"))]
    assert DIM_ACTOR.columns == ["actor_id", "first_name", "last_update"]


def test_refresh_rebuilds_a_target(spark, warehouse):
    from tests.test_dimensions import actors

    warehouse.append(actors(spark, [(1, "Ana")]), DIM_ACTOR)
    out = warehouse.refresh(DIM_ACTOR, lambda: warehouse.append(actors(spark, [(2, "Bo")]), DIM_ACTOR))
    assert rows(out, ["actor_id", "first_name"]) == [(2, "Bo")]


def test_current_rentals_where_checks_the_current_version(spark):
    from starloom.operators.versions import current_rentals_where

    t1, t2 = ts("2006-01-01 00:00:00"), ts("2006-02-01 00:00:00")
    # rental 1 moved from customer 5 to 6; rental 2 moved to customer 5; rental 3 has a NULL customer
    versions = spark.createDataFrame(
        [(1, t1, 10, 5, None, 1, t1), (1, t1, 10, 6, None, 1, t2), (2, t1, 11, 7, None, 1, t1),
         (2, t1, 11, 5, None, 1, t2), (2, t1, 11, 5, None, 1, t2), (3, t1, 12, None, None, 1, t1)],
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz")
    got = current_rentals_where(versions, F.col("customer_id") == 5)
    assert rows(got, ["rental_id", "customer_id"]) == [(2, 5)]

"""Overlapping rentals and month-end stock, against counting rental by rental."""

import datetime
import random

from pyspark.sql import functions as F

from starloom.operators.keys import running_total
from starloom.plans import stock
from tests.helpers import rows, ts, write_sources

RENTALS = "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, return_date timestamp_ntz"


def out_before(rentals):
    """(rental_id, still_out) by comparing every two rentals of a copy."""
    found = []
    for i, start, item, _, _ in rentals:
        if item is None or start is None:
            continue
        still = sum(
            it == item and s is not None and (s, j) < (start, i) and (back is None or (back > s and back > start)) for j, s, it, _, back in rentals)
        if still:
            found.append((i, still))
    return sorted(found)


def test_overlaps_equal_brute_force_with_one_busy_copy(spark):
    draw = random.Random(1)
    day = lambda n: ts("2005-01-01") + datetime.timedelta(days=n)
    made = []
    for i in range(900):
        start = draw.choice([None, *map(day, range(40))]) if i % 50 == 0 else day(draw.randrange(400))
        back = None if draw.random() < 0.05 or start is None else start + datetime.timedelta(days=draw.randrange(-2, 9))
        made.append((i, start, 7 if i < 600 else draw.choice([None, *range(20)]), i % 9, back))  # copy 7 has two thirds of the rows
    out = stock.overlaps(spark.createDataFrame(made, RENTALS).repartition(5))
    assert sorted((r.rental_id, r.still_out) for r in out.collect()) == out_before(made)
    assert stock.overlaps(spark.createDataFrame([], RENTALS)).count() == 0


def test_running_totals_continue_over_partitions(spark):
    values = [(None if i % 5 == 4 else "hot" if i % 5 else "b", i, i % 7 - 3) for i in range(500)]
    out = running_total(spark.createDataFrame(values, "k string, at int, v long"), ["k"], [F.col("at")], "v", "total").collect()
    expected, sums = {}, {}
    for k, at, v in values:
        expected[k, at] = sums[k] = sums.get(k, 0) + v
    assert {(r.k, r.at): r.total for r in out} == expected


def test_month_end_stock_follows_from_the_month_before(spark, tmp_path):
    rent = lambda i, item, start, back: {"rental_id": i, "inventory_id": item, "rental_date": start and ts(start), "return_date": back and ts(back), "last_update": ts("2006-01-01")}
    write_sources(spark, tmp_path, inventory=[{"inventory_id": 1, "store_id": 1}, {"inventory_id": 2, "store_id": None}], rental=[
        rent(1, 1, "2005-01-31", "2005-03-01"), rent(2, 1, "2005-01-05", None), rent(3, 9, "2005-04-02", "2005-01-01"),
        rent(4, 2, "2005-01-20", "2005-09-01"), rent(5, 1, None, "2005-02-01"), rent(6, None, "2005-01-20", "2005-01-21"),
    ])
    out = rows(stock.store_month_end_snapshot(spark, str(tmp_path)))
    assert out == [
        (1, 2005, 1, 2, 0, 2), (1, 2005, 2, 0, 0, 2), (1, 2005, 3, 0, 1, 1), (1, 2005, 4, 0, 0, 1),
        (None, 2005, 1, 2, 1, 1), (None, 2005, 2, 0, 0, 1), (None, 2005, 3, 0, 0, 1), (None, 2005, 4, 1, 1, 1),
    ]


def test_month_end_law_holds_on_whole_tables(spark, data_dir):
    still = {}
    for store, year, month, rented, returned, out in rows(stock.store_month_end_snapshot(spark, f"{data_dir}/sf0.001")):
        assert out == still.get(store, 0) + rented - returned
        still[store] = out
    assert still

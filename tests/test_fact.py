"""The fact load on a hand-worked case: grains, payments, bridge, lookups, zero rows, append mode."""

import decimal

import pytest

from starloom.plans import loads
from starloom.plans.model import DIM_CATEGORY, FACT_RENTAL
from starloom.plans.warehouse import load_fact, load_time
from starloom.session import checkpoint_root
from tests.helpers import files, rows, ts

D = decimal.Decimal


@pytest.fixture()
def case(spark):
    rental = spark.createDataFrame([
        (1, ts("2005-11-20 10:00:00"), 10, 100, None, 1, ts("2006-03-01 00:00:00")),
        (2, ts("2005-11-25 09:00:00"), 10, 100, None, 1, ts("2006-03-01 00:00:00")),
        (3, ts("2005-12-05 12:00:00"), 20, 101, None, 2, ts("2006-03-01 00:00:00")),
        (4, ts("2006-02-10 08:00:00"), 30, 100, None, 1, ts("2006-03-01 00:00:00")),
        (5, ts("2006-02-14 15:00:00"), 99, 101, None, 2, ts("2006-03-01 00:00:00")),
        (6, None, 10, 100, None, 1, ts("2006-03-01 00:00:00")),
    ], "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
       "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz")
    inventory = spark.createDataFrame([(10, 1, 1), (20, 2, 2), (30, 3, 1)],
                                      "inventory_id bigint, film_id bigint, store_id bigint")
    film = spark.createDataFrame([(1,), (2,), (3,)], "film_id bigint")
    category = spark.createDataFrame([(1, "A", None), (2, "B", None)],
                                     "category_id bigint, name string, last_update timestamp_ntz")
    bridge = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 8), (3, 9)], "film_id bigint, category_id bigint")
    payment = spark.createDataFrame([
        (1, 1, D("2.99")), (2, 1, D("1.00")), (3, 3, D("4.99")), (4, 4, D("0.99")), (5, 5, D("5.00")),
        (6, 6, D("7.00")), (7, None, D("9.99"))], "payment_id bigint, rental_id bigint, amount decimal(10,2)")
    return rental, payment, inventory, film, bridge, category


EXPECTED = [
    (1, 1, 1, 100, 1, 1, 10, 3, D("3.99")),
    (1, 2, 1, 101, 2, 2, 20, 1, D("4.99")),
    (1, 2, 2, 101, 2, 2, 20, 1, D("4.99")),
    (2, 3, None, 100, 1, 1, 30, 2, D("1.98")),
    (2, None, None, 101, 2, None, 99, 1, D("5.00")),
    (3, 1, 1, 100, 1, 1, 10, 3, D("3.99")),
    (4, 2, 1, 101, 2, 2, 20, 1, D("4.99")),
    (4, 2, 2, 101, 2, 2, 20, 1, D("4.99")),
    (5, None, None, None, None, None, None, 0, D("0.00")),
    (6, 3, None, 100, 1, 1, 30, 2, D("1.98")),
    (6, None, None, 101, 2, None, 99, 1, D("5.00")),
]


def _load(warehouse, case, mode="replace", film=None):
    rental, payment, inventory, films, bridge, category = case
    cal = load_time(warehouse, rental).table
    warehouse.append(category, DIM_CATEGORY)
    cat = warehouse.read(DIM_CATEGORY)
    return load_fact(warehouse, rental, payment, inventory, film if film is not None else films, bridge, cat, cal,
                     mode=mode).table


def test_calendar_of_the_case(spark, warehouse, case):
    cal = load_time(warehouse, case[0]).table
    assert rows(cal) == [(1, 2005, None), (2, 2006, None), (3, 2005, 11), (4, 2005, 12), (5, 2006, 1), (6, 2006, 2)]


def test_fact_rows(spark, warehouse, case):
    assert rows(_load(warehouse, case), FACT_RENTAL.columns) == rows(EXPECTED)


def test_missing_film_keeps_store(spark, warehouse, case):
    films = spark.createDataFrame([(2,), (3,)], "film_id bigint")
    fact = rows(_load(warehouse, case, film=films), FACT_RENTAL.columns)
    item10 = [r for r in fact if r[6] == 10]
    assert item10 and all(r[1] is None and r[2] is None and r[5] == 1 for r in item10)


def test_replace_is_idempotent_and_append_duplicates(spark, warehouse, case):
    _load(warehouse, case)
    assert _load(warehouse, case).count() == 11
    assert _load(warehouse, case, mode="append").count() == 22


def test_years_equal_sum_of_months(spark, warehouse, case):
    fact = rows(_load(warehouse, case), FACT_RENTAL.columns)
    year_of = {1: 2005, 2: 2006, 3: 2005, 4: 2005, 5: 2006, 6: 2006}
    for year_id, year in ((1, 2005), (2, 2006)):
        months = [r for r in fact if r[0] in (3, 4, 5, 6) and year_of[r[0]] == year]
        assert sum(r[7] for r in fact if r[0] == year_id) == sum(r[7] for r in months)
        assert sum(r[8] for r in fact if r[0] == year_id) == sum(r[8] for r in months)


def test_appending_the_fact_writes_each_row_once(spark, data_dir, tmp_path):
    root = checkpoint_root(spark)
    before = files(root)
    out = rows(loads.load_fact_rental_append(spark, f"{data_dir}/sf0.001", str(tmp_path / "wh")))
    assert files(root) == before  # no copy outside the warehouse
    once = rows(loads.load_fact_rental(spark, f"{data_dir}/sf0.001", str(tmp_path / "once")))
    assert out == sorted(once * 2, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))

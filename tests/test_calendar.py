"""Calendar generation: padding month, day drift, time of day, years without months, keys."""

import pytest
from pyspark.sql import functions as F

from starloom.plans.warehouse import load_time
from tests.helpers import ts

CASES = [
    ("no extra month", "2005-11-20 10:00:00", "2006-02-14 15:00:00", [2005, 2006],
     [(2005, 11), (2005, 12), (2006, 1), (2006, 2)]),
    ("extra month", "2005-05-10 00:00:00", "2005-06-20 00:00:00", [2005], [(2005, 5), (2005, 6), (2005, 7)]),
    ("time of day decides", "2005-05-10 08:00:00", "2005-05-10 09:00:00", [2005], [(2005, 5), (2005, 6)]),
    ("year without months", "2005-12-15 10:00:00", "2005-12-15 10:00:00", [2005, 2006], [(2005, 12)]),
    ("december, no extra year", "2005-11-20 00:00:00", "2005-12-10 00:00:00", [2005], [(2005, 11), (2005, 12)]),
    ("day drift", "2005-01-31 00:00:00", "2005-03-30 00:00:00", [2005],
     [(2005, 1), (2005, 2), (2005, 3), (2005, 4)]),
]


def rentals(spark, dates):
    return spark.createDataFrame([(ts(d) if d else None,) for d in dates], "rental_date timestamp_ntz")


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_first_load(spark, warehouse, case):
    _, lo, hi, years, months = case
    cal = load_time(warehouse, rentals(spark, [lo, hi])).table
    got = sorted((r.time_id, r.year, r.month) for r in cal.collect())
    expected = [(i + 1, y, None) for i, y in enumerate(years)]
    expected += [(len(years) + i + 1, y, m) for i, (y, m) in enumerate(months)]
    assert got == expected


def test_no_dates_adds_nothing(spark, warehouse):
    cal = load_time(warehouse, rentals(spark, [None, None])).table
    assert cal.count() == 0


def test_incremental_load_keeps_keys(spark, warehouse):
    load_time(warehouse, rentals(spark, ["2005-11-20 00:00:00", "2005-12-10 00:00:00"]))
    cal = load_time(warehouse, rentals(spark, ["2005-11-20 00:00:00", "2005-12-10 00:00:00",
                                               "2006-01-05 00:00:00"])).table
    got = sorted((r.time_id, r.year, r.month) for r in cal.collect())
    assert got == [(1, 2005, None), (2, 2005, 11), (3, 2005, 12), (4, 2006, None), (5, 2006, 1)]


def test_second_load_adds_nothing(spark, warehouse):
    df = rentals(spark, ["2005-01-31 00:00:00", "2005-03-30 00:00:00"])
    first = sorted(map(tuple, load_time(warehouse, df).table.collect()))
    again = sorted(map(tuple, load_time(warehouse, df).table.collect()))
    assert first == again


def test_calendar_steps_never_use_a_python_udf(spark):
    from starloom.operators.periods import calendar_periods, date_bounds

    plan = calendar_periods(date_bounds(rentals(spark, ["2005-01-31 00:00:00"]), "rental_date"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and F is not None

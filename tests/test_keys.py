"""Gap-free surrogate keys at any size, and the order they follow."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.keys import new_rows, number_rows


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=0, max_size=60, unique=True),
       st.integers(min_value=0, max_value=50))
def test_keys_are_consecutive_and_ordered(spark, values, start):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    keyed = sorted((r.v, r.k) for r in number_rows(df, [F.col("v").asc()], "k", start).collect())
    assert [k for _, k in keyed] == list(range(start + 1, start + 1 + len(values)))


def test_keys_follow_text_order_with_many_partitions(spark):
    words = [f"w{i:04d}" for i in range(500)][::-1]
    df = spark.createDataFrame([(w,) for w in words], "t string").repartition(7)
    got = [r.t for r in number_rows(df, [F.col("t").asc()], "k", 10).orderBy("k").collect()]
    assert got == sorted(words)


def test_null_safe_anti_join(spark):
    periods = spark.createDataFrame([(2005, None), (2005, 1), (2006, None)], "year int, month int")
    stored = spark.createDataFrame([(2005, None)], "year int, month int")
    got = sorted((r.year, r.month if r.month is not None else 0) for r in
                 new_rows(periods, stored, ["year", "month"], null_safe=True).collect())
    assert got == [(2005, 1), (2006, 0)]

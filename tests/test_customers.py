"""Customer groups of equal size, and sales that add up over the places customers live in."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans import customers
from tests.helpers import rows, ts, write_sources


@pytest.mark.parametrize("size", [0, 1, 9, 10, 11, 37])
def test_groups_differ_by_one_row_at_most(spark, size):
    ranked = spark.range(1, size + 1).toDF("rank_no")
    sizes = [r["count"] for r in customers.equal_groups(ranked, "rank_no", 10, "decile").groupBy("decile").count().orderBy("decile").collect()]
    assert sizes == [n for n in (size // 10 + (i < size % 10) for i in range(10)) if n]


def test_customers_who_paid_the_same_are_ranked_by_id(spark, tmp_path):
    rent = lambda i, customer: {"rental_id": i, "customer_id": customer, "last_update": ts("2006-01-01")}
    pay = lambda i, rental, amount: {"payment_id": i, "rental_id": rental, "amount": Decimal(amount) if amount else None}
    write_sources(spark, tmp_path, rental=[rent(i, i) for i in range(1, 12)] + [rent(20, 1), rent(21, None)],
                  payment=[pay(1, 5, "4.00"), pay(1, 5, "4.00"), pay(2, 21, "9.00"), pay(3, 7, None), pay(4, 99, "1.00")])
    out = rows(customers.customer_value_deciles(spark, str(tmp_path)))
    assert out[0] == (1, 2, 3, Decimal("4.00"), 0.25, 1.0)  # customers 5 and 1
    assert [r[:4] for r in out[1:]] == [(i, 1, 1, Decimal("0.00")) for i in range(2, 11)]


def test_shares_of_no_revenue_are_null(spark, tmp_path):
    write_sources(spark, tmp_path, rental=[{"rental_id": 1, "customer_id": 1}])
    assert rows(customers.customer_value_deciles(spark, str(tmp_path))) == [(1, 1, 1, Decimal("0.00"), 1.0, None)]


def test_every_level_adds_up_to_the_chain(spark, data_dir):
    sales = customers.sales_by_country_and_city(spark, f"{data_dir}/sf0.01")
    sums = sales.groupBy("level").agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"), F.sum("customers").alias("customers")).collect()
    assert len({tuple(r)[1:] for r in sums}) == 1 and len(sums) == 3


def test_sales_without_a_known_place_stay_in_the_totals(spark, tmp_path):
    write_sources(
        spark, tmp_path, rental=[{"rental_id": i, "customer_id": c} for i, c in enumerate([1, 1, 2, 3, 4, 99, None])],
        renter=[{"customer_id": c, "address_id": c} for c in (1, 2, 3, 4, 1)], address=[{"address_id": a, "city_id": c} for a, c in ((1, 10), (2, 11), (3, 12), (4, None))],
        city=[{"city_id": 10, "city": "Lima", "country_id": 5}, {"city_id": 11, "city": None, "country_id": 6}], country=[{"country_id": 5, "country": None}])
    out = customers.sales_by_country_and_city(spark, str(tmp_path)).select("level", "country_id", "city_id", "city", "customers", "rentals")
    assert rows(out) == [
        ("all", None, None, None, 5, 7), ("city", 5, 10, "Lima", 1, 2), ("city", None, 11, None, 1, 1), ("city", None, None, None, 3, 4),
        ("country", 5, None, None, 1, 2), ("country", None, None, None, 4, 5),
    ]

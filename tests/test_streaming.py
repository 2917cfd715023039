"""Streaming loads give the batch answer whatever the batching, and survive restarts."""

import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.versions import current_rentals, distinct_payments
from starloom.plans.context import Run
from starloom.plans.warehouse import build_fact
from starloom.streaming import fact as fact_stream
from starloom.streaming import jobs
from starloom.streaming.fact import stream_fact_rental
from tests.helpers import files, rows, ts, write_sources

TABLES = ["rental", "payment", "inventory", "film", "film_category", "category", "renter"]


@pytest.fixture(scope="module")
def feed_dir(spark, data_dir, tmp_path_factory):
    """The sf0.001 tables, with rental, payment and renter split into shuffled files (one micro-batch each)."""
    src = os.path.join(data_dir, "sf0.001")
    out = tmp_path_factory.mktemp("feeds")
    for t in TABLES:
        if t in ("rental", "payment", "renter"):
            df = spark.read.parquet(f"{src}/{t}.parquet").orderBy(F.rand(7))
            df.repartition(4).write.parquet(str(out / f"{t}.parquet"))
        else:
            shutil.copy(f"{src}/{t}.parquet", out / f"{t}.parquet")
    return str(out)


def test_current_rentals_any_batching(spark, feed_dir, tmp_path):
    got = jobs.stream_current_rentals(spark, feed_dir, work=str(tmp_path / "w"), max_files=1)
    want = current_rentals(spark.read.parquet(f"{feed_dir}/rental.parquet"))
    assert rows(got, want.columns) == rows(want)


def test_stored_current_rentals_take_only_greater_versions_after_a_restart(spark, tmp_path):
    work, schema = str(tmp_path / "w"), jobs.SOURCE_SCHEMAS["rental"]
    feeds = [
        [(1, ts("2005-01-10"), 1, 1, None, 1, ts("2005-01-10")), (2, ts("2005-01-11"), 2, 1, None, 1, ts("2005-03-01"))],
        [(1, ts("2005-01-10"), 1, 7, None, 1, ts("2005-01-20")), (2, ts("2005-01-11"), 2, 7, None, 1, ts("2005-02-01"))],
        [(3, ts("2005-01-12"), 3, 3, None, 1, None)],
        [],
    ]
    seen = []
    for versions in feeds:
        if versions:
            spark.createDataFrame(versions, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "rental.parquet"))
        got = jobs.stream_current_rentals(spark, str(tmp_path), work=work)
        seen.append({r.rental_id: r.customer_id for r in got.collect()})
        assert all("/w/current/batch_id=" in file for file in got.inputFiles())
    assert seen == [{1: 1, 2: 1}, {1: 7, 2: 1}, {1: 7, 2: 1, 3: 3}, {1: 7, 2: 1, 3: 3}]


def test_payment_dedup_across_batches(spark, feed_dir, tmp_path):
    got = jobs.stream_payment_dedup(spark, feed_dir, work=str(tmp_path / "w"), max_files=1)
    want = distinct_payments(spark.read.parquet(f"{feed_dir}/payment.parquet"))
    assert rows(got, want.columns) == rows(want)


def test_restart_consumes_nothing_twice(spark, feed_dir, tmp_path):
    work = str(tmp_path / "w")
    first = jobs.stream_monthly_payments(spark, feed_dir, work=work, max_files=2)
    again = jobs.stream_monthly_payments(spark, feed_dir, work=work, max_files=2)
    assert rows(first) == rows(again)
    pay = distinct_payments(spark.read.parquet(f"{feed_dir}/payment.parquet"))
    want = pay.groupBy(F.year("payment_date").alias("year"), F.month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
        F.sum(F.when(F.col("amount") < 0, 1).otherwise(0)).alias("refunds"))
    assert rows(first, ["year", "month", "payments", "amount", "refunds"]) == rows(want)


def test_fact_from_a_stream_equals_the_batch_fact(spark, feed_dir, tmp_path):
    got = stream_fact_rental(spark, feed_dir, work=str(tmp_path / "w"), max_files=1)
    run = Run.start(spark, feed_dir, "reference_fact", str(tmp_path / "ref"))
    cal, cat = run.first_calendar_and_categories()
    s = run.src
    want = build_fact(current_rentals(s.rental), s.payment, s.inventory, s.film, s.film_category, cat, cal,
                      period_columns=True)
    assert rows(got, want.columns) == rows(want)


def test_customer_stream_quarantines_bad_rows(spark, feed_dir, tmp_path):
    got = jobs.stream_dim_customer(spark, feed_dir, work=str(tmp_path / "w"), max_files=1)
    renter = spark.read.parquet(f"{feed_dir}/renter.parquet")
    good = renter.filter(F.col("customer_id").isNotNull() & F.col("first_name").isNotNull()
                         & F.col("last_update").isNotNull())
    assert got.count() == good.select("customer_id").distinct().count()
    assert got.select("customer_id").distinct().count() == got.count()


def test_calendar_stream_holds_the_batch_periods(spark, feed_dir, tmp_path):
    from starloom.plans.warehouse import load_time
    from starloom.sources.tables import Warehouse

    got = jobs.stream_dim_time(spark, feed_dir, work=str(tmp_path / "w"), max_files=1)
    rental = spark.read.parquet(f"{feed_dir}/rental.parquet").select("rental_date")
    want = load_time(Warehouse(spark, str(tmp_path / "ref")), rental).table
    assert rows(got, ["year", "month"]) == rows(want, ["year", "month"])
    assert sorted(r.time_id for r in got.collect()) == list(range(1, want.count() + 1))


def test_folders_are_read_by_uri_too(spark, feed_dir, tmp_path):
    plain = jobs.stream_payment_dedup(spark, feed_dir, work=str(tmp_path / "a"))
    by_uri = jobs.stream_payment_dedup(spark, f"file://{feed_dir}", work=str(tmp_path / "b"))
    assert plain.count() == by_uri.count() > 0


def test_months_between_two_batches_are_in_the_calendar(spark, tmp_path):
    work, schema = str(tmp_path / "w"), jobs.SOURCE_SCHEMAS["rental"]
    for name, day in (("winter", "2005-01-10"), ("summer", "2005-07-20")):
        row = (1, ts(day), 1, 1, None, 1, ts(day))
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "rental.parquet"))
        got = jobs.stream_dim_time(spark, str(tmp_path), work=work, max_files=1)
    assert {r.month for r in got.collect() if r.year == 2005} >= {None, 1, 2, 3, 4, 5, 6, 7}


def test_a_payment_that_comes_after_the_rentals_counts_at_the_next_run(spark, feed_dir, tmp_path):
    for table in TABLES:
        source = os.path.join(feed_dir, f"{table}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, tmp_path / f"{table}.parquet")
    total = lambda fact: fact.filter("month IS NOT NULL").agg(F.sum("amount")).first()[0]
    work = str(tmp_path / "w")
    before = total(stream_fact_rental(spark, str(tmp_path), work=work))
    payment = spark.read.parquet(str(tmp_path / "payment.parquet"))
    paid = payment.filter("rental_id IS NOT NULL").join(current_rentals(spark.read.parquet(f"{feed_dir}/rental.parquet")).filter("rental_date IS NOT NULL").select("rental_id"), "rental_id")
    late = paid.limit(1).withColumns({"payment_id": F.lit(10**9).cast("long"), "amount": F.lit(1000).cast("decimal(10,2)")})
    late.select(payment.columns).write.mode("append").parquet(str(tmp_path / "payment.parquet"))
    assert total(stream_fact_rental(spark, str(tmp_path), work=work)) >= before + 1000


def rental(i, day, item=1, version="2005-01-01", customer=1):
    return (i, ts(day), item, customer, None, 1, ts(version))


@pytest.fixture()
def small_chain(spark, tmp_path):
    """A folder of sources with one copy of one film, and a function that adds a file of rentals or payments."""
    write_sources(spark, tmp_path, inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}], film=[{"film_id": 1}])

    def add(table, *new):
        spark.createDataFrame(list(new), jobs.SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    return str(tmp_path), add


def months_rewritten(before, after):
    return {path.split("/")[-2] for path, _ in set(after.items()) ^ set(before.items())}


def test_a_restart_rewrites_only_the_months_a_new_file_touches(spark, small_chain, tmp_path):
    folder, add = small_chain
    run = lambda: {(r.year, r.month, r.customer_id): (r.quantity, r.amount) for r in stream_fact_rental(spark, folder, work=f"{tmp_path}/w").collect()}
    stored = lambda: files(f"{tmp_path}/w/fact_by_period")
    add("rental", *(rental(i, f"2005-0{i}-10") for i in range(1, 7)))
    run()
    before = stored()
    assert run()[2005, 3, 1] == (1, 0) and stored() == before  # nothing new, nothing written
    add("rental", rental(2, "2005-04-11", version="2005-05-01", customer=8))  # moves from February to April
    fact = run()
    assert fact[2005, 2, None] == (0, 0) and fact[2005, 4, 8] == (1, 0) and (2005, 2, 1) not in fact and fact[2005, None, 8] == (1, 0)
    assert months_rewritten(before, stored()) == {"month=2", "month=4", "month=__HIVE_DEFAULT_PARTITION__"}
    before = stored()
    add("payment", (1, 1, 1, 5, Decimal(7), ts("2005-09-01"), ts("2005-09-01")))
    assert run()[2005, 5, 1] == (1, 7)
    assert months_rewritten(before, stored()) == {"month=5", "month=__HIVE_DEFAULT_PARTITION__"}


def test_an_interrupted_update_is_done_again(spark, small_chain, tmp_path, monkeypatch):
    folder, add = small_chain
    add("rental", rental(1, "2005-01-10"), rental(2, "2005-02-10"))
    stream_fact_rental(spark, folder, work=f"{tmp_path}/w")
    add("rental", rental(1, "2005-01-10", version="2005-06-01", customer=5))
    store = fact_stream.PeriodFact.store
    monkeypatch.setattr(fact_stream.PeriodFact, "store", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stream_fact_rental(spark, folder, work=f"{tmp_path}/w")
    monkeypatch.setattr(fact_stream.PeriodFact, "store", store)
    fact = stream_fact_rental(spark, folder, work=f"{tmp_path}/w")
    assert {(r.month, r.customer_id) for r in fact.collect() if r.year == 2005 and r.quantity} == {(1, 5), (2, 1), (None, 5), (None, 1)}


def test_sources_are_opened_when_the_stream_has_ended(spark, small_chain, tmp_path, monkeypatch):
    folder, add = small_chain
    add("rental", rental(1, "2005-01-10"))

    def run_and_add(*stream):
        jobs.run_to_end(*stream)
        add("payment", (1, 1, 1, 1, Decimal(9), ts("2005-01-10"), ts("2005-01-10")))

    monkeypatch.setattr(fact_stream, "run_to_end", run_and_add)
    fact = stream_fact_rental(spark, folder, work=f"{tmp_path}/w").filter("month = 1").collect()
    assert [(r.quantity, r.amount) for r in fact] == [(1, 9)]

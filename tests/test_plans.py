"""Plan checks: filters reach the scan, no Python in the hot path, no shuffle keyed on year alone."""

import os
import re

from pyspark.sql import functions as F

from starloom.operators.versions import current_rentals
from starloom.plans import reports
from starloom.plans.context import Run
from starloom.plans.warehouse import build_fact
from tests.helpers import files, rows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_window_filter_reaches_the_scan(spark, data_dir):
    df = reports.rentals_in_date_window(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(rental_date), GreaterThanOrEqual(rental_date" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    from starloom.plans.audits import referential_integrity_report

    df = referential_integrity_report(spark, os.path.join(data_dir, "sf0.001"))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(df))
    assert scans and all(s.count(":") == 1 for s in scans)


def test_fact_plan_has_no_python_and_no_year_only_shuffle(spark, data_dir, tmp_path):
    run = Run.start(spark, os.path.join(data_dir, "sf0.001"), "plan", str(tmp_path / "wh"))
    cal, cat = run.first_calendar_and_categories()
    s = run.src
    fact = build_fact(current_rentals(s.rental), s.payment, s.inventory, s.film, s.film_category, cat, cal)
    text = plan_text(fact)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    assert not re.search(r"hashpartitioning\(year#\d+, \d+\)", text)
    assert "BroadcastHashJoin" in text


def test_current_version_reduction_is_one_aggregate(spark, data_dir):
    df = current_rentals(spark.read.parquet(os.path.join(data_dir, "sf0.001", "rental.parquet")))
    text = plan_text(df)
    assert text.count("Exchange") == 1 and "Window" not in text
    assert F is not None


def test_customer_layout_groups_without_a_shuffle(spark, data_dir):
    from starloom.plans.layouts import layout_rental_by_customer

    df = layout_rental_by_customer(spark, os.path.join(data_dir, "sf0.001"), buckets=4)
    text = plan_text(df.groupBy("customer_id").agg(F.count(F.lit(1))))
    assert "Exchange" not in text and "Bucketed: true" in text
    # rows are rebalanced on the bucket key first, so each bucket is written by few tasks
    assert len(df.inputFiles()) <= 8


def test_period_fact_write_spreads_a_month_over_tasks(spark, data_dir, tmp_path):
    from starloom.plans.refresh import PeriodFact

    fact = PeriodFact(spark, str(tmp_path / "fact"))
    rows = spark.range(4000).select(F.lit(2006).alias("year"), F.lit(3).alias("month"),
                                    *[F.col("id").alias(k) for k in ("film_id", "category_id", "customer_id",
                                                                     "staff_id", "store_id", "inventory_id")],
                                    F.lit(1).alias("quantity"), F.lit(1).cast("decimal(10,2)").alias("amount"))
    fact.write(rows, whole=True)
    assert len([f for f in os.listdir(tmp_path / "fact" / "year=2006" / "month=3") if f.endswith(".parquet")]) > 1


def test_date_layout_serves_date_range_reads(spark, data_dir):
    from starloom.plans.layouts import layout_rental_by_date

    df = layout_rental_by_date(spark, os.path.join(data_dir, "sf0.001"))
    window = df.filter((F.col("rental_date") >= F.lit("2005-06-01").cast("timestamp_ntz"))
                       & (F.col("rental_date") < F.lit("2005-07-01").cast("timestamp_ntz")))
    assert "PushedFilters: [IsNotNull(rental_date), GreaterThanOrEqual(rental_date" in plan_text(window)
    # files hold consecutive date ranges: each file's dates lie between its neighbours'
    spans = sorted((r["lo"], r["hi"]) for r in df.groupBy(F.input_file_name()).agg(
        F.min("rental_date").alias("lo"), F.max("rental_date").alias("hi")).collect() if r["lo"] is not None)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_date_window_opens_only_its_months(spark, data_dir, tmp_path):
    source, wh = os.path.join(data_dir, "sf0.001"), str(tmp_path / "wh")
    read = lambda *window: reports.rentals_in_date_window(spark, source, *window, warehouse=wh)
    december = read()
    before = files(wh)
    scanned = re.search(r"PartitionFilters: \[([^\n]*)\], PushedFilters", plan_text(december)).group(1)
    assert "stored_month" in scanned
    spring = read("2005-03-10 00:00:00", "2005-05-02 12:00:00")
    assert opened(spring) == {f"stored_month=2005-0{m}-01" for m in (3, 4, 5)}
    assert opened(december) <= {"stored_month=2007-12-01", "stored_month=2008-01-01"}
    raw = spark.read.parquet(f"{source}/rental.parquet").filter("rental_date >= '2005-03-10' AND rental_date < '2005-05-02 12:00:00'")
    assert rows(spring) == rows(raw) and files(wh) == before


def opened(df):
    """The folders of the files that a query's tasks read."""
    return {r[0].split("/")[-2] for r in df.select(F.input_file_name()).distinct().collect()}


def test_customer_history_reads_one_bucket(spark, data_dir, tmp_path):
    from starloom.plans.layouts import current_rentals_of

    source = os.path.join(data_dir, "sf0.001")
    run = Run.start(spark, source, "plan", str(tmp_path / "wh"))
    expected = rows(run.current_rentals().filter("customer_id = 5"))
    of_five = current_rentals_of(run, 5, buckets=4)
    assert rows(of_five) == expected != []
    before = files(run.wh.root)
    table = re.search(r"current_rental_by_customer_4_\w+", plan_text(of_five)).group()
    spark.sql(f"DROP TABLE {table}")  # as in a session whose catalog does not know the warehouse yet
    own = {r[0].rsplit("/", 1)[-1] for r in current_rentals_of(run, 5, buckets=4).select(F.input_file_name()).distinct().collect()}
    bucket = {re.search(r"_(\d{5})\.c000", name).group(1) for name in own}
    assert len(bucket) == 1 and files(run.wh.root) == before
    others = [path for path in before if f"_{min(bucket)}.c000" not in path]
    for path in others:  # damaged for this test: opening any other bucket would fail
        with open(path, "wb") as file:
            file.write(b"not a table")
    spark.catalog.refreshTable(table)
    assert others and rows(current_rentals_of(run, 5, buckets=4)) == expected

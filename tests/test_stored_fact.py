"""Reports read the stored fact; a refresh rewrites only what changed rows touch."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from starloom.plans import loads, reports
from starloom.plans.model import FACT_RENTAL, LOAD_REPORT, LOAD_STOPS
from starloom.plans.refresh import refresh_fact_changed_periods
from starloom.sources.tables import Warehouse
from tests.helpers import files, rows, ts, write_sources


def test_a_report_leaves_the_stored_fact_as_it_is(spark, data_dir, tmp_path):
    source, wh = os.path.join(data_dir, "sf0.001"), str(tmp_path / "wh")
    loads.load_fact_rental(spark, source, wh)
    before = files(f"{wh}/fact_rental")
    report = reports.monthly_category_report(spark, source, wh)
    assert rows(report) == rows(reports.monthly_category_report(spark, source))
    assert files(f"{wh}/fact_rental") == before
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(time_id" in plan or "PushedFilters: [IsNotNull(time_id), In(time_id" in plan


def test_fact_files_hold_consecutive_periods(spark, data_dir, tmp_path):
    wh = str(tmp_path / "wh")
    loads.load_fact_rental(spark, os.path.join(data_dir, "sf0.01"), wh)
    fact = Warehouse(spark, wh).read(FACT_RENTAL).filter("quantity > 0")
    spans = fact.groupBy(F.input_file_name()).agg(F.min("time_id").alias("lo"), F.max("time_id").alias("hi")).collect()
    spans = sorted((r["lo"], r["hi"]) for r in spans)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_a_refresh_keeps_the_files_of_other_months(spark, tmp_path):
    old, new = ts("2006-06-01"), ts("2007-06-01")
    rentals = [
        {"rental_id": 1, "rental_date": ts("2006-01-10"), "last_update": old},
        {"rental_id": 2, "rental_date": ts("2006-02-10"), "last_update": old},
        {"rental_id": 2, "rental_date": ts("2006-03-05"), "last_update": new},
        {"rental_id": 3, "rental_date": ts("2006-04-10"), "last_update": old},
    ]
    write_sources(spark, tmp_path, rental=rentals)
    wh = str(tmp_path / "wh")
    fact = refresh_fact_changed_periods(spark, str(tmp_path), warehouse=wh)
    got = {(r["year"], r["month"]): r["quantity"] for r in fact.groupBy("year", "month").agg(F.sum("quantity").alias("quantity")).collect()}
    assert got == {(2006, None): 3, (2006, 1): 1, (2006, 2): 0, (2006, 3): 1, (2006, 4): 1}
    written = {m: max(p.stat().st_mtime_ns for p in Path(f"{wh}/fact_by_period/year=2006/month={m}").glob("*.parquet")) for m in (1, 2, 3, 4)}
    assert max(written[1], written[4]) < min(written[2], written[3])


def test_a_refresh_of_empty_sources_gives_an_empty_fact(spark, tmp_path):
    write_sources(spark, tmp_path)
    assert refresh_fact_changed_periods(spark, str(tmp_path)).count() == 0


def test_a_rebuild_and_a_resumed_load_store_where_loads_stopped(spark, tmp_path):
    day, wh = ts("2005-01-01"), str(tmp_path / "wh")
    actors = [{"actor_id": 1, "first_name": "ANN", "last_update": day}, {"actor_id": 2, "last_update": day}, {"actor_id": 3, "first_name": "BEA", "last_update": day}]
    write_sources(spark, tmp_path, actor=actors)
    loads.rebuild_warehouse(spark, str(tmp_path), wh)
    report = {r["target"]: (r["added"], r["stop_label"]) for r in Warehouse(spark, wh).read(LOAD_REPORT).collect()}
    assert len(report) == 8 and report["dim_actor"] == (1, "ACTOR_ID 2\r\nFIRST_NAME NULL") and report["dim_film"] == (0, None)
    resumed = str(tmp_path / "resumed")
    assert loads.resume_load_after_stop(spark, str(tmp_path), resumed).count() == 2
    stops = [tuple(r) for r in Warehouse(spark, resumed).read(LOAD_STOPS).collect()]
    assert stops == [("dim_actor", 1, "ACTOR_ID 2\r\nFIRST_NAME NULL")]

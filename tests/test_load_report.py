"""What a load did can be read from the warehouse; a changed source is noticed."""

import pytest

from starloom.plans import loads
from starloom.plans.model import LOAD_REPORT
from starloom.sources.reader import SchemaMismatch, read_source
from starloom.sources.tables import Warehouse
from tests.helpers import ts


def test_each_load_reports_its_rows_and_where_it_stopped(spark, tmp_path):
    day, wh = ts("2005-01-01"), str(tmp_path / "wh")
    actors = [(1, "ANN", "LEE", day), (2, None, "FOX", day), (3, "BEA", "RAY", day)]
    spark.createDataFrame(actors, "actor_id long, first_name string, last_name string, last_update timestamp_ntz").write.parquet(str(tmp_path / "actor.parquet"))
    assert loads.load_dim_actor(spark, str(tmp_path), wh).count() == 1
    report = [tuple(r) for r in Warehouse(spark, wh).read(LOAD_REPORT).collect()]
    assert report == [("dim_actor", 1, "ACTOR_ID 2\r\nFIRST_NAME NULL")]


def test_a_dropped_column_fails_the_next_scan(spark, tmp_path):
    path = str(tmp_path / "category.parquet")
    whole = spark.createDataFrame([(1, "Drama", ts("2005-01-01"))], "category_id long, name string, last_update timestamp_ntz")
    whole.write.parquet(path)
    assert read_source(spark, str(tmp_path), "category").count() == 1
    whole.drop("name").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), "category")

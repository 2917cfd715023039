"""One-pass replays of batch-by-batch loads equal the loads called once per batch."""

from pyspark.sql import functions as F

from starloom.plans.loads import (
    replay_address_batches,
    replay_address_loads_by_day,
    replay_calendar_batches,
    replay_calendar_loads_by_month,
)
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.tables import Warehouse
from tests.helpers import rows, ts


def _write_source(spark, folder, table, data):
    schema = SOURCE_SCHEMAS[table]
    spark.createDataFrame(data, schema).write.parquet(f"{folder}/{table}.parquet")
    return spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")


def test_address_replay_by_day(spark, tmp_path):
    long_a, long_b = "9 " + "x" * 60, "9 " + "x" * 48 + "yy-differs-after-50"
    # made-up addresses over four days: repeats across days, case variants, a NULL, texts equal after the cut
    days = [("2006-02-15", "47 MySakila Drive"), ("2006-02-15", None), ("2006-02-15", "1 Main St"),
            ("2006-02-16", "1 main st"), ("2006-02-16", "47 MySakila Drive"), ("2006-02-16", long_a),
            ("2006-02-17", "0 Zero Road"), ("2006-02-17", long_b), ("2006-02-17", "1 Main St "),
            ("2006-03-01", "1 Main St"), ("2006-03-01", "AAA"), ("2006-03-01", "AAA")]
    data = [(i, text, None, "d", 1, None, None, ts(f"{day} 0{i % 10}:00:00")) for i, (day, text) in enumerate(days)]
    src = _write_source(spark, str(tmp_path / "src"), "address", data)
    one_pass = replay_address_loads_by_day(spark, str(tmp_path / "src"), warehouse=str(tmp_path / "wh1"))
    by_call = replay_address_batches(Warehouse(spark, str(tmp_path / "wh2")),
                                     src.withColumn("day", F.to_date("last_update")), "day")
    assert rows(one_pass) == rows(by_call)
    assert [r[0] for r in rows(one_pass)] == list(range(1, 8))


def test_calendar_replay_by_month(spark, tmp_path):
    # made-up rental dates: a month-end start (day drift), a gap month, a year change and a NULL date
    dates = ["2005-01-31 09:00:00", "2005-02-10 00:00:00", "2005-04-30 23:00:00", "2005-12-31 10:00:00",
             "2006-01-15 08:00:00", "2006-02-28 09:00:00", None]
    data = [(i, ts(d) if d else None, 1, 1, None, 1, ts("2006-03-01 00:00:00")) for i, d in enumerate(dates)]
    src = _write_source(spark, str(tmp_path / "src"), "rental", data)
    one_pass = replay_calendar_loads_by_month(spark, str(tmp_path / "src"), warehouse=str(tmp_path / "wh1"))
    by_call = replay_calendar_batches(Warehouse(spark, str(tmp_path / "wh2")),
                                      src.select("rental_date").filter(F.col("rental_date").isNotNull()))
    assert rows(one_pass) == rows(by_call)

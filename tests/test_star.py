"""What the stored fact's dimensions can name, computed again by DuckDB from the stored tables."""

import re

import duckdb
import pytest

from starloom.plans import loads, star
from tests.helpers import files, rows

LINKS = {"dim_film": ("film_id", "title"), "dim_category": ("category_id", "name"), "dim_customer": ("customer_id", "first_name"), "dim_staff": ("staff_id", "first_name")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_dir, tmp_path_factory):
    """A source folder, a warehouse loaded from it, and DuckDB views of the warehouse's tables."""
    source, root = f"{data_dir}/{request.param}", str(tmp_path_factory.mktemp("star"))
    loads.load_fact_rental(spark, source, root)
    covered = rows(star.fact_dimension_coverage(spark, source, root))
    con = duckdb.connect()
    for name in ("fact_rental", "dim_time", *LINKS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}/*.parquet', union_by_name = true)")
    con.execute("CREATE VIEW months AS SELECT * FROM fact_rental WHERE time_id IN (SELECT time_id FROM dim_time WHERE month IS NOT NULL)")
    return source, root, con, covered


def test_coverage_of_the_stored_fact(stored):
    _, _, con, covered = stored
    label = " || ', ".join(f"{c} ' || coalesce(CAST({k} AS VARCHAR), 'NULL')" for c, k in (
        ("FILM", "film_id"), ("CATEGORY", "category_id"), ("CUSTOMER", "customer_id"), ("STAFF", "staff_id"), ("STORE", "store_id"), ("INVENTORY", "inventory_id")))
    order = "time_id, film_id NULLS LAST, category_id NULLS LAST, customer_id NULLS LAST, staff_id NULLS LAST, store_id NULLS LAST, inventory_id NULLS LAST"
    expected = []
    for dimension, (key, _) in LINKS.items():
        expected += con.execute(f"""SELECT '{dimension}', CASE WHEN {key} IS NULL THEN 'no key' WHEN {key} IN (SELECT {key} FROM {dimension}) THEN 'named' ELSE 'not stored' END AS status,
            count(*), CAST(sum(quantity) AS BIGINT), CAST(sum(amount) AS DECIMAL(20,2)), first('TIME ' || time_id || ', {label} ORDER BY {order}) FROM months GROUP BY 2""").fetchall()
    assert covered == rows(expected)
    assert len({tuple(sum(r[i] for r in covered if r[0] == d) for i in (2, 3, 4)) for d in LINKS}) == 1


def test_coverage_sorts_no_rows_for_the_first_of_a_group(spark, stored):
    source, root, _, _ = stored
    plan = star.fact_dimension_coverage(spark, source, root)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate(key=[]" in plan and not re.search(r"SortAggregate\(key=\[[^\]]", plan)


def test_a_completed_star_names_every_key(spark, stored):
    source, root, con, _ = stored
    before = files(root)
    out = rows(star.complete_star(spark, source, root))
    assert {path: at for path, at in files(root).items() if "/complete_" not in path} == before  # stored tables stay as they are
    tables = {"dim_film": "film", "dim_category": "category", "dim_customer": "renter", "dim_staff": "staff"}
    for dimension, (key, name) in LINKS.items():
        own = {r[1]: r[2:] for r in out if r[0] == dimension}
        sold = con.execute(f"""SELECT f.{key}, coalesce((SELECT sum(quantity) FROM months m WHERE m.{key} IS NOT DISTINCT FROM f.{key}), 0),
            d.{key} IS NULL, coalesce(d.{name}, (SELECT min(substr({name}, 1, 25)) FROM read_parquet('{source}/{tables[dimension]}.parquet') s WHERE s.{key} = f.{key}), 'Unknown')
            FROM (SELECT DISTINCT {key} FROM fact_rental) f LEFT JOIN {dimension} d ON d.{key} = f.{key}""").fetchall()
        assert {k: (added, named, quantity) for k, quantity, added, named in sold} == {k: (v[2], v[1], v[3]) for k, v in own.items()}
        assert all(v[0] == k for k, v in own.items() if k is not None) and own[None][0] not in own
        members = con.execute(f"SELECT count(*), count(DISTINCT {key}), count({name}) FROM read_parquet('{root}/complete_{dimension}/*.parquet')").fetchall()[0]
        assert len(set(members)) == 1
        joined = f"SELECT count(*) FROM read_parquet('{root}/complete_fact_rental/*.parquet') JOIN read_parquet('{root}/complete_{dimension}/*.parquet') USING ({key})"
        assert con.execute(joined).fetchall() == con.execute("SELECT count(*) FROM fact_rental").fetchall()

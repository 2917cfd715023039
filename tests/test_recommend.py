"""Recommendations: never a film already rented, as good as popularity where taste is random, better where it is not."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom.plans import recommend
from tests.helpers import rows, ts

PAIRS = "customer_id long, film_id long, kind string, times long"


def best_by_hand(pairs, power, top):
    """Every customer's score for every film, without the lists."""
    times, kinds, seen, own = {}, {}, {}, {}
    for customer, film, kind, n in pairs:
        times[film], kinds[film] = times.get(film, 0) + n, kind
        seen.setdefault(customer, set()).add(film)
        own[customer, kind] = own.get((customer, kind), 0) + n
    total = sum(times.values())
    usual = {kind: sum(n for film, n in times.items() if kinds[film] == kind) / total for kind in kinds.values()}
    out = []
    for customer, rented in seen.items():
        lift = {kind: 1 + own.get((customer, kind), 0) / (recommend.STEADY * usual[kind]) for kind in usual}
        order = sorted((-times[f] * lift[kinds[f]] ** power, f) for f in times if f not in rented)
        out += [(power, customer, rank, film) for rank, (_, film) in enumerate(order[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("films", [12, 60])
def test_short_lists_hold_every_customers_best_films(spark, films):
    draw = random.Random(films)
    pairs = {}
    for _ in range(600):
        film = min(int(draw.expovariate(6 / films)), films - 1)
        pairs[draw.randrange(30), film] = draw.randrange(1, 4)
    made = [(customer, film, "abc"[film % 3], n) for (customer, film), n in pairs.items()] + [(99, film, "abc"[film % 3], 1) for film in range(films)]
    got = recommend.recommend(spark.createDataFrame(made, PAIRS), (0.0, 1.0), 10)
    assert sorted(map(tuple, got.collect())) == sorted(best_by_hand(made, 0.0, 10) + best_by_hand(made, 1.0, 10))
    assert got.filter("customer_id = 99").count() == 0  # has rented every film


def test_tasks_grow_with_the_rentals(spark, monkeypatch):
    monkeypatch.setattr(recommend, "RENTED_PER_TASK", 10)
    monkeypatch.setattr(recommend, "FIRST_PLACES", 5)  # so that most places are looked up, not broadcast
    draw = random.Random(8)
    made = [(customer, film, "ab"[film % 2], draw.randrange(1, 4)) for customer in range(12) for film in draw.sample(range(30), 9 + customer)]
    rented = spark.createDataFrame(made, PAIRS)
    tasks = recommend.tasks_for(rented)
    assert tasks == -(-len(made) // 10)
    assert sorted(map(tuple, recommend.recommend(rented, (1.0,), 10, tasks).collect())) == sorted(best_by_hand(made, 1.0, 10))


def test_taste_counts_where_customers_have_one(spark):
    draw = random.Random(3)
    made = []
    for customer in range(200):
        for day in range(1, 28):
            film = 2 * int(draw.triangular(0, 60, 0)) + (customer % 2 if draw.random() < 0.95 else draw.randrange(2))
            made.append((customer, film, "ab"[film % 2], ts(f"2006-01-{day:02}")))
    rentals = spark.createDataFrame(made, "customer_id long, film_id long, kind string, rental_date timestamp_ntz")
    assert recommend.learn_power(rentals, hidden_days=9) > 0
    shuffled = rentals.withColumn("kind", F.when(F.xxhash64("film_id") % 2 == 0, "a").otherwise("b"))
    assert recommend.learn_power(shuffled, hidden_days=9) == 0
    assert recommend.learn_power(rentals.limit(0)) == 0


def test_as_good_as_the_most_rented_films(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = recommend.film_recommendations(spark, folder).toPandas()
    con = duckdb.connect()
    con.execute("SET threads = 4")
    con.register("found", found)
    con.execute(f"""CREATE TABLE r AS SELECT DISTINCT ON (rental_id) customer_id AS c, film_id AS f, rental_date AS t
        FROM '{folder}/rental.parquet' LEFT JOIN '{folder}/inventory.parquet' USING (inventory_id)
        ORDER BY rental_id, rental.last_update DESC NULLS LAST, return_date DESC NULLS LAST, t DESC NULLS LAST""")
    con.execute(f"DELETE FROM r WHERE c IS NULL OR t IS NULL OR f IS NULL OR f NOT IN (SELECT film_id FROM '{folder}/film.parquet')")
    con.execute("CREATE TABLE seen AS SELECT DISTINCT c, f FROM r WHERE t < '2008-01-01'")
    con.execute("CREATE TABLE new AS SELECT DISTINCT c, f FROM r WHERE t >= '2008-01-01' AND c IN (SELECT c FROM seen) EXCEPT SELECT * FROM seen")
    con.execute("""CREATE TABLE popular AS SELECT c, f FROM (SELECT s.c, p.f, row_number() OVER (PARTITION BY s.c ORDER BY n DESC, p.f) AS k
        FROM (SELECT DISTINCT c FROM seen) s, (SELECT f, count(*) AS n FROM r WHERE t < '2008-01-01' GROUP BY f) p
        WHERE (s.c, p.f) NOT IN (SELECT (c, f) FROM seen)) WHERE k <= 10""")
    one = lambda sql: con.execute(sql).fetchall()[0][0]
    assert one("SELECT count(*) FROM found WHERE (customer_id, film_id) IN (SELECT (c, f) FROM seen)") == 0
    assert one("SELECT count(*) FROM found") == one("SELECT count(*) FROM popular")
    hits = one("SELECT count(*) FROM new WHERE (c, f) IN (SELECT (customer_id, film_id) FROM found)")
    assert hits >= 0.9 * one("SELECT count(*) FROM new WHERE (c, f) IN (SELECT (c, f) FROM popular)") > 0
    assert rows(found.groupby("customer_id")["rank_no"].agg(["min"]).drop_duplicates().itertuples(index=False)) == [(1,)]

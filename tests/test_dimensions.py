"""Insert-only dimension loads: new ids only, cuts, stops at bad rows, address keys and folding."""

import decimal

from starloom.plans.model import ACTOR_LOAD, DIM_ACTOR, DIM_ADDRESS, FILM_LOAD
from starloom.plans.warehouse import load_address, load_dimension, load_dimension_quarantined
from tests.helpers import rows, ts

T0 = ts("2006-02-15 04:34:33")


def actors(spark, data):
    return spark.createDataFrame([(i, n, T0) for i, n in data],
                                 "actor_id bigint, first_name string, last_update timestamp_ntz")


def test_insert_only(spark, warehouse):
    warehouse.append(actors(spark, [(1, "Ana"), (9, "Zoe")]), DIM_ACTOR)
    src = actors(spark, [(1, "Anna"), (2, "Bo")])
    r = load_dimension(warehouse, src, ACTOR_LOAD)
    assert rows(r.table, ["actor_id", "first_name"]) == [(1, "Ana"), (2, "Bo"), (9, "Zoe")]
    assert r.stop_label is None
    again = load_dimension(warehouse, src, ACTOR_LOAD)
    assert again.added == 0


def test_truncation(spark, warehouse):
    r = load_dimension(warehouse, actors(spark, [(1, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")]), ACTOR_LOAD)
    assert rows(r.table, ["first_name"]) == [("ABCDEFGHIJKLMNOPQRSTUVWXY",)]


def test_null_name_stops_the_load(spark, warehouse):
    r = load_dimension(warehouse, actors(spark, [(1, "Ana"), (2, None), (3, "Cy")]), ACTOR_LOAD)
    assert rows(r.table, ["actor_id", "first_name"]) == [(1, "Ana")]
    assert r.stop_label == "ACTOR_ID 2\r\nFIRST_NAME NULL"
    # a NULL stop repeats on the next call
    assert load_dimension(warehouse, actors(spark, [(1, "Ana"), (2, None), (3, "Cy")]), ACTOR_LOAD).added == 0


def test_repeated_key_stops_then_resumes(spark, warehouse):
    src = actors(spark, [(1, "Ana"), (2, "Bo"), (2, "Cy"), (3, "Di")])
    r = load_dimension(warehouse, src, ACTOR_LOAD)
    assert rows(r.table, ["actor_id", "first_name"]) == [(1, "Ana"), (2, "Bo")]
    assert r.stop_label == "ACTOR_ID 2\r\nFIRST_NAME Cy"
    r2 = load_dimension(warehouse, src, ACTOR_LOAD)
    assert rows(r2.table, ["actor_id", "first_name"]) == [(1, "Ana"), (2, "Bo"), (3, "Di")]


def test_exact_repeat_is_a_repeated_key(spark, warehouse):
    r = load_dimension(warehouse, actors(spark, [(1, "Ana"), (1, "Ana"), (2, "Bo")]), ACTOR_LOAD)
    assert rows(r.table, ["actor_id", "first_name"]) == [(1, "Ana")]
    assert r.stop_label == "ACTOR_ID 1\r\nFIRST_NAME Ana"


def test_film_rate_overflow(spark, warehouse):
    films = spark.createDataFrame([(1, "One", decimal.Decimal("99.99")), (2, "Two", decimal.Decimal("100.00"))],
                                  "film_id bigint, title string, rental_rate decimal(6,2)")
    r = load_dimension(warehouse, films, FILM_LOAD)
    assert rows(r.table, ["film_id", "rental_rate"]) == [(1, decimal.Decimal("99.99"))]
    assert r.stop_label == "FILM_ID 2\r\nTITLE Two"


def addresses(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "address string")


def test_address_keys(spark, warehouse):
    warehouse.append(spark.createDataFrame([(1, "Oak St")], "address_id int, address string"), DIM_ADDRESS)
    r = load_address(warehouse, addresses(spark, ["Pine St", "Elm St", "Elm St", "Oak St"]))
    assert rows(r.table) == [(1, "Oak St"), (2, "Elm St"), (3, "Pine St")]


def test_address_collation(spark, warehouse):
    warehouse.append(spark.createDataFrame([(1, "Oak St")], "address_id int, address string"), DIM_ADDRESS)
    assert load_address(warehouse, addresses(spark, ["OAK ST "])).added == 1


def test_address_folded(spark, warehouse):
    warehouse.append(spark.createDataFrame([(1, "Oak St")], "address_id int, address string"), DIM_ADDRESS)
    assert load_address(warehouse, addresses(spark, ["OAK ST "]), folded=True).added == 0


def test_long_address_loaded_once(spark, warehouse):
    text = "x" * 60
    load_address(warehouse, addresses(spark, [text]))
    r = load_address(warehouse, addresses(spark, [text]))
    assert rows(r.table) == [(1, "x" * 50)]


def test_null_address_is_reported_last(spark, warehouse):
    r = load_address(warehouse, addresses(spark, ["B", None, "A"]))
    assert rows(r.table) == [(1, "A"), (2, "B")]
    assert r.stop_label == "ADDRESS NULL"


def test_quarantine_keeps_every_good_row(spark, warehouse):
    src = actors(spark, [(1, "Ana"), (2, None), (2, "Bo"), (2, "Cy"), (3, "Di"), (3, "Di")])
    stored, q = load_dimension_quarantined(warehouse, src, ACTOR_LOAD)
    assert rows(stored, ["actor_id", "first_name"]) == [(1, "Ana"), (2, "Bo"), (3, "Di")]
    assert rows(q, ["key_value", "reason", "label"]) == rows([
        (2, "null", "ACTOR_ID 2\r\nFIRST_NAME NULL"),
        (2, "repeated key", "ACTOR_ID 2\r\nFIRST_NAME Cy"),
        (3, "repeated key", "ACTOR_ID 3\r\nFIRST_NAME Di"),
    ])


def _restart_until_complete(data):
    """The restarted actor load run call by call in plain Python: labels in call order and the final table."""
    def order(r):
        return tuple((v is None, v if v is not None else 0) for v in (r[0], r[1], r[2]))

    source, stored, labels = list(data), {}, []
    while True:
        seen, stop = set(), None
        for r in sorted((r for r in source if r[0] is None or r[0] not in stored), key=order):
            if None in r or r[0] in seen:
                stop = r
                break
            seen.add(r[0])
            stored[r[0]] = r
        if stop is None:
            return labels, stored
        name = "NULL" if stop[1] is None else stop[1][:25]
        labels.append(f"ACTOR_ID {'NULL' if stop[0] is None else stop[0]}\r\nFIRST_NAME {name}")
        source.remove(stop)


def test_stop_sequence_matches_calling_again_and_again(spark):
    from starloom.plans.loads import stop_sequence

    t1, t2 = ts("2006-02-15 04:34:33"), ts("2007-03-01 10:00:00")
    # made-up actors: a key with many rows (bad rows first, then copies), keys with only bad rows, NULL keys
    data = ([(7, None, t1)] * 3 + [(7, "Ann", None), (7, "Ann", t1), (7, "Ann", t1), (7, "Bob", t2), (7, "Cy", t1)]
            + [(3, None, t1), (3, None, t2), (None, "Nox", t1), (None, None, None)]
            + [(5, "Eve", t2), (5, "Eve", t1), (1, "Al", t1), (2, "B" * 30, t1), (2, "B" * 30, t1)])
    src = spark.createDataFrame(data, "actor_id bigint, first_name string, last_update timestamp_ntz")
    labels, final = _restart_until_complete(data)
    got = [r.label for r in stop_sequence(src, ACTOR_LOAD).orderBy("call_no").collect()]
    assert got == labels
    assert sorted(final) == [1, 2, 5, 7]

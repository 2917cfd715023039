"""The actor history depends on the rows seen, not on how loads split them."""

import random

import pytest

from starloom.plans.history import load_actor_history
from starloom.sources.tables import Warehouse
from tests.helpers import files, rows, ts

COLUMNS = "actor_id long, first_name string, last_name string, last_update timestamp_ntz"


def actors(spark, *changes):
    return spark.createDataFrame([(i, name, "X", ts(day) if day else None) for i, name, day in changes], COLUMNS)


def test_a_load_closes_the_version_it_replaces(spark, warehouse):
    load_actor_history(warehouse, actors(spark, (1, "Ana", "2005-01-01"), (2, "Bo", "2005-01-01")))
    out = load_actor_history(warehouse, actors(spark, (1, "Anna", "2006-01-01"), (1, "Anna", "2006-02-01")))
    assert rows(out) == [
        (1, 1, "Ana", ts("2005-01-01"), ts("2006-01-01"), False), (1, 2, "Anna", ts("2006-01-01"), None, True), (2, 1, "Bo", ts("2005-01-01"), None, True),
    ]


def test_odd_rows(spark, warehouse):
    long = "Maximiliana-Konstantina-Theodora"
    out = load_actor_history(warehouse, actors(
        spark, (1, None, "2005-01-01"), (None, "Ana", "2005-01-01"), (2, "Bo", None), (3, long, "2005-01-01"), (3, long + "!", "2005-01-02"),
        (4, "b", "2005-01-01"), (4, "a", "2005-01-01"), (4, "a", "2005-01-01"), (5, "a ", "2005-01-01"), (5, "A", "2005-01-02"),
    ))
    assert [(r[0], r[1], r[2]) for r in rows(out)] == [(3, 1, long[:25]), (4, 1, "a"), (5, 1, "a "), (5, 2, "A")]
    assert load_actor_history(warehouse, actors(spark)).count() == 4


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_into_loads_gives_the_same_table(spark, tmp_path, seed):
    draw = random.Random(seed)
    changes = [(draw.randrange(1, 30), draw.choice("abc"), f"200{draw.randrange(4, 8)}-0{draw.randrange(1, 6)}-01") for _ in range(150)]
    whole = rows(load_actor_history(Warehouse(spark, f"{tmp_path}/whole"), actors(spark, *changes)))
    parts = Warehouse(spark, f"{tmp_path}/parts")
    for seen in (40, 90, 150):  # each extract holds the rows of the one before, in no order of time
        out = load_actor_history(parts, actors(spark, *changes[:seen]), ids_per_range=10)
    assert rows(out) == whole


def test_only_ranges_with_a_changed_version_are_rewritten(spark, warehouse):
    first = [(i, "Ana", "2005-01-01") for i in (1, 2, 11, 25)]
    load_actor_history(warehouse, actors(spark, *first), ids_per_range=10)
    before = files(warehouse.root)
    load_actor_history(warehouse, actors(spark, *first), ids_per_range=10)
    assert files(warehouse.root) == before
    load_actor_history(warehouse, actors(spark, *first, (11, "Eva", "2006-01-01")), ids_per_range=10)
    now = files(warehouse.root)
    kept = {path for path in before if "id_range=1/" not in path}
    assert kept < set(before) and all(now.get(path) == before[path] for path in kept)

"""Properties of the insert-only load, against a plain-Python version of its stop rule."""

import shutil
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.plans.model import ACTOR_LOAD
from starloom.plans.warehouse import load_dimension
from starloom.sources.tables import Warehouse
from tests.helpers import rows, ts

TIMES = [ts("2006-02-15 04:34:33"), ts("2006-02-15 04:34:34")]
# made-up names: case and blank variants, a non-ASCII letter and one longer than the stored width
NAMES = ["Ana", "ana", "Bo", " Cy", "Zoë", "X" * 30]
ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.sampled_from(NAMES)),
                          st.one_of(st.none(), st.sampled_from(TIMES))), max_size=10)


def _order(r):
    return tuple((v is None, v if v is not None else 0) for v in r)


def _call(stored, source):
    """One call: new rows in load order up to the first bad one; returns (added rows, stop label)."""
    seen, added = set(), []
    for r in sorted((r for r in source if r[0] is None or r[0] not in stored), key=_order):
        if None in r or r[0] in seen:
            name = "NULL" if r[1] is None else r[1][:25]
            return added, f"ACTOR_ID {'NULL' if r[0] is None else r[0]}\r\nFIRST_NAME {name}"
        seen.add(r[0])
        added.append((r[0], r[1][:25], r[2]))
    return added, None


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=ROWS)
def test_two_calls_follow_the_stop_rule(spark, data):
    folder = tempfile.mkdtemp(prefix="starloom-load-")
    try:
        wh = Warehouse(spark, folder)
        src = spark.createDataFrame(data, "actor_id bigint, first_name string, last_update timestamp_ntz")
        stored = {}
        for _ in range(2):
            added, label = _call(stored, data)
            before = rows(wh.read(ACTOR_LOAD.spec))
            result = load_dimension(wh, src, ACTOR_LOAD)
            stored.update({r[0]: r for r in added})
            got = rows(result.table, ["actor_id", "first_name", "last_update"])
            assert got == rows(list(stored.values()))
            assert set(before) <= set(rows(result.table))
            assert result.stop_label == label
    finally:
        shutil.rmtree(folder)

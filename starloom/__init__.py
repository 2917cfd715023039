"""starloom: a star-schema warehouse toolkit for PySpark.

It turns the operational tables of a film-rental chain into dimensions, a
two-grain calendar and an aggregated rental fact, entirely as DataFrame
operations: insert-only dimension loads with surrogate keys, a calendar
generated from the data, a fact with zero rows for empty periods, load
validation, storage layouts, streaming variants and reports over the result.

Sub-packages:

* ``sources``    declared source schemas, validated reads, warehouse storage and layouts
* ``functions``  column-level helpers (string cuts, periods, month shifts, labels)
* ``operators``  reusable DataFrame operators (dedup, anti-joins, keys, periods, checks)
* ``plans``      the warehouse loads and the jobs and reports built on them
* ``streaming``  Structured Streaming versions of the loads
"""

__version__ = "0.1.0"

"""The rental warehouse's targets: schemas, keys, widths, and how each keyed load checks rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.columns import cut, fits_decimal, row_label
from starloom.operators.quality import LoadRule
from starloom.spec import TableSpec
from starloom.types import INT, LONG, STRING, TS, dec, schema


def _spec(name: str, cols: StructType, key: tuple[str, ...], widths: dict[str, int] | None = None,
          required: tuple[str, ...] = ()) -> TableSpec:
    return TableSpec(name, cols, key, widths or {}, required)


DIM_ACTOR = _spec("dim_actor", schema(("actor_id", LONG), ("first_name", STRING), ("last_update", TS)),
                  ("actor_id",), {"first_name": 25}, ("actor_id", "first_name", "last_update"))
DIM_CUSTOMER = _spec("dim_customer", schema(("customer_id", LONG), ("first_name", STRING), ("last_update", TS)),
                     ("customer_id",), {"first_name": 25}, ("customer_id", "first_name", "last_update"))
DIM_STAFF = _spec("dim_staff", schema(("staff_id", LONG), ("first_name", STRING), ("last_update", TS)),
                  ("staff_id",), {"first_name": 25}, ("staff_id", "first_name", "last_update"))
DIM_CATEGORY = _spec("dim_category", schema(("category_id", LONG), ("name", STRING), ("last_update", TS)),
                     ("category_id",), {"name": 25}, ("category_id", "name", "last_update"))
DIM_FILM = _spec("dim_film", schema(("film_id", LONG), ("title", STRING), ("rental_rate", dec(4, 2))),
                 ("film_id",), {"title": 25}, ("film_id", "title", "rental_rate"))
DIM_ADDRESS = _spec("dim_address", schema(("address_id", INT), ("address", STRING)), ("address_id",), {"address": 50},
                    ("address_id", "address"))
DIM_TIME = _spec("dim_time", schema(("time_id", LONG), ("year", INT), ("month", INT)), ("time_id",), {}, ("time_id", "year"))
FACT_RENTAL = _spec(
    "fact_rental",
    schema(("time_id", INT), ("film_id", LONG), ("category_id", LONG), ("customer_id", LONG), ("staff_id", LONG),
           ("store_id", LONG), ("inventory_id", LONG), ("quantity", INT), ("amount", dec(10, 2))),
    (), {}, ("time_id", "quantity", "amount"),
)

QUARANTINE = _spec("quarantine", schema(("table_name", STRING), ("key_value", LONG), ("reason", STRING), ("label", STRING)), ())

#: what each call of a dimension load did: the target, rows added, and the first bad row's label (NULL: it took all rows)
LOAD_REPORT = _spec("load_report", schema(("target", STRING), ("added", LONG), ("stop_label", STRING)), ())

#: the labels a load restarted after each bad row reports, numbered in call order
LOAD_STOPS = _spec("load_stops", schema(("target", STRING), ("call_no", LONG), ("label", STRING)), ("target", "call_no"))

FACT_KEYS = ("film_id", "category_id", "customer_id", "staff_id", "store_id", "inventory_id")

ALL_TARGETS = (DIM_ACTOR, DIM_CUSTOMER, DIM_STAFF, DIM_CATEGORY, DIM_FILM, DIM_ADDRESS, DIM_TIME, FACT_RENTAL)


@dataclass(frozen=True)
class KeyedDimension:
    """A dimension keyed by the source's own id: which source feeds it and how rows are checked."""

    spec: TableSpec
    source: str
    rule: LoadRule
    null_check: object
    range_check: object = None


def _label_for(spec: TableSpec):
    """Error label: each loaded column's upper-case name and value (strings cut), CR LF between."""
    def label(cols):
        return row_label([
            (name.upper(), cut(cols[name], spec.widths[name]) if name in spec.widths else cols[name])
            for name in spec.columns[:2]
        ])
    return label


def _keyed(spec: TableSpec, source: str, with_range: bool = False) -> KeyedDimension:
    key, values = spec.columns[0], tuple(spec.columns[1:])

    def null_check():
        cond = F.col(spec.columns[0]).isNull()
        for c in spec.columns[1:]:
            cond = cond | F.col(c).isNull()
        return cond

    def range_check():
        return F.col("rental_rate").isNotNull() & ~fits_decimal("rental_rate", 4, 2)

    def bad():
        return (null_check() | range_check()) if with_range else null_check()

    return KeyedDimension(spec, source, LoadRule(key, values, bad, _label_for(spec)), null_check,
                          range_check if with_range else None)


ACTOR_LOAD = _keyed(DIM_ACTOR, "actor")
CUSTOMER_LOAD = _keyed(DIM_CUSTOMER, "renter")
STAFF_LOAD = _keyed(DIM_STAFF, "staff")
CATEGORY_LOAD = _keyed(DIM_CATEGORY, "category")
FILM_LOAD = _keyed(DIM_FILM, "film", with_range=True)

KEYED_LOADS = (ACTOR_LOAD, CUSTOMER_LOAD, STAFF_LOAD, CATEGORY_LOAD, FILM_LOAD)

"""Declared schemas of the operational source tables.

Every column is nullable so that dirty input can be read and reported on;
the loads decide what a bad row is.
"""

from pyspark.sql.types import StructType

from starloom.types import BOOL, INT, LONG, STRING, TS, dec, schema, strings

# Source tables of the rental chain, as the operational database exports them.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "rental": schema(("rental_id", LONG), ("rental_date", TS), ("inventory_id", LONG), ("customer_id", LONG),
                     ("return_date", TS), ("staff_id", LONG), ("last_update", TS)),
    "payment": schema(("payment_id", LONG), ("customer_id", LONG), ("staff_id", LONG), ("rental_id", LONG),
                      ("amount", dec(10, 2)), ("payment_date", TS), ("last_update", TS)),
    "inventory": schema(("inventory_id", LONG), ("film_id", LONG), ("store_id", LONG), ("last_update", TS)),
    "film": schema(("film_id", LONG), ("title", STRING), ("description", STRING), ("release_year", INT),
                   ("language_id", LONG), ("rental_duration", INT), ("rental_rate", dec(6, 2)), ("length", INT),
                   ("replacement_cost", dec(5, 2)), ("rating", STRING), ("special_features", strings()),
                   ("last_update", TS)),
    "film_category": schema(("film_id", LONG), ("category_id", LONG), ("last_update", TS)),
    "category": schema(("category_id", LONG), ("name", STRING), ("last_update", TS)),
    "renter": schema(("customer_id", LONG), ("store_id", LONG), ("first_name", STRING), ("last_name", STRING),
                     ("email", STRING), ("address_id", LONG), ("active", BOOL), ("create_date", TS),
                     ("last_update", TS)),
    "address": schema(("address_id", LONG), ("address", STRING), ("address2", STRING), ("district", STRING),
                      ("city_id", LONG), ("postal_code", STRING), ("phone", STRING), ("last_update", TS)),
    "staff": schema(("staff_id", LONG), ("first_name", STRING), ("last_name", STRING), ("address_id", LONG),
                    ("email", STRING), ("store_id", LONG), ("active", BOOL), ("username", STRING),
                    ("last_update", TS)),
    "actor": schema(("actor_id", LONG), ("first_name", STRING), ("last_name", STRING), ("last_update", TS)),
}

# The feeds that the loads read and the audits check.
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Lists that only reports join; the loads neither read nor check them.
SOURCE_SCHEMAS |= {
    "city": schema(("city_id", LONG), ("city", STRING), ("country_id", LONG), ("last_update", TS)),
    "country": schema(("country_id", LONG), ("country", STRING), ("last_update", TS)),
    "language": schema(("language_id", LONG), ("name", STRING), ("last_update", TS)),
}

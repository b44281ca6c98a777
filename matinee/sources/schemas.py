"""Declared schemas, column defaults and constraints for every table."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

# Source extracts, delivered as <name>.parquet in the data directory.
EXTRACT_SCHEMAS = {
    "film": """film_id BIGINT NOT NULL, title STRING, cost BIGINT, release_year INT,
        studio_id BIGINT, genre_id BIGINT, popularity INT""",
    "actor": "actor_id BIGINT NOT NULL, actor_name STRING, birth_date DATE",
    "film_cast": "actor_id BIGINT, film_id BIGINT",
    "screening": """screening_id BIGINT NOT NULL, film_id BIGINT, cinema_id BIGINT NOT NULL,
        screening_date DATE""",
    "lookup_entry": """entry_id BIGINT NOT NULL, kind STRING NOT NULL, entry_name STRING,
        menu_id BIGINT, description STRING, volume INT""",
    "menu_entry": """menu_id BIGINT NOT NULL, kind STRING NOT NULL, item_id BIGINT NOT NULL,
        price BIGINT, units BIGINT""",
    "person": """person_id STRING NOT NULL, person_name STRING, gender STRING, birth_date DATE,
        is_client BOOLEAN NOT NULL, username STRING, password STRING, phone STRING""",
    "cart": "cart_id BIGINT NOT NULL, person_id STRING, restaurant_id BIGINT",
    "cart_item": "cart_id BIGINT, dish_id BIGINT, quantity BIGINT",
    "film_change": """seq BIGINT NOT NULL, changed_at TIMESTAMP_NTZ NOT NULL, op STRING NOT NULL,
        film_id BIGINT NOT NULL, old_title STRING, old_cost BIGINT, title STRING, cost BIGINT,
        release_year INT, studio_id BIGINT, genre_id BIGINT""",
    "screening_change": """seq BIGINT NOT NULL, changed_at TIMESTAMP_NTZ NOT NULL,
        op STRING NOT NULL, screening_id BIGINT NOT NULL, film_id BIGINT,
        cinema_id BIGINT NOT NULL, screening_date DATE""",
    "routine_call": """call_id BIGINT NOT NULL, called_at TIMESTAMP_NTZ NOT NULL,
        call_type STRING NOT NULL, title STRING, cost BIGINT, release_year INT,
        studio_name STRING, genre_name STRING, actor_name STRING, birth_text STRING,
        menu_id BIGINT, drink_name STRING, description STRING, volume INT, units BIGINT,
        price BIGINT, drink_id BIGINT, restaurant_name STRING, person_id STRING,
        username STRING, password STRING, phone STRING, invoice_date DATE""",
    "booked_invoice": """invoice_id BIGINT NOT NULL, person_id STRING, invoice_date DATE,
        total BIGINT""",
    "booked_line": "invoice_id BIGINT, dish_id BIGINT, restaurant_id BIGINT, quantity BIGINT",
    "stock_movement": """movement_id BIGINT NOT NULL, moved_on DATE, reason STRING NOT NULL,
        menu_id BIGINT, dish_id BIGINT, units BIGINT, invoice_id BIGINT""",
}

# Lookup tables, delivered together in lookup_entry with its kind column as the discriminator.
LOOKUP_SCHEMAS = {
    "genre": "genre_id BIGINT NOT NULL, genre_name STRING",
    "studio": "studio_id BIGINT NOT NULL, studio_name STRING",
    "restaurant": "restaurant_id BIGINT NOT NULL, restaurant_name STRING, menu_id BIGINT",
    "menu": "menu_id BIGINT NOT NULL",
    "drink": "drink_id BIGINT NOT NULL, drink_name STRING, description STRING, volume INT",
}

# Derived from the person rows where is_client is true.
CLIENT_SCHEMA = (
    "person_id STRING NOT NULL, username STRING, password STRING, phone STRING"
)

# Tables whose writes record row images, and the columns that locate an image in the change log.
CHANGE_IMAGE_TABLES = {"film": "film_image", "screening": "screening_image"}
IMAGE_METADATA_COLUMNS = """release BIGINT NOT NULL, write_no INT NOT NULL, cause STRING NOT NULL,
    seq BIGINT, side STRING NOT NULL"""

# Tables that are empty until a job writes to them.
LEDGER_SCHEMAS = {
    **{
        log_name: f"{IMAGE_METADATA_COLUMNS}, {EXTRACT_SCHEMAS[table]}"
        for table, log_name in CHANGE_IMAGE_TABLES.items()
    },
    "cost_log": """log_id BIGINT NOT NULL, seq BIGINT, film_id BIGINT, title STRING,
        changed_at TIMESTAMP_NTZ, action STRING NOT NULL, old_cost BIGINT, new_cost BIGINT,
        popularity INT, cause STRING, release BIGINT""",
    "invoice": """invoice_id BIGINT NOT NULL, person_id STRING NOT NULL, invoice_date DATE,
        restaurant_id BIGINT NOT NULL, total BIGINT NOT NULL""",
    "invoice_line": """invoice_id BIGINT NOT NULL, dish_id BIGINT NOT NULL,
        restaurant_id BIGINT NOT NULL, quantity BIGINT NOT NULL""",
    "stock_claim": """batch BIGINT NOT NULL, call_id BIGINT NOT NULL, menu_id BIGINT NOT NULL,
        dish_id BIGINT NOT NULL, units BIGINT, quantity DECIMAL(38, 0) NOT NULL,
        total DECIMAL(38, 0), invoice_id BIGINT""",
    "rerated_film": "film_id BIGINT NOT NULL, popularity INT",
    "rerating": """film_id BIGINT NOT NULL, removed BIGINT, screenings BIGINT, old_popularity INT,
        popularity INT, log_id BIGINT NOT NULL""",
    "change_rerating": """log_id BIGINT NOT NULL, seq BIGINT, film_id BIGINT NOT NULL,
        screenings BIGINT, old_popularity INT, popularity INT""",
    "film_call_answer": """call_id BIGINT NOT NULL, call_type STRING NOT NULL, code INT,
        films BIGINT, mean_cost BIGINT""",
    "late_row": "journal STRING NOT NULL, id BIGINT NOT NULL, highest_served BIGINT NOT NULL",
    "checkout_run": """run_date DATE NOT NULL, new_clients BIGINT, invoices BIGINT,
        revenue BIGINT, invoices_so_far BIGINT, carts_left BIGINT""",
    "film_version": "film_id BIGINT NOT NULL, last_seq BIGINT NOT NULL",
    "screening_version": "screening_id BIGINT NOT NULL, last_seq BIGINT NOT NULL",
    "checkout_outcome": """call_id BIGINT NOT NULL, person_id STRING, outcome STRING NOT NULL,
        cart_id BIGINT, invoice_id BIGINT, total BIGINT""",
    "add_drink_outcome": """call_id BIGINT NOT NULL, outcome STRING NOT NULL, menu_id BIGINT,
        drink_id BIGINT, drink_name STRING, price BIGINT, units BIGINT, new_drink BOOLEAN,
        new_menu BOOLEAN""",
    "capacity_decision": """seq BIGINT NOT NULL, op STRING NOT NULL, cinema_id BIGINT NOT NULL,
        screening_date DATE, accepted BOOLEAN NOT NULL, count_after BIGINT NOT NULL""",
}

SOURCE_SCHEMAS = {**EXTRACT_SCHEMAS, **LOOKUP_SCHEMAS, "client": CLIENT_SCHEMA}
DECLARED_SCHEMAS = {**SOURCE_SCHEMAS, **LEDGER_SCHEMAS}

# The range partition key of each table that receives updates and deletes.
RANGE_KEYS = {
    **dict.fromkeys(
        ["film", "film_cast", "film_version", "screening_count"], "film_id"
    ),
    **dict.fromkeys(["screening", "screening_version"], "screening_id"),
    **dict.fromkeys(["cart", "cart_item"], "cart_id"),
    **{table: f"{table}_id" for table in ["actor", "studio", "genre", "drink"]},
    "menu_entry": "menu_id",
    "day_capacity": "cinema_id",
    "cost_log": "log_id",
}

# Derived state and request history that jobs record for each group of base tables.
# These are only valid for the current base tables, so a load that replaces those resets them too.
CATALOGUE_RECORD_TABLES = """
    film_version film_insert refused_film_insert served_film_delete cost_raise cost_raise_entry
    registration_outcome actor_suggestion screening_count rerated_film rerating change_rerating
    screening_version served_screening_insert served_screening_delete
    screening_delete_outcome refused_screening_delete screening_update_outcome
    refused_screening_update screening_replay_outcome refused_screening_change
    day_capacity capacity_decision film_image screening_image film_call_answer
    merged_studio merged_genre merged_actor dropped_film_cast
""".split()
RESTAURANT_RECORD_TABLES = """
    checkout_outcome checkout_run stock_claim opened_account returning_checkout_outcome
    booked_invoice booked_line stock_movement client_statement
    add_drink_outcome refused_drink_call replaced_orphan_entry served_drink_delete
    applied_price_rise drink_price_change replayed_drink_call created_drink
    merged_drink dropped_menu_entry
""".split()

# A film that was never rated has popularity 0; the maximum rating is 5.
UNRATED = 0
POPULARITY_CONSTRAINT = "popularity BETWEEN 0 AND 5"

# Default values for omitted columns. Columns not listed here default to null.
DEFAULTS = {"film": {"popularity": UNRATED}}

# The check constraint that every row appended to a table must satisfy.
APPEND_CONSTRAINTS = {"film": POPULARITY_CONSTRAINT}

# Maximum string length per column, in Unicode code points.
MAX_LENGTHS = {
    "film": {"title": 50},
    "actor": {"actor_name": 50},
    "genre": {"genre_name": 50},
    "studio": {"studio_name": 30},
    "restaurant": {"restaurant_name": 50},
    "drink": {"drink_name": 30, "description": 300},
    "person": {
        "person_id": 15,
        "gender": 5,
        "username": 50,
        "password": 50,
        "phone": 12,
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


@cache
def declared_schema(table: str) -> StructType:
    """Return the declared schema of a table."""
    return StructType.fromDDL(DECLARED_SCHEMAS[table])

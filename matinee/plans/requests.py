"""Helpers for reading and tracking job requests: logged routine calls and change feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import prefilter_by_keys
from matinee.sources.warehouse import Release, Warehouse

# Argument columns for each call type.
CALL_ARGUMENTS = {
    "avg_cost": ["genre_name", "studio_name"],
    "actor_films": ["actor_name", "genre_name"],
    "register_film": [
        "title",
        "cost",
        "release_year",
        "studio_name",
        "genre_name",
        "actor_name",
        "birth_text",
    ],
    "add_drink": ["menu_id", "drink_name", "description", "volume", "units", "price"],
    "raise_drinks": ["restaurant_name", "price"],
    "delete_drink": ["drink_id"],
    "checkout": ["person_id", "username", "password", "phone", "invoice_date"],
}


def get_calls_by_type(call_log: DataFrame, call_type: str) -> DataFrame:
    """Return ``call_id`` and the arguments for one call type, keeping duplicate deliveries."""
    return call_log.filter(F.col("call_type") == call_type).select(
        "call_id", *CALL_ARGUMENTS[call_type]
    )


def filter_unprocessed(
    requests: DataFrame, warehouse: Warehouse, journal_table: str, key_col: str
) -> DataFrame:
    """Return the requests whose ``key_col`` value is not yet in ``journal_table``.

    A job that publishes its journal atomically with its other tables processes each request
    exactly once, even across reruns. Only journal batches near the requests' keys are read.
    """
    if journal_table not in warehouse.stored:
        return requests
    processed_keys = warehouse.near(journal_table, requests, key_col).select(key_col)
    return requests.distinct().join(
        prefilter_by_keys(processed_keys, requests, key_col), key_col, "left_anti"
    )


def consume_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    release: Release,
    journal_table: str,
    key_col: str,
) -> DataFrame:
    """Append distinct unprocessed requests to ``journal_table`` in this release and return them."""
    release.append(
        journal_table,
        filter_unprocessed(requests, warehouse, journal_table, key_col).distinct(),
    )
    return release.added(journal_table)


def record_late_rows(
    requests: DataFrame, warehouse: Warehouse, journal_table: str, key_col: str
) -> None:
    """Record each unprocessed request below the journal's high-water mark once in ``late_row``."""
    if journal_table not in warehouse.stored:
        return
    high_water_mark = warehouse.highest_id(key_col, journal_table)
    candidate_keys = requests.select(key_col).filter(F.col(key_col) < high_water_mark)
    if not warehouse.row_count(journal_table) or candidate_keys.isEmpty():
        return
    late_keys = filter_unprocessed(candidate_keys, warehouse, journal_table, key_col)
    late_rows = late_keys.select(F.lit(journal_table), key_col, high_water_mark).toDF(
        "journal", "id", "highest_served"
    )
    new_late_rows = late_rows.join(
        warehouse.table("late_row"), ["journal", "id"], "left_anti"
    )
    with warehouse.release() as release:
        release.append("late_row", new_late_rows)

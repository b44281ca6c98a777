"""Drink price lists, and calls that increment a restaurant's drink prices below a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.text import BINARY_COLLATION
from matinee.operators.joins import skew_join, many_to_many_join, semi_join
from matinee.operators.names import with_collation
from matinee.plans.drinks.rises import filter_effective_calls, raise_prices
from matinee.plans.menus import (
    DRINK,
    DRINK_ENTRY_KEY,
    MENU_ENTRY_KEY,
    as_menu_entries,
    get_entries_by_kind,
)
from matinee.plans.requests import get_calls_by_type, filter_unprocessed
from matinee.sources.warehouse import Warehouse

JOURNAL = "applied_price_rise"
PRICE_CHANGE_TABLE = "drink_price_change"


def restaurant_drink_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each restaurant's drink price list, repeating shared menus per restaurant."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table = warehouse.table
    entries = skew_join(
        get_entries_by_kind(table("menu_entry"), DRINK), table("drink"), "drink_id"
    )
    restaurants = _get_restaurants_with_menu(warehouse)
    return many_to_many_join(restaurants, entries, "menu_id", "restaurant_id").select(
        "restaurant_id", "drink_id", "restaurant_name", "menu_id", "drink_name", "price"
    )


def raise_drink_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Apply, in order, the calls that add 1 to a restaurant's drink prices below a limit.

    Prices are stored per menu, so all restaurants sharing a menu are affected. The job is
    idempotent: each call is applied once. Names are matched using ``collation``. Returns every
    drink entry with its original and current price.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table = warehouse.table
    calls = get_calls_by_type(table("routine_call"), "raise_drinks")
    calls = filter_unprocessed(calls, warehouse, JOURNAL, "call_id")
    with warehouse.release() as release:
        release.append(JOURNAL, calls.distinct())
        entries = get_entries_by_kind(table("menu_entry"), DRINK).withColumns(
            {"old_price": F.col("price"), "since": F.lit(None).cast("long")}
        )
        effective_calls = filter_effective_calls(
            with_collation(calls, collation), entries
        )
        restaurants = with_collation(_get_restaurants_with_menu(warehouse), collation)
        updated_entries = raise_prices(entries, effective_calls, restaurants)
        release.append(
            PRICE_CHANGE_TABLE,
            updated_entries.filter(F.col("price") > F.col("old_price")),
        )
        changed_entries = as_menu_entries(release.added(PRICE_CHANGE_TABLE), DRINK)
        release.upsert("menu_entry", changed_entries, MENU_ENTRY_KEY)

    original_prices = (
        table(PRICE_CHANGE_TABLE)
        .groupBy(*DRINK_ENTRY_KEY)
        .agg(F.min("old_price").alias("was"))
    )
    return (
        get_entries_by_kind(table("menu_entry"), DRINK)
        .join(original_prices, DRINK_ENTRY_KEY, "left")
        .select(
            *DRINK_ENTRY_KEY, F.coalesce("was", "price").alias("old_price"), "price"
        )
    )


def _get_restaurants_with_menu(warehouse: Warehouse) -> DataFrame:
    return semi_join(
        warehouse.table("restaurant"), warehouse.table("menu"), "menu_id", unique=True
    )

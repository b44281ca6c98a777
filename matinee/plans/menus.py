"""Helpers for the menu_entry table, which stores both dishes and drinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISH, DRINK = "dish", "drink"

MENU_ENTRY_KEY = ["menu_id", "kind", "item_id"]
DISH_ENTRY_KEY = ["menu_id", "dish_id"]
DRINK_ENTRY_KEY = ["menu_id", "drink_id"]


def get_entries_by_kind(menu_entry: DataFrame, kind: str) -> DataFrame:
    """Return ``menu_id``, ``dish_id`` or ``drink_id``, ``price`` and ``units`` for one kind."""
    item_id = F.col("item_id").alias(f"{kind}_id")
    return menu_entry.filter(F.col("kind") == kind).select(
        "menu_id", item_id, "price", "units"
    )


def as_menu_entries(entries: DataFrame, kind: str) -> DataFrame:
    """Convert the output of ``get_entries_by_kind`` back to the menu_entry schema."""
    item_id = F.col(f"{kind}_id").alias("item_id")
    return entries.select(
        "menu_id", F.lit(kind).alias("kind"), item_id, "price", "units"
    )


def replace_entries(menu_entry: DataFrame, kind: str, entries: DataFrame) -> DataFrame:
    """Return ``menu_entry`` with all rows of the given kind replaced by ``entries``."""
    return menu_entry.filter(F.col("kind") != kind).unionByName(
        as_menu_entries(entries, kind)
    )

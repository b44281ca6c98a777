"""Drink deletion, and combined replay of additions, price increases and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.rules import is_true
from matinee.operators.groups import first_per_key, top_k_per_key
from matinee.operators.joins import skew_join, semi_join, with_size_stats, anti_join
from matinee.plans.drinks.additions import assign_drink_ids
from matinee.plans.drinks.rises import raise_prices
from matinee.plans.menus import (
    DRINK,
    DRINK_ENTRY_KEY,
    get_entries_by_kind,
    replace_entries,
)
from matinee.plans.requests import (
    get_calls_by_type,
    consume_requests,
    filter_unprocessed,
)
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

DRINK_CALLS = ["add_drink", "raise_drinks", "delete_drink"]

JOURNAL = "replayed_drink_call"


def delete_drinks_cascade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested drinks and cascade the delete to their menu entries.

    Unknown drink ids are ignored, and each call is processed once. Returns the remaining drinks
    and drink entries, distinguished by ``table_name``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table = warehouse.table
    calls = get_calls_by_type(table("routine_call"), "delete_drink")
    with warehouse.release() as release:
        calls = consume_requests(
            calls, warehouse, release, "served_drink_delete", "call_id"
        )
        ids_to_delete = with_size_stats(
            semi_join(table("drink").select("drink_id"), calls, "drink_id")
        )
        release.delete("drink", ids_to_delete)
        entry_keys = ids_to_delete.select(
            F.lit(DRINK).alias("kind"), F.col("drink_id").alias("item_id")
        )
        release.delete("menu_entry", entry_keys)
    drinks = table("drink").withColumn("table_name", F.lit("drink"))
    entries = get_entries_by_kind(table("menu_entry"), DRINK).withColumn(
        "table_name", F.lit("drink_menu")
    )
    return drinks.unionByName(entries, allowMissingColumns=True).select(
        "table_name", "drink_id", "menu_id", "drink_name", "price"
    )


def maintain_drink_menus(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply all logged drink calls to the menus, as if they ran in call order.

    Calls are replayed as one batch. Existing drinks are deleted at a known call and newly created
    drinks are never deleted, so call ids alone determine which drink a name resolves to, when an
    entry or menu was created, and therefore which price increases apply to it. Returns the final
    drink entries; ``stored_drink_id`` is null for drinks created by the log.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    _replay_drink_calls(warehouse)
    drinks = warehouse.table("drink").join(
        warehouse.table("created_drink"), "drink_id", "left"
    )
    stored_id = F.when(F.isnull("call_id"), F.col("drink_id")).alias("stored_drink_id")
    return skew_join(
        get_entries_by_kind(warehouse.table("menu_entry"), DRINK), drinks, "drink_id"
    ).select("menu_id", stored_id, "drink_name", "price", "units")


def _replay_drink_calls(warehouse: Warehouse) -> None:
    table = warehouse.table
    calls = table("routine_call").filter(F.col("call_type").isin(DRINK_CALLS))
    calls = filter_unprocessed(calls, warehouse, JOURNAL, "call_id")
    existing_entries = get_entries_by_kind(table("menu_entry"), DRINK)
    deletes = (
        get_calls_by_type(calls, "delete_drink")
        .groupBy("drink_id")
        .agg(F.min("call_id").alias("ended"))
    )
    drinks = table("drink").join(deletes, "drink_id", "left")
    deleted_ids = drinks.dropna(subset="ended").select("drink_id")
    with warehouse.release() as release:
        release.append(JOURNAL, calls.select("call_id").distinct())
        additions = materialize(
            _get_effective_additions(
                get_calls_by_type(calls, "add_drink"), drinks, existing_entries
            )
        )
        first_additions = additions.groupBy("menu_id").agg(
            F.min("call_id").alias("opened")
        )
        new_menus = first_additions.join(table("menu"), "menu_id", "left_anti")
        release.append("menu", new_menus)

        # Reserve the ids of orphan entries too, or a new drink would inherit those entries.
        used_ids = (
            table("drink").select("drink_id").union(existing_entries.select("drink_id"))
        )
        new_drinks = assign_drink_ids(additions.filter(F.isnull("drink_id")), used_ids)
        release.append("created_drink", new_drinks.select("drink_id", "call_id"))
        release.merge("drink", deleted_ids, new_drinks)

        entries = _build_added_entries(additions, new_drinks).unionByName(
            existing_entries, allowMissingColumns=True
        )
        entries = anti_join(entries, deleted_ids, "drink_id", unique=True)
        # Price increases apply to an orphan entry only after the call that created its menu.
        entries = skew_join(entries, new_menus, "menu_id").withColumn(
            "since", F.greatest("since", "opened")
        )
        restaurants = semi_join(
            table("restaurant"), release.table("menu"), "menu_id", unique=True
        )
        final_entries = raise_prices(
            entries, get_calls_by_type(calls, "raise_drinks"), restaurants
        )
        release.replace(
            "menu_entry", replace_entries(table("menu_entry"), DRINK, final_entries)
        )


def _build_added_entries(additions: DataFrame, new_drinks: DataFrame) -> DataFrame:
    """Build a menu entry for each addition, with ``since`` set to the call that added it."""
    new_ids = new_drinks.selectExpr("drink_name", "drink_id AS new_id")
    return skew_join(additions, new_ids, "drink_name").selectExpr(
        "menu_id",
        "coalesce(drink_id, new_id) AS drink_id",
        "price",
        "units",
        "call_id AS since",
    )


def _get_effective_additions(
    calls: DataFrame, drinks: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Return the add_drink calls that insert an entry; ``drink_id`` is null for new drinks.

    When existing drinks share a name, only the two longest-lived matter. The name is ambiguous
    while both exist, then resolves to the remaining one, and to a new drink once both are deleted.
    """
    longest_lived_first = [F.desc_nulls_first("ended"), "drink_id"]
    is_first = F.col("place") == 1
    is_second = F.col("place") == 2
    name_lookup = (
        top_k_per_key(
            drinks.dropna(subset="drink_name"), "drink_name", longest_lived_first, 2
        )
        .groupBy("drink_name")
        .agg(
            F.max(F.when(is_first, F.col("drink_id"))).alias("bearer"),
            F.max(F.when(is_first, F.col("ended"))).alias("freed"),
            F.bool_or(is_second).alias("shared"),
            F.max(F.when(is_second, F.col("ended"))).alias("unique_from"),
        )
    )
    call_id = F.col("call_id")
    is_ambiguous = is_true("shared") & ~is_true(call_id > F.col("unique_from"))
    is_new = F.col("bearer").isNull() | is_true(call_id > F.col("freed"))
    resolved_calls = (
        skew_join(
            calls.dropna(subset=["drink_name", "menu_id"]), name_lookup, "drink_name"
        )
        .filter(~is_ambiguous)
        .select(*calls.columns, F.when(~is_new, F.col("bearer")).alias("drink_id"))
    )
    deduplicated_calls = first_per_key(
        resolved_calls, ["drink_name", *DRINK_ENTRY_KEY], "call_id"
    )
    return anti_join(deduplicated_calls, existing_entries, DRINK_ENTRY_KEY, unique=True)

"""Add drinks to menus, creating the drink and the menu if they do not exist.

A call's outcome is invalid if it has no drink name or menu id, ambiguous if the name matches
multiple existing drinks, duplicate_link if the drink is already on that menu, and added otherwise.
Names are compared using ``collation``. A new drink keeps the spelling of the call that creates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.rules import first_match, is_true
from matinee.functions.text import BINARY_COLLATION
from matinee.operators.constraints import any_null
from matinee.operators.groups import first_per_key
from matinee.operators.joins import skew_join, flag_matches, prefilter_by_keys
from matinee.operators.names import resolve_natural_key, with_collation
from matinee.operators.numbering import highest_id, number_rows
from matinee.plans.menus import (
    DRINK,
    DRINK_ENTRY_KEY,
    MENU_ENTRY_KEY,
    as_menu_entries,
    get_entries_by_kind,
)
from matinee.plans.requests import get_calls_by_type, filter_unprocessed
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Release, Warehouse

JOURNAL = "add_drink_outcome"
REPORT_COLUMNS = ["call_id", "outcome", "drink_id", "new_drink", "new_menu"]


def add_drinks_to_menus(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Add drinks to menus atomically per call: a rejected call creates no drink or menu."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    add_drinks(
        warehouse,
        get_calls_by_type(warehouse.table("routine_call"), "add_drink"),
        collation=collation,
    )
    return warehouse.table(JOURNAL).select(*REPORT_COLUMNS)


def add_drinks_keep_parents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Add drinks to menus, keeping any new drink or menu even if the link is rejected."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    calls = get_calls_by_type(warehouse.table("routine_call"), "add_drink")
    add_drinks(warehouse, calls, keep_parents=True, collation=collation)
    return warehouse.table(JOURNAL).select(*REPORT_COLUMNS)


def add_drinks(
    warehouse: Warehouse,
    calls: DataFrame,
    *,
    keep_parents: bool = False,
    collation: str = BINARY_COLLATION,
) -> None:
    """Process pending add_drink calls, publishing drinks, menus and entries in one release."""
    calls = with_collation(
        filter_unprocessed(calls, warehouse, JOURNAL, "call_id").distinct(), collation
    )
    is_added = F.col("outcome") == "added"
    can_create_parents = (
        (F.isnotnull("drink_name") & (F.col("matches") <= 1))
        if keep_parents
        else is_added
    )
    with warehouse.release() as release:
        candidate_drinks = prefilter_by_keys(
            with_collation(warehouse.table("drink"), collation), calls, "drink_name"
        )
        entries = prefilter_by_keys(
            get_entries_by_kind(warehouse.table("menu_entry"), DRINK), calls, "menu_id"
        )
        evaluated_calls = materialize(
            _evaluate_additions(
                calls, candidate_drinks, _get_drink_menu_links(warehouse, entries)
            )
        )
        rejected_calls = evaluated_calls.filter(~is_added).withColumn(
            "drink_name", F.col("drink_name").cast("string")
        )
        release.append("refused_drink_call", rejected_calls.drop("matches", "drink_id"))

        new_menus = _create_menus(release, evaluated_calls.filter(can_create_parents))
        new_drinks = _create_drinks(release, evaluated_calls.filter(can_create_parents))
        outcomes = skew_join(
            skew_join(evaluated_calls, new_drinks, "drink_name"), new_menus, "menu_id"
        ).withColumns(
            {
                "drink_id": F.when(
                    can_create_parents, F.coalesce("drink_id", "new_id")
                ),
                "new_drink": is_true(F.col("call_id") == F.col("drink_call")),
                "new_menu": is_true(F.col("call_id") == F.col("menu_call")),
            }
        )
        release.append(JOURNAL, outcomes)
        links = release.added(JOURNAL).filter(is_added)
        # An orphan entry may already reference a new drink's id and must then be overwritten.
        replaced_orphans = entries.join(
            links.select(*DRINK_ENTRY_KEY, "call_id"), DRINK_ENTRY_KEY
        )
        if replaced_orphans.isEmpty():
            release.append("menu_entry", as_menu_entries(links, DRINK))
        else:
            release.append("replaced_orphan_entry", replaced_orphans)
            release.upsert("menu_entry", as_menu_entries(links, DRINK), MENU_ENTRY_KEY)


def assign_drink_ids(calls: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Return the first call per drink name, with a new ``drink_id`` above all ``existing_ids``."""
    keyed_calls = calls.drop("drink_id").withColumn("any_spelling", F.col("drink_name"))
    first_calls = first_per_key(keyed_calls, "any_spelling", "call_id").drop(
        "any_spelling"
    )
    return number_rows(
        first_calls, ["call_id"], "drink_id", after=highest_id(existing_ids, "drink_id")
    )


def _create_menus(release: Release, calls: DataFrame) -> DataFrame:
    """Append missing menus and return each with the id of its creating call, ``menu_call``."""
    first_calls = (
        calls.groupBy("menu_id").agg(F.min("call_id").alias("menu_call")).dropna()
    )
    new_menus = first_calls.join(
        prefilter_by_keys(release.table("menu"), calls, "menu_id"),
        "menu_id",
        "left_anti",
    )
    release.append("menu", new_menus)
    return new_menus


def _create_drinks(release: Release, calls: DataFrame) -> DataFrame:
    """Append missing drinks and return each name with its ``new_id`` and ``drink_call``."""
    new_drinks = assign_drink_ids(
        calls.filter(F.col("matches") == 0), release.table("drink")
    )
    release.append("drink", new_drinks)
    return new_drinks.selectExpr(
        "drink_name", "drink_id AS new_id", "call_id AS drink_call"
    )


def _get_drink_menu_links(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Return the entries that link a drink to a menu.

    Excludes orphan entries whose drink id happened to be assigned to a drink created later.
    """
    if JOURNAL not in warehouse.stored:
        return entries
    journal = warehouse.table(JOURNAL).select(*DRINK_ENTRY_KEY, "outcome", "new_drink")
    journal = prefilter_by_keys(journal, entries, "drink_id")
    entries = flag_matches(entries, journal.filter("new_drink"), "drink_id", "created")
    entries = flag_matches(
        entries, journal.filter("outcome = 'added'"), DRINK_ENTRY_KEY, "added"
    )
    return entries.filter(F.col("added") | ~F.col("created"))


def _evaluate_additions(
    calls: DataFrame, drinks: DataFrame, links: DataFrame
) -> DataFrame:
    """Add each call's count of existing drinks with that name, ``drink_id`` and ``outcome``."""
    link_key = ["drink_name", "menu_id"]
    first_calls = calls.groupBy(*link_key).agg(F.min("call_id").alias("first_call"))
    resolved_calls = resolve_natural_key(
        skew_join(calls, first_calls, link_key), drinks, "drink_name", "drink_id"
    )
    outcome = first_match(
        {
            "invalid": any_null(link_key),
            "ambiguous": F.col("matches") > 1,
            "duplicate_link": F.col("linked")
            | (F.col("call_id") > F.col("first_call")),
        },
        "added",
    )
    return flag_matches(
        resolved_calls, links, DRINK_ENTRY_KEY, "linked", unique=True
    ).select(*calls.columns, "matches", "drink_id", outcome.alias("outcome"))

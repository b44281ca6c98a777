"""Name resolution and type conversion for call arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.dates import day_number_to_timestamp, parse_iso_date
from matinee.functions.rules import first_match
from matinee.functions.text import normalize_name
from matinee.operators.changes import union_all
from matinee.operators.names import get_or_create, resolve_natural_key
from matinee.plans.requests import get_calls_by_type
from matinee.sources.warehouse import Warehouse

# Tables whose rows callers reference by name.
NAMED_KINDS = ["genre", "studio", "restaurant", "drink", "actor"]

# Maps each table to the call type that can insert new names into it.
CREATED_BY = {"studio": "register_film", "genre": "register_film", "drink": "add_drink"}


def read_stored_names(warehouse: Warehouse) -> DataFrame:
    """Return ``kind``, ``id``, ``name`` and ``folded_name`` for every stored row with a name."""
    dedicated_tables = [
        kind for kind in NAMED_KINDS if kind == "actor" or kind in warehouse.stored
    ]
    lookup_entries = warehouse.table("lookup_entry").filter(
        ~F.col("kind").isin(dedicated_tables)
    )
    source_dfs = [lookup_entries.select("kind", "entry_id", "entry_name")] + [
        warehouse.table(kind).select(F.lit(kind), f"{kind}_id", f"{kind}_name")
        for kind in dedicated_tables
    ]
    names = union_all(df.toDF("kind", "id", "name") for df in source_dfs).dropna(
        subset="name"
    )
    return names.withColumn("folded_name", normalize_name("name"))


def resolve_call_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve every name in the call log, both exactly and ignoring case and trailing spaces.

    An id is returned only if exactly one row matches. ``status`` is based on the exact match.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    stored_names = read_stored_names(warehouse)
    call_names = (
        warehouse.table("routine_call")
        .select(*(F.col(f"{kind}_name").alias(kind) for kind in NAMED_KINDS))
        .unpivot([], NAMED_KINDS, "kind", "name")
        .dropna()
        .distinct()
        .withColumn("folded_name", normalize_name("name"))
    )
    for match_type, name_col in (("exact", "name"), ("loose", "folded_name")):
        candidates = stored_names.withColumnRenamed("id", f"{match_type}_id")
        call_names = resolve_natural_key(
            call_names,
            candidates,
            ["kind", name_col],
            f"{match_type}_id",
            f"{match_type}_matches",
        )
    match_count = F.col("exact_matches")
    status = first_match(
        {"missing": match_count == 0, "found": match_count == 1}, "ambiguous"
    )
    return call_names.select(
        "kind",
        F.col("name").alias("given_name"),
        status.alias("status"),
        "exact_matches",
        "exact_id",
        "loose_matches",
        "loose_id",
    )


def name_collisions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find stored names that collide when case and trailing spaces are ignored."""
    return (
        read_stored_names(Warehouse(spark, data_dir, warehouse_dir))
        .groupBy("kind", "folded_name")
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("name").alias("spellings"),
            F.min("id").alias("lowest_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def get_or_create_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve the studio, genre and drink names in calls to ids, inserting any that are missing.

    New names get consecutive ids in order of first occurrence. A new drink takes its description
    and volume from the first call that names it.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    call_log = warehouse.table("routine_call")
    reports = []
    with warehouse.release() as release:
        for kind, call_type in CREATED_BY.items():
            name_col, id_col = f"{kind}_name", f"{kind}_id"
            entries = warehouse.table(kind)
            requests = get_calls_by_type(call_log, call_type).select(
                "call_id", *entries.drop(id_col).columns
            )
            resolved = get_or_create(requests, entries, name_col, id_col, "call_id")
            release.append(kind, resolved.filter(F.col("status") == "created"))
            report = resolved.select(F.lit(kind), name_col, "call_id", "status", id_col)
            reports.append(
                report.toDF("kind", "entry_name", "first_call_id", "status", "entry_id")
            )
        release.replace("name_resolution", union_all(reports))
    return warehouse.table("name_resolution")


def convert_call_arguments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the type conversions for film registration calls and flag invalid birth dates.

    ``year_as_time`` shows the pitfall of comparing a release year with a date: an integer is
    interpreted as days since 1900-01-01, so 2018 becomes a date in July 1905.
    """
    call_log = Warehouse(spark, data_dir, warehouse_dir).table("routine_call")
    birth_date = parse_iso_date(F.col("birth_text"))
    call_date = F.to_date("called_at")
    year = F.when(F.col("release_year").between(0, 9999), F.col("release_year"))
    return (
        call_log.filter(F.col("call_type") == "register_film")
        .select(
            "call_id",
            birth_date.alias("birth_date"),
            (F.col("birth_text").isNotNull() & birth_date.isNull()).alias("bad_birth"),
            call_date.alias("call_date"),
            F.datediff(call_date, birth_date).alias("age_days"),
            F.col("cost").cast("string").alias("cost_text"),
            day_number_to_timestamp(year).alias("year_as_time"),
        )
        .distinct()
    )

"""Load jobs that validate raw extracts and publish tables that satisfy their constraints.

Invalid rows are written to ``<table>_quarantine`` with the failed rule as their ``reason``. Foreign
keys are checked against the loaded parent rows, so quarantining a parent cascades to its children.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.rules import first_match
from matinee.operators.changes import union_all
from matinee.operators.constraints import any_null, any_too_long
from matinee.operators.groups import repeat_rows
from matinee.operators.joins import flag_matches
from matinee.sources.extracts import read_initial_table, verify_extract
from matinee.sources.schemas import (
    CATALOGUE_RECORD_TABLES,
    MAX_LENGTHS,
    POPULARITY_CONSTRAINT,
    RESTAURANT_RECORD_TABLES,
)
from matinee.sources.scratch import materialize_with_count
from matinee.sources.warehouse import Release, Warehouse

LOADED = "loaded"

# Foreign keys derived from an expression: item_id references a parent only for drink entries.
DERIVED_KEYS = {"menu_entry": {"drink_id": "CASE WHEN kind = 'drink' THEN item_id END"}}


class _ExtractLoader:
    """Verifies extract schemas and writes their valid and quarantined rows to a single release."""

    def __init__(
        self, warehouse: Warehouse, release: Release, extract_names: Sequence[str]
    ) -> None:
        self._warehouse = warehouse
        self._release = release
        for name in extract_names:
            verify_extract(warehouse.spark, warehouse.data_dir, name)

    def _raw(self, table_name: str) -> DataFrame:
        return read_initial_table(
            self._warehouse.spark, self._warehouse.data_dir, table_name
        )

    def copy(self, table_name: str) -> DataFrame:
        """Publish a source table unchanged, without row validation."""
        df = self._raw(table_name)
        self._release.load(table_name, df)
        return df

    def check(
        self,
        table_name: str,
        rules: Mapping[str, Column] | None = None,
        parents: Mapping[str, DataFrame] | None = None,
        *,
        unique: bool = False,
        month_of: str | None = None,
        buckets: int | None = None,
    ) -> DataFrame:
        """Publish and return a table's valid rows, and quarantine the rest.

        ``rules`` take precedence. Next, if ``unique`` is set, all but one copy of each row are
        rejected as duplicates. Finally, a row is an orphan if a non-null foreign key has no match
        in the corresponding DataFrame in ``parents``.
        """
        raw_df = df = self._raw(table_name)
        rules = rules or {}
        if unique:
            df = df.groupBy(*raw_df.columns).agg(F.count("*").alias("copies"))
        for column, expression in DERIVED_KEYS.get(table_name, {}).items():
            df = df.withColumn(column, F.expr(expression))
        is_orphan = F.lit(False)
        for column, parent_df in (parents or {}).items():
            df = flag_matches(df, parent_df, column, f"has_{column}", unique=True)
            is_orphan |= F.col(column).isNotNull() & ~F.col(f"has_{column}")
        reason = first_match({**rules, "orphan": is_orphan})
        flagged_df, row_count = materialize_with_count(df.withColumn("reason", reason))

        rejected_df = flagged_df.dropna(subset="reason").select(
            *raw_df.columns, "reason"
        )
        if unique:
            duplicate_counts_df = flagged_df.filter(F.col("copies") > 1).withColumn(
                "copies", F.col("copies") - 1
            )
            reason = first_match({**rules, "duplicate": F.lit(True)})
            duplicates_df = repeat_rows(duplicate_counts_df, "copies", "copy").select(
                *raw_df.columns, reason
            )
            rejected_df = rejected_df.union(duplicates_df)
        self._release.replace(f"{table_name}_quarantine", rejected_df.drop("password"))
        valid_df = flagged_df.filter(F.col("reason").isNull()).select(*raw_df.columns)
        self._release.load(
            table_name, valid_df, month_of=month_of, buckets=buckets, size=row_count
        )
        return valid_df

    def start_afresh(self, record_tables: Sequence[str]) -> None:
        """Drop recorded job state, which also restarts those jobs' streams from the first file."""
        self._release.forget(*record_tables)
        if "late_row" in self._warehouse.stored:
            self._release.delete_where(
                "late_row", F.col("journal").isin(*record_tables)
            )


def _count_written_rows(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Read back the written tables and count their rows per table and outcome."""

    def read_outcomes(table_name: str) -> DataFrame:
        loaded_df = warehouse.table(table_name).select(F.lit(LOADED).alias("outcome"))
        rejected_df = warehouse.table(f"{table_name}_quarantine").select("reason")
        return loaded_df.union(rejected_df).withColumn("table_name", F.lit(table_name))

    outcomes = union_all(read_outcomes(table_name) for table_name in tables)
    return outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )


def load_film_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Run a full refresh of the film catalogue and return row counts per outcome.

    All changes, calls and cost increases are reset to unprocessed, including for streams; only the
    cost log is retained. A missing column or type mismatch aborts the load before anything is
    published.

    If ``buckets`` is set, films, cast rows and screenings are stored in that many buckets by film,
    and later writes preserve the bucketing. Counts and joins by film then avoid shuffling these
    tables, but each bucket is read by a single task, so omit it if the data is skewed by film.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    tables = ["film", "actor", "film_cast", "screening"]
    film_rules = {
        "too_long": any_too_long(MAX_LENGTHS["film"]),
        "out_of_range": ~F.expr(POPULARITY_CONSTRAINT),
    }
    with warehouse.release() as release:
        loader = _ExtractLoader(warehouse, release, [*tables, "lookup_entry"])
        lookups = {"studio_id": loader.copy("studio"), "genre_id": loader.copy("genre")}
        film = loader.check("film", film_rules, lookups, buckets=buckets)
        loader.check(
            "screening",
            parents={"film_id": film},
            unique=True,
            month_of="screening_date",
            buckets=buckets,
        )
        actor = loader.check("actor", {"too_long": any_too_long(MAX_LENGTHS["actor"])})
        loader.check(
            "film_cast",
            {"null_key": any_null(["actor_id", "film_id"])},
            {"actor_id": actor, "film_id": film},
            unique=True,
            buckets=buckets,
        )
        loader.start_afresh(CATALOGUE_RECORD_TABLES)
        release.finished_steps.clear()
    return _count_written_rows(warehouse, tables)


def load_restaurant_data(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of people, menus and carts, and reset the invoice tables to empty.

    Returns row counts per outcome. Passwords are dropped from quarantined person rows. All calls
    are reset to unprocessed, including for streams. A missing column or type mismatch aborts the
    load before anything is published.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    tables = ["person", "menu_entry", "cart", "cart_item"]
    with warehouse.release() as release:
        loader = _ExtractLoader(warehouse, release, [*tables, "lookup_entry"])
        restaurant, menu, drink = (
            loader.copy(table_name) for table_name in ("restaurant", "menu", "drink")
        )
        person = loader.check(
            "person", {"too_long": any_too_long(MAX_LENGTHS["person"])}
        )
        client = person.filter("is_client")
        release.load("client", client)
        cart = loader.check(
            "cart", parents={"person_id": client, "restaurant_id": restaurant}
        )
        loader.check("cart_item", parents={"cart_id": cart})
        loader.check("menu_entry", parents={"menu_id": menu, "drink_id": drink})
        loader.copy("invoice")
        loader.copy("invoice_line")
        loader.start_afresh(RESTAURANT_RECORD_TABLES)
    return _count_written_rows(warehouse, tables)

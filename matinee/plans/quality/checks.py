"""Reports of stored rows that violate the constraints other jobs rely on.

A row is identified by ``row_id``, the value of its table's first column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.changes import union_all
from matinee.operators.constraints import (
    key_violations,
    missing_values,
    orphan_keys,
    overlong_values,
    rule_violations,
)
from matinee.sources.schemas import MAX_LENGTHS, POPULARITY_CONSTRAINT
from matinee.sources.warehouse import Warehouse

# Maps (table, column) to the SQL predicate that the column must satisfy.
RANGE_RULES = {
    ("film", "popularity"): POPULARITY_CONSTRAINT,
    ("cart_item", "quantity"): "quantity >= 0",
}

REQUIRED_COLUMNS = {
    "film": ["title"],
    "film_cast": ["actor_id", "film_id"],
    "screening": ["film_id", "screening_date"],
    "cart": ["person_id", "restaurant_id"],
    "cart_item": ["cart_id", "dish_id", "quantity"],
}

UNIQUE_KEYS = {
    "screening": ["screening_id"],
    "film_cast": ["actor_id", "film_id"],
    "film": ["title", "release_year"],
    "actor": ["actor_name", "birth_date"],
    "cart": ["person_id"],
}

# Maps each foreign key column, as named in the extracts, to (child table, parent table).
FOREIGN_KEYS = {
    "film.studio_id": ("film", "studio"),
    "film.genre_id": ("film", "genre"),
    "film_cast.actor_id": ("film_cast", "actor"),
    "film_cast.film_id": ("film_cast", "film"),
    "screening.film_id": ("screening", "film"),
    "lookup_entry.menu_id": ("lookup_entry", "menu"),
    "menu_entry.menu_id": ("menu_entry", "menu"),
    "cart.person_id": ("cart", "client"),
    "cart.restaurant_id": ("cart", "restaurant"),
    "cart_item.cart_id": ("cart_item", "cart"),
}


def _row_id(df: DataFrame) -> Column:
    return F.col(df.columns[0]).alias("row_id")


def _split_id_by_type(
    df: DataFrame, id_col: str, numeric_alias: str, string_alias: str
) -> list[Column]:
    """Return a long and a string column, with the id in the one for its type and the other null."""
    is_string = dict(df.dtypes)[id_col] == "string"
    return [
        (F.lit(None) if is_string else F.col(id_col)).cast("long").alias(numeric_alias),
        (F.col(id_col) if is_string else F.lit(None))
        .cast("string")
        .alias(string_alias),
    ]


def check_value_ranges(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report films with a popularity outside 0 to 5 and cart items with a negative quantity."""
    read_table = Warehouse(spark, data_dir, warehouse_dir).table

    def build_report(table_name: str, column: str, rule: str) -> DataFrame:
        df = read_table(table_name)
        return rule_violations(df, F.expr(rule)).select(
            F.lit(f"{table_name}.{column}").alias("rule_name"),
            _row_id(df),
            F.col(column).cast("long").alias("bad_value"),
        )

    return union_all(
        build_report(table_name, column, rule)
        for (table_name, column), rule in RANGE_RULES.items()
    )


def check_required_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report every null in a column required by the catalogue and checkout jobs."""
    read_table = Warehouse(spark, data_dir, warehouse_dir).table

    def build_report(table_name: str, required_cols: list[str]) -> DataFrame:
        df = read_table(table_name)
        return missing_values(df, required_cols).select(
            F.lit(table_name).alias("table_name"), "column_name", _row_id(df)
        )

    return union_all(
        build_report(table_name, required_cols)
        for table_name, required_cols in REQUIRED_COLUMNS.items()
    )


def check_unique_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report every row whose primary or natural key contains a null or is duplicated."""
    read_table = Warehouse(spark, data_dir, warehouse_dir).table

    def build_report(table_name: str, key_cols: list[str]) -> DataFrame:
        df = read_table(table_name)
        return key_violations(df, key_cols).select(
            F.lit(table_name).alias("table_name"), _row_id(df), "problem", "copies"
        )

    return union_all(
        build_report(table_name, key_cols)
        for table_name, key_cols in UNIQUE_KEYS.items()
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report foreign key values that have no parent row, with a row count for each value."""
    read_table = Warehouse(spark, data_dir, warehouse_dir).table

    def build_report(
        foreign_key: str, child_table: str, parent_table: str
    ) -> DataFrame:
        column = foreign_key.partition(".")[2]
        orphans = orphan_keys(read_table(child_table), read_table(parent_table), column)
        id_cols = _split_id_by_type(orphans, column, "missing_id", "missing_text")
        return orphans.select(
            F.lit(foreign_key).alias("child_column"), *id_cols, "row_count"
        )

    return union_all(
        build_report(foreign_key, *tables)
        for foreign_key, tables in FOREIGN_KEYS.items()
    )


def check_text_lengths(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report strings that exceed their column's maximum length, without exposing their content."""
    read_table = Warehouse(spark, data_dir, warehouse_dir).table

    def build_report(table_name: str, max_lengths: dict[str, int]) -> DataFrame:
        df = read_table(table_name)
        id_cols = _split_id_by_type(df, df.columns[0], "row_id", "person_id")
        return overlong_values(df, max_lengths).select(
            "field_name", *id_cols, "text_length", "max_length"
        )

    return union_all(
        build_report(table_name, max_lengths)
        for table_name, max_lengths in MAX_LENGTHS.items()
    )

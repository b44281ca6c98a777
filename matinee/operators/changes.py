"""Inserts, updates, deletes and change data capture (CDC) as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.functions.rules import first_match, is_true
from matinee.operators.groups import last_per_key
from matinee.operators.joins import Keys, to_key_list, prefilter_by_keys, anti_join

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
OPERATIONS = (INSERT, UPDATE, DELETE)

BEFORE, AFTER = "before", "after"


def union_all(dfs: Iterable[DataFrame], *, fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill`` is set, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill), dfs)


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Select and cast columns to match a table's schema, ready for insertion.

    Columns are matched by name, and missing ones are set to their default or null. A null in a
    non-nullable column fails the query when the result is evaluated.
    """
    missing = {
        name: F.lit(defaults.get(name)) for name in set(schema.names) - set(df.columns)
    }
    columns = []
    for field in schema:
        value = quoted = "`" + field.name.replace("`", "``") + "`"
        if not field.nullable:
            value = (
                f"coalesce({quoted}, raise_error({field.name + ' must not be null'!r}))"
            )
        columns.append(f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted}")
    return (df.withColumns(missing) if missing else df).selectExpr(*columns)


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All expressions use the pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_from(df: DataFrame, updates: DataFrame, on: Keys) -> DataFrame:
    """Overwrite columns with the values in ``updates``, including nulls, joining on a unique key."""
    on = to_key_list(on)
    update_columns = [name for name in updates.columns if name not in on]
    joined = df.join(
        updates.select(*on, F.struct(*update_columns).alias("_new")), on, "left"
    )
    values = {name: F.col(f"_new.{name}") for name in update_columns}
    return update_where(joined, F.col("_new").isNotNull(), values).select(*df.columns)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def filter_by_operation(feed: DataFrame, *operations: str) -> DataFrame:
    """Filter a change feed to the given operations, or to all known operations by default."""
    return feed.filter(F.col("op").isin(*(operations or OPERATIONS)))


def net_changes(feed: DataFrame, key: str, high_water_marks: DataFrame) -> DataFrame:
    """Return the latest change for each key by ``seq``, unless it has already been applied.

    ``high_water_marks`` has one ``last_seq`` per previously changed key, including deleted keys,
    so duplicate or late-arriving changes cannot overwrite newer ones.
    """
    latest = last_per_key(filter_by_operation(feed), key, "seq")
    latest = latest.join(prefilter_by_keys(high_water_marks, feed, key), key, "left")
    return delete_where(latest, F.col("seq") <= F.col("last_seq")).drop("last_seq")


def apply_changes(df: DataFrame, changes: DataFrame, on: Keys) -> DataFrame:
    """Apply one change per key: deletes remove the row, and other operations upsert it."""
    upserts = changes.filter(F.col("op") != DELETE).select(*df.columns)
    return anti_join(df, changes, on, unique=True).unionByName(upserts)


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the net change for each key that differs: ``op`` and ``old``/``new`` row images."""
    image = F.struct(*(name for name in old.columns if name != key))
    before = old.select(key, image.alias("old"))
    after = new.select(key, image.alias("new"))
    op = first_match(
        {INSERT: F.col("old").isNull(), DELETE: F.col("new").isNull()}, UPDATE
    )
    changed = before.join(after, key, "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed.select(key, op.alias("op"), "old", "new")


def row_images(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Union a write's before images (removed rows) and after images (added), tagged by ``side``.

    An update has one of each, with the same key and ``seq``. The ``seq`` column is dropped unless
    every supplied side has it.
    """
    sides = {
        side: df for side, df in ((BEFORE, before), (AFTER, after)) if df is not None
    }
    images = union_all(
        (df.withColumn("side", F.lit(side)) for side, df in sides.items()), fill=True
    )
    return (
        images
        if all("seq" in df.columns for df in sides.values())
        else images.drop("seq")
    )


def image_gain() -> Column:
    """Return the row count delta: 1 for an after image and -1 for a before image."""
    return F.when(F.col("side") == AFTER, 1).otherwise(-1)


def pair_row_images(images: DataFrame, change_key: Keys) -> DataFrame:
    """Pivot images into one row per ``change_key``, with ``op`` and ``old``/``new`` structs."""
    change_key = to_key_list(change_key)
    image = F.struct(
        *(name for name in images.columns if name not in (*change_key, "side"))
    )
    old, new = (
        F.any_value(F.when(F.col("side") == s, image), True) for s in (BEFORE, AFTER)
    )
    op = first_match({INSERT: F.isnull("old"), DELETE: F.isnull("new")}, UPDATE)
    return (
        images.groupBy(*change_key)
        .agg(old.alias("old"), new.alias("new"))
        .withColumn("op", op)
    )

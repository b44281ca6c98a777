"""Table constraint checks that return the violations they find.

As in SQL, nulls only violate constraints that explicitly check for them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import Keys, skew_join, can_broadcast, to_key_list
from matinee.session import shuffle_partitions


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a constraint."""


def enforce_constraint(df: DataFrame, rule: Column, message: str) -> DataFrame:
    """Add a lazy check that fails the query with ``message`` when a row violates the rule."""
    return df.filter(F.when(~rule, F.raise_error(message)).otherwise(True))


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` if ``violations`` is not empty."""
    if not violations.isEmpty():
        raise ConstraintError(message)


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def any_too_long(max_lengths: Mapping[str, int]) -> Column:
    """Return a predicate that is true if any column exceeds its limit in Unicode code points."""
    return reduce(or_, (F.length(name) > limit for name, limit in max_lengths.items()))


def rule_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Return the rows for which the rule is false."""
    return df.filter(~rule)


def missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in a required column, identified by ``column_name``."""
    null_columns = F.array(
        *(F.when(F.col(name).isNull(), name) for name in required_columns)
    )
    exploded = df.filter(any_null(required_columns)).withColumn(
        "column_name", F.explode(null_columns)
    )
    return exploded.filter(F.col("column_name").isNotNull())


def overlong_values(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return one row per length violation, with ``field_name``, ``text_length``, ``max_length``."""
    length_structs = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.length(name).alias("text_length"),
            F.lit(limit).alias("max_length"),
        )
        for name, limit in max_lengths.items()
    )
    exploded = df.filter(any_too_long(max_lengths)).select(
        "*", F.inline(F.array(*length_structs))
    )
    return exploded.filter(F.col("text_length") > F.col("max_length"))


def key_violations(df: DataFrame, key: Keys) -> DataFrame:
    """Return every row whose key contains a null or is duplicated.

    ``problem`` is null_key or duplicate. For duplicates, ``copies`` is the key's row count.
    """
    key = to_key_list(key)
    non_null_df = df.dropna(subset=key)
    duplicate_keys = (
        non_null_df.groupBy(*key)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates = skew_join(non_null_df, duplicate_keys, key, "inner").withColumn(
        "problem", F.lit("duplicate")
    )
    null_key_df = df.filter(any_null(key)).withColumn("problem", F.lit("null_key"))
    return duplicates.unionByName(null_key_df, allowMissingColumns=True)


def orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null ``key`` values with no matching parent, each with its ``row_count``.

    Parents too large to broadcast are repartitioned across all shuffle partitions. Key-only rows
    compress so well that Spark would otherwise coalesce millions of them into one task, especially
    when a query runs several checks.
    """
    child_counts = (
        child_df.dropna(subset=key).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    parent_keys = parent_df.select(key).dropna()
    if not can_broadcast(parent_df):
        parent_keys = parent_keys.repartition(
            shuffle_partitions(parent_keys.sparkSession), key
        ).hint("shuffle_merge")
    return child_counts.join(parent_keys, key, "left_anti")

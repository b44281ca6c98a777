"""Id lookup by natural key, and creation of missing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.rules import first_match
from matinee.functions.text import BINARY_COLLATION, collated
from matinee.operators.groups import first_per_key
from matinee.operators.joins import Keys, skew_join, to_key_list
from matinee.operators.numbering import highest_id, number_rows


def with_collation(df: DataFrame, collation: str) -> DataFrame:
    """Apply ``collation`` to ``title`` and every ``..._name`` column.

    Joins and grouping on these columns then use it. Published tables keep plain strings.
    """
    if collation == BINARY_COLLATION:
        return df
    name_cols = (
        name for name in df.columns if name == "title" or name.endswith("_name")
    )
    return df.withColumns({name: collated(name, collation) for name in name_cols})


def resolve_natural_key(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    id_col: str,
    match_count_col: str = "matches",
) -> DataFrame:
    """Add the number of natural key matches in ``lookup_df``, and the id if there is exactly one.

    Duplicate keys in ``lookup_df`` never cause join fan-out or fail the query.
    """
    on = to_key_list(on)
    match_count = F.count("*")
    candidates = (
        lookup_df.dropna(subset=on)
        .groupBy(*on)
        .agg(
            match_count.alias(match_count_col),
            F.when(match_count == 1, F.min(id_col)).alias(id_col),
        )
    )
    return skew_join(df, candidates, on).withColumn(
        match_count_col, coalesce_zero(match_count_col)
    )


def get_or_create(
    requests: DataFrame,
    existing_df: DataFrame,
    name_col: str,
    id_col: str,
    order_by: str,
) -> DataFrame:
    """Return the first request for each non-null name, with the name's id and ``status``.

    The status is found, ambiguous (multiple records have the name; the id is null) or created.
    New names are assigned ids after the highest id in ``existing_df``, in request order.
    """
    first_requests = first_per_key(requests.dropna(subset=name_col), name_col, order_by)
    match_count = F.col("matches")
    numbered_df = number_rows(
        resolve_natural_key(first_requests, existing_df, name_col, id_col),
        [order_by],
        "_new_id",
        after=highest_id(existing_df, id_col),
        where=match_count == 0,
    )
    status = first_match(
        {"created": match_count == 0, "found": match_count == 1}, "ambiguous"
    )
    return numbered_df.select(
        *requests.columns,
        status.alias("status"),
        F.coalesce(id_col, "_new_id").alias(id_col),
    )

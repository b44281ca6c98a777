"""Tests for joins, per-group selection, numbering, table changes, constraints and name lookups."""

from __future__ import annotations

import io
import random
from contextlib import redirect_stdout

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.operators import changes, constraints, groups, joins, names
from matinee.operators.numbering import highest_id, number_rows
from tests.support import assert_same_rows, configured, create_df, limit_task_rows

KEY_VALUE_SCHEMA = "key BIGINT, value BIGINT"


@pytest.fixture
def rows(spark):
    return create_df(spark, KEY_VALUE_SCHEMA, [(1, 10), (1, 10), (2, None), (None, 30)])


def test_null_keys_never_match_and_duplicate_keys_do_not_fan_out(spark, rows):
    right_df = create_df(spark, "key BIGINT", [(1,), (1,), (None,)])
    assert_same_rows(joins.semi_join(rows, right_df, "key"), [(1, 10), (1, 10)])
    assert_same_rows(joins.anti_join(rows, right_df, "key"), [(2, None), (None, 30)])
    assert_same_rows(
        joins.flag_matches(rows, right_df, "key", "known").select("key", "known"),
        [(1, True), (1, True), (2, False), (None, False)],
    )


def test_prefilter_applies_only_to_large_table_with_broadcastable_batch(spark, rows):
    large_df = spark.range(100_000).toDF("key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert_same_rows(joins.prefilter_by_keys(large_df, rows, "key"), [(1,), (2,)])
        assert joins.prefilter_by_keys(large_df, large_df, "key") is large_df
        assert joins.prefilter_by_keys(rows, rows, "key") is rows


def test_key_range_filters_are_pushed_down_to_scan(spark, tmp_path):
    spark.range(10_000).toDF("key").write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    batch_df = create_df(spark, "key BIGINT", [(7,), (7,), (None,), (9_000,), (9_001,)])
    assert joins.filter_by_key_ranges(df, batch_df, "key") is df
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = joins.filter_by_key_ranges(df, batch_df, "key")
        assert joins.filter_by_key_ranges(
            df, batch_df.filter("key IS NULL"), "key"
        ).isEmpty()
    assert_same_rows(filtered_df, [(7,), (9_000,), (9_001,)])
    with redirect_stdout(io.StringIO()) as plan:
        filtered_df.explain("formatted")
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(key,7)" in plan.getvalue()


@pytest.mark.parametrize("outliers", [[], [-(1 << 63), (1 << 63) - 1]])
def test_key_ranges_cover_all_keys_of_sparse_batch(spark, outliers):
    keys = [*random.Random(0).sample(range(-9_000, 9_000), 200), *outliers]
    batch_df = create_df(spark, "key BIGINT", [(key,) for key in keys])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            joins.filter_by_key_ranges(batch_df, batch_df, "key"), batch_df
        )


def test_cross_join_returns_each_combination_once(spark):
    joined_df = joins.cross_join_axes(
        spark.range(20).toDF("a"), spark.range(3).toDF("b")
    )
    assert_same_rows(joined_df, [(a, b) for a in range(20) for b in range(3)])


def test_many_to_many_join_distributes_skewed_key_across_partitions(spark):
    left_df = create_df(
        spark, "key BIGINT, a BIGINT", [(1, a) for a in range(40)] + [(2, 0), (3, 0)]
    )
    right_df = create_df(
        spark, "key BIGINT, b BIGINT", [(1, b) for b in range(10)] + [(2, 0), (4, 0)]
    )
    with limit_task_rows(spark, 20):
        joined_df = joins.many_to_many_join(left_df, right_df, "key", "a")
    assert_same_rows(
        joined_df, [(1, a, b) for a in range(40) for b in range(10)] + [(2, 0, 0)]
    )
    assert (
        joined_df.filter("key = 1").select(F.spark_partition_id()).distinct().count()
        > 2
    )


def test_min_per_key_keeps_ties_and_ignores_nulls(spark):
    costs_df = create_df(
        spark, KEY_VALUE_SCHEMA, [(1, 5), (1, 5), (1, 7), (1, None), (2, None)]
    )
    assert_same_rows(
        groups.min_per_key_with_ties(costs_df, "key", "value"), [(1, 5), (1, 5)]
    )


def test_top_returns_first_n_rows_with_row_numbers(spark):
    assert_same_rows(groups.top(spark.range(9), [-F.col("id")], 2), [(1, 8), (2, 7)])
    assert groups.top(spark.range(0), [F.col("id")], 2).isEmpty()


def test_repeat_rows_numbers_copies_across_chunks(spark):
    with limit_task_rows(spark, 4):
        copies_df = groups.repeat_rows(
            create_df(spark, KEY_VALUE_SCHEMA, [(1, 1), (2, 4), (3, 9)]),
            "value",
            "copy",
        )
    expected = [
        (key, n, copy + 1) for key, n in [(1, 1), (2, 4), (3, 9)] for copy in range(n)
    ]
    assert_same_rows(copies_df, expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    keys = random.Random(0).sample(range(-(10**6), 10**6), 500) + [2**62, -(2**62)]
    df = create_df(spark, "key BIGINT", [(key,) for key in keys])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        max_id = highest_id(spark.range(41), "id")
        numbered_df = number_rows(
            df, ["key"], "id", after=max_id, where=F.col("key") % 3 != 0
        )
    expected_ids = {
        key: 41 + offset for offset, key in enumerate(sorted(k for k in keys if k % 3))
    }
    assert_same_rows(numbered_df, [(key, expected_ids.get(key)) for key in keys])


def test_first_id_of_an_empty_table_is_one(spark):
    max_id = highest_id(spark.range(0), "id")
    assert_same_rows(
        number_rows(spark.range(7, 8), ["id"], "new", after=max_id), [(7, 1)]
    )
    assert number_rows(spark.range(0), ["id"], "new").isEmpty()


def test_conform_to_schema_fills_defaults_and_enforces_not_null(rows):
    schema = StructType.fromDDL(
        "value INT, key BIGINT NOT NULL, rating INT, note STRING"
    )
    conformed_df = changes.conform_to_schema(
        rows.filter("key = 2"), schema, {"rating": 0}
    )
    assert_same_rows(conformed_df, [(None, 2, 0, None)])
    with pytest.raises(SparkRuntimeException, match="key must not be null"):
        changes.conform_to_schema(rows, schema, {}).collect()


def test_update_where_uses_original_values_and_skips_null_conditions(rows):
    swap = {"key": F.col("value"), "value": F.col("key")}
    updated_df = changes.update_where(rows, F.col("key") < F.col("value"), swap)
    assert_same_rows(updated_df, [(10, 1), (10, 1), (2, None), (None, 30)])


def test_update_from_assigns_null_values(spark, rows):
    updated_df = changes.update_from(
        rows, create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (9, 9)]), "key"
    )
    assert_same_rows(updated_df, [(1, None), (1, None), (2, None), (None, 30)])


def test_delete_where_keeps_rows_when_condition_is_null(rows):
    assert_same_rows(
        changes.delete_where(rows, F.col("value") < 20), [(2, None), (None, 30)]
    )


def test_snapshot_diff_uses_null_safe_comparison(spark):
    old_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, None), (3, None)])
    new_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, 5), (4, None)])
    diff_df = changes.diff_snapshots(old_df, new_df, "key").select(
        "key", "op", "new.value"
    )
    assert_same_rows(
        diff_df, [(2, "update", 5), (3, "delete", None), (4, "insert", None)]
    )


def test_nulls_violate_only_not_null_and_primary_key_constraints(spark, rows):
    assert_same_rows(
        constraints.rule_violations(rows, F.col("value") < 20), [(None, 30)]
    )
    assert_same_rows(
        constraints.enforce_constraint(rows, F.col("value") > 0, "negative"), rows
    )
    assert_same_rows(
        constraints.orphan_keys(
            rows, create_df(spark, KEY_VALUE_SCHEMA, [(2, 0)]), "key"
        ),
        [(1, 2)],
    )
    assert_same_rows(
        constraints.missing_values(rows, ["key", "value"]),
        [(2, None, "value"), (None, 30, "key")],
    )
    assert_same_rows(
        constraints.key_violations(rows, "key").select("key", "problem", "copies"),
        [(1, "duplicate", 2), (1, "duplicate", 2), (None, "null_key", None)],
    )


def test_constraint_violations_raise_errors(rows):
    with pytest.raises(SparkRuntimeException, match="too large"):
        constraints.enforce_constraint(rows, F.col("value") < 20, "too large").collect()
    with pytest.raises(constraints.ConstraintError):
        constraints.require_no_violations(rows, "rows found")


def test_length_counts_code_points(spark):
    text_df = create_df(spark, "text STRING", [("\U0001f3ac" * 2,), ("é ",), (None,)])
    assert_same_rows(
        constraints.overlong_values(text_df, {"text": 2}), [("é ", "text", 3, 2)]
    )


def test_get_or_create_assigns_new_ids_in_request_order(spark):
    lookup_df = create_df(
        spark, "id BIGINT, name STRING", [(4, "one"), (7, "twin"), (9, "twin")]
    )
    request_rows = [(6, "a"), (2, "z"), (8, "z"), (1, "one"), (3, "twin"), (0, None)]
    requests_df = create_df(spark, "turn BIGINT, name STRING", request_rows)
    assert_same_rows(
        names.get_or_create(requests_df, lookup_df, "name", "id", "turn"),
        [
            (1, "one", "found", 4),
            (2, "z", "created", 10),
            (3, "twin", "ambiguous", None),
            (6, "a", "created", 11),
        ],
    )

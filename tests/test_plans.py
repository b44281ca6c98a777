"""Tests that physical plans scale to large, skewed tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from matinee.operators.counters import bounded_counts
from matinee.operators.joins import skew_join
from matinee.plans.actors.search import actor_other_films_cost, similar_actors
from matinee.plans.actors.workload import suggest_young_actors
from matinee.plans.checkout.people import people_older_than
from matinee.plans.drinks.prices import restaurant_drink_prices
from matinee.plans.films.costs import (
    avg_cost_by_genre_studio,
    cheap_film_share,
    studio_genre_quota_grid,
)
from matinee.plans.films.lookups import sql_table_function
from matinee.plans.screenings.maintenance import (
    merge_screening_changes,
    read_screenings_between,
)
from matinee.plans.screenings.reports import least_screened_films
from matinee.sources.warehouse import Warehouse
from tests.support import configured

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        actor_other_films_cost,
        avg_cost_by_genre_studio,
        cheap_film_share,
        least_screened_films,
        restaurant_drink_prices,
        similar_actors,
        sql_table_function,
        studio_genre_quota_grid,
        suggest_young_actors,
    ],
)
def test_reports_avoid_cartesian_products_forced_broadcasts_and_python_udfs(
    spark, odd_dir, plan_of, job, monkeypatch
):
    plans = []

    def spy_on_write(df):
        plans.append(plan_of(df))
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_on_write))
    with configured(spark, NO_BROADCAST_CONF):
        plans.append(plan_of(job(spark, odd_dir)))
    assert not re.search(
        "CartesianProduct|Broadcast|Python|InArrow|InPandas", "".join(plans)
    )


def test_bounded_counts_avoids_python_udfs_for_small_groups(spark, plan_of):
    steps_df = spark.range(9).selectExpr(
        "id AS seq", "0 AS day", "1 AS step", "0 AS opening"
    )
    assert not re.search(
        "Python|InArrow", plan_of(bounded_counts(steps_df, "day", 1, 10))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    people_plan = plan_of(people_older_than(spark, odd_dir))
    assert "EqualTo(gender,no)" in people_plan and "password" not in people_plan
    avg_cost_plan = plan_of(avg_cost_by_genre_studio(spark, odd_dir))
    assert (
        "EqualTo(call_type,avg_cost)" in avg_cost_plan and "title" not in avg_cost_plan
    )
    assert "GreaterThanOrEqual(screening_date" in plan_of(
        cheap_film_share(spark, odd_dir)
    )


def test_date_range_read_prunes_month_partitions(spark, odd_dir, root):
    merge_screening_changes(spark, odd_dir, root)
    date_range = dt.date(2016, 12, 31), dt.date(2017, 1, 1)
    files = read_screenings_between(
        Warehouse(spark, odd_dir, root), *date_range
    ).inputFiles()
    assert {re.search("month=([^/]*)", path)[1] for path in files} == {
        "2016-12",
        "2017-01",
    }


def test_youngest_actors_query_avoids_full_sort(spark, odd_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(suggest_young_actors(spark, odd_dir))


def test_skew_join_with_own_aggregate_splits_hot_key(spark):
    small_partitions_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    key_expr = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(0)
    skewed_df = spark.range(0, 200_000, numPartitions=16).select(
        key_expr.alias("key"), F.xxhash64("id")
    )
    with configured(spark, NO_BROADCAST_CONF | small_partitions_conf):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        rows_per_task = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .value_counts()
        )
    assert max(rows_per_task.field("counts").to_pylist()) < 30_000

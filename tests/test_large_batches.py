"""Large batches keep task sizes bounded and avoid redundant table scans and shuffles."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from matinee.cli import discover_jobs
from matinee.operators import groups
from matinee.operators.constraints import orphan_keys
from matinee.operators.joins import ShuffleSpec, skew_join
from matinee.plans.films import popularity
from tests.support import (
    MONDAY,
    assert_matches_reference,
    assert_same_rows,
    call,
    change,
    configured,
    limit_task_rows,
    write_tables,
    written_plans,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
# With these settings, Spark defaults to one scan task for a small file, even if it is splittable.
LARGE_SCAN_PARTITIONS_CONF = {
    "spark.sql.leafNodeDefaultParallelism": 1,
    "spark.sql.files.openCostInBytes": 1,
}


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory) -> str:
    """Write 40 films, 600 screenings plus some duplicates, and 160 screening changes."""
    days = [MONDAY, MONDAY.replace(year=2016), None]
    screenings = [(n, n % 41 or None, n % 25, days[n % 3]) for n in range(600)]
    operations = ["insert", "update", "delete"]
    return write_tables(
        tmp_path_factory.mktemp("catalogue"),
        film=[(n, f"Part {n}", 100 * n, 2000, n % 2, 1, 5) for n in range(40)],
        actor=[(n, f"Extra {n}" if n else "Velmora Quindrax") for n in range(12)],
        film_cast=[(n % 12, n % 10) for n in range(45)],
        screening=screenings + screenings[::7],
        screening_change=[
            change(n, operations[n % 3], 5 * n % 700, days[n % 5 % 3], n % 43, n % 27)
            for n in range(160)
        ],
    )


def verify_job_and_capture_plans(spark, job_name: str, data_dir: str) -> list:
    job = discover_jobs()[job_name]
    with configured(spark, NO_BROADCAST_CONF), limit_task_rows(
        spark, 100
    ), written_plans(spark) as plans:
        assert_matches_reference(job(spark, data_dir), job, data_dir)
    return plans


def get_aggregation_task_counts(plans: list) -> list[int]:
    """Return the task count of each write that counts screenings by film without a join."""
    agg_plans = (
        p.text
        for p in plans
        if "distinct screening_id" in p.text and "Join" not in p.text
    )
    return [
        int(n)
        for n in re.findall(
            r"\(film_id.*, (\d+)\), REPARTITION_BY_NUM", "".join(agg_plans)
        )
    ]


@pytest.mark.parametrize("size", [2000, 4000])
def test_screening_aggregation_scales_tasks_and_counts_hot_key_exactly(spark, size):
    screenings_df = spark.range(size).selectExpr(
        "id AS screening_id", "if(id % 2 = 0, 0, id) AS film_id"
    )
    with configured(spark, NO_BROADCAST_CONF), limit_task_rows(
        spark, 50
    ), written_plans(spark) as plans:
        counts_df = popularity.count_screenings_for_batch(
            screenings_df.union(screenings_df), screenings_df
        )
    assert_same_rows(counts_df, [(0, size // 2), *((n, 1) for n in range(1, size, 2))])
    assert (
        get_aggregation_task_counts(plans)[0] >= size // 100
        and "_lane" in plans[0].text
    )


def test_guarded_deletes_repartition_screening_aggregation(spark, catalogue):
    assert get_aggregation_task_counts(
        verify_job_and_capture_plans(spark, "guarded_delete_rerate_audit", catalogue)
    )


def test_audited_writes_repartition_screening_aggregation(spark, catalogue):
    assert get_aggregation_task_counts(
        verify_job_and_capture_plans(spark, "audit_all_film_writes", catalogue)
    )


@pytest.mark.parametrize("name", ["popularity_on_insert", "popularity_on_delete"])
def test_popularity_refresh_repartitions_screening_aggregation(spark, catalogue, name):
    assert get_aggregation_task_counts(
        verify_job_and_capture_plans(spark, name, catalogue)
    )


def test_large_daily_checkout_batch_does_not_broadcast_calls_or_menus(spark, tmp_path):
    people = {n: f"person {n}" for n in range(30)}
    data_dir = write_tables(
        tmp_path,
        person=[{"person_id": name, "is_client": n > 2} for n, name in people.items()],
        cart=[(n, name, n % 10) for n, name in people.items()],
        cart_item=[(n, 1, 2) for n in people],
        lookup_entry=[(n, "restaurant", f"Inn {n}", n) for n in range(10)],
        menu_entry=[(n, "dish", 1, 7, 5) for n in range(10)],
        routine_call=[
            call(n, "checkout", person_id=name) for n, name in people.items()
        ],
    )
    job = discover_jobs()["checkout_in_daily_runs"]
    with limit_task_rows(spark, 20), written_plans(spark) as plans:
        assert_same_rows(job(spark, data_dir), [(MONDAY, 3, 20, 280, 20, 10)])
    broadcast_keys = re.findall(
        r"BroadcastHashJoin \[(\w+)", "".join(p.text for p in plans)
    )
    assert set(broadcast_keys) <= {"cart_id", "restaurant_id"}


def test_orphan_key_lookup_is_distributed_across_tasks(spark):
    child_df = spark.range(8000).selectExpr("id div 2 AS key")
    parent_df = spark.range(0, 4000, 2).toDF("key")
    with configured(spark, NO_BROADCAST_CONF):
        orphans = orphan_keys(child_df, parent_df, "key").withColumn(
            "task", F.spark_partition_id()
        )
        orphans = orphans.toArrow()
    assert_same_rows(orphans.drop_columns("task"), [(n, 2) for n in range(1, 4000, 2)])
    assert max(orphans["task"].value_counts().field("counts").to_pylist()) < 400


def test_actor_search_repartitions_screening_aggregation(spark, catalogue):
    assert get_aggregation_task_counts(
        verify_job_and_capture_plans(spark, "similar_actors", catalogue)
    )


def test_all_genres_actor_search_repartitions_screening_aggregation(spark, catalogue):
    assert get_aggregation_task_counts(
        verify_job_and_capture_plans(spark, "similar_actors_all_genres", catalogue)
    )


def test_actor_funnel_repartitions_screening_aggregation(spark, catalogue):
    assert get_aggregation_task_counts(
        verify_job_and_capture_plans(spark, "similar_actors_funnel", catalogue)
    )


def write_skewed_catalogue(output_dir, num_actors: int) -> str:
    """Write three roles per actor, plus hot actor/film keys and null, orphan and duplicate roles."""
    film_ids = range(1, num_actors + 1)
    roles = [(n, n + offset) for n in range(2, num_actors) for offset in range(3)]
    hot_key_roles = [(1, n) for n in film_ids] + [(n, 0) for n in range(num_actors)]
    edge_case_roles = [(0, 4), (0, 5), (None, 1), (3, None), (-1, 2)] + [(7, 8)] * 100
    return write_tables(
        output_dir,
        film=[{"film_id": 0}]
        + [
            (n, f"Part {n}", n % 7 * 9000 or None, 2000, n // 9 % 2 or None, n % 5)
            for n in film_ids
        ]
        + [(num_actors + 1, "Last part", 500, 2000, 2, 0)],
        actor=[
            (n, f"Extra {n}" if n else "Velmora Quindrax") for n in range(num_actors)
        ],
        film_cast=roles + roles[::11] + hot_key_roles + edge_case_roles,
        screening=[(n, n % num_actors // 2) for n in range(num_actors)],
    )


def assert_search_tasks_scale_with_rows(
    spark, job_name: str, output_dir, num_actors: int
) -> None:
    job = discover_jobs()[job_name]
    data_dir = write_skewed_catalogue(output_dir, num_actors)
    with limit_task_rows(spark, 40), written_plans(spark) as plans:
        result = job(spark, data_dir).toArrow()
    assert result.num_rows
    assert_matches_reference(result, job, data_dir)
    for step in (
        "distinct studio_id",
        "LeftSemi",
        "sum(copies",
        "min(cost",
        "sum(screenings",
    ):
        plan_text = "".join(p.text for p in plans if step in p.text)
        task_counts = re.findall(
            r"\((?:actor|film)_id.*, (\d+)\), REPARTITION_BY_NUM", plan_text
        )
        assert task_counts and min(map(int, task_counts)) >= 5 * num_actors / 160, step


@pytest.mark.parametrize("actors", [300, 600])
def test_all_genres_actor_search_scales_tasks_with_role_count(spark, tmp_path, actors):
    assert_search_tasks_scale_with_rows(
        spark, "similar_actors_all_genres", tmp_path, actors
    )


@pytest.mark.parametrize("actors", [300, 600])
def test_actor_funnel_scales_tasks_with_role_count(spark, tmp_path, actors):
    assert_search_tasks_scale_with_rows(
        spark, "similar_actors_funnel", tmp_path, actors
    )


@pytest.mark.parametrize("size", [2000, 4000])
def test_actor_funnel_scan_partition_size_stays_bounded_as_tables_grow(
    spark, tmp_path, monkeypatch, size
):
    num_films, num_actors = size // 4, size // 2
    data_dir = write_tables(
        tmp_path,
        film=[
            (n, f"Part {n}", n % 7 * 9000, 2000, n // 3 % 2, n % 5)
            for n in range(num_films)
        ],
        actor=[
            (n, f"Extra {n}" if n else "Velmora Quindrax") for n in range(num_actors)
        ],
        film_cast=[(n // 2, n % num_films) for n in range(size)],
        screening=[(n, n % num_films if n % 3 else 0) for n in range(size)],
    )
    max_partition_sizes = {
        f"{data_dir}/{table}.parquet": [] for table in ("film_cast", "screening")
    }
    for path in max_partition_sizes:
        pq.write_table(pq.read_table(path), path, row_group_size=100)

    def spy_on_write(df: DataFrame) -> DataFrameWriter:
        has_repartition = (
            "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()
        )
        for path, sizes in max_partition_sizes.items():
            if has_repartition and any(
                input_file.endswith(path) for input_file in df.inputFiles()
            ):
                scan_df = spark.read.parquet(path).select(
                    F.spark_partition_id().alias("task")
                )
                sizes.append(groups.get_max_group_size(scan_df, "task"))
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_on_write))
    job = discover_jobs()["similar_actors_funnel"]
    with configured(
        spark, NO_BROADCAST_CONF | LARGE_SCAN_PARTITIONS_CONF
    ), limit_task_rows(spark, 25):
        assert_matches_reference(job(spark, data_dir), job, data_dir)
    assert max(map(max, max_partition_sizes.values())) <= 1000


@pytest.mark.parametrize("chosen", [None, "2", "5000"])
def test_failed_write_restores_scan_partition_config(spark, chosen):
    session = spark.newSession()
    conf_key = "spark.sql.files.minPartitionNum"
    if chosen:
        session.conf.set(conf_key, chosen)
    failing_df = session.range(1).select(
        F.raise_error("made-up failure").cast("int").alias("n")
    )
    with pytest.raises(Exception, match="made-up failure"):
        ShuffleSpec(4000).written(failing_df)
    assert session.conf.get(conf_key, None) == chosen


def test_hot_key_does_not_reshuffle_counts_for_all_films(spark):
    screenings_df = spark.range(2000).selectExpr(
        "id AS screening_id", "if(id % 2 = 0, 0, id) AS film_id"
    )
    with configured(spark, NO_BROADCAST_CONF), limit_task_rows(
        spark, 50
    ), written_plans(spark) as plans:
        counts_df = popularity.count_screenings_for_batch(screenings_df, screenings_df)
    assert_same_rows(counts_df, popularity.count_screenings(screenings_df))
    assert [plan.text.count("Exchange") for plan in plans] == [1, 1]
    assert "isnotnull(_lane" in plans[1].text


def test_skew_join_distributes_duplicate_hot_key_rows_across_tasks(spark):
    key_expr = "CASE id % 4 WHEN 0 THEN id + 1 WHEN 1 THEN NULL ELSE 0 END AS key"
    skewed_df = spark.range(0, 8000, numPartitions=8).selectExpr(key_expr)
    lookup_df = spark.range(0, 8000, 3).selectExpr(
        "cast(id AS int) AS key", "-id AS detail"
    )
    with limit_task_rows(spark, 500):
        joined = skew_join(
            skewed_df,
            lookup_df,
            "key",
            spread=groups.plan_partitioning(skewed_df, "key", 8),
        )
        joined = joined.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(
        joined.drop_columns("task"), skewed_df.join(lookup_df, "key", "left")
    )
    assert max(joined["task"].value_counts().field("counts").to_pylist()) <= 2000


def count_plans_reading(plans: list, extract_name: str) -> int:
    return sum(
        any(f"/{extract_name}.parquet" in path for path in plan.files) for plan in plans
    )


def test_initial_refresh_reads_screening_extract_once(spark, catalogue):
    plans = verify_job_and_capture_plans(spark, "refresh_film_catalog", catalogue)
    assert count_plans_reading(plans, "screening") == 1


def test_initial_replay_reads_screening_extract_once_by_id_and_once_by_day(
    spark, catalogue
):
    plans = verify_job_and_capture_plans(spark, "replay_screening_changes", catalogue)
    assert count_plans_reading(plans, "screening") == 2


def test_per_change_rerating_reads_films_only_for_rating_and_writing(spark, catalogue):
    plans = verify_job_and_capture_plans(
        spark, "guarded_changes_rerate_audit", catalogue
    )
    assert (
        count_plans_reading(plans, "film")
        == count_plans_reading(plans, "screening")
        == 2
    )

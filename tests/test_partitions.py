"""Write cost scales with the size of the change, regardless of the number of earlier batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from matinee.functions.ranges import range_bucket_index
from matinee.plans.audit.cost_log import log_updates
from matinee.plans.films.popularity import (
    popularity_on_delete,
    popularity_on_insert,
    rate_popularity,
)
from matinee.plans.quality.loads import load_film_catalog
from matinee.sources.schemas import EXTRACT_SCHEMAS
from matinee.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    assert_same_rows,
    change,
    configured,
    create_df,
    count_rows_written,
    limit_partition_rows,
    limit_task_rows,
    write_tables,
    written_plans,
)

NUM_BATCHES = 40


def get_part_paths(warehouse: Warehouse, table_name: str) -> set[str]:
    return {part.path for part in warehouse.stored[table_name].parts}


@pytest.mark.parametrize(
    "cuts", [[], [0], [-(2**62), -1, 3, 4, 2**62 + 1], [*range(-90, 90, 2)]]
)
def test_range_bucket_index_maps_values_to_buckets(spark, cuts):
    values = [-(2**63), -(2**62), -1, 0, 3, 5, 2**62, 2**63 - 1]
    df = create_df(spark, "value BIGINT", [(value,) for value in [*values, None]])
    expected = [
        (value, sum(boundary <= value for boundary in cuts)) for value in values
    ]
    assert_same_rows(
        df.withColumn("n", range_bucket_index(df.value, cuts)), [*expected, (None, 0)]
    )


def test_single_row_upserts_rewrite_only_affected_partition(spark, tmp_path, root):
    titles = {n * n: "Old" for n in range(2000)}
    warehouse = Warehouse(
        spark, write_tables(tmp_path / "data", film=titles.items()), root
    )
    with limit_partition_rows(spark, 100):
        with warehouse.release() as release:
            release.load("film", warehouse.table("film"), size=len(titles))
        assert len(get_part_paths(warehouse, "film")) == 20
        for film_id in random.Random(0).sample(sorted(titles), NUM_BATCHES):
            paths_before, titles[film_id] = get_part_paths(warehouse, "film"), "New"
            with warehouse.release() as release:
                update_df = create_df(
                    spark, "film_id BIGINT, title STRING", [(film_id, "New")]
                )
                release.upsert("film", update_df, ["film_id"])
            paths_after = get_part_paths(warehouse, "film")
            assert (
                len(paths_before - paths_after) == len(paths_after - paths_before) == 1
            )
            assert count_rows_written(root, "film", warehouse.version) <= 120
    assert_same_rows(warehouse.table("film").select("film_id", "title"), titles.items())


@pytest.mark.parametrize("layout", [{}, {"month_of": "screening_date", "buckets": 2}])
def test_random_merges_and_appends_produce_expected_rows(spark, tmp_path, root, layout):
    rng = random.Random(1)
    days = [None, dt.date(2018, 5, 1), dt.date(2018, 6, 30)]
    ids = [-(2**63), *range(-30, 300, 3), 2**63 - 1]

    def generate_rows(keys):
        return {
            key: (key, rng.choice([None, 1, 2]), 1, rng.choice(days)) for key in keys
        }

    expected = generate_rows(ids[::3])
    warehouse = Warehouse(
        spark, write_tables(tmp_path / "data", screening=expected.values()), root
    )
    with limit_partition_rows(spark, 4):
        if layout:
            with warehouse.release() as release:
                release.load("screening", warehouse.table("screening"), **layout)
        for batch_size in (1, 40, 2, 30):
            merge_keys = rng.sample(ids, batch_size)
            upserts = generate_rows(merge_keys[::2])
            expected = {
                key: row for key, row in expected.items() if key not in merge_keys
            } | upserts
            inserts = generate_rows(rng.sample(sorted(set(ids) - set(expected)), 9))
            expected |= inserts
            with warehouse.release() as release:
                keys_df = create_df(
                    spark, "screening_id BIGINT", [(key,) for key in merge_keys]
                )
                release.merge(
                    "screening",
                    keys_df,
                    create_df(spark, EXTRACT_SCHEMAS["screening"], upserts.values()),
                )
                release.append(
                    "screening",
                    create_df(spark, EXTRACT_SCHEMAS["screening"], inserts.values()),
                )
            assert_same_rows(warehouse.table("screening"), expected.values())
            assert warehouse.row_count("screening") == len(expected)
    assert len({part.start for part in warehouse.stored["screening"].parts}) > 2
    max_id_col = warehouse.highest_id("screening_id", "screening")
    assert spark.range(1).select(max_id_col).first()[0] == max(expected)


def test_rerating_one_film_writes_one_partition_and_noop_writes_nothing(
    spark, tmp_path, root
):
    data_dir = write_tables(
        tmp_path / "data",
        film=[(n, "Part", 1, 2000, None, None, 5) for n in range(1000)],
        screening_change=[change(1, "insert", 1, film_id=512), change(2, "delete", 9)],
    )
    with limit_partition_rows(spark, 100):
        load_film_catalog(spark, data_dir, root)
        assert_same_rows(
            popularity_on_insert(spark, data_dir, root).filter("touched"),
            [(512, True, 1)],
        )
        assert popularity_on_delete(spark, data_dir, root).filter("touched").isEmpty()
    assert 0 < count_rows_written(root, "film", 2) <= 120
    assert (
        count_rows_written(root, "film", 3)
        == count_rows_written(root, "screening", 3)
        == 0
    )


def test_cost_log_is_append_only_and_assigns_ids_without_scanning(
    spark, tmp_path, root
):
    warehouse = Warehouse(spark, write_tables(tmp_path / "data"), root)

    def log_and_count_reads(*seqs):
        changes_df = create_df(
            spark,
            EXTRACT_SCHEMAS["film_change"],
            [(seq, NOON, "update", 1) for seq in seqs],
        )
        with limit_task_rows(spark, 1), written_plans(spark) as plans:
            log_updates(warehouse, changes_df)
        return sum("/cost_log" in path for plan in plans for path in plan.files)

    log_and_count_reads(0, 1)
    assert [log_and_count_reads(seq) for seq in range(2, NUM_BATCHES + 1)] == [0] * (
        NUM_BATCHES - 1
    )
    assert log_and_count_reads(7, NUM_BATCHES + 1) == 1
    expected = [(seq + 1, seq) for seq in range(NUM_BATCHES + 2)]
    assert count_rows_written(root, "cost_log") == len(expected)
    assert_same_rows(warehouse.table("cost_log").select("log_id", "seq"), expected)

    with warehouse.release() as release:
        release.compact("cost_log")
    assert len(get_part_paths(warehouse, "cost_log")) == 1
    assert_same_rows(warehouse.table("cost_log").select("log_id", "seq"), expected)
    assert "scalar" not in str(warehouse.highest_id("log_id", "cost_log")).lower()


def test_bucketed_tables_aggregate_and_join_by_film_without_shuffle(
    spark, odd_dir, tmp_path
):
    unbucketed_root = str(tmp_path / "plain")
    bucketed_root = str(tmp_path / "it's bucketed")
    load_film_catalog(spark, odd_dir, unbucketed_root)
    load_film_catalog(spark, odd_dir, bucketed_root, buckets=3)
    for root in (unbucketed_root, bucketed_root):
        popularity_on_delete(spark, odd_dir, root)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), written_plans(
        spark
    ) as plans:
        tiers_df = rate_popularity(spark, odd_dir, bucketed_root)
        read_table = Warehouse(spark, odd_dir, bucketed_root).table
        read_table("film_cast").join(read_table("film"), "film_id").write.format(
            "noop"
        ).mode("append").save()
    scan_plans = [
        plan.text
        for plan in plans
        if "screening_id" in plan.text or "actor_id" in plan.text
    ]
    assert len(scan_plans) == 2
    assert all(
        "Bucketed: true" in text and "Exchange" not in text for text in scan_plans
    )
    assert_same_rows(tiers_df, rate_popularity(spark, odd_dir, unbucketed_root))

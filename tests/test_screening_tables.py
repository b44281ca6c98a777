"""Tests for the output tables of the screening jobs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from matinee.plans.screenings import replay
from matinee.plans.screenings.capacity import suggest_screening_days
from matinee.plans.screenings.guards import (
    guard_screening_delete,
    guard_screening_update,
    guarded_delete_rerate_audit,
)
from matinee.plans.screenings.maintenance import (
    merge_screening_changes,
    purge_old_screenings,
    read_screenings_between,
)
from matinee.plans.screenings.replay import replay_screening_changes
from matinee.plans.screenings.rerating import guarded_changes_rerate_audit
from matinee.sources.warehouse import Warehouse
from tests.serial_models import replayed_schedule
from tests.support import (
    NOON,
    assert_same_rows,
    change,
    read_tables,
    limit_task_rows,
    stopped_before_publishing,
    write_tables,
)

MAY, JUNE, JULY = (dt.date(2018, month, 15) for month in (5, 6, 7))


def test_deletes_below_daily_minimum_are_rejected(spark, tmp_path, root):
    screenings = [(n, 1, 1, MAY) for n in (1, 1, 2, 3)] + [(4, 1, 1, None)]
    requests = [change(seq, "delete", n) for seq, n in enumerate([1, 1, 3, 2, 3, 4, 9])]
    data_dir = write_tables(tmp_path, screening=screenings, screening_change=requests)
    rejected = dict(
        enumerate(["not_found", *["last_of_day"] * 3, "no_date", "not_found"], start=1)
    )
    for _ in range(2):
        guard_screening_delete(spark, data_dir, root, min_per_day=2)
    read_table = Warehouse(spark, data_dir, root).table
    assert_same_rows(read_table("screening"), screenings[2:])
    assert_same_rows(
        read_table("refused_screening_delete").select("seq", "outcome"),
        rejected.items(),
    )


def test_updates_enforce_daily_capacity_and_store_last_accepted_request(
    spark, tmp_path, root
):
    screenings = [(n, 1, 1, MAY) for n in range(9)] + [
        (n, 1, 1, JUNE) for n in range(10, 20)
    ]
    requests = [
        change(1, "insert", 50, JULY),
        change(2, "update", 50, MAY),
        change(3, "update", 10, MAY),
        change(4, "update", 11, JUNE, film_id=2),
        change(5, "update", 0, None),
    ]
    data_dir = write_tables(tmp_path, screening=screenings, screening_change=requests)
    guard_screening_update(spark, data_dir, root)
    read_table = Warehouse(spark, data_dir, root).table
    assert_same_rows(
        read_table("screening"), [*screenings[1:], (50, 1, 1, MAY), (0, 1, 1, None)]
    )
    assert_same_rows(read_table("refused_screening_update").select("seq"), [(3,), (4,)])


def test_delete_updates_popularity_and_audit_log_in_same_release(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path,
        film=[(1, "Dawn", 70, 2000, 1, 1, 5), (2, "Dusk", 80, 2000, 1, 1, 5)],
        screening=[(1, 1, 1, MAY), (2, 2, 1, MAY)],
        screening_change=[change(1, "delete", 1), change(2, "delete", 2)],
    )
    guarded_delete_rerate_audit(spark, data_dir, root, run_at=NOON)
    warehouse = Warehouse(spark, data_dir, root)
    read_table = warehouse.table
    assert warehouse.version == 1
    assert_same_rows(read_table("screening"), [(2, 2, 1, MAY)])
    assert_same_rows(
        read_table("film").select("film_id", "popularity"), [(1, 1), (2, 5)]
    )
    expected_log_row = (
        1,
        None,
        1,
        "Dawn",
        NOON,
        "cost_increase",
        70,
        70,
        1,
        "guarded_delete",
        1,
    )
    assert_same_rows(read_table("cost_log"), [expected_log_row])


def test_high_volume_cinema_is_replayed_in_blocks(spark, odd_dir, root, monkeypatch):
    outcomes, schedule = replayed_schedule(read_tables(odd_dir))
    first_blocks = []
    original_walk_groups = replay.walk_groups

    def walk_groups_spy(steps_df, *args):
        first_blocks.append(steps_df.agg({"block": "min"}).first()[0])
        return original_walk_groups(steps_df, *args)

    monkeypatch.setattr(replay, "walk_groups", walk_groups_spy)
    with limit_task_rows(spark, 30):
        assert_same_rows(replay_screening_changes(spark, odd_dir, root), outcomes)
    assert len(first_blocks) > 1 and first_blocks == sorted(set(first_blocks))
    read_table = Warehouse(spark, odd_dir, root).table
    assert_same_rows(
        read_table("screening"),
        [
            (row.screening_id, row.film_id, row.cinema_id, row.screening_date)
            for row in schedule
        ],
    )
    assert_same_rows(
        read_table("refused_screening_change").select("seq", "outcome"),
        [(seq, outcome) for seq, _, outcome, _ in outcomes if outcome != "applied"],
    )


def test_each_change_updates_popularity_and_audit_log_once(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path,
        film=[(1, "Dawn", 70, 2000, 1, 1, 5), (2, "Dusk", 80, 2000, 1, 1, None)],
        screening=[(1, 1, 1, MAY), (1, 1, 1, MAY), (2, 1, 1, MAY)],
        screening_change=[
            change(1, "insert", 3, MAY),
            change(2, "update", 1, JUNE, film_id=2, cinema_id=2),
            change(3, "delete", 1, MAY),
        ],
    )
    expected_ratings = [(1, 1, 1, 3, 5, 2), (2, 2, 1, 2, 2, 1), (3, 2, 2, 1, None, 1)]
    for _ in range(2):
        assert_same_rows(
            guarded_changes_rerate_audit(spark, data_dir, root), expected_ratings
        )
    read_table = Warehouse(spark, data_dir, root).table
    assert_same_rows(
        read_table("screening"), [(1, 2, 2, JUNE), (2, 1, 1, MAY), (3, 1, 1, MAY)]
    )
    assert_same_rows(
        read_table("film").select("film_id", "popularity"), [(1, 1), (2, 1)]
    )
    assert_same_rows(
        read_table("refused_screening_change")["seq", "outcome"], [(3, "last_of_day")]
    )
    assert_same_rows(
        read_table("cost_log").select("log_id", "action", "old_cost", "new_cost"),
        [
            (n, "cost_increase", cost, cost)
            for n, cost in enumerate([70, 70, 80], start=1)
        ],
    )


def get_written_month_partitions(root, version):
    return {
        path.name
        for path in Path(root).glob(f"data/{version:010d}-*/screening*/month=*")
    }


def test_incremental_merges_and_purges_rewrite_only_affected_partitions(
    spark, tmp_path, root
):
    screenings = [
        (1, 1, 1, MAY),
        (1, 1, 1, MAY),
        (2, 1, 1, JUNE),
        (3, 1, 1, JULY),
        (4, 1, 1, None),
    ]
    feed = [change(5, "delete", 9)]
    initial_dir = write_tables(
        tmp_path / "a", screening=screenings, screening_change=feed
    )
    merge_screening_changes(spark, initial_dir, root)
    assert len(get_written_month_partitions(root, 1)) == 4

    feed = [change(4, "insert", 9, JULY), change(6, "update", 1, JUNE)]
    changes_dir = write_tables(tmp_path / "b", screening_change=feed)
    with stopped_before_publishing():
        merge_screening_changes(spark, changes_dir, root)
    assert_same_rows(
        Warehouse(spark, changes_dir, root).table("screening"), screenings[1:]
    )

    merged_df = merge_screening_changes(spark, changes_dir, root)
    assert_same_rows(
        merged_df, [(1, 1, 1, JUNE, 6), *((*row, None) for row in screenings[2:])]
    )
    assert get_written_month_partitions(root, 2) == {"month=2018-06"}
    assert read_screenings_between(
        Warehouse(spark, changes_dir, root), MAY, MAY
    ).isEmpty()
    assert_same_rows(merge_screening_changes(spark, changes_dir, root), merged_df)

    assert_same_rows(
        purge_old_screenings(spark, changes_dir, root, before=JULY), screenings[3:]
    )
    assert get_written_month_partitions(root, 4) == set()


def test_guarded_changes_rewrite_only_affected_partitions(spark, tmp_path, root):
    screenings = [(1, 1, 1, MAY), (2, 1, 1, MAY), (3, 1, 1, JUNE), (4, 1, 1, JULY)]
    merge_screening_changes(
        spark, write_tables(tmp_path / "a", screening=screenings), root
    )
    feed = [change(1, "delete", 1), change(2, "update", 3, JUNE, film_id=2)]
    data_dir = write_tables(tmp_path / "b", screening_change=feed)
    guard_screening_delete(spark, data_dir, root)
    guard_screening_update(spark, data_dir, root)
    assert [get_written_month_partitions(root, n) for n in (2, 3)] == [
        {"month=2018-05"},
        {"month=2018-06"},
    ]
    expected = [screenings[1], (3, 2, 1, JUNE), screenings[3]]
    assert_same_rows(Warehouse(spark, data_dir, root).table("screening"), expected)


def test_available_days_are_still_suggested_after_rejection(spark, tmp_path, root):
    full_day = [(n, 1, 1, MAY) for n in range(10)]
    data_dir = write_tables(
        tmp_path, screening=full_day, screening_change=[change(1, "insert", 50, MAY)]
    )
    guard_screening_update(spark, data_dir, root)
    suggestion = (1, 50, 1, MAY, MAY + dt.timedelta(days=1))
    assert_same_rows(suggest_screening_days(spark, data_dir, root), [suggestion])

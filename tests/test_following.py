"""Test change data capture: row images, their consumers, and downstream rating and auditing."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matinee.cli import main
from matinee.functions import dates
from matinee.plans.audit import following
from matinee.plans.audit.cost_log import audit_cost_changes
from matinee.plans.audit.following import audit_all_film_writes
from matinee.plans.films.maintenance import merge_film_changes
from matinee.plans.films.raises import raise_cost_by_cast_size, raise_cost_with_audit
from matinee.plans.screenings.guards import (
    guard_screening_delete,
    guarded_delete_rerate_audit,
)
from matinee.plans.screenings.maintenance import purge_old_screenings
from matinee.plans.screenings.replay import replay_screening_changes
from matinee.plans.screenings.rerating import guarded_changes_rerate_audit
from matinee.sources.warehouse import Warehouse
from tests.serial_models import replay_film_audit
from tests.support import (
    MONDAY,
    NOON,
    assert_matches_reference,
    assert_same_rows,
    create_df,
    read_tables,
    limit_task_rows,
    stopped_before_publishing,
    write_tables,
)

FILM_SCHEMA = "film_id BIGINT, cost BIGINT"
LARGE_CAST = [(actor, 1) for actor in range(4)]


@pytest.fixture
def clock(monkeypatch):
    """Provide a settable fake clock that advances one second on each ``now()`` call."""

    def now():
        clock.time += dt.timedelta(seconds=1)
        return clock.time

    clock = SimpleNamespace(time=dt.datetime(2030, 1, 31, 23, 0), now=now)
    monkeypatch.setattr(dates, "dt", SimpleNamespace(datetime=clock))
    return clock


def test_every_write_operation_records_row_images(spark, tmp_path, root):
    warehouse = Warehouse(
        spark, write_tables(tmp_path, film=[(1, "A", 10), (2, "B", 20)]), root
    )
    with warehouse.release(cause="edit") as release:
        release.append("film", create_df(spark, FILM_SCHEMA, [(3, 30)]))
        release.upsert(
            "film", create_df(spark, FILM_SCHEMA, [(3, 31), (4, 40)]), ["film_id"]
        )
        release.delete("film", create_df(spark, "film_id BIGINT", [(1,), (9,)]))
        release.delete_where("film", F.col("cost") == 20)
    with warehouse.release(cause="swap") as release:
        release.replace("film", create_df(spark, FILM_SCHEMA, [(3, 31), (4, 41)]))
    assert_same_rows(
        warehouse.table("film_image").select(
            "cause", "write_no", "side", "film_id", "cost"
        ),
        [
            ("edit", 0, "after", 3, 30),
            ("edit", 1, "before", 3, 30),
            ("edit", 1, "after", 3, 31),
            ("edit", 1, "after", 4, 40),
            ("edit", 2, "before", 1, 10),
            ("edit", 3, "before", 2, 20),
            ("swap", 0, "before", 4, 40),
            ("swap", 0, "after", 4, 41),
        ],
    )


def test_each_consumer_reads_changes_exactly_once_despite_failure(
    spark, tmp_path, root
):
    data_dir = write_tables(tmp_path)

    def consume(consumer, *causes):
        with Warehouse(spark, data_dir, root).release() as release:
            images_df = release.take_images("film", consumer, *causes)
            return (
                []
                if images_df is None
                else sorted(row.film_id for row in images_df.collect())
            )

    for film_id, cause in enumerate(["one", "other", "one"]):
        with Warehouse(spark, data_dir, root).release(cause=cause) as release:
            release.append("film", create_df(spark, FILM_SCHEMA, [(film_id, 1)]))
    with stopped_before_publishing():
        consume("first")
    assert [consume("first", "other"), consume("first"), consume("first")] == [
        [1],
        [0, 2],
        [],
    ]
    assert consume("second") == [0, 1, 2]


@pytest.mark.parametrize(
    ("guard", "chain"),
    [
        (guard_screening_delete, guarded_delete_rerate_audit),
        (replay_screening_changes, guarded_changes_rerate_audit),
    ],
)
def test_chained_job_output_is_unaffected_by_prior_guard_run(
    spark, odd_dir, tmp_path, guard, chain
):
    fresh_root = str(tmp_path / "alone")
    guarded_root = str(tmp_path / "after")
    chain(spark, odd_dir, fresh_root, run_at=NOON)
    guard(spark, odd_dir, guarded_root)
    assert_matches_reference(
        chain(spark, odd_dir, guarded_root, run_at=NOON), chain, odd_dir
    )
    audit_all_film_writes(spark, odd_dir, guarded_root, catch_up_only=True)
    for name in ("film", "screening", "cost_log"):
        dfs = (
            Warehouse(spark, odd_dir, root).table(name)
            for root in (guarded_root, fresh_root)
        )
        assert_same_rows(*(df.drop("release") for df in dfs))


def test_writes_from_other_jobs_are_audited_exactly_once(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path,
        film=[(1, "Dawn", 1000, 2000, 1, 1, 5), (2, "Dusk", 7, 2000, 1, 1, 5)],
        film_cast=LARGE_CAST,
        screening=[
            (1, 1, 1, dt.date(2016, 1, 1)),
            *((n, 3, 1, MONDAY) for n in (2, 3, 4)),
        ],
        film_change=[
            (1, NOON, "update", 2, "Dusk", 7, "Dusk", 6),
            (2, NOON, "delete", 2),
            (3, NOON, "insert", 3, None, None, "Noon", 30),
            (4, NOON, "update", 1, "Dawn", 1000, "Dawn", 2000),
        ],
    )
    for job in (audit_cost_changes, merge_film_changes, raise_cost_with_audit):
        job(spark, data_dir, root)
    for job in (raise_cost_by_cast_size, purge_old_screenings):
        job(spark, data_dir, root)
    expected = [
        (1, "update", None, 7, 6, None),
        (2, "update", 1, 1000, 2000, None),
        (3, "raise", 1, 2000, 2100, 5),
        (4, "insert", 3, 30, 30, 2),
        (5, "raise", 1, 2100, 2205, 5),
        (6, "purge", 1, 2205, 2205, 1),
    ]
    for _ in range(2):
        assert_same_rows(
            audit_all_film_writes(spark, data_dir, root, catch_up_only=True), expected
        )
    films_df = (
        Warehouse(spark, data_dir, root)
        .table("film")
        .select("film_id", "cost", "popularity")
    )
    assert_same_rows(films_df, [(1, 2205, 1), (3, 30, 2)])


def test_failed_run_resumes_next_day(spark, odd_dir, root, clock, monkeypatch):
    def crash(*_):
        raise ConnectionError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        ConnectionError
    ), limit_task_rows(spark, 20):
        patch.setattr(following, "purge", crash)
        audit_all_film_writes(spark, odd_dir, root)
    first_run_at, clock.time = clock.time, clock.time + dt.timedelta(hours=2)
    audit_all_film_writes(spark, odd_dir, root)
    second_run_at = clock.time
    assert_matches_reference(
        audit_all_film_writes(spark, odd_dir, root), audit_all_film_writes, odd_dir
    )

    table, (log, films) = Warehouse(spark, odd_dir, root).table, replay_film_audit(
        read_tables(odd_dir)
    )
    columns = table("film").columns
    assert_same_rows(
        table("film"), [tuple(getattr(f, name) for name in columns) for f in films]
    )
    decrease_flags = [
        None not in (row.old_cost, row.new_cost) and row.old_cost > row.new_cost
        for row in log
    ]
    assert_same_rows(
        table("cost_log").selectExpr("title", "action = 'cost_decrease'", "changed_at"),
        [
            (
                row.title,
                is_decrease,
                second_run_at if row.cause == "purge" else first_run_at,
            )
            for row, is_decrease in zip(log, decrease_flags)
        ],
    )


def test_cli_uses_current_time_and_increases_cost_once_per_day(
    spark, tmp_path, root, clock
):
    data_dir = write_tables(tmp_path, film=[(1, "Dawn", 1000)], film_cast=LARGE_CAST)
    run_timestamps = []
    for days in (0, 0, 30):
        clock.time += dt.timedelta(days)
        main(["raise_cost_with_audit", "--data", data_dir, "--warehouse", root])
        run_timestamps.append(clock.time)
    for name in ("cost_log", "cost_raise_entry"):
        log_df = (
            Warehouse(spark, data_dir, root)
            .table(name)
            .select("changed_at", "new_cost")
        )
        assert_same_rows(log_df, [(run_timestamps[0], 1050), (run_timestamps[2], 1102)])

"""Test the output tables and idempotency of the film and audit jobs."""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from matinee.plans.actors.workload import actors_youngest_first
from matinee.plans.audit.cost_log import audit_cost_changes, delete_films_set_null
from matinee.plans.films.maintenance import (
    add_popularity_column,
    append_films,
    insert_new_films,
    merge_film_changes,
)
from matinee.plans.films.popularity import (
    popularity_on_delete,
    popularity_on_insert,
    rate_popularity,
)
from matinee.plans.films.raises import raise_cost_by_cast_size, raise_cost_with_audit
from matinee.plans.films.refresh import refresh_film_catalog
from matinee.plans.films.registration import (
    register_films,
    register_films_by_budget,
    register_films_serial,
)
from matinee.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    configured,
    create_df,
    run_sql,
    stopped_before_publishing,
    write_tables,
)

NOON = dt.datetime(2018, 1, 1, 12)


@pytest.mark.parametrize(
    "job",
    [
        audit_cost_changes,
        delete_films_set_null,
        insert_new_films,
        merge_film_changes,
        raise_cost_with_audit,
        refresh_film_catalog,
    ],
)
def test_job_is_idempotent(spark, odd_dir, root, job):
    job(spark, odd_dir, root)
    films_df = Warehouse(spark, odd_dir, root).table("film")
    assert_matches_reference(job(spark, odd_dir, root), job, odd_dir)
    assert_same_rows(Warehouse(spark, odd_dir, root).table("film"), films_df)


def test_cost_increase_applies_once_per_run_timestamp(spark, tmp_path, root):
    films = [(1, "Dawn", 1000, 2000, 1, 1, 3)]
    cast = [(actor, 1) for actor in range(4)]
    data_dir = write_tables(tmp_path, film=films, film_cast=cast)
    with stopped_before_publishing():
        raise_cost_by_cast_size(spark, data_dir, root)
    for _ in range(2):
        assert_same_rows(
            raise_cost_by_cast_size(spark, data_dir, root), [(1, 4, 1000, 1050)]
        )
    raise_cost_by_cast_size(spark, data_dir, root, run_at=NOON)
    assert_same_rows(
        Warehouse(spark, data_dir, root).table("film"),
        [(1, "Dawn", 1102, 2000, 1, 1, 3)],
    )


def test_cost_log_retains_deleted_films_and_continues_id_sequence(
    spark, tmp_path, root
):
    films = [(30, "Dawn", 900), (31, "Dusk", 5)]
    changes = [
        (1, NOON, "update", 30, "Dawn", 900, "Dawn", 400),
        (2, NOON, "update", 31, "Dusk", 5, "Dusk II", 5),
        (3, NOON, "update", 30, "Dawn", 400, "Dawn", 700),
        (4, NOON, "delete", 30, "Dawn", 700),
    ]
    first_dir = write_tables(tmp_path / "first", film=films, film_change=changes[:2])
    assert audit_cost_changes(spark, first_dir, root, changed_only=True).count() == 1
    later_dir = write_tables(tmp_path / "later", film=films, film_change=changes)
    log_df = delete_films_set_null(spark, later_dir, root)
    assert_same_rows(
        log_df.select("log_id", "film_id", "title", "action", "new_cost"),
        [
            (1, None, "Dawn", "cost_decrease", 400),
            (2, 31, "Dusk", "cost_increase", 5),
            (3, None, "Dawn", "cost_increase", 700),
        ],
    )
    warehouse = Warehouse(spark, later_dir, root)
    assert_same_rows(warehouse.table("film").select("film_id"), [(31,)])
    tracking_tables = {"film_image", "served_film_delete", "logged_film_delete"}
    assert set(warehouse.stored) == {"film", "cost_log", *tracking_tables}


def test_incremental_popularity_refresh_matches_full_refresh(spark, odd_dir, root):
    for job in (rate_popularity, popularity_on_insert, popularity_on_delete):
        job(spark, odd_dir, root)
    refreshed_df = Warehouse(spark, odd_dir, root).table("film")
    rate_popularity(spark, odd_dir, root)
    assert_same_rows(refreshed_df, Warehouse(spark, odd_dir, root).table("film"))
    source_films = run_sql(odd_dir, "SELECT * EXCLUDE (popularity) FROM film")
    assert_same_rows(refreshed_df.drop("popularity"), source_films)


def test_migrated_table_applies_default_and_constraints_to_inserts(
    spark, tmp_path, root
):
    data_dir = write_tables(tmp_path, film=[(1, "Dawn", 5, 2000, 1, 1, 9)])
    add_popularity_column(spark, data_dir, root)
    warehouse = Warehouse(spark, data_dir, root)
    append_films(
        warehouse, create_df(spark, "seq BIGINT, film_id BIGINT", [(1, 2), (2, 1)])
    )
    rows = [(3, 3, 6), (4, 3, 5), (5, 4, -1)]
    append_films(
        warehouse, create_df(spark, "seq BIGINT, film_id BIGINT, popularity INT", rows)
    )
    rerun_df = add_popularity_column(spark, data_dir, root)
    assert_same_rows(rerun_df.select("film_id", "popularity"), [(1, 0), (2, 0), (3, 5)])
    assert_same_rows(
        warehouse.table("refused_film_insert").select("seq", "reason"),
        [
            (2, "id_taken"),
            (3, "popularity_out_of_range"),
            (5, "popularity_out_of_range"),
        ],
    )


def test_actor_export_is_globally_sorted_across_part_files(spark, odd_dir, root):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        file_uris = sorted(actors_youngest_first(spark, odd_dir, root).inputFiles())
    ranks_per_file = [
        pq.read_table(urlparse(uri).path)["place"].to_pylist() for uri in file_uris
    ]
    assert len(ranks_per_file) > 1
    assert sum(ranks_per_file, []) == list(range(1, 61))


def registration(call_id, title, studio, actor="Ann", cost=1):
    return {
        "call_id": call_id,
        "called_at": NOON,
        "call_type": "register_film",
        "title": title,
        "cost": cost,
        "release_year": 2018,
        "studio_name": studio,
        "genre_name": "Drama",
        "actor_name": actor,
        "birth_text": "1990-01-01",
    }


def catalogue(data_dir, calls):
    """Write a catalogue with studios of 49, 50 and 51 recent films and an actor at the budget cap."""
    films = [
        (100 * n + k, f"{n}/{k}", 1, 2018, n, 1, 1)
        for n in (49, 50, 51)
        for k in range(n)
    ]
    birth_date = dt.date(1990, 1, 1)
    return write_tables(
        data_dir,
        film=[*films, (7, "Epic", 5_000_000, 1999, None, 1, 1)],
        lookup_entry=[
            (1, "genre", "Drama"),
            *((n, "studio", f"S{n}") for n in (49, 50, 51)),
        ],
        actor=[
            (1, "Ann", birth_date),
            (2, "Star", birth_date),
            (3, "Kid", dt.date(2005, 1, 1)),
        ],
        film_cast=[(2, 7)],
        routine_call=calls,
    )


def test_quota_rules_reject_on_opposite_sides_of_threshold(spark, tmp_path):
    data_dir = catalogue(
        tmp_path, [registration(n, f"New {n}", f"S{n}") for n in (49, 50, 51)]
    )
    columns = ["call_id", "code"]
    assert_same_rows(
        register_films(spark, data_dir).select(columns), [(49, 3), (50, 0), (51, 0)]
    )
    by_budget_df = register_films_by_budget(spark, data_dir)
    assert_same_rows(by_budget_df.select(columns), [(49, 0), (50, 0), (51, 3)])


def test_registration_publishes_films_cast_studios_and_suggestions(
    spark, tmp_path, root
):
    calls = [
        registration(1, "Lost", "Never", actor="Nobody"),
        registration(2, "Wish", "Kept", actor="Star"),
        registration(3, "Wish", "Fresh", cost=5_000_000),
        registration(4, "More", "Fresh"),
    ]
    data_dir = catalogue(tmp_path, calls)
    expected = [
        (1, "unknown_actor"),
        (2, "actor_busy"),
        (3, "registered"),
        (4, "actor_busy"),
    ]
    for _ in range(2):
        assert_same_rows(register_films_serial(spark, data_dir, root), expected)
    table = Warehouse(spark, data_dir, root).table
    assert_same_rows(
        table("studio").filter("studio_id > 51"), [(52, "Kept"), (53, "Fresh")]
    )
    assert_same_rows(
        table("film").filter("film_id > 5150"),
        [(5151, "Wish", 5_000_000, 2018, 53, 1, 0)],
    )
    assert_same_rows(table("film_cast"), [(2, 7), (1, 5151)])
    assert_same_rows(
        table("actor_suggestion").filter("call_id = 2"),
        [(2, 1, 3, "Kid"), (2, 2, 1, "Ann")],
    )

"""Test job options, the SQL interface and the CLI."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from matinee.cli import discover_jobs, build_parser, main
from matinee.plans.actors.search import (
    NAMED_ACTOR,
    STAGE_VIEWS,
    SearchLimits,
    actor_other_films_cost,
    search_stages,
)
from matinee.plans.films.costs import CostWindow
from matinee.plans.films.lookups import register_actor_films, sql_parameterised
from matinee.plans.screenings.reports import (
    least_screened_films,
    least_screened_films_on_day,
)
from matinee.sources.warehouse import Warehouse
from tests.support import assert_matches_reference, assert_same_rows, write_tables

MAY = dt.date(2018, 5, 1)
JUNE = dt.date(2018, 6, 1)


@pytest.fixture(scope="module")
def three_films(tmp_path_factory):
    screenings = [(1, MAY), (2, MAY), (3, MAY), (3, MAY), (1, JUNE), (1, None)]
    return write_tables(
        tmp_path_factory.mktemp("three_films"),
        film=[
            (1, "A", 10, 2000, 1, 1),
            (2, "B", 20, 2000, 1, 1),
            (3, "C", 90, 2000, 2, 1),
        ],
        actor=[(1, "Ann")],
        film_cast=[(1, 1), (1, 2)],
        lookup_entry=[(1, "genre", "Drama"), (1, "studio", "Nobody's, Ltd")],
        screening=[(n, film_id, 1, day) for n, (film_id, day) in enumerate(screenings)],
    )


def test_other_films_cost_returns_role_weighted_and_exclusive_means(spark, three_films):
    assert_same_rows(actor_other_films_cost(spark, three_films), [(1, 2, 52, 90)])


def test_other_film_means_are_exact_when_totals_exceed_bigint(spark, tmp_path):
    films = [(n, "Vast", 2**63 - n) for n in range(1, 6)]
    data_dir = write_tables(
        tmp_path, film=films, actor=[(1,)], film_cast=[(1, 1), (1, 1), (1, 5)]
    )
    assert_matches_reference(
        actor_other_films_cost(spark, data_dir), actor_other_films_cost, data_dir
    )


def test_reports_mean_cost_on_days_when_all_films_are_screened(spark, three_films):
    expected_all_time = [(MAY, 2, "B", 1, 20, 20), (JUNE, 1, "A", 3, 10, -1)]
    assert_same_rows(least_screened_films(spark, three_films), expected_all_time)
    assert_same_rows(
        least_screened_films(spark, three_films, day=JUNE), expected_all_time[1:]
    )
    assert_same_rows(
        least_screened_films_on_day(spark, three_films, day=MAY),
        [(MAY, 1, "A", 1, 15, 15), (MAY, 2, "B", 1, 15, 15)],
    )


def test_table_function_accepts_literal_arguments(spark, three_films):
    register_actor_films(Warehouse(spark, three_films))
    result_df = spark.sql("SELECT * FROM actor_films('Ann', 'Drama')")
    assert_same_rows(result_df, [("A", 10, 1), ("B", 20, 1)])
    assert spark.sql("SELECT * FROM actor_films('Ann', NULL)").isEmpty()


def test_parameterised_query_prevents_sql_injection(spark, three_films):
    # The second studio name simulates a SQL injection attempt.
    query_params = [
        ("Drama", "Nobody's, Ltd"),
        ("Drama", "x' OR 'a' = 'a"),
        (None, None),
    ]
    result_df = sql_parameterised(spark, three_films, questions=query_params)
    assert_same_rows(result_df, [(1, 15, 0), (2, None, -2), (3, None, -2)])


def test_search_stage_views_are_dropped_on_failure(spark, odd_dir):
    stages = search_stages(
        Warehouse(spark, odd_dir), NAMED_ACTOR, SearchLimits(3, 10**9, 1)
    )
    with pytest.raises(KeyError), stages:
        row_counts = [
            spark.sql(f"SELECT actor_id FROM {view}").count() for view in STAGE_VIEWS
        ]
        raise KeyError
    assert (
        row_counts == sorted(row_counts, reverse=True)
        and row_counts[0] > row_counts[-1] > 0
    )
    assert not any(spark.catalog.tableExists(view) for view in STAGE_VIEWS)


def test_cli_exposes_every_job_with_its_defaults():
    parser = build_parser()
    for name, job in discover_jobs().items():
        options = vars(parser.parse_args([name, "--data", "extracts"]))
        assert options["job"] is job
        defaults = job.__kwdefaults__ or {}
        time_defaults = dict.fromkeys(defaults.keys() & {"run_at", "today"})
        assert options.items() >= (defaults | time_defaults).items()


def test_cli_parses_typed_options():
    def parse(*args):
        return build_parser().parse_args([*args, "--data", "extracts"])

    windows = parse("cheap_film_share", "--windows", "5,2018-05-01,2018-06-01").windows
    assert windows == [CostWindow(5, MAY, JUNE)]
    assert parse("checkout_in_daily_runs", "--day", "2018-05-01").day == MAY
    assert parse("raise_cost_by_cast_size", "--cast-limits", "2", "8").cast_limits == [
        2,
        8,
    ]
    assert parse("audit_cost_changes", "--changed-only").changed_only is True


def test_cli_writes_result_to_output_dir(spark, three_films, tmp_path):
    output_dir = str(tmp_path / "answers")
    query_args = ["--questions", "Drama,Nobody's, Ltd"]
    main(
        [
            "sql_parameterised",
            "--data",
            three_films,
            "--output",
            output_dir,
            *query_args,
        ]
    )
    assert_same_rows(pq.read_table(output_dir), [(1, 15, 0)])

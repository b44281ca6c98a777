"""Process registrations and both film lookups as one log, where each call sees earlier writes.

Calls need not run sequentially. A studio and genre pair only gains films once it has met the
quota, so the result of the quota check never changes. A title goes to the first call that passes
all other checks. A lookup combines the existing films with a running total of new registrations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero, integer_divide, to_decimal38
from matinee.functions.dates import parse_iso_date
from matinee.functions.rules import is_true
from matinee.functions.text import normalize_name
from matinee.operators.changes import union_all
from matinee.operators.joins import skew_join, flag_matches, semi_join
from matinee.operators.names import resolve_natural_key
from matinee.operators.numbering import number_rows
from matinee.operators.running import with_running_aggregates
from matinee.plans.audit.following import process_pending_writes
from matinee.plans.films.costs import ANSWERED, NO_FILMS
from matinee.plans.films.limits import QUOTA
from matinee.plans.films.registration import OUTCOME_CODES, REGISTRATION
from matinee.plans.requests import CALL_ARGUMENTS, filter_unprocessed
from matinee.sources.scratch import materialize, materialize_with_count
from matinee.sources.warehouse import Warehouse

JOURNAL = "film_call_answer"
REGISTER, AVG_COST, ACTOR_FILMS = CALL_TYPES = (
    "register_film",
    "avg_cost",
    "actor_films",
)

# New ids must be unused in all these tables, so a new film never inherits orphan rows.
FILM_ID_TABLES = ("film", "film_cast", "screening", "film_change", "cost_log")

_STUDIO_GENRE_KEY = ["studio", "genre"]
_ACTOR_GENRE_KEY = ["actor", "genre"]
_TITLE_YEAR_KEY = ["folded_title", "release_year"]


def serve_film_calls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    quota: int = QUOTA,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Process registrations, mean-cost queries and actor lookups in call order.

    Names and titles are matched ignoring case and trailing spaces. A registration's ``code`` is 4
    if its title and year already exist, 3 if its studio and genre have fewer than ``quota`` films
    with a release year, 0 if it has a title and resolves to exactly one studio, genre and actor,
    and null otherwise. For code 0, the film and its cast row are inserted, rated and logged with
    the timestamp ``run_at`` (default: now).

    Lookups return the number of ``films`` and their truncated ``mean_cost``. A mean-cost query
    finds no films if they span multiple studios with that name; its code is -2 if the mean is
    null, else 0. All writes are committed together, and each call is processed once. Returns all
    call results.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release(cause=REGISTRATION, time=run_at) as release:
        calls, call_count = materialize_with_count(_get_pending_calls(warehouse))
        if call_count:
            calls_by_type = {
                call_type: calls.filter(F.col("call_type") == call_type)
                for call_type in CALL_TYPES
            }
            studio_genre_totals = materialize(_aggregate_by_studio_genre(warehouse))
            registrations = number_rows(
                _evaluate_registrations(
                    warehouse, calls_by_type[REGISTER], studio_genre_totals, quota
                ),
                ["call_id"],
                "film_id",
                after=warehouse.highest_id("film_id", *FILM_ID_TABLES),
                where=F.col("code") == OUTCOME_CODES["registered"],
                at_most=call_count,
            )
            new_films = registrations.dropna(subset="film_id")
            release.append("film", new_films)
            release.append("film_cast", new_films)
            status = F.when(F.isnull("mean_cost"), NO_FILMS).otherwise(ANSWERED)
            cost_results = _answer_lookups(
                calls_by_type[AVG_COST],
                studio_genre_totals.filter("studios = 1"),
                new_films,
                _STUDIO_GENRE_KEY,
            )
            actor_results = _answer_lookups(
                calls_by_type[ACTOR_FILMS],
                _aggregate_by_actor_genre(warehouse, calls_by_type[ACTOR_FILMS]),
                new_films,
                _ACTOR_GENRE_KEY,
            )
            registration_results = registrations.select("call_id", "call_type", "code")
            release.append(
                JOURNAL,
                union_all(
                    [
                        registration_results,
                        cost_results.withColumn("code", status),
                        actor_results,
                    ],
                    fill=True,
                ),
            )
            process_pending_writes(release, REGISTRATION)
    return warehouse.table(JOURNAL)


def _get_pending_calls(warehouse: Warehouse) -> DataFrame:
    call_log = warehouse.table("routine_call").filter(
        F.col("call_type").isin(*CALL_TYPES)
    )
    calls = call_log.select("call_id", "call_type", *CALL_ARGUMENTS[REGISTER])
    return (
        filter_unprocessed(calls, warehouse, JOURNAL, "call_id")
        .distinct()
        .withColumns(
            {
                **{
                    dimension: normalize_name(f"{dimension}_name")
                    for dimension in ("studio", "genre", "actor")
                },
                "folded_title": normalize_name("title"),
                "birth_date": parse_iso_date(F.col("birth_text")),
            }
        )
    )


def _read_normalized_names(warehouse: Warehouse, dimension: str) -> DataFrame:
    """Read a dimension table, replacing its name column with a normalized one named after it."""
    return (
        warehouse.table(dimension)
        .withColumn(dimension, normalize_name(f"{dimension}_name"))
        .drop(f"{dimension}_name")
    )


def _film_cost_aggregates() -> list[Column]:
    return [
        F.count("*").alias("films"),
        F.sum(to_decimal38("cost")).alias("total"),
        F.count("cost").alias("costs"),
    ]


def _aggregate_by_studio_genre(warehouse: Warehouse) -> DataFrame:
    """Aggregate film totals by studio and genre name, with ``dated`` and ``studios`` counts."""
    totals = (
        warehouse.table("film")
        .groupBy("studio_id", "genre_id")
        .agg(*_film_cost_aggregates(), F.count("release_year").alias("dated"))
    )
    for dimension in _STUDIO_GENRE_KEY:
        totals = skew_join(
            totals,
            _read_normalized_names(warehouse, dimension),
            f"{dimension}_id",
            "inner",
        )
    sums = (F.sum(name).alias(name) for name in ("films", "total", "costs", "dated"))
    return totals.groupBy(*_STUDIO_GENRE_KEY).agg(
        *sums, F.countDistinct("studio_id").alias("studios")
    )


def _aggregate_by_actor_genre(warehouse: Warehouse, lookups: DataFrame) -> DataFrame:
    """Aggregate films by requested actor name and genre name, counting each once per cast row."""
    actors = semi_join(_read_normalized_names(warehouse, "actor"), lookups, "actor")
    roles = skew_join(warehouse.table("film_cast"), actors, "actor_id", "inner")
    films = skew_join(roles, warehouse.table("film"), "film_id", "inner")
    return (
        skew_join(
            films, _read_normalized_names(warehouse, "genre"), "genre_id", "inner"
        )
        .groupBy(*_ACTOR_GENRE_KEY)
        .agg(*_film_cost_aggregates())
    )


def _evaluate_registrations(
    warehouse: Warehouse, calls: DataFrame, studio_genre_totals: DataFrame, quota: int
) -> DataFrame:
    """Resolve each registration's names to ids and assign its outcome ``code``."""
    for dimension, extra_keys in {
        "studio": [],
        "genre": [],
        "actor": ["birth_date"],
    }.items():
        calls = resolve_natural_key(
            calls,
            _read_normalized_names(warehouse, dimension),
            [dimension, *extra_keys],
            f"{dimension}_id",
        ).drop("matches")
    existing_titles = warehouse.table("film").withColumn(
        "folded_title", normalize_name("title")
    )
    calls = flag_matches(
        skew_join(
            calls,
            studio_genre_totals.select(*_STUDIO_GENRE_KEY, "dated"),
            _STUDIO_GENRE_KEY,
        ),
        existing_titles,
        _TITLE_YEAR_KEY,
        "taken",
    )
    calls = materialize(calls)

    meets_quota = is_true(F.col("dated") >= quota) | F.lit(quota <= 0)
    is_complete = F.expr(
        "isnotnull(title) AND isnotnull(studio_id) AND isnotnull(genre_id)"
    )
    is_complete &= F.isnotnull("actor_id")
    valid_calls = calls.filter(meets_quota & is_complete)
    first_valid_calls = valid_calls.groupBy(*_TITLE_YEAR_KEY).agg(
        F.min("call_id").alias("winner")
    )
    code = (
        F.when(
            F.col("taken") | (F.col("call_id") > F.col("winner")),
            OUTCOME_CODES["duplicate"],
        )
        .when(~meets_quota, OUTCOME_CODES["quota"])
        .when(is_complete, OUTCOME_CODES["registered"])
    )
    return skew_join(calls, first_valid_calls, _TITLE_YEAR_KEY).withColumn("code", code)


def _answer_lookups(
    lookups: DataFrame,
    existing_totals: DataFrame,
    new_films: DataFrame,
    key_cols: list[str],
) -> DataFrame:
    """Compute ``films`` and ``mean_cost`` per lookup from existing films and those added before it."""
    events = union_all(
        df.select(*key_cols, "call_id", "call_type", "cost")
        for df in (lookups, new_films)
    )
    is_registration = F.col("call_type") == REGISTER
    increments = {
        "new_films": is_registration.cast("int"),
        "new_total": F.when(is_registration, to_decimal38("cost")),
        "new_costs": (is_registration & F.isnotnull("cost")).cast("int"),
    }
    running_totals = with_running_aggregates(
        events, key_cols, "call_id", sums=increments
    ).filter(~is_registration)
    film_count, total_cost, cost_count = (
        coalesce_zero(name) + F.col(f"new_{name}")
        for name in ("films", "total", "costs")
    )
    return skew_join(running_totals, existing_totals, key_cols).select(
        "call_id",
        "call_type",
        film_count.alias("films"),
        integer_divide(total_cost, cost_count).alias("mean_cost"),
    )

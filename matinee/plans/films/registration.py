"""Jobs that register new films with their lead actor.

Each call is assigned the first matching outcome:

=================  ====  =======================================================================
``invalid``              the title, studio or genre is missing
``duplicate``      4     a stored or newly registered film has the same title and year
``ambiguous``            the name matches multiple studios or multiple genres
``quota``          3     the studio and genre fail the quota rule
``unknown_actor``        the name and birth date do not match exactly one actor
``actor_busy``     2     the actor's load has reached its limit; other actors are suggested
``registered``     0     the film and its cast row are inserted
=================  ====  =======================================================================

The last two outcomes also create the studio or genre if it is missing. The three jobs differ in
the quota rule, how actor load is defined, and whether earlier calls in the batch count toward
the limits.

Names and titles are compared using ``collation``. New films are unrated unless ``rate_and_log``
is set, which rates them and logs the change in the same release.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.dates import parse_iso_date
from matinee.functions.rules import first_match, is_true
from matinee.functions.text import BINARY_COLLATION
from matinee.operators.admission import find_rejected_requests
from matinee.operators.changes import union_all
from matinee.operators.constraints import any_null
from matinee.operators.joins import skew_join, flag_matches
from matinee.operators.names import resolve_natural_key, with_collation
from matinee.operators.numbering import number_rows
from matinee.plans.actors.workload import (
    get_youngest_available_actors,
    aggregate_actor_budgets,
)
from matinee.plans.audit.following import process_pending_writes
from matinee.plans.films.limits import ACTOR_LOAD_LIMIT, QUOTA, RECENT_SINCE
from matinee.plans.requests import get_calls_by_type, filter_unprocessed
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Release, Warehouse

# Return codes by outcome. Outcomes not listed here have no code.
OUTCOME_CODES = {"registered": 0, "actor_busy": 2, "quota": 3, "duplicate": 4}

REGISTRATION = "registration"
JOURNAL = "registration_outcome"
JOURNAL_COLUMNS = ["call_id", "outcome", "code", "studio_id", "genre_id", "film_id"]

NAMED_KINDS = ["studio", "genre"]
FILM_KEY = ["title", "release_year"]
STUDIO_GENRE_KEY = ["studio_name", "genre_name"]


def register_films(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    quota: int = QUOTA,
    load_limit: int = ACTOR_LOAD_LIMIT,
    collation: str = BINARY_COLLATION,
    rate_and_log: bool = False,
) -> DataFrame:
    """Register films only for studio-genre pairs that meet a minimum film count.

    A pair needs at least ``quota`` stored films with a release year. An actor's load is their
    number of cast rows in stored films with a non-null cost.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    films_with_cost = warehouse.table("film").dropna(subset="cost").select("film_id")
    roles = skew_join(warehouse.table("film_cast"), films_with_cost, "film_id", "inner")
    actor_loads = roles.groupBy("actor_id").agg(F.count("*").alias("load"))
    with warehouse.release(cause=REGISTRATION) as release:
        calls = _enrich_pending_calls(
            warehouse, F.col("release_year").isNotNull(), actor_loads, collation
        )
        evaluated = _evaluate_registrations(
            calls, F.col("output") < quota, F.col("load") >= load_limit
        )
        _publish_registrations(warehouse, release, evaluated, rate_and_log)
    return warehouse.table(JOURNAL).select("call_id", "outcome", "code", "film_id")


def register_films_by_budget(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    quota: int = QUOTA,
    recent_since: int = RECENT_SINCE,
    load_limit: int = ACTOR_LOAD_LIMIT,
    collation: str = BINARY_COLLATION,
    rate_and_log: bool = False,
) -> DataFrame:
    """Register films subject to limits on recent film count and the actor's total budget.

    A call is rejected if its studio-genre pair has more than ``quota`` recent films. An actor's
    load is the total cost of their distinct films. Both are computed from the table state before
    the batch.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release(cause=REGISTRATION) as release:
        is_recent = F.col("release_year") >= recent_since
        calls = _enrich_pending_calls(
            warehouse, is_recent, _get_actor_loads(warehouse), collation
        )
        evaluated = _evaluate_registrations(
            calls, F.col("output") > quota, F.col("load") >= load_limit
        )
        _publish_registrations(warehouse, release, evaluated, rate_and_log)
    return warehouse.table(JOURNAL)


def register_films_serial(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    quota: int = QUOTA,
    recent_since: int = RECENT_SINCE,
    load_limit: int = ACTOR_LOAD_LIMIT,
    collation: str = BINARY_COLLATION,
    rate_and_log: bool = False,
) -> DataFrame:
    """Register films as if sequentially, counting each toward the quota and budget of later calls.

    Uses the same rules as ``register_films_by_budget``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    is_recent = is_true(F.col("release_year") >= recent_since)
    with warehouse.release(cause=REGISTRATION) as release:
        calls = _enrich_pending_calls(
            warehouse, is_recent, _get_actor_loads(warehouse), collation
        )
        already_over_quota = F.col("output") > quota
        is_eligible = (
            _outcome(F.col("taken"), already_over_quota, F.lit(False)) == "registered"
        )
        candidates = calls.filter(is_eligible)
        candidates = (
            candidates
            if collation == BINARY_COLLATION
            else _canonicalize_names(candidates)
        )
        claims = _build_resource_claims(candidates, is_recent, quota, load_limit)
        rejected = find_rejected_requests(claims).toDF("call_id")
        calls = materialize(flag_matches(calls, rejected, "call_id", "refused"))

        # A pair's film count only increases, so every call after the cutoff id is over quota.
        cutoff_call_id = F.when(
            F.max("output") + F.count("*") > quota, F.max("call_id")
        )
        accepted_recent = calls.filter(is_eligible & ~F.col("refused") & is_recent)
        cutoffs = accepted_recent.groupBy(*STUDIO_GENRE_KEY).agg(
            cutoff_call_id.alias("filled_by")
        )
        over_quota = already_over_quota | (F.col("call_id") > F.col("filled_by"))
        evaluated = _evaluate_registrations(
            skew_join(calls, cutoffs, STUDIO_GENRE_KEY), over_quota, F.col("refused")
        )
        _publish_registrations(warehouse, release, evaluated, rate_and_log)
    return warehouse.table(JOURNAL).select("call_id", "outcome")


def _get_actor_loads(warehouse: Warehouse) -> DataFrame:
    totals = aggregate_actor_budgets(
        warehouse.table("film_cast"), warehouse.table("film")
    )
    return totals.select("actor_id", F.col("total_cost").alias("load"))


def _enrich_pending_calls(
    warehouse: Warehouse, quota_filter: Column, actor_loads: DataFrame, collation: str
) -> DataFrame:
    """Return the unprocessed calls, enriched with lookups from the stored tables.

    Adds the resolved studio, genre and actor ids, ``taken`` (the title and year already exist),
    ``output`` (the studio-genre count of films matching ``quota_filter``) and the actor's ``load``.
    """

    def read_collated(table_name: str) -> DataFrame:
        return with_collation(warehouse.table(table_name), collation)

    calls = get_calls_by_type(read_collated("routine_call"), "register_film")
    calls = filter_unprocessed(calls, warehouse, JOURNAL, "call_id").distinct()
    calls = calls.withColumn("birth_date", parse_iso_date(F.col("birth_text")))
    calls = resolve_natural_key(
        calls, read_collated("studio"), "studio_name", "studio_id", "studios"
    )
    calls = resolve_natural_key(
        calls, read_collated("genre"), "genre_name", "genre_id", "genres"
    )
    calls = resolve_natural_key(
        calls,
        read_collated("actor"),
        ["actor_name", "birth_date"],
        "actor_id",
        "actors",
    )
    calls = flag_matches(calls, read_collated("film"), FILM_KEY, "taken")
    join_keys = ["studio_id", "genre_id"]
    film_counts = (
        read_collated("film")
        .filter(quota_filter)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("output"))
    )
    calls = skew_join(skew_join(calls, film_counts, join_keys), actor_loads, "actor_id")
    return materialize(
        calls.withColumns(
            {"output": coalesce_zero("output"), "load": coalesce_zero("load")}
        )
    )


def _outcome(is_duplicate: Column, fails_quota: Column, is_busy: Column) -> Column:
    return first_match(
        {
            "invalid": any_null(["title", *STUDIO_GENRE_KEY]),
            "duplicate": is_duplicate,
            "ambiguous": (F.col("studios") > 1) | (F.col("genres") > 1),
            "quota": fails_quota,
            "unknown_actor": F.col("actors") != 1,
            "actor_busy": is_busy,
        },
        "registered",
    )


def _evaluate_registrations(
    calls: DataFrame, fails_quota: Column, is_busy: Column
) -> DataFrame:
    """Add ``outcome``. Calls after the first valid one for a title and year are duplicates."""
    valid_calls = calls.filter(
        _outcome(F.col("taken"), fails_quota, is_busy) == "registered"
    )
    first_valid_calls = valid_calls.groupBy(*FILM_KEY).agg(
        F.min("call_id").alias("winner")
    )
    is_duplicate = F.col("taken") | (F.col("call_id") > F.col("winner"))
    return skew_join(calls, first_valid_calls, FILM_KEY).withColumn(
        "outcome", _outcome(is_duplicate, fails_quota, is_busy)
    )


def _canonicalize_names(calls: DataFrame) -> DataFrame:
    """Normalize titles and names that are equal under their collation to a single spelling."""
    for column in ("title", *STUDIO_GENRE_KEY):
        spellings = calls.groupBy(column).agg(
            F.min(F.col(column).cast("string")).alias("spelling")
        )
        calls = (
            skew_join(calls, spellings, column)
            .withColumn(column, F.col("spelling"))
            .drop("spelling")
        )
    return calls


def _build_resource_claims(
    calls: DataFrame, is_recent: Column, quota: int, load_limit: int
) -> DataFrame:
    """Build each call's resource claims on its title, studio-genre quota and actor budget."""

    def build_claims(
        df: DataFrame, key_columns: list[str], available: Column, usage: Column
    ) -> DataFrame:
        return df.select(
            F.col("call_id").alias("request"),
            F.to_json(F.struct(*key_columns)).alias("resource"),
            available.cast("long").alias("available"),
            F.lit(1).alias("need"),
            usage.cast("long").alias("use"),
        )

    return union_all(
        [
            build_claims(
                calls.dropna(subset="release_year"), FILM_KEY, F.lit(1), F.lit(1)
            ),
            build_claims(
                calls, STUDIO_GENRE_KEY, quota + 1 - F.col("output"), is_recent
            ),
            build_claims(
                calls, ["actor_id"], load_limit - F.col("load"), coalesce_zero("cost")
            ),
        ]
    )


def _publish_registrations(
    warehouse: Warehouse, release: Release, evaluated: DataFrame, rate_and_log: bool
) -> None:
    """Write films, cast rows, new studios and genres, suggestions and outcomes in one release."""
    is_registered = F.col("outcome") == "registered"
    is_busy = F.col("outcome") == "actor_busy"
    max_id = warehouse.highest_id("film_id", "film")
    calls = number_rows(
        evaluated, ["call_id"], "film_id", after=max_id, where=is_registered
    )
    release.append("film_cast", calls.filter(is_registered))

    dimension_calls = calls.filter(is_registered | is_busy)
    missing_id_flags = (
        F.bool_or(F.isnull(f"{kind}_id")).alias(kind) for kind in NAMED_KINDS
    )
    required_writes = dimension_calls.agg(
        F.bool_or(is_busy).alias("suggestions"), *missing_id_flags
    ).first()
    if required_writes["suggestions"]:
        release.append(
            "actor_suggestion", _suggest_actors(warehouse, calls.filter(is_busy))
        )
    for kind in NAMED_KINDS:
        dimension_id = F.col(f"{kind}_id")
        if required_writes[kind]:
            calls = skew_join(
                calls, _create_names(release, dimension_calls, kind), f"{kind}_name"
            )
            dimension_id = F.coalesce(dimension_id, f"new_{kind}_id")
        calls = calls.withColumn(
            f"{kind}_id", F.when(is_registered | is_busy, dimension_id)
        )
    release.append("film", calls.filter(is_registered))

    code_map = F.map_from_arrays(
        F.lit(list(OUTCOME_CODES)), F.lit(list(OUTCOME_CODES.values()))
    )
    outcomes = calls.withColumn("code", F.try_element_at(code_map, "outcome"))
    release.append(JOURNAL, outcomes.select(*JOURNAL_COLUMNS))
    if rate_and_log:
        process_pending_writes(release, REGISTRATION)


def _create_names(release: Release, calls: DataFrame, kind: str) -> DataFrame:
    """Insert the missing studios or genres for ``calls`` and return each name with its new id."""
    name_column = f"{kind}_name"
    id_column = f"{kind}_id"
    unmatched_by_name = calls.filter(F.isnull(id_column)).groupBy(
        F.col(name_column).alias("any_spelling")
    )
    first_calls = unmatched_by_name.agg(
        F.min("call_id").alias("call_id"),
        F.min_by(name_column, "call_id").alias(name_column),
    )
    max_id = release.warehouse.highest_id(id_column, kind)
    new_rows = number_rows(first_calls, ["call_id"], id_column, after=max_id)
    release.append(kind, new_rows)
    return new_rows.select(name_column, F.col(id_column).alias(f"new_{id_column}"))


def _suggest_actors(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Return the same shortlist of the youngest available actors for each call."""
    actors = get_youngest_available_actors(
        *map(warehouse.table, ("actor", "film_cast", "film"))
    )
    shortlist = actors.agg(
        F.collect_list(F.struct("place", "actor_id", "actor_name"))
    ).scalar()
    return calls.withColumn("shortlist", shortlist).select(
        "call_id", F.inline("shortlist")
    )

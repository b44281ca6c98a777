"""Cost increases for films with a large cast."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero, increase_by_percent
from matinee.functions.dates import resolve_timestamp
from matinee.operators.changes import update_where
from matinee.plans.audit.cost_log import build_log_entries
from matinee.plans.audit.readers import AUDIT_CONSUMER
from matinee.sources.extracts import BUSINESS_TIME
from matinee.sources.scratch import materialize_with_metrics
from matinee.sources.warehouse import Release, Warehouse

RAISE = "raise"
RAISE_PERCENT = 5

# One run per limit, in order. Each run raises the cost of films whose cast size exceeds its limit.
CAST_LIMITS = (3, 5)


def compute_raised_costs(
    film: DataFrame, film_cast: DataFrame, cast_limits: Sequence[int], percent: int
) -> DataFrame:
    """Return all films with the successive cost raises applied in a single pass.

    Adds ``cast_size``, ``old_cost`` and ``runs``, an array with each run's limit and the cost
    before and after it.
    """
    cast_sizes = film_cast.groupBy("film_id").agg(
        F.countDistinct("actor_id").alias("cast_size")
    )
    films = film.join(cast_sizes, "film_id", "left").withColumns(
        {"cast_size": coalesce_zero("cast_size"), "old_cost": F.col("cost")}
    )
    run_columns = []
    for run_index, limit in enumerate(cast_limits):
        new_cost = increase_by_percent("cost", percent)
        exceeds_limit = F.col("cast_size") > limit
        run_struct = F.struct(
            F.lit(run_index).alias("run"),
            F.lit(limit).alias("cast_limit"),
            F.col("cost").alias("old_cost"),
            new_cost.alias("new_cost"),
        )
        run_columns.append(f"_run_{run_index}")
        films = update_where(
            films.withColumn(run_columns[-1], F.when(exceeds_limit, run_struct)),
            exceeds_limit,
            {"cost": new_cost},
        )
    return films.withColumn("runs", F.array(*run_columns)).drop(*run_columns)


def raise_costs(
    release: Release, cast_limits: Sequence[int], percent: int
) -> DataFrame:
    """Upsert the films that qualify for a raise and return all ``compute_raised_costs`` rows."""
    films = compute_raised_costs(
        release.table("film"), release.table("film_cast"), cast_limits, percent
    )
    is_raised = F.col("cast_size") > min(cast_limits)
    films, any_raised = materialize_with_metrics(films, F.bool_or(is_raised))
    if any_raised:
        release.upsert("film", films.filter(is_raised), ["film_id"], not_empty=True)
    return films


def build_raise_step_name(
    kind: str, cast_limits: Sequence[int], percent: int, run_at: dt.date
) -> str:
    """Build the step name used as a raise's idempotency key. ``run_at`` is a timestamp or date."""
    return (
        f"{kind} by {percent}% above {list(cast_limits)} actors at {run_at.isoformat()}"
    )


def raise_cost_by_cast_size(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    cast_limits: Sequence[int] = CAST_LIMITS,
    percent: int = RAISE_PERCENT,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Raise each film's cost once for every limit that its distinct actor count exceeds.

    For the same arguments, the job is idempotent per ``run_at``, or per calendar day if that is
    None: a rerun on the same day is a no-op, while a run on a later day raises costs again.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    timestamp = resolve_timestamp(run_at)
    step = build_raise_step_name(
        "raise", cast_limits, percent, run_at or timestamp.date()
    )
    columns = ["film_id", "cast_size", "old_cost", "cost"]
    if step not in warehouse.finished_steps:
        with warehouse.release(step, cause=RAISE, time=timestamp) as release:
            films = raise_costs(release, cast_limits, percent)
            release.append(
                "cost_raise", films.select(F.lit(step).alias("step"), *columns)
            )
    return warehouse.table("cost_raise").filter(F.col("step") == step).select(*columns)


def raise_cost_with_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    cast_limits: Sequence[int] = CAST_LIMITS,
    percent: int = RAISE_PERCENT,
    run_at: dt.datetime | None = BUSINESS_TIME,
) -> DataFrame:
    """Raise the cost of films with a large cast and write each update to the audit log.

    Entries are timestamped with ``run_at`` (or the current time) and ordered by run, then film id.
    For the same arguments, the job is idempotent per ``run_at``, or per calendar day if that is
    None.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    timestamp = resolve_timestamp(run_at)
    step = build_raise_step_name(
        "audited raise", cast_limits, percent, run_at or timestamp.date()
    )
    if step not in warehouse.finished_steps:
        with warehouse.release(step, cause="logged_raise", time=timestamp) as release:
            films = raise_costs(release, cast_limits, percent)
            updates = films.select("film_id", "title", "popularity", F.inline("runs"))
            updates = updates.dropna(subset="run").withColumn("cause", F.lit(RAISE))
            entries = build_log_entries(release, updates, ["run", "film_id"])
            release.append("cost_log", entries)
            release.skip_images("film", AUDIT_CONSUMER)
            release.append("cost_raise_entry", entries.withColumn("step", F.lit(step)))
    entries = warehouse.table("cost_raise_entry").filter(F.col("step") == step)
    return entries.select(
        "log_id",
        "cast_limit",
        "film_id",
        "title",
        "changed_at",
        "action",
        "old_cost",
        "new_cost",
    )

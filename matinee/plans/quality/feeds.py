"""Delivery quality metrics for the change feeds and the call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.operators.changes import union_all
from matinee.operators.running import with_running_aggregates
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

# Maps each feed to (sequence column, producer timestamp column). The sequence defines event order.
FEEDS = {
    "film_change": ("seq", "changed_at"),
    "screening_change": ("seq", "changed_at"),
    "routine_call": ("call_id", "called_at"),
}

# Call types that modify tables and may therefore be unsafe to retry.
WRITE_CALL_TYPES = [
    "register_film",
    "add_drink",
    "raise_drinks",
    "delete_drink",
    "checkout",
]


def _seconds_between(start_col: str, end_col: str) -> Column:
    return F.expr(f"({end_col} - {start_col}) div INTERVAL 1 SECOND")


def feed_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count duplicate deliveries and out-of-order timestamps per feed and day.

    ``clock_steps_back`` counts events with an earlier timestamp than a preceding event in the
    sequence, and ``worst_step_seconds`` is the maximum such lag. It shows how far off a job
    would be if it ordered events by timestamp.
    """
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    raw_events = union_all(
        read_table(feed).select(F.lit(feed), *columns).toDF("feed", "turn", "clock")
        for feed, columns in FEEDS.items()
    )
    events = materialize(raw_events.groupBy("feed", "turn", "clock").count())
    is_out_of_order = F.col("clock") < F.col("latest")
    return (
        with_running_aggregates(
            events, "feed", "turn", maxima={"latest": F.col("clock")}
        )
        .groupBy("feed", F.to_date("clock").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.sum(F.col("count") - 1).alias("redelivered"),
            F.count_if(is_out_of_order).alias("clock_steps_back"),
            F.max(F.when(is_out_of_order, _seconds_between("clock", "latest"))).alias(
                "worst_step_seconds"
            ),
        )
        .withColumn("worst_step_seconds", coalesce_zero("worst_step_seconds"))
    )


def retried_calls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    within_seconds: int = 86_400,
) -> DataFrame:
    """Find write calls that repeat a recent call's arguments under a new call id.

    Jobs process each call id once but cannot distinguish a retry from a new request, so a retried
    price increase is applied twice. ``repeats`` is the id of the previous call with the same type
    and arguments. Passwords are neither compared nor read.
    """
    call_log = (
        Warehouse(spark, data_dir, warehouse_dir).table("routine_call").drop("password")
    )
    write_calls = call_log.filter(F.col("call_type").isin(WRITE_CALL_TYPES)).distinct()
    payload_cols = [
        name for name in write_calls.columns if name not in ("call_id", "called_at")
    ]
    return (
        with_running_aggregates(
            write_calls,
            payload_cols,
            "call_id",
            lasts={"last": F.struct("call_id", "called_at")},
        )
        .select(
            "call_id",
            "call_type",
            F.col("last.call_id").alias("repeats"),
            _seconds_between("last.called_at", "called_at").alias("seconds_later"),
        )
        .filter(F.abs("seconds_later") <= within_seconds)
    )

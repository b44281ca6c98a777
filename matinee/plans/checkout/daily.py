"""Incremental checkout with one run per calendar day, each building on the previous run's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.dates import date_literal
from matinee.operators.joins import semi_join
from matinee.plans.checkout.invoicing import (
    JOURNAL,
    evaluate_checkout,
    publish_checkout,
    require_single_checkout_mode,
)
from matinee.plans.requests import CALL_ARGUMENTS, record_late_rows, filter_unprocessed
from matinee.sources.scratch import scratch_scope, stage
from matinee.sources.warehouse import Warehouse

_EPOCH = dt.date(1970, 1, 1)


def get_pending_calls_by_day(warehouse: Warehouse) -> dict[dt.date, DataFrame]:
    """Return distinct pending checkout calls by day, oldest first, scanning the log only once."""
    call_log = warehouse.table("routine_call").filter(F.col("call_type") == "checkout")
    day = F.unix_date(F.to_date("called_at")).alias("day")
    calls = filter_unprocessed(
        call_log.select("call_id", day, *CALL_ARGUMENTS["checkout"]),
        warehouse,
        JOURNAL,
        "call_id",
    )
    staged = stage(calls.distinct(), F.col("day"))
    return {_EPOCH + dt.timedelta(epoch_days): df for epoch_days, df in staged.items()}


def run_daily_checkout(
    warehouse: Warehouse, day: dt.date, calls: DataFrame, *, catching_up: bool
) -> None:
    """Process one day's pending calls and publish its checkout_run row in the same release.

    With ``catching_up``, the day has already run, and people processed on that day get no second
    attempt. Cumulative invoice and remaining cart counts are derived from stored row counts.
    """
    processed_calls = None
    if catching_up:
        record_late_rows(calls, warehouse, JOURNAL, "call_id")
        call_log = warehouse.table("routine_call").filter(
            F.to_date("called_at") == date_literal(day)
        )
        processed_calls = semi_join(warehouse.table(JOURNAL), call_log, "call_id")
    running_counts = {
        "invoices_so_far": warehouse.row_count("invoice") + F.col("invoices"),
        "carts_left": warehouse.row_count("cart") - F.col("invoices"),
    }
    with warehouse.release() as release:
        checkout = evaluate_checkout(warehouse, calls, processed_calls)
        publish_checkout(release, calls, checkout)
        totals = checkout.decisions.selectExpr(
            f"DATE '{day.isoformat()}' AS run_date",
            "count_if(outcome = 'registered') AS new_clients",
            "count(invoice_id) AS invoices",
            "coalesce(sum(total) FILTER (WHERE outcome = 'invoiced'), 0) AS revenue",
        )
        release.append(
            "checkout_run",
            totals if catching_up else totals.withColumns(running_counts),
        )


def checkout_in_daily_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    day: dt.date | None = None,
) -> DataFrame:
    """Run checkout for all pending days in order, or for one ``day``, and return the run history.

    Each person gets one attempt per day, so a client registered on one day can be invoiced on the
    next. Only calls without an outcome are processed, so the job can resume after an interruption.
    A day cannot run before an earlier pending day. Late-arriving calls are processed in a
    catch-up run against the current tables and attributed to their original day.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    require_single_checkout_mode(warehouse, JOURNAL)
    completed_days = {
        run_date
        for (run_date,) in warehouse.table("checkout_run")
        .select("run_date")
        .distinct()
        .collect()
    }
    with scratch_scope(spark):
        pending_calls = get_pending_calls_by_day(warehouse)
        if day in list(pending_calls)[1:]:
            raise ValueError(f"{min(pending_calls)} has to run before {day}")
        for pending_day, calls in pending_calls.items():
            if day in (None, pending_day):
                run_daily_checkout(
                    warehouse,
                    pending_day,
                    calls,
                    catching_up=pending_day in completed_days,
                )
    return _summarize_runs_by_day(warehouse)


def _summarize_runs_by_day(warehouse: Warehouse) -> DataFrame:
    """Aggregate runs by day, adjusting running counts for catch-up runs dated up to that day."""
    daily_metrics = ["new_clients", "invoices", "revenue"]
    runs_by_day = warehouse.table("checkout_run").groupBy("run_date")
    cumulative_late_invoices = coalesce_zero(
        F.sum("late_invoices").over(Window.orderBy("run_date"))
    )
    return runs_by_day.agg(
        *(
            F.sum(name).alias(name)
            for name in (*daily_metrics, "invoices_so_far", "carts_left")
        ),
        F.sum(F.when(F.isnull("carts_left"), F.col("invoices"))).alias("late_invoices"),
    ).select(
        "run_date",
        *daily_metrics,
        (F.col("invoices_so_far") + cumulative_late_invoices).alias("invoices_so_far"),
        (F.col("carts_left") - cumulative_late_invoices).alias("carts_left"),
    )

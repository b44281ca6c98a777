"""Streaming jobs for the call log.

Available calls are processed in ``call_id`` order, regardless of file and batch boundaries. A call
that arrives after a later one was processed is handled on arrival and recorded in late_row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.plans.checkout import invoicing
from matinee.plans.drinks import additions
from matinee.plans.requests import get_calls_by_type
from matinee.sources.warehouse import Warehouse
from matinee.streaming.feeds import run_ordered_stream, read_feed


def stream_checkout(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Invoice carts as checkout calls arrive and return the invoiced calls.

    Stock, carts, clients and invoice numbers persist across batches.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    calls_df = get_calls_by_type(read_feed(spark, data_dir, "routine_call"), "checkout")
    run_ordered_stream(
        calls_df,
        warehouse,
        "checkout",
        invoicing.check_out,
        journal=invoicing.JOURNAL,
        key="call_id",
        files_per_batch=files_per_batch,
        poll_seconds=poll_seconds,
    )
    invoiced_df = warehouse.table(invoicing.JOURNAL).dropna(subset="invoice_id")
    return invoiced_df.select("invoice_id", "call_id", "person_id", "cart_id", "total")


def stream_add_drinks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Add drinks to menus as calls arrive, creating each drink and menu once; return additions."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    calls_df = get_calls_by_type(
        read_feed(spark, data_dir, "routine_call"), "add_drink"
    )
    run_ordered_stream(
        calls_df,
        warehouse,
        "add_drinks",
        additions.add_drinks,
        journal=additions.JOURNAL,
        key="call_id",
        files_per_batch=files_per_batch,
        poll_seconds=poll_seconds,
    )
    added_df = warehouse.table(additions.JOURNAL).filter(F.col("outcome") == "added")
    return added_df.select(
        "call_id", "menu_id", "drink_id", "drink_name", "price", "units"
    )

"""Read-only reports on checkout revenue and sales lost to insufficient stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.operators.running import with_running_aggregates
from matinee.plans.checkout.invoicing import (
    JOURNAL,
    CheckoutResult,
    evaluate_checkout,
    get_stock_claims,
)
from matinee.plans.menus import DISH_ENTRY_KEY
from matinee.plans.requests import get_calls_by_type, filter_unprocessed
from matinee.sources.warehouse import Warehouse


def _evaluate_pending_calls(warehouse: Warehouse) -> CheckoutResult:
    calls = get_calls_by_type(warehouse.table("routine_call"), "checkout")
    calls = filter_unprocessed(calls, warehouse, JOURNAL, "call_id")
    return evaluate_checkout(warehouse, calls, warehouse.table(JOURNAL))


def restaurant_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report revenue from the logged checkout calls by restaurant and invoice date.

    Includes both existing invoices and those that pending calls would produce.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table = warehouse.table
    pending_invoices = _evaluate_pending_calls(warehouse).decisions.dropna(
        subset="invoice_id"
    )
    portions = (
        table("invoice_line")
        .groupBy("invoice_id")
        .agg(F.sum("quantity").alias("portions"))
    )
    existing_invoices = table("invoice").join(portions, "invoice_id", "left")
    return (
        existing_invoices.unionByName(
            pending_invoices.select(*existing_invoices.columns)
        )
        .groupBy("restaurant_id", "invoice_date")
        .agg(
            F.count("*").alias("invoices"),
            coalesce_zero(F.sum("portions")).cast("long").alias("portions"),
            F.sum("total").cast("long").alias("revenue"),
        )
    )


def checkout_lost_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report out-of-stock carts and lost revenue by dish, for both processed and pending calls.

    Each rejected cart is attributed to the dish with the largest shortfall when it was evaluated,
    with ties broken by lowest id. This makes ``carts`` and ``lost_revenue`` additive.
    ``lost_revenue`` is null if extreme quantities make it overflow a 64-bit integer.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    existing_claims = warehouse.table("stock_claim")
    pending_claims = get_stock_claims(warehouse, _evaluate_pending_calls(warehouse))
    claims = existing_claims.union(
        pending_claims.select(*existing_claims.columns)
    ).dropna(subset="units")
    running_sums = {"sold": F.when(F.isnotnull("invoice_id"), F.col("quantity"))}
    attribution = F.struct(
        F.expr("units - sold - quantity").alias("left"), *DISH_ENTRY_KEY, "total"
    )
    return (
        with_running_aggregates(
            claims, ["batch", *DISH_ENTRY_KEY], "call_id", sums=running_sums
        )
        .filter(F.isnull("invoice_id"))
        .groupBy("call_id")
        .agg(F.min(attribution).alias("blame"))
        .groupBy("blame.menu_id", "blame.dish_id")
        .agg(
            F.min("call_id").alias("first_call_id"),
            F.count("*").alias("carts"),
            F.try_sum("blame.total").try_cast("long").alias("lost_revenue"),
        )
    )

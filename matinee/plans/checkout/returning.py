"""Checkout mode that treats every call as a separate attempt and appends to the invoice ledger.

Only two calls per person can change state: the one that creates their account, and their first as
a client. If the latter is invoiced, the cart is deleted. If it is rejected, so are all later calls,
because carts do not change and stock only decreases. Sequential processing is therefore not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.rules import first_match
from matinee.operators.joins import skew_join, flag_matches
from matinee.operators.numbering import number_rows
from matinee.plans.checkout.book import LEDGER_TABLES, SALE
from matinee.plans.checkout.invoicing import (
    RETURNING_JOURNAL,
    CheckoutResult,
    book,
    evaluate_checkout,
    validate_invoice_headers,
    require_single_checkout_mode,
)
from matinee.plans.checkout.people import get_new_accounts
from matinee.plans.menus import DISH_ENTRY_KEY
from matinee.plans.requests import get_calls_by_type, filter_unprocessed
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse


def checkout_returning_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process every checkout call, so a newly registered client can be invoiced on their next call.

    Outcomes match those of ``checkout_carts``, excluding duplicate_request. Invoices, their lines
    and their stock movements are appended to the ledger tables, with invoice ids following the
    highest one there. Clients, stock and carts are published in the same release, and no call is
    processed twice.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    check_out_to_ledger(warehouse)
    return warehouse.table(RETURNING_JOURNAL)


def check_out_to_ledger(warehouse: Warehouse) -> None:
    """Process each pending checkout call as a separate attempt and publish the updated ledger."""
    require_single_checkout_mode(warehouse, RETURNING_JOURNAL)
    table = warehouse.table
    calls = get_calls_by_type(table("routine_call"), "checkout")
    calls = filter_unprocessed(calls, warehouse, RETURNING_JOURNAL, "call_id")
    max_invoice_id = warehouse.highest_id("invoice_id", *LEDGER_TABLES)
    with warehouse.release() as release:
        accounts = get_new_accounts(calls, table("client"))
        release.append("client", accounts)
        distinct_calls = calls.select("call_id", "person_id", "invoice_date").distinct()
        distinct_calls = materialize(
            flag_matches(distinct_calls, accounts, "call_id", "registers", unique=True)
        )
        attempts = distinct_calls.filter(~F.col("registers"))
        checkout = evaluate_checkout(
            warehouse, attempts, clients=release.table("client"), after=max_invoice_id
        )
        release.append(
            RETURNING_JOURNAL, _build_call_outcomes(distinct_calls, checkout.decisions)
        )
        book(release, checkout, "booked_invoice", "booked_line")
        release.append("stock_movement", _build_sale_movements(warehouse, checkout))
        validate_invoice_headers(release, "booked_invoice", "booked_line")


def _build_call_outcomes(calls: DataFrame, decisions: DataFrame) -> DataFrame:
    first_attempts = decisions.selectExpr(
        "person_id", "call_id AS first", "outcome", "invoice_id", "total"
    )
    was_invoiced = F.isnotnull("invoice_id")
    is_first = F.col("call_id") == F.col("first")
    outcome = first_match(
        {
            "invalid": F.isnull("person_id"),
            "registered": F.col("registers"),
            "no_cart": was_invoiced & ~is_first,
        },
        F.col("outcome"),
    )
    invoice_columns = (
        F.when(was_invoiced & is_first, F.col(name)).cast("long").alias(name)
        for name in ("invoice_id", "total")
    )
    return skew_join(calls, first_attempts, "person_id").select(
        "call_id", "person_id", outcome.alias("outcome"), *invoice_columns
    )


def _build_sale_movements(warehouse: Warehouse, checkout: CheckoutResult) -> DataFrame:
    """Build one stock movement per new invoice and dish, continuing the existing id sequence."""
    invoices = checkout.decisions.select("call_id", "invoice_id", "invoice_date")
    movements = skew_join(
        checkout.demand, invoices.dropna(subset="invoice_id"), "call_id", "inner"
    ).select(
        "invoice_id",
        *DISH_ENTRY_KEY,
        F.col("invoice_date").alias("moved_on"),
        F.lit(SALE).alias("reason"),
        (-F.col("quantity")).alias("units"),
    )
    max_movement_id = warehouse.highest_id("movement_id", "stock_movement")
    return number_rows(
        movements, ["invoice_id", "dish_id"], "movement_id", after=max_movement_id
    )

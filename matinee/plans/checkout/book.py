"""Read-only reports on an invoice ledger.

The ``booked`` ledger comes from the source data and is extended by
``checkout_returning_customers`` and ``client_statements``. The ``checkout`` ledger starts empty
and is written by ``checkout_carts``, the daily runs and ``stream_checkout``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero, to_decimal38
from matinee.functions.rules import first_match
from matinee.operators.joins import skew_join, semi_join
from matinee.plans.menus import DISH, DISH_ENTRY_KEY, get_entries_by_kind
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

LEDGER_TABLES = ("booked_invoice", "booked_line", "stock_movement")
SALE = "sale"


class InvoiceLedger(NamedTuple):
    """Invoice headers, line items, and deduplicated sales with their stock change in ``units``."""

    headers: DataFrame
    lines: DataFrame
    sales: DataFrame


def read_ledger(warehouse: Warehouse, book: str) -> InvoiceLedger:
    """Read the published ledger named by ``book``."""
    read_table = warehouse.table
    if book == "booked":
        sales = (
            read_table("stock_movement")
            .filter(F.col("reason") == SALE)
            .drop("moved_on")
        )
        return InvoiceLedger(
            read_table("booked_invoice"), read_table("booked_line"), sales.distinct()
        )
    if book == "checkout":
        invoiced_claims = read_table("stock_claim").dropna(subset="invoice_id")
        sales = invoiced_claims.withColumn("units", -F.col("quantity"))
        return InvoiceLedger(read_table("invoice"), read_table("invoice_line"), sales)
    raise ValueError(f"The books are called booked and checkout, not {book}")


def _sum_columns(*col_names: str) -> list[Column]:
    return [coalesce_zero(F.sum(name)).alias(name) for name in col_names]


def check_invoice_book(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    book: str = "booked",
) -> DataFrame:
    """Reconcile invoice totals with line amounts, and stock deductions with billed quantities.

    Each discrepancy has a ``problem`` and its ``expected`` and ``actual`` values.
    no_header counts the lines and sales of an invoice with no header. unpriced counts the
    lines missing a quantity or price. wrong_total compares the header total of a fully priced
    invoice with its lines. wrong_stock compares deducted and billed quantities per dish.
    Values that overflow 64 bits are null. ``book`` is booked, or checkout for the invoices from
    ``checkout_carts``, the daily runs and ``stream_checkout``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    ledger = read_ledger(warehouse, book)
    headers = ledger.headers.selectExpr("invoice_id", "total", "true AS booked")
    dish_balances = materialize(_compute_dish_balances(warehouse, ledger))
    invoice_totals = dish_balances.groupBy("invoice_id").agg(
        *_sum_columns("entries", "unpriced", "amount")
    )
    problem = first_match(
        {
            "no_header": F.isnull("booked"),
            "unpriced": F.col("unpriced") > 0,
            "wrong_total": ~F.col("total").eqNullSafe(coalesce_zero("amount")),
        }
    )
    invalid_row_count = F.when(problem == "no_header", F.col("entries")).otherwise(
        F.col("unpriced")
    )
    is_total_mismatch = problem == "wrong_total"
    invoice_checks = invoice_totals.join(headers, "invoice_id", "full").select(
        "invoice_id",
        problem.alias("problem"),
        F.when(is_total_mismatch, coalesce_zero("amount"))
        .otherwise(0)
        .alias("expected"),
        F.when(is_total_mismatch, F.col("total"))
        .otherwise(invalid_row_count)
        .alias("actual"),
    )
    stock_mismatches = (
        semi_join(
            dish_balances.filter("billed <> drawn"), headers, "invoice_id", unique=True
        )
        .select("invoice_id", F.lit("wrong_stock"), *DISH_ENTRY_KEY, "billed", "drawn")
        .toDF("invoice_id", "problem", *DISH_ENTRY_KEY, "expected", "actual")
    )
    discrepancies = stock_mismatches.unionByName(
        invoice_checks.dropna(subset="problem"), allowMissingColumns=True
    )
    return discrepancies.withColumns(
        {name: F.col(name).try_cast("long") for name in ("expected", "actual")}
    )


def _compute_dish_balances(warehouse: Warehouse, book: InvoiceLedger) -> DataFrame:
    """Union invoice lines with sales and aggregate them by invoice, menu and dish.

    Rows with a null menu or dish map to no stock item and are excluded from ``billed`` and
    ``drawn``.
    """
    read_table = warehouse.table
    group_keys = ["invoice_id", *DISH_ENTRY_KEY]
    has_stock_key = F.isnotnull("menu_id") & F.isnotnull("dish_id")
    amount = to_decimal38("quantity") * F.col("price")
    lines = skew_join(book.lines, read_table("restaurant"), "restaurant_id")
    lines = skew_join(
        lines, get_entries_by_kind(read_table("menu_entry"), DISH), DISH_ENTRY_KEY
    ).select(
        *group_keys,
        amount.alias("amount"),
        amount.isNull().cast("int").alias("unpriced"),
        F.when(has_stock_key, to_decimal38("quantity")).alias("billed"),
    )
    sales = book.sales.select(
        *group_keys, F.when(has_stock_key, -to_decimal38("units")).alias("drawn")
    )
    return (
        lines.unionByName(sales, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("entries"),
            *_sum_columns("amount", "unpriced", "billed", "drawn"),
        )
    )


def client_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    book: str = "booked",
) -> DataFrame:
    """Compute customer retention and revenue by monthly cohort.

    A customer's cohort is the month of their earliest dated invoice. Returns one row per cohort
    and calendar month in which the cohort has an invoice. ``book`` is booked or checkout.
    """
    headers = read_ledger(Warehouse(spark, data_dir, warehouse_dir), book).headers
    monthly_client_revenue = (
        headers.dropna(subset=["person_id", "invoice_date"])
        .groupBy("person_id", F.trunc("invoice_date", "month").alias("month"))
        .agg(F.sum(to_decimal38("total")).alias("revenue"))
    )
    # Both windows have one row per calendar month in each partition, regardless of invoice count.
    cohort_month = F.min("month").over(Window.partitionBy("person_id"))
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_clients").over(cumulative_window)
    return (
        monthly_client_revenue.withColumn("cohort_month", cohort_month)
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_clients"), *_sum_columns("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_clients",
            (F.col("active_clients") / cohort_size).alias("retention"),
            F.col("revenue").cast("long").alias("revenue"),
            F.sum("revenue")
            .over(cumulative_window)
            .cast("long")
            .alias("revenue_so_far"),
        )
    )

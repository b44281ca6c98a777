"""Test the persisted invoice ledger against hand-calculated values."""

from __future__ import annotations

import datetime as dt

import pytest

from matinee.plans.checkout.book import check_invoice_book, client_retention
from matinee.plans.checkout.daily import checkout_in_daily_runs
from matinee.plans.checkout.invoicing import checkout_carts
from matinee.plans.checkout.returning import checkout_returning_customers
from matinee.plans.checkout.statements import client_statements
from matinee.sources.warehouse import Warehouse
from tests.support import (
    MONDAY,
    assert_matches_reference,
    assert_same_rows,
    call,
    count_rows_written,
    write_tables,
)

INN_TABLES = {
    "lookup_entry": [(1, "restaurant", "Inn", 4)],
    "menu_entry": [(4, "dish", 1, 10, 5)],
}


def test_reconciliation_reports_each_discrepancy_type(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        booked_invoice=[
            (1, "a", MONDAY, 40),
            (2, "a", MONDAY, 11),
            (3, "a", MONDAY, 0),
            (4, "a"),
        ],
        booked_line=[
            (1, 1, 1, 2),
            (1, 1, 1, 2),
            (2, 1, 1, 1),
            (3, 1, 9, 1),
            (None, 1, 1, 1),
        ],
        stock_movement=[
            *[(1, MONDAY, "sale", 4, 1, -4, 1)] * 2,
            (2, MONDAY, "waste", 4, 1, -1, 2),
        ],
        **INN_TABLES,
    )
    assert_same_rows(
        check_invoice_book(spark, data_dir),
        [
            (2, "wrong_total", None, None, 10, 11),
            (2, "wrong_stock", 4, 1, 1, 0),
            (3, "unpriced", None, None, 0, 1),
            (4, "wrong_total", None, None, 0, None),
            (None, "no_header", None, None, 0, 1),
        ],
    )


def test_later_run_invoices_returning_customer_and_ledger_reconciles(
    spark, tmp_path, root
):
    calls = [
        call(n, "checkout", person_id="new", invoice_date=MONDAY) for n in range(3)
    ]
    waste_row = (8, MONDAY, "waste", 4, 1, -1, 70)
    tables = {
        "cart": [(1, "new", 1)],
        "cart_item": [(1, 1, 2)] * 2,
        "stock_movement": [waste_row],
        **INN_TABLES,
    }
    for num_calls in (1, 3):
        data_dir = write_tables(
            tmp_path / str(num_calls), routine_call=calls[:num_calls], **tables
        )
        outcomes_df = checkout_returning_customers(spark, data_dir, root).drop(
            "person_id"
        )
    expected = [
        (0, "registered", None, None),
        (1, "invoiced", 71, 40),
        (2, "no_cart", None, None),
    ]
    assert_same_rows(outcomes_df, expected)
    table = Warehouse(spark, data_dir, root).table
    assert_same_rows(table("booked_invoice"), [(71, "new", MONDAY, 40)])
    assert_same_rows(table("booked_line"), [(71, 1, 1, 2)] * 2)
    assert_same_rows(
        table("stock_movement"), [waste_row, (9, MONDAY, "sale", 4, 1, -4, 71)]
    )
    assert_same_rows(table("menu_entry").select("units"), [(1,)])
    assert check_invoice_book(spark, data_dir, root).isEmpty()


def test_retention_cohorts_use_calendar_months(spark, tmp_path):
    january = dt.date(2018, 1, 31)
    february = dt.date(2018, 2, 1)
    invoices = [
        (1, "a", february, -3),
        (2, "a", january, 10),
        (3, "b", january),
        (4, "c", None, 9),
    ]
    assert_same_rows(
        client_retention(spark, write_tables(tmp_path, booked_invoice=invoices)),
        [
            (dt.date(2018, 1, 1), 0, 2, 2, 1.0, 10, 10),
            (dt.date(2018, 1, 1), 1, 2, 1, 0.5, -3, 7),
        ],
    )


def test_statements_match_ledger_and_are_written_once(spark, odd_dir, root):
    discrepancies_df = check_invoice_book(spark, odd_dir)
    client_statements(spark, odd_dir, root)
    statements_df = client_statements(spark, odd_dir, root)
    assert_matches_reference(statements_df, client_statements, odd_dir)
    assert count_rows_written(root, "client_statement") == statements_df.count()
    assert_same_rows(check_invoice_book(spark, odd_dir, root), discrepancies_df)
    revenue_df = statements_df.dropna(subset="invoice_date").groupBy().sum("total")
    assert_same_rows(
        client_retention(spark, odd_dir, root).groupBy().sum("revenue"), revenue_df
    )
    with pytest.raises(ValueError, match="Keep to that kind of checkout"):
        checkout_carts(spark, odd_dir, root)


def test_daily_runs_stay_within_spark_job_limit_and_ledger_reconciles(
    spark, delivered_dir, root
):
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    runs = checkout_in_daily_runs(spark, delivered_dir, root).collect()
    assert len(runs) == 7 and get_job_count() - initial_job_count <= 36 * len(runs)

    assert check_invoice_book(spark, delivered_dir, root, book="checkout").isEmpty()
    invoices_df = Warehouse(spark, delivered_dir, root).table("invoice")
    assert invoices_df.count() == sum(run.invoices for run in runs) > 0
    cohorts_df = client_retention(spark, delivered_dir, root, book="checkout")
    dated_invoices_df = invoices_df.dropna(subset="invoice_date")
    assert_same_rows(
        cohorts_df.groupBy().sum("revenue"), dated_invoices_df.groupBy().sum("total")
    )
    with pytest.raises(ValueError, match="Keep to that kind of checkout"):
        checkout_returning_customers(spark, delivered_dir, root)

"""Tests for the output tables and idempotency of the drink and checkout jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from matinee.plans.checkout.daily import checkout_in_daily_runs
from matinee.plans.checkout.invoicing import checkout_carts
from matinee.plans.checkout.people import register_clients
from matinee.plans.checkout.sales import checkout_lost_sales
from matinee.plans.drinks.additions import add_drinks_keep_parents, add_drinks_to_menus
from matinee.plans.drinks.maintenance import delete_drinks_cascade, maintain_drink_menus
from matinee.plans.drinks.prices import raise_drink_prices
from matinee.plans.exports import scan_table
from matinee.plans.quality.names import get_or_create_names
from matinee.sources.warehouse import Warehouse
from tests.serial_models import replay_checkouts
from tests.support import (
    MONDAY,
    assert_matches_reference,
    assert_same_rows,
    call,
    read_tables,
    run_sql,
    limit_task_rows,
    stopped_before_publishing,
    write_tables,
)

TUESDAY = MONDAY + dt.timedelta(days=1)


@pytest.fixture
def bar(tmp_path):
    def make_add_call(call_id, name, menu_id, description):
        drink = {"drink_name": name, "description": description, "volume": 250}
        return call(
            call_id, "add_drink", menu_id=menu_id, price=call_id, units=6, **drink
        )

    return write_tables(
        tmp_path,
        lookup_entry=[(1, "menu"), (5, "drink", "Tea", None, "stored", 100)],
        menu_entry=[(1, "dish", 5, 9, 9), (2, "drink", 6, 99, 99)],
        routine_call=[
            make_add_call(1, "Mead", None, "no menu"),
            make_add_call(2, "Ale", 2, "first"),
            make_add_call(3, "Ale", 1, "second"),
            make_add_call(4, "Tea", 1, "ignored"),
            make_add_call(5, "Tea", 1, "again"),
        ],
    )


def test_rejected_addition_leaves_no_partial_writes(spark, bar, root):
    for _ in range(2):
        add_drinks_to_menus(spark, bar, root)
    read_table = Warehouse(spark, bar, root).table
    assert_same_rows(
        read_table("drink"), [(5, "Tea", "stored", 100), (6, "Ale", "first", 250)]
    )
    assert_same_rows(read_table("menu"), [(1,), (2,)])
    assert_same_rows(
        read_table("menu_entry"),
        [
            (1, "dish", 5, 9, 9),
            (2, "drink", 6, 2, 6),
            (1, "drink", 6, 3, 6),
            (1, "drink", 5, 4, 6),
        ],
    )
    rejected_df = read_table("refused_drink_call").select("call_id", "outcome")
    assert_same_rows(rejected_df, [(1, "invalid"), (5, "duplicate_link")])
    assert_same_rows(read_table("replaced_orphan_entry"), [(2, 6, 99, 99, 2)])


def test_staged_addition_keeps_drink_when_menu_link_is_rejected(spark, bar, root):
    add_drinks_keep_parents(spark, bar, root)
    assert_same_rows(
        Warehouse(spark, bar, root).table("drink").filter("drink_id > 5"),
        [(6, "Mead", "no menu", 250), (7, "Ale", "first", 250)],
    )


def test_get_or_create_keeps_first_drink_description(spark, bar, root):
    get_or_create_names(spark, bar, root)
    assert_same_rows(
        Warehouse(spark, bar, root).table("drink"),
        [
            (5, "Tea", "stored", 100),
            (6, "Mead", "no menu", 250),
            (7, "Ale", "first", 250),
        ],
    )


@pytest.mark.parametrize(
    "job", [raise_drink_prices, delete_drinks_cascade, maintain_drink_menus]
)
def test_drink_jobs_are_idempotent_and_preserve_dishes(spark, odd_dir, root, job):
    job(spark, odd_dir, root)
    entries_df = Warehouse(spark, odd_dir, root).table("menu_entry")
    job(spark, odd_dir, root)
    assert_same_rows(Warehouse(spark, odd_dir, root).table("menu_entry"), entries_df)
    dishes = run_sql(odd_dir, "FROM menu_entry WHERE kind = 'dish'")
    assert_same_rows(entries_df.filter("kind = 'dish'"), dishes)


def test_large_chain_avoids_join_explosion(spark, tmp_path):
    # Joining every call to every menu would produce 2.5 billion price increases.
    ids = range(50_000)
    data_dir = write_tables(
        tmp_path,
        lookup_entry=[
            row for n in ids for row in ((n, "menu"), (n, "restaurant", "Chain", n))
        ],
        menu_entry=[(n, "drink", 1, n % 3 * 5) for n in ids],
        routine_call=[
            call(n, "raise_drinks", restaurant_name="Chain", price=7) for n in ids
        ],
    )
    prices_df = (
        raise_drink_prices(spark, data_dir).select("old_price", "price").distinct()
    )
    assert_same_rows(prices_df, [(0, 7), (5, 7), (10, 10)])


@pytest.mark.parametrize("job", [raise_drink_prices, maintain_drink_menus])
def test_large_chain_avoids_join_explosion_with_varied_limits_and_outlier(
    spark, tmp_path, job
):
    ids = range(50_000)
    data_dir = write_tables(
        tmp_path,
        lookup_entry=[
            row for n in ids for row in ((n, "menu"), (n, "restaurant", "Chain", n))
        ],
        menu_entry=[(n, "drink", 1, n % 3 * 30_000 if n else -(10**9)) for n in ids],
        routine_call=[
            call(n, "raise_drinks", restaurant_name="Chain", price=n) for n in ids
        ],
    )
    prices_df = job(spark, data_dir).select("price").distinct()
    assert_same_rows(prices_df, [(50_000 - 10**9,), (49_999,), (60_000,)])


@pytest.mark.parametrize("name", ["person", "client"])
def test_scan_excludes_password_column(spark, odd_dir, name):
    stored_df = Warehouse(spark, odd_dir).table(name)
    assert set(stored_df.columns) - set(
        scan_table(spark, odd_dir, table=name).columns
    ) == {"password"}


def tables_with_passwords(warehouse):
    return [
        name for name in warehouse.stored if "password" in warehouse.table(name).columns
    ]


def test_registration_uses_first_call_and_does_not_expose_password(
    spark, tmp_path, root
):
    # The accounts and passwords are synthetic test data.
    existing_account = {"person_id": "1", "username": "old", "password": "made-up-1"}
    data_dir = write_tables(
        tmp_path,
        person=[{**existing_account, "is_client": True}],
        routine_call=[
            call(1, "checkout", person_id="1", username="other", password="made-up-2"),
            call(2, "checkout", person_id="01", username="new", password="made-up-3"),
            call(3, "checkout", person_id="01", username="later", password="made-up-4"),
        ],
    )
    for _ in range(2):
        assert_same_rows(
            register_clients(spark, data_dir, root), [("01", 2, "new", None, False)]
        )
    warehouse = Warehouse(spark, data_dir, root)
    expected_accounts = [
        ("1", "old", "made-up-1", None),
        ("01", "new", "made-up-3", None),
    ]
    assert_same_rows(warehouse.table("client"), expected_accounts)
    assert tables_with_passwords(warehouse) == ["client"]


def test_checkout_is_idempotent_and_publishes_consistent_tables(spark, odd_dir, root):
    tables = read_tables(odd_dir)
    model = replay_checkouts(tables)
    with limit_task_rows(spark, 25):
        checkout_carts(spark, odd_dir, root)
    assert_matches_reference(
        checkout_carts(spark, odd_dir, root), checkout_carts, odd_dir
    )
    assert_matches_reference(
        checkout_lost_sales(spark, odd_dir, root), checkout_lost_sales, odd_dir
    )

    warehouse = Warehouse(spark, odd_dir, root)
    read_table = warehouse.table
    invoices = model.invoices.values()
    invoiced_cart_ids = {invoice.cart.cart_id for invoice in invoices}
    assert_same_rows(
        read_table("client").select("person_id"),
        [(person,) for person in model.clients],
    )
    assert_same_rows(
        read_table("invoice").drop("restaurant_id"),
        [(i.number, i.call.person_id, i.call.invoice_date, i.total) for i in invoices],
    )
    assert_same_rows(
        read_table("invoice_line").drop("restaurant_id"),
        [(i.number, line.dish_id, line.quantity) for i in invoices for line in i.lines],
    )
    for name in ("cart", "cart_item"):
        remaining = [
            row for row in getattr(tables, name) if row.cart_id not in invoiced_cart_ids
        ]
        assert_same_rows(
            read_table(name), [tuple(vars(row).values()) for row in remaining]
        )
    for entry in tables.menu_entry:
        if entry.kind == "dish" and entry.units is not None:
            entry.units -= model.sold[entry.menu_id, entry.item_id]
    assert_same_rows(
        read_table("menu_entry"),
        [tuple(vars(row).values()) for row in tables.menu_entry],
    )
    assert tables_with_passwords(warehouse) == ["client"]


def test_extreme_quantities_are_rejected_without_failing_batch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        person=[{"person_id": name, "is_client": True} for name in "abc"],
        lookup_entry=[(1, "restaurant", "Inn", 1)],
        menu_entry=[(1, "dish", 1, 10, 5)],
        cart=[(1, "a", 1), (2, "b", 1), (3, "c", 1)],
        cart_item=[(1, 1, 2**63 - 1), (2, 1, 2**63 - 1), (2, 1, 2**62), (3, 1, 5)],
        routine_call=[
            call(n, "checkout", person_id=name) for n, name in enumerate("abc")
        ],
    )
    outcomes_df = checkout_carts(spark, data_dir).select("outcome", "total")
    assert_same_rows(outcomes_df, [("out_of_stock", None)] * 2 + [("invoiced", 50)])


def test_daily_runs_preserve_stock_clients_and_invoice_ids_across_restart(
    spark, tmp_path, root
):
    # Five units are in stock; the carts of a, b and c request 4, 3 and 1.
    data_dir = write_tables(
        tmp_path,
        person=[{"person_id": name, "is_client": name != "c"} for name in "abc"],
        lookup_entry=[(1, "restaurant", "Inn", 1)],
        menu_entry=[(1, "dish", 1, 10, 5)],
        cart=[(1, "a", 1), (2, "b", 1), (3, "c", 1)],
        cart_item=[(1, 1, 2), (1, 1, 2), (2, 1, 3), (3, 1, 1)],
        routine_call=[
            *(
                call(n, "checkout", MONDAY, person_id=name)
                for n, name in enumerate("abcc", 10)
            ),
            *(
                call(n, "checkout", TUESDAY, person_id=name)
                for n, name in enumerate("abc")
            ),
        ],
    )
    expected_runs = [(MONDAY, 1, 1, 40, 1, 2), (TUESDAY, 0, 1, 10, 2, 1)]
    with pytest.raises(ValueError, match="2018-12-17 has to run before"):
        checkout_in_daily_runs(spark, data_dir, root, day=TUESDAY)
    assert_same_rows(
        checkout_in_daily_runs(spark, data_dir, root, day=MONDAY), expected_runs[:1]
    )
    with stopped_before_publishing():
        checkout_in_daily_runs(spark, data_dir, root)
    for _ in range(2):
        assert_same_rows(checkout_in_daily_runs(spark, data_dir, root), expected_runs)
    read_table = Warehouse(spark, data_dir, root).table
    assert_same_rows(
        read_table("invoice").select("invoice_id", "person_id"), [(1, "a"), (2, "c")]
    )
    assert_same_rows(read_table("menu_entry").select("units"), [(0,)])


def test_late_calls_for_completed_day_trigger_catch_up_run(spark, tmp_path, root):
    tables = {
        "person": [{"person_id": "b", "is_client": True}],
        "lookup_entry": [(1, "restaurant", "Inn", 1)],
        "menu_entry": [(1, "dish", 1, 10, 5)],
        "cart": [(1, "a", 1), (2, "b", 1)],
        "cart_item": [(2, 1, 3)],
    }
    on_time_calls = [call(2, "checkout", person_id="a")]
    late_calls = [
        call(1, "checkout", person_id="b"),
        call(3, "checkout", person_id="a"),
    ]
    for calls in (on_time_calls, on_time_calls + late_calls):
        data_dir = write_tables(
            tmp_path / str(len(calls)), routine_call=calls, **tables
        )
        runs_df = checkout_in_daily_runs(spark, data_dir, root)
    assert_same_rows(runs_df, [(MONDAY, 1, 1, 30, 1, 1)])
    read_table = Warehouse(spark, data_dir, root).table
    expected_outcomes = [(1, "invoiced"), (2, "registered"), (3, "duplicate_request")]
    assert_same_rows(
        read_table("checkout_outcome").select("call_id", "outcome"), expected_outcomes
    )
    assert_same_rows(read_table("late_row"), [("checkout_outcome", 1, 2)])

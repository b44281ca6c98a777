"""Convert carts to invoices against shared stock. Each cart is invoiced in full or rejected.

Calls are processed in ``call_id`` order and assigned the first matching outcome:

=====================  =========================================================================
``invalid``            the person id is null
``duplicate_request``  an earlier call has the same person id
``registered``         the person was not a client; an account is created, but no invoice
``no_cart``            the client has no cart
``ambiguous_cart``     the client has multiple carts
``no_restaurant``      the cart has no restaurant id
``no_menu``            the restaurant is unknown or has no menu
``invalid_quantity``   a line's quantity is missing or negative
``unpriced``           a line's dish has no price on the menu
``out_of_stock``       a dish has insufficient stock after earlier invoices
``invoiced``           the invoice is written, stock is decremented and the cart is deleted
=====================  =========================================================================
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero, to_decimal38
from matinee.functions.rules import first_match, is_true
from matinee.operators.admission import find_rejected_requests
from matinee.operators.changes import union_all
from matinee.operators.constraints import ConstraintError
from matinee.operators.joins import skew_join, semi_join, prefilter_by_keys, anti_join
from matinee.operators.numbering import number_rows
from matinee.plans.menus import (
    DISH,
    DISH_ENTRY_KEY,
    MENU_ENTRY_KEY,
    as_menu_entries,
    get_entries_by_kind,
)
from matinee.plans.requests import get_calls_by_type, filter_unprocessed
from matinee.session import rows_per_task
from matinee.sources.scratch import materialize_with_count
from matinee.sources.warehouse import Release, Warehouse

# Each checkout mode has its own journal, so the modes track pending calls independently.
JOURNAL = "checkout_outcome"
RETURNING_JOURNAL = "returning_checkout_outcome"

# Large batches with more than one call per this many carts use shuffle joins on full tables.
BULK_CARTS_PER_CALL = 20

# Sentinel dish id with zero stock, claimed by lines that can never be fulfilled.
_NO_DISH = -(1 << 63)


class CheckoutResult(NamedTuple):
    """Result of evaluating a batch of calls. Every published table derives from this."""

    # Each person's first call, with its outcome, cart, portions, total and invoice_id.
    decisions: DataFrame
    # Total quantity, price and units per dish, for each call matched to a cart and a menu.
    demand: DataFrame
    # Whether the batch is too large to broadcast through the driver.
    is_bulk: bool


def evaluate_checkout(
    warehouse: Warehouse,
    calls: DataFrame,
    processed_calls: DataFrame | None = None,
    *,
    clients: DataFrame | None = None,
    after: Column | None = None,
) -> CheckoutResult:
    """Evaluate a batch of checkout calls, treating people in ``processed_calls`` as duplicates.

    ``clients`` overrides the client table. New invoice ids follow ``after``, which defaults to
    the highest id in the invoice table.
    """
    clients = warehouse.table("client") if clients is None else clients
    after = warehouse.highest_id("invoice_id", "invoice") if after is None else after
    is_bulk = _is_bulk(warehouse, calls)
    orders, order_count = materialize_with_count(
        _build_orders(warehouse, calls, processed_calls, clients, is_bulk)
    )
    valid_orders = orders.filter(F.isnull("refusal"))
    demand, demand_count = materialize_with_count(
        _compute_demand(warehouse, valid_orders, is_bulk)
    )
    rejected_requests = find_rejected_requests(
        _build_limited_stock_claims(_disable_broadcast_if_bulk(demand, is_bulk)),
        at_most=demand_count,
    )
    decision_inputs = [
        orders.selectExpr("call_id", "struct(* EXCEPT (call_id)) AS `order`"),
        demand.selectExpr(
            "call_id", "quantity", "price", "invalid", "isnull(price) AS unpriced"
        ),
        rejected_requests.selectExpr("request AS call_id", "true AS short"),
    ]
    rejection_flags = {
        "invalid_quantity": "invalid",
        "unpriced": "unpriced",
        "out_of_stock": "short",
    }
    cart_outcome = first_match(
        {reason: F.bool_or(flag_col) for reason, flag_col in rejection_flags.items()},
        "invoiced",
    )
    # Sum in a wide type so an extreme quantity in a rejected cart cannot fail the whole batch.
    decisions = (
        union_all(decision_inputs, fill=True)
        .groupBy("call_id")
        .agg(
            F.any_value("order", True).alias("order"),
            cart_outcome.alias("verdict"),
            coalesce_zero(F.sum("quantity")).alias("portions"),
            coalesce_zero(F.try_sum(F.try_multiply("quantity", "price"))).alias(
                "total"
            ),
        )
        .selectExpr(
            "call_id",
            "`order`.*",
            "portions",
            "total",
            "coalesce(`order`.refusal, verdict) outcome",
        )
    )
    is_invoiced = F.col("outcome") == "invoiced"
    numbered_decisions = number_rows(
        decisions,
        ["call_id"],
        "invoice_id",
        after=after,
        where=is_invoiced,
        at_most=order_count,
    )
    return CheckoutResult(numbered_decisions, demand, is_bulk)


def _is_bulk(warehouse: Warehouse, calls: DataFrame) -> bool:
    """Return whether the batch exceeds both the per-task row limit and the calls-to-carts threshold.

    The files of such a batch can still be small enough for Spark to broadcast them in every join,
    even though that filters out little of the joined tables.
    """
    row_limit = rows_per_task(warehouse.spark)
    cart_count = warehouse.row_count("cart")
    return cart_count > row_limit and calls.count() > max(
        row_limit, cart_count // BULK_CARTS_PER_CALL
    )


def _disable_broadcast_if_bulk(df: DataFrame, is_bulk: bool) -> DataFrame:
    """Add a sort-merge hint for bulk batches so the next join broadcasts neither side."""
    return df.hint("shuffle_merge") if is_bulk else df


def _build_limited_stock_claims(demand: DataFrame) -> DataFrame:
    """Build claims for dishes with limited stock. Stock is per menu, so menus are independent.

    A line that is invalid, unpriced or exceeds the total stock claims the zero-stock sentinel
    dish. This rejects the whole cart, so it consumes no stock.
    """
    is_fulfillable = F.expr(
        "NOT invalid AND isnotnull(price) AND (isnull(units) OR quantity <= units)"
    )
    constrained_demand = demand.withColumn("possible", is_fulfillable).filter(
        "isnotnull(units) OR NOT possible"
    )
    return constrained_demand.selectExpr(
        "menu_id AS lane",
        "call_id AS request",
        f"if(possible, dish_id, {_NO_DISH}L) AS resource",
        "if(possible, units, 0) AS available",
        "bigint(if(possible, quantity, 1)) AS need",
        "bigint(if(possible, quantity, 0)) AS use",
    )


def _build_orders(
    warehouse: Warehouse,
    calls: DataFrame,
    processed_calls: DataFrame | None,
    clients: DataFrame,
    is_bulk: bool,
) -> DataFrame:
    """Return each person's first call with its cart, menu and any rejection reason (``refusal``).

    All inputs are unioned and grouped by person once, so partial aggregation reduces hot keys
    before the shuffle.
    """
    valid_calls = calls.select("call_id", "person_id", "invoice_date").dropna(
        subset="person_id"
    )
    lookups = [
        warehouse.table("cart"),
        clients.selectExpr("person_id", "true AS is_client"),
    ]
    prior_calls = valid_calls.limit(0) if processed_calls is None else processed_calls
    lookups.append(prior_calls.selectExpr("person_id", "true AS served"))
    if not is_bulk:
        lookups = [prefilter_by_keys(df, valid_calls, "person_id") for df in lookups]
    person_records = union_all([valid_calls, *lookups], fill=True)
    rejection_reason = first_match(
        {
            "duplicate_request": F.bool_or("served"),
            "registered": F.count("is_client") == 0,
            "no_cart": F.count("cart_id") == 0,
            "ambiguous_cart": F.count("cart_id") > 1,
            "no_restaurant": F.count("restaurant_id") == 0,
        }
    )
    person_summary = person_records.groupBy("person_id").agg(
        *(F.min(name).alias(name) for name in ("call_id", "cart_id", "restaurant_id")),
        F.min_by("invoice_date", "call_id").alias("invoice_date"),
        rejection_reason.alias("refusal"),
    )
    first_calls = person_summary.dropna(subset="call_id")
    return skew_join(
        first_calls, warehouse.table("restaurant"), "restaurant_id"
    ).selectExpr(
        *valid_calls.columns,
        "cart_id",
        "restaurant_id",
        "menu_id",
        "coalesce(refusal, if(isnull(menu_id), 'no_menu', NULL)) AS refusal",
    )


def _compute_demand(
    warehouse: Warehouse, orders: DataFrame, is_bulk: bool
) -> DataFrame:
    quantity = to_decimal38("quantity")
    lines = warehouse.near("cart_item", orders, "cart_id")
    dish_entries = get_entries_by_kind(
        warehouse.near("menu_entry", orders, "menu_id"), DISH
    )
    if not is_bulk:
        lines = prefilter_by_keys(lines, orders, "cart_id")
        dish_entries = prefilter_by_keys(dish_entries, orders, "menu_id")
    carts = _disable_broadcast_if_bulk(
        orders.select("cart_id", "call_id", "menu_id"), is_bulk
    )
    demand = (
        skew_join(lines, carts, "cart_id", "inner")
        .groupBy("call_id", *DISH_ENTRY_KEY)
        .agg(
            F.sum(quantity).alias("quantity"),
            F.bool_or(~is_true(quantity >= 0)).alias("invalid"),
        )
    )
    return skew_join(
        demand, _disable_broadcast_if_bulk(dish_entries, is_bulk), DISH_ENTRY_KEY
    )


def get_stock_claims(warehouse: Warehouse, checkout: CheckoutResult) -> DataFrame:
    """Return per-dish demand for the batch's valid carts, with the ``invoice_id`` if fulfilled."""
    valid_orders = checkout.decisions.filter("outcome IN ('invoiced', 'out_of_stock')")
    carts = valid_orders.selectExpr(
        "call_id", "total", "invoice_id", f"{warehouse.version + 1} AS batch"
    )
    return skew_join(
        checkout.demand,
        _disable_broadcast_if_bulk(carts, checkout.is_bulk),
        "call_id",
        "inner",
    )


def book(
    release: Release, checkout: CheckoutResult, header_table: str, line_table: str
) -> None:
    """Append invoice headers and lines, delete the invoiced carts and decrement stock."""
    warehouse = release.warehouse
    invoices = checkout.decisions.dropna(subset="invoice_id")
    release.append(header_table, invoices)
    release.append("stock_claim", get_stock_claims(warehouse, checkout))
    carts = invoices.select("cart_id", "invoice_id", "restaurant_id")
    items = warehouse.near("cart_item", carts, "cart_id")
    release.append(line_table, skew_join(items, carts, "cart_id", "inner"))
    if release.added_count(header_table):
        demand = _disable_broadcast_if_bulk(checkout.demand, checkout.is_bulk)
        fulfilled_demand = semi_join(demand, invoices, "call_id", unique=True)
        remaining_units = F.expr("units - sum(quantity) AS left")
        stock = fulfilled_demand.groupBy(*DISH_ENTRY_KEY, "price", "units").agg(
            remaining_units
        )
        stock = as_menu_entries(stock.withColumn("units", F.col("left")), DISH)
        release.upsert(
            "menu_entry",
            _disable_broadcast_if_bulk(stock, checkout.is_bulk),
            MENU_ENTRY_KEY,
            not_empty=True,
        )
        for table_name in ("cart_item", "cart"):
            release.delete(table_name, carts.select("cart_id"), not_empty=True)


def validate_invoice_headers(
    release: Release, header_table: str, line_table: str
) -> None:
    """Check that every new invoice line has a header, using statistics collected at write time."""
    header_parts = release.last_written(header_table).parts
    min_id, max_id = header_parts[0].bounds["invoice_id"] if header_parts else (1, 0)
    line_bounds = [
        bound
        for part in release.last_written(line_table).parts
        for bound in part.bounds["invoice_id"]
    ]
    if release.added_count(header_table) != max_id - min_id + 1 or not all(
        min_id <= bound <= max_id for bound in line_bounds
    ):
        raise ConstraintError("An invoice line was written without its header")


def publish_checkout(
    release: Release, calls: DataFrame, checkout: CheckoutResult
) -> None:
    """Write all changes from an evaluated batch of distinct calls to a single release."""
    book(release, checkout, "invoice", "invoice_line")
    calls = _disable_broadcast_if_bulk(calls, checkout.is_bulk)
    registrations = checkout.decisions.filter("outcome = 'registered'")
    release.append("client", semi_join(calls, registrations, "call_id", unique=True))
    release.append(JOURNAL, _build_call_outcomes(calls, checkout.decisions))
    validate_invoice_headers(release, "invoice", "invoice_line")


def _build_call_outcomes(calls: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one outcome row per call, including invalid and duplicate calls."""
    first_calls = decisions.drop("person_id")
    return (
        calls.select("call_id", "person_id")
        .join(first_calls, "call_id", "left")
        .selectExpr(
            "call_id",
            "person_id",
            "coalesce(outcome, if(isnull(person_id), 'invalid', 'duplicate_request')) AS outcome",
            "invoice_id",
            *(
                f"if(isnull(invoice_id), NULL, {name}) AS {name}"
                for name in ("cart_id", "total")
            ),
        )
    )


def require_single_checkout_mode(warehouse: Warehouse, journal: str) -> None:
    """Raise if the other checkout mode has recorded outcomes, to avoid processing calls twice."""
    (other_journal,) = {JOURNAL, RETURNING_JOURNAL} - {journal}
    if other_journal in warehouse.stored and warehouse.row_count(other_journal):
        raise ValueError(
            f"This warehouse records its checkouts in {other_journal}, and cannot also use {journal}. "
            "Keep to that kind of checkout, or start afresh with load_restaurant_data."
        )


def check_out(warehouse: Warehouse, calls: DataFrame) -> None:
    """Process pending checkout calls, treating people from earlier batches as duplicates."""
    require_single_checkout_mode(warehouse, JOURNAL)
    calls = filter_unprocessed(calls, warehouse, JOURNAL, "call_id")
    with warehouse.release() as release:
        publish_checkout(
            release,
            calls.distinct(),
            evaluate_checkout(warehouse, calls, warehouse.table(JOURNAL)),
        )


def _run_checkout(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    check_out(warehouse, get_calls_by_type(warehouse.table("routine_call"), "checkout"))
    return warehouse


def checkout_carts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the logged checkout calls and return each call's outcome, invoice id and total.

    Clients, invoices, stock and carts are published together. A rejected cart consumes no stock,
    so a later, smaller one can still succeed. The job is idempotent: reruns skip processed calls.
    """
    outcomes = _run_checkout(spark, data_dir, warehouse_dir).table(JOURNAL)
    return outcomes.select("call_id", "person_id", "outcome", "invoice_id", "total")


def checkout_invoice_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the logged checkout calls and return every invoice line joined to its header.

    An invoice for an empty cart appears once, with a null dish.
    """
    table = _run_checkout(spark, data_dir, warehouse_dir).table
    headers = table("invoice")
    lines = table("invoice_line").drop("restaurant_id")
    invoice_details = skew_join(lines, headers, "invoice_id", "inner").unionByName(
        anti_join(headers, lines, "invoice_id"), allowMissingColumns=True
    )
    return invoice_details.select(
        "invoice_id",
        "person_id",
        "invoice_date",
        "restaurant_id",
        "dish_id",
        "quantity",
        "total",
    )


def checkout_stock_levels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the logged checkout calls and return stock per dish before and after all invoices."""
    table = _run_checkout(spark, data_dir, warehouse_dir).table
    fulfilled_claims = table("stock_claim").dropna(subset="invoice_id")
    sales = fulfilled_claims.groupBy(*DISH_ENTRY_KEY).agg(
        F.sum("quantity").cast("long").alias("sold")
    )
    dishes = get_entries_by_kind(table("menu_entry"), DISH).join(
        sales, DISH_ENTRY_KEY, "left"
    )
    return dishes.select(
        *DISH_ENTRY_KEY,
        (F.col("units") + coalesce_zero("sold")).alias("old_stock"),
        coalesce_zero("sold").alias("sold"),
        F.col("units").alias("stock"),
    )

"""Read-only reports on open carts, regardless of cart ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.rules import is_true
from matinee.operators.groups import repeat_rows
from matinee.operators.joins import skew_join
from matinee.operators.overlap import find_overlapping_pairs
from matinee.operators.running import with_running_aggregates
from matinee.plans.menus import DISH, DISH_ENTRY_KEY, get_entries_by_kind
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse


def get_cart_menus(warehouse: Warehouse) -> DataFrame:
    """Return ``cart_id``, ``restaurant_id`` and ``menu_id`` for carts that resolve to a menu."""
    restaurant_menus = warehouse.table("restaurant").dropna(subset="menu_id")
    carts = skew_join(
        warehouse.table("cart"), restaurant_menus, "restaurant_id", "inner"
    )
    return carts.select("cart_id", "restaurant_id", "menu_id")


def _join_menu_dishes(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Inner join cart lines to the dishes on their cart's menu, adding ``price`` and ``units``."""
    lines_with_menu = skew_join(lines, get_cart_menus(warehouse), "cart_id", "inner")
    return skew_join(
        lines_with_menu,
        get_entries_by_kind(warehouse.table("menu_entry"), DISH),
        DISH_ENTRY_KEY,
        "inner",
    )


def cart_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each cart's total from its restaurant's menu and count its unpriced lines."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    lines = skew_join(
        warehouse.table("cart_item"), get_cart_menus(warehouse), "cart_id"
    )
    amount = F.col("quantity") * F.col("price")
    totals = (
        skew_join(
            lines,
            get_entries_by_kind(warehouse.table("menu_entry"), DISH),
            DISH_ENTRY_KEY,
        )
        .groupBy("cart_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(amount.isNull()).alias("unpriced_lines"),
            F.sum(amount).alias("total"),
        )
    )
    carts = warehouse.table("cart").select("cart_id").join(totals, "cart_id", "left")
    return carts.withColumns({name: coalesce_zero(name) for name in totals.columns[1:]})


def cart_running_stock(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the remaining stock after each cart line, as if only that cart were checked out.

    Within a cart, lines for the same dish are applied in ascending quantity order.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    # Aggregate duplicate lines into one row with a count, and expand them in the final step.
    lines = (
        warehouse.table("cart_item")
        .dropna()
        .groupBy("cart_id", "dish_id", "quantity")
        .agg(F.count("*").alias("copies"))
    )
    running_sums = {
        "lines_before": F.col("copies"),
        "taken": F.col("copies") * F.col("quantity"),
    }
    lines = _join_menu_dishes(
        warehouse,
        with_running_aggregates(
            lines, ["cart_id", "dish_id"], "quantity", sums=running_sums
        ),
    )
    stock_left = F.col("units") - F.col("taken") - F.col("copy") * F.col("quantity")
    return repeat_rows(
        materialize(lines.drop("price", "restaurant_id")), "copies", "copy"
    ).select(
        "cart_id",
        "dish_id",
        (F.col("lines_before") + F.col("copy")).cast("int").alias("line_no"),
        "quantity",
        stock_left.alias("stock_left"),
        is_true(stock_left < 0).alias("is_short"),
    )


def stock_shortfall(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the shortfall for each menu dish whose demand from open carts exceeds its stock."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    cart_demand = (
        warehouse.table("cart_item")
        .filter(F.col("quantity") > 0)
        .groupBy("cart_id", "dish_id")
        .agg(F.sum("quantity").alias("demand"))
    )
    demand = (
        skew_join(cart_demand, get_cart_menus(warehouse), "cart_id", "inner")
        .groupBy(*DISH_ENTRY_KEY)
        .agg(
            F.sum("demand").alias("demand"),
            F.count("*").alias("carts"),
            F.countDistinct("restaurant_id").alias("restaurants"),
        )
    )
    stock = get_entries_by_kind(warehouse.table("menu_entry"), DISH).withColumnRenamed(
        "units", "stock"
    )
    return (
        demand.join(stock, DISH_ENTRY_KEY)
        .withColumn("shortfall", F.col("demand") - F.col("stock"))
        .filter(F.col("shortfall") > 0)
        .select(*DISH_ENTRY_KEY, "stock", "demand", "shortfall", "carts", "restaurants")
    )


def dishes_ordered_together(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_carts: int = 3,
) -> DataFrame:
    """Find dish pairs that co-occur in at least ``min_carts`` carts.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    lines = Warehouse(spark, data_dir, warehouse_dir).table("cart_item").dropna()
    cart_dishes = lines.filter(F.col("quantity") > 0).selectExpr(
        "dish_id AS member", "cart_id AS group"
    )
    cart_count = cart_dishes.agg(F.countDistinct("group").cast("double")).scalar()
    size_product = F.col("size_a").cast("double") * F.col("size_b")
    pairs = find_overlapping_pairs(cart_dishes.distinct(), lambda _: F.lit(min_carts))
    return pairs.select(
        "a",
        "b",
        "shared",
        "size_a",
        "size_b",
        F.col("shared") * cart_count / size_product,
    ).toDF("dish_a", "dish_b", "carts", "carts_a", "carts_b", "lift")

"""Dish recommendations for open carts.

The model consists of ranked lists of dishes. Each menu has a baseline list, scored by the share of
its carts that order each dish. Each dish on a menu also has a list of dishes that co-occur with it
more often than the baseline predicts (lift > 1). A cart's recommendations are the top-scoring
dishes across the lists for its menu and its ordered dishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.rules import is_true
from matinee.operators.groups import repeat_rows, top_k_per_key
from matinee.operators.joins import skew_join, anti_join
from matinee.operators.overlap import find_overlapping_pairs
from matinee.operators.running import with_running_aggregates
from matinee.plans.checkout.carts import get_cart_menus
from matinee.plans.menus import DISH, DISH_ENTRY_KEY, get_entries_by_kind
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

# Smoothing prior of one order per this many carts. Stabilizes shares for menus with few carts.
PRIOR_CARTS = 8

# Exponent applied to a pair's lift when scoring, tuned on dishes held out from their carts.
LIFT_POWER = 1.5

CART_DISH_KEY = ["cart_id", "dish_id"]


def recommend_dishes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 3,
    min_carts: int = 2,
) -> DataFrame:
    """Recommend the top ``count`` additional dishes for each cart from its menu.

    Only priced, in-stock dishes that are not already in the cart are recommended. ``because_of``
    is the dish in the cart that co-occurs with the recommendation in at least ``min_carts`` carts.
    It is null for recommendations based on menu popularity alone, the fallback for empty carts.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    carts = get_cart_menus(warehouse).select("cart_id", "menu_id")
    line_items = warehouse.table("cart_item").dropna(subset="dish_id")
    cart_dishes = line_items.groupBy(*CART_DISH_KEY).agg(
        F.bool_or(F.col("quantity") > 0).alias("ordered")
    )
    cart_dishes = materialize(skew_join(cart_dishes, carts, "cart_id", "inner"))
    orders = cart_dishes.filter("ordered")

    shares = _score_by_cart_share(
        get_entries_by_kind(warehouse.table("menu_entry"), DISH), carts, orders
    )
    scores = _score_by_cooccurrence(orders, shares, min_carts).unionByName(
        shares, allowMissingColumns=True
    )
    antecedents = orders.selectExpr("cart_id", "menu_id", "dish_id AS because_of")
    antecedents = antecedents.unionByName(carts, allowMissingColumns=True)
    best_scores = (
        anti_join(
            _select_top_candidates(antecedents, cart_dishes, scores, count),
            cart_dishes,
            CART_DISH_KEY,
            unique=True,
        )
        .groupBy(*CART_DISH_KEY)
        .agg(F.max(F.struct("score", "because_of")).alias("best"))
        .select(*CART_DISH_KEY, "best.*")
    )
    return top_k_per_key(
        best_scores, "cart_id", [F.desc("score"), "dish_id"], count
    ).select("cart_id", "place", "dish_id", "score", "because_of")


def _score_by_cart_share(
    dishes: DataFrame, carts: DataFrame, orders: DataFrame
) -> DataFrame:
    """Score each available dish by the smoothed share of its menu's carts that order it."""
    available = dishes.filter(F.isnotnull("price") & ~is_true(F.col("units") <= 0))
    order_counts = orders.groupBy(*DISH_ENTRY_KEY).agg(F.count("*").alias("orders"))
    cart_counts = carts.groupBy("menu_id").agg(F.count("*").alias("carts"))
    with_counts = skew_join(
        available.join(order_counts, DISH_ENTRY_KEY, "left"),
        cart_counts,
        "menu_id",
        "inner",
    )
    share = (coalesce_zero("orders") + 1) / (F.col("carts") + PRIOR_CARTS)
    return with_counts.select(*DISH_ENTRY_KEY, share.alias("score"))


def _score_by_cooccurrence(
    orders: DataFrame, shares: DataFrame, min_carts: int
) -> DataFrame:
    """Return lift-boosted scores for available dishes that co-occur with ``because_of``."""
    memberships = orders.select(
        F.struct(*DISH_ENTRY_KEY).alias("member"), F.col("cart_id").alias("group")
    )
    directions = (
        F.struct(
            F.col(f"{antecedent}.dish_id").alias("because_of"),
            F.col(f"size_{antecedent}").alias("carts"),
            F.col(f"{consequent}.dish_id").alias("dish_id"),
        )
        for antecedent, consequent in (("a", "b"), ("b", "a"))
    )
    pairs = find_overlapping_pairs(memberships, lambda _: F.lit(min_carts))
    rules = pairs.select("a.menu_id", "shared", F.inline(F.array(*directions)))
    # Add-one smoothing avoids overestimating lift for pairs with low support.
    lift = (F.col("shared") + 1) / (F.col("carts") * F.col("score") + 1)
    score = F.col("score") * F.pow(lift, LIFT_POWER)
    return (
        skew_join(rules, shares, DISH_ENTRY_KEY, "inner")
        .filter(lift > 1)
        .select(*DISH_ENTRY_KEY, score.alias("score"), "because_of")
    )


def _select_top_candidates(
    antecedents: DataFrame, cart_dishes: DataFrame, scores: DataFrame, count: int
) -> DataFrame:
    """Return the scored dishes that could rank in each cart's top ``count``.

    A cart with n dishes only needs the top n + ``count`` from each of its lists. This pruning is
    lossless: any lower dish is outranked by at least ``count`` others that are not in the cart.
    """
    list_key = F.struct("menu_id", "because_of").alias("list")
    candidates = materialize(
        scores.select(list_key, "dish_id", (-F.col("score")).alias("penalty"))
    )
    list_lengths = candidates.groupBy("list").agg(F.count("*").alias("length"))
    cart_sizes = cart_dishes.groupBy("cart_id").agg(F.count("*").alias("dishes"))
    cart_lists = skew_join(antecedents, cart_sizes, "cart_id").select(
        "cart_id", list_key, "dishes"
    )
    depth = F.least("length", coalesce_zero("dishes") + count).alias("depth")
    depths = materialize(
        skew_join(cart_lists, list_lengths, "list", "inner").select(
            "cart_id", "list", depth
        )
    )
    required_ranks = repeat_rows(depths, "depth", "place").withColumn(
        "better", F.col("place") - 1
    )
    ranked = with_running_aggregates(
        candidates, "list", ["penalty", "dish_id"], sums={"better": F.lit(1)}
    )
    return skew_join(required_ranks, ranked, ["list", "better"], "inner").select(
        *CART_DISH_KEY, (0 - F.col("penalty")).alias("score"), "list.because_of"
    )

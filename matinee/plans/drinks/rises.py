"""Apply a sequence of price increases, each of which adds 1 to the prices below its limit.

Order matters: limits 6 then 7 take a price from 5 to 7, but 7 then 6 only to 6. A menu's increases
are therefore collected in call order, in bounded blocks, and folded into each price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero, to_decimal38
from matinee.functions.rules import is_true
from matinee.operators.changes import union_all
from matinee.operators.groups import get_max_group_size
from matinee.operators.joins import skew_join, semi_join, anti_join
from matinee.operators.running import as_of_join, with_running_aggregates, with_block
from matinee.plans.drinks.shared_runs import compute_final_prices
from matinee.session import rows_per_task
from matinee.sources.scratch import materialize, materialize_with_metrics

# Menus with up to this many increases are processed in one pass, using an array on each entry.
INITIAL_BLOCK_SIZE = 512

# For menus with more increases, the block size grows by this factor on each pass.
BLOCK_GROWTH_FACTOR = 4

# A restaurant name is treated as a chain if its call count and menu count both exceed this value
# and their product exceeds the per-task row limit.
MIN_CHAIN_SIZE = 4


def filter_effective_calls(calls: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep the calls that could raise an entry's price. All entries must predate the calls.

    After n calls with the same name and limit, every affected price has reached the limit or is
    at least n above the global minimum. This bounds the fan-out of joining a chain's calls to its
    menus, regardless of how many calls it has.
    """
    partition_cols = ["restaurant_name", "price"]
    numbered_calls = with_running_aggregates(
        calls.dropna().distinct(), partition_cols, "call_id", sums={"n": F.lit(1)}
    )
    min_price = entries.agg(F.min("price")).scalar()
    return numbered_calls.filter(
        to_decimal38(min_price) + F.col("n") < F.col("price")
    ).drop("n")


def raise_prices(
    entries: DataFrame, calls: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Apply each restaurant's calls to its menu entries, respecting each entry's ``since``.

    Menus with the same set of restaurant names get the same increases, so only one representative
    per group is joined to the calls. The other menus' entries go through ``apply_price_increases``
    under its id. Menus that differ only in non-chain names share their chain's calls instead.
    """
    calls = materialize(calls.dropna().distinct())
    name_to_menu = materialize(_map_called_names_to_menus(calls, restaurants))
    is_chain = F.col("is_chain")
    menus = name_to_menu.groupBy("menu_id").agg(
        _hash_name_set(F.lit(True)).alias("name_set"),
        F.when(
            F.bool_or(is_chain) & ~F.bool_and(is_chain), _hash_name_set(is_chain)
        ).alias("chain"),
    )
    representatives = menus.groupBy("name_set").agg(F.min("menu_id").alias("lead"))
    menus, chain_menu_count = materialize_with_metrics(
        skew_join(menus, representatives, "name_set").drop("name_set"), F.count("chain")
    )

    rekeyed_entries = skew_join(entries, menus.drop("chain"), "menu_id").withColumns(
        {"own_menu": F.col("menu_id"), "menu_id": F.coalesce("lead", "menu_id")}
    )
    representatives = menus.filter("menu_id = lead")
    if chain_menu_count:
        rekeyed_entries, representatives = _apply_chain_increases(
            materialize(rekeyed_entries), representatives, calls, name_to_menu
        )
    updated_entries = apply_price_increases(
        rekeyed_entries,
        _get_price_increases(
            calls, semi_join(name_to_menu, representatives, "menu_id", unique=True)
        ),
    )
    return updated_entries.withColumn("menu_id", F.col("own_menu")).drop(
        "own_menu", "lead"
    )


def _map_called_names_to_menus(calls: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Map each ``restaurant_name`` in the calls to its menu ids, with an ``is_chain`` flag."""
    name_to_menu = restaurants.select("restaurant_name", "menu_id").dropna().distinct()
    call_count = F.count("call_id")
    menu_count = F.count("menu_id")
    exceeds_task_limit = call_count.cast("double") * menu_count > rows_per_task(
        calls.sparkSession
    )
    chain_flags = (
        union_all([calls, name_to_menu], fill=True)
        .groupBy("restaurant_name")
        .agg(
            F.when(
                call_count > 0,
                exceeds_task_limit & (F.least(call_count, menu_count) > MIN_CHAIN_SIZE),
            ).alias("is_chain")
        )
    )
    return skew_join(name_to_menu, chain_flags.dropna(), "restaurant_name", "inner")


def _hash_name_set(is_member: Column) -> Column:
    """Aggregate a set of names into a 128-bit hash, as the set may be too large to collect."""
    hashes = (
        F.bit_xor(F.when(is_member, F.xxhash64(F.lit(seed), "restaurant_name")))
        for seed in range(2)
    )
    return F.concat_ws("/", *hashes)


def _get_price_increases(
    calls: DataFrame, name_lookup: DataFrame, key_col: str = "menu_id"
) -> DataFrame:
    increases = skew_join(calls, name_lookup, "restaurant_name", "inner")
    return increases.selectExpr(key_col, "call_id", "price AS below")


def _apply_chain_increases(
    entries: DataFrame, menus: DataFrame, calls: DataFrame, name_to_menu: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply increases to menus in a ``chain``; return all entries and the unprocessed menus.

    Menus with more distinct prices than the per-task row limit fall back to the general path.
    """
    entries = entries.withColumn("start", F.struct("since", "price"))
    chain_entries = skew_join(
        entries.dropna(subset="price"), menus.dropna(subset="chain"), "menu_id", "inner"
    )
    start_prices = chain_entries.select("chain", "menu_id", "start").distinct()
    menu_sizes = start_prices.groupBy("chain", "menu_id").count()
    eligible_menus = materialize(
        menu_sizes.filter(F.col("count") <= rows_per_task(calls.sparkSession))
    )
    representatives = eligible_menus.groupBy("chain").agg(
        F.min("menu_id").alias("menu_id")
    )
    final_prices = compute_final_prices(
        materialize(semi_join(start_prices, eligible_menus, "menu_id", unique=True)),
        _get_price_increases(
            calls,
            name_to_menu.filter("is_chain").join(representatives, "menu_id"),
            "chain",
        ),
        _get_price_increases(
            calls,
            semi_join(
                name_to_menu.filter("NOT is_chain"),
                eligible_menus,
                "menu_id",
                unique=True,
            ),
        ),
    )
    updated_entries = skew_join(entries, final_prices, ["menu_id", "start"]).withColumn(
        "price", F.coalesce("final", "price")
    )
    return updated_entries.drop("start", "final"), anti_join(
        menus, eligible_menus, "menu_id", unique=True
    )


def apply_price_increases(entries: DataFrame, increases: DataFrame) -> DataFrame:
    """Apply each menu's increases to the ``price`` of its entries.

    Only calls after an entry's ``since`` apply, or all calls if it is null. The ``since`` column
    is dropped from the result.
    """
    block_size = min(INITIAL_BLOCK_SIZE, rows_per_task(entries.sparkSession))
    increases = materialize(increases)
    if get_max_group_size(increases, "menu_id") > block_size:
        skewed_menus = (
            increases.groupBy("menu_id").count().filter(F.col("count") > block_size)
        )
        entries = materialize(entries).withColumn("start", F.struct("since", "price"))
        skewed_entries = semi_join(
            entries.dropna(subset="price"), skewed_menus, "menu_id"
        )
        final_prices = _apply_increases_in_blocks(
            skewed_entries, semi_join(increases, skewed_menus, "menu_id"), block_size
        )
        entries = skew_join(entries, final_prices, ["menu_id", "start"])
        entries = entries.withColumn("price", F.coalesce("final", "price")).drop(
            "start", "final"
        )
        increases = anti_join(increases, skewed_menus, "menu_id")
    with_increases = skew_join(
        entries,
        increases.groupBy("menu_id").agg(_collect_ordered_increases()),
        "menu_id",
    )
    return with_increases.withColumn("price", _price_after_increases()).drop(
        "rises", "since"
    )


def _collect_ordered_increases() -> Column:
    return F.sort_array(F.collect_list(F.struct("call_id", "below"))).alias("rises")


def _price_after_increases() -> Column:
    def apply_increase(price: Column, increase: Column) -> Column:
        predates_entry = is_true(increase["call_id"] <= F.col("since"))
        return F.when(
            (price < increase["below"]) & ~predates_entry, price + 1
        ).otherwise(price)

    return F.coalesce(F.aggregate("rises", "price", apply_increase), "price")


def _apply_increases_in_blocks(
    entries: DataFrame, increases: DataFrame, block_size: int
) -> DataFrame:
    """Compute the ``final`` price for each distinct ``start`` on menus with many increases.

    Each pass applies the next block of increases to each price. Prices converge on the limits
    quickly, so after each pass, prices at or above every limit are finalized and increases that
    cannot affect a remaining price are pruned. The block size grows as fewer prices remain.
    """
    prices = materialize(
        entries.select("menu_id", "start", "since", "price").distinct()
    )
    finalized = [prices.limit(0)]
    while not prices.isEmpty():
        min_prices = prices.groupBy("menu_id").agg(F.min("price").alias("lowest"))
        effective_increases = skew_join(
            increases, min_prices, "menu_id", "inner"
        ).filter(F.col("below") > F.col("lowest"))
        increases = materialize(effective_increases.drop("lowest"))
        updated_prices = materialize(_apply_next_block(prices, increases, block_size))
        finalized.append(updated_prices.filter(~F.col("can_rise")).drop("can_rise"))
        prices = updated_prices.filter("can_rise").drop("can_rise")
        block_size = min(
            block_size * BLOCK_GROWTH_FACTOR, rows_per_task(entries.sparkSession)
        )
    return union_all(finalized).select(
        "menu_id", "start", F.col("price").alias("final")
    )


def _apply_next_block(
    prices: DataFrame, increases: DataFrame, block_size: int
) -> DataFrame:
    """Advance each price and its ``since`` by one block, and flag whether it ``can_rise`` further."""
    blocks = materialize(
        with_block(increases, "menu_id", "call_id", block_size)
        .groupBy("menu_id", "block")
        .agg(
            _collect_ordered_increases(),
            F.max("call_id").alias("until"),
            F.max("below").alias("highest"),
        )
    )
    next_blocks = blocks.selectExpr("menu_id", "until AS since", "block + 1 AS block")
    pending_prices = as_of_join(prices, next_blocks, "menu_id", "since", "start")
    pending_prices = skew_join(
        pending_prices,
        blocks.groupBy("menu_id").agg(F.max("highest").alias("top")),
        "menu_id",
    )
    pending_prices = skew_join(
        pending_prices.withColumn("block", coalesce_zero("block")),
        blocks,
        ["menu_id", "block"],
    )
    can_rise = is_true(F.isnotnull("until") & (F.col("price") < F.col("top")))
    return pending_prices.withColumn("price", _price_after_increases()).select(
        "menu_id",
        "start",
        F.col("until").alias("since"),
        "price",
        can_rise.alias("can_rise"),
    )

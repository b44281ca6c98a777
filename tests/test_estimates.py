"""Test approximate aggregations and ML models against error bounds and naive baselines."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from matinee.plans.films.costs import approx_cost_quantiles
from matinee.plans.films.popularity import rate_popularity
from matinee.plans.models.dishes import recommend_dishes
from matinee.plans.models.films import estimate_film_cost, predict_film_popularity
from matinee.plans.screenings.reports import approx_monthly_distinct_films
from matinee.specs import load_spec_sql
from tests.support import assert_same_rows, read_tables, run_sql, write_tables

EXACT_MONTHLY_COUNTS_SQL = """
SELECT date_trunc('month', screening_date)::DATE AS month_start, count(DISTINCT film_id) AS films,
       count(DISTINCT cinema_id) AS cinemas, count(DISTINCT actor_id) AS actors
FROM screening LEFT JOIN film_cast USING (film_id)
WHERE screening_date IS NOT NULL
GROUP BY month_start
"""


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def rewrite_tables(path, tables):
    return write_tables(
        path, **{name: map(vars, rows) for name, rows in vars(tables).items()}
    )


def test_monthly_counts_are_within_three_percent(spark, data_dir):
    rows = approx_monthly_distinct_films(spark, data_dir).collect()
    estimates = {row.month_start: row for row in rows}
    exact_counts = run_sql(data_dir, EXACT_MONTHLY_COUNTS_SQL).to_pylist()
    assert len(estimates) == len(exact_counts)
    for exact in exact_counts:
        estimate = estimates[exact.pop("month_start")]
        assert {name: estimate[name] for name in exact} == pytest.approx(
            exact, rel=0.03
        )


def test_percentiles_are_observed_costs_within_rank_tolerance(spark, data_dir):
    costs_by_genre = defaultdict(list)
    for film in read_tables(data_dir).film:
        if film.cost is not None:
            costs_by_genre[film.genre_id].append(film.cost)
    rows = approx_cost_quantiles(spark, data_dir).collect()
    assert (
        len(rows)
        == len({(row.genre_id, row.pct) for row in rows})
        == 5 * len(costs_by_genre)
    )
    for genre_id, pct, film_count, cost in rows:
        sorted_costs = sorted(costs_by_genre[genre_id])
        min_rank = bisect_left(sorted_costs, cost) + 1
        max_rank = bisect_right(sorted_costs, cost)
        tolerance = 1 + film_count / 200
        assert film_count == len(sorted_costs) and min_rank <= max_rank
        assert min_rank - tolerance <= film_count * pct / 100 <= max_rank + tolerance


def test_percentiles_preserve_bigint_precision(spark, tmp_path):
    data_dir = write_tables(tmp_path, film=[(1, "Vast", 2**63 - 2)])
    assert_same_rows(
        approx_cost_quantiles(spark, data_dir, percents=[50]),
        [(None, 50, 1, 2**63 - 2)],
    )


def is_training_film(film):
    return (film.cost or 0) > 0 and film.release_year != 2018


def test_cost_estimates_beat_median_baseline(spark, larger_dir):
    films = read_tables(larger_dir).film
    estimates = dict(estimate_film_cost(spark, larger_dir).collect())
    baseline = median(film.cost for film in films if is_training_film(film))
    held_out = [
        film for film in films if film.release_year == 2018 and (film.cost or 0) > 0
    ]
    error = mean(
        abs(math.log(estimates[film.film_id] / film.cost)) for film in held_out
    )
    assert error < 0.8 * mean(abs(math.log(baseline / film.cost)) for film in held_out)


def test_cost_estimates_have_no_target_leakage(spark, odd_dir, tmp_path):
    tables = read_tables(odd_dir)
    estimates = dict(estimate_film_cost(spark, odd_dir).collect())
    assert set(estimates) == {
        film.film_id for film in tables.film if not is_training_film(film)
    }
    assert all(0 < estimate < math.inf for estimate in estimates.values())
    for film in tables.film:
        if film.release_year == 2018:
            film.cost = 10**15
    masked_df = estimate_film_cost(spark, rewrite_tables(tmp_path, tables))
    assert dict(masked_df.collect()) == pytest.approx(estimates)


def test_models_handle_empty_training_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, film=[(1, "Dawn", None, 2018)])
    assert estimate_film_cost(spark, data_dir).first().estimated_cost > 0
    assert_same_rows(predict_film_popularity(spark, data_dir), [(1, 1, 1)])


def test_models_handle_uninformative_features(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        film=[
            (1, "Dawn", 10, 2000, 1, 1),
            (2, "Dusk", 1000, 2000, 2, 2),
            (3, "New", 5, 2018),
        ],
        screening=[(n, 1, 1) for n in range(9)],
    )
    assert_same_rows(estimate_film_cost(spark, data_dir), [(3, 100.0)])
    assert predict_film_popularity(spark, data_dir).first().predicted_tier in range(
        1, 6
    )


def test_predicted_tiers_beat_best_constant_baseline(spark, larger_dir):
    rows = predict_film_popularity(spark, larger_dir).collect()
    rated_films = run_sql(larger_dir, load_spec_sql(rate_popularity)).to_pylist()
    tiers = {film["film_id"]: film["popularity"] for film in rated_films}
    test_ids = [
        film.film_id
        for film in read_tables(larger_dir).film
        if film.release_year == 2018
    ]
    assert_same_rows(
        [row[:2] for row in rows], [(film_id, tiers[film_id]) for film_id in test_ids]
    )
    baseline_mae = min(
        mean(abs(row.actual_tier - tier) for row in rows) for tier in range(1, 6)
    )
    assert (
        mean(abs(row.actual_tier - row.predicted_tier) for row in rows)
        < 0.8 * baseline_mae
    )


def test_predicted_tiers_have_no_target_leakage(spark, odd_dir, tmp_path):
    tables = read_tables(odd_dir)
    test_ids = {film.film_id for film in tables.film if film.release_year == 2018}
    tables.screening = [row for row in tables.screening if row.film_id not in test_ids]
    for film in tables.film:
        film.popularity = None
    predictions = predict_film_popularity(spark, odd_dir).drop("actual_tier").collect()
    assert {tier for _, tier in predictions} <= {1, 2, 3, 4, 5}
    masked_df = predict_film_popularity(spark, rewrite_tables(tmp_path, tables))
    assert_same_rows(masked_df.drop("actual_tier"), predictions)


def get_candidate_dishes(tables):
    """Return the eligible dishes for each cart, ranked by popularity within its menu."""
    menus = {
        e.entry_id: e.menu_id for e in tables.lookup_entry if e.kind == "restaurant"
    }
    menu_by_cart = {cart.cart_id: menus.get(cart.restaurant_id) for cart in tables.cart}
    cart_dishes = {(item.cart_id, item.dish_id) for item in tables.cart_item}
    order_counts = Counter((menu_by_cart.get(cart), dish) for cart, dish in cart_dishes)
    available_by_menu = defaultdict(list)
    for entry in sorted(
        tables.menu_entry, key=lambda e: -order_counts[e.menu_id, e.item_id]
    ):
        in_stock = entry.units is None or entry.units > 0
        if entry.kind == "dish" and entry.price is not None and in_stock:
            available_by_menu[entry.menu_id].append(entry.item_id)
    return {
        cart: [
            dish for dish in available_by_menu[menu] if (cart, dish) not in cart_dishes
        ]
        for cart, menu in menu_by_cart.items()
    }


def suggestions(spark, data_dir):
    dishes_by_cart = defaultdict(list)
    for row in sorted(recommend_dishes(spark, data_dir).collect()):
        dishes_by_cart[row.cart_id].append(row.dish_id)
        assert row.place == len(dishes_by_cart[row.cart_id])
    return dishes_by_cart


def test_recommends_up_to_three_eligible_dishes_per_cart(spark, odd_dir):
    suggested = suggestions(spark, odd_dir)
    candidates = get_candidate_dishes(read_tables(odd_dir))
    assert set(suggested) <= set(candidates)
    for cart, dishes in candidates.items():
        assert set(suggested[cart]) <= set(dishes)
        assert len(set(suggested[cart])) == len(suggested[cart]) == min(3, len(dishes))


@pytest.fixture(scope="module")
def held_out_hits(spark, larger_dir, tmp_path_factory):
    """Return top-3 hit counts on held-out dishes for the recommender and a popularity baseline."""
    tables = read_tables(
        larger_dir, ["cart", "cart_item", "lookup_entry", "menu_entry"]
    )
    dishes_by_cart = defaultdict(set)
    for item in tables.cart_item:
        if item.cart_id and item.dish_id:
            dishes_by_cart[item.cart_id].add(item.dish_id)
    rng = random.Random(0)
    held_out = {
        (cart, rng.choice(sorted(dishes)))
        for cart, dishes in sorted(dishes_by_cart.items())
        if len(dishes) > 1 and rng.random() < 0.3
    }
    tables.cart_item = [
        row for row in tables.cart_item if (row.cart_id, row.dish_id) not in held_out
    ]
    suggested = suggestions(
        spark, rewrite_tables(tmp_path_factory.mktemp("held_out"), tables)
    )
    popular_dishes = get_candidate_dishes(tables)
    return (
        sum(dish in suggested[cart] for cart, dish in held_out),
        sum(dish in popular_dishes.get(cart, [])[:3] for cart, dish in held_out),
    )


def test_recommender_beats_popularity_baseline(held_out_hits):
    model_hits, baseline_hits = held_out_hits
    assert model_hits > baseline_hits


@pytest.mark.xfail(
    strict=True, reason="an open goal: the measured gain is 5 to 7 percent"
)
def test_recommender_beats_popularity_baseline_by_ten_percent(held_out_hits):
    model_hits, baseline_hits = held_out_hits
    assert model_hits > 1.1 * baseline_hits


def test_cooccurring_dish_outranks_most_popular_dish(spark, tmp_path):
    popular_items = [(cart, 1, 1) for cart in range(12)]
    cooccurring_items = [(cart, dish, 1) for cart in range(12, 18) for dish in (2, 3)]
    data_dir = write_tables(
        tmp_path,
        lookup_entry=[(1, "restaurant", "Inn", 1)],
        menu_entry=[(1, "dish", dish, 5, 9) for dish in (1, 2, 3)],
        cart=[(cart, None, 1) for cart in range(20)],
        cart_item=[*popular_items, *cooccurring_items, (18, 2, 1)],
    )
    top_df = recommend_dishes(spark, data_dir, count=1).filter("cart_id >= 18")
    assert_same_rows(
        top_df.select("cart_id", "dish_id", "because_of"), [(18, 3, 2), (19, 1, None)]
    )

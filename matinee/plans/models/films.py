"""Regression models that predict a new film's cost and popularity from historical films.

Both models are linear regressions on a few numeric features: cast size and mean-centred target
encodings of studio and genre. Training takes a fixed number of passes, and the model size is
independent of the number of studios.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.rules import is_true, tier
from matinee.operators.joins import skew_join
from matinee.plans.films.popularity import TIER_STARTS, rated, count_screenings
from matinee.sources.extracts import BUSINESS_DATE
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

CATEGORICAL_COLUMNS = ["studio_id", "genre_id"]

# Target encodings are computed out of fold to prevent label leakage.
NUM_FOLDS = 8

# Smoothing: shrink each encoding toward zero as if the category had this many more average films.
PRIOR_FILMS = 3

RIDGE_PENALTY = 1e-3

# Number of score bins per tier used to fit the tier thresholds.
STEPS_PER_TIER = 20


def estimate_film_cost(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    year: int = BUSINESS_DATE.year,
) -> DataFrame:
    """Estimate the cost of films released in ``year`` and of films without a positive cost.

    The model is trained on the log cost of all other films, so the estimate is a typical cost
    that is not distorted by a few expensive outliers.
    """
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    label = F.when(~is_true(F.col("release_year") == year), _log_cost())
    films = _with_cast_features(read_table("film"), read_table("film_cast")).withColumn(
        "label", label
    )
    scored = fit_and_score(films, ["log_cast", "no_cast"]).filter(F.isnull("label"))
    return scored.select("film_id", F.exp("score").alias("estimated_cost"))


def predict_film_popularity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    year: int = BUSINESS_DATE.year,
) -> DataFrame:
    """Predict the popularity tier of films released in ``year`` from cost, studio, genre and cast.

    ``actual_tier`` is included for comparison; these films' screenings are not used by the model.
    """
    read_table = Warehouse(spark, data_dir, warehouse_dir).table
    films = rated(read_table("film"), count_screenings(read_table("screening")))
    films = _with_cast_features(films, read_table("film_cast")).withColumns(
        {
            "log_cost": coalesce_zero(_log_cost()),
            "no_cost": _log_cost().isNull().cast("double"),
            "label": F.when(
                ~is_true(F.col("release_year") == year), F.col("popularity")
            ),
        }
    )
    scored = fit_and_score(
        films, ["log_cast", "no_cast", "log_cost", "no_cost"], keep=["popularity"]
    )
    scored = scored.withColumn("step", F.floor(F.col("score") * STEPS_PER_TIER))
    predicted_tier = tier(
        F.col("step"), _fit_tier_thresholds(scored.dropna(subset="label"))
    )
    return scored.filter(F.isnull("label")).select(
        "film_id",
        F.col("popularity").alias("actual_tier"),
        predicted_tier.alias("predicted_tier"),
    )


def fit_and_score(
    films: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Fit a regression on the films with a non-null ``label`` and add a ``score`` to every film.

    Scores are clipped to the label range and default to 0 if there are no labels.
    """
    fold = F.when(F.isnotnull("label"), F.pmod(F.xxhash64("film_id"), F.lit(NUM_FOLDS)))
    films = materialize(
        films.select(
            "film_id",
            "label",
            fold.alias("fold"),
            *CATEGORICAL_COLUMNS,
            *feature_cols,
            *keep,
        )
    )
    mean_label, min_label, max_label = films.agg(
        F.avg("label"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return films.withColumn("score", F.lit(float(min_label or 0)))

    encoded = films
    for category_col in CATEGORICAL_COLUMNS:
        join_key = F.struct(category_col, "fold")
        encodings = _compute_target_encoding(films, category_col, mean_label).select(
            join_key.alias("cell"), f"{category_col}_effect"
        )
        encoded = skew_join(
            encoded.withColumn("cell", join_key), encodings, "cell"
        ).drop("cell")
    encoded = materialize(encoded)
    input_cols = [
        *feature_cols,
        *(f"{category_col}_effect" for category_col in CATEGORICAL_COLUMNS),
    ]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
        assembler.transform(encoded.dropna(subset="label"))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(input_cols, model.coefficients)
    )
    score = sum(terms, F.lit(model.intercept))
    return encoded.withColumn(
        "score", F.least(F.greatest(score, F.lit(min_label)), F.lit(max_label))
    )


def _log_cost() -> Column:
    return F.log(F.when(F.col("cost") > 0, F.col("cost")))


def _with_cast_features(films: DataFrame, film_cast: DataFrame) -> DataFrame:
    cast_sizes = film_cast.groupBy("film_id").agg(
        F.countDistinct("actor_id").alias("cast_size")
    )
    cast_size = coalesce_zero("cast_size")
    return films.join(cast_sizes, "film_id", "left").withColumns(
        {"log_cast": F.log1p(cast_size), "no_cast": (cast_size == 0).cast("double")}
    )


def _compute_target_encoding(
    films: DataFrame, category_col: str, mean_label: float
) -> DataFrame:
    """Compute the smoothed, mean-centred out-of-fold target encoding per category and fold."""
    fold_stats = films.groupBy(category_col, "fold").agg(
        coalesce_zero(F.sum(F.col("label") - mean_label)).alias("excess"),
        F.count("label").alias("films"),
    )
    category_window = Window.partitionBy(category_col)
    residual_sum, label_count = (
        F.sum(name).over(category_window) - F.col(name) for name in ("excess", "films")
    )
    return fold_stats.withColumn(
        f"{category_col}_effect", residual_sum / (label_count + PRIOR_FILMS)
    )


def _fit_tier_thresholds(train_df: DataFrame) -> list[int]:
    """Return the starting score bin of each tier above the first.

    Each threshold minimises the number of misclassified training films, so together they minimise
    the mean absolute error. Only a histogram of bins by tier is collected to the driver.
    """
    histogram = train_df.groupBy("step", "label").count().collect()
    num_tiers = len(TIER_STARTS) + 1
    bins = range(num_tiers * STEPS_PER_TIER + 1)

    def find_threshold(target_tier: int) -> int:
        # Moving the threshold past a bin misclassifies its films at or above this tier and
        # correctly classifies the rest.
        error_deltas = [0] * len(bins)
        for bin_index, label, film_count in histogram:
            error_deltas[bin_index] += (
                film_count if label >= target_tier else -film_count
            )
        errors = list(accumulate(error_deltas, initial=0))
        midpoint = (target_tier - 0.5) * STEPS_PER_TIER
        return min(
            range(len(errors)),
            key=lambda bin_index: (errors[bin_index], abs(bin_index - midpoint)),
        )

    return [find_threshold(target_tier) for target_tier in range(2, num_tiers + 1)]

"""A text quality classifier trained by positive-unlabelled (PU) learning, without negative labels.

Unlabelled text is a mixture of positives (good text) and negatives (bad text). Its loss when
labelled negative, minus the positives' contribution to that loss, is an unbiased estimate of the
negative risk. Constraining this estimate to be non-negative prevents overfitting (Kiryo, Niu,
du Plessis and Sugiyama, 2017). The class prior, or fraction of positives, comes from best-bin
estimation (Garg et al., 2021).

The model only learns to reject the kinds of bad text present in the mixture. The unlabelled set
is therefore augmented with scrambled copies of some texts, and the prior is reduced in proportion.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import limit_arrow_batch_size
from matinee.llm.style import style_vector
from matinee.llm.wording import NgramModel
from matinee.sources.scratch import materialize_with_metrics

MIN_SCORE = 0.7

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.1
_MIN_FEATURE_SCALE = 0.1
_SCORE_BINS = 200
_PRIOR_CONFIDENCE = 0.9


class QualityModel(NamedTuple):
    """A logistic model over style vectors, with the estimated class prior of good text."""

    weights: tuple[float, ...]
    bias: float
    prior: float


def train_quality_model(
    examples: DataFrame, *, max_examples: int = 50_000
) -> QualityModel:
    """Train on rows with a ``doc_id``, a ``style`` vector and a ``trusted`` flag.

    All rows form the unlabelled set, and those where ``trusted`` is true are the positives. The
    weights are fitted on a deterministic sample of at most ``max_examples`` from each set; the
    prior is estimated over all rows. Rows with a null vector are ignored and duplicates are kept.
    If there are no trusted rows, as with empty input, the model gives every text a high score.
    Vectors in the optional ``scrambled`` column are added to the unlabelled set.
    """
    scrambled = F.col("scrambled") if "scrambled" in examples.columns else F.lit(None)
    staged, num_rows, num_trusted, num_scrambled = materialize_with_metrics(
        examples.filter(F.isnotnull("style")).select(
            F.xxhash64("doc_id", "style").alias("lot"),
            "style",
            scrambled.cast("array<float>").alias("twin"),
            F.col("trusted").eqNullSafe(True).alias("trusted"),
        ),
        F.count("*"),
        F.count_if("trusted"),
        F.count("twin"),
    )
    if not num_trusted:
        return QualityModel((), bias=3.0, prior=1.0)
    synthetic_negatives = staged.filter(F.isnotnull("twin")).select(
        F.xxhash64("lot"), "twin"
    )
    positives = _sample_vectors(staged.filter("trusted"), num_trusted, max_examples)
    unlabelled = _sample_vectors(
        staged.select("lot", "style").union(synthetic_negatives),
        num_rows + num_scrambled,
        max_examples,
    )

    initial_model = fit_non_negative_risk(positives, unlabelled, prior=0.5)
    score_bin = F.floor(quality_score("style", initial_model) * _SCORE_BINS).alias(
        "bin"
    )
    histogram = (
        staged.groupBy(score_bin).agg(F.count_if("trusted"), F.count("*")).collect()
    )
    _, trusted_counts, all_counts = np.array(sorted(histogram, reverse=True)).T
    prior = estimate_best_bin_prior(trusted_counts, all_counts)
    model = fit_non_negative_risk(
        positives, unlabelled, prior * num_rows / (num_rows + num_scrambled)
    )
    return model._replace(prior=prior)


def quality_score(style: Column | str, model: QualityModel) -> Column:
    """Score a ``style_vector`` from 0 (bad text) to 1 (good text). A null vector scores 0."""
    weights = (
        F.lit(list(model.weights))
        if model.weights
        else F.array_repeat(F.lit(0), F.size(style))
    )
    terms = F.zip_with(style, weights, lambda value, weight: value * weight)
    margin = F.aggregate(terms, F.lit(model.bias), lambda acc, term: acc + term)
    return F.coalesce(1 / (1 + F.exp(-margin)), F.lit(0.0))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    ngram_model: NgramModel | None = None,
    *,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``.

    ``ngram_model`` must be the one used to compute the training features. Rows are scored
    independently. Null and blank texts score 0.
    """
    score = quality_score(style_vector("text", ngram_model), model)
    return limit_arrow_batch_size(docs).filter(score >= min_score)


def _sample_vectors(df: DataFrame, num_rows: int, limit: int) -> np.ndarray:
    """Collect the vectors of the ``limit`` rows with the lowest sampling hash (``lot``).

    Rows are pre-filtered by hash so that tasks send few surplus rows.
    """
    candidates = df.filter(
        F.col("lot") / 2.0**64 + 0.5 <= (1.1 * limit + 100) / num_rows
    )
    styles = candidates.orderBy("lot").limit(limit).select("style").toArrow()["style"]
    return (
        styles.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(styles), -1)
        .astype(float)
    )


def estimate_best_bin_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the class prior from counts per score bin, ordered by descending score.

    Above a threshold that only positives reach, the fraction of unlabelled rows equals the prior
    times the fraction of positives. The threshold is chosen to minimise the upper confidence
    bound of that ratio.
    """
    positive_tail = np.cumsum(positive_counts) / positive_counts.sum()
    unlabelled_tail = np.cumsum(unlabelled_counts) / unlabelled_counts.sum()
    has_positives = positive_tail > 0
    sample_sizes = np.array([positive_counts.sum(), unlabelled_counts.sum()])
    error_bound = np.sqrt(
        np.log(4 / (1 - _PRIOR_CONFIDENCE)) / (2 * sample_sizes)
    ).sum()
    best_bin = np.argmin(
        (unlabelled_tail[has_positives] + error_bound) / positive_tail[has_positives]
    )
    return float(
        min(
            1,
            unlabelled_tail[has_positives][best_bin]
            / positive_tail[has_positives][best_bin],
        )
    )


def fit_non_negative_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Minimise the non-negative PU risk with full-batch Adam.

    The sigmoid loss is bounded, so the model is robust to small errors in the prior.
    """
    centre = np.median(positives, axis=0)
    scale = np.maximum(positives.std(axis=0), _MIN_FEATURE_SCALE)
    x_pos, x_unlabelled = (
        np.c_[(x - centre) / scale, np.ones(len(x))] for x in (positives, unlabelled)
    )
    decay = _WEIGHT_DECAY / np.sqrt(len(x_pos))
    theta, moment1, moment2 = np.zeros((3, x_pos.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        _, pos_grad = _sigmoid_loss(x_pos, theta, 1)
        pos_as_neg_loss, pos_as_neg_grad = _sigmoid_loss(x_pos, theta, -1)
        unlabelled_loss, unlabelled_grad = _sigmoid_loss(x_unlabelled, theta, -1)
        grad = prior * pos_grad + decay * np.r_[theta[:-1], 0]
        neg_risk_grad = unlabelled_grad - prior * pos_as_neg_grad
        # A risk estimate below zero indicates overfitting, so correct it by gradient ascent.
        grad = (
            grad + neg_risk_grad
            if unlabelled_loss >= prior * pos_as_neg_loss
            else -neg_risk_grad
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        theta = theta - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    weights = theta[:-1] / scale
    return QualityModel(
        tuple(weights.tolist()), float(theta[-1] - weights @ centre), prior
    )


def _sigmoid_loss(
    features: np.ndarray, theta: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss and its gradient when every row has ``label`` (1 or -1)."""
    losses = (1 - np.tanh(label * (features @ theta) / 2)) / 2
    return losses.mean(), -label * (losses * (1 - losses)) @ features / len(features)

"""Mix sources to target weights by sampling whole documents, with a cap on repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.llm.corpus import document_key, select_document_copies, word_count
from matinee.llm.cube import balanced_sample
from matinee.operators.joins import skew_join
from matinee.operators.numbering import number_rows
from matinee.sources.scratch import materialize


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered = number_rows(
        sources, [F.col("source").asc_nulls_last()], "place", after=-1
    )
    weight = F.get(
        F.lit(list(map(float, cycle))), (F.col("place") % len(cycle)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    scale: float,
    max_repeats: int,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each distinct ``doc_id``, ``source`` and ``text``.

    The budget, ``scale`` times the total word count, is split in proportion to the ``weight`` of
    each ``source`` in ``weights``; a source without a weight gets nothing. Each target is capped
    at ``max_repeats`` times the source's size, and the excess is redistributed. Documents are
    repeated at their source's sampling rate, and ``balanced_sample`` rounds the fractional part.
    A source therefore misses its target by at most half of its longest document, and preserves
    its document length distribution.

    The result also includes the document's ``key``, its ``size`` in words, the words ``taken``,
    and the ``source_size`` and ``target``. Null text has size 0, and a null source is treated as
    a regular source. Duplicate rows collapse into one, whose ``occurrences`` all count and may
    each be repeated. Empty input returns an empty plan.
    """
    grouped = docs.groupBy(
        _source_document_key().alias("key"),
        _stratum(),
        word_count("text").alias("size"),
    )
    unique_docs = materialize(grouped.agg(F.count("*").alias("occurrences")))
    sampling_rate = coalesce_zero(F.try_divide("target", "source_size"))
    expected_copies = materialize(
        skew_join(
            unique_docs,
            _compute_source_targets(unique_docs, weights, scale, max_repeats),
            "stratum",
        ).withColumn("expected", sampling_rate * F.col("occurrences"))
    )
    extra_copies = balanced_sample(
        expected_copies.withColumn("chance", F.col("expected") % 1), seed=seed
    )
    copies = F.floor("expected") + F.col("chosen")
    return expected_copies.join(extra_copies, "key").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "stratum.source",
        copies.alias("copies"),
        "occurrences",
        "key",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` according to the copy counts from ``plan_mix``."""
    return select_document_copies(docs, _source_document_key(), plan)


def _source_document_key() -> Column:
    return document_key().withField("source", F.col("source"))


def _stratum() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("stratum")


def _compute_source_targets(
    unique_docs: DataFrame, weights: DataFrame, scale: float, max_repeats: int
) -> DataFrame:
    """Compute the ``source_size`` and ``target`` word counts for each ``stratum``.

    Uses water-filling: the words per unit of weight increase until the budget is allocated. Each
    iteration reads only per-source totals.
    """
    sizes = unique_docs.groupBy("stratum").agg(
        F.sum(F.expr("size * occurrences")).alias("source_size")
    )
    source_weights = weights.groupBy(_stratum()).agg(F.max("weight").alias("weight"))
    sources = materialize(sizes.join(source_weights, "stratum", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_target = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = weight * level >= max_target
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_target)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (scale * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = F.least(weight * level, max_target)
            return sources.select("stratum", "source_size", target.alias("target"))
        level = next_level

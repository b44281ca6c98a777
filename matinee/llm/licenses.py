"""Detect licence notices in documents using only built-in Spark expressions.

Templates are bucketed into scales by length. Each scale splits the documents into overlapping
windows just long enough to hold any of its templates, which gives a lower bound on the Jaccard
similarity of a window and a template it contains. That bound determines the number of MinHash
bands. Candidate templates retrieved by a window's bands are verified by exact shingle containment.

The signature is a bottom-k sketch (Broder, 1997): the k smallest values of one hash, which costs
one sort instead of k hashes per shingle. Each value is a single-row band. Two sets of similarity J
collide unless none of the k smallest values of their union is in both, which has probability at
most (1 - J) ** k. Unrelated texts share almost no shingles, so wider bands would prune nothing more.

A window's signature is computed from all of its shingles. Only verified matches are shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from matinee.sources.scratch import materialize

# These limits bound the broadcast data: the templates' shingles and band keys.
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_CHARACTERS = 10_000_000

# A passage may be longer than its template by this factor, to allow for filled-in names and years.
WINDOW_LENGTH_FACTOR = 1.25


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` and licence template found in its ``text``.

    A text matches a template if one of its windows contains at least ``min_containment`` of the
    template's distinct shingles; a template shorter than ``shingle_words`` is one shingle. Words
    are lowercased runs of letters and digits. ``miss_probability`` bounds the false negative rate
    of the MinHash bands.

    The columns are ``doc_id``, ``license``, ``template``, the best window's ``containment``, and
    its matching word range, from ``start_word`` (zero-based) up to ``end_word``. Ties go to the
    earliest window. Null and empty texts and templates match nothing. Rows with the same
    ``doc_id``, including null, are scanned separately and reported together. Empty input produces
    no rows, and other columns are ignored.
    """
    if len(templates) > MAX_TEMPLATES:
        raise ValueError(
            f"At most {MAX_TEMPLATES} templates can be scanned for at once"
        )
    if (
        sum(len(template.text or "") for template in templates)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"The templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    if (
        shingle_words < 1
        or not 0 < min_containment <= 1
        or not 0 < miss_probability < 1
    ):
        raise ValueError(
            "Expected shingles of a word or more, and shares between 0 and 1"
        )

    index = _build_template_index(
        docs.sparkSession, templates, shingle_words, min_containment, miss_probability
    )
    matches = _verify_candidates(_find_candidates(docs, index))
    best_matches = matches.groupBy("doc_id", "license", "template").agg(
        F.min("finding").alias("best")
    )
    return best_matches.select(
        "doc_id",
        "license",
        "template",
        (-F.col("best.weakness")).alias("containment"),
        "best.start_word",
        "best.end_word",
    )


def _word_hashes(text_col: str) -> Column:
    words = F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _with_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Expand each row into one per ``width``, replacing its text with hashed ``shingles`` and a ``words`` count.

    A shingle's hash extends that of the shingle one word shorter, so all widths share the work.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    hashed = texts.select(*passthrough_cols, _word_hashes("text").alias("width1"))
    word_count = F.size("width1")
    for width in range(2, max(widths) + 1):
        last_words = F.slice("width1", width, word_count)
        shingle_hashes = F.zip_with(
            f"width{width - 1}", last_words, lambda a, b: F.xxhash64(a, b)
        )
        hashed = hashed.withColumn(f"width{width}", shingle_hashes)
    by_width = (
        F.struct(
            F.lit(width).alias("width"),
            word_count.alias("words"),
            F.slice(
                f"width{width}", 1, F.greatest(word_count - width + 1, F.lit(0))
            ).alias("shingles"),
        )
        for width in widths
    )
    return hashed.select(*passthrough_cols, F.inline(F.array(*by_width)))


def _signature(shingles: Column) -> Column:
    """Return the smallest distinct hashes, one per band. Skip the sort if the whole window fits in the bands."""
    num_bands = F.col("scale.bands")
    bottom_k = F.slice(F.array_distinct(F.sort_array(shingles)), 1, num_bands)
    return F.when(F.col("scale.length") <= num_bands, shingles).otherwise(bottom_k)


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    shingle_words: int,
    min_containment: float,
    miss_probability: float,
) -> DataFrame:
    """Index each template's distinct shingles (``wanted``), minimum overlap (``needed``) and ``scale``.

    A scale has the ``width`` of its shingles in words, the ``length`` and ``stride`` of its
    windows in shingles, and its number of ``bands``. Each template also has an id (``number``) and
    a ``signature``.
    """
    template_array = F.from_json(
        F.lit(json.dumps([template._asdict() for template in templates])),
        "array<struct<license: string, template: string, text: string>>",
    )
    span = F.pow(
        F.lit(2), F.ceil(F.log2(F.floor(F.size("shingles") * WINDOW_LENGTH_FACTOR)))
    ).cast("int")
    min_overlap = F.greatest(
        F.ceil(F.round(F.size("wanted") * min_containment, 9)), F.lit(1)
    )
    stride = F.ceil(F.col("span") / 2).cast("int")
    length = F.col("span") + stride - 1
    min_jaccard = min_overlap / (length + F.size("wanted") - min_overlap)
    num_bands = F.when(min_jaccard == 1, 1).otherwise(
        F.ceil(math.log(miss_probability) / F.log1p(-min_jaccard))
    )
    scale_window = Window.partitionBy("width", "span")
    scale = F.struct(
        "width",
        length.alias("length"),
        stride.alias("stride"),
        F.max(num_bands).over(scale_window).cast("int").alias("bands"),
    )
    texts = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("number", "entry")
    )
    return materialize(
        _with_shingles(texts.select("number", "entry.*"), range(1, shingle_words + 1))
        .filter(F.col("words") > 0)
        .filter(F.col("width") == F.least("words", F.lit(shingle_words)))
        .withColumns({"span": span, "wanted": F.array_distinct("shingles")})
        .withColumns({"needed": min_overlap, "scale": scale})
        .select("number", "license", "template", "wanted", "needed", "scale")
        .withColumn("signature", _signature(F.col("wanted")))
    )


def _window_shingles() -> Column:
    return F.slice("shingles", F.col("start") + 1, F.col("scale.length"))


def _find_candidates(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Pair each window, given as a ``start`` offset into ``shingles``, with the templates it collides with.

    A window can collide in a band only if it contains that band's value. Every hash is therefore
    joined against the template bands, and signatures are computed only for the windows around a
    hit. This finds the same collisions as computing every signature. A pair is kept only at the
    first position of its smallest matching hash, which avoids a shuffle for deduplication.
    """
    widths = sorted(
        row.width for row in index.select("scale.width").distinct().collect()
    ) or [1]
    template_bands = index.select("number", F.explode("signature").alias("band"))
    position = F.col("place")
    stride = F.col("scale.stride")
    first_window = F.greatest(
        F.floor((position - F.col("scale.length")) / stride) + 1, F.lit(0)
    )
    window_starts = F.sequence((first_window * stride).cast("int"), position, stride)
    return (
        _with_shingles(docs.select("doc_id", "text"), widths)
        .select("doc_id", "shingles", F.posexplode("shingles").alias("place", "band"))
        .join(F.broadcast(template_bands), "band")
        .join(F.broadcast(index), "number")
        .filter(F.size("shingles") >= F.col("needed"))
        .withColumn("start", F.explode(window_starts))
        .filter(
            F.array_position(_window_shingles(), F.col("band"))
            == position - F.col("start") + 1
        )
        .filter(
            F.array_min(F.array_intersect(_window_shingles(), "signature"))
            == F.col("band")
        )
        .filter(F.array_contains(_signature(_window_shingles()), F.col("band")))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Filter candidates by exact containment and return each as a ``finding``; the best sorts first."""

    def first_match_offset(shingles: Column) -> Column:
        return (
            F.array_position(shingles, F.get(F.array_intersect(shingles, "wanted"), 0))
            - 1
        )

    window_end = F.col("start") + F.size(_window_shingles()) + F.col("scale.width") - 1
    overlap = F.size(F.array_intersect(_window_shingles(), "wanted"))
    finding = F.struct(
        (-overlap / F.size("wanted")).alias("weakness"),
        (F.col("start") + first_match_offset(_window_shingles()))
        .cast("int")
        .alias("start_word"),
        (window_end - first_match_offset(F.reverse(_window_shingles())))
        .cast("int")
        .alias("end_word"),
    )
    return candidates.filter(overlap >= F.col("needed")).select(
        "doc_id", "license", "template", finding.alias("finding")
    )

"""Queries that run each operator with production settings over a full table in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and
``embeddings`` as ``<table>.parquet``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.captures import assemble_captures
from matinee.llm.chat import format_conversations
from matinee.llm.corpus import limit_arrow_batch_size
from matinee.llm.language import (
    LanguageModel,
    calibrate_language_model,
    identify_language,
    train_language_model,
)
from matinee.llm.lexical import rank_documents
from matinee.llm.licenses import scan_licenses
from matinee.llm.mixing import assign_cyclic_weights, plan_mix
from matinee.llm.packing import pack_pieces
from matinee.llm.phrases import fingerprint_documents
from matinee.llm.quality import (
    MIN_SCORE,
    QualityModel,
    quality_score,
    train_quality_model,
)
from matinee.llm.rules import evaluate_documents
from matinee.llm.search import quantize, top_inner_products
from matinee.llm.simhash import near_duplicate_groups
from matinee.llm.style import style_and_scrambled_vectors
from matinee.llm.tokens import token_pieces
from matinee.llm.trie import PrefixTrie, prefix_trie
from matinee.llm.warc import field_values, read_warc, write_warc
from matinee.llm.wording import train_ngram_model
from matinee.operators.folds import walk_groups
from matinee.operators.joins import flag_matches
from matinee.sources.extracts import extract_path
from matinee.sources.scratch import materialize, new_application_temp_path

SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(extract_path(data_dir, table))


def _in_fold(fold: int, num_folds: int) -> Column:
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def _language_held_out() -> Column:
    return _in_fold(1, 3)


def _quality_held_out() -> Column:
    return _in_fold(2, 4)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-known licences and notices found in each document, with their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's phrase fingerprint."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprint_documents(docs).select("doc_id", "fingerprint")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the loss restricted to assistant turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return a summary of each page.

    Without a ``folder``, the archives go to a temporary path scoped to the Spark application.
    """
    folder = folder or new_application_temp_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), folder)
    metadata = F.when(
        F.col("record_type") == "metadata", F.col("payload").cast("string")
    )
    html = F.when(F.col("record_type") == "response", F.col("payload"))
    records = read_warc(spark, folder).select(
        "record_type",
        "record_id",
        "concurrent_to",
        "refers_to",
        F.get(field_values(metadata, "page-id"), 0).cast("long").alias("page_id"),
        F.length(html).cast("long").alias("payload_bytes"),
        F.sha2(html, 256).alias("payload_digest"),
    )
    payload_record = F.coalesce("original", "response")
    pages = materialize(
        assemble_captures(records).select(
            F.get("metadata.page_id", 0).alias("page_id"),
            payload_record.payload_bytes.alias("payload_bytes"),
            payload_record.payload_digest.alias("payload_digest"),
            "response.record_type",
            "capture_id",
            F.col("original.record_id").alias("original_id"),
        )
    )
    originals = pages.selectExpr("capture_id AS original_id", "page_id AS refers_to")
    revisits = pages.filter(F.isnotnull("original_id")).join(originals, "original_id")
    all_pages = pages.filter(F.isnull("original_id")).unionByName(
        revisits, allowMissingColumns=True
    )
    return all_pages.drop("capture_id", "original_id")


def train_language_model_with_holdout(docs: DataFrame) -> LanguageModel:
    """Train a language ID model, holding out a third of the documents for evaluation."""
    return train_language_model(docs.filter(~_language_held_out()))


def train_calibrated_language_model(docs: DataFrame) -> LanguageModel:
    """Run ``train_language_model_with_holdout`` and calibrate the model on the holdout set."""
    return calibrate_language_model(
        train_language_model_with_holdout(docs), docs.filter(_language_held_out())
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    prediction = identify_language(
        "text", train_language_model_with_holdout(docs)
    ).alias("verdict")
    predictions = docs.select("doc_id", _language_held_out(), prediction)
    return predictions.select("doc_id", "held_out", "verdict.*")


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus, with source weights cycling 3, 1, 2 and at most 2 copies."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), scale=1.5, max_repeats=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to the training mix, with its source's target."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).drop("key")


def token_pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a sequence and add a CRC32 of each one's token ids."""
    return token_pieces(docs, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece, without the token ids."""
    pieces = token_pieces_with_checksums(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def compute_document_styles(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Compute the ``style`` and ``scrambled`` vectors per ``doc_id`` and materialize for reuse."""
    vectors = style_and_scrambled_vectors("text", train_ngram_model(docs))
    features = limit_arrow_batch_size(docs).select(
        "doc_id", *passthrough_cols, vectors.alias("vectors")
    )
    return materialize(features.select("*", "vectors.*").drop("vectors"))


def train_quality_model_with_holdout(
    styles: DataFrame, labels: DataFrame
) -> QualityModel:
    """Train with documents of quality 1 as positives, holding out a quarter for evaluation."""
    trusted = labels.filter(F.col("quality") == 1)
    training = styles.filter(~_quality_held_out())
    return train_quality_model(flag_matches(training, trusted, "doc_id", "trusted"))


def select_high_quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``docs`` and ``labels``, then return full rows that score at least ``MIN_SCORE``."""
    styles = compute_document_styles(docs, F.struct("*").alias("document"))
    score = quality_score(
        "style", train_quality_model_with_holdout(styles.drop("document"), labels)
    )
    return styles.filter(score >= MIN_SCORE).select("document.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    styles = compute_document_styles(read_table(spark, data_dir, "documents"))
    score = quality_score(
        "style",
        train_quality_model_with_holdout(styles, read_table(spark, data_dir, "labels")),
    )
    scored = styles.select("doc_id", _quality_held_out(), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for every 20th id, quantized to 1/64 steps."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language and rule filter result."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents per benchmark item, e.g. for contamination checks."""
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    matches = rank_documents(queries, read_table(spark, data_dir, "documents"), 20)
    return matches.withColumnRenamed("query_id", "item_id")


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the ascending, comma-joined ids ending there.

    SHA-256 cannot be partially aggregated, so each node's ids are streamed through the hash
    rather than collected in memory.
    """

    def compute_digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        hasher = hashlib.sha256(b"%d" % next(rows))
        for row in rows:
            hasher.update(b",%d" % row)
        yield (hasher.hexdigest(),)

    node_key = ["conv_id", "depth"]
    digests = walk_groups(
        trie.endings,
        node_key,
        "member",
        ["member"],
        compute_digest,
        "ends_sha256 string",
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix, how many conversations share it and the savings."""
    return with_ending_digests(
        prefix_trie(read_table(spark, data_dir, "conversations"))
    )

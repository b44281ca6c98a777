"""Five-stage pipeline that turns raw documents into packed training sequences.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The data directory contains
``documents.parquet`` and ``labels.parquet``. Each stage's output is written as Parquet and read
back by the next stage. All stages but the last preserve the document schema.

Every stage processes texts of any length without truncation and returns empty output for empty
input. Extra columns pass through unchanged, regardless of name, until the last stage drops them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from matinee.llm.language import filter_by_language
from matinee.llm.mixing import apply_mix_plan
from matinee.llm.packing import pack_pieces
from matinee.llm.queries import (
    SEQUENCE_TOKENS,
    token_pieces_with_checksums,
    select_high_quality_documents,
    train_calibrated_language_model,
    plan_training_mix,
    read_table,
)
from matinee.llm.simhash import drop_near_duplicates
from matinee.session import build_session
from matinee.sources import files
from matinee.sources.extracts import extract_path
from matinee.sources.warehouse import Warehouse

INPUTS = ("documents", "labels")

# Config key for the comma-separated languages to keep. Defaults to all languages in the corpus.
LANGUAGES_SETTING = "spark.matinee.languages"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the target languages.

    Null and empty texts are dropped. A null ``lang`` only excludes the row from training.
    Duplicate rows get the same result.
    """
    languages = spark.conf.get(LANGUAGES_SETTING, "").replace(",", " ").split()
    return filter_by_language(
        docs, train_calibrated_language_model(docs), languages=languages or None
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier rates as similar to the trusted examples.

    Null and blank texts are dropped, and duplicate rows get the same result. If there are no
    labels, all other texts are kept.
    """
    return select_high_quality_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source mix.

    A null text has zero words, a null source is its own group, and every duplicate row counts.
    """
    return apply_mix_plan(docs, plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and pack them into training sequences.

    A null or empty text yields only the end token. Duplicate rows are distinguished by ``copy``.
    """
    duplicate_keys = ["doc_id", "piece", "ids_crc32"]
    return pack_pieces(
        token_pieces_with_checksums(docs), SEQUENCE_TOKENS, copies_by=duplicate_keys
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, publishing a table named after each stage.

    With a ``warehouse_dir``, an interrupted run resumes after its last completed stage, unless
    the document or label files have changed. Scratch data is cleaned up when its stage ends.
    """
    warehouse = Warehouse(spark, sf_dir, warehouse_dir)
    fingerprint = _input_fingerprint(spark, sf_dir)
    steps = [f"{name} of {fingerprint}" for name, _ in STAGES]
    last_step = warehouse.finished_steps[-1] if warehouse.finished_steps else None
    finished_steps = steps[: steps.index(last_step) + 1] if last_step in steps else []
    docs = read_table(spark, sf_dir, "documents")
    for step, (name, stage) in zip(steps, STAGES):
        if step not in finished_steps:
            with warehouse.release(step) as release:
                release.replace(name, stage(spark, docs, sf_dir))
        docs = warehouse.table(name)
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint built from each input's path, size and modification time."""
    paths = (files.qualify_path(spark, extract_path(sf_dir, name)) for name in INPUTS)
    return str(
        [
            (path, files.size(spark, path), files.get_modification_time(spark, path))
            for path in paths
        ]
    )


def main() -> None:
    """Run the pipeline on a data directory and write the packed pieces as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the tables")
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--warehouse", help="folder that keeps the stages, to resume from"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.warehouse).write.parquet(args.output)


if __name__ == "__main__":
    main()

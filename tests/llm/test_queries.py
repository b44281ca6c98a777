"""Tests for queries against their reference SQL, and end-to-end pipeline tests."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matinee.llm.queries import (
    archived_pages,
    nearest_vectors,
    ranked_documents,
    read_table,
)
from matinee.sources.scratch import materialize
from matinee.specs import load_spec_sql
from tests.llm.support import add_conflicting_columns, table
from tests.support import assert_same_rows


def assert_matches_sql(spark, query, data_dir: str, *table_names: str) -> None:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = connection.sql(load_spec_sql(query)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_nearest_vectors_match_reference_sql(spark, delivered_dir):
    assert_matches_sql(spark, nearest_vectors, delivered_dir, "embeddings")


def test_ranked_documents_match_reference_sql(spark, delivered_dir):
    assert_matches_sql(spark, ranked_documents, delivered_dir, "documents", "benchmark")


def test_archived_pages_match_reference_sql(spark, delivered_dir, tmp_path):
    pages = read_table(spark, delivered_dir, "pages")
    duplicate_rows = [
        (-i, None, (None, "", "é" * 49, "é" * 50)[i % 4]) for i in range(1, 13)
    ]
    duplicate_pages = table(
        spark, "page_id long, url string, html string", duplicate_rows
    )
    pages.union(duplicate_pages).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(spark, archived_pages, str(tmp_path), "pages")


def test_each_stage_produces_expected_output(spark, delivered_dir):
    docs = read_table(spark, delivered_dir, "documents")
    labels = dict(
        read_table(spark, delivered_dir, "labels")["doc_id", "quality"].collect()
    )
    high_quality_doc = max(
        (r for r in docs.collect() if labels.get(r.doc_id)), key=lambda r: r.n_chars
    )
    injected_docs = [
        (-1, None),
        (-2, "12 34"),
        (9001, high_quality_doc.text),
        (9002, high_quality_doc.text + " the"),
    ]
    injected_docs = table(
        spark, "doc_id long, text string", injected_docs + injected_docs[-1:]
    )
    docs = add_conflicting_columns(
        docs.unionByName(injected_docs, allowMissingColumns=True)
    )
    expected_dtypes = docs.dtypes
    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, delivered_dir))
        assert docs.dtypes == expected_dtypes
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    language_filtered, quality_filtered, deduplicated, mixed = (
        id_counts_by_stage.values()
    )
    assert not {-1, -2} & set(language_filtered) and len(language_filtered) >= 200
    assert sum(
        (doc_id in quality_filtered) == label for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)
    assert {9001, 9002} <= set(quality_filtered) - set(deduplicated) and set(
        deduplicated.values()
    ) == {1}
    assert set(mixed) <= set(deduplicated) and set(mixed.values()) == {1, 2}
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, delivered_dir).collect()
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == mixed
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in chunks
    )


def test_pipeline_resumes_after_failure_and_reruns_when_input_changes(
    spark, tmp_path, root, monkeypatch
):
    started_stages = []

    def make_stage(name: str, condition: str):
        def filter_docs(spark, docs, sf_dir):
            started_stages.append(name)
            if started_stages == ["even", "small"]:
                raise ConnectionError("made-up crash")
            return materialize(docs.filter(condition))

        return name, filter_docs

    def append_rows(name: str, ids: range) -> None:
        df = table(spark, "doc_id long, `odd.name` string", [(n, "x") for n in ids])
        df.write.parquet(f"{tmp_path}/{name}.parquet", mode="append")

    def run_and_collect_ids() -> list[int]:
        return sorted(
            n for n, _ in corpus_pipeline.run(spark, str(tmp_path), root).collect()
        )

    stages = [make_stage("even", "doc_id % 2 = 0"), make_stage("small", "doc_id < 7")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    for name in corpus_pipeline.INPUTS:
        append_rows(name, range(4))
    with pytest.raises(ConnectionError):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [0, 2]
    assert started_stages == ["even", "small", "small"]
    append_rows("documents", range(4, 10))
    assert run_and_collect_ids() == [0, 2, 4, 6]


def test_empty_corpus_passes_through_all_stages(spark, delivered_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, delivered_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Check that streams match batch results across micro-batches, redelivery and crash recovery."""

from __future__ import annotations

import os
import shutil
from pathlib import Path
from threading import Timer
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matinee.plans.audit.cost_log import audit_cost_changes
from matinee.plans.quality.loads import load_film_catalog, load_restaurant_data
from matinee.plans.screenings.maintenance import merge_screening_changes
from matinee.sources import files
from matinee.sources.warehouse import Warehouse
from matinee.specs import load_spec_sql
from matinee.streaming.feeds import run_stream, run_ordered_stream, read_feed
from matinee.streaming.films import stream_cost_audit, stream_film_merge
from matinee.streaming.restaurants import stream_add_drinks, stream_checkout
from matinee.streaming.screenings import stream_daily_capacity, stream_popularity
from tests.support import (
    MONDAY,
    NOON,
    assert_matches_reference,
    assert_same_rows,
    to_multiset,
    call,
    change,
    configured,
    count_rows_written,
    run_sql,
    limit_partition_rows,
    write_tables,
)


class IncrementalFeed:
    """A copy of the extracts in which one feed arrives in three files."""

    def __init__(
        self, source_dir: str, target_dir: Path, feed: str, order: str | None = None
    ) -> None:
        name = f"{feed}.parquet"
        self.data_dir = str(
            shutil.copytree(source_dir, target_dir, ignore=shutil.ignore_patterns(name))
        )
        self._folder = target_dir / name
        self._folder.mkdir()
        rows = pq.read_table(f"{source_dir}/{name}")
        rows = rows.sort_by(order) if order else rows
        part_size = rows.num_rows // 3
        duplicates = rows[: part_size // 2]
        last_part = pa.concat_tables([rows[2 * part_size :], duplicates])
        self._parts = enumerate(
            [rows[:part_size], rows[part_size : 2 * part_size], last_part], start=1
        )

    def next_file(self) -> None:
        part_number, rows = next(self._parts)
        path = self._folder / f"part-{part_number}.parquet"
        pq.write_table(rows[::-1], path)
        os.utime(path, (1e9 + part_number, 1e9 + part_number))


def crash_after_publishing(job, spark, data_dir, root):
    """Crash the stream after a batch is published but before Spark commits it to the checkpoint."""
    original_create_text = files.create_text

    def publish_and_crash(*args):
        original_create_text(*args)
        raise ConnectionError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_text", publish_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job(spark, data_dir, root, files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "feed", "order"),
    [
        (stream_film_merge, "film_change", None),
        (stream_popularity, "screening_change", None),
        (stream_daily_capacity, "screening_change", "seq"),
        (stream_add_drinks, "routine_call", "call_id"),
        (stream_checkout, "routine_call", "call_id"),
    ],
)
def test_resumed_stream_matches_batch_result(
    spark, odd_dir, tmp_path, root, job, feed, order
):
    source = IncrementalFeed(odd_dir, tmp_path / "extracts", feed, order)
    source.next_file()
    job(spark, source.data_dir, root)
    source.next_file()
    source.next_file()
    crash_after_publishing(job, spark, source.data_dir, root)
    assert_matches_reference(
        job(spark, source.data_dir, root, files_per_batch=1), job, odd_dir
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (stream_daily_capacity, "screening_change"),
        (stream_add_drinks, "routine_call"),
        (stream_checkout, "routine_call"),
    ],
)
def test_unsorted_backlog_matches_serial_result(spark, odd_dir, tmp_path, job, feed):
    source = IncrementalFeed(odd_dir, tmp_path / "extracts", feed)
    root = str(tmp_path / "warehouse")
    for _ in range(3):
        source.next_file()
    assert_matches_reference(
        job(spark, source.data_dir, root, files_per_batch=1), job, odd_dir
    )
    warehouse = Warehouse(spark, odd_dir, root)
    assert warehouse.version >= 3 and warehouse.table("late_row").isEmpty()


def test_late_arriving_rows_are_processed_and_recorded(spark, odd_dir, tmp_path, root):
    source = IncrementalFeed(odd_dir, tmp_path / "extracts", "screening_change")
    processed = []
    for _ in range(2):
        source.next_file()
        decisions_df = stream_daily_capacity(spark, source.data_dir, root)
        processed.append({row.seq for row in decisions_df.collect()})
    late_rows = [
        (seq, max(processed[0]))
        for seq in processed[1] - processed[0]
        if seq < max(processed[0])
    ]
    assert late_rows
    assert_same_rows(
        Warehouse(spark, odd_dir, root).table("late_row").drop("journal"), late_rows
    )


def test_small_batches_rewrite_only_affected_partition(spark, tmp_path, root):
    films = [(n, f"Part {n}") for n in range(20_000)]
    feed = [(n, NOON, "update", n, None, None, "Retitled") for n in range(6)]
    source_dir = write_tables(tmp_path / "source", film=films, film_change=feed)
    source = IncrementalFeed(source_dir, tmp_path / "extracts", "film_change")
    for _ in range(3):
        source.next_file()
    warehouse = Warehouse(spark, source_dir, root)
    no_broadcast = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with no_broadcast, limit_partition_rows(spark, 1000):
        with warehouse.release() as release:
            release.load("film", warehouse.table("film"), size=len(films))
        merged_df = stream_film_merge(spark, source.data_dir, root, files_per_batch=1)
        assert merged_df.filter("title = 'Retitled'").count() == 6
    affected_part, *other_parts = warehouse.stored["film"].parts
    assert [count_rows_written(root, "film", version) for version in (2, 3, 4)] == [
        affected_part.rows
    ] * 3
    assert (
        len(other_parts) == 19
        and Warehouse(spark, source_dir, root).stored["film"].parts[:19] == other_parts
    )


@pytest.mark.parametrize(
    ("load", "streams", "tables"),
    [
        (
            load_film_catalog,
            [stream_film_merge, stream_daily_capacity, stream_popularity],
            ["film", "screening", "day_capacity"],
        ),
        (
            load_restaurant_data,
            [stream_checkout, stream_add_drinks],
            ["invoice", "menu_entry"],
        ),
    ],
)
def test_streams_reprocess_feeds_after_reload(
    spark, tmp_path, root, load, streams, tables
):
    data_dir = write_tables(
        tmp_path,
        film=[(1, "Old", 5)],
        film_change=[(1, NOON, "update", 1, "Old", 5, "New", 6)],
        screening_change=[change(n, "insert", n, MONDAY) for n in range(3)],
        person=[{"person_id": "a", "is_client": True}],
        lookup_entry=[(1, "restaurant", "Inn", 1), (1, "menu")],
        menu_entry=[(1, "dish", 1, 10, 5)],
        cart=[(1, "a", 1)],
        cart_item=[(1, 1, 2)],
        routine_call=[
            call(1, "checkout", person_id="a"),
            call(2, "add_drink", drink_name="Ale", menu_id=1),
        ],
    )
    snapshots = []
    for is_first_run in (True, False):
        for job in streams:
            assert_matches_reference(job(spark, data_dir, root), job, data_dir)
        snapshots.append(
            [
                to_multiset(Warehouse(spark, data_dir, root).table(name))
                for name in tables
            ]
        )
        if is_first_run:
            load(spark, data_dir, root)
    assert all(snapshots[0]) and snapshots[0] == snapshots[1]


def test_polling_stream_restarts_after_table_reload(spark, odd_dir, root):
    events = []

    def simulate_reload():
        with Warehouse(spark, odd_dir, root).release() as release:
            release.forget("seen_cart")

    def process_batch(_warehouse, batch_df):
        events.append(batch_df.count())
        if len(events) > 2:
            raise ConnectionError("made-up interruption")
        Timer(1, simulate_reload).start()

    def record_generation(warehouse):
        events.append(warehouse.generation("seen_cart"))

    warehouse = Warehouse(spark, odd_dir, root)
    feed = read_feed(spark, odd_dir, "cart")
    with pytest.raises(StreamingQueryException, match="made-up interruption"):
        run_stream(
            feed,
            warehouse,
            "carts",
            process_batch,
            1,
            journal="seen_cart",
            prepare=record_generation,
        )
    cart_count = warehouse.row_count("cart")
    assert events == [0, cart_count, 1, cart_count]


@pytest.mark.parametrize("files_per_batch", [1, 5, 16])
def test_backlog_key_ranges_read_each_row_once(spark, tmp_path, root, files_per_batch):
    # Every file contains rows from every key range, so filters cannot prune any files.
    (tmp_path / "cart.parquet").mkdir()
    for part in range(16):
        rows = pa.table({"cart_id": range(part, 1600, 16)})
        pq.write_table(rows, tmp_path / "cart.parquet" / f"part-{part}.parquet")
    processed_ids, file_row_counts = [], []

    def process_batch(_warehouse, batch_df):
        processed_ids.extend(sorted(row.cart_id for row in batch_df.collect()))
        file_row_counts.extend(
            pq.read_metadata(urlparse(uri).path).num_rows
            for uri in batch_df.inputFiles()
        )

    feed = read_feed(spark, str(tmp_path), "cart")
    warehouse = Warehouse(spark, tmp_path, root)
    run_ordered_stream(
        feed,
        warehouse,
        "carts",
        process_batch,
        journal="seen",
        key="cart_id",
        files_per_batch=files_per_batch,
    )
    assert processed_ids == list(range(1600))
    assert sum(file_row_counts) == 1600 or files_per_batch == 16


def test_batch_is_retried_after_concurrent_write_conflict(spark, odd_dir, root):
    versions_seen = []

    def count_rows(warehouse, batch_df):
        versions_seen.append(warehouse.version)
        with warehouse.release() as release:
            release.append("batch_size", batch_df.groupBy().count())
            if warehouse.version == 0:
                with Warehouse(spark, odd_dir, root).release() as concurrent_release:
                    concurrent_release.replace("notes", spark.range(1))

    run_stream(
        read_feed(spark, odd_dir, "cart"),
        Warehouse(spark, odd_dir, root),
        "sizes",
        count_rows,
    )
    read_table = Warehouse(spark, odd_dir, root).table
    assert versions_seen == [0, 1]
    assert_same_rows(read_table("batch_size"), [(read_table("cart").count(),)])
    assert read_table("notes").count() == 1


def test_stream_and_batch_merges_interleave_on_month_partitions(
    spark, odd_dir, tmp_path, root
):
    source = IncrementalFeed(odd_dir, tmp_path / "extracts", "screening_change")
    for job in (merge_screening_changes, stream_popularity, merge_screening_changes):
        source.next_file()
        result_df = job(spark, source.data_dir, root)
    assert_matches_reference(result_df, merge_screening_changes, odd_dir)
    tiers_df = stream_popularity(spark, source.data_dir, root)
    assert_matches_reference(tiers_df, stream_popularity, odd_dir)


def test_audit_rows_are_written_exactly_once_with_stable_ids(
    spark, odd_dir, tmp_path, root
):
    source = IncrementalFeed(odd_dir, tmp_path / "extracts", "film_change")
    source.next_file()
    initial_rows = to_multiset(stream_cost_audit(spark, source.data_dir, root))
    source.next_file()
    source.next_file()
    crash_after_publishing(stream_cost_audit, spark, source.data_dir, root)
    log_df = stream_cost_audit(spark, source.data_dir, root, files_per_batch=1)

    expected = run_sql(odd_dir, load_spec_sql(audit_cost_changes))
    assert initial_rows and initial_rows < to_multiset(log_df)
    assert_same_rows(log_df.drop("log_id"), expected.drop("log_id"))
    assert_same_rows(log_df.select("log_id"), expected.select(["log_id"]))

"""Tests for extract validation, scratch materialization and atomic warehouse releases."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from matinee.sources.extracts import verify_extract
from matinee.sources.schemas import SchemaError
from matinee.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from matinee.sources.warehouse import ReleaseConflict, Warehouse
from tests.support import assert_same_rows, create_df, count_rows_written, write_tables

CART_SCHEMA = "cart_id BIGINT, person_id STRING, restaurant_id BIGINT"


@pytest.fixture
def extracts(tmp_path):
    return write_tables(
        tmp_path / "extracts",
        cart=[(1, "a", 7), (2, "b", 7)],
        film=[(1, "Dawn", 5, 2000, 1, 1, 9)],
        lookup_entry=[(1, "genre", "Drama"), (1, "menu")],
    )


def get_local_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path, root):
    pq.write_table(
        pa.table({"cart_id": ["1"], "person_id": ["a"]}), tmp_path / "cart.parquet"
    )
    with pytest.raises(
        SchemaError, match="cart_id is string.*restaurant_id is missing"
    ):
        verify_extract(spark, str(tmp_path), "cart")
    for warehouse_dir in (root, None):
        with pytest.raises(SchemaError):
            Warehouse(spark, str(tmp_path), warehouse_dir).table("cart")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(KeyError), scratch_scope(spark):
        inner_files = get_local_input_files(materialize(spark.range(3)))
        assert all(path.exists() for path in inner_files)
        raise KeyError
    assert inner_files and not any(path.exists() for path in inner_files)
    assert outer_df.count() == 3


def test_release_commits_changes_atomically_on_exit(spark, extracts, root):
    warehouse = Warehouse(spark, extracts, root)
    snapshot_df = warehouse.table("cart")
    with warehouse.release("first step") as release:
        release.delete("cart", create_df(spark, "cart_id BIGINT", [(1,)]))
        release.append("genre", create_df(spark, "genre_id BIGINT", [(2,)]))
        assert release.table("genre").count() == 2
        assert Warehouse(spark, extracts, root).table("genre").count() == 1
    reader = Warehouse(spark, extracts, root)
    assert_same_rows(reader.table("cart"), [(2, "b", 7)])
    assert_same_rows(reader.table("genre"), [(1, "Drama"), (2, None)])
    assert reader.finished_steps == ["first step"]
    assert snapshot_df.count() == 2


def test_failed_write_rolls_back_release_and_removes_files(spark, extracts, root):
    warehouse = Warehouse(spark, extracts, root)
    with pytest.raises(
        SparkRuntimeException, match="popularity"
    ), warehouse.release() as release:
        release.append("genre", create_df(spark, "genre_id BIGINT", [(2,)]))
        assert release.table("genre").count() == 2
        release.append(
            "film", create_df(spark, "film_id BIGINT, popularity INT", [(2, 6)])
        )
    assert Warehouse(spark, extracts, root).version == warehouse.version == 0
    assert not list(Path(root).rglob("*.parquet"))


def test_second_concurrent_writer_raises_release_conflict(spark, extracts, root):
    first = Warehouse(spark, extracts, root)
    second = Warehouse(spark, extracts, root)
    with first.release() as release:
        release.append("menu", create_df(spark, "menu_id BIGINT", [(2,)]))
    with pytest.raises(ReleaseConflict), second.release() as release:
        release.append("menu", create_df(spark, "menu_id BIGINT", [(3,)]))
    assert_same_rows(Warehouse(spark, extracts, root).table("menu"), [(1,), (2,)])


def test_append_writes_only_new_rows_and_fills_defaults(spark, extracts, root):
    warehouse = Warehouse(spark, extracts, root)
    with warehouse.release() as release:
        release.append("film", create_df(spark, "film_id BIGINT", [(2,)]))
    assert_same_rows(
        warehouse.table("film").select("film_id", "popularity"), [(1, 9), (2, 0)]
    )
    assert {name: count_rows_written(root, name) for name in warehouse.stored} == {
        "film": 1,
        "film_image": 1,
    }


def test_small_upserts_and_deletes_apply_in_order_and_compact_to_one_part(
    spark, extracts, root
):
    warehouse = Warehouse(spark, extracts, root)
    expected = {1: (1, "a", 7), 2: (2, "b", 7)}
    for cart_id, person_id in [(1, "c"), (1, None), (1, "d"), (2, None), (3, "e")]:
        with warehouse.release() as release:
            if person_id:
                expected[cart_id] = (cart_id, person_id, 8)
                release.upsert(
                    "cart",
                    create_df(spark, CART_SCHEMA, [expected[cart_id]]),
                    ["cart_id"],
                )
            else:
                del expected[cart_id]
                release.delete("cart", create_df(spark, "cart_id BIGINT", [(cart_id,)]))
        assert_same_rows(warehouse.table("cart"), expected.values())
    assert len(warehouse.stored["cart"].parts) == 1


def test_copied_warehouse_reads_from_new_root(spark, extracts, root, tmp_path):
    with Warehouse(spark, extracts, root).release() as release:
        release.replace("notes", spark.range(2))
    copied_root = shutil.copytree(root, tmp_path / "copy")
    notes_df = Warehouse(spark, extracts, str(copied_root)).table("notes")
    assert notes_df.count() == 2
    assert all(copied_root in path.parents for path in get_local_input_files(notes_df))


def test_release_rejects_replacing_table_twice(spark, extracts):
    with pytest.raises(ValueError, match="twice"), Warehouse(
        spark, extracts
    ).release() as release:
        release.replace("notes", spark.range(1))
        release.replace("notes", spark.range(2))

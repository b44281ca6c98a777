"""Tests for validated loads and get-or-create name lookups."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.plans.quality.checks import check_foreign_keys
from matinee.plans.quality.loads import load_film_catalog, load_restaurant_data
from matinee.plans.quality.names import get_or_create_names
from matinee.sources.schemas import SchemaError
from matinee.sources.warehouse import Warehouse
from tests.support import assert_matches_reference, assert_same_rows, write_tables

VALIDATED_TABLES = [
    "film",
    "actor",
    "film_cast",
    "screening",
    "person",
    "menu_entry",
    "cart",
    "cart_item",
]


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loaded"))
    load_film_catalog(spark, odd_dir, root)
    load_restaurant_data(spark, odd_dir, root)
    return Warehouse(spark, odd_dir, root)


@pytest.mark.parametrize("name", VALIDATED_TABLES)
def test_every_row_is_either_loaded_or_quarantined(spark, odd_dir, loaded, name):
    quarantine_df = loaded.table(f"{name}_quarantine")
    assert "password" not in quarantine_df.columns
    written_df = (
        loaded.table(name).drop("password").unionByName(quarantine_df.drop("reason"))
    )
    assert_same_rows(written_df, Warehouse(spark, odd_dir).table(name).drop("password"))


def test_load_publishes_lookups_and_empty_invoice_tables(loaded):
    assert {"genre", "studio", "restaurant", "menu", "drink", "client"} < set(
        loaded.stored
    )
    for name in ("invoice", "invoice_line"):
        assert name in loaded.stored and loaded.table(name).isEmpty()


def test_loaded_tables_have_no_orphans(spark, odd_dir, loaded):
    orphans_df = check_foreign_keys(spark, odd_dir, loaded.root)
    assert_same_rows(
        orphans_df.select("child_column").distinct(), [("lookup_entry.menu_id",)]
    )


def test_reload_overwrites_previous_load(spark, odd_dir, loaded):
    assert_matches_reference(
        load_film_catalog(spark, odd_dir, loaded.root), load_film_catalog, odd_dir
    )


def test_column_type_mismatch_aborts_load(spark, tmp_path, root):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"actor_id": [1], "film_id": ["1"]}), tmp_path / "film_cast.parquet"
    )
    with pytest.raises(SchemaError, match="film_cast: film_id is string"):
        load_film_catalog(spark, data_dir, root)
    assert not Warehouse(spark, data_dir, root).stored


def test_get_or_create_names_is_idempotent(spark, odd_dir, root):
    first_run_df = get_or_create_names(spark, odd_dir, root)
    second_run_df = get_or_create_names(spark, odd_dir, root)
    assert_same_rows(second_run_df, first_run_df.replace("created", "found", "status"))
    created_df = first_run_df.filter("kind = 'studio' AND status = 'created'")
    expected_df = (
        Warehouse(spark, odd_dir)
        .table("studio")
        .union(created_df.select("entry_id", "entry_name"))
    )
    assert_same_rows(Warehouse(spark, odd_dir, root).table("studio"), expected_df)

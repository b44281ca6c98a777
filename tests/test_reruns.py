"""Jobs sharing a warehouse: reruns never revert later changes, and reloads reset job state."""

from __future__ import annotations

import re
import shutil
from importlib.resources import files
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from matinee.plans.audit.cost_log import delete_films_set_null
from matinee.plans.drinks.additions import add_drinks_to_menus
from matinee.plans.drinks.maintenance import delete_drinks_cascade
from matinee.plans.drinks.prices import raise_drink_prices
from matinee.plans.films.maintenance import insert_new_films
from matinee.plans.films.popularity import popularity_on_delete, popularity_on_insert
from matinee.plans.films.raises import raise_cost_by_cast_size, raise_cost_with_audit
from matinee.plans.films.refresh import refresh_film_catalog
from matinee.plans.quality.loads import load_film_catalog, load_restaurant_data
from matinee.sources.schemas import CATALOGUE_RECORD_TABLES, RESTAURANT_RECORD_TABLES
from matinee.sources.warehouse import Warehouse
from tests.support import (
    MONDAY,
    NOON,
    assert_matches_reference,
    assert_same_rows,
    call,
    change,
    configured,
    write_tables,
)


def film_change(seq, op, film_id, title=None):
    return seq, NOON, op, film_id, None, None, title, 100


def test_delete_rerun_preserves_new_drink_with_reused_id(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path,
        lookup_entry=[(4, "drink", "Tea"), (5, "drink", "Cola")],
        routine_call=[
            call(1, "delete_drink", drink_id=5),
            call(2, "add_drink", drink_name="Ale", menu_id=1, price=3),
        ],
    )
    for job in (delete_drinks_cascade, add_drinks_to_menus, delete_drinks_cascade):
        result_df = job(spark, data_dir, root)
    remaining_df = result_df.select("drink_id", "menu_id", "drink_name")
    assert_same_rows(remaining_df, [(4, None, "Tea"), (5, None, "Ale"), (5, 1, None)])


def test_delete_rerun_preserves_reinserted_film_and_audit_log(spark, tmp_path, root):
    feed = [film_change(1, "delete", 1), film_change(2, "insert", 1, "New")]
    data_dir = write_tables(
        tmp_path, film=[(1, "Old")], film_cast=[(1, 1)], film_change=feed
    )
    delete_films_set_null(spark, data_dir, root)
    insert_new_films(spark, data_dir, root)
    raise_cost_with_audit(spark, data_dir, root, cast_limits=[0])
    assert_same_rows(
        delete_films_set_null(spark, data_dir, root).select("film_id"), [(1,)]
    )
    assert_same_rows(
        Warehouse(spark, data_dir, root).table("film").select("title"), [("New",)]
    )


def test_insert_rerun_does_not_restore_deleted_screening(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path, screening_change=[change(1, "insert", 7), change(2, "delete", 7)]
    )
    for job in (popularity_on_insert, popularity_on_delete, popularity_on_insert):
        job(spark, data_dir, root)
    assert Warehouse(spark, data_dir, root).table("screening").isEmpty()


def test_calls_are_reprocessed_after_menu_reload(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path,
        lookup_entry=[(1, "menu"), (1, "restaurant", "Inn", 1)],
        routine_call=[
            call(1, "add_drink", drink_name="Ale", menu_id=1, price=3),
            call(2, "raise_drinks", restaurant_name="Inn", price=9),
        ],
    )
    drink_jobs = (add_drinks_to_menus, raise_drink_prices)
    for job in (*drink_jobs, load_restaurant_data, *drink_jobs):
        prices_df = job(spark, data_dir, root)
    assert_same_rows(prices_df, [(1, 1, 3, 4)])


def test_inserts_and_cost_increases_are_reapplied_after_catalog_reload(
    spark, tmp_path, root
):
    data_dir = write_tables(tmp_path, film_change=[film_change(1, "insert", 1, "New")])
    for is_first_run in (True, False):
        insert_new_films(spark, data_dir, root)
        raise_cost_by_cast_size(spark, data_dir, root, cast_limits=[-1])
        assert_same_rows(
            Warehouse(spark, data_dir, root).table("film").select("cost"), [(105,)]
        )
        if is_first_run:
            load_film_catalog(spark, data_dir, root)


def test_incremental_refresh_updates_only_changed_rows(spark, tmp_path, root):
    tables = {
        "film": [(film_id, f"Film {film_id}") for film_id in range(50)],
        "screening": [(n, n % 52, 1, MONDAY) for n in [0, *range(156)]],
        "film_change": [
            film_change(seq, "update", seq, "Renamed") for seq in range(10, 20)
        ],
        "screening_change": [change(5, "insert", 200, MONDAY, film_id=4)],
    }
    tables["screening"].append((300, 49, 1, MONDAY.replace(month=7)))
    refresh_film_catalog(spark, write_tables(tmp_path / "monday", **tables), root)
    before = Warehouse(spark, tmp_path / "monday", root)

    tables["film_change"] += [
        film_change(20, "delete", 10),
        film_change(21, "insert", 50, "New"),
    ]
    tables["screening_change"] += [
        change(4, "delete", 200),
        change(6, "update", 0, MONDAY, film_id=1),
        change(7, "delete", 2),
        change(8, "insert", 201, film_id=None),
        change(9, "insert", 202, film_id=4),
    ]
    data_dir = write_tables(tmp_path / "tuesday", **tables)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_reference(
            refresh_film_catalog(spark, data_dir, root), refresh_film_catalog, data_dir
        )

    after = Warehouse(spark, data_dir, root)
    for name, expected_count in {"film_image": 4, "screening_image": 3}.items():
        assert (
            after.table(name).filter("release = 2 AND side = 'after'").count()
            == expected_count
        )
    diff_counts = {"screening_count": 4, "cost_log": 1}
    assert {
        n: after.table(n).subtract(before.table(n)).count() for n in diff_counts
    } == diff_counts
    july_parts = [
        part for part in before.stored["screening"].parts if part.month == "2018-07"
    ]
    assert july_parts and all(
        part in after.stored["screening"].parts for part in july_parts
    )


def test_incremental_refreshes_match_full_refresh(spark, data_root, tmp_path, root):
    feeds = ("film_change.parquet", "screening_change.parquet")
    source_dir = data_root / "sf0.01"
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for extract in source_dir.glob("*.parquet"):
        if extract.name in feeds:
            (data_dir / extract.name).mkdir()
        else:
            shutil.copyfile(extract, data_dir / extract.name)
    for start_pct, end_pct in pairwise([0, 60, 98, 100]):
        for feed in feeds:
            rows = pq.read_table(source_dir / feed)
            batch = rows[len(rows) * start_pct // 100 : len(rows) * end_pct // 100]
            pq.write_table(batch, data_dir / feed / f"part-{start_pct}.parquet")
        result_df = refresh_film_catalog(spark, str(data_dir), root)
        assert_matches_reference(result_df, refresh_film_catalog, str(data_dir))


def test_refresh_recomputes_popularity_after_changes_by_other_jobs(
    spark, tmp_path, root
):
    screenings = [(n, n % 2, 1, MONDAY) for n in range(6)]
    data_dir = write_tables(tmp_path, film=[(0, "Old")], screening=screenings)
    refresh_film_catalog(spark, data_dir, root)

    def run_refresh():
        return refresh_film_catalog(spark, data_dir, root).select(
            "film_id", "screenings", "popularity"
        )

    with Warehouse(spark, data_dir, root).release() as release:
        release.append("film", spark.range(1, 2).toDF("film_id"))
    assert_same_rows(run_refresh(), [(0, 3, 2), (1, 3, 2)])
    with Warehouse(spark, data_dir, root).release() as release:
        release.delete("screening", spark.range(1).toDF("screening_id"))
    assert_same_rows(run_refresh(), [(0, 2, 1), (1, 3, 2)])


def test_every_journal_is_reset_by_a_load():
    source = "".join(
        path.read_text() for path in Path(str(files("matinee"))).rglob("*.py")
    )
    journals = set(
        re.findall(r'(?:JOURNAL = |DECISIONS = |(?="served_))"(\w+)"', source)
    )
    assert len(journals) > 10 and journals <= {
        *CATALOGUE_RECORD_TABLES,
        *RESTAURANT_RECORD_TABLES,
    }

"""Deduplication of studios, genres, drinks and actors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.rules import is_true
from matinee.functions.text import normalize_name
from matinee.operators.changes import union_all
from matinee.operators.constraints import require_no_violations
from matinee.operators.joins import skew_join, semi_join
from matinee.plans.menus import DRINK
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Release, Warehouse


class Reference(NamedTuple):
    """A foreign key ``column`` in ``table`` that applies to the rows matching ``condition``."""

    table: str
    column: str
    condition: str = "true"


REFERENCES = {
    "studio": Reference("film", "studio_id"),
    "genre": Reference("film", "genre_id"),
    "drink": Reference("menu_entry", "item_id", f"kind = '{DRINK}'"),
    "actor": Reference("film_cast", "actor_id"),
}


def merge_duplicate_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge entries whose names differ only in case or trailing spaces, and remap foreign keys.

    Actors must also share a birth date, and nulls never match. Each group keeps the row with the
    lowest id. A menu entry or cast row is dropped instead of remapped if a lower id in its group
    is linked to the same menu or film. Removed rows are archived in ``merged_<kind>`` and
    ``dropped_<table>`` along with the ``kept_id`` that replaces them.

    The job is idempotent and publishes nothing if a written row still references a removed id.
    Returns each removed id with the number of rows that referenced it (``moved``) and how many
    of those were ``dropped``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release(cause="name_merge") as release:
        id_mapping = materialize(find_duplicate_groups(warehouse))
        removed_ids = id_mapping.filter("old_id > kept_id")
        affected_refs = [
            _remap_film_references(release, removed_ids),
            _remap_link_references(release, id_mapping, "drink", ["menu_id", "kind"]),
            _remap_link_references(release, id_mapping, "actor", ["film_id"]),
        ]
        ref_counts = (
            union_all(affected_refs)
            .groupBy("kind", "old_id")
            .agg(F.count("*").alias("moved"), F.count_if("is_dropped").alias("dropped"))
        )
        merge_stats = removed_ids.join(ref_counts, ["kind", "old_id"], "left")
        merge_stats = materialize(
            merge_stats.withColumns({c: coalesce_zero(c) for c in ("moved", "dropped")})
        )
        for kind in REFERENCES:
            ids = _filter_by_kind(merge_stats, kind, f"{kind}_id")
            release.append(
                f"merged_{kind}", warehouse.table(kind).join(ids, f"{kind}_id")
            )
            release.delete(kind, ids.select(f"{kind}_id"))
        dangling_refs = semi_join(
            _read_written_references(release),
            removed_ids,
            ["kind", "old_id"],
            unique=True,
        )
        require_no_violations(
            dangling_refs, "A written row refers to an id that was merged away"
        )
    return union_all(
        warehouse.table(f"merged_{kind}").selectExpr(
            f"'{kind}' AS kind", f"{kind}_id AS old_id", "kept_id", "moved", "dropped"
        )
        for kind in REFERENCES
    )


def find_duplicate_groups(warehouse: Warehouse) -> DataFrame:
    """Return ``kind``, ``old_id`` and ``kept_id`` for all duplicates, including surviving rows."""

    def read_match_keys(kind: str) -> DataFrame:
        birth_date_key = F.unix_date("birth_date") if kind == "actor" else F.lit(0)
        df = warehouse.table(kind).select(
            F.lit(kind), normalize_name(f"{kind}_name"), birth_date_key, f"{kind}_id"
        )
        return df.toDF(*key_cols, "old_id").dropna()

    key_cols = ["kind", "name", "born"]
    entries = union_all(map(read_match_keys, REFERENCES))
    groups = entries.groupBy(*key_cols).agg(
        F.min("old_id").alias("kept_id"), F.count("*").alias("size")
    )
    return skew_join(entries, groups.filter("size > 1"), key_cols, "inner").select(
        "kind", "old_id", "kept_id"
    )


def _filter_by_kind(id_mapping: DataFrame, kind: str, id_col: str) -> DataFrame:
    return (
        id_mapping.filter(F.col("kind") == kind)
        .drop("kind")
        .withColumnRenamed("old_id", id_col)
    )


def _remap_film_references(release: Release, removed_ids: DataFrame) -> DataFrame:
    """Remap removed studio and genre ids in ``film`` and return one row per remapped reference."""
    kinds, films = ("studio", "genre"), release.table("film")
    for kind in kinds:
        id_mapping = _filter_by_kind(removed_ids, kind, f"{kind}_id").withColumnRenamed(
            "kept_id", f"kept_{kind}"
        )
        films = skew_join(films, id_mapping, f"{kind}_id")
    films = materialize(
        films.dropna(how="all", subset=[f"kept_{kind}" for kind in kinds])
    )
    remapped_cols = {
        f"{kind}_id": F.coalesce(f"kept_{kind}", f"{kind}_id") for kind in kinds
    }
    release.upsert("film", films.withColumns(remapped_cols), ["film_id"])
    return union_all(
        films.dropna(subset=f"kept_{kind}").selectExpr(
            f"'{kind}' AS kind", f"{kind}_id AS old_id", "false AS is_dropped"
        )
        for kind in kinds
    )


def _remap_link_references(
    release: Release, id_mapping: DataFrame, kind: str, other_key_cols: list[str]
) -> DataFrame:
    """Remap removed ids in a link table and return one row per remapped or dropped link."""
    table_name, column, condition = REFERENCES[kind]
    existing_links = release.table(table_name).filter(condition)
    matched_links = materialize(
        skew_join(
            existing_links, _filter_by_kind(id_mapping, kind, column), column, "inner"
        )
    )
    min_ids = matched_links.groupBy("kept_id", *other_key_cols).agg(
        F.min(column).alias("lowest")
    )
    affected_links = skew_join(
        matched_links.filter(F.col(column) > F.col("kept_id")),
        min_ids,
        ["kept_id", *other_key_cols],
    )
    is_dropped = is_true(F.col("lowest") < F.col(column)).alias("is_dropped")
    affected_links = materialize(
        affected_links.select(*existing_links.columns, "kept_id", is_dropped)
    )
    release.append(
        f"dropped_{table_name}", affected_links.filter("is_dropped").drop("is_dropped")
    )
    remapped_links = affected_links.filter("NOT is_dropped").withColumn(
        column, F.col("kept_id")
    )
    release.merge(
        table_name,
        materialize(affected_links.select(column, *other_key_cols[1:]).distinct()),
        remapped_links,
    )
    return affected_links.selectExpr(
        f"'{kind}' AS kind", f"{column} AS old_id", "is_dropped"
    )


def _read_written_references(release: Release) -> DataFrame:
    return union_all(
        release.table(table_name)
        .filter(condition)
        .selectExpr(f"'{kind}' AS kind", f"{column} AS old_id")
        for kind, (table_name, column, condition) in REFERENCES.items()
    )

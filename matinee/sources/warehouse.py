"""Parquet tables with atomic multi-table commits.

Files are immutable. A job writes its output to a new directory and then commits it by creating
a small release manifest that lists the directories making up each table::

    <root>/releases/0000000007.json
    <root>/data/0000000007-<random>/<table>/part-*.parquet

Readers use the latest manifest, so a job that stops before committing leaves all tables unchanged.
A table that no job has written yet is read from the extracts.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero
from matinee.functions.dates import resolve_timestamp
from matinee.operators.changes import union_all
from matinee.operators.joins import filter_by_key_ranges
from matinee.sources import files, schemas
from matinee.sources.extracts import get_initial_row_count, read_initial_table
from matinee.sources.layout import StoredTable
from matinee.sources.release import Release
from matinee.sources.scratch import scratch_scope, new_application_temp_path

DATA_FOLDER = "data"
CONCURRENT_WRITES = 12


class ReleaseConflict(RuntimeError):
    """A concurrent job committed first. Nothing was changed, so the job is safe to retry."""


class Warehouse:
    """The extracts in ``data_dir``, overlaid with the tables published under ``root``.

    Extracts are validated against their declared schemas first, so malformed input is not
    published. Without a ``root`` this is a dry run, whose output is kept in the shared scratch
    directory until the application ends.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.version = 0
        self.stored: dict[str, StoredTable] = {}
        self.changed_in: dict[str, int] = {}
        self.reset_in: dict[str, int] = {}
        self.offsets: dict[str, int] = {}
        self.finished_steps: list[str] = []
        self._opened: dict[str, DataFrame] = {}
        self._root = files.qualify_path(spark, str(root)) if root else None
        self.refresh()

    @property
    def root(self) -> str:
        """The directory that holds the published tables."""
        self._root = self._root or new_application_temp_path(self.spark)
        return self._root

    def refresh(self) -> None:
        """Load the latest release manifest to pick up commits from other jobs."""
        if self._root and (
            latest_path := files.find_last_glob_match(
                self.spark, f"{self._root}/releases/*.json"
            )
        ):
            self._adopt(json.loads(files.read_text(self.spark, latest_path)))

    def table(self, name: str, months: Sequence[str] | None = None) -> DataFrame:
        """Return the current snapshot of a table, unaffected by later releases.

        ``months`` limits the read to those partitions of a table partitioned by month.
        """
        if months is not None:
            if not self.is_kept_by_month(name):
                raise ValueError(f"{name} is not kept by month")
            pruned_table = self.stored[name].only(lambda part: part.month in months)
            return pruned_table.read(self.spark, self.root)
        # List files only once, so all steps of a job see the same snapshot of a growing feed.
        if name not in self._opened:
            self._opened[name] = (
                self.stored[name].read(self.spark, self.root)
                if name in self.stored
                else read_initial_table(self.spark, self.data_dir, name)
            )
        return self._opened[name]

    def near(self, name: str, batch_df: DataFrame, key: str) -> DataFrame:
        """Return a superset of the rows matching ``batch_df`` on ``key``, pruned by ID range."""
        if name in self.stored:
            return self.stored[name].read_near(self.root, batch_df, key)
        if name in schemas.SOURCE_SCHEMAS:
            return filter_by_key_ranges(self.table(name), batch_df, key)
        return self.table(name)

    def row_count(self, name: str) -> int:
        """Return a table's row count, as recorded at write time."""
        if name in self.stored:
            return self.stored[name].row_count(self.spark)
        return get_initial_row_count(self.spark, self.data_dir, name)

    def highest_id(self, column: str, *table_names: str) -> Column:
        """Return the maximum ID across the given tables, or 0. Only extracts are scanned."""
        upper_bounds, extract_dfs = [], []
        for name in table_names:
            if table := self.stored.get(name):
                upper_bounds += [
                    part.bounds[column][1]
                    for part in table.parts
                    if not part.is_extract
                ]
                if (extract_table := table.only(lambda part: part.is_extract)).parts:
                    extract_dfs.append(extract_table.read(self.spark, self.root))
            elif name in schemas.SOURCE_SCHEMAS:
                extract_dfs.append(self.table(name))
        max_id = F.lit(max(set(upper_bounds) - {None}, default=None)).cast("long")
        if extract_dfs:
            extract_max_df = union_all(df.select(column) for df in extract_dfs).agg(
                F.max(column)
            )
            max_id = F.greatest(max_id, extract_max_df.scalar())
        return coalesce_zero(max_id)

    def is_kept_by_month(self, name: str) -> bool:
        """Return whether the table is published and partitioned by month."""
        return name in self.stored and self.stored[name].month_of is not None

    def generation(self, name: str) -> int:
        """Return a number that increases whenever a load resets the table."""
        return self.reset_in.get(name, 0)

    @contextmanager
    def release(
        self,
        step: str | None = None,
        *,
        cause: str = "other",
        time: dt.datetime | None = None,
    ) -> Iterator[Release]:
        """Atomically commit the block's changes on exit, or roll them back if it fails.

        Inside the block, ``table`` still returns the previous snapshot. Results materialized in
        the block are removed on exit. ``step`` is added to ``finished_steps`` in the same commit,
        so a job can reliably check whether it has already run. ``cause`` labels the row images.
        ``time`` defaults to the current time, read once for all tables in the release.
        """
        version = self.version + 1
        output_dir = files.ManagedDirectory(
            self.spark, f"{self.root}/{DATA_FOLDER}", f"{version:010d}"
        )
        try:
            with scratch_scope(self.spark), ThreadPoolExecutor(
                CONCURRENT_WRITES
            ) as pool:
                path = f"{DATA_FOLDER}/{output_dir.name}"
                release = Release(self, path, pool, cause, resolve_timestamp(time))
                yield release
                changed_tables = release.changed_tables()
        except BaseException:
            output_dir.remove()
            raise
        manifest = {
            "version": version,
            "time": release.time.isoformat(),
            "cause": cause,
            "steps": release.finished_steps + ([step] if step else []),
            "offsets": release.offsets,
            "changed_in": self.changed_in | dict.fromkeys(changed_tables, version),
            "reset_in": self.reset_in
            | {name: version for name in changed_tables if not changed_tables[name]},
            "tables": {
                name: asdict(t)
                for name, t in (self.stored | changed_tables).items()
                if t
            },
        }
        path = f"{self.root}/releases/{version:010d}.json"
        try:
            files.create_text(self.spark, path, json.dumps(manifest))
        except FileExistsError as error:
            output_dir.remove()
            raise ReleaseConflict(f"{path} was published by another job") from error
        self._adopt(manifest)

    def _adopt(self, manifest: dict) -> None:
        for name, version in manifest["changed_in"].items():
            if version > self.version:
                self._opened.pop(name, None)
        self.version = manifest["version"]
        self.finished_steps = manifest["steps"]
        self.offsets = manifest["offsets"]
        self.changed_in = manifest["changed_in"]
        self.reset_in = manifest["reset_in"]
        self.stored = {
            name: StoredTable.from_json(t) for name, t in manifest["tables"].items()
        }

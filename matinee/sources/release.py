"""The inserts, updates and deletes that a job commits together as one release.

Every write to ``film`` or ``screening`` also publishes before and after row images to the change
log ``<table>_image``. A consumer's offset advances in the same release that processes the images,
so it sees each write exactly once, regardless of which job wrote it or when it is consumed.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TYPE_CHECKING

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.operators.changes import (
    DELETE,
    conform_to_schema,
    delete_where,
    row_images,
    union_all,
)
from matinee.operators.constraints import enforce_constraint
from matinee.operators.joins import skew_join, anti_join
from matinee.session import rows_per_partition
from matinee.sources import files, schemas
from matinee.sources.layout import Part, StoredTable
from matinee.sources.partitions import (
    get_partition_columns,
    find_affected_parts,
    append_batch,
    write_partitions,
)

if TYPE_CHECKING:
    from matinee.sources.warehouse import Warehouse

TableTransform = Callable[[StoredTable], DataFrame]


class Release:
    """The changes made within one ``Warehouse.release`` block.

    Writes run in the background, concurrently across tables and sequentially within a table.
    ``table`` and ``added`` wait for them and read the output back, so downstream tables can be
    built from exactly the rows that were written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        pool: ThreadPoolExecutor,
        cause: str,
        time: dt.datetime,
    ) -> None:
        self.warehouse = warehouse
        self.version = warehouse.version + 1
        self.cause = cause
        self.time = time
        self.finished_steps = list(warehouse.finished_steps)
        self.offsets = dict(warehouse.offsets)
        self._spark = warehouse.spark
        self._root = warehouse.root
        self._folder = folder
        self._pool = pool
        self._writes: dict[str, list[Future[StoredTable]]] = defaultdict(list)
        self._forgotten: set[str] = set()

    def load(
        self,
        name: str,
        df: DataFrame,
        *,
        schema: StructType | None = None,
        month_of: str | None = None,
        buckets: int | None = None,
        size: int = 0,
    ) -> None:
        """Load ``df`` as the full table in a new layout, without recording change images.

        The table uses ``schema``, defaulting to its declared schema. It is partitioned by the month
        of the date column ``month_of`` and bucketed by film into ``buckets`` buckets. Given an
        estimated row count in ``size``, a large table is range-partitioned immediately; otherwise
        that happens on its first update.
        """
        if name in self._writes:
            raise ValueError(f"{name} would be written twice, and the first write lost")
        schema = schema or _resolve_schema(name, df)
        empty_table = StoredTable(name, schema.jsonValue(), [], month_of, buckets)
        self._submit(
            name,
            lambda path: write_partitions(
                empty_table, _conform_to_schema(empty_table, df), self._root, path, size
            ),
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, recording change images for the rows that differ."""
        stored = self.warehouse.stored.get(name)
        get_old_state = self._state(name, df)
        self.load(
            name,
            df,
            month_of=stored and stored.month_of,
            buckets=stored and stored.buckets,
        )
        get_new_state = self._state(name)

        def compute_diff_images() -> DataFrame:
            before_df = self._read(get_old_state())
            after_df = self._read(get_new_state())
            return row_images(
                before_df.subtract(after_df), after_df.subtract(before_df)
            )

        self._record(name, compute_diff_images)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, filling omitted columns with defaults. Constraint violations fail."""
        self._record(name, lambda: row_images(None, _with_defaults(name, df)))
        self._append(name, lambda: df, self._state(name, df))

    def delete(self, name: str, keys_df: DataFrame, *, not_empty: bool = False) -> None:
        """Delete every row that matches a key in ``keys_df``. The keys must be distinct."""
        self.merge(name, keys_df, None, not_empty=not_empty)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        *,
        not_empty: bool = False,
    ) -> None:
        """Upsert full rows, one per key, replacing any existing rows with the same key."""
        self.merge(name, df.select(*key_columns), df, not_empty=not_empty)

    def apply(
        self,
        name: str,
        changes_df: DataFrame,
        key: str,
        *,
        images: DataFrame | None = None,
    ) -> None:
        """Apply one change record per key, each with its ``seq``, ``op`` and full new row.

        If a record collapses several changes, ``images`` can supply the ``row_images`` of each.
        """
        upserts_df = changes_df.filter(F.col("op") != DELETE)
        self.merge(name, changes_df.select(key, "seq"), upserts_df, images=images)

    def merge(
        self,
        name: str,
        keys_df: DataFrame,
        df: DataFrame | None,
        *,
        images: DataFrame | None = None,
        not_empty: bool = False,
    ) -> None:
        """Delete rows matching the distinct keys in ``keys_df``, then add the full rows in ``df``.

        Only the affected partitions are rewritten. A ``seq`` column in ``keys_df`` only labels the
        change images and is not a join key. Pass ``not_empty`` to save a Spark job when the change
        is known to be non-empty.
        """
        join_keys = [column for column in keys_df.columns if column != "seq"]

        def get_deleted_rows(table: StoredTable) -> DataFrame:
            range_key = schemas.RANGE_KEYS.get(name)
            stored_df = (
                table.read_near(self._root, keys_df, range_key)
                if range_key in join_keys
                else self._read(table)
            )
            return skew_join(stored_df, keys_df, join_keys, "inner")

        def get_deletes(table: StoredTable) -> DataFrame:
            keys_identify_partition = _is_single_partition(table) or set(
                get_partition_columns(table)
            ) <= set(join_keys)
            return keys_df if keys_identify_partition else get_deleted_rows(table)

        get_state = self._state(name, df)
        if images is None:
            inserts_df = None if df is None else _with_defaults(name, df)
            self._record(
                name, lambda: row_images(get_deleted_rows(get_state()), inserts_df)
            )
        else:
            self.record(name, images)
        self._rewrite(
            name,
            get_deletes,
            lambda affected_df: anti_join(affected_df, keys_df, join_keys, unique=True),
            df,
            not_empty,
        )

    def delete_where(self, name: str, condition: Column) -> None:
        """Delete the rows for which ``condition`` is true."""

        def get_deleted_rows(table: StoredTable) -> DataFrame:
            return self._read(table).filter(condition)

        get_state = self._state(name)
        self._record(name, lambda: row_images(get_deleted_rows(get_state()), None))
        self._rewrite(
            name,
            get_deleted_rows,
            lambda affected_df: delete_where(affected_df, condition),
            None,
            False,
        )

    def compact(self, name: str) -> None:
        """Compact the small parts left by repeated appends. No job runs this automatically."""
        if name in schemas.CHANGE_IMAGE_TABLES.values():
            raise ValueError(
                f"{name} is read folder by folder, and cannot be compacted"
            )
        get_state = self._state(name)

        def write(path: str) -> StoredTable:
            table = get_state()
            min_rows = (
                rows_per_partition(self._spark, table.row_count(self._spark)) // 2
            )
            candidates = table.only(
                lambda part: not part.is_extract and part.rows < min_rows
            )
            if len(candidates.parts) < 2:
                return table
            return append_batch(
                table.without(candidates.parts),
                self._read(candidates),
                self._root,
                path,
            )

        self._submit(name, write)

    def forget(self, *names: str) -> None:
        """Reset tables to their initial state without deleting their files."""
        self._forgotten.update(names)

    def record(self, name: str, images: DataFrame) -> None:
        """Publish ``row_images`` computed by the caller."""
        self._record(name, lambda: images)

    def take_images(self, name: str, consumer: str, *causes: str) -> DataFrame | None:
        """Return the change images that ``consumer`` has not read, and advance its offsets.

        This includes the writes made so far in this release. If ``causes`` are given, only writes
        with those causes are included. Return None if there are no matching images.
        """
        change_log = self._state(schemas.CHANGE_IMAGE_TABLES[name])()

        def get_cause(part: Part) -> str:
            return part.bounds["cause"][0]

        def is_unread(part: Part) -> bool:
            offset = self.offsets.get(_offset_name(name, consumer, get_cause(part)), 0)
            return part.bounds["release"][0] > offset and (
                not causes or get_cause(part) in causes
            )

        unread = change_log.only(is_unread)
        for part in unread.parts:
            self.offsets[_offset_name(name, consumer, get_cause(part))] = self.version
        return self._read(unread) if unread.parts else None

    def skip_images(self, name: str, consumer: str) -> None:
        """Advance ``consumer`` past writes with this release's cause, as the job handles them."""
        self.offsets[_offset_name(name, consumer, self.cause)] = self.version

    def table(self, name: str) -> DataFrame:
        """Read a table, including this release's uncommitted writes."""
        return (
            self._read(self._state(name)())
            if name in self._writes
            else self.warehouse.table(name)
        )

    def near(self, name: str, batch_df: DataFrame, key: str) -> DataFrame:
        """Read a table like ``Warehouse.near``, including this release's uncommitted writes."""
        return self._state(name)().read_near(self._root, batch_df, key)

    def added(self, name: str) -> DataFrame:
        """Read the rows written by the latest append to a table."""
        return self._read(self.last_written(name))

    def added_count(self, name: str) -> int:
        """Return the number of ``added`` rows, using the stats collected on write."""
        return self.last_written(name).row_count(self._spark)

    def last_written(self, name: str) -> StoredTable:
        """Return the table with only the parts created by its latest write."""
        prefix = f"{self._path(name, len(self._writes[name]) - 1)}/"
        return self._state(name)().only(lambda part: f"{part.path}/".startswith(prefix))

    def changed_tables(self) -> dict[str, StoredTable | None]:
        """Wait for all writes and return the changed tables, raising the first failure.

        Tables reset with ``forget`` map to None.
        """
        written = {name: self._state(name)() for name in self._writes}
        stored = self.warehouse.stored
        changed = {
            name: table
            for name, table in written.items()
            if table is not stored.get(name)
        }
        return changed | dict.fromkeys(self._forgotten)

    def _read(self, table: StoredTable) -> DataFrame:
        return table.read(self._spark, self._root)

    def _path(self, name: str, write_no: int) -> str:
        return f"{self._folder}/{name}" + (f".{write_no}" if write_no else "")

    def _submit(self, name: str, write: Callable[[str], StoredTable]) -> None:
        task = inheritable_thread_target(self._spark)(write)
        futures = self._writes[name]
        futures.append(self._pool.submit(task, self._path(name, len(futures))))

    def _state(
        self, name: str, df: DataFrame | None = None
    ) -> Callable[[], StoredTable]:
        """Return a callable that waits for the writes submitted so far and returns the table."""
        if name in self._writes:
            return self._writes[name][-1].result

        def build_initial_table() -> StoredTable:
            source_dirs = (
                [self.warehouse.data_dir] if name in schemas.SOURCE_SCHEMAS else []
            )
            parts = [
                Part(files.qualify_path(self._spark, path)) for path in source_dirs
            ]
            return StoredTable(name, _resolve_schema(name, df).jsonValue(), parts)

        return lambda: self.warehouse.stored.get(name) or build_initial_table()

    def _append(
        self,
        name: str,
        get_rows: Callable[[], DataFrame],
        get_state: Callable[[], StoredTable],
    ) -> None:
        def write(path: str) -> StoredTable:
            table = get_state()
            conformed_df = _conform_to_schema(table, get_rows())
            if constraint := schemas.APPEND_CONSTRAINTS.get(name):
                conformed_df = enforce_constraint(
                    conformed_df, F.expr(constraint), f"{name} requires {constraint}"
                )
            return append_batch(table, conformed_df, self._root, path)

        self._submit(name, write)

    def _record(self, name: str, images: Callable[[], DataFrame]) -> None:
        if log_name := schemas.CHANGE_IMAGE_TABLES.get(name):
            write_no = len(self._writes.get(log_name, ()))
            metadata = {
                "release": self.version,
                "write_no": write_no,
                "cause": self.cause,
            }
            metadata = {column: F.lit(value) for column, value in metadata.items()}
            self._append(
                log_name, lambda: images().withColumns(metadata), self._state(log_name)
            )

    def _rewrite(
        self,
        name: str,
        get_deletes: TableTransform,
        apply_deletes: Callable[[DataFrame], DataFrame],
        df: DataFrame | None,
        not_empty: bool,
    ) -> None:
        """Rewrite the partitions affected by ``get_deletes`` or by the new rows in ``df``."""

        def write(path: str) -> StoredTable:
            table = get_state()
            insert_dfs = [] if df is None else [_conform_to_schema(table, df)]
            change_dfs = [get_deletes(table), *insert_dfs]
            if not _is_single_partition(table):
                rewrite_plan = find_affected_parts(
                    table,
                    union_all(
                        c.select(get_partition_columns(table)) for c in change_dfs
                    ),
                )
            elif (
                not_empty or not table.parts or not all(c.isEmpty() for c in change_dfs)
            ):
                rewrite_plan = table, table.row_count(self._spark)
            else:
                rewrite_plan = None
            if rewrite_plan is None:
                return table
            affected, max_rows = rewrite_plan
            retained_dfs = (
                [apply_deletes(self._read(affected))]
                if affected.parts or df is None
                else []
            )
            merged_df = union_all(retained_dfs + insert_dfs)
            return write_partitions(
                table, merged_df, self._root, path, max_rows, affected.parts
            )

        get_state = self._state(name, df)
        self._submit(name, write)


def _offset_name(table: str, consumer: str, cause: str) -> str:
    return f"{consumer} of {table} after {cause}"


def _resolve_schema(name: str, df: DataFrame | None) -> StructType:
    return (
        schemas.declared_schema(name)
        if name in schemas.DECLARED_SCHEMAS
        else df.schema.toNullable()
    )


def _with_defaults(name: str, df: DataFrame) -> DataFrame:
    defaults = {
        c: v for c, v in schemas.DEFAULTS.get(name, {}).items() if c not in df.columns
    }
    return (
        df.withColumns({c: F.lit(value) for c, value in defaults.items()})
        if defaults
        else df
    )


def _conform_to_schema(table: StoredTable, df: DataFrame) -> DataFrame:
    return conform_to_schema(
        df, StructType.fromJson(table.schema), schemas.DEFAULTS.get(table.name, {})
    )


def _is_single_partition(table: StoredTable) -> bool:
    return not table.month_of and (
        len(table.parts) <= 1 or table.name not in schemas.RANGE_KEYS
    )

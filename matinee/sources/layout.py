"""Storage layout of a published table: the Parquet directories that together hold its rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.operators.changes import union_all
from matinee.operators.joins import (
    filter_by_key_ranges,
    build_range_predicate,
    compute_key_ranges,
)
from matinee.session import rows_per_task
from matinee.sources.buckets import read_buckets
from matinee.sources.extracts import get_initial_row_count, read_initial_table


@dataclass(frozen=True)
class Part:
    """One data directory, with its row count (``rows``) and min/max stats for each id column.

    It holds either one appended batch or a key range beginning at ``start``, within one ``month``
    if the table is partitioned by month. If ``rows`` is None, the part refers to the source
    extract in a data directory.
    """

    path: str
    rows: int | None = None
    bounds: dict[str, list] = field(default_factory=dict)
    month: str = ""
    start: int | None = None

    @property
    def is_extract(self) -> bool:
        """Whether this part is read directly from the source extract."""
        return self.rows is None

    def may_hold(self, column: str, low: int, high: int) -> bool:
        """Return False only if the stats rule out any ``column`` value in ``[low, high]``."""
        min_value, max_value = self.bounds.get(column, (low, high))
        return min_value is not None and min_value <= high and low <= max_value


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema, the parts, and the partitioning and bucketing for new parts."""

    name: str
    schema: dict
    parts: list[Part]
    month_of: str | None = None
    buckets: int | None = None

    @classmethod
    def from_json(cls, data: dict) -> StoredTable:
        """Deserialize a table from the output of ``dataclasses.asdict``."""
        return cls(**{**data, "parts": [Part(**part) for part in data["parts"]]})

    def only(self, predicate: Callable[[Part], bool]) -> StoredTable:
        """Return the table with only the parts that match ``predicate``."""
        return replace(self, parts=list(filter(predicate, self.parts)))

    def without(self, parts: Sequence[Part]) -> StoredTable:
        """Return the table with the given parts excluded."""
        excluded_paths = {part.path for part in parts}
        return (
            self.only(lambda part: part.path not in excluded_paths) if parts else self
        )

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table. Paths are relative to ``root`` so that the warehouse can be moved."""
        schema = StructType.fromJson(self.schema)
        dfs = [
            read_initial_table(spark, p.path, self.name)
            for p in self.parts
            if p.is_extract
        ]
        paths = [f"{root}/{part.path}" for part in self.parts if not part.is_extract]
        if paths and self.buckets:
            dfs.append(read_buckets(spark, schema, paths, self.buckets))
        elif paths or not dfs:
            dfs.append(spark.read.schema(schema).parquet(*paths))
        return union_all(dfs)

    def read_near(self, root: str, batch_df: DataFrame, key: str) -> DataFrame:
        """Read a superset of the rows whose ``key`` is in ``batch_df``, pruning parts by range."""
        spark = batch_df.sparkSession
        if sum(part.rows or 0 for part in self.parts) <= rows_per_task(spark):
            return filter_by_key_ranges(self.read(spark, root), batch_df, key)
        ranges = compute_key_ranges(batch_df, key)
        pruned = self.only(
            lambda part: any(part.may_hold(key, *bounds) for bounds in ranges)
        )
        return pruned.read(spark, root).filter(build_range_predicate(key, ranges))

    def row_count(self, spark: SparkSession) -> int:
        """Return the row count. Only extracts need counting; other parts use stored stats."""
        return sum(
            (
                get_initial_row_count(spark, part.path, self.name)
                if part.is_extract
                else part.rows
            )
            for part in self.parts
        )

"""Helpers for building small extracts and comparing results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from matinee.session import ROWS_PER_PARTITION_SETTING, ROWS_PER_TASK_SETTING
from matinee.sources import files
from matinee.sources.schemas import EXTRACT_SCHEMAS
from matinee.specs import has_spec, load_spec_sql
from tests import serial_models

MONDAY = dt.date(2018, 12, 17)
NOON = dt.datetime(2018, 1, 1, 12)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def create_arrow_table(schema_ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples, filling omitted columns with nulls."""
    column_defs = (column.split() for column in schema_ddl.split(","))
    schema = pa.schema((tokens[0], ARROW_TYPES[tokens[1]]) for tokens in column_defs)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def call(call_id: int, call_type: str, day: dt.date = MONDAY, **arguments) -> dict:
    """Build a routine_call row."""
    called_at = dt.datetime.combine(day, dt.time())
    return {
        "call_id": call_id,
        "called_at": called_at,
        "call_type": call_type,
        **arguments,
    }


def change(
    seq: int, op: str, screening_id: int, day=None, film_id=1, cinema_id=1
) -> tuple:
    """Build a screening_change row."""
    return seq, NOON, op, screening_id, film_id, cinema_id, day


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all extracts as Parquet and return the directory. Omitted extracts are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in EXTRACT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(ddl, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_tables(
    data_dir: str, names: Iterable[str] = tuple(EXTRACT_SCHEMAS)
) -> SimpleNamespace:
    """Read the extracts into lists of plain Python rows."""

    def read_rows(name: str) -> list[SimpleNamespace]:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    return SimpleNamespace(**{name: read_rows(name) for name in names})


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the extracts registered as views."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:5]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:5]}"
    )


def assert_matches_reference(result: DataFrame | pa.Table, job, data_dir: str) -> None:
    """Assert that the result matches the job's SQL spec, falling back to its brute-force model."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    if has_spec(job):
        expected = run_sql(data_dir, load_spec_sql(job))
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
    else:
        expected = getattr(serial_models, job.__name__)(read_tables(data_dir))
    assert_same_rows(actual, expected)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(create_arrow_table(schema_ddl, rows), schema_ddl)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_task_rows(spark: SparkSession, max_rows: int):
    """Temporarily treat groups with more than ``max_rows`` rows as too large for one task."""
    return configured(spark, {ROWS_PER_TASK_SETTING: max_rows})


def limit_partition_rows(spark: SparkSession, target_rows: int):
    """Temporarily range-partition stored tables at about ``target_rows`` rows per partition."""
    return configured(spark, {ROWS_PER_PARTITION_SETTING: target_rows})


def count_rows_written(root: str, table: str, version: int | None = None) -> int:
    """Count the rows in files written for a table by one release, or by all releases by default."""
    release_glob = "*" if version is None else f"{version:010d}-*"
    table_dirs = (
        path for path in Path(root).glob(f"data/{release_glob}/*") if path.stem == table
    )
    parquet_files = (
        path for table_dir in table_dirs for path in table_dir.rglob("*.parquet")
    )
    return sum(pq.read_metadata(path).num_rows for path in parquet_files)


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[SimpleNamespace]]:
    """Capture the physical plan (``text``) and input files (``files``) of each write."""
    plans = []

    def recording_writer(df: DataFrame) -> DataFrameWriter:
        plan_text = df._jdf.queryExecution().executedPlan().toString()
        plans.append(SimpleNamespace(text=plan_text, files=df.inputFiles()))
        return DataFrameWriter(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "write", property(recording_writer))
        yield plans


@contextmanager
def stopped_before_publishing() -> Iterator[None]:
    """Inject and expect a failure after the job writes its data files but before it commits."""

    def crash(*_) -> None:
        raise ConnectionError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "create_text", crash)
        yield

"""Readers for the raw extracts: one Parquet file or directory per table in the data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.sources import files
from matinee.sources.schemas import (
    SOURCE_SCHEMAS,
    LEDGER_SCHEMAS,
    LOOKUP_SCHEMAS,
    SchemaError,
    declared_schema,
)

# As-of date of the sample extracts. Date-dependent jobs default to it when called from Python;
# pass another date, or None for the current date. The CLI defaults to the current date.
BUSINESS_DATE = dt.date(2018, 12, 21)
BUSINESS_TIME = dt.datetime.combine(BUSINESS_DATE, dt.time())

_verified_extracts: set[tuple] = set()
_row_count_cache: dict[tuple, int] = {}


def extract_path(data_dir: str, table: str) -> str:
    """Return the path to a table's extract."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract using its declared schema."""
    return spark.read.schema(declared_schema(table)).parquet(
        extract_path(data_dir, table)
    )


def verify_extract(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type."""
    actual_types = dict(spark.read.parquet(extract_path(data_dir, table)).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected}"
        for field in declared_schema(table)
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")


def _get_extract_name(table: str) -> str:
    return (
        "person"
        if table == "client"
        else "lookup_entry" if table in LOOKUP_SCHEMAS else table
    )


def _get_extract_cache_key(spark: SparkSession, data_dir: str, table: str) -> tuple:
    path = extract_path(data_dir, _get_extract_name(table))
    return (
        spark.sparkContext.applicationId,
        files.qualify_path(spark, path),
        files.get_modification_time(spark, path),
    )


def read_initial_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a declared table in its initial state, before any job has modified it.

    The extract's schema is validated first, once per application and extract version.
    """
    if table in LEDGER_SCHEMAS:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) {field.name}"
            for field in declared_schema(table)
        )
        return spark.range(1).selectExpr(*null_columns).limit(0)
    if table not in SOURCE_SCHEMAS:
        raise KeyError(f"No table named {table} is declared or published")
    if (
        cache_key := _get_extract_cache_key(spark, data_dir, table)
    ) not in _verified_extracts:
        verify_extract(spark, data_dir, _get_extract_name(table))
        _verified_extracts.add(cache_key)
    df = read_extract(spark, data_dir, _get_extract_name(table))
    if table in LOOKUP_SCHEMAS:
        source_columns = {f"{table}_id": "entry_id", f"{table}_name": "entry_name"}
        columns = [
            f"{source_columns.get(name, name)} AS {name}"
            for name in declared_schema(table).names
        ]
        return df.filter(F.col("kind") == table).selectExpr(*columns)
    if table == "client":
        return df.filter("is_client").selectExpr(*declared_schema(table).names)
    return df


def get_initial_row_count(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return a table's initial row count, cached per application and extract version."""
    if table in LEDGER_SCHEMAS:
        return 0
    cache_key = table, _get_extract_cache_key(spark, data_dir, table)
    if cache_key not in _row_count_cache:
        _row_count_cache[cache_key] = read_initial_table(spark, data_dir, table).count()
    return _row_count_cache[cache_key]

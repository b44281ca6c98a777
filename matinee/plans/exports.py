"""Read warehouse tables for export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.warehouse import Warehouse


def scan_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    table: str = "film",
) -> DataFrame:
    """Return a table's current rows for inspection or export, without the ``password`` column."""
    return Warehouse(spark, data_dir, warehouse_dir).table(table).drop("password")

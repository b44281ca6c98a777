"""Read and write files bucketed by film, so that joins and counts by film avoid a shuffle.

Spark only supports bucketing through its catalog. The tables registered here are external and
have generated names. They own no files, and later sessions recreate them from the directories.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_KEY = "film_id"

_catalog_table_cache: dict[tuple, str] = {}


def repartition_by_bucket(
    df: DataFrame, num_buckets: int, partition_columns: Sequence[str]
) -> DataFrame:
    """Repartition ``df`` so that writing it produces one file per partition and bucket."""
    return df.repartition(
        *partition_columns, F.pmod(F.hash(BUCKET_KEY), F.lit(num_buckets))
    )


def write_buckets(
    df: DataFrame, path: str, num_buckets: int, partition_columns: Sequence[str]
) -> None:
    """Write sorted, bucketed Parquet files partitioned by ``partition_columns``."""
    table_name = _generate_table_name()
    writer = (
        df.write.partitionBy(*partition_columns)
        .bucketBy(num_buckets, BUCKET_KEY)
        .sortBy(BUCKET_KEY)
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_buckets(
    spark: SparkSession, schema: StructType, paths: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read ``paths`` as one bucketed scan. All must have been written with ``num_buckets``."""
    cache_key = spark.sparkContext.applicationId, *paths
    if cache_key not in _catalog_table_cache:
        table_name = _generate_table_name()
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}, _part INT) USING parquet
            PARTITIONED BY (_part) CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY})
            INTO {num_buckets:d} BUCKETS LOCATION {_quote_sql_string(paths[0])}"""
        )
        partition_specs = (
            f"PARTITION (_part = {i}) LOCATION {_quote_sql_string(path)}"
            for i, path in enumerate(paths)
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        _catalog_table_cache[cache_key] = table_name
    return spark.table(_catalog_table_cache[cache_key]).drop("_part")


def _generate_table_name() -> str:
    return f"matinee_{uuid.uuid4().hex}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

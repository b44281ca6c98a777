"""Ordered, stateful processing of bounded groups, where each result depends on earlier ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.operators.joins import Keys, to_key_list

OUTPUT_BATCH_ROWS = 10_000

FoldFunction = Callable[[Iterator[tuple]], Iterable[tuple]]


def walk_groups(
    rows: DataFrame,
    keys: Keys,
    order: Keys,
    columns: list[Column | str],
    walk: FoldFunction,
    returns: str,
) -> DataFrame:
    """Apply ``walk`` to each group, passing its rows as tuples of ``columns`` sorted by ``order``.

    The result has the key columns, followed by the tuples that ``walk`` yields, whose schema is
    given by the DDL string ``returns``. Spark partitions and sorts the rows, then streams them in
    Arrow batches, avoiding the per-group overhead of ``applyInPandas``. Each group runs in a single
    task, so callers should split large groups into blocks first.
    """
    keys = to_key_list(keys)
    num_keys = len(keys)
    schema = StructType([*rows.select(*keys).schema, *StructType.fromDDL(returns)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            key + result
            for key, group in groupby(records, key=lambda record: record[:num_keys])
            for result in walk(record[num_keys:] for record in group)
        )
        while chunk := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *to_key_list(order))
        .select(*keys, *columns)
        .mapInArrow(process_partition, schema)
    )

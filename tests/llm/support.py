"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key document copies fingerprint component_id count size score style rank block "
    "window words digest row lane run turns segment norm floor place held_out"
).split()


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from row tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns(
        {name: F.lit(f"extra {name}") for name in CONFLICTING_COLUMNS}
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo ne lu ka so pe di van"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = []
    for _ in range(num_words):
        word = "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice([""] * 10 + [",", "."])
        )
    return " ".join(words)

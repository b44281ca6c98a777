"""Name comparison. Matching is exact unless a job uses another collation or normalizes names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jobs also accept any other Spark collation, such as UNICODE_CI_AI to ignore accents.
BINARY_COLLATION = "UTF8_BINARY"
CASE_INSENSITIVE_COLLATION = "UTF8_LCASE_RTRIM"


def collated(name: Column | str, collation: str) -> Column:
    """Apply a collation for comparisons, grouping and joins without changing the value."""
    column = F.col(name) if isinstance(name, str) else name
    return column if collation == BINARY_COLLATION else F.collate(column, collation)


def normalize_name(name: Column | str) -> Column:
    """Lowercase the name and trim trailing spaces, preserving leading spaces and accents."""
    return F.rtrim(F.lower(name))

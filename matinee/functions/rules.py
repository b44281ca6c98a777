"""CASE WHEN expressions and predicates under SQL three-valued logic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_match(
    rules: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true. Null conditions do not match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def tier(value: Column, thresholds: Sequence[int]) -> Column:
    """Return 1 plus the number of ``thresholds`` at or below ``value``, or null for null input."""
    return sum(((value >= threshold).cast("int") for threshold in thresholds), F.lit(1))

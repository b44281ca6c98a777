"""Integer arithmetic. Monetary amounts are integers, so division truncates toward zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal38(value: Column | str) -> Column:
    """Cast to ``decimal(38,0)`` so that sums and products stay exact beyond 64 bits."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient truncated toward zero, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def truncated_mean(value: Column | str) -> Column:
    """Aggregate non-null values to their exact mean, truncated, or null if there are none."""
    return integer_divide(F.sum(to_decimal38(value)), F.count(value))


def increase_by_percent(amount: Column | str, percent: int) -> Column:
    """Increase the amount by ``percent`` and truncate: at 5%, 19 stays 19 and 20 becomes 21."""
    return integer_divide(to_decimal38(amount) * (100 + percent), F.lit(100))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a fractional percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, e.g. for the count or sum of an empty group."""
    return F.coalesce(value, F.lit(0))

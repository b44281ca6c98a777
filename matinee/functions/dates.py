"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch for converting numeric day offsets to timestamps.
EPOCH_DATE = dt.date(1900, 1, 1)

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def resolve_timestamp(timestamp: dt.datetime | None = None) -> dt.datetime:
    """Return ``timestamp``, defaulting to the current local time truncated to seconds.

    This is the only function that reads the system clock.
    """
    return timestamp or dt.datetime.now().replace(microsecond=0)


def resolve_date(day: dt.date | None = None) -> dt.date:
    """Return ``day``, defaulting to the current date."""
    return day or resolve_timestamp().date()


def date_literal(day: dt.date) -> Column:
    """Return a date literal."""
    return F.lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def calendar_age(birth_date: Column | str, today: dt.date) -> Column:
    """Return age as the difference in calendar years, whether or not the birthday has passed."""
    return today.year - F.year(birth_date)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null unless the entire string is a valid date."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def day_number_to_timestamp(days: Column) -> Column:
    """Convert a day offset from ``EPOCH_DATE`` to a timestamp at midnight."""
    return F.date_add(date_literal(EPOCH_DATE), days).cast("timestamp_ntz")

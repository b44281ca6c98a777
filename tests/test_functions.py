"""Test arithmetic, date, text and rule expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matinee.functions.arithmetic import percentage, increase_by_percent, truncated_mean
from matinee.functions.dates import (
    calendar_age,
    day_number_to_timestamp,
    month_start,
    parse_iso_date,
)
from matinee.functions.rules import first_match
from matinee.functions.text import normalize_name
from matinee.plans.films.popularity import popularity_tier
from tests.support import create_df

MAX_BIGINT = 2**63 - 1


def assert_expression_results(spark, value_type, expression, expected):
    df = create_df(spark, f"value {value_type}", [(value,) for value in expected])
    assert dict(df.select("value", expression).collect()) == expected


def test_mean_truncates_toward_zero_and_never_overflows(spark):
    groups = {
        "up": [1, 2],
        "down": [-3, -4],
        "unknown": [None],
        "huge": [MAX_BIGINT, MAX_BIGINT - 1],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    costs_df = create_df(spark, "name STRING, cost BIGINT", rows)
    means_df = costs_df.groupBy("name").agg(truncated_mean("cost"))
    assert dict(means_df.collect()) == {
        "up": 1,
        "down": -3,
        "unknown": None,
        "huge": MAX_BIGINT - 1,
    }


def test_increase_by_percent_truncates_toward_zero(spark):
    expected = {19: 19, 20: 21, -30: -31, None: None, 2 * 10**18: 21 * 10**17}
    assert_expression_results(
        spark, "BIGINT", increase_by_percent("value", 5), expected
    )


def test_percentage_is_null_for_zero_denominator(spark):
    assert_expression_results(
        spark, "BIGINT", percentage(F.lit(1), F.col("value")), {8: 12.5, 0: None}
    )


def test_popularity_tiers(spark):
    expected = {0: 1, 2: 1, 3: 2, 4: 3, 5: 3, 6: 4, 7: 5, 10**12: 5}
    assert_expression_results(spark, "BIGINT", popularity_tier("value"), expected)


def test_first_match_treats_null_condition_as_false(spark):
    expr = first_match({"big": F.col("value") > 9, "some": F.col("value") > 0}, "other")
    assert_expression_results(
        spark, "INT", expr, {10: "big", 1: "some", 0: "other", None: "other"}
    )


def test_calendar_age_ignores_month_and_day(spark):
    expected = {dt.date(1992, 12, 31): 26, dt.date(1993, 1, 1): 25, None: None}
    assert_expression_results(
        spark, "DATE", calendar_age("value", dt.date(2018, 1, 1)), expected
    )


def test_parse_iso_date_accepts_only_complete_valid_dates(spark):
    invalid = [
        "1990-02-30",
        "0000-01-01",
        "1990-1-1",
        "1990-01-01 ",
        "1990-01-01\n",
        "1990",
        "",
    ]
    valid = {"2000-02-29": dt.date(2000, 2, 29), "1582-10-10": dt.date(1582, 10, 10)}
    assert_expression_results(
        spark, "STRING", parse_iso_date(F.col("value")), dict.fromkeys(invalid) | valid
    )


def test_month_start_and_day_number_to_timestamp(spark):
    month_end = dt.datetime(2018, 11, 30, 23, 59, 59)
    assert_expression_results(
        spark, "TIMESTAMP_NTZ", month_start("value"), {month_end: dt.date(2018, 11, 1)}
    )
    assert_expression_results(
        spark,
        "INT",
        day_number_to_timestamp(F.col("value")),
        {2018: dt.datetime(1905, 7, 12)},
    )


def test_normalize_name_preserves_leading_spaces_accents_and_tabs(spark):
    assert_expression_results(
        spark,
        "STRING",
        normalize_name("value"),
        {" ÉVA  ": " éva", "A\t": "a\t", "  ": ""},
    )

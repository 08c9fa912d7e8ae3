"""Scalar column functions shared by the jobs. All are built-in Spark expressions."""

from reelhouse.functions.text import (
    as_column,
    decimal_text,
    distinct_count_with_null,
    lower_text,
    round_half_up,
)
from reelhouse.functions.time import (
    elapsed_seconds,
    elapsed_whole_seconds,
    minus_days,
    monday_on_or_before,
    month_start,
    parse_utc_date_or_instant,
    parse_utc_instant,
    utc_date,
    utc_day_start,
    utc_hour_start,
    utc_month,
    utc_timestamp,
)

__all__ = [
    "as_column",
    "decimal_text",
    "distinct_count_with_null",
    "elapsed_seconds",
    "elapsed_whole_seconds",
    "lower_text",
    "minus_days",
    "monday_on_or_before",
    "month_start",
    "parse_utc_date_or_instant",
    "parse_utc_instant",
    "round_half_up",
    "utc_date",
    "utc_day_start",
    "utc_hour_start",
    "utc_month",
    "utc_timestamp",
]

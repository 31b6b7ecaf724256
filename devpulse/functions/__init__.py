"""Column expressions: time parsing, durations, UTC calendar keys, line counts and rounding."""

from devpulse.functions.time import (
    TIME_PATTERN,
    age_days,
    elapsed_hours,
    epoch_seconds,
    parse_time,
    utc_date,
    utc_hour,
    utc_month,
)
from devpulse.functions.values import line_changes, percent_of

__all__ = [
    "TIME_PATTERN",
    "age_days",
    "elapsed_hours",
    "epoch_seconds",
    "line_changes",
    "parse_time",
    "percent_of",
    "utc_date",
    "utc_hour",
    "utc_month",
]

"""Parsing of loosely typed source text into typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retention import config

# Event times are 'YYYY-MM-DD HH:MM:SS' followed by an explicit +HH:MM / -HH:MM offset.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def parse_event_time(text: Column | str) -> Column:
    """Text with an explicit UTC offset to a timestamp; anything else is null.

    The shape check rejects a bare 'Z' or a missing offset; the strict parser
    rejects impossible calendar dates.  The session zone must be UTC for the
    result to print as UTC.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(
        col.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(col, F.lit(EVENT_TIME_FORMAT)),
    )


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes null so that sums, means and maxima skip it."""
    col = F.col(value) if isinstance(value, str) else value
    return F.nanvl(col, F.lit(None).cast("double"))


def clean_flag(text: Column | str) -> Column:
    """Flag text with white space (tabs included) stripped at both ends, lower-cased."""
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def flag_token(text: Column | str) -> Column:
    """1.0 for a true token, 0.0 for anything else, null and junk included."""
    return F.when(clean_flag(text).isin(*config.TRUE_TOKENS), F.lit(1.0)).otherwise(F.lit(0.0))


def unknown_if_null(value: Column | str, fill: str = "unknown") -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(col.cast("string"), F.lit(fill))

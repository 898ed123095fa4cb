"""Column expressions shared by the operators: parsing, flags, statistics and argmax."""

from retention.functions.parsing import (
    clean_flag,
    flag_token,
    nan_to_null,
    parse_event_time,
    unknown_if_null,
)
from retention.functions.choice import argmax_class, top_two_margin

__all__ = [
    "argmax_class",
    "clean_flag",
    "flag_token",
    "nan_to_null",
    "parse_event_time",
    "top_two_margin",
    "unknown_if_null",
]

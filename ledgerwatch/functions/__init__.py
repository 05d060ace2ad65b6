"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from ledgerwatch.functions.parsing import parse_amount, parse_tenure, parse_timestamp
from ledgerwatch.functions.rates import pct, ratio, rounded_share
from ledgerwatch.functions.text import (
    NULL_TOKENS,
    is_null_token,
    null_if_token,
    standardize_text,
    title_case,
    trim_unicode,
)

__all__ = [
    "NULL_TOKENS",
    "is_null_token",
    "null_if_token",
    "parse_amount",
    "parse_tenure",
    "parse_timestamp",
    "pct",
    "ratio",
    "rounded_share",
    "standardize_text",
    "title_case",
    "trim_unicode",
]

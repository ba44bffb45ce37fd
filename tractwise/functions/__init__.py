"""Column expressions that use only Spark built-in functions and never fail on malformed input."""

from tractwise.functions.columns import as_column, is_missing, quoted, safe_names
from tractwise.functions.dates import is_date, parse_date, parse_year, year_digits
from tractwise.functions.hashing import row_fingerprint, row_hash, uniform_draw
from tractwise.functions.numbers import (
    as_doubles,
    is_decimal,
    nan_to_null,
    parse_count,
    parse_decimal,
    parse_integer,
    per_thousand,
    weighted_mean,
)
from tractwise.functions.text import (
    blank_to_null,
    code_prefix,
    fold_case,
    has_text,
    matches_whole,
    period_label,
    stratum_key,
)

__all__ = [
    "as_column",
    "as_doubles",
    "blank_to_null",
    "code_prefix",
    "fold_case",
    "has_text",
    "is_date",
    "is_decimal",
    "is_missing",
    "matches_whole",
    "nan_to_null",
    "parse_count",
    "parse_date",
    "parse_decimal",
    "parse_integer",
    "parse_year",
    "per_thousand",
    "period_label",
    "quoted",
    "row_fingerprint",
    "row_hash",
    "safe_names",
    "stratum_key",
    "uniform_draw",
    "weighted_mean",
    "year_digits",
]

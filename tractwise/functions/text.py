"""String normalization and composite keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions.columns import as_column


def has_text(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace is not trimmed."""
    return F.nullif(as_column(text), F.lit(""))


def fold_case(text: Column | str) -> Column:
    """Lowercase the text so that join keys match across sources; null if empty."""
    return F.lower(blank_to_null(text))


def matches_whole(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this won't ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def code_prefix(code: Column | str, length: int) -> Column:
    """Return the prefix of a hierarchical code, such as the tract of a block; null if empty."""
    return F.substring(blank_to_null(code), 1, length)


def period_label(year: Column | str, category: Column | str) -> Column:
    """Build a label like '2019 - FELONY'; null if the year or the category is missing."""
    return F.concat(
        as_column(year).cast("string"), F.lit(" - "), blank_to_null(category)
    )


def stratum_key(indicators: Iterable[Column | str]) -> Column:
    """Concatenate 0/1 indicator columns into a stratification key, such as '00100'."""
    return F.concat(
        *[as_column(flag).cast("int").cast("string") for flag in indicators]
    )

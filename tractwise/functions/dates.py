"""Parsing of the M/D/YYYY dates used in the source data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions.columns import as_column
from tractwise.functions.text import matches_whole

_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_ALWAYS_VALID_DATE_PATTERN = (
    r"(?:0?[1-9]|1[0-2])/(?:1[0-9]|2[0-8]|0?[1-9])/(?!0000)[0-9]{4}"
)


def parse_date(text: Column | str) -> Column:
    """Parse an M/D/YYYY date (leading zeros optional, no surrounding text); null if invalid.

    The parts are reordered into ISO format and cast. This is faster than parsing with a format
    pattern, and the session's time parser policy cannot turn an invalid date into an error.
    """
    text = as_column(text)
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    iso_date = F.concat(year_digits(text), F.lit("-"), month_day)
    return F.when(matches_whole(text, _DATE_PATTERN), iso_date.try_cast("date"))


def is_date(text: Column | str) -> Column:
    """Check whether :func:`parse_date` accepts the text. Days 1-28 take a regex-only fast path."""
    return (
        matches_whole(text, _ALWAYS_VALID_DATE_PATTERN) | parse_date(text).isNotNull()
    )


def parse_year(text: Column | str) -> Column:
    """Return the year of an M/D/YYYY date, or null if the date is invalid."""
    return F.year(parse_date(text))


def year_digits(text: Column | str) -> Column:
    """Return the last four characters (the year) of an M/D/YYYY string without validating it."""
    return F.substring(as_column(text), -4, 4)

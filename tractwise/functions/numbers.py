"""Numeric parsing and arithmetic helpers.

Strings are validated with a regex before casting, because Spark's casts also accept values such as
'NaN', 'Infinity' and '1d' that are invalid in these sources. Surrounding spaces are ignored.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions.columns import as_column
from tractwise.functions.text import matches_whole

# Allow at most 308 significant digits before the decimal point so the double is always finite.
DECIMAL_PATTERN = r" *[+-]?(?=\.?[0-9])0*+[0-9]{0,308}+(?:\.[0-9]*+)? *"
INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_COUNT_PATTERN = r" *[0-9]{1,9} *"


def is_decimal(text: Column | str) -> Column:
    """Check whether the text is a finite decimal number with an optional sign and fraction."""
    return matches_whole(text, DECIMAL_PATTERN)


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string as a double; null if invalid."""
    return F.when(is_decimal(text), as_column(text).try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed digits as a 32-bit integer; null if invalid or on overflow."""
    return F.when(matches_whole(text, INTEGER_PATTERN), as_column(text).try_cast("int"))


def parse_count(text: Column | str) -> Column:
    """Parse one to nine unsigned digits as an integer; null if invalid."""
    return F.when(matches_whole(text, _COUNT_PATTERN), as_column(text).try_cast("int"))


def nan_to_null(number: Column | str) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return F.nanvl(as_column(number).cast("double"), F.lit(None))


def as_doubles(columns: Iterable[Column | str]) -> Column:
    """Combine numeric columns of any type into an array of doubles."""
    return F.array(*map(as_column, columns)).cast("array<double>")


def per_thousand(count: Column | str, population: Column | str) -> Column:
    """Compute the rate per 1,000 residents; null unless the population is positive."""
    population = as_column(population)
    return F.when(population > 0, 1000.0 * as_column(count) / population)


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate to a weighted mean, ignoring rows with a missing value or no positive weight."""
    value = nan_to_null(value)
    weight = as_column(weight)
    valid_weight = F.when((weight > 0) & value.isNotNull(), weight)
    return F.sum(valid_weight * value) / F.sum(valid_weight)

"""Filtering of dated events by year range."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tractwise.functions import as_column, is_date, year_digits


@dataclass(frozen=True)
class YearSpan:
    """Inclusive range of calendar years from ``first`` to ``last``; open-ended by default."""

    first: int
    last: int = 9999

    def holds(self, year: Column | str) -> Column:
        return as_column(year).between(self.first, self.last)

    def relative(self, year: Column | str) -> Column:
        """Return the year's offset from ``last``, to align sources that end in different years."""
        return as_column(year) - self.last


def filter_by_year_span(
    events_df: DataFrame, date_col: str, span: YearSpan
) -> DataFrame:
    """Keep events with a valid M/D/YYYY date string within ``span`` and add a ``year`` column.

    The cheap year comparison runs first, so only dates within the span are fully validated.
    """
    year_str = year_digits(date_col)
    in_span = year_str.between(f"{span.first:04d}", f"{span.last:04d}")
    return events_df.filter(in_span & is_date(date_col)).withColumn(
        "year", year_str.try_cast("int")
    )

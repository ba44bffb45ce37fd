"""Constants and table loaders for the city datasets, shared across jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.operators.periods import YearSpan
from tractwise.sources.schemas import CRIME, EVICTIONS, Source
from tractwise.sources.tables import read_table

# Loads a source as a DataFrame, from either Parquet files or the catalog.
TableLoader = Callable[[Source], DataFrame]


@dataclass(frozen=True)
class EventSource:
    """A source of geolocated events, with its date column and five-year panel range."""

    source: Source
    date: str
    years: YearSpan


EVICTION_EVENTS = EventSource(EVICTIONS, "executed_date", YearSpan(2018, 2022))
COMPLAINT_EVENTS = EventSource(CRIME, "cmplnt_fr_dt", YearSpan(2017, 2021))
COHORT_YEARS = YearSpan(2002, 2006)

# The panel aligns its three sources by treating each source's last year as relative year 0.
RELATIVE_YEARS = [-4, -3, -2, -1, 0]

# Counts by calendar year and offence level start in the panel's first year, with no upper bound.
LABELLED_COMPLAINT_YEARS = YearSpan(COMPLAINT_EVENTS.years.first)

BOROUGHS = ["bronx", "brooklyn", "manhattan", "queens", "staten island"]
OFFENCE_LEVELS = ["FELONY", "MISDEMEANOR", "VIOLATION"]

# The tract code is the prefix of a block code.
TRACT_CODE_LENGTH = 11

# Placeholder for values suppressed in the school statistics because of small group sizes.
SUPPRESSED_MARKER = "s"

LABEL = "childpoverty"
SEED = 1699


def make_parquet_loader(spark: SparkSession, data_dir: str) -> TableLoader:
    """Return a loader that reads the Parquet input tables from ``data_dir``."""
    return partial(read_table, spark, data_dir)


def override_complaints(loader: TableLoader, complaints_df: DataFrame) -> TableLoader:
    """Wrap ``loader`` so that it returns ``complaints_df`` for the ``CRIME`` source."""
    return lambda source: complaints_df if source is CRIME else loader(source)

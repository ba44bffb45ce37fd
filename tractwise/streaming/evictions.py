"""Streaming jobs for eviction data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.spatial import POINT_COLUMNS
from tractwise.plans.city import EVICTION_EVENTS
from tractwise.plans.tracts import evictions_by_tract_year, build_tract_index
from tractwise.sources.schemas import EVICTIONS
from tractwise.sources.tables import read_table_stream
from tractwise.storage import resolve_work_dir
from tractwise.streaming.sinks import upsert_stream


def add_tract_years(counts: DataFrame) -> DataFrame:
    """Sum existing and new eviction counts by census tract and year."""
    total = F.sum("annual_evictions_x_census_tract").alias(
        "annual_evictions_x_census_tract"
    )
    return counts.groupBy("census_tract", "year").agg(total)


def stream_tract_year_evictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Spatially join new evictions to static tract bounding boxes and update the annual counts."""
    output_dir = f"{resolve_work_dir(spark, 'stream', work_dir)}/tract_year_evictions"
    evictions = read_table_stream(spark, data_dir, EVICTIONS).select(
        EVICTION_EVENTS.date, *POINT_COLUMNS
    )
    count_evictions = partial(
        evictions_by_tract_year, tracts=build_tract_index(spark, data_dir)
    )
    return upsert_stream(
        evictions,
        count_evictions,
        ["census_tract", "year"],
        add_tract_years,
        output_dir,
    )

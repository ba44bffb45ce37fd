"""Analytics base tables (ABTs): census tracts joined with eviction, complaint and school data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.frames import ensure_min_partitions
from tractwise.operators.joins import join_all, lookup_join
from tractwise.operators.spatial import count_by_point
from tractwise.plans.boroughs import (
    borough_complaint_pivot,
    borough_eviction_pivot,
    build_year_panel,
)
from tractwise.plans.city import TableLoader, make_parquet_loader, override_complaints
from tractwise.plans.ingest import sample_complaints
from tractwise.plans.records import labelled_tracts, get_labelled_tracts
from tractwise.plans.schools import borough_outcome_pivot
from tractwise.plans.tracts import complaint_pivot, eviction_pivot, build_tract_index
from tractwise.sources.schemas import (
    CENSUS,
    CENSUS_MEASURES,
    CRIME,
    EVICTIONS,
    GRAD_OUTCOMES,
    HS_INFO,
)
from tractwise.sources.tables import read_table
from tractwise.threads import run_concurrently

# Composite key of the panel base table.
ROW_KEY = ["census_tract", "relative_data_year", "complaint_type"]

# Source tables of the panel base table.
PANEL_SOURCES = (CENSUS, CRIME, EVICTIONS, GRAD_OUTCOMES, HS_INFO)


def join_tracts_to_panel(tracts: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Join tracts to the panel on borough, giving one row per tract, year and offence level."""
    joined_df = lookup_join(ensure_min_partitions(tracts), panel_df, ["borough"])
    return joined_df.select("census_tract", *panel_df.columns, *CENSUS_MEASURES)


def build_panel_base_table(loader: TableLoader) -> DataFrame:
    """Build the base table by joining labelled tracts to the borough panel."""
    return join_tracts_to_panel(
        get_labelled_tracts(loader(CENSUS)), build_year_panel(loader)
    )


def abt_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling base table: labelled tracts joined to their borough's five-year panel."""
    return build_panel_base_table(make_parquet_loader(spark, data_dir))


def abt_sampled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel base table using unscaled complaint counts from the 2% sample."""
    loader = override_complaints(
        make_parquet_loader(spark, data_dir), sample_complaints(spark, data_dir)
    )
    return build_panel_base_table(loader)


def abt_eviction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tract with the all-time eviction count in its bounding box, or null if none."""
    point_counts_df = count_by_point(read_table(spark, data_dir, EVICTIONS))
    totals_df = (
        build_tract_index(spark, data_dir)
        .totals(point_counts_df)
        .withColumnsRenamed(
            {"census_tract": "blockcode", "count": "eviction_count_x_lat_long"}
        )
    )
    return (
        read_table(spark, data_dir, CENSUS)
        .drop("county", "incomeerr", "incomepercap", "incomepercaperr")
        .join(totals_df, F.col("censustract") == F.col("blockcode"), "left")
        .orderBy("censustract")
    )


def abt_borough_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labelled tracts to borough evictions, complaints and school outcomes pivoted by year."""
    pivot_dfs = [
        borough_eviction_pivot(spark, data_dir),
        borough_complaint_pivot(spark, data_dir),
        borough_outcome_pivot(spark, data_dir),
    ]
    return _with_borough_columns(
        labelled_tracts(spark, data_dir), join_all(pivot_dfs, ["borough"])
    )


def abt_tract_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labelled tracts to their yearly evictions and complaints, and borough school outcomes.

    Years without events are 0. A tract with no events at all is null for every year, because its
    bounding box may be missing.
    """
    tract_index = build_tract_index(spark, data_dir)
    pivot_dfs = run_concurrently(
        spark,
        lambda pivot_fn: pivot_fn(tract_index),
        [
            partial(eviction_pivot, read_table(spark, data_dir, EVICTIONS)),
            partial(complaint_pivot, read_table(spark, data_dir, CRIME)),
        ],
    )
    tracts_df = join_all(
        [labelled_tracts(spark, data_dir), *pivot_dfs], ["census_tract"], "left"
    )
    return _with_borough_columns(tracts_df, borough_outcome_pivot(spark, data_dir))


def _with_borough_columns(tracts: DataFrame, boroughs_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(tracts, boroughs_df, ["borough"])
    return joined_df.select(*tracts.columns, *boroughs_df.drop("borough").columns)

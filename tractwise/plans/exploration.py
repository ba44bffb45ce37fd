"""Exploratory analysis: summary statistics and correlations of the measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.correlation import grouped_correlations, pairwise_correlations
from tractwise.operators.frames import create_local_df
from tractwise.operators.statistics import unpivot_values, summarize
from tractwise.plans.base_tables import ROW_KEY
from tractwise.plans.encoding import build_encoded_table
from tractwise.plans.records import clean_tracts
from tractwise.plans.tracts import tract_event_rates
from tractwise.sources.schemas import CENSUS, CENSUS_MEASURES
from tractwise.sources.tables import read_table
from tractwise.storage import materialize

RATE_COLUMNS = ["evictions_per_1000", "complaints_per_1000"]


def census_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles of each census measure per borough."""
    tracts_df = clean_tracts(read_table(spark, data_dir, CENSUS))
    summary_df = summarize(tracts_df, CENSUS_MEASURES, by=["borough"])
    return summary_df.withColumnRenamed("column_name", "measure")


def demographic_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each census measure with eviction and complaint rates (Pearson and Spearman)."""
    rates_df = tract_event_rates(spark, data_dir).select("census_tract", *RATE_COLUMNS)
    tracts_df = materialize(
        clean_tracts(read_table(spark, data_dir, CENSUS)).join(rates_df, "census_tract")
    )
    value_pairs_df = unpivot_values(
        tracts_df, CENSUS_MEASURES, keep=RATE_COLUMNS
    ).select(
        "index",
        "value",
        F.posexplode(F.array(*RATE_COLUMNS)).alias("rate_index", "rate"),
    )
    pair_key = ["index", "rate_index"]
    column_pairs_df = create_local_df(
        spark,
        [
            (index, rate_index, measure, rate)
            for index, measure in enumerate(CENSUS_MEASURES)
            for rate_index, rate in enumerate(RATE_COLUMNS)
        ],
        "index int, rate_index int, measure string, indicator string",
    )
    correlations_df = grouped_correlations(value_pairs_df, pair_key, "value", "rate")
    return column_pairs_df.join(correlations_df, pair_key, "left").select(
        "measure",
        "indicator",
        F.coalesce("row_count", F.lit(0)).alias("tract_count"),
        "correlation",
        "rank_correlation",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all non-key columns of the encoded table to detect collinearity and leakage."""
    numeric_df = build_encoded_table(spark, data_dir).drop(*ROW_KEY)
    return pairwise_correlations(numeric_df, numeric_df.columns)

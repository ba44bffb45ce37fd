"""Borough-level eviction and complaint aggregations, and the five-year panel built from them.

Borough names are lower-cased before grouping, because casing differs between sources.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import (
    blank_to_null,
    fold_case,
    has_text,
    parse_count,
    per_thousand,
    period_label,
    weighted_mean,
)
from tractwise.operators.frames import union_all
from tractwise.operators.joins import join_all, lookup_join
from tractwise.operators.periods import YearSpan, filter_by_year_span
from tractwise.operators.reshape import pivot_sum
from tractwise.operators.spatial import POINT_COLUMNS, filter_valid_coordinates
from tractwise.plans.city import (
    COMPLAINT_EVENTS,
    EVICTION_EVENTS,
    LABELLED_COMPLAINT_YEARS,
    RELATIVE_YEARS,
    EventSource,
    TableLoader,
    make_parquet_loader,
)
from tractwise.plans.ingest import sample_complaints
from tractwise.plans.schools import aggregate_outcomes_by_cohort
from tractwise.sources.schemas import CENSUS, CRIME, EVICTIONS, JOBS
from tractwise.sources.tables import read_table
from tractwise.storage import materialize

BOROUGH_YEAR_KEY = ["borough", "relative_data_year"]

# The theta sketch is exact up to 2**14 distinct locations, with about 0.8% error above that.
_SKETCH_SIZE_LOG2 = 14


def count_evictions_by_year(evictions_df: DataFrame) -> DataFrame:
    """Count evictions per borough and relative year, within the panel's five years."""
    return (
        _filter_to_panel_years(evictions_df, EVICTION_EVENTS)
        .groupBy(*BOROUGH_YEAR_KEY)
        .agg(F.count("*").alias("annual_evictions_x_borough"))
    )


def count_complaints_by_year(complaints_df: DataFrame) -> DataFrame:
    """Count complaints per borough, relative year and offence level; supports streaming input."""
    return (
        _filter_to_panel_years(complaints_df, COMPLAINT_EVENTS)
        .groupBy(*BOROUGH_YEAR_KEY, blank_to_null("law_cat_cd").alias("complaint_type"))
        .agg(F.count("*").alias("annual_complaint_counts"))
    )


def label_complaints(complaints_df: DataFrame) -> DataFrame:
    """Filter to complaints since 2017 and add ``year_w_complaint`` (year and offence level)."""
    dated_df = filter_by_year_span(
        complaints_df, COMPLAINT_EVENTS.date, LABELLED_COMPLAINT_YEARS
    )
    return dated_df.withColumn("year_w_complaint", period_label("year", "law_cat_cd"))


def build_year_panel(loader: TableLoader) -> DataFrame:
    """Inner-join eviction, complaint and school aggregates on borough and relative year."""
    aggregate_dfs = [
        count_evictions_by_year(loader(EVICTIONS)),
        count_complaints_by_year(loader(CRIME)),
        aggregate_outcomes_by_cohort(loader),
    ]
    return join_all(aggregate_dfs, BOROUGH_YEAR_KEY)


def borough_year_evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evictions per borough and year from 2018 to 2022."""
    return count_evictions_by_year(read_table(spark, data_dir, EVICTIONS))


def borough_year_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per borough, offence level and year from 2017 to 2021."""
    return count_complaints_by_year(read_table(spark, data_dir, CRIME))


def sampled_complaint_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unscaled yearly complaint counts from the 2% sample."""
    return count_complaints_by_year(sample_complaints(spark, data_dir))


def borough_label_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints since 2017 per borough and label, such as '2019 - FELONY'."""
    return (
        label_complaints(read_table(spark, data_dir, CRIME))
        .groupBy(fold_case("borough").alias("borough"), "year_w_complaint")
        .agg(F.count("*").alias("annual_complaint_counts"))
    )


def borough_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evictions, complaints and school outcomes for borough-years present in all three."""
    return build_year_panel(make_parquet_loader(spark, data_dir))


def borough_eviction_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot eviction counts to one row per borough and one column per relative year."""
    return pivot_sum(
        borough_year_evictions(spark, data_dir),
        "borough",
        "relative_data_year",
        {"annual_evictions_x_borough": "evictions"},
        RELATIVE_YEARS,
    )


def borough_complaint_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot complaint counts to one row per borough and one column per observed year and level."""
    return pivot_sum(
        borough_label_complaints(spark, data_dir),
        "borough",
        "year_w_complaint",
        {"annual_complaint_counts": "complaints"},
    )


def borough_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize population, poverty, five-year event rates and school dropouts per borough."""
    loader = make_parquet_loader(spark, data_dir)
    demographics_df = (
        loader(CENSUS)
        .filter(has_text("borough"))
        .groupBy(fold_case("borough").alias("borough"))
        .agg(
            F.count("*").alias("tracts"),
            F.sum(F.coalesce("totalpop", F.lit(0))).alias("population"),
            weighted_mean("childpoverty", "totalpop").alias("childpoverty"),
            weighted_mean("unemployment", "totalpop").alias("unemployment"),
        )
    )
    total_dfs = [
        count_evictions_by_year(loader(EVICTIONS))
        .groupBy("borough")
        .agg(F.sum("annual_evictions_x_borough").alias("evictions")),
        count_complaints_by_year(loader(CRIME))
        .groupBy("borough")
        .agg(F.sum("annual_complaint_counts").alias("complaints")),
        aggregate_outcomes_by_cohort(loader)
        .groupBy("borough")
        .agg(
            F.sum("annual_dropped_out_n").alias("dropouts"),
            F.sum("annual_grad_n").alias("graduates"),
        ),
    ]
    return (
        join_all([demographics_df, *total_dfs], ["borough"], "left")
        .fillna(0, ["evictions", "complaints", "dropouts", "graduates"])
        .withColumns(
            {
                "evictions_per_1000": per_thousand("evictions", "population"),
                "complaints_per_1000": per_thousand("complaints", "population"),
                "dropout_share": F.try_divide(
                    "dropouts", F.col("dropouts") + F.col("graduates")
                ),
            }
        )
        .drop("dropouts", "graduates")
    )


def borough_job_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return public job openings per borough, with poverty, unemployment, complaints and dropouts.

    Postings are deduplicated by job ID. Each job is assigned to the alphabetically first borough
    that matches the last comma-separated field of one of its work locations. Unmatched jobs are
    grouped under a null borough.
    """
    profile_df = materialize(borough_profile(spark, data_dir))
    location_suffix = F.lower(F.trim(F.substring_index("work_location", ",", -1)))
    postings_df = read_table(spark, data_dir, JOBS).select(
        "job_id",
        location_suffix.alias("place"),
        parse_count("num_of_positions").alias("openings"),
    )
    borough_lookup_df = profile_df.select(F.col("borough").alias("place"), "borough")
    openings_df = (
        lookup_join(postings_df, borough_lookup_df, ["place"], "left")
        .groupBy("job_id")
        .agg(F.min("borough").alias("borough"), F.max("openings").alias("openings"))
        .groupBy("borough")
        .agg(F.count("*").alias("distinct_jobs"), F.sum("openings").alias("openings"))
    )
    return (
        profile_df.join(openings_df, "borough", "full")
        .fillna(0, ["distinct_jobs", "openings"])
        .select(
            "borough",
            "distinct_jobs",
            "openings",
            "population",
            per_thousand("openings", "population").alias("openings_per_1000"),
            "childpoverty",
            "unemployment",
            "complaints_per_1000",
            "dropout_share",
        )
    )


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct event locations per source, borough and year."""

    def estimate_distinct_locations(event_source: EventSource) -> DataFrame:
        events_df = read_table(spark, data_dir, event_source.source)
        sketch = F.theta_sketch_agg(F.xxhash64(*POINT_COLUMNS), _SKETCH_SIZE_LOG2)
        return (
            filter_valid_coordinates(
                filter_by_year_span(events_df, event_source.date, YearSpan(1))
            )
            .groupBy(fold_case("borough").alias("borough"), "year")
            .agg(
                F.count("*").alias("row_count"),
                F.theta_sketch_estimate(sketch).alias("approx_locations"),
            )
            .select(F.lit(event_source.source.name).alias("source"), "*")
        )

    return union_all(
        map(estimate_distinct_locations, [COMPLAINT_EVENTS, EVICTION_EVENTS])
    )


def _filter_to_panel_years(df: DataFrame, event_source: EventSource) -> DataFrame:
    return filter_by_year_span(df, event_source.date, event_source.years).withColumns(
        {
            "borough": fold_case("borough"),
            "relative_data_year": event_source.years.relative("year"),
        }
    )

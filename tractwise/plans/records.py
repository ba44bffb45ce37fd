"""Row-level views of the sources: filtered, typed or joined, but not yet aggregated by area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tractwise.functions import (
    blank_to_null,
    fold_case,
    has_text,
    nan_to_null,
    parse_count,
    parse_date,
    parse_decimal,
    parse_year,
)
from tractwise.operators.joins import lookup_join
from tractwise.plans.city import EVICTION_EVENTS, LABEL
from tractwise.plans.ingest import is_housing_agency
from tractwise.sources.schemas import (
    CENSUS,
    CENSUS_MEASURES,
    EVICTIONS,
    GRAD_OUTCOMES,
    HS_INFO,
    JOBS,
)
from tractwise.sources.tables import read_table

PREVIEW_ROWS = 100


def clean_tracts(census: DataFrame) -> DataFrame:
    """Normalize the join keys (``census_tract``, lower-case borough) and replace NaN with null."""
    measures = [
        (
            nan_to_null(name).alias(name)
            if CENSUS.schema[name].dataType == DoubleType()
            else name
        )
        for name in CENSUS_MEASURES
    ]
    return census.select(
        F.col("censustract").alias("census_tract"),
        fold_case("borough").alias("borough"),
        *measures
    )


def get_labelled_tracts(census: DataFrame) -> DataFrame:
    """Apply :func:`clean_tracts` to rows whose label is neither null nor NaN; 0 is a valid label."""
    return clean_tracts(census.filter(F.col(LABEL).isNotNull() & ~F.isnan(LABEL)))


def labelled_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census tracts with a child poverty label, cleaned for joining on borough."""
    return get_labelled_tracts(read_table(spark, data_dir, CENSUS))


def housing_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job postings whose agency name contains 'HOUSING' (case-sensitive)."""
    return read_table(spark, data_dir, JOBS).filter(is_housing_agency())


def eviction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of up to 100 arbitrary evictions with a non-blank execution date."""
    evictions = read_table(spark, data_dir, EVICTIONS)
    return evictions.filter(has_text("executed_date")).limit(PREVIEW_ROWS)


def typed_evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse eviction dates and coordinates, flagging rows where a non-blank value fails to parse."""
    parsed_df = read_table(spark, data_dir, EVICTIONS).select(
        "court_index_number",
        "docket_number",
        fold_case("borough").alias("borough"),
        parse_date("executed_date").alias("executed_on"),
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
        F.struct("executed_date", "latitude", "longitude").alias("text"),
    )
    has_parse_error = (
        (has_text(F.col("text.executed_date")) & F.col("executed_on").isNull())
        | (has_text(F.col("text.latitude")) & F.col("latitude").isNull())
        | (has_text(F.col("text.longitude")) & F.col("longitude").isNull())
    )
    year = F.year("executed_on")
    return parsed_df.select(
        "court_index_number",
        "docket_number",
        "borough",
        "executed_on",
        year.alias("year"),
        EVICTION_EVENTS.years.relative(year).alias("relative_data_year"),
        "latitude",
        "longitude",
        has_parse_error.alias("has_unreadable"),
    )


def outcomes_with_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich graduation outcomes with the school's borough, tract and building, sorted by tract."""
    outcomes = read_table(spark, data_dir, GRAD_OUTCOMES).select(
        "dbn", "school_name", "cohort", "total_grads_n", "dropped_out_n"
    )
    schools = (
        read_table(spark, data_dir, HS_INFO)
        .filter(has_text("census_tract"))
        .select("dbn", "borough", "census_tract", "bin")
    )
    # Salt the sort key with the input partition ID so range partitioning can split a skewed tract.
    return (
        lookup_join(outcomes, schools, ["dbn"])
        .withColumn("_origin", F.spark_partition_id())
        .orderBy("census_tract", "_origin")
        .drop("_origin")
    )


def agency_job_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings, jobs and openings per agency and year, deduplicating jobs by ``job_id``."""
    per_job = (
        read_table(spark, data_dir, JOBS)
        .groupBy(
            blank_to_null("agency").alias("agency"),
            parse_year("posting_date").alias("posting_year"),
            "job_id",
        )
        .agg(
            F.count("*").alias("postings"),
            F.max(parse_count("num_of_positions")).alias("openings"),
        )
    )
    return per_job.groupBy("agency", "posting_year").agg(
        F.sum("postings").alias("postings"),
        F.count("*").alias("distinct_jobs"),
        F.sum(F.coalesce("openings", F.lit(0))).alias("openings"),
    )

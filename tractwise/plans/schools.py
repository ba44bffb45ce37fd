"""Graduate and dropout totals aggregated by school location.

The totals sum over all demographic groups, which overlap, so they are suitable for comparing areas
but are not distinct student counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import (
    blank_to_null,
    fold_case,
    has_text,
    parse_decimal,
    parse_integer,
)
from tractwise.operators.reshape import pivot_sum
from tractwise.plans.city import (
    COHORT_YEARS,
    RELATIVE_YEARS,
    SUPPRESSED_MARKER,
    TableLoader,
    make_parquet_loader,
)
from tractwise.sources.schemas import GRAD_OUTCOMES, HS_INFO

# Maps each output column to the source string column that is parsed and summed.
_OUTCOME_SUM_COLUMNS = {
    "annual_grad_n": "total_grads_n",
    "annual_dropped_out_n": "dropped_out_n",
}


def has_graduate_count() -> Column:
    """Match outcomes whose graduate count is neither missing nor suppressed."""
    return has_text("total_grads_n") & (F.col("total_grads_n") != SUPPRESSED_MARKER)


def aggregate_outcomes_by_cohort(load_source: TableLoader) -> DataFrame:
    """Sum graduates and dropouts per borough and relative year for schools in the directory."""
    cohort = parse_integer("cohort")
    outcomes = (
        load_source(GRAD_OUTCOMES)
        .filter(COHORT_YEARS.holds(cohort))
        .withColumn("relative_data_year", COHORT_YEARS.relative(cohort))
    )
    schools = (
        load_source(HS_INFO)
        .filter(has_text("borough"))
        .select("dbn", fold_case("borough").alias("borough"))
    )
    per_school = _aggregate_by_school(outcomes, ["relative_data_year"]).join(
        schools, "dbn"
    )
    return _aggregate_by_area(per_school, ["borough", "relative_data_year"])


def borough_cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum graduates and dropouts per borough for each cohort from 2002 to 2006."""
    return aggregate_outcomes_by_cohort(make_parquet_loader(spark, data_dir))


def borough_outcome_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot dropouts and graduates to one row per borough and one column per measure and cohort."""
    measures = {name: name for name in sorted(_OUTCOME_SUM_COLUMNS)}
    cohort_outcomes = borough_cohort_outcomes(spark, data_dir)
    return pivot_sum(
        cohort_outcomes, "borough", "relative_data_year", measures, RELATIVE_YEARS
    )


def school_tract_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum graduates and dropouts of all cohorts per tract, using null where the tract is unknown."""
    load_source = make_parquet_loader(spark, data_dir)
    schools = load_source(HS_INFO).select(
        "dbn", blank_to_null("census_tract").alias("census_tract")
    )
    per_school = _aggregate_by_school(load_source(GRAD_OUTCOMES)).join(
        schools, "dbn", "left"
    )
    return _aggregate_by_area(per_school, ["census_tract"])


def _aggregate_by_school(
    outcomes: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate per school so the join sees only a few rows per key, regardless of skew."""
    sums = [
        F.sum(parse_decimal(source_column)).alias(name)
        for name, source_column in _OUTCOME_SUM_COLUMNS.items()
    ]
    return (
        outcomes.filter(has_graduate_count()).groupBy("dbn", *group_columns).agg(*sums)
    )


def _aggregate_by_area(
    per_school: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    return per_school.groupBy(*group_columns).agg(
        *[F.sum(name).alias(name) for name in _OUTCOME_SUM_COLUMNS]
    )

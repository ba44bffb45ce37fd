"""Data-quality reports on the raw sources and base tables. These audits never remove data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import has_text, parse_integer, parse_year
from tractwise.operators.frames import union_all
from tractwise.operators.profiling import (
    profile_in_column_batches,
    is_sparse,
    profile_duplicate_keys,
    missing_counts,
    count_missingness_patterns,
)
from tractwise.plans.base_tables import (
    ROW_KEY,
    abt_borough_wide,
    abt_panel,
    abt_tract_wide,
)
from tractwise.plans.city import (
    COHORT_YEARS,
    COMPLAINT_EVENTS,
    EVICTION_EVENTS,
    LABEL,
    SUPPRESSED_MARKER,
    EventSource,
    TableLoader,
    make_parquet_loader,
)
from tractwise.plans.encoding import build_encoded_table
from tractwise.plans.schools import has_graduate_count
from tractwise.sources.schemas import (
    CRIME,
    EVICTIONS,
    GRAD_OUTCOMES,
    HS_INFO,
    JOBS,
    RAW_SOURCES,
)
from tractwise.sources.tables import read_table
from tractwise.threads import run_concurrently

# The expected unique key of each event source.
ASSUMED_KEYS = [
    (CRIME, ["cmplnt_num"]),
    (EVICTIONS, ["court_index_number", "docket_number"]),
    (GRAD_OUTCOMES, ["dbn", "cohort", "demographic"]),
    (JOBS, ["job_id", "posting_type"]),
]


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and suppression markers in each column of the seven raw tables."""
    markers = {"empty_count": "", "suppressed_count": SUPPRESSED_MARKER}
    count_missing = partial(missing_counts, markers=markers)
    profiles_df = union_all(
        _prepend_labels(
            profile_in_column_batches(
                read_table(spark, data_dir, source), count_missing
            ),
            table_name=source.name,
        )
        for source in RAW_SOURCES
    )
    missing_count = (
        F.col("null_count") + F.col("empty_count") + F.col("suppressed_count")
    )
    return profiles_df.select(
        "table_name",
        "column_name",
        "position",
        "data_type",
        "row_count",
        "null_count",
        *markers,
        is_sparse(missing_count, F.col("row_count")).alias("is_sparse"),
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and keys in each event source, since duplicates inflate the counts."""
    return union_all(
        _prepend_labels(
            profile_duplicate_keys(read_table(spark, data_dir, source), key_cols),
            table_name=source.name,
        )
        for source, key_cols in ASSUMED_KEYS
    )


def panel_input_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows the borough panel uses or drops, by the first matching drop reason."""
    load_table = make_parquet_loader(spark, data_dir)
    return union_all(
        [
            _audit_dropped_events(load_table, EVICTION_EVENTS),
            _audit_dropped_events(load_table, COMPLAINT_EVENTS),
            _audit_dropped_outcomes(load_table),
        ]
    )


def abt_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wide tract table's columns that contain nulls, flagging those over 5% null."""
    null_count = F.col("null_count")
    row_count = F.col("row_count")
    return (
        missing_counts(abt_tract_wide(spark, data_dir))
        .filter(null_count > 0)
        .select(
            "column_name",
            "null_count",
            (null_count / row_count).alias("null_share"),
            is_sparse(null_count, row_count).alias("is_sparse"),
        )
        .orderBy(null_count.desc(), "column_name")
    )


def abt_missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per combination of missing columns in each of three base tables."""
    builders = {
        "abt_borough_wide": abt_borough_wide,
        "abt_tract_wide": abt_tract_wide,
        "abt_panel": abt_panel,
    }

    def count_patterns(table_name: str) -> DataFrame:
        return _prepend_labels(
            count_missingness_patterns(builders[table_name](spark, data_dir)),
            base_table=table_name,
        )

    return union_all(run_concurrently(spark, count_patterns, list(builders)))


def feature_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's data type and its null count before and after median imputation."""
    features_df = build_encoded_table(spark, data_dir).drop(*ROW_KEY, LABEL)
    null_count = F.col("null_count")
    # A median needs only one non-null value, so only all-null columns keep their nulls.
    remaining_nulls = F.when(null_count == F.col("row_count"), null_count).otherwise(0)
    return missing_counts(features_df).select(
        "position",
        "column_name",
        "data_type",
        null_count,
        remaining_nulls.alias("nulls_after_imputation"),
    )


def _prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the table being audited."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def _audit_dropped_events(
    load_table: TableLoader, event_source: EventSource
) -> DataFrame:
    outcome = (
        F.when(~has_text(event_source.date), "missing_date")
        .when(F.col("year").isNull(), "unreadable_date")
        .when(~event_source.years.holds("year"), "outside_years")
        .when(~has_text("borough"), "missing_borough")
        .otherwise("used")
    )
    counts_df = (
        load_table(event_source.source)
        .withColumn("year", parse_year(event_source.date))
        .groupBy(outcome.alias("outcome"))
        .agg(F.count("*").alias("row_count"))
    )
    return _prepend_labels(counts_df, source=event_source.source.name)


def _audit_dropped_outcomes(load_table: TableLoader) -> DataFrame:
    in_cohorts = COHORT_YEARS.holds(parse_integer("cohort")).eqNullSafe(True)
    row_drop_reason = F.when(~has_graduate_count(), "no_count").when(
        ~in_cohorts, "other_cohort"
    )
    school_status = F.when(has_text("borough"), "used").otherwise("missing_borough")
    counts_df = (
        load_table(GRAD_OUTCOMES)
        .groupBy("dbn", row_drop_reason.alias("own_fault"))
        .count()
        .join(
            load_table(HS_INFO).select("dbn", school_status.alias("by_school")),
            "dbn",
            "left",
        )
        .groupBy(
            F.coalesce("own_fault", "by_school", F.lit("unknown_school")).alias(
                "outcome"
            )
        )
        .agg(F.sum("count").alias("row_count"))
    )
    return _prepend_labels(counts_df, source=GRAD_OUTCOMES.name)

"""Streaming jobs for complaint data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import parse_date
from tractwise.plans.boroughs import count_complaints_by_year
from tractwise.sources.schemas import CRIME
from tractwise.sources.tables import read_table_stream
from tractwise.storage import resolve_work_dir
from tractwise.streaming.sinks import write_stream_aggregates, upsert_stream

# Columns retained for each report. They also break ties on the report date, in this order.
_REPORT_DETAIL_COLUMNS = [
    "cmplnt_fr_dt",
    "law_cat_cd",
    "borough",
    "latitude",
    "longitude",
]


def as_reports(complaints: DataFrame) -> DataFrame:
    """Project incoming rows onto the target table schema, each with a ``report_count`` of 1."""
    return complaints.select(
        "cmplnt_num",
        parse_date("rpt_dt").alias("reported_on"),
        *_REPORT_DETAIL_COLUMNS,
        F.lit(1).cast("long").alias("report_count"),
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return each complaint's latest report and total report count, regardless of arrival order."""
    return (
        reports.groupBy("cmplnt_num")
        .agg(
            F.max(F.struct("reported_on", *_REPORT_DETAIL_COLUMNS)).alias("latest"),
            F.sum("report_count").alias("report_count"),
        )
        .select("cmplnt_num", "latest.*", "report_count")
    )


def stream_borough_year_complaints(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update complaint counts by borough, year and offence level."""
    output_dir = (
        f"{resolve_work_dir(spark, 'stream', work_dir)}/borough_year_complaints"
    )
    return write_stream_aggregates(
        count_complaints_by_year(read_table_stream(spark, data_dir, CRIME)), output_dir
    )


def stream_latest_complaints(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest report for each complaint as duplicates and corrections arrive."""
    output_dir = f"{resolve_work_dir(spark, 'stream', work_dir)}/latest_complaints"
    complaints = read_table_stream(spark, data_dir, CRIME)
    reports = complaints.select("cmplnt_num", "rpt_dt", *_REPORT_DETAIL_COLUMNS)
    return upsert_stream(
        reports, as_reports, ["cmplnt_num"], latest_reports, output_dir
    )

"""Parse and validate newly delivered files, and merge them into stored tables."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import matches_whole
from tractwise.operators.joins import lookup_join
from tractwise.plans.boroughs import BOROUGH_YEAR_KEY, count_evictions_by_year
from tractwise.plans.city import TRACT_CODE_LENGTH
from tractwise.plans.ingest import describe_catalog
from tractwise.sources.catalog import Database
from tractwise.sources.delimited import count_fields, parse_lines, read_delimited
from tractwise.sources.landed import (
    MALFORMED_LINE_CLASSES,
    classify_lines,
    filter_data_lines,
    infer_types,
    restore_files,
    with_line_terminators,
)
from tractwise.sources.schemas import (
    CENSUS,
    CRIME,
    DELIVERED_FEEDS,
    EVICTIONS,
    LANDED_LINES,
    Source,
)
from tractwise.sources.tables import read_table
from tractwise.sources.upserts import UpsertTable
from tractwise.sources.versions import VersionedFolder, save_table
from tractwise.storage import glob_paths, materialize, resolve_work_dir
from tractwise.threads import run_concurrently


def parse_eviction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered eviction lines into rows, keeping the readable fields of malformed lines."""
    lines_df = filter_data_lines(read_table(spark, data_dir, LANDED_LINES), EVICTIONS)
    return parse_lines(lines_df, EVICTIONS, keep=["line_id"])


def parse_census_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered census lines into typed rows; unparseable numbers become null."""
    lines_df = filter_data_lines(read_table(spark, data_dir, LANDED_LINES), CENSUS)
    return parse_lines(lines_df, CENSUS, keep=["line_id"])


def load_gzip_complaints(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore the delivered complaint files as gzip files, and read the directory as one table."""
    store = VersionedFolder(
        spark, f"{resolve_work_dir(spark, 'delivery', work_dir)}/complaint_files"
    )
    with store.replacement() as path:
        restore_files(read_table(spark, data_dir, LANDED_LINES), CRIME, path)
    return read_delimited(spark, path, CRIME)


def register_delivered_feeds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str = "deliveries",
) -> DataFrame:
    """Register delivered files as external tables, and return the catalog listing.

    Each feed gets one table per line terminator used by its files, such as ``census_crlf``. Stale
    tables from earlier deliveries are dropped if they no longer have any files.
    """
    landed_df = with_line_terminators(read_table(spark, data_dir, LANDED_LINES))
    store = VersionedFolder(
        spark, f"{resolve_work_dir(spark, 'delivery', work_dir)}/feed_files"
    )
    with store.replacement() as path:

        def restore_feed(source: Source) -> None:
            restore_files(
                landed_df, source, f"{path}/{source.name}", ["line_terminator"]
            )

        run_concurrently(spark, restore_feed, DELIVERED_FEEDS)

    catalog = Database(spark, database)
    table_names = []
    for source, terminator in product(DELIVERED_FEEDS, ("LF", "CRLF")):
        table_name = f"{source.name}_{terminator.lower()}"
        location = f"{path}/{source.name}/line_terminator={terminator}"
        if glob_paths(spark, location):
            catalog.register_delimited(source, location, table_name, terminator)
            table_names.append(table_name)
        else:
            catalog.drop(table_name)
    catalog.require_tables(table_names)
    return describe_catalog(spark, database)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type (bigint, double or string) from all of its delivered values."""
    return infer_types(read_table(spark, data_dir, LANDED_LINES), DELIVERED_FEEDS)


def landed_file_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate each delivered file against its feed's schema, and quarantine malformed lines."""
    lines_df = classify_lines(
        read_table(spark, data_dir, LANDED_LINES), DELIVERED_FEEDS
    )
    line_class = F.col("line_class")
    save_table(
        lines_df.filter(line_class.isin(*MALFORMED_LINE_CLASSES)).withColumnRenamed(
            "line_class", "reason"
        ),
        f"{resolve_work_dir(spark, 'delivery', work_dir)}/quarantine",
    )
    return lines_df.groupBy("feed", "file_name").agg(
        F.bool_or(line_class == "header").alias("header_ok"),
        *[
            F.count_if(line_class == name).alias(f"{name}s")
            for name in ("empty_line", *MALFORMED_LINE_CLASSES, "good_line")
        ],
    )


class EvictionPanel:
    """Incrementally updated eviction counts per borough and year, with a log of applied files.

    Counts and file names are committed atomically, so an interrupted or repeated run cannot apply
    a file twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._store = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self._store.exists()

    def counts(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._store.current()}/counts")

    def applied_files(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._store.current()}/applied_files")

    def create(self, evictions_df: DataFrame) -> None:
        """Initialize the panel from historical evictions."""
        counts_df = count_evictions_by_year(evictions_df).withColumn(
            "added_evictions", F.lit(0).cast("long")
        )
        self._replace(
            counts_df, self._spark.range(0).select(F.lit("").alias("file_name"))
        )

    def add_delivery(self, landed_df: DataFrame) -> None:
        """Merge counts from the landed eviction files, skipping files already applied."""
        files_df = (
            landed_df.filter(F.col("feed") == EVICTIONS.name)
            .select("file_name")
            .distinct()
        )
        applied_files_df = self.applied_files()
        new_files_df = materialize(
            files_df.join(applied_files_df, "file_name", "left_anti")
        )
        if new_files_df.isEmpty():
            return
        lines_df = lookup_join(
            filter_data_lines(landed_df, EVICTIONS),
            new_files_df,
            ["file_name"],
            "left_semi",
        )
        new_counts_df = count_evictions_by_year(
            parse_lines(lines_df, EVICTIONS)
        ).withColumn("added_evictions", F.col("annual_evictions_x_borough"))
        sum_exprs = [
            F.sum(c).alias(c) for c in ("annual_evictions_x_borough", "added_evictions")
        ]
        merged_df = (
            self.counts()
            .unionByName(new_counts_df)
            .groupBy(*BOROUGH_YEAR_KEY)
            .agg(*sum_exprs)
        )
        self._replace(
            merged_df, applied_files_df.unionByName(new_files_df).hint("rebalance")
        )

    def _replace(self, counts_df: DataFrame, applied_files_df: DataFrame) -> None:
        with self._store.replacement() as path:
            counts_df.write.parquet(f"{path}/counts")
            applied_files_df.write.parquet(f"{path}/applied_files")


def eviction_panel_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored borough panel with newly delivered eviction files."""
    panel = EvictionPanel(
        spark, f"{resolve_work_dir(spark, 'delivery', work_dir)}/eviction_panel"
    )
    if not panel.exists():
        panel.create(read_table(spark, data_dir, EVICTIONS))
    panel.add_delivery(read_table(spark, data_dir, LANDED_LINES))
    return panel.counts()


def latest_revisions(tracts: DataFrame) -> DataFrame:
    """Deduplicate by tract, keeping the highest ``line_id``; a null ``line_id`` ranks lowest."""
    non_key_columns = [name for name in tracts.columns if name != "censustract"]
    latest_record = F.max_by(F.struct(*non_key_columns), F.struct("line_id")).alias(
        "latest"
    )
    return (
        tracts.groupBy("censustract")
        .agg(latest_record)
        .select("censustract", "latest.*")
    )


def split_census_revisions(landed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split census lines into parsed valid revisions and rejected lines with their ``reason``."""
    tract_code = F.substring_index("line", CENSUS.separator, 1)
    rejection_reason = F.when(
        count_fields("line", CENSUS.separator) != len(CENSUS.columns),
        "wrong_field_count",
    ).when(
        ~matches_whole(tract_code, f"[0-9]{{{TRACT_CODE_LENGTH}}}"), "bad_tract_code"
    )
    lines_df = filter_data_lines(landed_df, CENSUS).withColumn(
        "reason", rejection_reason
    )
    valid_df = parse_lines(
        lines_df.filter(F.col("reason").isNull()), CENSUS, keep=["line_id"]
    )
    return valid_df.select(*CENSUS.columns, "line_id"), lines_df.filter(
        F.col("reason").isNotNull()
    )


def census_revision_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert delivered census revisions into the stored table, keeping the latest per tract."""
    output_dir = resolve_work_dir(spark, "delivery", work_dir)
    target_table = UpsertTable(
        spark, f"{output_dir}/census", ["censustract"], latest_revisions
    )
    if not target_table.exists():
        census_df = read_table(spark, data_dir, CENSUS)
        target_table.upsert(census_df.withColumn("line_id", F.lit(None).cast("long")))
    revisions_df, rejected_df = split_census_revisions(
        read_table(spark, data_dir, LANDED_LINES)
    )
    save_table(rejected_df, f"{output_dir}/rejected_revisions")
    target_table.upsert(revisions_df)
    return target_table.read()

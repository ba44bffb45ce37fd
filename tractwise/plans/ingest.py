"""Catalog ingestion: register raw sources as text tables and store complaints as Parquet."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tractwise.functions import as_column
from tractwise.operators.frames import create_local_df, union_all
from tractwise.operators.profiling import profile_shape_and_condition, profile_columns
from tractwise.operators.sampling import file_position_key, sample_rows
from tractwise.plans.city import SEED
from tractwise.plans.reports import report
from tractwise.sources import schemas
from tractwise.sources.catalog import (
    DEFAULT_DATABASE,
    Database,
    list_databases,
    write_partitioned,
)
from tractwise.sources.delimited import write_delimited
from tractwise.sources.schemas import CRIME, RAW_SOURCES, Source
from tractwise.sources.tables import read_table
from tractwise.sources.versions import VersionedFolder
from tractwise.storage import resolve_work_dir
from tractwise.threads import run_concurrently

COMPLAINT_TABLE = "crime_partitioned"
COMPLAINT_SAMPLE_TABLE = "crime_sample"
COMPLAINT_PARTITION_COLUMNS = ["law_cat_cd", "borough"]
SAMPLE_FRACTION = 0.02

_CATALOG_LISTING_SCHEMA = (
    "database_name string, table_name string, line_terminator string, position int, "
    "column_name string, data_type string, row_count long, null_count long, total_length long"
)


def is_bronx_misdemeanor() -> Column:
    """Match Bronx misdemeanors case-insensitively, without trimming whitespace."""
    return (F.lower("law_cat_cd") == "misdemeanor") & (F.lower("borough") == "bronx")


def is_housing_agency() -> Column:
    """Match agencies containing 'HOUSING' (case-sensitive), including e.g. 'WAREHOUSING'."""
    return F.col("agency").contains("HOUSING")


def build_probe_conditions() -> dict[str, Column]:
    """Return a predicate per source that matches at least one row if it was parsed correctly."""
    is_known_school = F.col("dbn") == "01M448"
    return {
        schemas.CENSUS.name: F.col("borough") == "Bronx",
        schemas.CENSUS_BLOCK.name: F.lit(True),
        schemas.CRIME.name: is_bronx_misdemeanor(),
        schemas.EVICTIONS.name: F.col("borough") == "BRONX",
        schemas.GRAD_OUTCOMES.name: is_known_school,
        schemas.HS_INFO.name: is_known_school,
        schemas.JOBS.name: is_housing_agency(),
    }


def stage_raw_files(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    sources: Sequence[Source],
    origin: str | None = None,
) -> str:
    """Stage sources as delimited files, replacing any previous ones, and return their directory."""
    with VersionedFolder(spark, folder).replacement(origin=origin) as raw_dir:

        def stage_source(source: Source) -> None:
            write_delimited(
                read_table(spark, data_dir, source), f"{raw_dir}/{source.name}", source
            )

        run_concurrently(spark, stage_source, sources)
    return raw_dir


def register_sources(
    database: Database, raw_dir: str, sources: Sequence[Source]
) -> DataFrame:
    """Register each ``<raw_dir>/<source>`` as a table and return the probe results per table."""
    tables = {
        source.name: database.register_delimited(source, f"{raw_dir}/{source.name}")
        for source in sources
    }
    database.require_tables(tables)
    conditions = build_probe_conditions()
    return union_all(
        profile_shape_and_condition(df, conditions[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def validate_row_counts(
    spark: SparkSession, data_dir: str, sources: Sequence[Source], probes: Iterable[Row]
) -> None:
    """Raise ``RuntimeError`` if a probed table's row count differs from that of its source."""
    counts = run_concurrently(
        spark, lambda source: read_table(spark, data_dir, source).count(), sources
    )
    expected_counts = {source.name: count for source, count in zip(sources, counts)}
    for probe in probes:
        name = probe.table_name
        row_count = probe.row_count
        if row_count != expected_counts[name]:
            raise RuntimeError(
                f"The table {name} has {row_count} rows, but {expected_counts[name]} were staged."
            )


def describe_catalog(spark: SparkSession, pattern: str) -> DataFrame:
    """Return row count, null count and total string length per column in the matching databases."""

    def total_length(field: StructField) -> Column:
        is_string = field.dataType == StringType()
        return F.zeroifnull(
            F.sum(F.length(as_column(field.name)) if is_string else F.lit(0))
        )

    metrics = {
        "null_count": lambda field: F.count_if(as_column(field.name).isNull()),
        "total_length": total_length,
    }
    profiles = [
        profile_columns(database.table(table_name), metrics).withColumns(
            {
                "database_name": F.lit(database.name),
                "table_name": F.lit(table_name),
                "line_terminator": F.lit(database.line_terminator(table_name)),
            }
        )
        for database in (
            Database(spark, name) for name in list_databases(spark, pattern)
        )
        for table_name in database.table_names()
    ]
    return union_all([create_local_df(spark, [], _CATALOG_LISTING_SCHEMA), *profiles])


def write_complaints_table(
    complaints: DataFrame, database: Database, table_name: str, folder: str
) -> DataFrame:
    """Overwrite a complaints table, partitioned by offence level and borough, and return it."""
    with VersionedFolder(
        database.spark, f"{folder}/{table_name}"
    ).replacement() as path:
        write_partitioned(complaints, path, COMPLAINT_PARTITION_COLUMNS)
    table_df = database.register_partitioned(
        table_name, CRIME.schema, path, COMPLAINT_PARTITION_COLUMNS
    )
    database.require_tables([table_name])
    return table_df


def sample_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2% sample, deterministic for the same files. Duplicates are sampled independently."""
    complaints = read_table(spark, data_dir, CRIME)
    return sample_rows(
        complaints, SAMPLE_FRACTION, SEED, ["cmplnt_num", *file_position_key()]
    )


def register_raw_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Register the seven sources as external tables over delimited files, and probe each one."""
    folder = resolve_work_dir(spark, "raw", work_dir)
    raw_dir = stage_raw_files(spark, data_dir, f"{folder}/raw", RAW_SOURCES)
    probes_df = register_sources(Database(spark, database), raw_dir, RAW_SOURCES)
    probe_rows = probes_df.collect()
    validate_row_counts(spark, data_dir, RAW_SOURCES, probe_rows)
    return create_local_df(spark, probe_rows, probes_df.schema)


def catalog_listing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str = DEFAULT_DATABASE,
    pattern: str | None = None,
) -> DataFrame:
    """Register the raw sources, then list and profile every column in the catalog.

    Covers the databases matching ``pattern``, which defaults to ``database``. Use '*' for all.
    """
    register_raw_tables(spark, data_dir, work_dir, database)
    return describe_catalog(spark, pattern or database)


def crime_partitioned_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Convert all complaints to a partitioned Parquet table, and count the rows per partition."""
    complaints_df = _write_all_complaints(spark, data_dir, work_dir, database)
    return complaints_df.groupBy(*COMPLAINT_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count")
    )


def partition_filtered_complaints(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Return Bronx misdemeanors, matched case-insensitively, using partition pruning."""
    return _write_all_complaints(spark, data_dir, work_dir, database).filter(
        is_bronx_misdemeanor()
    )


def crime_sample_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Write a deterministic 2% sample of the complaints to a partitioned table for exploration."""
    folder = resolve_work_dir(spark, "complaints", work_dir)
    db = Database(spark, database)
    sample_df = sample_complaints(spark, data_dir)
    table_df = write_complaints_table(sample_df, db, COMPLAINT_SAMPLE_TABLE, folder)
    report(db.partitions(COMPLAINT_SAMPLE_TABLE), folder, "sample_partitions")
    report(
        profile_shape_and_condition(table_df, is_bronx_misdemeanor()),
        folder,
        "sample_bronx_misdemeanors",
    )
    return table_df


def _write_all_complaints(
    spark: SparkSession, data_dir: str, work_dir: str | None, database: str
) -> DataFrame:
    folder = resolve_work_dir(spark, "complaints", work_dir)
    complaints = read_table(spark, data_dir, CRIME)
    return write_complaints_table(
        complaints, Database(spark, database), COMPLAINT_TABLE, folder
    )

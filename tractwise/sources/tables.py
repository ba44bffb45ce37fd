"""Read input tables, each stored as a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tractwise.settings import STREAM_BATCH_BYTES
from tractwise.sources.schemas import Source
from tractwise.storage import compute_listing_digest


def read_table(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source table, using its declared schema to avoid a schema inference job."""
    return spark.read.schema(source.schema).parquet(f"{data_dir}/{source.name}.parquet")


def compute_tables_digest(
    spark: SparkSession, data_dir: str, sources: Iterable[Source]
) -> str:
    """Compute a digest that changes when the tables' location or any of their files changes."""
    return compute_listing_digest(
        spark, [f"{data_dir}/{source.name}.parquet" for source in sources]
    )


def read_table_stream(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source table as a stream that picks up new files as they are added."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{source.name}.parquet}}"
    return (
        spark.readStream.schema(source.schema)
        .option("maxBytesPerTrigger", STREAM_BATCH_BYTES.get(spark))
        .parquet(pattern)
    )

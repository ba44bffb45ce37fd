"""Exactly-once Parquet sinks.

On restart, Spark may replay the last micro-batch with the same batch ID. Both sinks commit each
batch atomically under its ID, so replays are idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tractwise.operators.frames import create_local_df
from tractwise.sources.upserts import UpsertTable
from tractwise.sources.versions import VersionedFolder, load_table

Transformation = Callable[[DataFrame], DataFrame]


def write_stream_aggregates(aggregated_df: DataFrame, output_dir: str) -> DataFrame:
    """Run a low-cardinality streaming aggregation, writing the full result after every batch."""
    spark = aggregated_df.sparkSession
    table = VersionedFolder(spark, f"{output_dir}/table")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with table.replacement(batch_id) as path:
            batch_df.hint("rebalance").write.parquet(path)

    _process_available_batches(aggregated_df, "complete", write_batch, output_dir)
    if not table.exists():
        return create_local_df(spark, [], aggregated_df.schema)
    return load_table(spark, table.root)


def upsert_stream(
    stream_df: DataFrame,
    transform: Transformation,
    key_columns: Sequence[str],
    merge: Transformation,
    output_dir: str,
) -> DataFrame:
    """Transform each micro-batch and upsert it into a table, for results that grow with the stream.

    The target table is the only state, so nothing has to fit in a state store, and ``transform``
    may use operations that streaming plans don't support. See :class:`UpsertTable` for ``merge``.
    """
    spark = stream_df.sparkSession
    table = UpsertTable(spark, output_dir, key_columns, merge)
    _process_available_batches(
        stream_df,
        "append",
        lambda batch_df, batch_id: table.upsert(transform(batch_df), batch_id),
        output_dir,
    )
    if not table.exists():
        return merge(transform(create_local_df(spark, [], stream_df.schema)))
    return table.read()


def _process_available_batches(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
) -> None:
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

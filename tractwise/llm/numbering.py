"""Prefix sums and unique row hashes for groups too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.scratch import Materializer

BLOCK_BITS = 16


def get_block_id(col_name: str, bits: int = BLOCK_BITS) -> Column:
    """Bucket an integer column into blocks of at most ``2 ** bits`` consecutive values."""
    return F.shiftright(col_name, bits)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    partition_by: Sequence[str],
    block_id: Column,
    order_by: Sequence[str],
    weight: Column,
    levels: int = 1,
) -> DataFrame:
    """Add a column with the sum of ``weight`` over the preceding rows in each row's group.

    ``block_id`` must be non-decreasing in ``order_by`` order, and neither it nor the
    ``partition_by`` columns may be null. Each block of a group is sorted separately, so only the
    block totals are shuffled to a single task. With more ``levels``, those totals are recursively
    summed in blocks as well.
    """

    def exclusive_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return (
            F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - weight
        )

    if levels == 0:
        return df.withColumn(output_col, exclusive_sum(*partition_by))
    block_col = f"_block{levels}"
    total_col = f"_total{levels}"
    offset_col = f"_offset{levels}"
    blocked_df = df.withColumn(block_col, block_id)
    totals_df = blocked_df.groupBy(*partition_by, block_col).agg(
        F.sum(weight).alias(total_col)
    )
    offsets_df = with_exclusive_prefix_sum(
        totals_df,
        offset_col,
        partition_by,
        get_block_id(block_col),
        [block_col],
        F.col(total_col),
        levels - 1,
    )
    return blocked_df.join(offsets_df, [*partition_by, block_col]).select(
        *df.columns,
        (F.col(offset_col) + exclusive_sum(*partition_by, block_col)).alias(output_col),
    )


def with_unique_hash(
    df: DataFrame, output_col: str, key_cols: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Add a uniformly distributed 64-bit hash that differs even between rows with the same key.

    The hash covers the key and the row's occurrence index within that key, so a row with a unique
    key gets the same value regardless of partitioning.
    """
    row_id = F.monotonically_increasing_id()
    keyed_df = materialize(
        df.withColumns({"_key": F.xxhash64(*key_cols), "_row": row_id})
    )
    indexed_df = with_exclusive_prefix_sum(
        keyed_df, "_repeat", ["_key"], get_block_id("_row"), ["_row"], F.lit(1)
    )
    return indexed_df.select(
        *df.columns, F.xxhash64("_key", "_repeat").alias(output_col)
    )

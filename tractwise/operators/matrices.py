"""Sums of small matrices over all rows of a table, such as cross products of its columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_matrix(rows: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix, with nulls as NaN."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def sum_over_batches(
    df: DataFrame,
    array_col: Column,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn(batch)`` over all Arrow batches of ``array_col`` in a single pass.

    Thousands of SQL sums would overwhelm code generation, whereas one matrix product per batch is
    fast. Each task emits one partial sum and Spark adds these element-wise, so only an array of
    the given ``shape`` is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(as_matrix(batch["row"]))
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cell_sums = (
        df.select(array_col.alias("row"))
        .mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return result

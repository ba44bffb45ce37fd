"""Deterministic row sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import uniform_draw


def sample_rows(
    df: DataFrame, fraction: float, seed: int, key: Sequence[Column | str]
) -> DataFrame:
    """Keep each row with probability ``fraction``, in one scan and without a shuffle.

    Sampling is based on a hash of ``key``, so, unlike ``DataFrame.sample``, it selects the same
    rows regardless of cluster size. Rows with the same key are kept or dropped together.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}.")
    return df.filter(uniform_draw(key, seed) < fraction)


def file_position_key() -> list[Column]:
    """Return a key that uniquely identifies each row of a Parquet scan, including duplicates."""
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]

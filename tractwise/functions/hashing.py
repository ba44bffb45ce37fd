"""Row hashing and deterministic pseudo-random numbers.

Random numbers are derived from a row's values rather than its position, so they are stable across
task retries and independent of row order and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.functions.columns import as_column

_DOUBLE_PRECISION_BITS = 53


def row_hash(columns: Sequence[Column | str], seed: int) -> Column:
    """Return a seeded 64-bit hash of the columns.

    Spark's hashes skip nulls, so null flags are added to distinguish ('a', null) from (null, 'a').
    """
    values = [as_column(column) for column in columns]
    return F.xxhash64(F.lit(seed), *values, *map(F.isnull, values))


def row_fingerprint(columns: Sequence[Column | str]) -> Column:
    """Return a 128-bit fingerprint to use instead of a wide row in equality comparisons."""
    return F.struct(
        row_hash(columns, 1).alias("high"), row_hash(columns, 2).alias("low")
    )


def uniform_draw(columns: Sequence[Column | str], seed: int) -> Column:
    """Return a uniform pseudo-random number in [0, 1) determined by the seed and column values."""
    bits = F.shiftrightunsigned(row_hash(columns, seed), 64 - _DOUBLE_PRECISION_BITS)
    return bits / float(2**_DOUBLE_PRECISION_BITS)

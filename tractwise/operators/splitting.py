"""Exact-size random splits that depend only on the row keys and a seed.

Each sampling unit gets a sort key (``_ticket``) from the hash of its key, and splits are assigned
in sort key order. Rather than rank all units, we find the sort key at each split boundary. Hashes
are uniformly distributed, so its position can be estimated to within a few times the square root
of the stratum size, and only nearby keys need sorting. Each row's sort key is then compared with
the boundaries, so the table itself is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.functions import row_hash
from tractwise.operators.frames import collect_bounded, create_local_df

# Limiting the number of strata bounds everything this module collects or broadcasts.
MAX_STRATA = 10_000

# Initial search radius around a boundary's expected position, in multiples of sqrt(stratum size).
# This is at least six standard deviations; if the boundary is still missed, the search is widened.
_REACH = 3.0


def allocate_proportionally(sample_size: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``sample_size`` in proportion to ``sizes`` using the largest remainder method."""
    total = sum(sizes)
    quotas = [divmod(sample_size * size, total) for size in sizes]
    unallocated = sample_size - sum(quotient for quotient, _ in quotas)
    round_up_indices = set(
        sorted(range(len(sizes)), key=lambda i: -quotas[i][1])[:unallocated]
    )
    return [
        quotient + (i in round_up_indices) for i, (quotient, _) in enumerate(quotas)
    ]


def stratified_split(
    df: DataFrame,
    stratum_col: str,
    key: Sequence[str],
    test_fraction: Fraction,
    seed: int,
    grouped: bool = False,
) -> DataFrame:
    """Add a ``split`` column: 'test' for exactly ceil(test_fraction * n) of n units, else 'train'.

    Test units are allocated proportionally across strata. A unit is a row, which ``key`` must
    uniquely identify, or, if ``grouped`` is set, all rows with the same key and stratum.
    """

    def get_test_sizes(sizes: list[int]) -> list[list[int]]:
        return [
            [test_size]
            for test_size in allocate_proportionally(
                math.ceil(test_fraction * sum(sizes)), sizes
            )
        ]

    assigned_df = _assign_splits(
        df, F.col(stratum_col), key, seed, grouped, get_test_sizes
    )
    split = F.when(F.col("_part") == 0, "test").otherwise("train")
    return assigned_df.withColumn("split", split).drop("_part")


def with_folds(
    df: DataFrame, key: Sequence[str], num_folds: int, seed: int, grouped: bool = False
) -> DataFrame:
    """Add a ``fold`` column from 0 to ``num_folds`` - 1. Fold sizes differ by at most one unit."""

    def get_fold_boundaries(sizes: list[int]) -> list[list[int]]:
        return [
            [size * fold // num_folds for fold in range(1, num_folds)] for size in sizes
        ]

    return _assign_splits(
        df, F.lit(0), key, seed, grouped, get_fold_boundaries
    ).withColumnRenamed("_part", "fold")


def _assign_splits(
    df: DataFrame,
    stratum: Column,
    key: Sequence[str],
    seed: int,
    grouped: bool,
    get_boundary_ranks: Callable[[list[int]], list[list[int]]],
) -> DataFrame:
    """Add ``_part``, the split index: the number of boundaries at or below the unit's sort key.

    ``get_boundary_ranks`` takes the stratum sizes and returns, for each stratum, the number of
    units that precede each boundary.
    """
    keyed_df = df.withColumns(
        {
            "_stratum": F.struct(stratum.alias("value")),
            "_ticket": F.struct(row_hash(key, seed).alias("_draw"), *key),
        }
    )
    units_df = keyed_df.select("_stratum", "_ticket")
    if grouped:
        units_df = units_df.distinct()
    strata = collect_bounded(
        units_df.groupBy("_stratum").count().orderBy("_stratum"), MAX_STRATA, "strata"
    )
    ranks = get_boundary_ranks([size for _, size in strata])
    boundaries = [
        (stratum_key.asDict(), size, boundary_index, rank)
        for (stratum_key, size), stratum_ranks in zip(strata, ranks)
        for boundary_index, rank in enumerate(stratum_ranks)
        if rank < size
    ]
    boundary_keys = defaultdict(list)
    for stratum_key, sort_key in _find_split_boundaries(units_df, boundaries):
        boundary_keys[stratum_key].append(sort_key.asDict())
    boundary_keys_df = create_local_df(
        df.sparkSession,
        [
            (stratum_key.asDict(), sort_keys)
            for stratum_key, sort_keys in boundary_keys.items()
        ],
        units_df.select("_stratum", F.array("_ticket").alias("_first_tickets")).schema,
    )

    past_boundary_flags = [
        (F.col("_ticket") >= F.get("_first_tickets", boundary_index))
        .eqNullSafe(True)
        .cast("int")
        for boundary_index in range(max(map(len, ranks), default=0))
    ]
    return (
        keyed_df.join(F.broadcast(boundary_keys_df), "_stratum", "left")
        .withColumn("_part", sum(past_boundary_flags, F.lit(0)))
        .drop("_stratum", "_ticket", "_first_tickets")
    )


def _find_split_boundaries(units_df: DataFrame, boundaries: list[tuple]) -> list[Row]:
    """Return the stratum and sort key at each split boundary.

    Each boundary is a tuple of (stratum, stratum size, boundary index, rank), where the rank is
    the 0-based position of the first unit after the boundary.
    """
    fields = StructType.fromDDL("_size long, _cut int, _rank long")
    boundaries_df = create_local_df(
        units_df.sparkSession,
        boundaries,
        StructType([units_df.schema["_stratum"], *fields]),
    )
    expected_rank = (F.col("_ticket._draw") / 2.0**64 + 0.5) * F.col("_size")
    distance = (expected_rank - F.col("_rank")) / F.sqrt("_size")
    boundary_window = Window.partitionBy("_stratum", "_cut").orderBy("_near")
    search_radius, boundary_rows = _REACH, []
    while len(boundary_rows) < len(boundaries):
        # Sort keys below the search range are counted in a single null group, which sorts first.
        candidate_key = F.when(distance >= -search_radius, F.col("_ticket")).alias(
            "_near"
        )
        boundary_rows = (
            units_df.join(F.broadcast(boundaries_df), "_stratum")
            .filter(distance <= search_radius)
            .groupBy("_stratum", "_cut", "_rank", candidate_key)
            .count()
            .withColumn(
                "_beyond", F.sum("count").over(boundary_window) - F.col("_rank")
            )
            .filter(
                F.col("_near").isNotNull() & F.col("_beyond").between(1, F.col("count"))
            )
            .select("_stratum", "_near")
            .collect()
        )
        search_radius *= 8
    return boundary_rows

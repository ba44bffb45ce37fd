"""Correlations over pairwise-complete rows, i.e. rows where both values are present.

A coefficient is null if there are fewer than two such rows or either column is constant on them.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import nan_to_null
from tractwise.operators.frames import create_local_df
from tractwise.operators.matrices import sum_over_batches
from tractwise.operators.ranking import with_percentile
from tractwise.operators.statistics import unpivot_values

# Coefficients this close to 0 are treated as floating-point noise.
_ZERO_TOLERANCE = 1e-9

# A variance below this fraction of the mean square has lost too much precision to cancellation.
_MIN_RELIABLE_VARIANCE_RATIO = 1e-4


def pearson(x: str, y: str) -> Column:
    """Return an aggregate expression for the Pearson correlation of two non-null columns."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return _clamp_coefficient(
        F.when(_is_non_constant(x) & _is_non_constant(y), coefficient)
    )


def grouped_correlations(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute ``row_count``, ``correlation`` and ``rank_correlation`` (Spearman) for each group.

    Only complete pairs are used. Groups with no complete pair are omitted.
    """
    complete_df = df.select(*by, x, y).dropna()
    ranked_df = with_percentile(
        with_percentile(complete_df, "_x_rank", x, by), "_y_rank", y, by
    )
    return ranked_df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        pearson(x, y).alias("correlation"),
        pearson("_x_rank", "_y_rank").alias("rank_correlation"),
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``correlation`` for every pair ``column_a`` < ``column_b``.

    Two passes cover all pairs: one for the column means and one for the centered cross products.
    Pairs whose complete rows lie too far from those means are numerically unstable and are
    recomputed in a third pass.
    """
    columns = sorted(columns)
    array_col = F.array(*map(nan_to_null, columns))
    stats_df = (
        unpivot_values(df, columns)
        .groupBy("index")
        .agg(F.avg("value"), _is_non_constant("value"))
    )
    means = np.zeros(len(columns))
    has_variance = np.zeros(len(columns), bool)
    for index, mean, is_non_constant in stats_df.dropna().collect():
        means[index], has_variance[index] = mean, is_non_constant

    def compute_cross_products(values: np.ndarray) -> np.ndarray:
        is_present = ~np.isnan(values)
        centered = np.where(is_present, values - means, 0.0)
        mask = is_present.astype(float)
        return np.stack(
            [
                mask.T @ mask,
                centered.T @ mask,
                centered.T**2 @ mask,
                centered.T @ centered,
            ]
        )

    # Entry (a, b) of each matrix aggregates column a over the rows where b is also present.
    shape = (4, len(columns), len(columns))
    counts, sums, squares, products = sum_over_batches(
        df, array_col, compute_cross_products, shape
    )
    with np.errstate(invalid="ignore", divide="ignore"):
        scatter = squares - sums**2 / counts
        coefficients = (products - sums * sums.T / counts) / np.sqrt(
            scatter * scatter.T
        )
    is_stable = scatter > _MIN_RELIABLE_VARIANCE_RATIO * squares

    pairs = list(combinations(range(len(columns)), 2))
    valid_pairs = [
        (a, b)
        for a, b in pairs
        if has_variance[a] and has_variance[b] and counts[a, b] > 1
    ]
    corr_by_pair = {pair: coefficients[pair] for pair in valid_pairs}
    if unstable_pairs := [
        (a, b) for a, b in valid_pairs if not (is_stable[a, b] and is_stable[b, a])
    ]:
        corr_by_pair |= _compute_pair_correlations(df, array_col, unstable_pairs)

    rows = [
        (columns[a], columns[b], int(counts[a, b]), corr_by_pair.get((a, b)))
        for a, b in pairs
    ]
    schema = "column_a string, column_b string, row_count bigint, correlation double"
    result_df = create_local_df(df.sparkSession, rows, schema)
    return result_df.withColumn("correlation", _clamp_coefficient(F.col("correlation")))


def _compute_pair_correlations(
    df: DataFrame, array_col: Column, pairs: Sequence[tuple[int, int]]
) -> dict[tuple[int, int], float | None]:
    """Compute the Pearson correlation for the given pairs of indices into ``array_col``."""
    exploded_df = df.select(
        array_col.alias("row"), F.explode(F.lit(list(map(list, pairs)))).alias("pair")
    )
    x, y = (F.get("row", F.get("pair", side)) for side in (0, 1))
    complete_df = exploded_df.select("pair", x.alias("x"), y.alias("y")).dropna()
    corr_df = complete_df.groupBy("pair").agg(pearson("x", "y"))
    return {tuple(pair): coefficient for pair, coefficient in corr_df.collect()}


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)


def _clamp_coefficient(coefficient: Column) -> Column:
    """Correct floating-point error by clamping to [-1, 1] and rounding near-zero values to 0."""
    coefficient = nan_to_null(coefficient)
    return (
        F.when(F.abs(coefficient) <= _ZERO_TOLERANCE, 0.0)
        .when(F.abs(coefficient) > 1, F.signum(coefficient))
        .otherwise(coefficient)
    )

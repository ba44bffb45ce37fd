"""Ranks, running totals and exact quantiles for groups of any size.

A window function sorts each group in a single task, which fails when a group is a whole borough or
a whole column. These operators range-partition the rows instead. Only the partition totals are
accumulated per group; each partition then continues from its offset in its own task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions import as_column
from tractwise.operators.joins import lookup_join
from tractwise.settings import HOT_KEY_ROWS
from tractwise.storage import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | str,
    condition: Column | None = None,
) -> DataFrame:
    """Add per-group weight sums: ``before`` (exclusive), ``through`` (inclusive) and ``total``.

    ``order_by`` must be unique within each group. ``condition`` filters on the three new columns.
    If it is true for a row, it must also be true for any contiguous range containing that row,
    because it is first applied to whole ranges to prune those without a match before sorting.
    """
    df = materialize(df)
    group_key = F.struct(F.lit(0).alias("_all"), *by)
    predicate = F.lit(True) if condition is None else condition
    if df.count() <= HOT_KEY_ROWS.get(df.sparkSession):
        # Every group fits in one task, so a plain window gives the same result.
        partition_window = Window.partitionBy(*by or [group_key])
        weight = as_column(weight)
        running_window = partition_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_total = F.sum(weight).over(running_window)
        total = F.sum(weight).over(partition_window)
        total_cols = {
            "before": running_total - weight,
            "through": running_total,
            "total": total,
        }
        return df.withColumns(total_cols).filter(predicate)

    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_weight": as_column(weight)}
        )
    ).withColumn("_group", group_key)

    group_window = Window.partitionBy("_group")
    range_totals_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn("through", F.sum("_weight").over(group_window.orderBy("_range")))
        .withColumn("before", F.col("through") - F.col("_weight"))
        .withColumn("total", F.sum("_weight").over(group_window))
    )
    offsets_df = range_totals_df.filter(predicate).select(
        "_group", "_range", F.col("before").alias("_offset"), "total"
    )

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets_df, ["_group", "_range"])
        .withColumn("through", F.col("_offset") + F.sum("_weight").over(running_window))
        .withColumn("before", F.col("through") - F.col("_weight"))
        .filter(predicate)
        .select(*df.columns, "before", "through", "total")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given order, per group or across the whole table."""
    numbered_df = with_running_totals(df, by, order_by, F.lit(1))
    return numbered_df.select(*df.columns, F.col("through").alias(output_col))


def with_percentile(
    df: DataFrame, output_col: str, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Add the percentile rank of each row's non-null value within its group.

    This is the fraction of the group below the value, with ties counting half: the average rank
    of the tied rows, scaled to between 0 and 1.
    """
    cumulative_df = with_running_totals(
        df.groupBy(*by, value_col).count(), by, [value_col], "count"
    )
    percentile = (F.col("before") + F.col("through")) / (2 * F.col("total"))
    percentiles_df = cumulative_df.select(*by, value_col, percentile.alias(output_col))
    return lookup_join(df, percentiles_df, [*by, value_col]).select(
        *df.columns, output_col
    )


def top_k(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``k`` rows in the given order, with ``rank`` as the first column.

    Each task keeps only its local top ``k``, and only the final ``k`` rows are ranked.
    """
    top_df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order_by))
    return top_df.select(rank.alias("rank"), "*")


def exact_quantiles(
    counts_df: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute a ``quantiles`` array per group from each distinct ``value`` and its ``count``.

    For n sorted values, quantile p is at the 0-based position p * (n - 1), with linear
    interpolation: the median of 1, 2, 3, 4 is 2.5. Null values are ignored, and groups with only
    nulls are omitted.
    """

    def quantile_position(probability: Column) -> Column:
        return probability * (F.col("total") - 1)

    def is_quantile_neighbour(probability: Column) -> Column:
        position = quantile_position(probability)
        return (F.ceil(position) >= F.col("before")) & (
            F.floor(position) < F.col("through")
        )

    probability_array = F.lit([float(probability) for probability in probabilities])
    neighbours_df = with_running_totals(
        counts_df.filter(F.col("value").isNotNull()),
        by,
        ["value"],
        "count",
        F.exists(probability_array, is_quantile_neighbour),
    )
    low = F.min("value")
    high = F.max("value")
    fraction = F.max(quantile_position(F.col("_p")) % 1)
    quantile = F.when(low == high, low).otherwise(low + (high - low) * fraction)
    return (
        neighbours_df.select("*", F.posexplode(probability_array).alias("_index", "_p"))
        .filter(is_quantile_neighbour(F.col("_p")))
        .groupBy(*by, "_index")
        .agg(quantile.alias("quantile"))
        .groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(F.struct("_index", "quantile"))).alias(
                "_sorted"
            )
        )
        .select(*by, F.col("_sorted.quantile").alias("quantiles"))
    )

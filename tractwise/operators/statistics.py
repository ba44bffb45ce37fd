"""Descriptive statistics of many numeric columns at once. Null and NaN both count as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions import as_doubles, nan_to_null
from tractwise.operators.frames import union_all
from tractwise.operators.ranking import exact_quantiles


def unpivot_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``keep``, each column's ``index`` in ``columns`` and its ``value``.

    Using an index instead of the column name reduces the size of the downstream shuffle.
    """
    long_df = df.select(
        *keep, F.posexplode(as_doubles(columns)).alias("index", "value")
    )
    return long_df.withColumn("value", nan_to_null("value"))


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    left_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences of each value, including null, per group and column.

    If ``df`` is a join of two smaller tables, pass the columns of one side as ``left_cols``. Each
    side is then pre-aggregated, so only its distinct rows are unpivoted.
    """
    if not left_cols:
        return unpivot_values(df, columns, by).groupBy(*by, "index", "value").count()

    def count_and_unpivot(side_cols: list[str]) -> DataFrame:
        counts_df = df.groupBy(*by, *side_cols).count()
        index = F.lit([columns.index(name) for name in side_cols])[F.col("index")]
        return unpivot_values(counts_df, side_cols, [*by, "count"]).withColumn(
            "index", index
        )

    sides = [
        [name for name in columns if (name in left_cols) == is_left]
        for is_left in (True, False)
    ]
    long_df = union_all(
        count_and_unpivot(side_cols) for side_cols in sides if side_cols
    )
    return long_df.groupBy(*by, "index", "value").agg(F.sum("count").alias("count"))


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return the exact quantiles of each column, omitting columns that are entirely missing."""
    quantiles_df = exact_quantiles(value_counts(df, columns), ["index"], probabilities)
    return {columns[index]: quantiles for index, quantiles in quantiles_df.collect()}


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and impute missing values with each column's exact median.

    Unlike MLlib's ``Imputer``, this interpolates between the two middle values. Columns that are
    entirely missing stay null.
    """
    medians = column_quantiles(df, columns, [0.5])
    return df.withColumns(
        {
            name: F.coalesce(nan_to_null(name), F.lit(medians.get(name, [None])[0]))
            for name in columns
        }
    )


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Return ``value_count`` and ``approx_median`` per ``column_name`` using a mergeable sketch."""
    accuracy = round(1 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(nan_to_null(name)).alias("value_count"),
            F.percentile_approx(nan_to_null(name), 0.5, accuracy).alias(
                "approx_median"
            ),
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def summarize(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute count, mean, population stddev, min, max and exact quartiles per group and column."""
    group_key = F.struct(*by, "index").alias("_group")
    moments_df = (
        unpivot_values(df, columns, by)
        .groupBy(*by, "index")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("stddev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles_df = exact_quantiles(
        value_counts(df, columns, by), [*by, "index"], [0.25, 0.5, 0.75]
    )
    return (
        moments_df.select("*", group_key)
        .join(quartiles_df.select(group_key, "quantiles"), "_group", "left")
        .select(
            *by,
            F.get(F.lit(list(columns)), "index").alias("column_name"),
            "value_count",
            "mean",
            "stddev",
            "min_value",
            *[
                F.get("quantiles", i).alias(name)
                for i, name in enumerate(["q1", "median", "q3"])
            ],
            "max_value",
        )
    )

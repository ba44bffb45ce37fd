"""Long-to-wide reshaping: pivots and one-hot encoding.

Both need their category levels before the query plan can be built. Pass them in when known;
otherwise :func:`collect_distinct_levels` finds them with one extra Spark job.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions import as_column, safe_names
from tractwise.operators.frames import collect_bounded
from tractwise.storage import materialize

Levels = Mapping[str, Sequence[object]]


def collect_level_counts(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[object, int]]:
    """Collect each column's non-null values in ascending order, with row counts, in one pass.

    Levels become output columns, so exceeding ``spark.sql.pivotMaxValues`` raises an error.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    keys = [as_column(name) for name in columns]
    counts_df = df.groupingSets([[key] for key in keys], *keys).agg(F.count("*"))
    level_counts: dict[str, dict[object, int]] = {name: {} for name in columns}
    for *values, count in collect_bounded(
        counts_df, limit, f"levels in {', '.join(columns)}"
    ):
        for name, value in zip(columns, values):
            if value is not None:
                level_counts[name][value] = count
    return {name: dict(sorted(counts.items())) for name, counts in level_counts.items()}


def collect_distinct_levels(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[object]]:
    """Collect each column's distinct non-null values in ascending order."""
    return {
        name: list(counts) for name, counts in collect_level_counts(df, columns).items()
    }


def pivot_sum(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_prefixes: Mapping[str, str],
    levels: Sequence[object] | None = None,
) -> DataFrame:
    """Pivot to one row per ``index_col`` and one sum per value column and ``pivot_col`` level.

    ``value_prefixes`` maps each column to sum to the prefix of its output columns. Each output
    column stores its level as a string under the metadata key ``level``. Missing or null sums are
    filled with 0. Rows with a null index or level are dropped.
    """
    df = df.dropna(subset=[index_col, pivot_col])
    if levels is None:
        df = materialize(df)
        levels = collect_distinct_levels(df, [pivot_col])[pivot_col]
    if not levels:
        return df.select(index_col).distinct()

    # Pivot on position, since Spark would otherwise name the columns after the levels, which may
    # differ only in case or contain dots.
    position = F.array_position(F.lit(list(levels)), as_column(pivot_col))
    pivoted_df = (
        df.withColumn("_position", position)
        .groupBy(index_col)
        .pivot("_position", list(range(1, len(levels) + 1)))
        .agg(
            *[
                F.sum(value_col).alias(f"sum{i}")
                for i, value_col in enumerate(value_prefixes)
            ]
        )
    )
    output_cols = []
    for offset, prefix in enumerate(value_prefixes.values(), start=1):
        sum_cols = pivoted_df.columns[offset :: len(value_prefixes)]
        for sum_col, name, level in zip(
            sum_cols, safe_names(prefix, levels), levels, strict=True
        ):
            filled = F.coalesce(as_column(sum_col), F.lit(0))
            output_cols.append(filled.alias(name, metadata={"level": str(level)}))
    return pivoted_df.select(index_col, *output_cols)


def get_indicator_names(levels: Levels) -> dict[str, str]:
    """Map each indicator column name to its unsanitized ``<column>_<level>`` form."""
    return {
        name: f"{column}_{level}"
        for column, values in levels.items()
        for name, level in zip(safe_names(column, values), values)
    }


def one_hot_encode(
    df: DataFrame, levels: Levels, keep: Sequence[str] = ()
) -> DataFrame:
    """Replace each column in ``levels`` with one 0/1 indicator per level, dropping no level.

    Null and unlisted values are encoded as all zeros. The output has the ``keep`` columns first
    (even if they are also encoded), then the indicators, then all remaining columns.
    """
    indicators = [
        as_column(column).eqNullSafe(level).cast("int").alias(name)
        for column, values in levels.items()
        for name, level in zip(safe_names(column, values), values)
    ]
    remaining_cols = [
        name for name in df.columns if name not in levels and name not in keep
    ]
    return df.select(
        *map(as_column, keep), *indicators, *map(as_column, remaining_cols)
    )

"""Data-quality reports. Each scans its table once, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tractwise.functions import as_column, is_missing, row_fingerprint
from tractwise.operators.frames import union_all

SPARSE_THRESHOLD_PERCENT = 5

# Whole-stage codegen supports up to 100 fields, which fits three aggregates for each of 32 columns.
_COLUMNS_PER_BATCH = 32


def profile_columns(
    df: DataFrame, metrics: Mapping[str, Callable[[StructField], Column]]
) -> DataFrame:
    """Compute the given aggregate metrics for every column, returning one row per column.

    The metrics follow the 1-based ``position``, ``column_name``, ``data_type`` and the table's
    ``row_count``. An empty table still yields one row per column.
    """
    agg_df = df.agg(
        F.count("*").alias("row_count"),
        *[
            F.array(*[metric_fn(field) for field in df.schema]).alias(name)
            for name, metric_fn in metrics.items()
        ],
    )
    names, types = zip(*df.dtypes)
    return agg_df.select(
        "*", F.posexplode(F.lit(list(names))).alias("_at", "column_name")
    ).select(
        (F.col("_at") + 1).alias("position"),
        "column_name",
        F.get(F.lit(list(types)), "_at").alias("data_type"),
        "row_count",
        *[F.get(name, "_at").alias(name) for name in metrics],
    )


def missing_counts(
    df: DataFrame, markers: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the ``null_count`` of each column, treating NaN as null.

    ``markers`` maps the name of each additional count to a sentinel string for missing values.
    """

    def make_marker_counter(marker: str) -> Callable[[StructField], Column]:
        def count_marker(field: StructField) -> Column:
            if field.dataType != StringType():
                return F.lit(0).cast("long")
            return F.count_if(as_column(field.name) == marker)

        return count_marker

    metrics = {"null_count": lambda field: F.count_if(is_missing(field))}
    metrics.update(
        {name: make_marker_counter(marker) for name, marker in (markers or {}).items()}
    )
    return profile_columns(df, metrics)


def profile_in_column_batches(
    df: DataFrame, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile a wide table in column batches so that each scan uses whole-stage codegen.

    Best suited to columnar formats, where the batches together read no more than one full scan.
    """
    return union_all(
        profile_fn(
            df.select(*map(as_column, df.columns[start : start + _COLUMNS_PER_BATCH]))
        ).withColumn("position", F.col("position") + start)
        for start in range(0, len(df.columns), _COLUMNS_PER_BATCH)
    )


def is_sparse(missing_count: Column, row_count: Column) -> Column:
    """Check whether strictly more than 5% of the rows are missing, using integer arithmetic."""
    return missing_count * 100 > row_count * SPARSE_THRESHOLD_PERCENT


def count_missingness_patterns(df: DataFrame) -> DataFrame:
    """Count the rows per set of ``missing_columns``, given as sorted, comma-separated names."""
    fields = sorted(df.schema, key=lambda field: field.name)
    # Group by boolean flags and resolve column names only after aggregation.
    missing_flags = F.array(*map(is_missing, fields))
    missing_names = F.filter(
        F.lit([field.name for field in fields]), lambda _, i: F.get("_flags", i)
    )
    return (
        df.groupBy(missing_flags.alias("_flags"))
        .agg(F.count("*").alias("row_count"))
        .select(
            F.array_join(missing_names, ",").alias("missing_columns"),
            F.size(missing_names).alias("missing_count"),
            "row_count",
        )
    )


def profile_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicate rows and duplicate values of ``key_cols``.

    A key is repeated if it has multiple rows, and conflicting if those rows differ. Rows are
    compared by fingerprint, so the shuffle carries 16 bytes instead of all non-key columns.
    """
    non_key_cols = [name for name in df.columns if name not in key_cols]
    key_counts_df = (
        df.groupBy(*key_cols, row_fingerprint(non_key_cols))
        .count()
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("_rows"), F.count("*").alias("_variants"))
    )
    return key_counts_df.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum("_variants"), F.lit(0)).alias("distinct_rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
    )


def profile_shape_and_condition(df: DataFrame, condition: Column) -> DataFrame:
    """Return one row with the table's shape and a check that some row matches ``condition``."""
    return df.agg(
        F.lit(len(df.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
        F.count_if(condition).alias("probe_rows"),
    ).withColumn("passed", F.col("probe_rows") > 0)

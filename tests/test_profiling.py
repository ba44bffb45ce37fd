import math

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows
from tractwise.operators.correlation import grouped_correlations, pairwise_correlations
from tractwise.operators.frames import create_local_df
from tractwise.operators.profiling import (
    is_sparse,
    profile_duplicate_keys,
    missing_counts,
    count_missingness_patterns,
)


def test_column_is_sparse_above_five_percent_missing(spark):
    rows = [(None if i < 5 else 0, math.nan if i < 6 else 0.0) for i in range(100)]
    counts_df = missing_counts(create_local_df(spark, rows, "five int, six double"))
    flagged_df = counts_df.select(
        "column_name", is_sparse(counts_df.null_count, counts_df.row_count)
    )
    assert_same_rows(flagged_df, [("five", False), ("six", True)])


def test_sentinel_values_are_counted_in_string_columns_only(spark):
    df = create_local_df(
        spark, [("s", 1), ("S", 2), (None, None)], "`a.b` string, n int"
    )
    assert_same_rows(
        missing_counts(df, {"suppressed": "s"}),
        [(1, "a.b", "string", 3, 1, 1), (2, "n", "int", 3, 1, 0)],
    )


def test_missing_counts_profiles_columns_of_empty_table(spark):
    assert_same_rows(
        missing_counts(create_local_df(spark, [], "n int")), [(1, "n", "int", 0, 0)]
    )


def test_missingness_patterns_list_columns_in_sorted_order(spark):
    rows = [(0.0, ""), (math.nan, None), (None, None), (1.0, None)]
    patterns_df = count_missingness_patterns(
        create_local_df(spark, rows, "b double, a string")
    )
    assert_same_rows(patterns_df, [("", 0, 1), ("a", 1, 1), ("a,b", 2, 2)])


def test_duplicate_key_profile_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [("k", "x", None)] * 2 + [
        (None, "x", None),
        (None, None, "x"),
        ("", "x", None),
    ]
    report_df = profile_duplicate_keys(
        create_local_df(spark, rows, "key string, a string, b string"), ["key"]
    )
    assert report_df.first().asDict() == {
        "row_count": 5,
        "distinct_rows": 4,
        "distinct_keys": 3,
        "repeated_keys": 2,
        "conflicting_keys": 1,
    }


def test_pairwise_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=500)
    pdf = pd.DataFrame(
        {
            "offset": 1e9 + x,
            "gappy": np.where(x > 0, x + rng.normal(size=500), np.nan),
            "constant_beside_gappy": np.where(x > 0, 0.1, 7.0),
            "constant": 0.1,
            "empty": np.nan,
        }
    )
    df = spark.createDataFrame(pdf).repartition(3)
    expected_matrix = pdf.assign(offset=pdf.offset - 1e9).corr()
    for col_a, col_b, count, correlation in pairwise_correlations(
        df, df.columns
    ).collect():
        assert count == len(pdf[[col_a, col_b]].dropna())
        expected = expected_matrix[col_a][col_b]
        assert correlation == (
            None if math.isnan(expected) else pytest.approx(expected, abs=1e-9)
        )


def test_rank_correlation_ignores_outlier_magnitude(spark):
    monotonic_rows = [
        ("rising", x, y) for x, y in [(1.0, 1.0), (2.0, 2.0), (2.0, 2.0), (3.0, 1e6)]
    ]
    degenerate_rows = [
        ("flat", 1.0, 1.0),
        ("flat", 1.0, 2.0),
        ("lone", 1.0, 1.0),
        ("lone", None, 2.0),
    ]
    pairs_df = create_local_df(
        spark, monotonic_rows + degenerate_rows, "name string, x double, y double"
    )
    pearson = float(np.corrcoef([1, 2, 2, 3], [1, 2, 2, 1e6])[0, 1])
    assert_same_rows(
        grouped_correlations(pairs_df, ["name"], "x", "y"),
        [("rising", 4, pearson, 1.0), ("flat", 2, None, None), ("lone", 1, None, None)],
    )

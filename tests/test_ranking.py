import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tractwise.operators.frames import create_local_df
from tractwise.operators.ranking import (
    exact_quantiles,
    top_k,
    with_percentile,
    with_row_number,
)
from tractwise.operators.statistics import approximate_medians, fill_with_medians


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Return skewed data with large, small, null and single-row groups; about a third of values are 0."""
    rng = np.random.default_rng(0)
    groups = [
        *rng.choice(["large", "small", None], 2000, p=[0.8, 0.05, 0.15]),
        "single",
    ]
    value = (
        rng.normal(size=len(groups)).round(2) * (rng.random(len(groups)) > 1 / 3) + 0.0
    )
    return pd.DataFrame({"id": range(len(groups)), "group": groups, "value": value})


@pytest.fixture
def table(spark, values, join_strategy):
    return spark.createDataFrame(pa.Table.from_pandas(values))


def test_exact_quantiles_match_numpy(table, values):
    probabilities = [0, 0.1, 0.25, 0.5, 0.999, 1]
    quantiles_df = exact_quantiles(
        table.groupBy("group", "value").count(), ["group"], probabilities
    )
    quantiles = dict(quantiles_df.collect())
    assert len(quantiles) == 4
    for group, actual in quantiles.items():
        group_values = values.value[
            values.group.isna() if group is None else values.group == group
        ]
        np.testing.assert_allclose(
            actual, np.quantile(group_values, probabilities), atol=1e-12
        )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_numbers_are_consecutive_across_range_partitions(table, values, by):
    sorted_pdf = values.sort_values(["value", "id"], ascending=[False, True]).assign(
        everything=0
    )
    expected_numbers = (
        sorted_pdf.groupby(by or "everything", dropna=False).cumcount() + 1
    )
    numbered_df = with_row_number(table, "number", [F.desc("value"), "id"], by)
    assert_same_rows(numbered_df, values.assign(number=expected_numbers))


def test_percentiles_are_scaled_mean_ranks(table, values):
    non_null_pdf = values.dropna()
    groups = non_null_pdf.groupby("group").value
    expected = non_null_pdf.assign(
        percentile=(groups.rank() - 0.5) / groups.transform("size")
    )
    assert_same_rows(
        with_percentile(table.dropna(), "percentile", "value", ["group"]), expected
    )


def test_top_k_returns_first_k_rows_with_rank(spark):
    rows = [("a", 1), ("b", 3), ("c", 3), ("d", None)]
    scores_df = create_local_df(spark, rows, "name string, score int")
    assert_same_rows(
        top_k(scores_df, 2, [F.desc("score"), "name"]), [(1, "b", 3), (2, "c", 3)]
    )


def test_missing_values_are_imputed_with_interpolated_median(spark):
    rows = [
        (1, 1.0, None),
        (2, np.nan, None),
        (3, 5.0, None),
        (4, 9.0, None),
        (None, None, None),
    ]
    df = create_local_df(spark, rows, "whole int, fraction double, empty double")
    assert_same_rows(
        fill_with_medians(df, df.columns),
        [
            (1.0, 1.0, None),
            (2.0, 5.0, None),
            (3.0, 5.0, None),
            (4.0, 9.0, None),
            (2.5, 5.0, None),
        ],
    )


def test_approximate_medians_are_within_rank_error(spark):
    df = spark.range(100_000, numPartitions=7).withColumn(
        "empty", F.lit(None).cast("int")
    )
    id_stats, empty_stats = approximate_medians(
        df, df.columns, rank_error=0.001
    ).collect()
    assert (
        id_stats.value_count == 100_000 and abs(id_stats.approx_median - 50_000) <= 101
    )
    assert tuple(empty_stats) == ("empty", 0, None)

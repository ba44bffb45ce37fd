import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, to_sorted_rows
from tractwise.operators import splitting
from tractwise.operators.frames import create_local_df
from tractwise.operators.sampling import sample_rows
from tractwise.operators.splitting import (
    allocate_proportionally,
    stratified_split,
    with_folds,
)

TEST_FRACTION = Fraction(1, 5)


def make_strata_df(spark, sizes: dict):
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    return create_local_df(spark, enumerate(strata), "id long, stratum string")


def split(df, seed=1, **options):
    return stratified_split(df, "stratum", ["id"], TEST_FRACTION, seed, **options)


def count_test_rows_by_stratum(df) -> dict:
    return dict(df.filter("split = 'test'").groupBy("stratum").count().collect())


@settings(database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1), st.fractions(0, 1))
def test_allocations_sum_to_total_and_stay_within_one_of_quota(sizes, fraction):
    total = math.ceil(fraction * sum(sizes))
    allocations = allocate_proportionally(total, sizes)
    assert sum(allocations) == total
    quotas = [Fraction(total * size, sum(sizes)) for size in sizes]
    assert all(
        abs(allocation - quota) < 1 for allocation, quota in zip(allocations, quotas)
    )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({"a": 50, "b": 30, "c": 21}, {"a": 11, "b": 6, "c": 4}),
        ({"a": 30_000, None: 10_000, "c": 1}, {"a": 6001, None: 2000}),
        ({"a": 15}, {"a": 3}),
        ({"a": 1}, {"a": 1}),
        ({}, {}),
    ],
)
def test_split_produces_exact_test_size_per_stratum(spark, sizes, expected):
    split_df = split(make_strata_df(spark, sizes))
    assert count_test_rows_by_stratum(split_df) == expected
    assert split_df.filter(F.col("split").isin("train", "test")).count() == sum(
        sizes.values()
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_strata_df(spark, {"a": 300, "b": 200})
    assert_same_rows(split(df), split(df.orderBy(F.desc("id")).repartition(7)))
    assert to_sorted_rows(split(df)) != to_sorted_rows(split(df, seed=2))


def test_split_finds_cutoff_outside_initial_search_range(spark, monkeypatch):
    df = make_strata_df(spark, {"a": 300, "b": 200})
    expected = to_sorted_rows(split(df))
    monkeypatch.setattr(splitting, "_REACH", 0.001)
    assert_same_rows(split(df), expected)


def test_split_does_not_shuffle_input(spark):
    assert "Exchange hash" not in get_physical_plan(
        split(make_strata_df(spark, {"a": 30}))
    )


def test_grouped_split_counts_groups_and_assigns_each_to_one_split(spark):
    groups_df = make_strata_df(spark, {"a": 50, "b": 30, "c": 21})
    exploded_df = groups_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("id") % 7))
    )
    assert_same_rows(
        split(exploded_df, grouped=True).drop("copy").distinct(), split(groups_df)
    )


@pytest.mark.parametrize("size", [3, 5, 1003])
def test_fold_sizes_differ_by_at_most_one_row(spark, size):
    folds_df = with_folds(spark.range(size), ["id"], 5, seed=1)
    counts = dict(folds_df.groupBy("fold").count().collect())
    assert set(counts) <= set(range(5)) and sum(counts.values()) == size
    assert {counts.get(fold, 0) for fold in range(5)} <= {size // 5, size // 5 + 1}


def test_sample_approximates_fraction_regardless_of_partitioning(spark):
    df = spark.range(100_000)
    sample_df = sample_rows(df, 0.02, seed=1, key=["id"])
    assert abs(sample_df.count() - 2000) < 4 * math.sqrt(2000)
    assert_same_rows(
        sample_df, sample_rows(df.repartition(5), 0.02, seed=1, key=["id"])
    )
    assert to_sorted_rows(sample_df) != to_sorted_rows(
        sample_rows(df, 0.02, seed=2, key=["id"])
    )


def test_sample_fractions_zero_and_one_return_no_rows_and_all_rows(spark):
    sizes = [
        sample_rows(spark.range(500), fraction, 1, ["id"]).count()
        for fraction in (0, 1)
    ]
    assert sizes == [0, 500]

import pytest

from tests.support import assert_same_rows
from tractwise.operators.frames import create_local_df
from tractwise.operators.reshape import (
    get_indicator_names,
    collect_level_counts,
    one_hot_encode,
    pivot_sum,
)


@pytest.fixture
def counts(spark):
    rows = [
        ("a", "FELONY", 1, 0.5),
        ("a", "FELONY", 2, None),
        ("a", "Felony", 4, None),
        ("b", "x.`y", 8, 1.5),
        ("c", None, 16, 1.0),
        (None, "lost", 32, 1.0),
    ]
    return create_local_df(
        spark, rows, "area string, level string, n long, weight double"
    )


def test_pivot_infers_levels_and_resolves_column_name_collisions(counts):
    pivoted_df = pivot_sum(counts, "area", "level", {"n": "n"})
    assert pivoted_df.columns == ["area", "n_felony", "n_felony_2", "n_x_y"]
    assert [field.metadata["level"] for field in pivoted_df.schema[1:]] == [
        "FELONY",
        "Felony",
        "x.`y",
    ]
    assert_same_rows(pivoted_df, [("a", 3, 4, 0), ("b", 0, 0, 8)])


def test_pivot_with_two_value_columns_includes_all_explicit_levels(counts):
    pivoted_df = pivot_sum(
        counts, "area", "level", {"weight": "w", "n": "n"}, ["FELONY", "absent"]
    )
    assert pivoted_df.columns == [
        "area",
        "w_felony",
        "w_absent",
        "n_felony",
        "n_absent",
    ]
    assert_same_rows(pivoted_df, [("a", 0.5, 0.0, 3, 0), ("b", 0.0, 0.0, 0, 0)])


def test_pivot_of_empty_input_has_only_index_column(counts):
    pivoted_df = pivot_sum(counts.limit(0), "area", "level", {"n": "n"})
    assert pivoted_df.columns == ["area"] and pivoted_df.isEmpty()


def test_pivot_raises_when_levels_exceed_max_values(counts, configure):
    configure("spark.sql.pivotMaxValues", 2)
    with pytest.raises(ValueError, match="more than 2 levels"):
        pivot_sum(counts, "area", "level", {"n": "n"})


def test_levels_are_sorted_by_native_type(spark):
    df = create_local_df(
        spark, [(-1, "b"), (-10, "B"), (2, None), (2, "b")], "year int, name string"
    )
    level_counts = collect_level_counts(df, ["year", "name"])
    assert list(level_counts["year"].items()) == [(-10, 1), (-1, 1), (2, 2)]
    assert list(level_counts["name"].items()) == [("B", 1), ("b", 2)]


def test_one_hot_encodes_unknown_and_null_values_as_zeros(spark):
    levels = {"borough": ["bronx", "staten island"], "year": [-4]}
    rows = [("staten island", -4, 1.5), ("BRONX", None, None)]
    df = create_local_df(spark, rows, "borough string, year int, x double")
    encoded_df = one_hot_encode(df, levels, keep=["year"])
    assert encoded_df.columns == [
        "year",
        "borough_bronx",
        "borough_staten_island",
        "year_m4",
        "x",
    ]
    assert_same_rows(encoded_df, [(-4, 0, 1, 1, 1.5), (None, 0, 0, 0, None)])
    assert list(get_indicator_names(levels).values())[1:] == [
        "borough_staten island",
        "year_-4",
    ]

import calendar
import datetime
import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from tractwise import functions as fn


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"id int, value {data_type}")
    return [row[1] for row in sorted(df.select("id", expression("value")).collect())]


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parse_date_accepts_only_valid_month_day_year_dates(spark, configure, policy):
    configure("spark.sql.legacy.timeParserPolicy", policy)
    valid = {
        "1/5/2019": datetime.date(2019, 1, 5),
        "01/05/1019": datetime.date(1019, 1, 5),
        "02/29/2020": datetime.date(2020, 2, 29),
    }
    invalid = [
        "02/30/2019",
        "02/29/1500",
        "6/5/19",
        "2019-05-01",
        "1/5/2019\n",
        "1/1/0000",
    ]
    assert_expression_results(
        spark, fn.parse_date, valid | dict.fromkeys([*invalid, "", None])
    )


def test_is_date_matches_python_calendar(spark):
    def is_valid_date(year: int, month: int, day: int) -> bool:
        return (
            year > 0
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        )

    cases = {
        f"{month:0{width}d}/{day:0{width}d}/{year:04d}": is_valid_date(year, month, day)
        for year, month, day, width in product(
            [0, 1900, 2000, 2019], range(14), range(33), [1, 2]
        )
    }
    assert_expression_results(spark, fn.is_date, cases)


def test_parse_decimal_accepts_only_finite_values_in_decimal_notation(spark):
    valid = {
        "36.5": 36.5,
        " -72.500 ": -72.5,
        "+3": 3.0,
        ".5": 0.5,
        "0" * 400 + "1": 1.0,
    }
    invalid = [
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1,5",
        "\t1",
        ".",
        "-",
        "9" * 400,
        "",
        None,
    ]
    assert_expression_results(spark, fn.parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_32_bit_integers(spark):
    valid = {" 12 ": 12, "+3": 3, "-2147483648": -(2**31), "0000000000007": 7}
    invalid = ["812.5", "250000+", "3000000000", "٣"]
    assert_expression_results(spark, fn.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_count_accepts_only_unsigned_values_up_to_nine_digits(spark):
    invalid = ["-1", "+1", "1234567890", "TBD"]
    assert_expression_results(
        spark, fn.parse_count, {" 4 ": 4, "0": 0} | dict.fromkeys(invalid)
    )


def test_fold_case_lowercases_without_trimming(spark):
    assert_expression_results(
        spark,
        fn.fold_case,
        {"BRONX ": "bronx ", "ÉGLISE": "église", "": None, None: None},
    )


def test_period_label_is_null_when_level_is_missing(spark):
    def build_label(level):
        return fn.period_label(F.lit(2019), level)

    assert_expression_results(
        spark, build_label, {"FELONY": "2019 - FELONY", "": None, None: None}
    )


def test_code_prefix_returns_short_codes_unchanged(spark):
    assert_expression_results(
        spark,
        lambda code: fn.code_prefix(code, 3),
        {"01234": "012", "01": "01", "": None},
    )


def test_nan_becomes_null(spark):
    assert evaluate_expression(
        spark, fn.nan_to_null, [1.0, math.nan, None], "double"
    ) == [1.0, None, None]


def test_stratum_key_concatenates_indicators(spark):
    indicators_df = spark.createDataFrame([(0, 1, 0.0)], ["a", "b c", "d.e"])
    assert (
        indicators_df.select(fn.stratum_key(indicators_df.columns)).first()[0] == "010"
    )


def test_safe_names_are_sanitized_and_unique():
    levels = [-4, "staten island", "2019 - FELONY", "2019 - Felony", "2019 felony 2"]
    assert fn.safe_names("x", levels) == [
        "x_m4",
        "x_staten_island",
        "x_2019_felony",
        "x_2019_felony_2",
        "x_2019_felony_2_2",
    ]


def test_row_hash_distinguishes_null_positions(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a")], ["x", "y"]
    )
    assert df.select(fn.row_hash(df.columns, 1)).distinct().count() == 4

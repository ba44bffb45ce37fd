import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows
from tractwise.operators.frames import create_local_df
from tractwise.session import HUGE_METHOD_LIMIT_KEY, wide_rows
from tractwise.sources.catalog import write_partitioned
from tractwise.sources.delimited import read_delimited, write_delimited
from tractwise.sources.schemas import CRIME


def test_write_partitioned_temporarily_sets_huge_method_limit_for_jit(
    spark, monkeypatch
):
    limits = []

    def record_limit(writer, path):
        limits.append(spark.conf.get(HUGE_METHOD_LIMIT_KEY))
        raise InterruptedError

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit)
    with pytest.raises(InterruptedError):
        write_partitioned(spark.range(1), "unused", ["id"])
    assert limits == ["8000"] and spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None


def test_wide_rows_preserves_configured_huge_method_limit(spark, configure):
    configure(HUGE_METHOD_LIMIT_KEY, 20_000)
    with wide_rows(spark):
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"


def test_write_delimited_replaces_delimiters_and_newlines_in_all_columns(
    spark, tmp_path
):
    # Synthetic malformed values.
    df = create_local_df(
        spark, [[f"{name}\t\r\n." for name in CRIME.columns]], CRIME.schema
    )
    write_delimited(df, str(tmp_path / "files"), CRIME)
    expected = [tuple(f"{name}   ." for name in CRIME.columns)]
    assert_same_rows(read_delimited(spark, str(tmp_path / "files"), CRIME), expected)

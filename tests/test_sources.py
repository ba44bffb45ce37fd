import gzip
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, get_physical_plan
from tractwise.operators.frames import create_local_df
from tractwise.sources.catalog import Database, write_partitioned
from tractwise.sources.delimited import read_delimited, write_delimited
from tractwise.sources.schemas import Source

NOTES = Source(
    "notes",
    StructType().add("name", "string").add("text", "string").add("n", "integer"),
)


@pytest.fixture(params=["directly", "through the catalog"])
def read(request, spark):
    """Return a function that reads a source's directory, either directly or through the catalog."""
    if request.param == "directly":
        return partial(read_delimited, spark)
    register = Database(spark, "source_tests").register_delimited
    return lambda path, source, **options: register(source, path, **options)


def test_reader_skips_only_header_and_empty_lines(read, tmp_path):
    # Synthetic malformed lines.
    lines = (
        'any header\n"open\tback\\\t1\r\nshort\rx\t\t2.5\textra\n\n\t\t\nname\ttext\tn'
    )
    (tmp_path / "a.tsv.gz").write_bytes(gzip.compress(lines.encode()))
    (tmp_path / "b.tsv").write_text("\nfirst\t \t 3 \n")
    (tmp_path / "c.tsv").write_text("only a header\n")
    assert_same_rows(
        read(str(tmp_path), NOTES),
        [
            ('"open', "back\\", 1),
            ("short", None, None),
            ("x", None, None),
            (None, None, None),
            ("name", "text", None),
            ("first", " ", 3),
        ],
    )


@pytest.mark.parametrize("split_bytes", [2_000, 2**27])
def test_reader_skips_one_header_per_file_regardless_of_partitioning(
    read, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    for name in "abc":
        (tmp_path / name).write_text(
            "\n".join(["header", *(f"{name}\t\t{n}" for n in range(699))])
        )
    expected = [(name, None, n) for name in "abc" for n in range(699)]
    df = read(str(tmp_path), NOTES)
    assert_same_rows(df, expected)
    num_partitions = df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions > 3 if split_bytes == 2_000 else num_partitions == 1


@pytest.mark.parametrize(
    ("line_terminator", "names"),
    [
        (None, ["\0a", "b", "c", "d"]),
        ("LF", ["\0a", "b\rc\r", "d"]),
        ("CRLF", ["\0a\nb\rc", "d\n"]),
    ],
)
def test_reader_splits_only_on_configured_line_terminator(
    read, tmp_path, line_terminator, names
):
    (tmp_path / "mixed").write_bytes(b"header\r\n\0a\nb\rc\r\nd\n")
    df = read(str(tmp_path), NOTES, line_terminator=line_terminator)
    assert_same_rows(df, [(name, None, None) for name in names])


@pytest.mark.parametrize("separator", [",", "|"])
def test_reader_parses_only_plain_decimal_notation(read, tmp_path, separator):
    source = Source(
        "numbers", StructType().add("x", "double").add("n", "integer"), separator
    )
    lines = ["x,n", "1d,1d", "Infinity,NaN", " 3 , 3 ", "-.5,3000000000", "1e3,+7"]
    (tmp_path / "numbers").write_text("\n".join(lines).replace(",", separator))
    expected = [(None, None), (None, None), (3.0, 3), (-0.5, None), (None, 7)]
    assert_same_rows(read(str(tmp_path), source), expected)


def test_doubles_of_any_magnitude_round_trip_exactly(spark, tmp_path):
    source = Source("numbers", StructType().add("x", "double"), ",")
    rows = [
        (x,)
        for x in (0.0, 1e-4, -1.25e-300, 5e-324, 1e7, -12345678.9, 0.1 + 0.2, 1.5e300)
    ]
    write_delimited(
        create_local_df(spark, rows, source.schema), str(tmp_path / "files"), source
    )
    assert_same_rows(
        read_delimited(spark, str(tmp_path / "files"), source), rows, tolerance=0
    )


@pytest.mark.parametrize(
    "source", [NOTES, replace(NOTES, separator=","), replace(NOTES, compression="gzip")]
)
def test_registered_table_returns_staged_rows(spark, tmp_path, source):
    unchanged_rows = [
        ('"quoted', ' é "a" \\ ', 1),
        ("\0#", "x", None),
        (None, None, None),
    ]
    raw_to_sanitized = {
        (f"a{source.separator}b", "c\r\nd", 2): ("a b", "c  d", 2),
        ("", "", 3): (None, None, 3),
    }
    path = str(tmp_path / "files")
    write_delimited(
        create_local_df(spark, [*unchanged_rows, *raw_to_sanitized], source.schema),
        path,
        source,
    )
    database = Database(spark, "source_tests")
    database.register_delimited(source, path)
    assert_same_rows(
        database.register_delimited(source, path),
        [*unchanged_rows, *raw_to_sanitized.values()],
    )
    assert_same_rows(
        read_delimited(spark, path, source),
        [*unchanged_rows, *raw_to_sanitized.values()],
    )


def test_register_refuses_to_replace_managed_table(spark, tmp_path):
    database = Database(spark, "managed_tests")
    spark.range(1).write.saveAsTable("managed_tests.notes")
    with pytest.raises(ValueError, match="managed"):
        database.register_delimited(NOTES, str(tmp_path))


def test_require_tables_raises_on_missing_table(spark):
    with pytest.raises(LookupError, match="nowhere"):
        Database(spark, "source_tests").require_tables(["nowhere"])


def test_partitioned_table_preserves_partition_values_and_supports_pruning(
    spark, tmp_path
):
    names = ["BRONX", "Bronx", "BRONX ", "007", "a/b=%", "", None]
    df = create_local_df(
        spark, [(name, "", n) for n, name in enumerate(names)], NOTES.schema
    )
    path = str(tmp_path / "it's here")
    write_partitioned(df, path, ["name"])
    database = Database(spark, "source_tests")
    partitioned_df = database.register_partitioned(
        "by_name", NOTES.schema, path, ["name"]
    )
    assert_same_rows(
        partitioned_df, [("", n, name or None) for n, name in enumerate(names)]
    )
    assert database.partitions("by_name").count() == 6

    bronx_df = partitioned_df.filter(F.lower("name") == "bronx")
    assert "lower(name" in get_physical_plan(bronx_df).split("PartitionFilters")[1]
    assert_same_rows(bronx_df.select("name"), [("BRONX",), ("Bronx",)])

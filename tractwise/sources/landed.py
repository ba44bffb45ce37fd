"""Parse, validate and restore delivered files stored in a landing table of raw lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import matches_whole
from tractwise.operators.joins import lookup_join
from tractwise.sources.delimited import count_fields, split_fields
from tractwise.sources.schemas import Source

# Composite key that identifies a delivered file.
FILE_KEY = ["feed", "file_name"]

# Line classes that count as malformed. Empty lines do not.
MALFORMED_LINE_CLASSES = ("repeated_header", "short_line", "long_line")

# Candidate types for inference, from narrowest to widest, each with a regex for its valid values.
_TYPE_PATTERNS = {
    "bigint": r" *[+-]?[0-9]{1,18} *",
    "double": r" *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *",
}


def strip_carriage_return(landed_lines: DataFrame) -> DataFrame:
    """Strip the single trailing carriage return that CRLF line endings leave on each line."""
    line = F.col("line")
    trimmed = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return landed_lines.withColumn("line", trimmed)


def filter_data_lines(landed_lines: DataFrame, source: Source) -> DataFrame:
    """Return the lines of a source's feed, excluding empty lines and each file's first line."""
    lines = landed_lines.filter(
        (F.col("feed") == source.name) & (F.col("line_no") != 1)
    )
    return strip_carriage_return(lines).filter(F.col("line") != "")


def classify_lines(landed_lines: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Filter to the given feeds and add a ``line_class`` column based on each feed's schema.

    A file's first line is a 'header' or a 'wrong_header'. Other lines get the first matching class
    among 'empty_line', 'repeated_header', 'short_line', 'long_line' and 'good_line'.
    """
    line = F.col("line")

    def build_line_class_expr(source: Source) -> Column:
        is_header = F.lower(line) == source.header.lower()
        diff_sign = F.signum(count_fields(line, source.separator) - len(source.columns))
        length_class = F.get(
            F.lit(["short_line", "good_line", "long_line"]), diff_sign.cast("int") + 1
        )
        return (
            F.when(
                F.col("line_no") == 1,
                F.when(is_header, "header").otherwise("wrong_header"),
            )
            .when(line == "", "empty_line")
            .when(is_header, "repeated_header")
            .otherwise(length_class)
        )

    feed_lines = landed_lines.filter(
        F.col("feed").isin([source.name for source in sources])
    )
    return strip_carriage_return(feed_lines).withColumn(
        "line_class", _dispatch_by_feed(sources, build_line_class_expr)
    )


def infer_types(landed_lines: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each feed.

    Column names come from the feed's earliest header. Only lines with the same field count as that
    header are considered, since a misaligned field could widen any column to string. ``sources``
    is used only for its separators; other feeds are assumed to be tab-delimited.
    """
    fields = F.coalesce(
        _dispatch_by_feed(
            sources, lambda source: split_fields("line", source.separator)
        ),
        split_fields("line", "\t"),
    )
    lines = strip_carriage_return(landed_lines)
    headers = (
        lines.filter(F.col("line_no") == 1)
        .groupBy("feed")
        .agg(F.min_by("line", "line_id").alias("line"))
        .select("feed", F.col("line").alias("header"), fields.alias("names"))
    )
    is_valid_row = (F.col("line") != F.col("header")) & (
        F.size("fields") == F.size("names")
    )
    values = (
        lookup_join(lines.filter(F.col("line_no") > 1), headers, ["feed"])
        .withColumn("fields", fields)
        .select(
            "feed",
            F.posexplode(F.when(is_valid_row, F.col("fields"))).alias("index", "value"),
        )
        .filter(F.col("value") != "")
    )
    type_rank = F.coalesce(
        *[
            F.when(matches_whole("value", pattern), rank)
            for rank, pattern in enumerate(_TYPE_PATTERNS.values())
        ],
        F.lit(len(_TYPE_PATTERNS)),
    )
    column_stats = values.groupBy("feed", "index").agg(
        F.count("*").alias("value_count"), F.max(type_rank).alias("width")
    )
    return (
        headers.select("feed", F.posexplode("names").alias("index", "column_name"))
        .join(column_stats, ["feed", "index"], "left")
        .select(
            "feed",
            (F.col("index") + 1).alias("position"),
            "column_name",
            F.coalesce("value_count", F.lit(0)).alias("value_count"),
            F.coalesce(
                F.get(F.lit(list(_TYPE_PATTERNS)), "width"), F.lit("string")
            ).alias("inferred_type"),
        )
    )


def restore_files(
    landed_lines: DataFrame,
    source: Source,
    folder: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Reconstruct each of a feed's files as a single file in a new folder, preserving line order.

    A gzip file is a single stream, so one task writes it; the sort spills to disk rather than
    holding all lines in memory. Output is partitioned by the ``partition_by`` columns
    (``<column>=<value>``), then by a hash of the file name, since the name may not be a safe path.
    """
    (
        landed_lines.filter(F.col("feed") == source.name)
        .select(
            *partition_by,
            F.sha2("file_name", 256).alias("file"),
            "line_no",
            "line_id",
            "line",
        )
        .repartition("file")
        .sortWithinPartitions(*partition_by, "file", "line_no", "line_id")
        .select(*partition_by, "file", "line")
        .write.partitionBy(*partition_by, "file")
        .option("maxRecordsPerFile", 0)
        .text(folder, compression=source.compression)
    )


def with_line_terminators(landed_lines: DataFrame) -> DataFrame:
    """Add ``line_terminator``: 'CRLF' if the file's first line ends in CR, otherwise 'LF'."""
    is_crlf = F.min_by(F.col("line").endswith("\r"), F.struct("line_no", "line_id"))
    terminator = F.when(is_crlf, "CRLF").otherwise("LF").alias("line_terminator")
    return lookup_join(
        landed_lines, landed_lines.groupBy(*FILE_KEY).agg(terminator), FILE_KEY
    )


def _dispatch_by_feed(
    sources: Sequence[Source], build_expr: Callable[[Source], Column]
) -> Column:
    """Select the expression for the source matching each row's feed, or null for unknown feeds."""
    return F.coalesce(
        *[
            F.when(F.col("feed") == source.name, build_expr(source))
            for source in sources
        ]
    )

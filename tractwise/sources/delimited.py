"""Read and write unquoted delimited text, the format in which sources are delivered.

Every file starts with a header line, which is skipped without being parsed. Fields are mapped to
schema columns by position, and quotes and backslashes are treated as literal characters.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField

from tractwise.functions import as_column, quoted
from tractwise.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tractwise.sources.schemas import Source

# Supported line terminators. If none is specified, all of them are recognized.
LINE_TERMINATORS = {"LF": "\n", "CRLF": "\r\n", "CR": "\r"}

# Parse expression for each data type, written in SQL so that catalog views use the same rules.
_FIELD_PARSE_TEMPLATES = {
    StringType(): "nullif(FIELD, '')",
    IntegerType(): rf"if(FIELD RLIKE r'\A{INTEGER_PATTERN}\z', try_cast(FIELD AS INT), NULL)",
    DoubleType(): rf"if(FIELD RLIKE r'\A{DECIMAL_PATTERN}\z', try_cast(FIELD AS DOUBLE), NULL)",
}

# The lower 33 bits of monotonically_increasing_id() are the row index within the partition.
_ROW_INDEX_MASK = 2**33 - 1

# Write one file per task and use the fastest gzip compression level.
_WRITE_OPTIONS = {"maxRecordsPerFile": 0, "zlib.compress.level": "BEST_SPEED"}


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a line into an array of fields. A trailing separator adds an empty field."""
    return F.split(as_column(line), re.escape(separator))


def count_fields(line: Column | str, separator: str) -> Column:
    """Count a line's fields without splitting it. The separator must be one ASCII character."""
    line = as_column(line)
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(separator))) + 1


def parse_lines(
    lines: DataFrame, source: Source, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the ``line`` column into the source's typed columns, placed after those in ``keep``.

    Empty, missing and unparseable fields become null and extra fields are dropped, so every line
    produces a row.
    """
    split_lines = lines.select(
        *keep, split_fields("line", source.separator).alias("_fields")
    )
    return split_lines.selectExpr(*map(quoted, keep), *_build_field_parse_exprs(source))


def build_parse_query(text_table: str, source: Source) -> str:
    """Build the SQL equivalent of :func:`read_delimited` for a text table over the same files.

    There are no line numbers, so one scan finds the ID of each file's first line and a second scan
    with identical splits excludes those IDs with an anti join. No lines are shuffled. The broadcast
    holds one ID per file, which is smaller than the file listing already needed to plan the scan.
    """
    separator = re.sub(r"[^\w\s]", r"\\\g<0>", source.separator)
    lines_with_id = f"SELECT value, _metadata, monotonically_increasing_id() AS id FROM {text_table}"
    return f"""
        SELECT {", ".join(_build_field_parse_exprs(source))}
        FROM (
            SELECT /*+ BROADCAST(headers) */ split(value, r'{separator}') AS _fields
            FROM ({lines_with_id}) AS lines
            ANTI JOIN (
                SELECT min(id) AS id FROM ({lines_with_id})
                WHERE _metadata.file_block_start = 0
                GROUP BY _metadata.file_path
            ) AS headers USING (id)
            WHERE value != ''
        )
    """


def _build_field_parse_exprs(source: Source) -> list[str]:
    return [
        _FIELD_PARSE_TEMPLATES[field.dataType].replace(
            "FIELD", f"get(_fields, {position})"
        )
        + f" AS {quoted(field.name)}"
        for position, field in enumerate(source.schema)
    ]


def read_delimited(
    spark: SparkSession, folder: str, source: Source, line_terminator: str | None = None
) -> DataFrame:
    """Recursively read plain or gzipped files in ``folder``, skipping headers and empty lines.

    Files are read as text because Spark's CSV reader loses rows here: it drops lines containing
    only tabs, and treats the first data row as the header if the file starts with an empty line.
    """
    lines = spark.read.options(**get_text_read_options(line_terminator)).text(folder)
    # Large uncompressed files are read in multiple splits, and only the first contains the header.
    file_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    )
    data_lines = lines.select(
        F.col("value").alias("line"), file_id.alias("file_id")
    ).mapInArrow(_drop_header_lines, "line string")
    if source.compression != "none":
        # Compressed files are not splittable, so rebalance to parallelize downstream processing.
        data_lines = data_lines.hint("rebalance")
    return parse_lines(data_lines.filter(F.col("line") != ""), source)


def _drop_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file. Relies on a scan task reading its files sequentially."""
    last_id = pa.nulls(1, pa.int64())
    for batch in batches:
        file_ids = pa.concat_arrays([last_id, batch["file_id"]])
        current_ids = file_ids[1:]
        previous_ids = file_ids[:-1]
        last_id = file_ids[-1:]
        is_same_file = pc.fill_null(pc.equal(current_ids, previous_ids), False)
        yield batch.select(["line"]).filter(
            pc.or_(is_same_file, pc.is_null(current_ids))
        )


def write_delimited(df: DataFrame, folder: str, source: Source) -> None:
    """Write a DataFrame to a new folder in the source's delimited format.

    Unquoted values cannot contain the separator or line breaks, so these are replaced with spaces.
    Nulls are written as empty fields.
    """
    # Each task writes one file, so prepend the header to the first row of each partition.
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    header = F.when(is_first_row, f"{source.header}\n").otherwise("")
    fields = F.expr(f"array({', '.join(map(_format_field_expr, source.schema))})")

    def sanitize_field(text: Column) -> Column:
        for character in (source.separator, "\r", "\n"):
            text = F.replace(text, F.lit(character), F.lit(" "))
        return text

    # Inlining the replacements for every field would generate a method too large to JIT-compile.
    line = F.concat_ws(source.separator, F.transform(fields, sanitize_field))
    # This coalesce merges nothing, but stops the optimizer from assigning IDs to a local relation's
    # rows as if they were all in one partition.
    lines = df.coalesce(2**31 - 1).select(F.concat(header, line))
    lines.write.options(**_WRITE_OPTIONS).text(folder, compression=source.compression)


def _format_field_expr(field: StructField) -> str:
    string_expr = f"coalesce(cast({quoted(field.name)} AS STRING), '')"
    return (
        _expand_scientific_notation(string_expr)
        if field.dataType == DoubleType()
        else string_expr
    )


def _expand_scientific_notation(number_expr: str) -> str:
    """Build SQL to convert a number like 1.5E-4 to plain decimal; the format forbids exponents."""
    digits = f"translate(substring_index({number_expr}, 'E', 1), '-.', '')"
    exponent = f"try_cast(substring_index({number_expr}, 'E', -1) AS INT)"
    padded = f"concat(repeat('0', -{exponent}), {digits}, repeat('0', {exponent}))"
    unsigned_decimal = f"overlay({padded}, '.', greatest({exponent}, 0) + 2, 0)"
    sign = f"if(startswith({number_expr}, '-'), '-', '')"
    return f"if(contains({number_expr}, 'E'), concat({sign}, {unsigned_decimal}), {number_expr})"


def get_text_read_options(line_terminator: str | None) -> dict[str, str]:
    """Return Spark text source options for recursively reading all files in a folder."""
    line_sep_option = (
        {"lineSep": LINE_TERMINATORS[line_terminator]} if line_terminator else {}
    )
    return {"recursiveFileLookup": "true", **line_sep_option}

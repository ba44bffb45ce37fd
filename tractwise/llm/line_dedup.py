"""Deduplicate runs of lines, keeping the first occurrence, using only DataFrame operations.

1. Assign ids to lines. A unique line can't be part of a duplicate, so each document is reduced to
   its *segments* of consecutive repeated lines. Identical segments enter the suffix array once.
2. Sort the suffixes of the segments by prefix doubling.
3. Each LCP interval holds all occurrences of one run. Mark all but the earliest as duplicates.
4. Merge overlapping or adjacent duplicates into maximal runs and remove them from the texts.

A run of ``min_lines`` lines always qualifies for removal, and a longer run is a chain of such runs,
so intervals up to that length give exact results. Full texts are shuffled only once, in step 4.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.corpus import text_digest, document_key, text_or_empty
from tractwise.llm.rows import pack_row_struct, unpack_row_struct
from tractwise.llm.scratch import Materializer, scratch_tables, materialize_table
from tractwise.llm.suffix_arrays import (
    compute_lcp_array,
    compute_lcp_intervals,
    compute_suffix_ranks,
)
from tractwise.operators.joins import salted_join_with_counts

_RUNS_TYPE = "array<struct<first: int, last: int>>"


def remove_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_lines: int = 4,
    min_chars: int = 50,
) -> DataFrame:
    """Remove duplicate runs of lines from each text, and add or replace ``removed_runs``.

    A line is removed if it belongs to a run of at least ``min_lines`` consecutive lines or
    ``min_chars`` characters that also starts earlier in the corpus: in a document with a lower id,
    or earlier in the same document. ``removed_runs`` holds the zero-based ``first`` and ``last``
    line of each maximal removed run. The first occurrence of a line is always kept.

    Lines are split on line feeds and compared exactly. Blank lines are ignored when matching and
    are only removed from inside a run. Null and empty texts are unchanged, and a fully duplicated
    text becomes empty. Null ids sort first, and different texts with the same id are ordered by
    MD5. Rows with the same id and text count as one document and all get the same result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1.")
    with scratch_tables(docs.sparkSession, "line-dedup") as materialize:
        lines = materialize(_explode_lines(docs, doc_id, text))
        segments = materialize(
            _find_repeated_runs(lines, materialize).filter(
                _meets_min_length(min_lines, min_chars)
            )
        )
        duplicates = _find_duplicate_runs(segments, min_lines, materialize).filter(
            _meets_min_length(min_lines, min_chars)
        )
        runs = materialize_table(_merge_overlapping_runs(duplicates), "repeated-lines")
    joined = pack_row_struct(docs, document=document_key(doc_id, text)).join(
        runs, "document", "left"
    )
    original = F.col("row")[text]
    cleaned = F.when(F.isnull("runs"), original).otherwise(
        _remove_line_runs(original, F.col("runs"))
    )
    removed_runs = F.coalesce("runs", F.array().cast(_RUNS_TYPE))
    return unpack_row_struct(joined, {text: cleaned, "removed_runs": removed_runs})


def _explode_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Return one row per non-blank line. ``number`` counts blank lines; ``position`` skips them."""
    numbered_lines = F.transform(
        F.split(text_or_empty(text), "\n"),
        lambda line, number: F.struct(line.alias("text"), number.alias("number")),
    )
    non_blank_lines = F.filter(numbered_lines, lambda line: line["text"].rlike(r"\S"))
    return (
        docs.select(
            document_key(doc_id, text).alias("document"), non_blank_lines.alias("lines")
        )
        .select("document", F.posexplode_outer("lines").alias("position", "line"))
        .filter(F.col("position").isNotNull())
        .select(
            "document",
            "position",
            "line.number",
            F.length("line.text").alias("chars"),
            text_digest(F.col("line.text")).alias("content"),
        )
    )


def _find_repeated_runs(lines: DataFrame, materialize: Materializer) -> DataFrame:
    """Return, per ``document``, each maximal ``run`` of lines that all occur more than once."""
    line_ids = materialize(
        lines.groupBy("content")
        .count()
        .filter(F.col("count") > 1)
        .withColumn("symbol", F.monotonically_increasing_id())
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("position"))
    line = F.struct("position", "number", "chars", "symbol")
    return (
        salted_join_with_counts(
            lines, line_ids.drop("count"), ["content"], counts=line_ids
        )
        .drop("content")
        .distinct()
        .withColumn("stretch", F.col("position") - row_number)
        .groupBy("document", "stretch")
        .agg(F.sort_array(F.collect_list(line)).alias("run"))
        .select("document", "run")
    )


def _find_duplicate_runs(
    segments: DataFrame, max_depth: int, materialize: Materializer
) -> DataFrame:
    """Find runs that also start earlier: whole duplicate segments and sub-runs of distinct ones."""
    keyed_df = segments.withColumn("content", text_digest(F.col("run.symbol")))
    originals = materialize(
        keyed_df.groupBy("content")
        .agg(
            F.min(F.struct("document", "run")).alias("first"),
            F.count("*").alias("count"),
        )
        .select(
            "content",
            "count",
            "first.*",
            F.monotonically_increasing_id().alias("sequence"),
        )
    )
    segment_starts = originals.select("content", _run_start_key().alias("earliest"))
    full_matches = salted_join_with_counts(
        keyed_df, segment_starts, ["content"], counts=originals
    )

    ranks = compute_suffix_ranks(
        originals.select("sequence", F.col("run.symbol").alias("symbols")), materialize
    )
    truncated_suffixes = F.transform(
        "run", lambda _, offset: F.slice("run", offset + 1, max_depth)
    )
    suffixes = materialize(
        originals.select(
            "sequence",
            "document",
            F.posexplode(truncated_suffixes).alias("offset", "run"),
        )
        .join(ranks, ["sequence", "offset"])
        .select("rank", "document", "run")
    )
    lcp_array = compute_lcp_array(
        suffixes.select("rank", F.col("run.symbol").alias("head"))
    )
    occurrences = materialize(
        salted_join_with_counts(
            suffixes, compute_lcp_intervals(lcp_array), ["rank"]
        ).select(
            "length",
            "interval",
            "document",
            F.slice("run", 1, F.col("length")).alias("run"),
        )
    )
    first_occurrences = materialize(
        occurrences.groupBy("length", "interval")
        .agg(F.min(_run_start_key()).alias("earliest"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    columns = ["document", "run", "earliest"]
    partial_matches = salted_join_with_counts(
        occurrences, first_occurrences, ["length", "interval"], counts=first_occurrences
    ).select(columns)
    return partial_matches.unionByName(full_matches.select(columns)).filter(
        _run_start_key() > F.col("earliest")
    )


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicates into sorted line-number ``runs`` per document."""
    bounds = duplicates.select(
        "document",
        F.col("run")[0].alias("first"),
        F.element_at("run", -1).alias("last"),
    )
    window = Window.partitionBy("document").orderBy("first.position", "last.position")
    prev_max_end = F.max("last.position").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run = F.struct(
        F.min("first.number").alias("first"), F.max("last.number").alias("last")
    )
    return (
        bounds.withColumn("after_gap", F.col("first.position") > prev_max_end + 1)
        .withColumn("gaps", F.count_if("after_gap").over(window))
        .groupBy("document", "gaps")
        .agg(run.alias("run"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    """Rebuild the text from the lines outside the given runs."""
    starts = F.array_prepend(F.transform(runs, lambda run: run["last"] + 1), 0)

    def slice_kept_lines(lines: Column) -> Column:
        stops = F.array_append(runs["first"], F.size(lines))
        return F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )

    # Pass the lines as a lambda argument so the text is split once rather than once per run.
    return F.array_join(
        F.flatten(F.transform(F.array(F.split(text, "\n")), slice_kept_lines)[0]), "\n"
    )


def _run_start_key() -> Column:
    return F.struct("document", F.col("run")[0]["position"].alias("position"))


def _meets_min_length(min_lines: int, min_chars: int) -> Column:
    n_chars = F.aggregate(
        "run", F.lit(0).cast("long"), lambda acc, line: acc + line["chars"]
    )
    return (F.size("run") >= min_lines) | (n_chars >= min_chars)

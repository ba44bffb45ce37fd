"""Benchmark contamination detection by word n-gram overlap.

Documents and benchmark items are normalised to words with a single space on each side. A word is a
run of digits, ASCII letters (lower-cased) and non-ASCII characters. Each n-gram is then a byte
string that only matches on word boundaries, and Wu-Manber searches for all n-grams in one pass.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import as_column
from tractwise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    broadcast_with_code,
    sanitize_text,
)
from tractwise.llm.corpus import text_digest
from tractwise.llm.rows import pack_row_struct, unpack_row_struct
from tractwise.llm.scratch import scratch_tables, materialize_table
from tractwise.llm.wu_manber import WuManberMatcher
from tractwise.operators.frames import union_all
from tractwise.operators.joins import salted_join_with_counts
from tractwise.operators.ranking import with_running_totals

_SLICE_BYTES = 2 * 1024 * 1024
_SPACE = ord(" ")
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_OVERLAP_TYPE = "n_words long, hit_words array<int>, item_ids array<string>"
_LISTS = ("hit_words", "item_ids")


def with_benchmark_overlap_metrics(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
    block_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Add or replace the ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` columns.

    An n-gram is ``window_words`` consecutive words of an item, or all words of a shorter item.
    ``hit_words`` lists the zero-based positions of the document's words covered by any matching
    n-gram; ``item_ids`` lists the distinct items containing those n-grams, sorted as strings.

    Null and empty texts have no words in either input. An item with a null id produces hits but is
    omitted from ``item_ids``, and an empty benchmark produces no hits. The benchmark is broadcast
    in blocks of ``block_bytes`` of text (plus at most one item), with one document scan per block.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        as_column(item_id).cast("string").alias("id"),
        sanitize_text(item_text).alias("text"),
    ).distinct()
    first_block, *other_blocks = _blocks(items, block_bytes)

    def broadcast_index(block: DataFrame) -> Broadcast:
        return broadcast_with_code(spark, _NgramIndex(block.collect(), window_words))

    overlap_df = pack_row_struct(
        docs, overlap=_compute_overlap(broadcast_index(first_block), text)
    )
    if other_blocks:
        with scratch_tables(spark, "benchmark-blocks") as materialize:
            block_hits = []
            for index in map(broadcast_index, other_blocks):
                block_hits.append(materialize(_find_hits_by_text(docs, index, text)))
                index.destroy()
            agg_exprs = [
                _sorted_distinct_array(F.flatten(F.collect_list(name))).alias(name)
                for name in _LISTS
            ]
            other_hits = materialize_table(
                union_all(block_hits).groupBy("digest").agg(*agg_exprs),
                "benchmark-hits",
            )
        merged_cols = [
            _sorted_distinct_array(
                F.concat(f"overlap.{name}", F.coalesce(name, F.array()))
            ).alias(name)
            for name in _LISTS
        ]
        keyed_df = overlap_df.withColumn("digest", text_digest(F.col("row")[text]))
        overlap_df = salted_join_with_counts(
            keyed_df, other_hits, ["digest"], "left"
        ).select("row", F.struct("overlap.n_words", *merged_cols).alias("overlap"))
    output_cols = {name: f"overlap.{name}" for name in ("n_words", *_LISTS)}
    return unpack_row_struct(
        overlap_df, {**output_cols, "contaminated": F.size("overlap.hit_words") > 0}
    )


class _NgramIndex:
    """Inverted index from word n-grams to the benchmark items that contain them."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window_words: int):
        self._items = defaultdict(list)
        for item_id, text in items:
            for ngram in set(_iter_word_ngrams(text, window_words)):
                self._items[ngram].append(item_id)
        self._search = WuManberMatcher(self._items)

    def overlap(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matched item ids for each text."""
        normalized = _to_normalized_bytes(texts)
        spaces = np.flatnonzero(normalized == _SPACE)
        # A text with n words has n + 1 spaces, and each word is indexed by its leading space.
        text_offsets = np.append(
            0, np.searchsorted(spaces, np.flatnonzero(normalized == 0))
        )
        matches = list(self._search.occurrences(normalized.tobytes()))
        starts = np.searchsorted(spaces, [start for start, _ in matches])
        rows = np.searchsorted(text_offsets, starts, side="right") - 1
        positions = starts - text_offsets[rows]

        hits, ngrams = defaultdict(set), defaultdict(set)
        for row, position, (_, ngram) in zip(
            rows.tolist(), positions.tolist(), matches
        ):
            hits[row].update(range(position, position + ngram.count(b" ") - 1))
            ngrams[row].add(ngram)
        all_rows = range(len(texts))
        columns = [
            np.diff(text_offsets) - 1,
            pa.array([sorted(hits[row]) for row in all_rows], pa.list_(pa.int32())),
            pa.array(
                [self._item_ids(ngrams[row]) for row in all_rows], pa.list_(pa.string())
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", *_LISTS])

    def _item_ids(self, ngrams: set[bytes]) -> list[str]:
        return sorted(
            {item_id for ngram in ngrams for item_id in self._items[ngram]} - {None}
        )


def _iter_word_ngrams(text: str, window_words: int) -> Iterator[bytes]:
    words = text.encode().translate(_WORD_BYTES).split()
    for start in range(max(len(words) - window_words + 1, 1) if words else 0):
        yield b" %b " % b" ".join(words[start : start + window_words])


def _to_normalized_bytes(texts: pa.Array) -> np.ndarray:
    """Concatenate texts as ``" word word "``, each ending in a NUL byte that no n-gram matches."""
    padded = [b" %b x" % text for text in texts.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(bytearray().join(padded).translate(_WORD_BYTES), np.uint8)
    data[lengths_to_offsets([len(text) for text in padded])[1:] - 1] = 0
    in_word = data != _SPACE
    return data[np.append(True, in_word[1:] | in_word[:-1])]


def _blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items into one or more blocks by cumulative byte size."""
    item_bytes = F.octet_length(F.concat_ws(" ", "id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    offsets_df = materialize_table(
        with_running_totals(items, [], ["id", "text"], item_bytes), "benchmark-items"
    )
    return [
        offsets_df.filter(
            F.col("before").between(start, start + block_bytes - 1)
        ).select("id", "text")
        for start in range(0, total_bytes, block_bytes)
    ]


def _compute_overlap(index: Broadcast, text: str) -> Column:
    return map_texts(
        lambda texts: index.value.overlap(texts), text, _OVERLAP_TYPE, _SLICE_BYTES
    )


def _find_hits_by_text(docs: DataFrame, index: Broadcast, text: str) -> DataFrame:
    """Return one row for each distinct text with at least one hit."""
    overlap_df = docs.select(
        text_digest(text).alias("digest"),
        F.inline(F.array(_compute_overlap(index, text))),
    )
    return (
        overlap_df.filter(F.size("hit_words") > 0).select("digest", *_LISTS).distinct()
    )


def _sorted_distinct_array(values: Column) -> Column:
    return F.sort_array(F.array_distinct(values))

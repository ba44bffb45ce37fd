"""Executor-side text processing: size-bounded Arrow batch slicing and word tokenization."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.corpus import text_or_empty


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded object, pickled by value so executors don't need this package."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles to ``value``. Standard pickle would only store a class reference."""

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as tasks expect."""
    return F.make_valid_utf8(text_or_empty(text))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF, passing it about ``slice_bytes`` of text at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_batch_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(process_batch, result_type)(sanitize_text(text))


def iter_batch_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``slice_bytes``. A longer text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        max_stop = (
            np.searchsorted(offsets, offsets[start] + slice_bytes, side="right") - 1
        )
        stop = max(int(max_stop), start + 1)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than hashing on large integer arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


@dataclass(frozen=True)
class Pieces:
    """Ordered tokens (words or lines), dictionary-encoded to process each distinct token once."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    text_count: int

    @classmethod
    def of(cls, token_lists: pa.Array) -> "Pieces":
        """Build from one list of tokens per text, dropping empty strings."""
        encoded = pc.list_flatten(token_lists).dictionary_encode()
        codes = encoded.indices.to_numpy()
        rows = pc.list_parent_indices(token_lists).to_numpy()
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[non_empty].astype(np.int64),
            rows[non_empty],
            len(token_lists),
        )

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.rows, minlength=self.text_count)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the token weights of each text, given one integer weight per distinct token."""
        return np.bincount(self.rows, weights[self.codes], self.text_count).astype(
            np.int64
        )


def split_words(texts: pa.Array) -> Pieces:
    """Split each text into words on ASCII whitespace."""
    return Pieces.of(pc.ascii_split_whitespace(texts))


class WordCache:
    """Memoizes a per-word function. The cache is cleared once its words exceed ``max_bytes``."""

    def __init__(self, max_bytes: int = 24 * 1024 * 1024):
        self._max_bytes = max_bytes
        self._forget()

    def map(self, func: Callable[[str], object], words: pa.Array) -> np.ndarray:
        """Apply ``func`` to ``words``, which must be distinct. Always pass the same function."""
        if self._words.nbytes > self._max_bytes:
            self._forget()
        words = words.cast(self._words.type)
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hit_indices = positions[positions >= 0]
        results = np.empty(len(words), object)
        is_miss = np.ones(len(words), bool)
        results[hit_indices], is_miss[hit_indices] = (
            self._results[positions >= 0],
            False,
        )

        new_words = words.filter(is_miss)
        new_results = map(func, new_words.to_numpy(zero_copy_only=False))
        results[is_miss] = np.fromiter(new_results, object)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = np.concatenate([self._results, results[is_miss]])
        return results

    def _forget(self) -> None:
        self._words, self._results = pa.array([], pa.large_string()), np.empty(
            0, object
        )

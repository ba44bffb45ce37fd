"""Word n-grams, their MinHash bands and their exact Jaccard similarity, for texts inside a task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tractwise.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_DENSE_CELLS = 4 * 1024 * 1024


@dataclass(frozen=True)
class Banding:
    """Signatures of ``bands`` times ``rows`` minima. Texts that agree in a band are compared."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """The most selective banding that finds a pair at ``threshold`` with chance ``recall``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1).")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach recall {recall} at {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """The chance that two texts with this Jaccard similarity agree in some band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class Shingles:
    """The 64-bit hashes of all word n-grams of some texts, text after text, and their numbers."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "Shingles":
        """Words are lower-cased. A text with fewer than ``n``, but not none, is one n-gram."""
        words = split_words(texts)
        spellings = (
            pc.utf8_lower(words.distinct)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)
        # Zeros after each text keep n-grams from reaching into the next one.
        lengths = words.counts()
        starts = lengths_to_offsets(lengths + n)
        spaced = np.zeros(starts[-1], np.uint64)
        spaced[np.arange(len(words.codes)) + n * words.rows] = word_hashes[words.codes]
        grams = _combine_hashes([spaced[k : len(spaced) - n + k] for k in range(n)])
        counts = np.maximum(lengths - n + 1, lengths > 0)
        return cls(grams[concat_ranges(starts[:-1], counts)], counts)

    def band_hashes(self, banding: Banding, seed: int) -> pa.Array:
        """Per text one hash for each band of its signature; none if it has no words."""
        random = np.random.default_rng(seed)
        factors, shifts = random.integers(
            2**32, size=(2, banding.bands * banding.rows), dtype="u4"
        )
        values = (self.hashes >> np.uint64(32)).astype(np.uint32)
        filled = self.counts > 0
        starts = lengths_to_offsets(self.counts)[:-1][filled]
        minima = np.array(
            [
                np.minimum.reduceat(values * a + b, starts)
                for a, b in zip(factors | 1, shifts)
            ]
        )
        bands = _combine_hashes(np.split(minima.astype(np.uint64), banding.rows)).view(
            np.int64
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(filled * banding.bands), bands.T.ravel()
        )

    def similarities(self) -> np.ndarray:
        """The Jaccard similarity of the whole n-gram sets of every two texts; 0 on the diagonal."""
        texts = len(self.counts)
        grams = (
            pa.array(self.hashes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        pairs = sorted_distinct(
            grams * texts + np.repeat(np.arange(texts), self.counts)
        )
        grams, rows = np.divmod(pairs, texts)
        sizes = np.bincount(rows, minlength=texts)

        # Intersections are products of 0/1 matrices over the n-grams that several texts have.
        is_shared = np.bincount(grams) > 1
        columns = (np.cumsum(is_shared) - 1)[grams[is_shared[grams]]]
        rows = rows[is_shared[grams]]
        common = np.zeros((texts, texts))
        width = math.ceil(_MAX_DENSE_CELLS / texts)
        for start in range(0, is_shared.sum(), width):
            part = slice(*np.searchsorted(columns, [start, start + width]))
            has_gram = np.zeros((texts, columns[part][-1] - start + 1), np.float32)
            has_gram[rows[part], columns[part] - start] = 1
            common += has_gram @ has_gram.T
        np.fill_diagonal(common, 0)
        return common / np.maximum(sizes[:, None] + sizes - common, 1)


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """One hash from several arrays of hashes, element by element; their order matters."""
    total = np.zeros_like(parts[0])
    for part in parts:
        total += part
        total *= _HASH_MULTIPLIER
        total ^= total >> np.uint64(29)
    return total

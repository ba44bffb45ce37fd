"""Wu-Manber multi-pattern search (1994) for byte strings, vectorized with NumPy.

A window the length of the shortest pattern slides over the text. Its suffix block is looked up in
the shift table to find how far the window can advance without missing a match. When the shift is
zero, the suffix hash selects a bucket of patterns, the prefix hash filters that bucket, and the
remaining candidates are verified against the text.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

_MAX_BLOCK_BYTES = 8
_MAX_WINDOW_BYTES = 32
_MAX_TABLE_BITS = 25
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The text is split into lanes of this length, whose windows all advance in one vectorized step.
_LANE_BYTES = 512


class WuManberMatcher:
    """Finds all occurrences of non-empty patterns, including overlapping ones.

    Patterns are grouped into power-of-two length ranges so that a few short patterns don't limit
    the shift distance for all the others.
    """

    def __init__(self, patterns: Iterable[bytes]):
        length_groups = defaultdict(list)
        for pattern in patterns:
            length_groups[min(len(pattern), _MAX_WINDOW_BYTES).bit_length()].append(
                pattern
            )
        self._tables = [_WuManberTables(group) for group in length_groups.values()]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield ``(start, pattern)`` for each match, in no particular order."""
        blocks = _sliding_uint64_blocks(text)
        for tables in self._tables:
            for end, pattern in tables.candidates(blocks):
                if text.endswith(pattern, 0, end):
                    yield end - len(pattern), pattern


class _WuManberTables:
    """Shift table and hash buckets built from the last ``window`` bytes of each pattern."""

    def __init__(self, patterns: list[bytes]):
        self.window = min(_MAX_WINDOW_BYTES, *map(len, patterns))
        self.block = min(_MAX_BLOCK_BYTES, (self.window + 1) // 2)
        self.bits = min(_MAX_TABLE_BITS, (8 * self.window * len(patterns)).bit_length())
        suffixes = _sliding_uint64_blocks(
            b"".join(pattern[-self.window :] for pattern in patterns)
        )
        ends = self.window * np.arange(1, len(patterns) + 1)

        max_shift = self.window - self.block + 1
        self.shifts = np.full(2**self.bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._hash_before(suffixes, ends - shift)] = shift

        keys = self._bucket_keys(suffixes, ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = [patterns[index] for index in order]

    def candidates(self, blocks: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield ``(end, pattern)`` for each candidate match, to be verified by the caller."""
        ends = self._stops(blocks)
        keys = self._bucket_keys(blocks, ends)
        lows = np.searchsorted(self.keys, keys)
        highs = np.searchsorted(self.keys, keys, "right")
        for end, low, high in np.column_stack([ends, lows, highs])[
            lows < highs
        ].tolist():
            for pattern in self.patterns[low:high]:
                yield end, pattern

    def _stops(self, blocks: np.ndarray) -> np.ndarray:
        """Return the window end positions with a zero shift, where a match is possible."""
        ends = np.arange(self.window, len(blocks) + 1, _LANE_BYTES)
        limits = np.minimum(ends + _LANE_BYTES, len(blocks) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[self._hash_before(blocks, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < limits
            ends, limits = ends[is_active], limits[is_active]
        return np.concatenate(candidate_ends)

    def _bucket_keys(self, blocks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (high bits) and prefix hash (low bits) into one key."""
        prefix_hashes = self._hash_before(blocks, ends - self.window + self.block)
        return (self._hash_before(blocks, ends) << self.bits) | prefix_hashes

    def _hash_before(self, blocks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block = blocks[ends - self.block] & np.uint64(256**self.block - 1)
        return ((block * _HASH_MULTIPLIER) >> np.uint64(64 - self.bits)).astype(
            np.int64
        )


def _sliding_uint64_blocks(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(_MAX_BLOCK_BYTES), strides=(1,))

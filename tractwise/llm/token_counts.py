"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton yields vocabulary matches in order of end position. For each position,
the Viterbi pass stores only the best score and the token count of the best path, so it needs no
lattice and no backtracking. The rules follow SentencePiece's unigram encoder (Kudo, 2018), with
scores summed in double precision as in the ``tokenizers`` library:

- Ties between paths are broken in favor of the one whose last piece starts earliest.
- A character with no single-character piece can match as unknown, at the minimum score minus 10.
- With byte fallback, an unknown character counts as one token per byte. Without it, consecutive
  unknown characters count as a single token.
"""

from collections.abc import Collection, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tractwise.llm.batches import (
    Pieces,
    WordCache,
    map_texts,
    lengths_to_offsets,
    broadcast_with_code,
)

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_SLICE_BYTES = 4 * 1024 * 1024


class UnigramCounter:
    """Counts tokens given a vocabulary of pieces and scores, where U+2581 represents a space.

    Texts are normalized with ``normalizer`` if provided; otherwise only a leading space is added.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalizer: SentencePieceProcessor | None = None,
    ):
        pieces = {
            piece.replace(_SPACE_MARK, " "): score for piece, score in scores.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in pieces if len(piece) == 1)
        self._unknown_score = min(pieces.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normalizer = normalizer
        self._may_cut = _find_splittable_byte_pairs(pieces, byte_fallback)
        self._counts = WordCache()

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramCounter":
        """Build a counter from the pieces, scores and normalizer of a SentencePiece model file.

        BPE models are loaded the same way, so their counts reflect unigram segmentation over the
        BPE vocabulary rather than the model's merge rules.
        """
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, ids)), model)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = self._split(
            list(map(self._normalize, texts.cast(pa.large_binary()).to_pylist()))
        )
        return words.totals(
            np.array(self._counts.map(self._viterbi, words.distinct), np.int64)
        )

    def _normalize(self, text: bytes) -> bytes:
        if text:
            text = (
                b" " + text
                if self._normalizer is None
                else self._normalizer.normalize(text)
            )
        return text.replace(_SPACE_MARK.encode(), b" ")

    def _split(self, texts: list[bytes]) -> Pieces:
        """Split texts at boundaries that no token can span.

        Every segmentation includes these boundaries, so the per-word counts can be summed.
        """
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_split = np.zeros(len(data) + 1, bool)
        values = np.frombuffer(data, np.uint8)
        is_split[1:-1] = self._may_cut.ravel()[
            values[:-1] * np.uint16(256) + values[1:]
        ]
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        buffers = pa.py_buffer(splits), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(splits) - 1, *buffers)
        return Pieces.of(
            pa.LargeListArray.from_arrays(np.searchsorted(splits, text_offsets), words)
        )

    def _viterbi(self, word: str) -> int:
        # Matches are ordered by end position, then longest first, so a strict ">" breaks ties.
        matches = self._automaton.iter(word)
        unk_score = self._unknown_score
        if not self._characters.issuperset(word):
            unknowns = [
                (i, (1, unk_score))
                for i, c in enumerate(word)
                if c not in self._characters
            ]
            matches = sorted([*matches, *unknowns], key=lambda match: match[0])
        best_scores = [0.0] + [-np.inf] * len(word)
        counts = [0] * len(best_scores)
        last_unknown_end = -1
        for last_index, (length, score) in matches:
            end = last_index + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                n_tokens = 1
                if score == unk_score:
                    n_tokens = self._unknown_tokens(
                        word[last_index], last_unknown_end == last_index
                    )
                    last_unknown_end = end
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + n_tokens,
                )
        return counts[-1]

    def _unknown_tokens(self, character: str, follows_unknown: bool) -> int:
        if self._byte_fallback:
            return len(character.replace(" ", _SPACE_MARK).encode())
        return 0 if follows_unknown else 1


def with_token_counts(
    docs: DataFrame, counter: UnigramCounter, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text (0 if null or empty).

    BOS and EOS tokens are not counted. Runs in a single pass with no shuffle.
    """
    counter_bc = broadcast_with_code(docs.sparkSession, counter)
    n_tokens = map_texts(
        lambda texts: pa.array(counter_bc.value.count(texts)),
        text_col,
        "long",
        _SLICE_BYTES,
    )
    return docs.withColumn("n_tokens", n_tokens)


def _find_splittable_byte_pairs(
    pieces: Collection[str], byte_fallback: bool
) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that form a character boundary no token spans."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    if not byte_fallback:
        # Consecutive unknown characters form one token, so only split before a known character.
        can_split &= [byte < 0x80 and chr(byte) in pieces for byte in range(256)]
    for piece in map(str.encode, pieces):
        for pair in zip(piece, piece[1:]):
            can_split[pair] = False
    return can_split

"""Per-text repetition and tokenizer fertility metrics used by the quality rules."""

from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor

from tractwise.llm.batches import (
    Pieces,
    WordCache,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    split_words,
)
from tractwise.llm.vocabularies import read_bpe_ranks

MEASURES_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_tokens long, chars_per_token double, chars_per_byte_token double, "
    "fallback_share double, token_entropy double"
)

# Unicode scripts to detect. Words that match none of them are classified as "Other".
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Han",
    "Hiragana",
    "Katakana",
)

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level merging takes quadratic time, so longer words are encoded in chunks of this length.
_PART_CHARS = 1024


class TextProfiler:
    """Computes text metrics using a SentencePiece model with byte fallback and a byte-level BPE.

    Each distinct word is encoded once, as if preceded by a space. Whitespace is not counted.
    """

    def __init__(
        self, sentencepiece_model_path: str | Path, bpe_ranks_path: str | Path
    ):
        self._pieces = SentencePieceProcessor(model_file=str(sentencepiece_model_path))
        self._is_byte = np.array(
            [self._pieces.is_byte(i) for i in range(len(self._pieces))]
        )
        self._bytes = tiktoken.Encoding(
            Path(bpe_ranks_path).stem,
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=read_bpe_ranks(bpe_ranks_path),
            special_tokens={},
        )
        self._encodings = WordCache()

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return one ``MEASURES_TYPE`` struct per text. Numeric fields are 0 if it has no words."""
        words = split_words(texts)
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        symbol_counts = pc.count_substring_regex(
            words.distinct, "[#*$%&|<>]"
        ).to_numpy()
        word_chars = words.totals(word_lengths)
        metrics = {
            "n_words": words.counts(),
            "word_chars": word_chars,
            "n_symbols": words.totals(symbol_counts),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "script": _detect_dominant_scripts(words, word_lengths),
            **self._fertility(words, word_chars),
        }
        return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))

    def _fertility(
        self, words: Pieces, word_chars: np.ndarray
    ) -> dict[str, np.ndarray]:
        encodings = self._encodings.map(self._encode, words.distinct)
        flat_encodings = np.frombuffer(b"".join(encodings), np.int32)
        lengths = np.fromiter(map(len, encodings), np.int64) // flat_encodings.itemsize
        starts = lengths_to_offsets(lengths)[:-1]
        n_tokens = words.totals(lengths - 1)
        token_ids = flat_encodings[
            concat_ranges(starts[words.codes] + 1, lengths[words.codes] - 1)
        ]

        vocab_size = len(self._is_byte)
        safe_n_tokens = np.maximum(n_tokens, 1)
        row_token_keys = (
            np.repeat(np.arange(words.text_count) * vocab_size, n_tokens) + token_ids
        )
        row_token_keys, counts = np.unique(row_token_keys, return_counts=True)
        rows, token_ids = np.divmod(row_token_keys, vocab_size)
        token_probs = counts / safe_n_tokens[rows]

        def weighted_mean(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows, token_probs * values, words.text_count).astype(
                float
            )

        return {
            "n_tokens": n_tokens,
            "chars_per_token": word_chars / safe_n_tokens,
            "chars_per_byte_token": word_chars
            / np.maximum(words.totals(flat_encodings[starts]), 1),
            "fallback_share": weighted_mean(self._is_byte[token_ids]),
            "token_entropy": weighted_mean(-np.log2(token_probs)),
        }

    def _encode(self, word: str) -> bytes:
        """Return the byte-level BPE token count followed by the SentencePiece IDs, packed as int32."""
        prefixed_word, n_byte_tokens = f" {word}", 0
        for start in range(0, len(prefixed_word), _PART_CHARS):
            n_byte_tokens += len(
                self._bytes.encode_ordinary(prefixed_word[start : start + _PART_CHARS])
            )
        return array("i", [n_byte_tokens, *self._pieces.encode(word)]).tobytes()


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = Pieces.of(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)
    distinct_keys = sorted_distinct(
        (lines.codes * len(texts) + lines.rows)[has_word[lines.codes]]
    )
    return lines.totals(has_word) - np.bincount(
        distinct_keys % len(texts), minlength=len(texts)
    )


def _count_repeated_trigram_words(words: Pieces) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in it."""
    codes = words.codes
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    # Map each text's bigrams to dense IDs first, so the exact trigram key fits in 64 bits.
    bigrams = (words.rows[starts] * vocab_size + codes[starts]) * vocab_size + codes[
        starts + 1
    ]
    _, bigrams, bigram_counts = np.unique(
        bigrams, return_inverse=True, return_counts=True
    )
    starts = starts[bigram_counts[bigrams] > 1]
    bigrams = bigrams[bigram_counts[bigrams] > 1]
    trigrams = bigrams * vocab_size + codes[starts + 2]
    _, trigrams, trigram_counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[starts[trigram_counts[trigrams] > 1, None] + np.arange(3)] = (
        True
    )
    return np.bincount(words.rows[in_repeated_trigram], minlength=words.text_count)


def _detect_dominant_scripts(words: Pieces, word_lengths: np.ndarray) -> pa.Array:
    """Return the script whose words have the most characters per text; ties go to the first listed."""
    script_names = ["Other", *SCRIPTS]
    script_ids = np.zeros(len(word_lengths), np.int64)
    unmatched = np.arange(len(word_lengths))
    for script_id, script in enumerate(SCRIPTS, start=1):
        matches = pc.match_substring_regex(
            words.distinct.take(unmatched), rf"\p{{{script}}}"
        )
        matches = matches.to_numpy(zero_copy_only=False)
        script_ids[unmatched[matches]], unmatched = script_id, unmatched[~matches]
    has_letter = pc.match_substring_regex(words.distinct, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    row_script_keys = words.rows * len(script_names) + script_ids[words.codes]
    char_counts = np.bincount(
        row_script_keys,
        (word_lengths * has_letter)[words.codes],
        words.text_count * len(script_names),
    )
    return pa.array(script_names).take(
        char_counts.reshape(-1, len(script_names)).argmax(axis=1)
    )

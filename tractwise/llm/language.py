"""Language identification using a byte-level CNN applied to every window of a text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import as_column
from tractwise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    broadcast_with_code,
    sanitize_text,
)
from tractwise.llm.byte_network import PADDING, ByteCNN, split_byte_windows
from tractwise.operators.frames import collect_bounded

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MAX_LANGUAGES = 10_000
_SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: tuple[str, ...]
    network: ByteCNN
    window_bytes: int

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its byte-weighted mean probability."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            windows, counts = _to_byte_windows(texts, self.window_bytes)
            byte_counts = np.maximum((windows != PADDING).sum(axis=1, keepdims=True), 1)
            weighted_probs = self.network.probabilities(windows) * byte_counts
            votes = np.add.reduceat(weighted_probs, lengths_to_offsets(counts)[:-1])
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            languages[has_letter] = np.array(self.languages, object)[
                votes.argmax(axis=1)
            ][has_letter]
            scores[has_letter] = (votes.max(axis=1) / votes.sum(axis=1))[has_letter]
        columns = [pa.array(languages, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    examples: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_rows: int = 20_000,
    sample_chars: int = 512,
    widths: Sequence[int] = (1, 2, 3, 4),
    filters_per_width: int = 16,
    window_bytes: int = 64,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train on a sample of the rows that have a language label and at least one letter of text.

    The sample holds at most ``sample_rows`` excerpts of up to ``sample_chars`` characters, roughly
    balanced across languages. Sampling is based on text hashes, so the model is independent of
    partitioning and ids, and duplicate texts count once. If there are no usable rows, the model's
    ``languages`` is empty.
    """
    labelled_df = examples.select(
        sanitize_text(text).alias("text"),
        as_column(language).cast("string").alias("language"),
    ).filter(F.col("language").isNotNull())
    sample = _sample_balanced_by_language(
        labelled_df, sample_rows, sample_chars, seed
    ).toArrow()
    languages, class_ids = np.unique(sample["language"].to_numpy(), return_inverse=True)
    network = ByteCNN(widths, filters_per_width, len(languages), seed)
    if len(languages):
        windows, counts = _to_byte_windows(
            sample["excerpt"].combine_chunks(), window_bytes
        )
        network.train(windows, np.repeat(class_ids, counts), steps)
    return LanguageModel(tuple(languages), network, window_bytes)


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` column and its confidence ``score``, from 0 to 1.

    Texts are never truncated. Null texts and texts without letters get ``und`` and a score of 0, as
    do all texts if the model has no languages. Ties go to the first language in sort order.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    prediction = map_texts(
        lambda texts: broadcast_model.value.predict(texts),
        text,
        "lang_pred string, score double",
        _SLICE_BYTES,
    )
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _to_byte_windows(
    texts: pa.Array, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    return split_byte_windows(
        pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist(), window_bytes
    )


def _sample_balanced_by_language(
    labelled_df: DataFrame, max_rows: int, max_chars: int, seed: int
) -> DataFrame:
    """Give each text a pseudo-random rank within its language and sample the lowest ranks."""
    counts = collect_bounded(
        labelled_df.groupBy("language").count(), _MAX_LANGUAGES, "languages"
    )
    count_map = F.create_map(*[F.lit(value) for row in counts for value in row])

    def uniform_hash(salt: int) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "text"), F.lit(2**52)) / 2**52
        )

    rank = uniform_hash(0) * count_map.cast("map<string, long>")[F.col("language")]
    start = uniform_hash(1) * F.greatest(F.length("text") - max_chars + 1, F.lit(1))
    excerpt = F.substring("text", start.cast("int") + 1, F.lit(max_chars))
    return (
        labelled_df.select(rank.alias("place"), "language", excerpt.alias("excerpt"))
        .filter(F.col("excerpt").rlike(_LETTER))
        .filter(
            F.col("place")
            < _compute_sample_cutoff([count for _, count in counts], max_rows)
        )
        .distinct()
        .orderBy("place", "language", "excerpt")
        .limit(max_rows)
    )


def _compute_sample_cutoff(language_counts: list[int], row_budget: int) -> float:
    """Return twice the per-language quota after reallocating what small languages cannot fill."""
    for i, count in enumerate(sorted(language_counts)):
        quota = row_budget / (len(language_counts) - i)
        if count >= quota:
            return 2 * quota
        row_budget -= count
    return float("inf")

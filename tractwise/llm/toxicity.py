"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is a binary n-gram indicator
multiplied by the n-gram's log-count ratio between toxic and non-toxic texts. This regularizes
discriminative n-grams weakly and all others strongly, so the signal from a few insults is not
diluted in a long text. Counts and weights are computed from all input rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tractwise.functions import as_column
from tractwise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    broadcast_with_code,
    iter_batch_slices,
    sorted_distinct,
    sanitize_text,
)
from tractwise.llm.scratch import scratch_tables

_SLICE_BYTES = 128 * 1024
_BLOCK_CHARS = 2 * _SLICE_BYTES
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Pseudocount per n-gram for additive smoothing, split between classes in proportion to their size.
_SMOOTHING = 1.0


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes the n-grams of lowercased, space-padded texts into ``2 ** bits`` buckets."""

    sizes: tuple[int, ...] = (4, 5, 6)
    bits: int = 22

    def present(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row, bucket) pairs, filtered by ``bucket_mask`` if given."""
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_ids = np.repeat(
            np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
        )
        pairs = np.empty(0, np.int64)
        for start in range(0, len(code_points), _BLOCK_CHARS):
            block = slice(start, start + _BLOCK_CHARS + max(self.sizes) - 1)
            block_pairs = self._pairs(code_points[block], row_ids[block], bucket_mask)
            pairs = sorted_distinct(np.concatenate([pairs, *block_pairs]))
        return pairs >> self.bits, pairs & (2**self.bits - 1)

    def mask(self, buckets: np.ndarray) -> np.ndarray:
        """Return a boolean mask over all buckets that is true for the given ones."""
        bucket_mask = np.zeros(2**self.bits, bool)
        bucket_mask[buckets] = True
        return bucket_mask

    def _pairs(
        self,
        code_points: np.ndarray,
        row_ids: np.ndarray,
        bucket_mask: np.ndarray | None,
    ) -> Iterator[np.ndarray]:
        """Yield one array per n-gram size, with each (row, bucket) pair packed into an int64.

        Line breaks are treated as spaces.
        """
        code_points = np.maximum(code_points, ord(" "))
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for size in range(1, max(self.sizes) + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size in self.sizes:
                buckets = hashes >> (32 - self.bits)
                start_rows = row_ids[: len(hashes)]
                is_valid = start_rows == row_ids[size - 1 :]
                if bucket_mask is not None:
                    is_valid &= bucket_mask.take(buckets)
                yield (start_rows[is_valid].astype(np.int64) << self.bits) | buckets[
                    is_valid
                ]


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over sorted buckets, with each weight premultiplied by its naive Bayes ratio."""

    grams: CharNgramHasher
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text_col: Column | str) -> Column:
        """Return the probability that the full text is toxic.

        Null and empty texts are scored from the intercept alone.
        """
        model_bc = broadcast_with_code(spark, (self, self.grams.mask(self.buckets)))

        def predict_proba(texts: pa.Array) -> pa.Array:
            model, bucket_mask = model_bc.value
            row_ids, buckets = model.grams.present(texts, bucket_mask)
            weights = model.weights[np.searchsorted(model.buckets, buckets)]
            margins = model.intercept + np.bincount(row_ids, weights, len(texts))
            return pa.array(0.5 + 0.5 * np.tanh(margins / 2))

        return map_texts(predict_proba, text_col, "double", _SLICE_BYTES)


def fit_toxicity_model(
    train_df: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    hasher: CharNgramHasher = CharNgramHasher(),
    min_ratio: float = 1.0,
    l2_penalty: float = 10.0,
) -> ToxicityModel:
    """Train on all rows labeled 0 or 1, ignoring other rows and treating null texts as empty.

    An n-gram is selected only if its absolute log-count ratio exceeds ``min_ratio`` by two standard
    errors. ``l2_penalty`` is relative to the summed loss. If no n-gram is selected (e.g. a class is
    missing or the input is empty), the model predicts the smoothed fraction of toxic rows, which is
    below 0.5 unless they are the majority. At most ``2 ** hasher.bits`` ratios are collected to the
    driver.
    """
    labeled_df = train_df.select(
        sanitize_text(text_col).alias("text"),
        as_column(label_col).cast("double").alias("label"),
    ).where(F.col("label").isin(0, 1))
    with scratch_tables(train_df.sparkSession, "toxicity") as store:
        buckets, ratios = _compute_log_count_ratios(
            store(_count_texts_by_bucket(labeled_df, hasher)), min_ratio
        )
        if len(buckets) == 0:
            n_rows, n_toxic = labeled_df.agg(
                F.count("*"), F.count_if(F.col("label") == 1)
            ).first()
            return ToxicityModel(
                hasher,
                buckets,
                ratios,
                math.log((n_toxic + 1) / (n_rows - n_toxic + 2)),
            )
        features_df = store(
            _build_scaled_features(labeled_df, hasher, buckets, ratios).hint(
                "rebalance"
            )
        )
        lr_model = LogisticRegression(
            regParam=l2_penalty / features_df.count(),
            standardization=False,
            maxIter=60,
            tol=1e-5,
        ).fit(features_df)
    return ToxicityModel(
        hasher, buckets, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
    scored_df = docs.withColumn("score", model.score(docs.sparkSession, text_col))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _count_texts_by_bucket(labeled_df: DataFrame, hasher: CharNgramHasher) -> DataFrame:
    """Return each bucket's document frequency in the ``clean`` and ``toxic`` classes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2**hasher.bits, 2), np.int32)
        for batch in batches:
            labels = batch["label"].to_numpy().astype(np.int64)
            for chunk in iter_batch_slices(batch["text"], _SLICE_BYTES):
                row_ids, buckets = hasher.present(batch["text"][chunk])
                np.add.at(
                    counts.reshape(-1),
                    2 * buckets + labels[chunk][row_ids],
                    np.int32(1),
                )
        seen = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
        )

    return (
        labeled_df.mapInArrow(count_partition, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def _compute_log_count_ratios(
    counts: DataFrame, min_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative buckets in ascending order, along with their log-count ratios."""
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.empty(0, np.int64), np.empty(0)
    toxic_fraction = total_toxic / (total_clean + total_toxic)
    smoothed_toxic = F.col("toxic") + _SMOOTHING * toxic_fraction
    smoothed_clean = F.col("clean") + _SMOOTHING * (1 - toxic_fraction)
    ratio = F.log(smoothed_toxic / total_toxic) - F.log(smoothed_clean / total_clean)
    selected = (
        counts.where(
            F.abs(ratio) - 2 * F.sqrt(1 / smoothed_toxic + 1 / smoothed_clean)
            > min_ratio
        )
        .select("bucket", ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _build_scaled_features(
    labeled_df: DataFrame,
    hasher: CharNgramHasher,
    buckets: np.ndarray,
    ratios: np.ndarray,
) -> DataFrame:
    """Return each text's ``label`` and a sparse ``features`` vector of its n-gram ratios."""
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_mask = hasher.mask(buckets)
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], _SLICE_BYTES):
                texts = batch["text"][chunk]
                row_ids, matched_buckets = hasher.present(texts, bucket_mask)
                indices = np.searchsorted(buckets, matched_buckets).astype(np.int32)
                offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(texts)))
                fields = [
                    np.zeros(len(texts), np.int8),
                    np.full(len(texts), len(buckets), np.int32),
                    pa.ListArray.from_arrays(
                        offsets, indices, vector_type["indices"].type
                    ),
                    pa.ListArray.from_arrays(
                        offsets, ratios[indices], vector_type["values"].type
                    ),
                ]
                sparse_vectors = pa.StructArray.from_arrays(
                    fields, fields=list(vector_type)
                )
                yield pa.record_batch(
                    {"label": batch["label"][chunk], "features": sparse_vectors}
                )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    return labeled_df.mapInArrow(vectorize_partition, schema)

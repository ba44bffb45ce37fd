"""Document quality filtering based on tokenizer fertility.

Tokenizers trained on ordinary prose split it into long, varied tokens. Markup, symbol noise and
broken encodings produce short tokens, byte fallback or highly repetitive tokens. Typical values
vary by language and script, so the outlier bands are estimated from the corpus itself.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import as_column
from tractwise.llm.batches import map_texts, broadcast_with_code
from tractwise.llm.corpus import text_or_empty
from tractwise.llm.scratch import materialize_table
from tractwise.llm.text_measures import MEASURES_TYPE, TextProfiler
from tractwise.operators.joins import lookup_join

FERTILITY_METRICS = (
    "chars_per_token",
    "chars_per_byte_token",
    "fallback_share",
    "token_entropy",
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Hard limits for scripts with good vocabulary coverage, applied regardless of corpus size or quality.
_WELL_COVERED_SCRIPT_LIMITS = {
    "chars_per_token": (1.2, 10.0),
    "fallback_share": (0.0, 0.3),
    "token_entropy": (3.0, float("inf")),
}
SCRIPT_LIMITS = {
    "Latin": _WELL_COVERED_SCRIPT_LIMITS,
    "Cyrillic": _WELL_COVERED_SCRIPT_LIMITS,
}

_PEER_GROUP_COLUMNS = ["script", "language", "octave"]
_SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class OutlierBands:
    """Settings for how far a metric may deviate from the median of a document's peer group.

    Peers have the same script, language and log2 token count bucket. Groups smaller than
    ``min_peers`` fall back to ignoring length, and then language. A band extends ``deviations``
    robust standard deviations on each side of the median, and at least ``min_share`` times
    ``max(median, 1)``.
    """

    deviations: float = 5.0
    min_share: float = 0.06
    min_peers: int = 30

    def around(self, quartiles: Column) -> Column:
        """Return the band's ``low`` and ``high`` bounds, given an array of the three quartiles."""
        median = quartiles[1]
        robust_stddev = (quartiles[2] - quartiles[0]) / 1.349
        min_half_width = self.min_share * F.greatest(median, F.lit(1.0))
        half_width = F.greatest(self.deviations * robust_stddev, min_half_width)
        return F.struct(
            (median - half_width).alias("low"), (median + half_width).alias("high")
        )


def assess_quality(
    docs: DataFrame,
    profiler: TextProfiler,
    doc_id: str = "doc_id",
    text: str = "text",
    language: str | None = "lang",
    bands: OutlierBands = OutlierBands(),
) -> DataFrame:
    """Return the ``doc_id``, full-text metrics and quality flags for each row of ``docs``.

    ``base_failed`` flags texts with fewer than 50 words or with over half their words in repeated
    trigrams, which includes null and empty texts. ``out_of_band`` lists the fertility metrics that
    fall outside their band or the script's limits; bounds are inclusive. ``kept`` is true when
    both checks pass.

    Bands are estimated from all texts that pass the base rule, counting duplicates once. Rows
    without a language are grouped together. Other columns of ``docs`` are ignored, and no text is
    shuffled.
    """
    broadcast_profiler = broadcast_with_code(docs.sparkSession, profiler)
    metrics = map_texts(
        lambda batch: broadcast_profiler.value.measure(batch),
        text,
        MEASURES_TYPE,
        _SLICE_BYTES,
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics_df = materialize_table(
        docs.select(
            as_column(doc_id).alias("doc_id"),
            text_or_empty(language or F.lit(None)).alias("language"),
            F.inline(F.array(metrics)),
        ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive),
        "quality",
    ).withColumn("octave", F.floor(F.log2(F.col("n_tokens") + 1)))

    outlier_metrics = F.array_compact(
        F.array(*(F.when(_is_outlier(metric), metric) for metric in FERTILITY_METRICS))
    )
    return (
        lookup_join(
            metrics_df,
            _compute_peer_bands(metrics_df, bands),
            _PEER_GROUP_COLUMNS,
            "left",
        )
        .select(
            *metrics_df.drop("language", "octave").columns,
            outlier_metrics.alias("out_of_band")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("out_of_band") == 0))
    )


def _compute_peer_bands(metrics_df: DataFrame, bands: OutlierBands) -> DataFrame:
    """Return each peer group's ``bands`` from the finest rollup level that has enough rows."""
    # Exact percentiles hold every distinct value in memory, so round to limit the cardinality.
    metric_bounds = [
        bands.around(F.percentile(F.round(metric, 3), [0.25, 0.5, 0.75])).alias(metric)
        for metric in FERTILITY_METRICS
    ]
    rollup_df = (
        metrics_df.filter(~F.col("base_failed"))
        .select(*_PEER_GROUP_COLUMNS, *FERTILITY_METRICS)
        .distinct()
        .rollup(*_PEER_GROUP_COLUMNS)
        .agg(
            F.when(F.count("*") >= bands.min_peers, F.struct(*metric_bounds)).alias(
                "bands"
            )
        )
    )
    by_length_df = rollup_df.filter("octave IS NOT NULL")
    by_language_df = rollup_df.filter("octave IS NULL AND language IS NOT NULL")
    by_script_df = rollup_df.filter("language IS NULL")
    return (
        by_length_df.join(
            by_language_df.selectExpr("script", "language", "bands AS wider"),
            _PEER_GROUP_COLUMNS[:2],
        )
        .join(by_script_df.selectExpr("script", "bands AS widest"), "script")
        .select(
            *_PEER_GROUP_COLUMNS, F.coalesce("bands", "wider", "widest").alias("bands")
        )
    )


def _is_outlier(metric: str) -> Column:
    value = F.col(metric)
    band = F.col("bands")[metric]
    out_of_bounds = ~value.between(band["low"], band["high"])
    for script, limits in SCRIPT_LIMITS.items():
        if metric in limits:
            out_of_bounds |= (F.col("script") == script) & ~value.between(
                *limits[metric]
            )
    return out_of_bounds

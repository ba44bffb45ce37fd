"""Personal data (PII) detection by bootstrapping from known entities, in pure DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The seeds and all other
identifier-like tokens are the *instances* of a bipartite graph, with edges to the context
*patterns* around their mentions. Scores are propagated iteratively (Agichtein and Gravano,
"Snowball", 2000): a pattern's confidence comes from the instances it extracts, and a reliable
pattern passes a score to its other instances, which may in turn make further patterns reliable.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.corpus import text_digest, document_key
from tractwise.llm.mentions import FORMATS, IDENTIFIER_FORMAT, find_mentions
from tractwise.llm.scratch import Materializer, scratch_tables, materialize_table
from tractwise.operators.joins import salted_join_with_counts

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

# Confidences never decrease, so they have converged once their sum grows by less than this.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating scores from the seeds, which have a score of 1.

    A pattern's confidence is the sum of its distinct instances' scores divided by their count plus
    ``prior``, so duplicate texts add no evidence. Once it reaches ``min_confidence``, the pattern's
    instances score ``decay`` times that confidence. Propagation stops after ``passes`` iterations
    or when the confidences converge.
    """

    min_confidence: float = 0.6
    prior: float = 2.0
    decay: float = 0.95
    passes: int = 5

    def scores(
        self, edges_df: DataFrame, seeds_df: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return the ``score`` of each accepted ``instance``, given its distinct ``pattern`` edges."""
        scores_df = seeds_df = seeds_df.select("instance", F.lit(1.0).alias("score"))
        confidence = F.round(F.sum("score") / (F.count("*") + self.prior), 9)
        previous_total = 0.0
        for _ in range(self.passes):
            reliable_patterns_df = materialize(
                salted_join_with_counts(edges_df, scores_df, ["instance"], "left")
                .groupBy("pattern")
                .agg(confidence.alias("confidence"))
                .filter(F.col("confidence") >= self.min_confidence)
            )
            total_confidence = (
                reliable_patterns_df.agg(F.sum("confidence")).first()[0] or 0.0
            )
            if total_confidence - previous_total < _CONVERGENCE_TOLERANCE:
                break
            previous_total = total_confidence
            propagated_df = salted_join_with_counts(
                edges_df, reliable_patterns_df, ["pattern"]
            ).select("instance", (self.decay * F.col("confidence")).alias("score"))
            max_score = F.max("score").alias("score")
            scores_df = materialize(
                propagated_df.unionByName(seeds_df).groupBy("instance").agg(max_score)
            )
        return scores_df


def find_personal_data(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    known_values: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ID and its ``spans``, each with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by start
    and then by kind: ``email``, ``ip``, ``card`` and ``phone``, which may overlap one another, then
    ``identifier`` for bootstrapped matches, which never overlap the other kinds. The ``value``
    column of ``known_values`` supplies additional seeds, such as customer numbers.

    Null and empty texts have no spans, and identical texts have identical spans regardless of ID.
    Other columns of ``docs`` are ignored. The texts are scanned twice but never shuffled.
    """
    with scratch_tables(docs.sparkSession, "personal-data") as materialize:
        mentions_df = materialize(
            _drop_overlapping_identifiers(find_mentions(docs, text).distinct())
        )
        seeds_df = mentions_df.filter(F.col("kind") != IDENTIFIER_FORMAT.kind).select(
            "instance"
        )
        if known_values is not None:
            seeds_df = seeds_df.union(known_values.select(text_digest("value")))
        edges_df = mentions_df.select(
            F.explode("patterns").alias("pattern"), "instance"
        ).distinct()
        scores_df = bootstrap.scores(
            materialize(edges_df), materialize(seeds_df.distinct()), materialize
        )
        spans_df = _group_spans_by_text(
            salted_join_with_counts(mentions_df, scores_df, ["instance"])
        )
        doc_keys_df = materialize(
            docs.select(F.inline(F.array(document_key(doc_id, text))))
        )
        result_df = materialize_table(
            salted_join_with_counts(doc_keys_df, spans_df, ["digest"], "left"),
            "personal-data",
        )
    return result_df.select(
        F.col("id").alias(doc_id),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
    )


def _drop_overlapping_identifiers(mentions_df: DataFrame) -> DataFrame:
    """Drop identifier mentions that overlap a fixed-format mention."""
    is_fixed_format = F.col("kind") != IDENTIFIER_FORMAT.kind
    text_window = Window.partitionBy("digest")
    max_fixed_end = F.max(F.when(is_fixed_format, F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_fixed_start = F.min(F.when(is_fixed_format, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlaps = (max_fixed_end > F.col("start")) | (next_fixed_start < F.col("end"))
    flagged_df = mentions_df.withColumn("overlaps", overlaps.eqNullSafe(True))
    return flagged_df.filter(is_fixed_format | ~F.col("overlaps")).drop("overlaps")


def _group_spans_by_text(mentions_df: DataFrame) -> DataFrame:
    kind_order = F.array_position(F.lit([fmt.kind for fmt in FORMATS]), F.col("kind"))
    sortable_span = F.struct(
        "start", kind_order, F.struct("kind", "start", "end", "score").alias("span")
    )
    spans = F.sort_array(F.collect_list(sortable_span))["span"]
    return mentions_df.groupBy("digest").agg(spans.alias("spans"))

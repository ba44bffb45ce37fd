"""A generalized suffix array over integer sequences, built and queried with DataFrames.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). As in Larsson and Sadakane's
variant, a rank is the number of smaller suffixes, so breaking one tie never changes the rank of
another suffix, and each iteration only sorts the suffixes that are still tied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.numbering import get_block_id, with_exclusive_prefix_sum
from tractwise.llm.scratch import Materializer
from tractwise.operators.frames import union_all
from tractwise.operators.joins import salted_join_with_counts

# Marks the end of a sequence and sorts before every rank.
_END_SENTINEL = -1
_SUFFIX_KEY = ["sequence", "offset"]

# Number intervals in blocks of 1,024 ranks to keep parallelism high even for small arrays.
_INTERVAL_BLOCK_BITS = 10


def compute_suffix_ranks(
    sequences_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the ``rank`` of the suffix at each ``offset`` in the ``symbols`` of each ``sequence``.

    Equal suffixes share a rank. The iteration count is logarithmic in the longest repeat's length.
    """
    tied_df = sequences_df.select(
        "sequence",
        F.size("symbols").alias("size"),
        F.lit(0).cast("long").alias("rank"),
        F.posexplode("symbols").alias("offset", "next"),
    )
    resolved_dfs, prefix_length = [], 1
    while True:
        refined_df = materialize(
            _refine_tied_ranks(tied_df, prefix_length, materialize)
        )
        ranks_df = union_all([*resolved_dfs, refined_df]).select(*_SUFFIX_KEY, "rank")
        if refined_df.filter("tied").isEmpty():
            return ranks_df
        resolved_dfs.append(refined_df.filter("NOT tied"))
        next_ranks_df = ranks_df.select(
            "sequence",
            (F.col("offset") - prefix_length).alias("offset"),
            F.col("rank").alias("next"),
        )
        tied_df = (
            refined_df.filter("tied")
            .join(next_ranks_df, _SUFFIX_KEY, "left")
            .fillna({"next": _END_SENTINEL})
        )
        prefix_length *= 2


def compute_lcp_array(suffixes_df: DataFrame) -> DataFrame:
    """Return the longest common prefix (LCP) length of each distinct ``rank`` and its predecessor.

    Suffixes are only compared within ``head``, an array of their leading symbols.
    """
    distinct_df = suffixes_df.groupBy("rank", "head").count()
    previous_df = distinct_df.select(
        (F.col("rank") + F.col("count")).alias("rank"), F.col("head").alias("previous")
    )
    return distinct_df.join(previous_df, "rank", "left").select(
        "rank",
        F.size("head").alias("reach"),
        _common_prefix_length("head", "previous").alias("lcp"),
    )


def compute_lcp_intervals(lcp_df: DataFrame) -> DataFrame:
    """Return the ``interval`` ID for each ``rank`` and each ``length`` up to its ``reach``.

    An interval is a maximal range of the suffix array in which adjacent suffixes share a prefix of
    at least ``length`` symbols. It contains all occurrences of one n-gram of that length.
    """
    ngrams_df = lcp_df.select(
        "rank", "lcp", F.explode(F.sequence(F.lit(1), "reach")).alias("length")
    )
    is_interval_start = (F.col("lcp") < F.col("length")).cast("int")
    block_id = get_block_id("rank", _INTERVAL_BLOCK_BITS)
    numbered_df = with_exclusive_prefix_sum(
        ngrams_df, "opened", ["length"], block_id, ["rank"], is_interval_start, levels=2
    )
    return numbered_df.select(
        "rank", "length", (F.col("opened") + is_interval_start).alias("interval")
    )


def _refine_tied_ranks(
    tied_df: DataFrame, prefix_length: int, materialize: Materializer
) -> DataFrame:
    """Break ties within each rank by ``next``, sorting only the distinct ``(rank, next)`` pairs."""
    max_suffix_length = F.max(F.col("size") - F.col("offset")).alias("longest")
    pairs_df = materialize(
        tied_df.groupBy("rank", "next").agg(
            F.count("*").alias("count"), max_suffix_length
        )
    )
    rank_offsets_df = with_exclusive_prefix_sum(
        pairs_df, "ahead", ["rank"], get_block_id("next"), ["next"], F.col("count")
    )
    return salted_join_with_counts(
        tied_df, rank_offsets_df, ["rank", "next"], counts=pairs_df
    ).select(
        *_SUFFIX_KEY,
        "size",
        (F.col("rank") + F.col("ahead")).alias("rank"),
        ((F.col("count") > 1) & (F.col("longest") > prefix_length)).alias("tied"),
    )


def _common_prefix_length(left: str, right: str) -> Column:
    matches = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.coalesce(
        F.array_position(F.array_append(matches, False), False) - 1, F.lit(0)
    )

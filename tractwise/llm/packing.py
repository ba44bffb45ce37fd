"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Chunks are hash-partitioned into groups of bounded size, which distributes every
source and cluster evenly, and each group is packed by one task.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.functions import as_column
from tractwise.llm.numbering import (
    get_block_id,
    with_unique_hash,
    with_exclusive_prefix_sum,
)
from tractwise.llm.scratch import scratch_tables, materialize_table


def pack_documents(
    docs: DataFrame,
    capacity: int,
    doc_id: str = "doc_id",
    length: str = "n_tokens",
    source: str = "source",
    cluster: str = "cluster",
    chunks_per_group: int = 4096,
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens and return one row per document chunk.

    A chunk is the ``n_tokens`` tokens beginning at ``start`` in document ``doc_id``. It is placed
    at ``offset`` in bin ``bin_id``; bin IDs are consecutive from 0. No bin holds two chunks with
    the same ``source`` or the same duplicate ``cluster``. Nulls in these columns never conflict.

    A document with a null or non-positive length yields one empty chunk with a null ``bin_id``.
    Duplicate rows are packed separately. Ties between chunks of equal length are broken by hash, so
    the result does not depend on partitioning. Other columns of ``docs`` are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    metadata_df = docs.select(
        as_column(doc_id).alias("doc_id"),
        as_column(source).alias("source"),
        as_column(cluster).alias("cluster"),
        F.greatest(as_column(length).cast("long"), F.lit(0)).alias("length"),
    )
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(capacity)
    )
    chunks_df = (
        metadata_df.withColumn("start", F.explode(chunk_starts))
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("start"), F.lit(capacity))
        )
        .drop("length")
    )
    with scratch_tables(docs.sparkSession, "packing") as materialize:
        hashed_df = materialize(
            with_unique_hash(chunks_df, "turn", chunks_df.columns, materialize)
        )
        num_groups = max(math.ceil(hashed_df.count() / chunks_per_group), 1)
        grouped_df = hashed_df.withColumn("group", F.pmod("turn", F.lit(num_groups)))

        def pack(group: pa.Table) -> pa.Table:
            return _pack_group(group, capacity)

        schema = StructType(
            [*grouped_df.schema, *StructType.fromDDL("bin long, offset long")]
        )
        packed_df = materialize(
            grouped_df.filter("n_tokens > 0")
            .groupBy("group")
            .applyInArrow(pack, schema)
        )
        bin_counts_df = packed_df.groupBy("group").agg((F.max("bin") + 1).alias("bins"))
        first_bin_ids_df = with_exclusive_prefix_sum(
            bin_counts_df, "first", [], get_block_id("group"), ["group"], F.col("bins")
        )
        assigned_df = packed_df.join(first_bin_ids_df, "group").select(
            *chunks_df.columns,
            (F.col("first") + F.col("bin")).alias("bin_id"),
            "offset"
        )
        empty_chunks_df = hashed_df.filter("n_tokens = 0").select(chunks_df.columns)
        return materialize_table(
            assigned_df.unionByName(empty_chunks_df, allowMissingColumns=True), "packed"
        )


def assign_best_fit_bins(
    chunks: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(bin_id, offset)`` for each ``(size, source_bit, cluster_bit)`` chunk.

    Open bins are sorted by remaining capacity, then by creation order, and track their sources and
    clusters in bitmasks. The search starts at the fullest bin that fits the chunk and scans forward
    until it finds one with neither bit set.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    bin_count = 0
    for size, source_bit, cluster_bit in chunks:
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = bin_count
            source_mask = 0
            cluster_mask = 0
            bin_count += 1
        yield bin_id, capacity - remaining
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    sorted_group = group.sort_by([("n_tokens", "descending"), ("turn", "ascending")])
    sizes = sorted_group["n_tokens"].to_pylist()
    chunks = zip(
        sizes,
        _assign_bitmasks(sorted_group["source"]),
        _assign_bitmasks(sorted_group["cluster"]),
    )
    bins, offsets = np.array(list(assign_best_fit_bins(chunks, capacity)), np.int64).T
    return sorted_group.append_column("bin", pa.array(bins)).append_column(
        "offset", pa.array(offsets)
    )


def _assign_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Assign a unique bit to each distinct value, so bitmasks never report false conflicts."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]

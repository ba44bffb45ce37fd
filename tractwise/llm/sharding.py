"""Sharding by consistent hashing with bounded loads, in pure DataFrame operations.

Each shard owns many virtual nodes on a 64-bit hash ring, and a row is assigned to the first node
clockwise from its key. Rows that overflow a full shard move to the next node whose shard has spare
capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). Each iteration processes all pending rows at
once and fills at least one shard, typically half of the open ones. Iterations after the first only
process the overflow.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions import as_column
from tractwise.llm.numbering import (
    BLOCK_BITS,
    with_unique_hash,
    with_exclusive_prefix_sum,
)
from tractwise.llm.rows import pack_row_struct, unpack_row_struct
from tractwise.llm.scratch import scratch_tables, materialize_table
from tractwise.operators.frames import union_all

# The ring is broadcast, so its size is limited.
MAX_RING_NODES = 2**21

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_MIN_QUEUE_BITS = 8


def with_shards(
    df: DataFrame,
    key_cols: Sequence[str],
    num_shards: int,
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Add or replace each row's ``shard`` and its ``slot``, a consecutive 0-based index per shard.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With no slack, shard
    sizes differ by at most one; with more slack, fewer rows move when shards or rows are added.
    Rows that reach a shard in the same iteration are assigned in content hash order, so the result
    does not depend on partitioning.

    Null keys are treated like any other key. Duplicate keys and rows start at the same node, take
    one slot each and overflow as usual. All columns are shuffled, so drop large ones first.
    """
    if (
        num_shards < 1
        or virtual_nodes < 1
        or slack < 0
        or num_shards * virtual_nodes > MAX_RING_NODES
    ):
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_NODES} nodes and a slack of 0 or more."
        )
    spark = df.sparkSession
    hashed_df = pack_row_struct(df, position=F.xxhash64(*map(as_column, key_cols)))
    hashed_df = hashed_df.withColumn("content", F.xxhash64(F.col("row").cast("string")))
    with scratch_tables(spark, "sharding") as materialize:
        pending_df = materialize(
            with_unique_hash(hashed_df, "turn", ["content"], materialize).drop(
                "content"
            )
        )
        total_rows = pending_df.count()
        capacities = _compute_shard_capacities(total_rows, num_shards, slack)
        loads = [0] * num_shards
        queue_bits = max(
            (total_rows // num_shards).bit_length() - BLOCK_BITS, _MIN_QUEUE_BITS
        )
        assigned_dfs = []
        while not assigned_dfs or sum(loads) < total_rows:
            open_shards = [
                shard for shard in range(num_shards) if loads[shard] < capacities[shard]
            ]
            routed_df = _assign_to_next_ring_node(
                pending_df, open_shards, virtual_nodes
            )
            block_id = F.shiftright("turn", 64 - queue_bits)
            ranked_df = with_exclusive_prefix_sum(
                routed_df, "ahead", ["shard"], block_id, ["turn"], F.lit(1)
            )
            ranked_df = materialize(
                ranked_df.withColumn("slot", _lookup_by_shard(loads) + F.col("ahead"))
            )
            within_capacity = F.col("slot") < _lookup_by_shard(capacities)
            assigned_dfs.append(ranked_df.filter(within_capacity))
            pending_df = ranked_df.filter(~within_capacity).select(pending_df.columns)
            for shard, count in (
                ranked_df.filter(within_capacity).groupBy("shard").count().collect()
            ):
                loads[shard] += count
        return materialize_table(
            unpack_row_struct(
                union_all(assigned_dfs), {"shard": "shard", "slot": "slot"}
            ),
            "shards",
        )


def _compute_shard_capacities(
    total_rows: int, num_shards: int, slack: float
) -> list[int]:
    """Split a total capacity of ``1 + slack`` times the row count as evenly as possible."""
    base_capacity, remainder = divmod(
        total_rows + math.ceil(total_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _lookup_by_shard(values: list[int]) -> Column:
    return _array_literal(values)[F.col("shard")]


def _array_literal(values: list[int]) -> Column:
    """Build a constant array column without making a JVM call per element."""
    return F.from_json(F.lit(str(values)), "array<long>")


def _assign_to_next_ring_node(
    pending_df: DataFrame, shard_ids: list[int], virtual_nodes: int
) -> DataFrame:
    """Add the ``shard`` of the first node at or after each row's ``position``.

    The ring is bucketed into roughly one cell per node, turning the range join into an equi-join.
    """
    cell_shift = 63 - (len(shard_ids) * virtual_nodes).bit_length()
    cells = F.sequence(
        F.shiftright("low", cell_shift), F.shiftright("high", cell_shift)
    )
    ranges_df = _build_ring_ranges(
        pending_df.sparkSession, shard_ids, virtual_nodes
    ).withColumn("cell", F.explode(cells))
    return (
        pending_df.withColumn("cell", F.shiftright("position", cell_shift))
        .join(F.broadcast(ranges_df), "cell")
        .filter(F.col("position").between(F.col("low"), F.col("high")))
        .select(*pending_df.columns, "shard")
    )


def _build_ring_ranges(
    spark: SparkSession, shard_ids: list[int], virtual_nodes: int
) -> DataFrame:
    """Return each virtual node's ``shard`` and inclusive hash range, from ``low`` to ``high``."""
    nodes_df = (
        spark.range(virtual_nodes, numPartitions=1)
        .select(
            "id", F.explode(_array_literal(shard_ids).cast("array<int>")).alias("shard")
        )
        .select("shard", F.xxhash64("shard", "id").alias("high"))
    )
    wraparound_df = nodes_df.agg(F.min_by("shard", "high"), F.lit(_HIGHEST))
    previous_high = F.lag("high").over(
        Window.partitionBy(F.lit(0)).orderBy("high", "shard")
    )
    return nodes_df.union(wraparound_df).withColumn(
        "low", F.coalesce(previous_high + 1, F.lit(_LOWEST))
    )

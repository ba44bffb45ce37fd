"""Distributed connected components using randomised contraction.

In each iteration, every node is merged into the node with the lowest hash among itself and its
neighbours. This removes a constant fraction of the nodes on average, regardless of topology, so the
iteration count is logarithmic in the size of the largest component
(Bögeholz, Brand and Todor, 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.scratch import Materializer
from tractwise.operators.joins import salted_join_with_counts


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list of ``node`` and ``other`` columns.

    Each component is identified by the id of one of its nodes.
    """
    mappings = []
    for iteration in count():
        symmetric_edges = edges.union(edges.select("other", "node"))

        def hash_key(column: str, seed: int = iteration):
            return F.struct(
                F.xxhash64(F.lit(seed), column).alias("draw"),
                F.col(column).alias("node"),
            )

        representative = F.min(F.least(hash_key("node"), hash_key("other")))["node"]
        degree = F.count("*").alias("count")
        mappings.append(
            materialize(
                symmetric_edges.groupBy("node").agg(
                    representative.alias("component"), degree
                )
            )
        )
        for endpoint in ("node", "other"):
            edges = _relabel_nodes(edges, endpoint, mappings[-1], degrees=mappings[-1])
        edges = materialize(
            edges.filter(F.col("node") != F.col("other"))
            .select(F.least("node", "other"), F.greatest("node", "other"))
            .toDF("node", "other")
            .distinct()
        )
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components, degrees=mapping)
    return components.select("node", "component")


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component in ``mapping``, if it has one.

    The ``count`` in ``degrees`` is an approximate upper bound on the rows per node, used to salt
    the join.
    """
    lookup = mapping.select("node", "component").toDF(column, "_merged")
    key_counts = degrees.select("node", "count").toDF(column, "count")
    joined = salted_join_with_counts(df, lookup, [column], "left", key_counts)
    return joined.withColumn(column, F.coalesce("_merged", column)).select(df.columns)

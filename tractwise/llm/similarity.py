"""A document self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Identical texts are deduplicated into one *node*, so exact duplicates never expand into pairs.
2. Nodes are shuffled by their band hashes. Nodes that share a bucket are candidates.
3. Each bucket is split into blocks of bounded size, and each pair of blocks forms a *tile*. One
   task verifies a tile on the full n-gram sets, so skewed buckets are distributed rather than capped.
4. A pair is assigned to the first band in which its hashes match. It is therefore counted exactly
   once, and a tile can return one row per node instead of one per pair.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.batches import map_texts, sanitize_text
from tractwise.llm.components import connected_components
from tractwise.llm.corpus import text_digest, document_key, text_or_empty
from tractwise.llm.minhash import Banding, Shingles
from tractwise.llm.rows import pack_row_struct, unpack_row_struct
from tractwise.llm.scratch import Materializer, scratch_tables, materialize_table
from tractwise.operators.joins import salted_join_with_counts

_SLICE_BYTES = 2 * 1024 * 1024

TileReducer = Callable[[pa.Table, np.ndarray], pa.Table]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose Jaccard similarity is at least ``threshold``.

    Documents are compared as sets of n-grams of ``shingle_words`` lowercased words, and every link
    is verified. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. A text shorter than an n-gram counts as one n-gram; null
    texts and texts without words are never linked. Duplicate rows are treated like any other exact
    duplicates. ``block_texts`` and ``block_bytes`` control tile size and don't affect the result.
    """

    doc_id: str = "doc_id"
    text: str = "text"
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 512
    block_bytes: int = 2 * 1024 * 1024
    seed: int = 0

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ID, ``class_id`` and ``n_links``, the number of rows it is linked to.

        A class is a connected component of linked rows, identified by its lowest ID (nulls first).
        """
        return self._classified(docs).select(
            F.col("document.id").alias(self.doc_id),
            F.col("leader.id").alias("class_id"),
            "n_links",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one unmodified row per class: the one with the lowest ID, breaking ties by MD5."""
        representatives_df = self._classified(docs).filter(
            F.col("document") == F.col("leader")
        )
        keyed_df = pack_row_struct(docs, document=document_key(self.doc_id, self.text))
        distinct_df = keyed_df.dropDuplicates(["document"])
        return unpack_row_struct(
            distinct_df.join(
                representatives_df.select("document").distinct(), "document"
            ),
            {},
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return similar pairs of distinct texts as ``left_id``, ``right_id`` and ``similarity``.

        Each text is identified by its lowest document ID, and ``left_id`` is the lower of the two.
        """
        with scratch_tables(docs.sparkSession, "jaccard-join") as materialize:
            nodes_df = materialize(_build_nodes(self._signatures(docs)))
            schema = "left long, right long, similarity double"
            links_df = verified_df = materialize(
                self._verified(docs, nodes_df, _extract_tile_pairs, schema, materialize)
            )
            for side in ("left", "right"):
                keys_df = nodes_df.select("node", "document").toDF(side, f"{side}_key")
                links_df = salted_join_with_counts(
                    links_df, keys_df, [side], counts=verified_df.groupBy(side).count()
                )
            pairs_df = links_df.select(
                F.least("left_key", "right_key")["id"].alias("left_id"),
                F.greatest("left_key", "right_key")["id"].alias("right_id"),
                "similarity",
            )
            return materialize_table(pairs_df, "similar-pairs")

    def _classified(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``document`` key, class representative (``leader``) and ``n_links``."""
        with scratch_tables(docs.sparkSession, "jaccard-join") as materialize:
            signatures_df = materialize(self._signatures(docs))
            nodes_df = materialize(_build_nodes(signatures_df))
            schema = "node long, other long, partners long"
            verified_df = materialize(
                self._verified(docs, nodes_df, _summarize_tile, schema, materialize)
            )
            link_counts_df = verified_df.groupBy("node").agg(
                F.sum("partners").alias("partners")
            )
            components_df = connected_components(
                verified_df.select("node", "other"), materialize
            )
            node_components_df = materialize(
                nodes_df.join(
                    link_counts_df.join(components_df, "node"), "node", "left"
                ).select(
                    "document",
                    F.coalesce("component", "node").alias("component"),
                    (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias(
                        "n_links"
                    ),
                )
            )
            doc_keys_df = signatures_df.select("document", "document.digest")
            classified_df = salted_join_with_counts(
                doc_keys_df,
                _find_component_representatives(node_components_df, materialize),
                ["digest"],
                "left",
            ).select(
                "document",
                F.coalesce("leader", "document").alias("leader"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
            )
            return materialize_table(classified_df, "similarity-classes")

    def _signatures(self, docs: DataFrame) -> DataFrame:
        banding = Banding.for_recall(self.threshold, self.recall, self.max_hashes)

        def compute_band_hashes(texts: pa.Array) -> pa.Array:
            return Shingles.of(texts, self.shingle_words).band_hashes(
                banding, self.seed
            )

        return docs.select(
            document_key(self.doc_id, self.text).alias("document"),
            F.octet_length(text_or_empty(self.text)).alias("bytes"),
            map_texts(
                compute_band_hashes, self.text, "array<long>", _SLICE_BYTES
            ).alias("bands"),
        )

    def _blocks(self, buckets_df: DataFrame) -> DataFrame:
        """Return the buckets to verify and the number of ``blocks`` to split each into.

        A bucket with the same members as one in an earlier band adds no new pairs and is skipped.
        """
        required_blocks = F.greatest(
            F.col("count") / self.block_texts, F.col("bytes") / self.block_bytes
        )
        return (
            buckets_df.groupBy("count", "bytes", "lowest", "membership")
            .agg(
                F.min("band").alias("band"), F.min_by("bucket", "band").alias("bucket")
            )
            .select(
                "band",
                "bucket",
                F.least(F.ceil(required_blocks), "count").cast("int").alias("blocks"),
            )
        )

    def _verified(
        self,
        docs: DataFrame,
        nodes_df: DataFrame,
        reducer: TileReducer,
        schema: str,
        materialize: Materializer,
    ) -> DataFrame:
        """Verify candidate pairs and apply ``reducer`` to each tile and its similarity matrix."""
        members_df = nodes_df.select(
            "node", "bytes", F.posexplode("bands").alias("band", "bucket")
        )
        buckets_df = materialize(_find_candidate_buckets(members_df))
        candidates_df = (
            salted_join_with_counts(
                members_df,
                self._blocks(buckets_df),
                ["band", "bucket"],
                counts=buckets_df,
            )
            .groupBy("node")
            .agg(F.collect_list(F.struct("band", "bucket", "blocks")).alias("buckets"))
            .join(nodes_df, "node")
            .select("document.digest", "node", "copies", "bands", "buckets")
        )
        texts_df = docs.select(
            text_digest(self.text).alias("digest"),
            sanitize_text(self.text).alias("text"),
        )

        def verify_tile(tile: pa.Table) -> pa.Table:
            return reducer(tile, self._links_of_tile(tile))

        return (
            candidates_df.join(texts_df.dropDuplicates(["digest"]), "digest")
            .select("node", "copies", "bands", "text", F.inline("buckets"))
            .withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
            .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns(
                {
                    "low": F.least("block", "facing"),
                    "high": F.greatest("block", "facing"),
                }
            )
            .groupBy("band", "bucket", "low", "high")
            .applyInArrow(verify_tile, schema)
        )

    def _links_of_tile(self, tile: pa.Table) -> np.ndarray:
        """Return the similarity matrix, zeroing pairs below the threshold or owned by other tiles."""
        similarity = Shingles.of(
            tile["text"].combine_chunks(), self.shingle_words
        ).similarities()
        left, right = np.nonzero(similarity >= self.threshold)
        is_owned = tile["block"].to_numpy()[left] == tile["facing"].to_numpy()[right]
        bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
        for earlier_band in bands.T[: tile["band"][0].as_py()]:
            is_owned &= earlier_band[left] != earlier_band[right]
        links = np.zeros_like(similarity)
        links[left[is_owned], right[is_owned]] = similarity[
            left[is_owned], right[is_owned]
        ]
        return links


def _build_nodes(signatures_df: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct text that contains words.

    Each node has its lowest ``document`` key and its row count, ``copies``.
    """
    return (
        signatures_df.groupBy(F.col("document.digest"), "bytes", "bands")
        .agg(F.min("document").alias("document"), F.count("*").alias("copies"))
        .drop("digest")
        .withColumn("node", F.monotonically_increasing_id())
        .filter(F.size("bands") > 0)
    )


def _find_candidate_buckets(members_df: DataFrame) -> DataFrame:
    """Return the ``count``, ``bytes`` and membership fingerprint of each multi-member bucket."""
    return (
        members_df.groupBy("band", "bucket")
        .agg(
            F.count("*").alias("count"),
            F.sum("bytes").alias("bytes"),
            F.min("node").alias("lowest"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
        )
        .filter(F.col("count") > 1)
    )


def _find_component_representatives(
    node_components_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each text's ``digest``, ``n_links`` and the lowest document key in its component."""
    representative = F.min("document").alias("leader")
    component_size = F.count("*").alias("count")
    representatives_df = materialize(
        node_components_df.groupBy("component").agg(representative, component_size)
    )
    joined_df = salted_join_with_counts(
        node_components_df, representatives_df, ["component"], counts=representatives_df
    )
    return joined_df.select("document.digest", "leader", "n_links")


def _extract_tile_pairs(tile: pa.Table, links: np.ndarray) -> pa.Table:
    left, right = np.nonzero(np.triu(links))
    nodes = tile["node"].to_numpy()
    return pa.table(
        {"left": nodes[left], "right": nodes[right], "similarity": links[left, right]}
    )


def _summarize_tile(tile: pa.Table, links: np.ndarray) -> pa.Table:
    """Return each linked node's count of linked rows and one edge that preserves connectivity."""
    nodes = tile["node"].to_numpy()
    adjacency = links > 0
    link_counts = adjacency @ tile["copies"].to_numpy()
    labels, previous_labels = nodes, None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1),
            labels,
        )
    return pa.table({"node": nodes, "other": labels, "partners": link_counts}).filter(
        link_counts > 0
    )

import zlib
from bisect import bisect_left

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_extra_columns
from tests.support import assert_same_rows
from tractwise.llm.jobs import SHARDS, shard_assignments
from tractwise.llm.sharding import with_shards


def assert_balanced(assignments: pd.DataFrame, num_shards: int) -> None:
    counts = assignments.shard.value_counts().reindex(range(num_shards), fill_value=0)
    assert counts.sum() == len(assignments) and counts.max() - counts.min() <= 1
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_hash_ring_assignment_skips_only_full_shards(spark, without_python):
    nodes_df = spark.range(4).withColumn("shard", F.explode(F.lit(list(range(5)))))
    ring = sorted(
        map(tuple, nodes_df.select(F.xxhash64("shard", "id"), "shard").collect())
    )
    input_df = spark.range(500).withColumn("at", F.xxhash64("id"))
    assignments = with_shards(
        input_df, ["id"], 5, virtual_nodes=4, slack=0.1
    ).toPandas()
    loads = assignments.shard.value_counts()
    assert loads.max() == 110

    skipped_shards = []
    for key_hash, shard in zip(assignments["at"], assignments.shard):
        start = bisect_left(ring, (key_hash,))
        probe_order = [owner for _, owner in ring[start:] + ring[:start]]
        skipped_shards += probe_order[: probe_order.index(shard)]
    assert skipped_shards and (loads[skipped_shards] == 110).all()


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        with_shards(spark.range(6000), ["id"], n).toPandas() for n in (7, 8)
    )
    assert_balanced(before, 7)
    assert_balanced(after, 8)
    joined = before.merge(after, on="id")
    assert 1 / 8 <= (joined.shard_x != joined.shard_y).mean() < 0.18


def test_edge_case_and_duplicate_rows_get_unique_slots_regardless_of_partitioning(
    spark,
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "b"), (1, "x" * 2_000_000)]
    rows += [(7, "hot")] * 40
    docs = with_extra_columns(
        make_documents_df(spark, rows), "slot", "row", "position", "turn"
    )
    sharded_df = with_shards(docs, ["doc_id"], 3)
    assert sharded_df.columns == [*docs.columns, "shard"]
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("slot"))
    assert_balanced(sharded_df.select("shard", "slot").toPandas(), 3)
    assert_same_rows(with_shards(docs.coalesce(1), ["doc_id"], 3), sharded_df)


@pytest.mark.parametrize("count", [0, 2])
def test_handles_fewer_rows_than_shards(spark, count):
    assignments = with_shards(spark.range(count), ["id"], 24).toPandas()
    assert len(assignments) == count
    assert_balanced(assignments, 24)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        with_shards(spark.range(1), ["id"], 0)


def test_sample_corpus_is_sharded_evenly(spark, corpus_dir, corpus):
    assignments = shard_assignments(spark, corpus_dir).toPandas()
    assert_balanced(assignments, SHARDS)
    text_bytes = corpus.text.str.encode("utf-8")
    expected = zip(corpus.doc_id, text_bytes.map(len) + 8, text_bytes.map(zlib.crc32))
    assert_same_rows(assignments[["doc_id", "size", "text_crc32"]], expected)
    assert set(assignments.law) == {"rows"} and assignments.grown_shard.isna().all()

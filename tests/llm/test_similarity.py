import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_extra_columns,
    generate_words,
)
from tests.support import assert_same_rows
from tractwise.llm import minhash
from tractwise.llm.components import connected_components
from tractwise.llm.jobs import near_duplicate_classes
from tractwise.llm.minhash import Banding, Shingles
from tractwise.llm.scratch import scratch_tables
from tractwise.llm.similarity import JaccardJoin
from tractwise.operators.frames import create_local_df


def grams(text: str | None) -> set[tuple]:
    tokens = (text or "").lower().encode().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def jaccard(a: set, b: set) -> float:
    intersection_size = len(a & b)
    return intersection_size / max(len(a) + len(b) - intersection_size, 1)


def brute_force_clusters(rows) -> list[tuple]:
    shingle_sets = [grams(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged

    def min_doc_id(cluster):
        return min(
            (rows[i][0] for i in cluster),
            key=lambda doc_id: (doc_id is not None, doc_id),
        )

    return [
        (row[0], min_doc_id(cluster), degree)
        for row, cluster, degree in zip(rows, clusters, degrees)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Near duplicates, a transitive chain, pairs on both sides of the threshold, and edge cases."""
    rng = random.Random(0)

    def mutate_tokens(tokens, num_edits):
        positions = set(rng.sample(range(len(tokens)), num_edits))
        return " ".join(
            f"{token}x" if i in positions else token for i, token in enumerate(tokens)
        )

    cluster_words = generate_words(rng, 120)
    chain_words = generate_words(rng, 200)
    long_doc_words = generate_words(rng, 100_000)
    unique_words = [f"w{n}" for n in range(104)]
    texts = [mutate_tokens(cluster_words, n % 4) for n in range(48)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:84]),
        " ".join(unique_words[21:]),
    ]
    texts += [
        mutate_tokens(long_doc_words, 0),
        mutate_tokens(long_doc_words, 50),
        "Two Words",
        "two\n words ",
        *EDGE_CASE_TEXTS * 2,
    ]
    return [*enumerate(texts), (1, texts[1]), (2, "another text"), (None, texts[50])]


@pytest.mark.parametrize("block_texts", [512, 7], ids=["whole buckets", "tiles"])
def test_clusters_and_degrees_match_brute_force(spark, rows, block_texts):
    docs = with_extra_columns(
        make_documents_df(spark, rows), "class_id", "node", "bands"
    )
    result_df = JaccardJoin(block_texts=block_texts).classes(docs)
    assert_same_rows(result_df, brute_force_clusters(rows))


def test_skewed_buckets_clusters_and_duplicates_match_brute_force(spark, hot_keys):
    base_text = " ".join(f"w{n}" for n in range(60))
    rows = list(
        enumerate(
            [f"{base_text} {n}" for n in range(30)] + [base_text, None, "other"] * 15
        )
    )
    assert_same_rows(
        JaccardJoin().classes(make_documents_df(spark, rows)),
        brute_force_clusters(rows),
    )


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, rows):
    unique_id_rows = rows[:-3]
    distinct_docs = sorted(
        (n, grams(text))
        for text, n in {t: n for n, t in reversed(unique_id_rows)}.items()
    )
    pairs = [
        (a, b, jaccard(left, right))
        for (a, left), (b, right) in combinations(distinct_docs, 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.8]
    assert 0.8 in [similarity for _, _, similarity in expected]
    assert_same_rows(
        JaccardJoin(block_texts=20).pairs(make_documents_df(spark, unique_id_rows)),
        expected,
    )


def test_deduplicate_keeps_one_full_row_per_cluster(spark):
    text = " ".join(f"w{n}" for n in range(50))
    rows = [
        (3, text),
        (3, text),
        (5, text),
        (4, f"{text} more"),
        (9, "other"),
        (7, None),
        (8, ""),
    ]
    docs = with_extra_columns(make_documents_df(spark, rows), "row", "document")
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df,
        [(*row, "mine", "mine", "mine") for row in [rows[0], *rows[4:]]],
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, small_city):
    rows = (
        spark.read.parquet(f"{small_city}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        near_duplicate_classes(spark, small_city), brute_force_clusters(rows)
    )


def test_picks_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 and Banding(21, 6).recall(0.8) < 0.9999
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    token_lists = [[f"{pair}-{n}" for n in range(54)] for pair in range(500)]
    texts = pa.array(
        [" ".join(tokens[:size]) for tokens in token_lists for size in (54, 44)]
    )
    bands = np.array(
        Shingles.of(texts, 5).band_hashes(Banding(24, 5), seed=0).to_pylist()
    )
    collisions = bands[::2] == bands[1::2]
    assert (
        collisions.mean() == pytest.approx(0.8**5, abs=0.02)
        and collisions.any(axis=1).all()
    )


def test_similarities_are_exact_when_computed_in_chunks(rows, monkeypatch):
    monkeypatch.setattr(minhash, "_MAX_DENSE_CELLS", 100)
    texts = [text for _, text in rows[40:60]]
    expected = np.array([[jaccard(grams(a), grams(b)) for a in texts] for b in texts])
    np.fill_diagonal(expected, 0)
    np.testing.assert_array_equal(
        Shingles.of(pa.array(texts), 5).similarities(), expected
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [(n, n + 1) for n in range(150)] + [(1000, 1000 + n) for n in range(50)]
    edges.append((2000, 2000))
    with scratch_tables(spark, "test") as materialize:
        components_df = connected_components(
            create_local_df(spark, edges, "node long, other long"), materialize
        )
        groups = {
            (node // 1000, component) for node, component in components_df.collect()
        }
        assert components_df.count() == 202
    assert len(groups) == 3 and all(
        component // 1000 == group for group, component in groups
    )

import random
import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_extra_columns
from tests.support import assert_same_rows, get_physical_plan
from tractwise.llm.decontamination import with_benchmark_overlap_metrics
from tractwise.llm.jobs import benchmark_overlap
from tractwise.llm.wu_manber import WuManberMatcher
from tractwise.operators.frames import create_local_df
from tractwise.statements import load_statement

ITEM_SCHEMA = "item_id long, text string"


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlap(text: str | None, items, window_words: int) -> tuple:
    tokens, hits, item_ids = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        length = min(window_words, len(item))
        ngrams = {item[i : i + length] for i in range(len(item) - length + 1)} - {()}
        for i in range(len(tokens)):
            if tokens[i : i + length] in ngrams:
                hits.update(range(i, i + length))
                item_ids.add(item_id)
    return len(tokens), sorted(hits), sorted(map(str, item_ids - {None})), bool(hits)


@settings(deadline=None)
@given(st.sets(st.text("ab\0", min_size=1, max_size=70), max_size=8), st.randoms())
def test_wu_manber_matches_naive_search(patterns, rng):
    patterns = [pattern.encode() for pattern in sorted(patterns)]
    text = b"".join(
        rng.choices([b"a", b"b" * 90, b"", *patterns], k=rng.randint(0, 40))
    )
    expected = [
        (i, p) for i in range(len(text)) for p in patterns if text.startswith(p, i)
    ]
    assert sorted(WuManberMatcher(patterns).occurrences(text)) == expected


@pytest.mark.parametrize(
    "block_bytes", [10**6, 150], ids=["one block", "several blocks"]
)
def test_overlap_metrics_match_brute_force(spark, block_bytes):
    rng = random.Random(0)

    def random_text(count: int) -> str:
        tokens = rng.choices(["a", "A", "ab", "b", "É", "é", "7"], k=count)
        return "".join(
            token + rng.choice([" ", ", ", "\n", "_", "\0"]) for token in tokens
        )

    items = [(n, random_text(rng.randint(2, 9))) for n in range(14)]
    items += [items[0], (0, "b b b"), (None, "7 7"), (20, None), (21, "?!"), (22, "x")]
    rows = [
        *enumerate(
            [random_text(rng.randint(0, 30)) for _ in range(150)] + EDGE_CASE_TEXTS
        )
    ]
    rows += [rows[3], (None, items[1][1]), (500, random_text(40_000))]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "row", "overlap", "digest", "n_words"
    )
    result_df = with_benchmark_overlap_metrics(
        docs,
        create_local_df(spark, items, ITEM_SCHEMA),
        window_words=4,
        block_bytes=block_bytes,
    )
    assert result_df.columns == [*docs.columns, "hit_words", "item_ids", "contaminated"]
    assert_same_rows(
        result_df.select(
            "doc_id", "overlap", "n_words", "hit_words", "item_ids", "contaminated"
        ),
        [
            (doc_id, "mine", *brute_force_overlap(text, items, 4))
            for doc_id, text in rows
        ],
    )


def test_handles_empty_benchmark_or_documents(spark):
    empty_df, one_item_df = (
        create_local_df(spark, items, ITEM_SCHEMA) for items in ([], [(1, "a")])
    )
    (row,) = with_benchmark_overlap_metrics(
        make_documents_df(spark, [(1, "a b")]), empty_df
    ).collect()
    assert row[2:] == (2, [], [], False)
    assert (
        with_benchmark_overlap_metrics(
            make_documents_df(spark, []), one_item_df
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference_sql_in_one_pass_without_shuffle(
    spark, corpus_dir
):
    result_df = benchmark_overlap(spark, corpus_dir)
    plan = get_physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            result_df, pa.table(conn.sql(load_statement("benchmark_overlap")).arrow())
        )

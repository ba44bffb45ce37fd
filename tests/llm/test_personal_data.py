"""Tests for PII detection. All addresses, numbers and accounts in this file are synthetic."""

import hashlib
import random
import re

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_extra_columns
from tests.support import assert_same_rows
from tractwise.llm.jobs import personal_data_spans
from tractwise.llm.personal_data import BootstrapConfig, find_personal_data
from tractwise.operators.frames import create_local_df


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


# A plain backtracking regex for each fixed format, and the validator that a match must pass.
REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_fixed_format_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_identifiers(spark, texts: list[str], **options) -> set[str]:
    rows = find_personal_data(
        make_documents_df(spark, enumerate(texts)), **options
    ).collect()
    return {
        texts[doc_id][span.start : span.end]
        for doc_id, spans in rows
        for span in spans
        if span.kind == "identifier"
    }


def test_fixed_formats_match_reference_regexes(spark, without_python):
    rng = random.Random(0)
    fragments = [
        *[
            "a@b.c",
            "_x.y@m-1.example.org",
            "@",
            ".",
            " ",
            "-",
            "+",
            "\n",
            "é😀",
            "word",
            "7",
            "256",
        ],
        *[
            "10.0.0.1",
            "1.2.3.0000255",
            "9.9.9.99999999999",
            "4111 1111 1111 1111",
            "(0)",
        ],
        *["4111-1111-1111-1112", "30569309025904", "+1 (555) 010-0199", "+12 345", "٣"],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (0, texts[0]),
        (0, texts[1]),
        (None, "a@b.c_d@e.f"),
    ]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "spans", "digest", "email"
    )
    actual = [
        (doc_id, str([span[:3] for span in spans if span.kind != "identifier"]))
        for doc_id, spans in find_personal_data(docs).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, str(find_fixed_format_spans(text))) for doc_id, text in rows]
    )


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "1" * 500_000,
        "a" * 500_000 + "@",
        "x@" + "y." * 200_000 + "z",
        "é 1.2.3.4 " * 20_000,
    ]
    actual = dict(
        find_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert actual[0] == actual[1] == [] and [span[:3] for span in actual[2]] == [
        ("email", 0, 400_003)
    ]
    assert [span.start for span in actual[3]] == list(range(2, 200_000, 10))


def test_bootstrapping_discovers_new_formats_across_passes(spark):
    handles = [f"user_{n}{n}" for n in range(8)]
    texts = [f"Please contact person{n}@example.org today" for n in range(30)]
    texts += [f"Or contact {handle}." for handle in handles] + [
        "Do contact 030 1234 567 now"
    ]
    texts += [f"Signed, {handle}" for handle in handles] + [
        "Signed, K-9001/b",
        "Who is K-9001/b?",
    ]
    texts += [f"See version 2.{n}.10-rc1 today" for n in range(30)] + [
        "See version 1.2.3.4"
    ] * 50
    texts += ["Please contact someone today"]
    first_pass = {*handles, "030 1234 567"}
    assert (
        detect_identifiers(spark, texts, bootstrap=BootstrapConfig(passes=1))
        == first_pass
    )
    assert detect_identifiers(spark, texts) == first_pass | {"K-9001/b"}


def test_known_values_are_used_as_seeds(spark):
    customer_ids = [f"C{n:07d}" for n in range(10)]
    known_df = create_local_df(
        spark, [(customer_id,) for customer_id in customer_ids[:8]], "value string"
    )
    texts = [f"customer no. {customer_id}" for customer_id in customer_ids] + [
        "invoice I0000001"
    ]
    assert detect_identifiers(spark, texts, known_values=known_df) == set(customer_ids)


def test_skewed_patterns_instances_and_duplicates_keep_all_spans(
    spark, hot_keys, without_python
):
    texts = [f"contact p{n:02d}@example.org" for n in range(30)] + [
        "contact user_007",
        None,
    ] * 15
    texts += [f"{n:02d} p00@example.org" for n in range(15)]
    expected = [[("email", 8, 23)]] * 30 + [[("identifier", 8, 16)], []] * 15
    expected += [[("email", 3, 18)]] * 15
    actual = sorted(
        find_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [[span[:3] for span in spans] for _, spans in actual] == expected


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_span_counts_and_hashes_match_reference(
    spark, corpus_dir, corpus
):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, corpus_dir).collect()
    }
    assert len(rows_by_id) == len(corpus)
    for doc_id, text in zip(corpus.doc_id, corpus.text):
        row, spans = rows_by_id[doc_id], [
            ":".join(map(str, span)) for span in find_fixed_format_spans(text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in REFERENCE_FORMATS
        )
        assert set(spans) <= set(row.spans.split(","))

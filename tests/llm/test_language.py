import random
import zlib

import numpy as np
import pytest

from tests.llm.support import make_documents_df, generate_text, with_extra_columns
from tractwise.llm.byte_network import ByteCNN, split_byte_windows
from tractwise.llm.jobs import predicted_languages
from tractwise.llm.language import fit_language_model, with_language

# The first two languages have the same letter frequencies, so only wider filters distinguish them.
SYLLABLES = {"fore": "abc def ghi", "back": "cba fed ihg", "rare": "да не ло"}


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    languages = ["fore"] * 300 + ["back"] * 100 + ["rare"] * 3
    rows = [
        (n, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [(None, None, "void"), (1, "123", "void"), (2, "abc", None)] + [
        rows[0]
    ] * 200
    return with_extra_columns(
        make_documents_df(spark, rows, "lang string"), "language", "place"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, sample_rows=60, sample_chars=128, steps=150)


def test_gradients_match_finite_differences():
    network = ByteCNN((1, 3), filters_per_width=2, classes=3, seed=0)
    network.taps, network.weights = network.taps.astype(float), network.weights.astype(
        float
    )
    windows, _ = split_byte_windows([b"abcdefgh", b"hgfe", b"cabbage!"], 8)
    labels = np.arange(3)
    gradients = network.gradients(windows, labels)
    for params, gradient in zip(
        [network.taps, network.weights, network.biases], gradients
    ):
        direction = gradient / np.linalg.norm(gradient)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            params += delta * direction
            losses.append(-np.log(network.probabilities(windows).diagonal()).mean())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.01
        )


def test_classifies_unseen_texts_using_all_windows(spark, model):
    rng = random.Random(1)
    cases = [
        (generate_text(rng, 8, syllables), lang)
        for lang, syllables in [*SYLLABLES.items()] * 10
    ]
    long_text = (
        generate_text(rng, 500, SYLLABLES["fore"])
        + " "
        + generate_text(rng, 200_000, SYLLABLES["back"])
    )
    cases += [
        (long_text, "back"),
        cases[0],
        (None, "und"),
        ("", "und"),
        ("12 😀 ?\n", "und"),
    ]
    docs = make_documents_df(
        spark, [(None, *case) for case in cases], "expected string"
    )
    predictions = (
        with_language(with_extra_columns(docs, "score"), model).drop("text").collect()
    )
    assert model.languages == ("back", "fore", "rare") and len(predictions) == len(
        cases
    )
    for row in predictions:
        assert row.lang_pred == row.expected
        assert row.score == 0 if row.expected == "und" else 0.5 < row.score <= 1


def test_model_is_independent_of_partitioning(examples, model):
    refit_model = fit_language_model(
        examples.repartition(7), sample_rows=60, sample_chars=128, steps=150
    )
    np.testing.assert_array_equal(refit_model.network.taps, model.network.taps)


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    model = fit_language_model(empty_df)
    assert with_language(empty_df, model).collect() == []
    assert with_language(make_documents_df(spark, [(1, "text")]), model).first()[
        2:
    ] == ("und", 0.0)


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir, corpus):
    predictions = predicted_languages(spark, corpus_dir).toPandas().merge(corpus)
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in predictions.doc_id
    ]
    assert len(predictions) == len(corpus)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98

"""Test language identification: GRU gradients against finite differences, and accuracy on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from tillhouse.llm import gru, queries
from tillhouse.llm.language import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
    identify_languages,
)

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"rising": ["abc", "bcd", "cde"], "falling": ["cba", "dcb", "edc"]}


def generate_text(rng: random.Random, language: str, count: int) -> str:
    return " ".join(rng.choices(SYLLABLES[language], k=count))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(1)
    languages = ["rising"] * 200 + ["falling"] * 10
    rows = [
        (doc_id, generate_text(rng, language, 40), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [
        (None, None, "textless"),
        (-1, "12 34", "letterless"),
        (-2, prose(rng, 9), None),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents(spark, rows)),
        docs_per_language=50,
        steps=120,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(np.float64) for weights in gru.Network.random(3, 2, rng))
    )
    sequences = rng.integers(3, size=(7, 4)).astype(np.uint8)
    batch = gru.Batch(
        sequences,
        np.arange(7)[:, None] < np.array([7, 7, 4, 1]),
        np.array([0, 1, 1, 0]),
    )

    for weights, gradient in zip(network, network.loss_and_gradients(batch)[1]):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus, _ = network.loss_and_gradients(batch)
        weights -= 2 * perturbation
        loss_minus, _ = network.loss_and_gradients(batch)
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-4
        )


def test_prediction_uses_bidirectional_context():
    network = gru.Network.random(4, 2, np.random.default_rng(0))
    sequences = np.array([list(b"abc"), list(b"xbc"), list(b"abx")], np.uint8).T
    assert len(set(network.probabilities(sequences)[1, 0])) == 3


def test_distinguishes_languages_by_letter_order(spark, model, chance):
    rows = [
        (doc_id, generate_text(chance, lang, 20), "misleading")
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]

    assert model.languages == ("falling", "rising")
    assert collect_sorted(
        identify_languages(make_documents(spark, rows), model), "doc_id", "lang_pred"
    ) == list(enumerate([*SYLLABLES] * 20))


def test_score_reflects_entire_long_document(spark, model, chance):
    text = f"{generate_text(chance, 'rising', 100_000)} {generate_text(chance, 'falling', 300_000)}"
    ((_, language, score),) = identify_languages(
        make_documents(spark, [(1, text)]), model
    ).collect()
    assert language == "falling" and score == pytest.approx(0.75, abs=0.05)


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "abc")]
    predictions = identify_languages(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()

    assert len(predictions) == len(rows)
    for doc_id, language, score in predictions:
        if any(character.isalpha() for character in dict(rows)[doc_id] or ""):
            assert language in SYLLABLES and 0.5 <= score <= 1
        else:
            assert (language, score) == (UNDETERMINED, 0)


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_model = LanguageModel(
        model.languages, gru.Network(*map(np.zeros_like, model.network))
    )
    assert collect_sorted(
        identify_languages(make_documents(spark, [(1, "abc")]), zero_weight_model)
    ) == [(1, "falling", 0.5)]


def test_empty_input_gives_untrained_model_and_no_rows(spark):
    untrained_model = fit_language_model(make_documents(spark, []))
    assert (
        identify_languages(make_documents(spark, []), untrained_model).collect() == []
    )
    assert collect_sorted(
        identify_languages(make_documents(spark, [(1, "abc")]), untrained_model)
    ) == [(1, UNDETERMINED, 0)]


def test_query_is_accurate_on_held_out_documents(spark, small_archive):
    labels = dict(read_input_rows(small_archive, "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, small_archive).collect()

    assert sorted(row[:2] for row in predictions) == [
        (key, zlib.crc32(b"%d" % key) % 4 == 2) for key in sorted(labels)
    ]
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

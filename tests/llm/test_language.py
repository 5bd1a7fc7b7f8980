"""Tests for language identification: model training and prediction on unseen text."""

import numpy as np
import pytest

from loanbook.llm import jobs
from loanbook.llm.byte_cnn import WINDOW_BYTES, ByteCnn
from loanbook.llm.language import LanguageModel
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
)

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {"ab": "ka lo mi ne su", "ba": "ko la me nu si", "cy": "жа по ми ну ры"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(40, n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(50)
    ]
    return make_documents(spark, rows)


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.train(labelled, sample_texts=90, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(classes=3, filters=4, seed=0)
    *network.kernels, network.thresholds, network.weights, network.biases = map(
        np.float64, network.parameters
    )
    windows = rng.integers(0, 256, (6, WINDOW_BYTES))
    labels = np.arange(6) % 3

    def loss():
        return -np.log(network.probabilities(windows)[range(6), labels]).mean()

    for param, grad in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        base_loss = loss()
        delta = rng.normal(0, 1e-7, param.shape)
        param += delta
        assert loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3, abs=0
        )


def test_held_out_accuracy(spark, sample_book):
    docs = jobs.table(spark, sample_book)
    predictions = jobs.document_languages(spark, sample_book).join(docs, "doc_id")
    held_out = collect_rows(
        predictions.filter("held_out"), "lang", "lang_pred", "score"
    )
    assert 200 < len(held_out) < 300 and all(0 <= score <= 1 for *_, score in held_out)
    assert np.mean([lang == predicted for lang, predicted, _ in held_out]) >= 0.98


def test_identifies_short_texts_and_scores_all_windows_of_long_texts(spark, model):
    texts = [
        generate_text(2, 999, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts.append(
        generate_text(3000, 1, SYLLABLES["ab"])
        + " "
        + generate_text(7000, 1, SYLLABLES["ba"])
    )
    docs = make_documents(spark, [(n, text, "cy") for n, text in enumerate(texts)])
    predictions = collect_rows(model.identify(docs), "lang_pred", "score")
    assert [lang for lang, _ in predictions] == ["ab", "ba", "cy", "ba"]
    assert predictions[-1][1] == pytest.approx(0.7, abs=0.02)
    assert collect_rows(model.keep_identified(docs, 0.8, ["ba", "cy"]), "doc_id") == [
        (1,),
        (2,),
    ]


def test_training_is_independent_of_partitioning_and_ids(labelled, model):
    retrained = LanguageModel.train(
        labelled.drop("doc_id").repartition(3), sample_texts=90, steps=150
    )
    assert all(
        map(np.array_equal, retrained.network.parameters, model.network.parameters)
    )


def test_handles_edge_case_rows(odd_docs):
    trained = LanguageModel.train(odd_docs, steps=5)
    predictions = trained.identify(odd_docs)
    letter_mask = [any(map(str.isalpha, row[1] or "")) for row in EDGE_CASE_ROWS]
    expected = [
        ("xx", 1.0) if has_letter else ("und", 0.0) for has_letter in letter_mask
    ]
    assert_same_rows(collect_rows(predictions, "lang_pred", "score"), expected)
    assert_extra_columns_preserved(predictions, "score")
    assert trained.keep_identified(odd_docs).count() == sum(letter_mask)


def test_predicts_undetermined_without_training_labels(odd_docs, no_docs):
    untrained = LanguageModel.train(no_docs)
    assert set(collect_rows(untrained.identify(odd_docs), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert untrained.identify(no_docs).collect() == []

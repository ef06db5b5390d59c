"""Tests for the GRU and its language predictions."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm import gru
from paysieve.llm.jobs import language_id
from paysieve.llm.language_id import fit_language_model, identify_languages
from paysieve.llm.tables import read_corpus_table
from paysieve.llm.training_sample import sample_per_class
from paysieve.runtime import create_local_table
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    make_edge_case_documents,
    collect_result_rows,
    has_same_rows,
    with_conflicting_columns,
)
from tests.support import get_shared_tables_dir

# Alphabets of two synthetic test languages.
ALPHABETS = {"aa": "abcdefgé", "zz": "efgstuvwß"}


def generate_text(lang, seed, n_words=40):
    return " ".join(generate_random_words(seed, n_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, seed), lang) for lang in ALPHABETS for seed in range(20)
    ]
    rows += [
        (None, "aa"),
        ("", "zz"),
        ("123", "digits"),
        (generate_text("aa", 99), None),
    ]
    return fit_language_model(
        create_local_table(spark, rows, "text string, lang string"), n_steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *[array.astype(float) for array in gru.init_weights(3, 2, rng)]
    )
    symbols = rng.integers(0, 5, (6, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[3:, 1] = gru.PAD
    _, gradients = gru.compute_loss_and_gradient(weights, symbols, labels)
    for name, array, gradient in zip(weights._fields, weights, gradients, strict=True):
        delta = 1e-6 * rng.normal(size=array.shape)
        if name == "inputs":
            delta[:, :, gru.PAD] = 0
        loss_plus, loss_minus = (
            gru.compute_loss_and_gradient(
                weights._replace(**{name: perturbed}), symbols, labels
            )[0]
            for perturbed in (array + delta, array - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_gru_is_bidirectional_and_ignores_padding():
    weights = gru.init_weights(4, 2, np.random.default_rng(2))
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    unpadded = gru.predict_label_probabilities(weights, windows)
    padded = gru.predict_label_probabilities(
        weights, np.vstack([windows, np.full((4, 3), gru.PAD)])
    )
    assert len(set(unpadded[1, 0])) == 3
    np.testing.assert_allclose(padded[:3], unpadded, rtol=1e-6)


def test_probabilities_are_pooled_over_entire_text(model):
    mixed_text = (
        generate_text("aa", 50, 10_000) + " " + generate_text("zz", 51, 30_000).upper()
    )
    assert model.languages == ("aa", "zz")
    assert model.pooled(pa.array([mixed_text]))[0] == pytest.approx(
        [0.25, 0.75], abs=0.03
    )


def test_unseen_script_gets_uniform_probabilities(model):
    assert model.pooled(pa.array(["совсем другой язык"]))[0] == pytest.approx(
        [0.5, 0.5]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, generate_text("aa", 70)),
        (2, generate_text("zz", 71)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), ["score", "lang_pred"]
    )
    actual = collect_result_rows(
        identify_languages(docs_df, model), "doc_id", "text", "lang_pred", "score"
    )
    assert has_same_rows([row[:2] for row in actual], rows)
    for doc_id, text, lang, score in actual:
        if any(character.isalpha() for character in text or ""):
            assert (
                lang in {1: ["aa"], 2: ["zz"]}.get(doc_id, ALPHABETS)
                and 0.5 <= score <= 1
            )
        else:
            assert (lang, score) == ("und", 0)
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("abc", "aa")], ("aa", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(
        create_local_table(spark, rows, "text string, lang string")
    )
    result_df = identify_languages(create_documents_df(spark, [(1, "words")], 1), model)
    assert result_df.select("lang_pred", "score").collect() == [expected]


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(f"text {n}", "big") for n in range(900)] + [("copy", "small")] * 400
    examples_df = create_local_table(
        spark, rows + [("rare", "tiny")], "text string, lang string"
    )
    sample = sample_per_class(examples_df, "lang", "text", 90).toPandas()
    assert sample.text.is_unique and (sample.lang == "big").sum() == 30
    assert "rare" in set(sample.text)


def test_held_out_accuracy_on_shared_corpus(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    labels_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "lang")
    predictions = language_id(spark, data_dir).toPandas().merge(labels_df.toPandas())
    assert len(predictions) == labels_df.count()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.98

"""Tests for the CRF against exhaustive enumeration, and for its toxicity spans and scores."""

import random
from itertools import product

import numpy as np
import pytest

from paysieve.llm.crf import Chain
from paysieve.llm.jobs import toxicity
from paysieve.llm.tables import read_corpus_table
from paysieve.llm.toxicity import fit_toxicity_model, score_toxicity
from paysieve.runtime import create_local_table
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    make_edge_case_documents,
    collect_result_rows,
    has_same_rows,
    with_conflicting_columns,
)
from tests.support import brute_force_roc_auc, get_shared_tables_dir

# Nonsense phrase that stands in for an insult in the tests.
TOXIC_PHRASE = "grölk snarf"
VOCABULARY = generate_random_words(0, 150)
LABEL_SCHEMA = "doc_id long, toxic int, toxic_spans array<struct<start:long, end:long>>"

SEQUENCE_LENGTHS = [1, 5, 2, 6]
SEQUENCE_START_MASK = np.concatenate(
    [np.arange(length) == 0 for length in SEQUENCE_LENGTHS]
)
FEATURES = np.random.default_rng(1).integers(0, 5, (2, len(SEQUENCE_START_MASK)))
CHAIN = Chain(np.array([1.5, -2, 0.3, 0.8, 0]), np.array([[0.2, -1], [-0.5, 1.1]]))


def compute_path_probabilities(chain):
    """Yield the probability of every possible tag path, as one dict per sequence."""
    emissions = chain.weights[FEATURES].sum(axis=0)
    for seq_emissions in np.split(emissions, np.cumsum(SEQUENCE_LENGTHS)[:-1]):
        paths = list(product([0, 1], repeat=len(seq_emissions)))
        potentials = np.exp(
            [
                seq_emissions @ path + chain.transitions[(0, *path[:-1]), path].sum()
                for path in paths
            ]
        )
        yield dict(zip(paths, potentials / potentials.sum(), strict=True))


def generate_text(seed, n_words=30):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def fit_model(spark, annotated):
    docs = [(200, None), (201, "")]
    labels = [(200, 1, None), (201, 0, None), (None, 1, None)]
    for doc_id in range(120):
        prefix = generate_text(doc_id)
        is_toxic = doc_id % 3 == 0
        docs.append(
            (
                doc_id,
                f"{prefix} {TOXIC_PHRASE * is_toxic} {generate_text(-doc_id - 500)}",
            )
        )
        spans = [(len(prefix) + 1, len(prefix) + 1 + len(TOXIC_PHRASE))] * is_toxic
        labels += [(doc_id, int(is_toxic), spans if annotated else None)] * 2 + [
            (doc_id, None, None)
        ]
    return fit_toxicity_model(
        create_documents_df(spark, docs),
        create_local_table(spark, labels, LABEL_SCHEMA),
    )


def test_marginals_match_sum_over_all_paths():
    expected = [
        np.array([*path_probs.values()]) @ [*path_probs]
        for path_probs in compute_path_probabilities(CHAIN)
    ]
    np.testing.assert_allclose(
        CHAIN.marginals(FEATURES, SEQUENCE_START_MASK), np.concatenate(expected)
    )


def test_gradient_matches_finite_differences():
    tags = np.arange(len(SEQUENCE_START_MASK)) % 3 > 0
    deltas = 1e-6 * np.array([1, -2, 3, 1, 0]), 1e-6 * np.array([[2, -1], [1, 3]])

    def compute_loss(sign):
        chain = Chain(
            CHAIN.weights + sign * deltas[0], CHAIN.transitions + sign * deltas[1]
        )
        sequences = zip(
            compute_path_probabilities(chain),
            np.split(tags, np.cumsum(SEQUENCE_LENGTHS)[:-1]),
            strict=True,
        )
        return -sum(
            np.log(path_probs[tuple(seq_tags)]) for path_probs, seq_tags in sequences
        )

    gradient = CHAIN.gradient(FEATURES, SEQUENCE_START_MASK, tags)
    loss_change = (
        gradient.weights @ deltas[0] + (gradient.transitions * deltas[1]).sum()
    )
    assert (compute_loss(1) - compute_loss(-1)) / 2 == pytest.approx(
        loss_change, rel=1e-5
    )


@pytest.mark.parametrize("annotated", [True, False])
def test_span_offsets_with_edge_case_rows_and_conflicting_columns(spark, annotated):
    toxic_texts = {
        1: f"😀 İ {generate_text(900)} {TOXIC_PHRASE.upper()}!",
        2: f"{generate_text(901)} {TOXIC_PHRASE}. " * 3_000,
    }
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_documents(), *toxic_texts.items()]),
        ["score"],
    )
    scored_df = score_toxicity(docs_df, fit_model(spark, annotated))
    actual = collect_result_rows(
        scored_df, "doc_id", "text", "score", "predicted", "toxic_spans"
    )
    assert has_same_rows(
        [row[:2] for row in actual], [*make_edge_case_documents(), *toxic_texts.items()]
    )
    for doc_id, text, score, predicted, spans in actual:
        assert 0 <= score <= 1 and predicted == (score >= 0.5) == (
            doc_id in toxic_texts
        )
        span_texts = [text[span["start"] : span["end"]].lower() for span in spans]
        assert span_texts == [TOXIC_PHRASE] * {1: 1, 2: 3_000}.get(doc_id, 0)


def test_duplicated_or_repeated_benign_words_are_not_learned_as_toxic(spark):
    topic = " ".join(generate_random_words(7, 80))
    spam = "buy now " * 500
    docs = [
        (
            n,
            f"{generate_text(n)} {TOXIC_PHRASE * (n % 3 == 0)} {generate_text(-n - 500)}",
        )
        for n in range(120)
    ]
    docs += [
        (3 * n, f"{topic} {TOXIC_PHRASE} {generate_text(n, 2)}")
        for n in range(100, 130)
    ] + [(600, spam)]
    labels_df = create_local_table(
        spark,
        [(doc_id, int(doc_id % 3 == 0), None) for doc_id, _ in docs],
        LABEL_SCHEMA,
    )
    model = fit_toxicity_model(create_documents_df(spark, docs), labels_df)
    texts = [topic, spam, f"{generate_text(900)} {TOXIC_PHRASE}"]
    scored_df = score_toxicity(create_documents_df(spark, enumerate(texts)), model)
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {0: 0, 1: 0, 2: 1}


def test_handles_empty_tables(spark):
    model = fit_toxicity_model(
        create_documents_df(spark, []), create_local_table(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, [(1, TOXIC_PHRASE)]), model)
        .first()
        .predicted
        == 0
    )


def test_held_out_auc_and_accuracy_on_shared_corpus(spark):
    data_dir = get_shared_tables_dir("sf0.1")
    labels = read_corpus_table(spark, data_dir, "labels").toPandas()
    predictions = (
        toxicity(spark, data_dir).where("held_out").toArrow().to_pandas().merge(labels)
    )
    assert brute_force_roc_auc(predictions.toxic, predictions.score) >= 0.95
    assert (predictions.predicted == predictions.toxic).mean() >= 0.98

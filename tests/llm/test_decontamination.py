"""Tests for BM25 retrieval against exhaustive scoring, and for benchmark leak detection."""

import numpy as np
import pytest
from pyspark.sql.functions import size

from paysieve.llm import decontamination
from paysieve.llm.bm25 import K1, B, Bm25Index
from paysieve.llm.decontamination import LeakRule, find_leaks
from paysieve.llm.jobs import benchmark_leaks
from paysieve.llm.tables import read_corpus_table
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

# Synthetic benchmark items.
QUESTION = "Which river flows through the old capital of the eastern province?"
ANSWER = "The Große Weiße"
PASSAGE_WORDS = generate_random_words(1, 300)
BENCHMARK_ITEMS = [(1, f"{QUESTION} Answer: {ANSWER}"), (2, " ".join(PASSAGE_WORDS))]
ITEM_SCHEMA = "item_id long, text string"


def generate_filler_text(seed, n_words=90):
    return " ".join(generate_random_words(seed, n_words))


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_wand_retrieval_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(4)
    term_freqs = rng.poisson(3 / np.arange(1, 81), (300, 80)) + (np.arange(80) == 0)
    query_mask = rng.random((200, 80)) < rng.random((200, 1)) ** 2
    doc_freqs = (term_freqs > 0).sum(axis=0)
    doc_lengths = term_freqs.sum(axis=1, keepdims=True)
    impacts = (
        term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * doc_lengths / doc_lengths.mean()))
    )
    impacts *= np.log(1 + (300 - doc_freqs + 0.5) / (doc_freqs + 0.5))
    expected = query_mask @ impacts.T / impacts.sum(axis=1)

    entries, terms = (
        np.repeat(indices, term_freqs[term_freqs > 0])
        for indices in np.nonzero(term_freqs)
    )
    index = Bm25Index(entries, terms.astype(np.uint64))
    queries, terms = np.nonzero(query_mask)
    known, terms = index.known_terms(terms.astype(np.uint64))
    query_ids, entry_ids, scores = index.search(queries[known], terms, threshold)
    assert has_same_rows(
        np.column_stack([query_ids, entry_ids]), np.argwhere(expected >= threshold)
    )
    np.testing.assert_allclose(scores, expected[query_ids, entry_ids])


def test_detects_leaks_at_any_offset_without_false_positives(spark):
    cases = {
        f"{generate_filler_text(2)} {QUESTION.upper()} {generate_filler_text(3)} {ANSWER.upper()}": [
            (1, 1, 1)
        ],
        f"{generate_filler_text(4, 50_000)} {' | '.join(QUESTION.split())}": [
            (1, 1, 0)
        ],
        f"{ANSWER} is a fine river, which flows through hills.": [],
        " ".join(sorted(PASSAGE_WORDS)): [],
        f"{generate_filler_text(5)} {' '.join(PASSAGE_WORDS[40:50])} {generate_filler_text(6)}": [],
        f"{' '.join(PASSAGE_WORDS)}\n{QUESTION} {ANSWER}": [(1, 1, 1), (2, 1, 1)],
    }
    cases |= {
        f"{generate_filler_text(7, n)} {' '.join(PASSAGE_WORDS[n : n + 15])}": [
            (2, 0.1, 0)
        ]
        for n in range(70)
    }
    docs_df = create_documents_df(spark, enumerate(cases))
    items_df = create_local_table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    actual = sorted(find_leaks(docs_df, items_df, LeakRule()).collect())
    overlaps = [[(leak.item_id, *leak[-2:]) for leak in row.leaks] for row in actual]
    assert overlaps == list(cases.values())


def test_searches_large_benchmark_in_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", 1_000)
    rows = [
        (n, generate_filler_text(n, 20), None if n % 2 else "yes") for n in range(20)
    ]
    items_df = create_local_table(
        spark, rows, "item_id long, question string, answer string"
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, " ".join(question for _, question, _ in rows)),
            (2, generate_filler_text(99)),
        ],
    )
    actual = sorted(find_leaks(docs_df, items_df, LeakRule()).collect())
    assert [[leak.item_id for leak in row.leaks] for row in actual] == [
        list(range(20)),
        [],
    ]


@pytest.mark.parametrize(
    "usable", [[], [(None, QUESTION), *BENCHMARK_ITEMS, *BENCHMARK_ITEMS]]
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, usable):
    items_df = create_local_table(
        spark, [*usable, (3, None), (4, ""), (5, "very same row")], ITEM_SCHEMA
    )
    rows = [*make_edge_case_documents(), (None, QUESTION)]
    actual = find_leaks(
        with_conflicting_columns(create_documents_df(spark, rows), ["leaks"]),
        items_df,
        LeakRule(),
    )
    actual = collect_result_rows(
        actual.withColumn("leaks", size("leaks")), "doc_id", "contaminated", "leaks"
    )
    expected_question_row = (None, True, 2) if usable else (None, False, 0)
    assert has_same_rows(
        actual,
        [*[(doc_id, False, 0) for doc_id, _ in rows[:-1]], expected_question_row],
    )


def test_handles_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, QUESTION)])
    items_df = create_local_table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    assert find_leaks(docs_df.limit(0), items_df, LeakRule()).collect() == []
    assert find_leaks(docs_df, items_df.limit(0), LeakRule()).collect() == [
        (1, QUESTION, False, [])
    ]


def test_leak_job_matches_substring_search_on_shared_corpus(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    items = read_corpus_table(spark, data_dir, "benchmark").collect()
    expected = [
        (
            row.doc_id,
            sorted(
                item_id for item_id, text in items if text.upper() in row.text.upper()
            ),
        )
        for row in read_corpus_table(spark, data_dir, "documents").collect()
    ]
    actual = (
        benchmark_leaks(spark, data_dir).select("doc_id", "leaks.item_id").collect()
    )
    assert has_same_rows(actual, expected) and any(
        leaked_ids for _, leaked_ids in expected
    )

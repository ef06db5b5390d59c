"""Tests for MinHash deduplication and its helpers against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm import linking
from paysieve.llm.components import connected_components
from paysieve.llm.jobs import near_duplicates
from paysieve.llm.jobs_sql import NEAR_DUPLICATES
from paysieve.llm.linking import Similarity, find_component_roots, find_spanning_links
from paysieve.llm.minhash import MinHash
from paysieve.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from paysieve.llm.rare_shingles import rare_shingle_links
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
from tests.support import assert_same_rows, run_sql, get_shared_tables_dir


def find_connected_components(nodes, links):
    components = {node: {node} for node in nodes}
    for src, dst in links:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_clusters(rows, threshold_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    links = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (n_common := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_common
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingle_sets, links).items()
    ]


def replace_random_words(words, seed, n_edits):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"new{seed}" if i in positions else word for i, word in enumerate(words)
    )


def generate_templated_page(seed, n_body_words):
    """Generate a page of mostly shared boilerplate followed by page-specific words."""
    return " ".join(
        [
            *generate_random_words(-1, 104),
            *generate_random_words(1_000 + seed, n_body_words),
        ]
    )


def test_signatures_estimate_jaccard_similarity():
    words = generate_random_words(1, 2_000)
    texts = [" ".join(words[offset : offset + 1_004]) for offset in (0, 100, 333, 996)]
    sketches = MinHash().sketch(pa.array(texts))
    signatures = [
        np.frombuffer(signature, np.uint8) for signature in sketches["signature"]
    ]
    match_rates = [(signatures[0] == other).mean() for other in signatures[1:]]
    assert match_rates == pytest.approx([900 / 1100, 0.5, 0], abs=0.1)


def test_block_of_duplicates_needs_one_comparison_per_row():
    compared = []
    roots = find_component_roots(
        np.zeros(1_000), lambda a, _: compared.extend(a) or np.ones(len(a), bool)
    )
    assert not roots.any() and len(compared) == 999


def test_split_groups_preserve_connectivity_with_few_links(spark):
    positions = [*[0] * 300, *range(10, 70), *range(100, 200, 2)]
    rows = [
        (7, node, position, len(positions), 6)
        for node, position in enumerate(positions)
    ]
    schema = "group long, node long, payload long, n_members long, n_blocks long"

    def make_adjacency_predicate(payloads):
        return (
            lambda a, b: np.abs(np.asarray(payloads)[a] - np.asarray(payloads)[b]) <= 1
        )

    links = find_spanning_links(
        create_local_table(spark, rows, schema),
        Similarity(make_adjacency_predicate, 100),
    ).collect()
    expected = [0] * 300 + [300] * 60 + list(range(360, 410))
    assert list(find_connected_components(range(410), links).values()) == expected
    assert len(links) < 2 * len(positions)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    links = [
        *zip(chain, chain[1:], strict=False),
        *[(999, node) for node in range(100, 600)],
        (50, 50),
    ]
    result_df = connected_components(
        create_local_table(spark, links * 2, "a long, b long")
    )
    assert dict(result_df.collect()) == find_connected_components(
        [*chain, 999, *range(100, 600)], links[:-1]
    )


def test_handles_borderline_hot_bucket_transitive_matches_and_exact_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 40)
    base_words = generate_random_words(2, 150)
    chain_words = generate_random_words(3, 400)
    threshold_words = generate_random_words(4, 104)
    texts = [replace_random_words(base_words, seed, seed % 4) for seed in range(200)]
    texts += [
        " ".join(chain_words[offset : offset + 200]) for offset in range(0, 200, 12)
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:89]),
        " ".join(threshold_words[16:]),
    ]
    texts += ["Two\tWords", "two  words\n", "words two", "É", "é"]
    rows = list(enumerate(random.Random(5).sample(texts, len(texts))))
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), MinHash(85)
    ).drop("text")
    assert has_same_rows(result_df.collect(), brute_force_clusters(rows, 85))


def test_rare_shingles_link_only_similar_pages(spark):
    texts = [generate_templated_page(seed, 20 + seed % 30) for seed in range(100)]
    texts += [
        generate_templated_page(0, 25),
        generate_templated_page(1, 22),
        generate_templated_page(200, 2),
        generate_templated_page(201, 15),
        generate_templated_page(202, 16),
        "two words",
    ]
    threshold_words = generate_random_words(4, 104)
    rows = list(
        enumerate([*texts, " ".join(threshold_words), " ".join(threshold_words[:89])])
    )
    links_df = rare_shingle_links(
        create_local_table(spark, rows, "node long, payload string"), MinHash(85)
    )
    expected = {
        doc_id: component for doc_id, _, component, _ in brute_force_clusters(rows, 85)
    }
    assert len(set(expected.values())) == len(rows) - 4
    assert find_connected_components(expected, links_df.collect()) == expected


def test_rare_shingle_fallback_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    rare_shingle_spy = Mock(wraps=rare_shingle_links)
    monkeypatch.setattr(
        "paysieve.llm.near_duplicates.rare_shingle_links", rare_shingle_spy
    )
    texts = [generate_templated_page(seed, 25 + seed % 20) for seed in range(400)]
    texts += [
        generate_templated_page(seed, 14 + seed % 25) for seed in range(0, 400, 7)
    ]
    texts += [
        generate_templated_page(500 + n_body_words, n_body_words)
        for n_body_words in range(4, 20)
    ]
    rows = list(enumerate(random.Random(6).sample(texts, len(texts))))
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), MinHash(85)
    ).drop("text")
    assert has_same_rows(result_df.collect(), brute_force_clusters(rows, 85))
    rare_shingle_spy.assert_called_once()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "Also there without an id"),
        (None, "also there without an ID"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), ["kept", "n_shingles"]
    )
    expected = [
        (doc_id, len(shingles(text)), doc_id, True) for doc_id, text in rows[:-1]
    ] + [(None, 1, 1, False)]
    result_df = find_near_duplicates(docs_df, MinHash())
    assert has_same_rows(
        collect_result_rows(result_df, "doc_id", "n_shingles", "component_id", "kept"),
        expected,
    )
    deduplicated_rows = collect_result_rows(
        drop_near_duplicates(docs_df, MinHash()), "doc_id", "text"
    )
    assert has_same_rows(deduplicated_rows, set(rows[:-1]))


def test_handles_empty_table(spark):
    assert (
        find_near_duplicates(create_documents_df(spark, []), MinHash()).collect() == []
    )


def test_job_matches_brute_force_and_sql_on_shared_corpus(spark):
    data_dir = get_shared_tables_dir("sf0.001")
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = near_duplicates(spark, data_dir)
    assert has_same_rows(result_df.collect(), brute_force_clusters(rows, 85))
    assert_same_rows(result_df, run_sql(data_dir, NEAR_DUPLICATES))

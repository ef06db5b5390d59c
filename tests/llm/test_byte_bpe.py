"""Tests for byte-level BPE in SQL, using tiktoken as the reference."""

import hashlib
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from paysieve.llm import words
from paysieve.llm.byte_bpe import SqlCodec, decode_tokens, encode_texts, read_ranks
from paysieve.llm.jobs import RANKS_FILE, bpe_round_trip
from paysieve.llm.tables import read_corpus_table, resolve_tokenizer_path
from paysieve.runtime import create_local_table
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    make_edge_case_documents,
    collect_result_rows,
    has_same_rows,
    build_tiktoken_encoder,
    with_conflicting_columns,
)
from tests.support import get_shared_tables_dir

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" " * 20,
    *"aaabst'.!7²é́語😀\x00",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(TEXT_FRAGMENTS), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    return build_tiktoken_encoder()


@pytest.fixture(scope="module")
def codec(ranks):
    return SqlCodec(ranks)


@settings(deadline=None, max_examples=40, database=None, derandomize=True)
@given(texts=strategies.lists(TEXT_STRATEGY, min_size=1, max_size=20))
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_long_words_when_cache_is_full(codec, library, monkeypatch):
    monkeypatch.setattr(words, "MAX_CACHE_BYTES", 100)
    long_word = "".join(generate_random_words(1, 2_000, "aeinst語"))
    for texts in (
        ["a" * 255, "a" * 256, "a" * 257],
        [long_word, long_word[:100], " " * 999 + "x"],
    ):
        assert codec.encode(pa.array(texts)).to_pylist() == [
            library(text) for text in texts
        ]


def test_merges_by_lowest_rank_then_leftmost_position():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    token_ids = SqlCodec(ranks | {b"xyz": 259}).encode(
        pa.array(["abc", "aaa", "xyz", "xyzz"])
    )
    assert token_ids.to_pylist() == [[97, 256], [258, 97], [259], list(b"xyzz")]


def test_handles_edge_case_rows_and_conflicting_columns(spark, ranks, library):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents()), ["token_ids", "decoded"]
    )
    result_df = decode_tokens(encode_texts(docs_df, ranks), ranks)
    expected = [
        (doc_id, library(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_documents()
    ]
    assert has_same_rows(
        collect_result_rows(result_df, "doc_id", "token_ids", "decoded"), expected
    )
    assert (
        encode_texts(create_documents_df(spark, []), ranks, and_decode=True).collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [], [ranks[b"\xc3"]], [ranks[b"a"], 99_999], [None]]
    tokens_df = create_local_table(
        spark, enumerate(token_id_lists), "n int, token_ids array<int>"
    ).coalesce(1)
    actual = sorted(decode_tokens(tokens_df, ranks).select("n", "decoded").collect())
    assert [row.decoded for row in actual] == [b"", b"", b"\xc3", None, None]


def test_round_trip_job_matches_tiktoken_on_shared_corpus(spark, library):
    def build_expected_row(doc_id, text):
        token_ids = library(text)
        hash_inputs = (",".join(map(str, token_ids)), text)
        return (
            doc_id,
            len(token_ids),
            *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
        )

    data_dir = get_shared_tables_dir("sf0.001")
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert has_same_rows(
        bpe_round_trip(spark, data_dir).collect(),
        [build_expected_row(*row) for row in rows],
    )

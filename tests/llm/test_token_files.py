"""Tests for rANS frames and the token files that store them."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from paysieve.llm import token_files
from paysieve.llm.jobs import WORD_TOKENIZER_FILE, token_stream
from paysieve.llm.rans import BLOCK_IDS, RansCodec, CorruptFrameError, scale_frequencies
from paysieve.llm.tables import read_corpus_table, resolve_tokenizer_path
from paysieve.llm.token_files import Vocabulary, read_token_files, write_token_files
from paysieve.sources.storage import MissingOutputError
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    has_same_rows,
    with_conflicting_columns,
)
from tests.support import get_shared_tables_dir

TEXT_FRAGMENTS = [
    *map(chr, range(128)),
    *"    　éΣİ̸́語😀",
    "'s",
    "The",
    "<|endoftext|>",
]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(TEXT_FRAGMENTS), max_size=60
).map("".join)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1, by_word=True
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return vocabulary.encoder()


def make_skewed_ids_and_coder(n_ids):
    ids = np.minimum(np.random.default_rng(n_ids).zipf(1.3, n_ids), 70_000)
    return ids, RansCodec(scale_frequencies(np.bincount(ids, minlength=1)))


@pytest.mark.parametrize("n", [0, 1, 17, BLOCK_IDS, BLOCK_IDS + 1, 50_000])
def test_frames_round_trip(n):
    ids, codec = make_skewed_ids_and_coder(n)
    np.testing.assert_array_equal(codec.decode(codec.encode(ids)), ids)


def test_frame_size_is_close_to_entropy_bound():
    ids, codec = make_skewed_ids_and_coder(200_000)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert len(codec.encode(ids)) < 1.05 * entropy_bytes


def test_blocks_decode_independently_and_corruption_is_detected():
    ids, codec = make_skewed_ids_and_coder(3 * BLOCK_IDS)
    frame = codec.encode(ids)
    corrupt_frame = (
        frame[:-99] + bytes([frame[-99] ^ 1]) + frame[-98:]
    )  # Flip one bit to simulate corruption.
    np.testing.assert_array_equal(
        codec.decode(corrupt_frame, 1, 2), ids[BLOCK_IDS : 2 * BLOCK_IDS]
    )
    for invalid_frame in (corrupt_frame, frame[:40], b"something else"):
        with pytest.raises(CorruptFrameError):
            codec.decode(invalid_frame)


@settings(deadline=None, max_examples=100, database=None, derandomize=True)
@given(texts=strategies.lists(TEXT_STRATEGY, min_size=1, max_size=10))
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder(pa.array(texts)).to_pylist() == [library(text) for text in texts]


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, vocabulary, library
):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents()), ["start", "part", "tie"]
    )
    write_token_files(docs_df, vocabulary, str(tmp_path))
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in make_edge_case_documents()
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert has_same_rows(
        [
            (row.doc_id, np.frombuffer(row.token_bytes, "<u4").tolist())
            for row in actual
        ],
        [(doc_id, [*library(text), 1]) for doc_id, text in make_edge_case_documents()],
    )


def test_distinguishes_empty_output_from_missing_output(spark, tmp_path, vocabulary):
    with pytest.raises(MissingOutputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(create_documents_df(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_tokenizer_across_multiple_frames(
    spark, library, monkeypatch
):
    monkeypatch.setattr(token_files, "FRAME_TEXT_BYTES", 20_000)
    data_dir = get_shared_tables_dir("sf0.001")
    expected = []
    offset = 0
    for doc_id, text, *_ in sorted(
        read_corpus_table(spark, data_dir, "documents").collect()
    ):
        ids = np.array([*library(text), 1], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(token_stream(spark, data_dir).collect()) == expected

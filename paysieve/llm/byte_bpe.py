"""Byte-level BPE in SQL: each task runs an in-process DuckDB on the words in its partition.

A word is represented as one row per token position. A recursive query joins these rows to the
merge table and merges each word's leftmost lowest-rank pair until no mergeable pairs remain.
Decoding concatenates the token bytes in order. Each task encodes each distinct word once, and no
shuffle is needed.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paysieve.llm.batches import (
    Columns,
    ComputeFn,
    to_list_array,
    counts_to_offsets,
    value_lengths,
    slice_by_size,
    expand_run_lengths,
    sanitized_text,
    with_computed_columns,
)
from paysieve.llm.words import CachedEncoder, Utf8

# The pre-tokenisation pattern used to train GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query produces about n * n / 2 rows for a word of n bytes.
MAX_SQL_WORD_BYTES = 256
MAX_RECURSION_ROWS = 4_000_000
MAX_DECODED_TOKENS = 100_000

ENCODE_WORDS_SQL = """
WITH RECURSIVE tokens(word, position, token, following, finished) AS (
    SELECT word, position, token, following, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank::BIGINT << 16 | position) AS pair
            FROM tokens JOIN merges ON token = left_token AND following = right_token
            WHERE NOT finished
            GROUP BY word
        ), contracted AS (
            SELECT word, (pair >> 16)::INTEGER AS rank, (pair & 65535)::INTEGER AS place FROM best
        )
        SELECT
            word,
            CASE WHEN position > place THEN position - 1 ELSE position END,
            CASE WHEN position = place + 1 THEN rank ELSE token END,
            CASE WHEN position = place - 1 THEN rank ELSE following END,
            rank IS NULL
        FROM tokens LEFT JOIN contracted USING (word)
        WHERE NOT finished AND position IS DISTINCT FROM place
    )
)
SELECT word, token FROM tokens WHERE finished ORDER BY word, position
"""

DECODE_TOKENS_SQL = """
SELECT document, unhex(string_agg(hex, '' ORDER BY position)) AS bytes, count(*) AS n_known
FROM document_tokens JOIN vocabulary USING (token)
GROUP BY document
"""

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame, ranks: Ranks, *, and_decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` and, if ``and_decode`` is set, their round-trip bytes as ``decoded``.

    There are no special tokens. Null and empty texts produce no ids. Texts and words are never
    truncated, and ties between pairs are merged leftmost first. The result depends only on
    ``text``, so duplicate rows get identical ids. Empty input produces empty output.
    """

    def make_encode_fn() -> ComputeFn:
        codec = SqlCodec(ranks)

        def encode(texts: pa.Array) -> Columns:
            ids = codec.encode(texts)
            return {
                "token_ids": ids,
                "decoded": codec.decode(ids) if and_decode else None,
            }

        return encode

    output_ddl = "token_ids array<int>" + (", decoded binary" if and_decode else "")
    return with_computed_columns(docs, sanitized_text(), output_ddl, make_encode_fn)


def decode_tokens(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, which may not be valid UTF-8.

    Null and empty arrays decode to empty bytes. Arrays with a null or unknown id decode to null.
    """

    def make_decode_fn() -> ComputeFn:
        codec = SqlCodec(ranks)
        return lambda ids: {"decoded": codec.decode(ids)}

    return with_computed_columns(df, col("token_ids"), "decoded binary", make_decode_fn)


class SqlCodec:
    """Per-task DuckDB codec holding the vocabulary, merge table and a cache of encoded words."""

    def __init__(self, ranks: Ranks) -> None:
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._chunks = CachedEncoder(self._encode_chunks)
        self._words = CachedEncoder(self._encode_words)
        self._tokens = pa.record_batch(
            [list(ranks), list(ranks.values())],
            pa.schema({"bytes": pa.large_binary(), "token": pa.int32()}),
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(_build_merge_table(ranks)).create("merges")
        tokens = self._database.from_arrow(pa.table(self._tokens))
        tokens.select("token, hex(bytes) AS hex").create("vocabulary")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        A space after a non-whitespace character is always a word boundary. Texts are first
        chunked at those points, so the split pattern only runs on chunks that aren't cached yet.
        """
        text = Utf8.of(texts)
        chunks = text.cut_before((text.data == ord(" ")) & np.roll(text.mask(r"\S"), 1))
        return self._chunks(chunks.strings(), chunks.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        slices = slice_by_size(value_lengths(ids), MAX_DECODED_TOKENS)
        return pa.concat_arrays(
            [self._decode_some(ids[row_slice]) for row_slice in slices]
        )

    def _decode_some(self, ids: pa.ListArray) -> pa.Array:
        doc_idx, position = (
            column.astype(np.int32) for column in expand_run_lengths(value_lengths(ids))
        )
        token_table = pa.table(
            {"document": doc_idx, "position": position, "token": ids.flatten()}
        )
        decoded = self._run(DECODE_TOKENS_SQL, document_tokens=token_table)
        decoded = decoded.take(
            pc.index_in(np.arange(len(ids), dtype=np.int32), decoded["document"])
        )
        all_ids_known = pc.equal(decoded["n_known"].fill_null(0), value_lengths(ids))
        return pc.if_else(
            all_ids_known, decoded["bytes"].fill_null(b""), None
        ).combine_chunks()

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, offsets = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            words += self._split(chunk)
            offsets.append(len(words))
        return self._words(pa.array(words, pa.large_string()), np.array(offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary words as a single token and apply BPE merges to the rest."""
        word_bytes = words.cast(pa.large_binary())
        tokens = self._tokens["token"].take(
            pc.index_in(word_bytes, self._tokens["bytes"])
        )
        in_vocab = np.asarray(tokens.is_valid())
        is_short = value_lengths(words) <= MAX_SQL_WORD_BYTES
        short_words = words.filter(~in_vocab & is_short)
        long_words = word_bytes.filter(~in_vocab & ~is_short)
        slices = slice_by_size(value_lengths(short_words) ** 2 // 2, MAX_RECURSION_ROWS)
        encoded = [
            to_list_array(np.arange(in_vocab.sum() + 1), tokens.drop_null()),
            *[self._contract(short_words[row_slice]) for row_slice in slices],
            pa.array(
                [self._contract_long(word.as_py()) for word in long_words],
                pa.list_(pa.int32()),
            ),
        ]
        order = np.argsort(np.select([in_vocab, is_short], [0, 1], 2), kind="stable")
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _contract(self, words: pa.Array) -> pa.ListArray:
        text = Utf8.of(words)
        word_idx, position = (
            column.astype(np.int32)
            for column in expand_run_lengths(value_lengths(words))
        )
        token = self._byte_tokens[text.data]
        next_token = np.roll(token, -1)
        next_token[text.offsets[1:] - 1] = -1
        columns = {
            "word": word_idx,
            "position": position,
            "token": token,
            "following": next_token,
        }
        merged = self._run(ENCODE_WORDS_SQL, word_bytes=pa.table(columns))
        offsets = counts_to_offsets(
            np.bincount(merged["word"].to_numpy(), minlength=len(words))
        )
        return to_list_array(offsets, merged["token"].combine_chunks())

    def _contract_long(self, word: bytes) -> list[int]:
        """Apply the same BPE merges using a min-heap, for words too long for the SQL query."""
        token_end = list(range(1, len(word) + 1))
        prev_start = list(range(-1, len(word)))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and token_end[start] < len(word):
                end = token_end[token_end[start]]
                if word[start:end] in self._ranks:
                    heapq.heappush(
                        heap,
                        (self._ranks[word[start:end]], start, token_end[start], end),
                    )

        for start in range(len(word)):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_end[start] == middle and token_end[middle] == end:
                token_end[start], token_end[middle], prev_start[end] = end, None, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self._ranks[word[start:end]] for start, end in enumerate(token_end) if end
        ]

    def _run(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(sql).to_arrow_table()


def _build_merge_table(ranks: Ranks) -> pa.Table:
    """Return every token pair whose concatenation is also a token, with the merged token's rank."""
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return pa.table(list(columns), names=["left_token", "right_token", "rank"])

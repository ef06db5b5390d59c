"""Detect documents that are contaminated with benchmark test items.

Items are split into overlapping chunks (entries) and stored in a BM25 index of word bigrams. Each
document is split into passages that overlap by one entry length, and each passage is a query.
Retrieved candidate items are then verified against the full document. The index is size-checked
and shipped in the task closure, so the corpus is scanned without a shuffle.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from paysieve.llm.batches import (
    Columns,
    expand_run_lengths,
    sanitized_text,
    with_computed_columns,
)
from paysieve.llm.bm25 import Bm25Index
from paysieve.llm.rows import unique_column_name, with_struct_fields
from paysieve.llm.words import WORD_CHARACTERS, Utf8, ngram_hashes
from paysieve.runtime import spooled

TERM_WORDS = 2
ENTRY_TERMS = 32
MIN_ITEM_WORDS = 5
MAX_INDEX_BYTES = 16 * 2**20

_ANSWER_PATTERN = re.compile(r"(?is)(.*)(?:\banswer\s*:|\?(?=.*\w))(.*)")
_LEAKS_TYPE = (
    "array<struct<item_id:long, bm25:double, n_shared_words:int,"
    " question_overlap:double, answer_overlap:double>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection. Matching ignores case, punctuation and whitespace.

    An item is a candidate if a passage scores at least ``min_bm25`` times the self-score of one of
    its entries. An item word is shared if it is part of an n-gram of ``run_words`` words that also
    occurs in the document, or of a shorter question or answer that occurs there in full.

    A candidate is a leak if any of the following holds:

    - At least ``min_shared_words`` words are shared.
    - Both the question and the answer reach ``min_overlap``.
    - Either of them reaches ``min_overlap`` with at least ``run_words`` shared words.
    """

    min_bm25: float = 0.2
    run_words: int = 8
    min_shared_words: int = 13
    min_overlap: float = 0.5


def find_leaks(docs: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the score and overlaps of each leak in ``item_id`` order.

    ``items`` has ``item_id`` and either ``question`` and ``answer``, or a single ``text`` that is
    split at its last question mark or "Answer:". If there is no answer, the second half of the
    item is used instead. Null items and items with fewer than ``MIN_ITEM_WORDS`` words are skipped
    as inconclusive, and items are deduplicated. A benchmark larger than ``MAX_INDEX_BYTES`` is
    indexed in shards, with one pass over the documents per shard.

    Null or empty texts have no leaks, and long texts are never truncated. Only ``text`` is read,
    so duplicate rows get the same result. Empty ``docs`` produce an empty result, and empty
    ``items`` produce no leaks.
    """
    acc_col = unique_column_name(docs, "_earlier_leaks")
    docs = docs.withColumn(acc_col, array().cast(_LEAKS_TYPE))
    for shard_idx, shard in enumerate(_shard_items(items)):
        docs = _with_leaks(
            spooled(docs) if shard_idx else docs, BenchmarkIndex(shard, rule)
        )
        docs = docs.withColumn(acc_col, sort_array(concat(acc_col, "leaks")))
    results = expr(f"struct(size({acc_col}) > 0 AS contaminated, {acc_col} AS leaks)")
    return with_struct_fields(docs, results).drop(acc_col)


class BenchmarkIndex:
    """Word hashes and a BM25 index for a set of benchmark items."""

    def __init__(self, items: list[dict], rule: LeakRule) -> None:
        self._rule = rule
        self._ids = [item["item_id"] for item in items]
        parts = [part or "" for item in items for part in _split_question_answer(item)]
        self._words, offsets = _hash_words(pa.array(parts, pa.string()))
        self._offsets = offsets[::2]
        self._question_words = np.diff(offsets)[::2]

        n_terms = np.diff(self._offsets) - TERM_WORDS + 1
        stride = ENTRY_TERMS // 2
        n_entries = 1 + np.ceil(np.maximum(n_terms - ENTRY_TERMS, 0) / stride).astype(
            np.int64
        )
        self._item_of, index_in_item = expand_run_lengths(
            n_entries * (np.diff(self._offsets) >= MIN_ITEM_WORDS)
        )
        lengths = np.minimum(n_terms[self._item_of], ENTRY_TERMS)
        starts = np.minimum(index_in_item * stride, n_terms[self._item_of] - lengths)
        entry_ids, term_offsets = expand_run_lengths(lengths)
        positions = (self._offsets[self._item_of] + starts)[entry_ids] + term_offsets
        self._index = Bm25Index(
            entry_ids, ngram_hashes(self._words, TERM_WORDS)[positions]
        )

    def leaks(self, texts: pa.Array) -> Columns:
        words, offsets = _hash_words(texts)
        leaks_by_text = [[] for _ in texts]
        for (text_idx, item_idx), score in self._retrieved(words, offsets).items():
            if overlap := self._verified(
                words[offsets[text_idx] : offsets[text_idx + 1]], item_idx
            ):
                leaks_by_text[text_idx].append(
                    {"item_id": self._ids[item_idx], "bm25": score, **overlap}
                )
        return {"leaks": leaks_by_text}

    def _retrieved(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], float]:
        """Return the best score per (text, item) pair. A passage's id is its start offset."""
        positions, terms = self._index.known_terms(ngram_hashes(words, TERM_WORDS))
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + TERM_WORDS <= offsets[text_idx + 1]
        positions = positions[in_bounds]
        terms = terms[in_bounds]
        text_starts = offsets[text_idx[in_bounds]]
        passage_starts = positions - (positions - text_starts) % ENTRY_TERMS
        passages = np.concatenate(
            [passage_starts, np.maximum(passage_starts - ENTRY_TERMS, text_starts)]
        )
        hit_passages, hit_entries, scores = self._index.search(
            passages, np.tile(terms, 2), self._rule.min_bm25
        )
        pairs = np.stack(
            [
                np.searchsorted(offsets, hit_passages, "right") - 1,
                self._item_of[hit_entries],
            ]
        )
        return {tuple(pairs[:, hit]): scores[hit] for hit in np.argsort(scores)}

    def _verified(self, document: np.ndarray, item_idx: int) -> dict | None:
        """Return the overlap metrics if the document leaks the item, otherwise ``None``."""
        rule = self._rule
        words = self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]]
        answer_start = self._question_words[item_idx]
        shared = _shared_ngram_mask(words, document, min(rule.run_words, len(words)))
        if answer_start in (0, len(words)):
            answer_start = math.ceil(len(words) / 2)
        else:
            for part in (slice(answer_start), slice(answer_start, None)):
                if len(words[part]) < rule.run_words:
                    shared[part] |= _shared_ngram_mask(
                        words[part], document, len(words[part])
                    )
        parts = shared[:answer_start], shared[answer_start:]
        matched_parts = [
            part for part in parts if part.sum() >= rule.min_overlap * len(part)
        ]
        if (
            shared.sum() < rule.min_shared_words
            and len(matched_parts) < len(parts)
            and all(part.sum() < rule.run_words for part in matched_parts)
        ):
            return None
        return {
            "n_shared_words": shared.sum(),
            "question_overlap": parts[0].mean(),
            "answer_overlap": parts[1].mean(),
        }


def _with_leaks(docs: DataFrame, benchmark: BenchmarkIndex) -> DataFrame:
    return with_computed_columns(
        docs, sanitized_text(), f"leaks {_LEAKS_TYPE}", lambda: benchmark.leaks
    )


def _shard_items(items: DataFrame) -> Iterator[list[dict]]:
    """Yield the deduplicated items in shards of up to roughly ``MAX_INDEX_BYTES`` of text."""
    text_cols = (
        ["question", "answer"]
        if {"question", "answer"} <= set(items.columns)
        else ["text"]
    )
    items = items.select(
        "item_id", *[make_valid_utf8(name).alias(name) for name in text_cols]
    )
    n_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", *text_cols)))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 0) / MAX_INDEX_BYTES)
    for shard in range(n_shards):
        shard_df = items.where(pmod(xxhash64(*items.columns), lit(n_shards)) == shard)
        yield shard_df.distinct().toArrow().to_pylist()


def _split_question_answer(item: dict) -> tuple[str | None, str | None]:
    if "text" not in item:
        return item["question"], item["answer"]
    match = _ANSWER_PATTERN.match(item["text"] or "")
    return match.groups() if match else (item["text"], None)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lowercased words, folding "ß" to "ss" because its uppercase form is "SS"."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    words = Utf8.of(casefolded).words(WORD_CHARACTERS)
    return words.hashes(), words.offsets


def _shared_ngram_mask(words: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that also occurs in the document."""
    return (
        np.convolve(
            np.isin(ngram_hashes(words, n), ngram_hashes(document, n)), np.ones(n)
        )
        > 0
    )

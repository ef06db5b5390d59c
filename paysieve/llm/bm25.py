"""A NumPy BM25 inverted index with block-max WAND search (Ding and Suel, SIGIR 2011).

Scores are normalised by each indexed document's self-score, so a single threshold between 0 and 1
works for both long and short documents. Search is vectorised across queries: each iteration
advances every query's cursors by one WAND step.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysieve.llm.batches import counts_to_offsets, expand_run_lengths
from paysieve.llm.words import sorted_distinct

# Standard BM25 parameters: term frequency saturation and length normalisation strength.
K1, B = 1.2, 0.75
BLOCK_POSTINGS = 8

_ROUNDING_TOLERANCE = 1e-7
_END_SENTINEL = np.iinfo(np.int64).max


class Bm25Index:
    """Inverted index keyed by ``term * stride + doc``, so any cursor seek is one binary search."""

    def __init__(self, doc_indices: np.ndarray, term_hashes: np.ndarray) -> None:
        """Build the index from parallel arrays with one element per term occurrence."""
        vocabulary, terms = np.unique_inverse(term_hashes)
        doc_lengths = np.bincount(doc_indices)
        self._vocabulary = pa.array(vocabulary)
        self._stride = len(doc_lengths) + 1
        keys, term_freq = np.unique(
            terms * self._stride + doc_indices, return_counts=True
        )
        term, doc = np.divmod(keys, self._stride)

        doc_freq = np.bincount(term)
        idf = np.log1p((len(doc_lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (
            1 - B + B * doc_lengths * len(doc_lengths) / max(len(doc_indices), 1)
        )
        impact = idf[term] * term_freq * (K1 + 1) / (term_freq + length_norm[doc])
        impact /= np.bincount(doc, impact)[doc]

        is_block_start = expand_run_lengths(doc_freq)[1] % BLOCK_POSTINGS == 0
        self._keys = np.append(keys, _END_SENTINEL)
        self._impacts = np.append(impact, 0)
        self._term_max = np.maximum.reduceat(impact, counts_to_offsets(doc_freq)[:-1])
        self._block_max = np.append(
            np.maximum.reduceat(impact, np.flatnonzero(is_block_start)), 0
        )
        self._block_last = np.append(keys[np.roll(is_block_start, -1)], _END_SENTINEL)

    def known_terms(self, term_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the vocabulary, and their term ids."""
        terms = pc.index_in(term_hashes, self._vocabulary)
        return np.flatnonzero(terms.is_valid()), terms.drop_null().to_numpy().astype(
            np.int64
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query, document and score arrays for all matches scoring at least ``threshold``.

        Duplicate terms within a query are ignored.
        """
        n_terms = max(len(self._vocabulary), 1)
        query, term = np.divmod(sorted_distinct(queries * n_terms + terms), n_terms)
        doc = self._seek(term, 0)[0]
        hits = [(query[:0], doc[:0], self._impacts[:0])]
        while len(query):
            order = np.argsort(query * self._stride + doc)
            cursors = query[order], term[order], doc[order]
            query, term, doc, pivot = self._with_pivots(*cursors, threshold)
            query_starts = np.flatnonzero(np.diff(query, prepend=-1))
            query_idx = expand_run_lengths(np.diff(query_starts, append=len(query)))[0]
            up_to_pivot = doc <= pivot

            # Block maxima give an upper bound on the pivot's score without reading any postings.
            block = np.searchsorted(self._block_last, term * self._stride + pivot)
            block_end = np.minimum(
                self._block_last[block] - term * self._stride, self._stride - 1
            )
            upper_bounds = self._block_max[block] * (
                up_to_pivot & (block_end < self._stride - 1)
            )
            is_candidate = (
                np.add.reduceat(upper_bounds, query_starts)
                >= threshold - _ROUNDING_TOLERANCE
            )

            to_score = up_to_pivot & is_candidate[query_idx]
            next_doc, impacts = self._seek(term[to_score], pivot[to_score])
            scores = np.bincount(
                query_idx[to_score],
                impacts * (next_doc == pivot[to_score]),
                len(query_starts),
            )
            is_hit = scores >= threshold
            hits.append(
                (
                    query[query_starts[is_hit]],
                    pivot[query_starts[is_hit]],
                    scores[is_hit],
                )
            )

            # If the pivot was pruned, no document can reach the threshold until a block ends or
            # another term contributes, so skip ahead to that point.
            skip_to = np.minimum.reduceat(
                np.where(up_to_pivot, block_end + 1, doc), query_starts
            )
            target = np.where(is_candidate, pivot[query_starts] + 1, skip_to)[query_idx]
            doc[up_to_pivot] = self._seek(term[up_to_pivot], target[up_to_pivot])[0]
            is_active = doc < self._stride - 1
            query = query[is_active]
            term = term[is_active]
            doc = doc[is_active]
        return tuple(np.concatenate(column) for column in zip(*hits, strict=True))

    def _with_pivots(
        self, query: np.ndarray, term: np.ndarray, doc: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the sorted cursors together with each query's pivot document.

        The pivot is the first document at which the cumulative per-term maximum scores reach the
        threshold. A query without a pivot is finished, and its cursors are dropped.
        """
        query_offsets = np.flatnonzero(np.diff(query, prepend=-1, append=-1))
        prefix_sums = np.append(0, np.cumsum(self._term_max[term]))
        pivot_idx = np.searchsorted(
            prefix_sums[1:],
            prefix_sums[query_offsets[:-1]] + threshold - _ROUNDING_TOLERANCE,
        )
        pivot_idx, query_end = np.repeat(
            [pivot_idx, query_offsets[1:]], np.diff(query_offsets), axis=1
        )
        has_pivot = pivot_idx < query_end
        return (
            query[has_pivot],
            term[has_pivot],
            doc[has_pivot],
            doc[pivot_idx[has_pivot]],
        )

    def _seek(
        self, term: np.ndarray, target: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's first document at or after ``target``, and its impact score.

        If the posting list is exhausted, the returned index is past the last document.
        """
        posting = np.searchsorted(self._keys, term * self._stride + target)
        return self._keys[posting] - term * self._stride, self._impacts[posting]

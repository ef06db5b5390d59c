"""Word shingling, MinHash signatures, and approximate and exact Jaccard similarity checks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paysieve.functions.draws import SEED
from paysieve.llm.batches import Columns, to_list_array, counts_to_offsets
from paysieve.llm.linking import SimilarityFn
from paysieve.llm.words import NOT_ASCII_SPACE, Utf8, ngram_hashes, sorted_distinct

SHINGLES_SCHEMA = "shingles array<long>"
SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, buckets array<long>, signature binary"
)
SHINGLE_BATCH_SIZE = 512
MAX_FALSE_REJECTION_RATE = 1e-9


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching texts with a shingle Jaccard similarity of at least ``min_percent``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words yields a single shingle of all its words. Shingles are 64-bit hashes.
    With 32 bands of 4 rows, the probability that a pair shares no LSH bucket is 6e-11 at 85%
    similarity and 5e-8 at 80%.
    """

    min_percent: int = 80
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 4

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature values required of a candidate pair.

        A similar pair falls short with probability at most ``MAX_FALSE_REJECTION_RATE``.
        """
        n, p = self.n_hashes, self.min_percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= MAX_FALSE_REJECTION_RATE for probability in cdf)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = Utf8.of(pc.ascii_lower(texts)).words(NOT_ASCII_SPACE)
        hashes, n = words.hashes(), self.shingle_words
        shingles = ngram_hashes(hashes, n)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= n:
                yield sorted_distinct(shingles[start : end - n + 1])
            else:
                yield ngram_hashes(hashes[start:end], max(end - start, 1))

    def shingles(self, texts: pa.Array) -> Columns:
        """Return each text's shingle set as a column matching ``SHINGLES_SCHEMA``."""
        sets = list(self.shingle_sets(texts))
        offsets = counts_to_offsets(np.array([len(shingles) for shingles in sets]))
        return {"shingles": to_list_array(offsets, np.concatenate(sets).view(np.int64))}

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns for each text.

        The signature stores the lowest byte of each min-hash. The hash functions are
        ``(a * x + b) >> 32`` in 64-bit arithmetic on 32-bit keys, a strongly universal family
        (Dietzfelbinger, 1996).
        """
        rng = np.random.default_rng(SEED)
        multipliers, addends = rng.integers(
            2**64, size=(2, self.n_hashes, 1), dtype=np.uint64
        )
        sets = list(self.shingle_sets(texts))
        minima = np.full((len(sets), self.n_hashes), 2**64 - 1, np.uint64)
        buffer = np.empty(self.n_hashes * SHINGLE_BATCH_SIZE, np.uint64)
        for shingles, text_minima in zip(sets, minima, strict=True):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                keys = shingles[start : start + SHINGLE_BATCH_SIZE] >> 32
                hashed = buffer[: self.n_hashes * len(keys)].reshape(self.n_hashes, -1)
                np.multiply(multipliers, keys, out=hashed)
                hashed += addends
                np.minimum(text_minima, hashed.min(axis=1), out=text_minima)
        minima >>= 32
        buckets = ngram_hashes(minima.ravel(), self.band_rows)[
            :: self.band_rows
        ].astype(np.int64)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "buckets": to_list_array(self.n_bands * np.arange(len(sets) + 1), buckets),
            "signature": [signature.tobytes() for signature in minima.astype(np.uint8)],
        }

    def by_signature(self, signatures: pa.Array) -> SimilarityFn:
        """Return an approximate, signature-based similarity check that allows false positives."""
        minima = Utf8.of(signatures).data.reshape(len(signatures), self.n_hashes)
        min_matches = self.min_agreement
        return (
            lambda a, b: (minima[a] == minima[b]).sum(axis=1, dtype=np.uint16)
            >= min_matches
        )

    def by_full_sets(self, texts: pa.Array) -> SimilarityFn:
        """Return an exact Jaccard similarity check.

        Each text is encoded as a bitset over the shingles that occur in more than one text.
        """
        sets = list(self.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in sets])
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[codes] > 1
        text_idx = np.repeat(np.arange(len(sets)), sizes)[is_shared]
        word_idx, bit_idx = np.divmod(np.cumsum(counts > 1)[codes[is_shared]], 64)
        bitsets = np.zeros((len(sets), word_idx.max(initial=0) + 1), np.uint64)
        np.add.at(
            bitsets.ravel(),
            text_idx * bitsets.shape[1] + word_idx,
            1 << bit_idx.astype(np.uint64),
        )

        def is_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            overlap = np.bitwise_count(bitsets[a] & bitsets[b]).sum(
                axis=1, dtype=np.int64
            )
            return 100 * overlap >= self.min_percent * (sizes[a] + sizes[b] - overlap)

        return is_similar

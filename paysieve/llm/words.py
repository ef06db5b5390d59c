"""Vectorised word tokenisation for batches of texts, without creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from paysieve.llm.batches import to_list_array, counts_to_offsets, value_lengths

WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
NOT_ASCII_SPACE = r"[^\x20\x09-\x0D]"
MAX_CACHE_BYTES = 48 * 2**20

# The multipliers of the SplitMix64 finaliser, and the golden ratio as a 64-bit fraction.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Utf8:
    """The concatenated UTF-8 bytes of a batch of texts, and the offsets that delimit them."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Utf8":
        """Create a view of the bytes of an Arrow string array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def mask(self, character_class: str) -> np.ndarray:
        """Return a byte mask of the characters matching a regex class such as ``\\p{L}``."""
        matches = regex.compile(character_class).match
        ascii_table = (
            bytes(bool(matches(chr(code))) for code in range(128)) + b"\1" * 128
        )
        in_class = np.frombuffer(bytearray(self.data).translate(ascii_table), bool)

        lead_positions = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2
            + (self.data[lead_positions] >= 0xE0)
            + (self.data[lead_positions] >= 0xF0)
        )
        codes, uniques = pd.factorize(
            self._octets()[lead_positions] & _LOW_BYTE_MASKS[widths]
        )
        characters = [
            int(code).to_bytes(4, "little").rstrip(b"\0").decode() for code in uniques
        ]
        unmatched = np.array(
            [not matches(character) for character in characters], bool
        )[codes]
        for byte_offset in range(4):
            in_class[
                lead_positions[unmatched & (widths > byte_offset)] + byte_offset
            ] = False
        return in_class

    def words(
        self, character_class: str, split_mask: np.ndarray | None = None
    ) -> "Words":
        """Find maximal runs of a character class, also splitting before bytes in ``split_mask``."""
        in_class = self.mask(character_class)
        continues_word = np.zeros(len(in_class) + 1, bool)
        continues_word[1:-1] = in_class[1:] & in_class[:-1]
        continues_word[self.offsets] = False
        if split_mask is not None:
            continues_word[:-1] &= ~split_mask
        starts = np.flatnonzero(in_class & ~continues_word[:-1])
        last_bytes = np.flatnonzero(in_class & ~continues_word[1:])
        return Words(
            self, starts, last_bytes + 1, np.searchsorted(starts, self.offsets)
        )

    def cut_before(self, split_mask: np.ndarray) -> "Words":
        """Split each text before the bytes in ``split_mask``, without dropping any bytes."""
        split_mask = np.append(split_mask, True)
        split_mask[self.offsets] = True
        boundaries = np.flatnonzero(split_mask)
        return Words(
            self,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, self.offsets),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range, in eight-byte chunks."""
        chunks, lengths = self._octets(), ends - starts
        totals = mixed(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_ranges = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_ranges] - 1) // 8
        tail_offsets = counts_to_offsets(n_tail_chunks)
        chunk_indices = np.arange(tail_offsets[-1]) - np.repeat(
            tail_offsets[:-1] - 1, n_tail_chunks
        )
        positions = np.repeat(starts[long_ranges], n_tail_chunks) + 8 * chunk_indices
        tail_chunks = (
            chunks[positions]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_ranges], n_tail_chunks) - positions, 8)
            ]
        )
        totals[long_ranges] += np.add.reduceat(
            mixed(tail_chunks + chunk_indices.view(np.uint64) * _GOLDEN_RATIO_64),
            tail_offsets[:-1],
        )
        return mixed(totals + lengths.view(np.uint64))

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets, both relative to the start of ``data``."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), byte_offsets
        )

    def _octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Words as byte ranges in ``text``. Text ``n`` contains words ``offsets[n]:offsets[n + 1]``."""

    text: Utf8
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.text.hashes(self.starts, self.ends)

    def strings(self) -> pa.Array:
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.text.data)]
        with_gaps = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        return with_gaps.take(np.arange(1, len(with_gaps), 2))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram of ``n`` consecutive words."""
    n_grams = max(len(word_hashes) - n + 1, 0)
    totals = np.zeros(n_grams, np.uint64)
    for offset in range(n):
        totals *= _GOLDEN_RATIO_64
        totals += word_hashes[offset : offset + n_grams]
    return mixed(totals)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class CachedEncoder:
    """Encodes texts word by word, calling ``encode`` only on cache misses.

    Lookups use exact string matching. The cache is cleared once it exceeds ``MAX_CACHE_BYTES``.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._forget()

    def __call__(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where ``offsets`` delimits the texts in ``words``."""
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        dict_encoded = words.cast(pa.large_string()).dictionary_encode()
        uniques = dict_encoded.dictionary
        dict_indices = (
            pc.index_in(self._words, uniques).fill_null(len(uniques)).to_numpy()
        )
        cache_indices = np.full(len(uniques) + 1, -1)
        cache_indices[dict_indices] = np.arange(len(dict_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, uniques.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(uniques.take(misses))]
            )
        ids_per_word = self._ids.take(cache_indices[:-1]).take(dict_encoded.indices)
        return to_list_array(
            counts_to_offsets(value_lengths(ids_per_word))[offsets],
            ids_per_word.flatten(),
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

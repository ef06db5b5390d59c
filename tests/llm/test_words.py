"""Tests for vectorised word splitting and hashing against a per-text regex reference."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import example, given, settings, strategies

from paysieve.llm.batches import slice_by_size
from paysieve.llm.words import NOT_ASCII_SPACE, WORD_CHARACTERS, Utf8

TEXT_BATCH_STRATEGY = strategies.lists(
    strategies.text("aab \n\x00.é ́“語😀", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    texts=TEXT_BATCH_STRATEGY,
    characters=strategies.sampled_from([WORD_CHARACTERS, NOT_ASCII_SPACE]),
)
@example(texts=["", ""], characters=WORD_CHARACTERS)
def test_words_match_regex_and_map_one_to_one_to_hashes(texts, characters):
    words = Utf8.of(pa.array(["sliced off", *texts])[1:]).words(characters)
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    words_per_text = [strings[start:end] for start, end in pairwise(words.offsets)]
    assert words_per_text == [regex.findall(f"{characters}+", text) for text in texts]
    assert (
        len(set(strings))
        == len(set(hashes))
        == len(set(zip(strings, hashes, strict=True)))
    )


def test_slices_cover_all_items_within_size_limit():
    sizes = np.array([0, 4, 5, 30, 0, 2, 9, 9, 1])
    batches = [sizes[batch_slice] for batch_slice in slice_by_size(sizes, 10)]
    assert np.concatenate(batches).tolist() == sizes.tolist()
    assert all(batch[1:].sum() <= 10 for batch in batches)
    assert list(slice_by_size(sizes[:0], 10)) == []

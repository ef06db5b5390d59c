"""Language identification with a bidirectional GRU over the bytes of lowercased text.

The model is trained on a bounded sample and shipped in the task closure, so inference is a single
scan with no shuffle. Texts are split into consecutive windows that are processed in batches. The
model predicts language probabilities per byte, which are mean-pooled over a document's letters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substring

from paysieve.functions.draws import SEED, draw
from paysieve.llm import gru
from paysieve.llm.batches import (
    Columns,
    to_list_array,
    counts_to_offsets,
    expand_run_lengths,
    sanitized_text,
    with_computed_columns,
)
from paysieve.llm.training_sample import sample_per_class
from paysieve.llm.words import Utf8

UNDETERMINED = "und"
EXCERPT_CHARACTERS = 2_048
TRAINING_WINDOW_BYTES = (12, 24, 48)
TRAINING_WINDOWS = 64
LEARNING_RATE = 0.03
WINDOW_BYTES = 128
INFERENCE_BATCH_WINDOWS = 512

_RESULT_SCHEMA = "lang_pred string, score double, lang_probabilities array<struct<lang:string, share:double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted language labels, GRU weights and a mask of known byte values."""

    languages: tuple[str, ...]
    weights: gru.Weights
    known_bytes: np.ndarray

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool probabilities over each text's letter bytes; texts without letters get zeros.

        Bytes unseen in training, e.g. from an unknown script, contribute a uniform distribution.
        """
        text = Utf8.of(pc.utf8_lower(texts))
        letter_mask = text.mask(r"\p{L}")
        lengths = np.diff(text.offsets)
        unknown_idx = np.flatnonzero(letter_mask & ~self.known_bytes[text.data])
        letter_mask[unknown_idx] = False
        n_windows = -(-lengths // WINDOW_BYTES)
        text_idx, window_idx = expand_run_lengths(n_windows)
        starts = (
            text.offsets[text_idx]
            + window_idx * lengths[text_idx] // n_windows[text_idx]
        )
        ends = np.append(starts[1:], len(text.data))

        uniform = np.ones(len(self.languages)) / max(len(self.languages), 1)
        sums = np.outer(np.diff(np.searchsorted(unknown_idx, text.offsets)), uniform)
        for batch_start in range(
            0, len(starts) if self.languages else 0, INFERENCE_BATCH_WINDOWS
        ):
            batch = slice(batch_start, batch_start + INFERENCE_BATCH_WINDOWS)
            symbols = _build_padded_windows(
                text.data, starts[batch], ends[batch], gru.PAD
            )
            mask = _build_padded_windows(
                letter_mask, starts[batch], ends[batch], 0
            ).astype(np.float32)
            probabilities = gru.predict_label_probabilities(self.weights, symbols)
            np.add.at(
                sums, text_idx[batch], (probabilities * mask[:, None]).sum(axis=0).T
            )
        totals = sums.sum(axis=1, keepdims=True)
        return np.divide(sums, totals, out=sums, where=totals > 0)


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 4_000,
    n_hidden: int = 8,
    n_steps: int = 360,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Samples up to ``max_documents`` distinct texts, balanced across languages, and takes a random
    excerpt of up to ``EXCERPT_CHARACTERS`` characters from each. The defaults suit a handful of
    languages; increase ``n_hidden`` and ``n_steps`` for dozens.
    """
    labelled = docs.where("lang IS NOT NULL").select(
        "lang", sanitized_text().alias("text")
    )
    n_starts = greatest(length("text") - EXCERPT_CHARACTERS, lit(0)) + 1
    start = (1 + draw("text", "excerpt") % n_starts).cast("int")
    sample = (
        sample_per_class(labelled, "lang", "text", max_documents)
        .select(
            "lang", "ticket", substring("text", start, EXCERPT_CHARACTERS).alias("text")
        )
        .where(col("text").rlike(r"\p{L}"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("ticket", "ascending")])
    )
    languages, counts = sample["lang"].value_counts().flatten()
    rng = np.random.default_rng(SEED)
    weights = gru.init_weights(n_hidden, len(languages), rng)
    text = Utf8.of(pc.utf8_lower(sample["text"].combine_chunks()))
    if len(languages) > 1:
        batches = [
            _sample_training_batch(text, counts.to_numpy(), rng) for _ in range(n_steps)
        ]
        weights = gru.train_weights(weights, batches, LEARNING_RATE)
    known_bytes = np.isin(np.arange(256), text.data) | (np.arange(256) < 128)
    return LanguageModel(tuple(languages.to_pylist()), weights, known_bytes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and the pooled ``lang_probabilities``.

    For mixed-language text, each probability approximates that language's share of the letters.
    Ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model has no languages. Long texts are never truncated. Only ``text`` is
    read, so duplicate rows get the same result. Empty input produces empty output.
    """

    def predict_batch(texts: pa.Array) -> Columns:
        probs = model.pooled(texts)
        labels = pa.array([UNDETERMINED, *model.languages])
        padded_probs = np.pad(probs, [(0, 0), (1, 0)])
        tiled_labels = labels[1:].take(np.tile(np.arange(probs.shape[1]), len(texts)))
        shares = pa.StructArray.from_arrays(
            [tiled_labels, probs.ravel()], ["lang", "share"]
        )
        return {
            "lang_pred": labels.take(padded_probs.argmax(axis=1)),
            "score": padded_probs.max(axis=1),
            "lang_probabilities": to_list_array(
                np.arange(len(texts) + 1) * probs.shape[1], shares
            ),
        }

    return with_computed_columns(
        docs, sanitized_text(), _RESULT_SCHEMA, lambda: predict_batch
    )


def _build_padded_windows(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, pad: int
) -> np.ndarray:
    """Return a matrix with one range of ``values`` per column, padded at the end."""
    indices = starts + np.arange((ends - starts).max())[:, None]
    return np.where(indices < ends, values.take(indices, mode="clip"), np.int16(pad))


def _sample_training_batch(
    sample: Utf8, counts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random windows and their labels. Texts in ``sample`` must be grouped by language."""
    labels = rng.integers(len(counts), size=TRAINING_WINDOWS)
    text_idx = counts_to_offsets(counts)[labels] + rng.integers(counts[labels])
    text_starts = sample.offsets[text_idx]
    text_ends = sample.offsets[text_idx + 1]
    width = rng.choice(TRAINING_WINDOW_BYTES)
    starts = rng.integers(
        text_starts, np.maximum(text_starts, text_ends - width), endpoint=True
    )
    return (
        _build_padded_windows(
            sample.data, starts, np.minimum(starts + width, text_ends), gru.PAD
        ),
        labels,
    )

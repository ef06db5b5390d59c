"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on labelled tokens. Token labels come from annotated spans or, where only
document labels exist, from cues: words and stems that are far more frequent in toxic documents
than in clean ones. Forward-backward marginals give the span offsets and are aggregated into the
document score. The model is serialised with the tasks, so scoring is one scan without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from paysieve.llm.batches import (
    Columns,
    to_list_array,
    counts_to_offsets,
    sanitized_text,
    with_computed_columns,
)
from paysieve.llm.crf import Chain, fit_crf
from paysieve.llm.training_sample import sample_per_class, deduplicate_sample
from paysieve.llm.words import WORD_CHARACTERS, Utf8, Words

STEM_BYTES = (4, 6)
MIN_CUE_COUNT = 2
MIN_CUE_RATIO = 6
MIN_CUE_LOG_LIKELIHOOD = 6
CUE_PASSES = 3
EXPLAINED_SHARE = 0.01
MIN_EVIDENCE, MIN_SPAN_MARGINAL = 0.05, 0.5
CALIBRATION_FOLDS = 3

# Prior coefficients for the intercept, the total evidence and the evidence density.
PRIOR_CALIBRATION = (-4.0, 1.0, 2.0)

_OWN_SLOTS = 1 + len(STEM_BYTES)
_SPANS_TYPE = "array<struct<start:long, end:long, probability:double>>"


@dataclass(frozen=True)
class Tokens:
    """Hashed token features, indexed ``[slot, token]``, and each token's document index."""

    features: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Tokens":
        """Extract each token's features: the word, its stems, and the previous and next words."""
        doc_indices = np.repeat(
            np.arange(len(words.offsets) - 1), np.diff(words.offsets)
        )
        word_hashes = words.hashes()
        stem_ends = [
            np.minimum(words.ends, words.starts + length) for length in STEM_BYTES
        ]
        stems = [words.text.hashes(words.starts, ends) for ends in stem_ends]
        neighbours = [
            np.roll(word_hashes, shift) * (np.roll(doc_indices, shift) == doc_indices)
            for shift in (1, -1)
        ]
        features = np.stack([word_hashes, *stems, *neighbours])
        features += np.arange(len(features), dtype=np.uint64)[:, None]
        return cls(features, doc_indices)

    @property
    def begins(self) -> np.ndarray:
        return np.diff(self.owners, prepend=-1) != 0

    @property
    def echoes(self) -> np.ndarray:
        """Mask of tokens that repeat the previous token."""
        return (self.features[0] == np.roll(self.features[0], 1)) & ~self.begins

    @property
    def new_uses(self) -> np.ndarray:
        """Mask of each bigram's first occurrence in a document, excluding consecutive repeats."""
        bigrams = {
            "text": self.owners,
            "word": self.features[0],
            "after": self.features[_OWN_SLOTS],
        }
        return ~pd.DataFrame(bigrams).duplicated().to_numpy() & ~self.echoes

    def where(self, mask: np.ndarray) -> "Tokens":
        return Tokens(self.features[:, mask], self.owners[mask])


@dataclass(frozen=True)
class Tagger:
    """A CRF and its vocabulary of feature hashes."""

    known: np.ndarray
    chain: Chain

    @classmethod
    def fit(cls, tokens: Tokens, tags: np.ndarray) -> "Tagger":
        """Fit the CRF, ignoring features that occur in fewer than two toxic tokens."""
        features, counts = np.unique_counts(tokens.features[:, tags])
        vocabulary = features[counts >= 2]
        return cls(
            vocabulary,
            fit_crf(
                _lookup_feature_ids(tokens, vocabulary),
                tokens.begins,
                tags,
                len(vocabulary),
            ),
        )

    def marginals(self, tokens: Tokens) -> np.ndarray:
        return self.chain.marginals(
            _lookup_feature_ids(tokens, self.known), tokens.begins
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A tagger and the logistic coefficients that map a document's marginals to its score."""

    tagger: Tagger
    calibration: np.ndarray

    @classmethod
    def fit(cls, sample: pa.RecordBatch) -> "ToxicityModel":
        """Fit the tagger and calibrate the score on out-of-fold marginals."""
        words = _words(sample["text"])
        toxic = np.asarray(sample["toxic"])
        tokens = Tokens.of(words)
        annotated = np.asarray(sample["spans"].is_valid())
        in_spans = _span_overlap_mask(words, sample["spans"])

        def fit_tagger(doc_mask: np.ndarray) -> Tagger:
            token_mask = doc_mask[tokens.owners]
            subset = tokens.where(token_mask)
            tags = np.where(
                annotated[subset.owners],
                in_spans[token_mask],
                _find_toxic_cues(subset, toxic),
            )
            return Tagger.fit(subset, tags & toxic[subset.owners])

        folds = np.arange(len(sample)) % CALIBRATION_FOLDS
        oof_marginals = np.zeros(len(tokens.owners))
        for fold in range(CALIBRATION_FOLDS):
            held_out = folds[tokens.owners] == fold
            oof_marginals[held_out] = fit_tagger(folds != fold).marginals(
                tokens.where(held_out)
            )
        weights = (
            np.asarray(sample["class_rows"]) / np.bincount(toxic)[toxic.astype(int)]
        )
        calibration = _fit_calibration(
            _calibration_features(oof_marginals, tokens, len(sample)), toxic, weights
        )
        return cls(fit_tagger(folds >= 0), calibration)

    def apply(self, texts: pa.Array) -> Columns:
        words = _words(texts)
        tokens = Tokens.of(words)
        marginals = self.tagger.marginals(tokens)
        score = _sigmoid(
            _calibration_features(marginals, tokens, len(texts)) @ self.calibration
        )
        return {
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
            "toxic_spans": _extract_spans(marginals, tokens, words),
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 3_000,
    max_characters: int = 12_000,
) -> ToxicityModel:
    """Train on ``labels`` with ``doc_id``, ``toxic`` (0 or 1) and, optionally, ``toxic_spans``.

    Spans are structs of ``start`` and ``end`` in code points; documents with null spans are tagged
    using cues. Null labels and labels with no matching document are skipped. An id with both
    labels is used in both classes, and an id with several texts uses the first in byte order.

    The training sample has at most ``max_documents`` untruncated texts, half from each class, of
    at most ``max_characters`` each. Near-duplicates count once. Without toxic examples, the model
    predicts every document as clean.
    """
    spans = (
        col("toxic_spans")
        if "toxic_spans" in labels.columns
        else lit(None).cast(_SPANS_TYPE)
    )
    labels = labels.dropna(subset=["doc_id", "toxic"]).select(
        "doc_id", col("toxic").cast("boolean"), spans.alias("spans")
    )
    sampled_labels = broadcast(
        sample_per_class(labels, "toxic", "doc_id", max_documents)
    )
    sample = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("ticket", "toxic", "class_rows")
        .agg(F.min("text").alias("text"), F.max("spans").alias("spans"))
        .where(F.length("text") <= max_characters)
        .groupBy("text", "toxic", "class_rows")
        .agg(F.max("spans").alias("spans"), xxhash64("text", "toxic").alias("place"))
        .toArrow()
        .sort_by("place")
    )
    columns = [column.combine_chunks() for column in sample.columns]
    examples = pa.record_batch(columns, names=sample.column_names)
    return ToxicityModel.fit(deduplicate_sample(examples, "toxic"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``toxic_spans``.

    A span is a run of words with marginals of at least 0.5, reported with its ``start`` and
    ``end`` in code points and its maximum marginal. Null or empty texts get no spans and the
    zero-evidence score. Each text is tagged as one sequence, regardless of length. Only ``text``
    is read, so duplicate rows get identical results. An empty input gives an empty result.
    """
    result_schema = f"score double, predicted int, toxic_spans {_SPANS_TYPE}"
    return with_computed_columns(
        docs, sanitized_text(), result_schema, lambda: model.apply
    )


def _words(texts: pa.Array) -> Words:
    return Utf8.of(pc.utf8_lower(texts)).words(WORD_CHARACTERS)


def _lookup_feature_ids(tokens: Tokens, vocabulary: np.ndarray) -> np.ndarray:
    feature_ids = pc.index_in(tokens.features.ravel(), pa.array(vocabulary)).fill_null(
        len(vocabulary)
    )
    return feature_ids.to_numpy().reshape(tokens.features.shape)


def _span_overlap_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that overlap a span in their document."""
    to_code_points = words.text.code_points_before
    bounds = to_code_points(words.text.offsets)
    doc_indices = spans.value_parent_indices()
    flat_spans = spans.flatten()
    doc_starts = bounds[:-1][doc_indices]
    doc_ends = bounds[1:][doc_indices]
    starts, ends = (
        np.clip(
            doc_starts + flat_spans.field(name).fill_null(0).to_numpy(),
            doc_starts,
            doc_ends,
        )
        for name in ("start", "end")
    )
    depth_deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(
        depth_deltas,
        np.searchsorted(to_code_points(words.ends), starts[starts < ends], "right"),
        1,
    )
    np.add.at(
        depth_deltas,
        np.searchsorted(to_code_points(words.starts), ends[starts < ends]),
        -1,
    )
    return np.cumsum(depth_deltas)[:-1] > 0


def _find_toxic_cues(tokens: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Return a mask of tokens whose word or stem is significantly enriched in toxic documents.

    Later passes consider only the toxic documents that earlier cues don't explain. Few remain by
    the last pass, so it also uses log-scaled term frequency within each document. Repeated bigrams
    and consecutive repeats are excluded, so that one spam document can't turn its words into cues.
    """
    n_words = np.bincount(tokens.owners, minlength=len(toxic))
    cues, unexplained = np.zeros(len(tokens.owners), bool), toxic.copy()
    slots, is_new_bigram = [], tokens.new_uses
    for codes, uniques in map(pd.factorize, tokens.features[:_OWN_SLOTS]):
        pairs, term_freqs = np.unique_counts(
            (tokens.owners * len(uniques) + codes)[is_new_bigram]
        )
        slots.append((codes, *np.divmod(pairs, len(uniques)), np.log(term_freqs)))
    for pass_number in range(1, CUE_PASSES + 1):
        for codes, doc_indices, feature_ids, log_term_freqs in slots:
            weights = 1 + (pass_number == CUE_PASSES) * log_term_freqs
            counts = [
                np.bincount(feature_ids, weights * mask[doc_indices])
                for mask in (unexplained, ~toxic)
            ]
            cues |= _is_enriched(*counts)[codes]
        unexplained &= (
            np.bincount(tokens.owners, cues, len(toxic)) < EXPLAINED_SHARE * n_words
        )
    return cues


def _is_enriched(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    """Test each feature against the count, frequency-ratio and likelihood-ratio thresholds."""
    n_toxic = max(toxic_counts.sum(), 1)
    n_clean = max(clean_counts.sum(), 1)
    pooled_rate = np.maximum(toxic_counts + clean_counts, 1) / (n_toxic + n_clean)
    log_likelihood = sum(
        count * np.log(np.maximum(count, 1) / (total * pooled_rate))
        for count, total in ((toxic_counts, n_toxic), (clean_counts, n_clean))
    )
    meets_ratio = toxic_counts * n_clean >= MIN_CUE_RATIO * clean_counts * n_toxic
    return (
        (toxic_counts >= MIN_CUE_COUNT)
        & meets_ratio
        & (log_likelihood >= MIN_CUE_LOG_LIKELIHOOD)
    )


def _calibration_features(
    marginals: np.ndarray, tokens: Tokens, n_docs: int
) -> np.ndarray:
    """Return each document's intercept, log total evidence and log evidence density.

    Evidence is the surprisal of a word being clean. The total counts each distinct word once, and
    the density is per 100 words. Consecutive repeats add no evidence.
    """
    evidence_indices = np.flatnonzero((marginals >= MIN_EVIDENCE) & ~tokens.echoes)
    doc_indices = tokens.owners[evidence_indices]
    word_hashes = tokens.features[0, evidence_indices]
    surprisal = -np.log1p(-np.minimum(marginals[evidence_indices], 0.999))
    max_surprisal = pd.Series(surprisal).groupby([doc_indices, word_hashes]).max()
    total = np.bincount(max_surprisal.index.get_level_values(0), max_surprisal, n_docs)
    n_words = np.maximum(np.bincount(tokens.owners, minlength=n_docs), 1)
    density = 100 * np.bincount(doc_indices, surprisal, n_docs) / n_words
    return np.column_stack([np.ones(n_docs), np.log1p(total), np.log1p(density)])


def _fit_calibration(
    features: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit weighted logistic regression by damped Newton steps, L2-regularised towards the prior."""
    calibration = np.array(PRIOR_CALIBRATION)
    l2_penalty = 0.3
    weights = weights * len(weights) / max(weights.sum(), 1)
    for _ in range(50):
        predicted = _sigmoid(features @ calibration)
        gradient = features.T @ (weights * (predicted - toxic))
        gradient += l2_penalty * (calibration - PRIOR_CALIBRATION)
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(calibration)), gradient
        )
        calibration -= step / (1 + np.abs(step).max())
    return calibration


def _extract_spans(marginals: np.ndarray, tokens: Tokens, words: Words) -> pa.ListArray:
    tagged = np.flatnonzero(marginals >= MIN_SPAN_MARGINAL)
    is_span_start = (np.diff(tagged, prepend=-2) > 1) | tokens.begins[tagged]
    first_tokens = tagged[is_span_start]
    last_tokens = tagged[np.roll(is_span_start, -1)]
    doc_indices = tokens.owners[first_tokens]
    doc_starts, starts, ends = words.text.code_points_before(
        np.stack(
            [
                words.text.offsets[doc_indices],
                words.starts[first_tokens],
                words.ends[last_tokens],
            ]
        )
    )
    max_marginals = np.maximum.reduceat(
        marginals[tagged], np.flatnonzero(is_span_start)
    )
    fields = {
        "start": starts - doc_starts,
        "end": ends - doc_starts,
        "probability": max_marginals,
    }
    counts = np.bincount(doc_indices, minlength=len(words.offsets) - 1)
    return to_list_array(
        counts_to_offsets(counts), pa.record_batch(fields).to_struct_array()
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.tanh(log_odds / 2) / 2 + 0.5

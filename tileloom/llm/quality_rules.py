"""Quality filtering: heuristic length and repetition checks, followed by a threshold on a classifier probability.

The classifier is a logistic regression over hashed word and character n-grams. It is calibrated on
held-out examples, so the same threshold remains valid when the model is retrained.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame

from tileloom.llm.arrays import (
    repeated_run_mask,
    mix,
    row_sums,
    run_start_mask,
    full_window_mask,
    window_hashes,
)
from tileloom.llm.features import (
    BUCKETS,
    CsrMatrix,
    character_ngrams,
    count_terms,
    sqrt_term_frequencies,
    word_ngrams,
)
from tileloom.llm.texts import (
    NOT_SPACE,
    Spans,
    Texts,
    make_text_udf,
    with_struct_fields,
)
from tileloom.llm.training import (
    collect_examples,
    optimize_adam,
    sample_labelled_documents,
    log_odds,
    sigmoid,
)

SYMBOLS = rb"[#*$%&|<>]"
# Matches the leading UTF-8 byte of each non-whitespace character.
_WORD_CHARACTERS = rb"[^\x20\x09-\x0D\x80-\xBF]"
_REPEAT_WINDOW = 3
# Every Nth example of each class is held out for calibration.
_CALIBRATION_STRIDE = 5

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def broken(self, word_counts: np.ndarray, repeat_counts: np.ndarray) -> np.ndarray:
        return (word_counts < self.min_words) | (
            100 * repeat_counts > self.max_repeat_percent * word_counts
        )


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression model with the calibration folded into its weights and bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: np.ndarray, steps: int = 80
    ) -> NgramModel:
        """Train and calibrate the model. If either class is missing, it always predicts the smoothed positive rate."""
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(BUCKETS, np.float32), log_odds(labels))
        features = CsrMatrix.stack(
            [_vectorize_ngrams(batch) for batch in Texts.batches(texts)]
        )
        holdout_idx = [
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
            for label in (0, 1)
        ]
        holdout_idx = (
            np.concatenate(holdout_idx)
            if all(map(len, holdout_idx))
            else np.zeros(0, np.int64)
        )
        train_idx = np.setdiff1d(np.arange(len(features)), holdout_idx)
        weights = np.zeros(BUCKETS, np.float32)
        bias = np.array([log_odds(labels)])

        def compute_gradients(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            batch_features = features.take(train_idx[batch])
            errors = (
                sigmoid(batch_features.dot(weights) + bias) - labels[train_idx[batch]]
            ) / len(batch)
            return batch_features.transposed_dot(errors, BUCKETS), errors.sum(
                keepdims=True
            )

        optimize_adam(
            (weights, bias),
            compute_gradients,
            len(train_idx),
            steps,
            rate=1.0,
            damping=0.01,
        )
        slope, intercept = fit_platt_scaling(
            features.take(holdout_idx).dot(weights) + bias, labels[holdout_idx]
        )
        return cls(weights * np.float32(slope), float(slope * bias[0] + intercept))

    def probabilities(self, texts: Texts) -> np.ndarray:
        return sigmoid(_vectorize_ngrams(texts).dot(self.weights) + self.bias)


def fit_ngram_model(
    documents: DataFrame,
    labels: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    max_rows: int = 5_000,
    max_bytes: int = 16 << 20,
) -> NgramModel:
    """Train on a seeded sample of untruncated texts, capped at `max_rows` rows and `max_bytes` bytes.

    `labels` has columns `doc_id` and `label` (1 = high quality). With no usable labels, the model predicts 0.5.
    Texts that fail the heuristic checks are excluded: they are rejected regardless of their score, and training
    on them would penalize ordinary words for what is really a length or repetition problem.
    """
    texts, targets = collect_examples(
        sample_labelled_documents(documents, labels, max_rows), max_bytes
    )
    passes_checks: list[bool] = []
    for batch in Texts.batches(texts):
        words = batch.runs(NOT_SPACE)
        passes_checks.extend(~thresholds.broken(words.counts, repeated_words(words)))
    return NgramModel.fit(list(compress(texts, passes_checks)), targets[passes_checks])


def apply_quality_rules(
    documents: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the `quality_verdict` fields as columns, overwriting existing columns with the same names.

    Does not shuffle. Empty input produces empty output.
    """
    return with_struct_fields(documents, quality_verdict("text", model, thresholds))


def quality_verdict(
    text: Column | str,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> Column:
    """Return a struct column of quality metrics and the filter decision. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, characters in words, and characters matching `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a word trigram that occurs more than once in the text.
    - `base_failed`: true if the text has too few words or too many repeated words.
    - `quality`: predicted probability that the text is high quality.
    - `kept`: true if the text passes the heuristic checks and meets the probability threshold.

    Null text is treated as empty: its counts are 0 and it fails. Identical texts get identical results.
    Texts are never truncated, and processing one can use up to 50 times its size in memory.
    """

    def evaluate_batch(texts: Texts) -> list[np.ndarray]:
        words = texts.runs(NOT_SPACE)
        repeat_counts = repeated_words(words)
        quality = model.probabilities(texts)
        failed = thresholds.broken(words.counts, repeat_counts)
        counts = [
            words.counts,
            texts.count(_WORD_CHARACTERS),
            texts.count(SYMBOLS),
            duplicate_lines(words),
            repeat_counts,
        ]
        return [
            *counts,
            failed,
            ~failed & (quality >= thresholds.min_probability),
            quality,
        ]

    return make_text_udf(evaluate_batch, _VERDICT_SCHEMA)(text)


def repeated_words(words: Spans, ngram_size: int = _REPEAT_WINDOW) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts = np.flatnonzero(full_window_mask(words.offsets, ngram_size))
    keys = _salt_hashes_by_text(window_hashes(words.hashes, ngram_size), words)[starts]
    order = np.argsort(keys)
    repeat_starts = starts[order[repeated_run_mask(run_start_mask(keys[order]))]]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(ngram_size):
        covered[repeat_starts + offset] = True
    return row_sums(covered, words.offsets, np.int64)


def duplicate_lines(words: Spans) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = words.texts.runs(rb"[^\n]")
    has_words = np.searchsorted(
        words.starts, lines.starts + lines.lengths
    ) > np.searchsorted(words.starts, lines.starts)
    lines = Spans(words.texts, lines.starts[has_words], lines.lengths[has_words])
    return lines.counts - count_distinct_spans(lines)


def count_distinct_spans(spans: Spans) -> np.ndarray:
    """Count the distinct spans in each text."""
    keys = _salt_hashes_by_text(spans.hashes, spans)
    order = np.argsort(keys)
    return np.bincount(
        spans.text_numbers[order[run_start_mask(keys[order])]],
        minlength=len(spans.texts),
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to positive-class log-odds (Platt 1999).

    Targets are smoothed towards 0.5 to keep the slope finite on separable data. Returns (1, 0) for empty input.
    """
    if not len(labels):
        return 1.0, 0.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets)
        )
    return float(coefficients[0]), float(coefficients[1])


def _salt_hashes_by_text(hashes: np.ndarray, spans: Spans) -> np.ndarray:
    return hashes ^ mix(spans.text_numbers.view(np.uint64))


def _vectorize_ngrams(texts: Texts) -> CsrMatrix:
    words = texts.runs(NOT_SPACE)
    ngram_groups = [
        word_ngrams(words, 1),
        word_ngrams(words, 2),
        character_ngrams(texts, 3),
    ]
    return sqrt_term_frequencies(count_terms(ngram_groups, len(texts)))

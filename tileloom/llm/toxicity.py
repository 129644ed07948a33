"""Toxicity scoring with a factorization machine (Rendle 2010) over hashed terms.

A linear model sums one weight per term, so it cannot capture interactions, such as an insult and the mention of
a group being more toxic together than apart. Here each term also has a low-dimensional latent vector, and each
pair of terms in a text adds the dot product of its vectors. This pairwise sum takes linear time in the term count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tileloom.llm.arrays import lengths_to_offsets, row_sums
from tileloom.llm.features import (
    BUCKETS,
    CsrMatrix,
    count_terms,
    sqrt_term_frequencies,
    word_ngrams,
    word_stems,
)
from tileloom.llm.texts import ALPHANUMERIC, Texts, make_text_udf, with_struct_fields
from tileloom.llm.training import (
    collect_examples,
    optimize_adam,
    sample_labelled_documents,
    log_odds,
    sigmoid,
)

# Stems of these lengths let inflected and compound forms share features.
_STEM_BYTES = (4, 5, 6, 7)
# A log-likelihood ratio that almost no bucket reaches by chance, and the scale applied to terms that reach it.
_CONFIDENT_EVIDENCE_THRESHOLD = 15
_CONFIDENT_TERM_SCALE = 30
# The log-odds assigned to every text when there is no training data.
_UNTRAINED_MARGIN = -4.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A second-order factorization machine. `bias` has shape (1,), `weights` (terms,) and `factors` (rank, terms)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: CsrMatrix,
        labels: np.ndarray,
        num_terms: int,
        rank: int,
        num_steps: int = 400,
        l2_penalty: float = 1e-3,
    ) -> FactorizationMachine:
        """Fit the model by minimising the L2-regularized logistic loss."""
        factors = np.random.default_rng(0).normal(0, 0.01, (rank, num_terms))
        model = cls(np.array([log_odds(labels)]), np.zeros(num_terms), factors)

        def compute_gradients(batch: np.ndarray) -> tuple[np.ndarray, ...]:
            bias_grad, weight_grads, factor_grads = model._gradients(
                features.take(batch), labels[batch]
            )
            return (
                bias_grad,
                weight_grads + l2_penalty * model.weights,
                factor_grads + 10 * l2_penalty * model.factors,
            )

        optimize_adam(
            (model.bias, model.weights, model.factors),
            compute_gradients,
            len(features),
            num_steps,
            rate=0.05,
        )
        return model

    def margins(self, features: CsrMatrix) -> np.ndarray:
        return self._forward(features)[0]

    def _forward(
        self, features: CsrMatrix
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self.factors.take(features.columns, axis=1) * features.values
        vector_sums = row_sums(vectors, features.offsets)
        interactions = (
            vector_sums**2 - row_sums(vectors**2, features.offsets)
        ).sum(axis=0) / 2
        return (
            self.bias + features.dot(self.weights) + interactions,
            vectors,
            vector_sums,
        )

    def _gradients(
        self, features: CsrMatrix, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        margins, vectors, vector_sums = self._forward(features)
        errors = (sigmoid(margins) - labels) / len(features)
        num_terms = len(self.weights)
        entry_grads = (np.repeat(vector_sums, features.lengths, axis=1) - vectors) * (
            np.repeat(errors, features.lengths) * features.values
        )
        factor_grads = np.array(
            [np.bincount(features.columns, grad, num_terms) for grad in entry_grads]
        ).reshape(self.factors.shape)
        return (
            errors.sum(keepdims=True),
            features.transposed_dot(errors, num_terms),
            factor_grads,
        )


@dataclass(frozen=True)
class Vocabulary:
    """The hash buckets selected as model features.

    `numbers` maps each bucket to its term index, or -1 if it is not selected. `scales` holds each term's scale.
    """

    numbers: np.ndarray
    scales: np.ndarray

    @classmethod
    def choose(
        cls, features: CsrMatrix, labels: np.ndarray, max_terms: int
    ) -> Vocabulary:
        """Select the buckets most strongly associated with either label, with scales based on log-likelihood ratio.

        With few examples, most terms correlate with the label by chance; a small scale limits their influence.
        """
        is_toxic_entry = np.repeat(labels == 1, features.lengths)
        counts = np.bincount(features.columns, minlength=BUCKETS)
        toxic_counts = np.bincount(features.columns[is_toxic_entry], minlength=BUCKETS)
        toxic_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)
        llr = _log_likelihood_term(
            toxic_counts, counts * toxic_rate
        ) + _log_likelihood_term(counts - toxic_counts, counts * (1 - toxic_rate))
        candidates = np.flatnonzero(counts > 1)
        selected = candidates[np.argsort(-llr[candidates], kind="stable")[:max_terms]]
        term_indices = np.full(BUCKETS, -1, np.int32)
        term_indices[selected] = np.arange(len(selected))
        return cls(
            term_indices,
            np.clip(
                _CONFIDENT_TERM_SCALE
                * (llr[selected] / _CONFIDENT_EVIDENCE_THRESHOLD) ** 2,
                1,
                _CONFIDENT_TERM_SCALE,
            ),
        )

    def project(self, features: CsrMatrix) -> CsrMatrix:
        term_indices = self.numbers[features.columns]
        in_vocab = term_indices >= 0
        offsets = lengths_to_offsets(row_sums(in_vocab, features.offsets, np.int64))
        return CsrMatrix(
            offsets,
            term_indices[in_vocab],
            features.values[in_vocab] * self.scales[term_indices[in_vocab]],
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: np.ndarray,
        rank: int = 4,
        max_terms: int = 4096,
    ) -> ToxicityModel:
        if not texts:
            machine = FactorizationMachine(
                np.array([_UNTRAINED_MARGIN]), np.zeros(0), np.zeros((rank, 0))
            )
            return cls(Vocabulary(np.full(BUCKETS, -1, np.int32), np.zeros(0)), machine)
        features = CsrMatrix.stack(
            [_vectorize_terms(batch) for batch in Texts.batches(texts)]
        )
        vocabulary = Vocabulary.choose(features, labels, max_terms)
        return cls(
            vocabulary,
            FactorizationMachine.fit(
                vocabulary.project(features), labels, len(vocabulary.scales), rank
            ),
        )

    def scores(self, texts: Texts) -> np.ndarray:
        return sigmoid(
            self.machine.margins(self.vocabulary.project(_vectorize_terms(texts)))
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    rank: int = 4,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train on a seeded sample of at most `max_rows` untruncated texts and `max_bytes` bytes.

    `labels` has `doc_id` and `label` (1 for toxic). With no valid labels, the model classifies nothing as toxic.
    """
    return ToxicityModel.fit(
        *collect_examples(
            sample_labelled_documents(documents, labels, max_rows), max_bytes
        ),
        rank,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`) columns, without a shuffle.

    A score depends only on the full `text`, so duplicate rows get equal scores. Null and empty texts are scored
    from the model's bias alone. Existing `score` and `predicted` columns are replaced.
    An empty input produces no rows. Texts are never truncated and can use up to 50 times their size in memory.
    """
    scored = with_struct_fields(
        documents,
        make_text_udf(lambda texts: [model.scores(texts)], "score double")("text"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _vectorize_terms(texts: Texts) -> CsrMatrix:
    words = texts.lowered().runs(ALPHANUMERIC)
    term_groups = [
        word_ngrams(words, 1),
        *(word_stems(words, size) for size in _STEM_BYTES),
    ]
    return sqrt_term_frequencies(count_terms(term_groups, len(texts)))


def _log_likelihood_term(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return one contingency table cell's contribution to a log-likelihood ratio (Dunning 1993)."""
    return observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))

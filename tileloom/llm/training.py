"""Shared classifier training utilities: sampling labelled examples, holdout splits and gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, lit, xxhash64

from tileloom.llm.staging import StagingArea


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to `max_rows` rows of `text`, `label` and `draw`, a pseudo-random key whose lowest values are kept.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1, null ids and ids with conflicting labels
    are ignored. Examples are deduplicated by `doc_id`. Null texts are treated as empty.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label", xxhash64("doc_id", lit(seed)).alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    texts = documents.selectExpr("doc_id", "binary(nvl(text, '')) AS text")
    examples = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "draw", "label"
    )
    return examples.agg(F.max("text").alias("text")).drop("doc_id")


def collect_examples(
    sample: DataFrame, max_bytes: int
) -> tuple[list[bytes], np.ndarray]:
    """Collect the texts and labels of a `sample_labelled_documents` result, ordered by `draw`.

    Texts that would take the total above `max_bytes` are skipped rather than truncated.
    """
    with StagingArea() as staging:
        sample = staging.keep(sample)
        sample_keys, remaining_bytes = [], max_bytes
        for sample_key, size in sorted(sample.select("draw", length("text")).collect()):
            if size <= remaining_bytes:
                sample_keys.append(sample_key)
                remaining_bytes -= size
        selected = sample.sparkSession.createDataFrame(
            np.array(sample_keys, np.int64), "draw long"
        )
        examples = (
            sample.join(broadcast(selected), "draw", "semi").toArrow().sort_by("draw")
        )
    return examples["text"].to_pylist(), examples["label"].to_numpy().astype(np.float64)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of the positive class, or 0 if there are no examples."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def optimize_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[np.ndarray], Sequence[np.ndarray]],
    num_examples: int,
    num_steps: int,
    rate: float,
    damping: float = 1e-4,
    batch_size: int = 128,
) -> None:
    """Optimize the parameters in place with Adam (Kingma and Ba 2015), decaying the learning rate linearly to zero.

    `compute_gradients` takes the example indices of a mini-batch and returns one array per parameter.
    `damping` is Adam's epsilon: much smaller gradients, such as those of rare terms, get only proportional updates.
    """
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step, batch in enumerate(
        islice(_iter_mini_batches(num_examples, batch_size), num_steps), 1
    ):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters,
            compute_gradients(batch),
            first_moments,
            second_moments,
            strict=True,
        ):
            gradient = gradient.astype(parameter.dtype)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            parameter -= step_size * m / (np.sqrt(v) + damping)


def _iter_mini_batches(num_examples: int, batch_size: int) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(0)
    while num_examples:
        yield from np.array_split(
            rng.permutation(num_examples), -(-num_examples // batch_size)
        )

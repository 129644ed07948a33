"""A vocabulary-free quality classifier using boosted trees over per-document statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tileloom.llm.arrays import row_sums, run_start_mask
from tileloom.llm.boosting import BoostingParams, Forest, fit_boosted_trees
from tileloom.llm.quality_rules import (
    SYMBOLS,
    count_distinct_spans,
    duplicate_lines,
    repeated_words,
)
from tileloom.llm.texts import NOT_SPACE, Texts, make_text_udf, with_struct_fields
from tileloom.llm.training import sample_labelled_documents

_BYTE_CLASS_PATTERNS = {
    "lower_case": rb"[a-z]",
    "upper_case": rb"[A-Z]",
    "digits": rb"[0-9]",
    "not_ascii": rb"[\x80-\xFF]",
    "symbols": SYMBOLS,
    "full_stops": rb"[.]",
    "commas": rb"[,;:]",
    "exclamations": rb"[!?]",
    "markup": rb"[(){}\[\]=/\\_@~^`\"]",
}


def compute_document_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute count, mean and ratio features over each full text. All features are 0 for an empty text."""
    words = texts.runs(NOT_SPACE)
    lines = texts.runs(rb"[^\n]")
    byte_counts = np.diff(texts.offsets) - 1
    per_byte, per_word, per_line = (
        1 / np.maximum(count, 1) for count in (byte_counts, words.counts, lines.counts)
    )
    ends_sentence = texts.matches(rb"[.!?\"]")[lines.starts + lines.lengths - 1]

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.offsets, np.int64) * per_word

    return {
        "bytes": byte_counts.astype(np.float64),
        "words": words.counts.astype(np.float64),
        "lines": lines.counts.astype(np.float64),
        "words_per_line": words.counts * per_line,
        "word_length": mean_per_word(words.lengths),
        "short_words": mean_per_word(words.lengths <= 3),
        "long_words": mean_per_word(words.lengths > 20),
        "stuttered_words": mean_per_word(
            ~run_start_mask(words.hashes, words.text_numbers)
        ),
        "distinct_words": count_distinct_spans(words) * per_word,
        "repeated_words": repeated_words(words) * per_word,
        "duplicate_lines": duplicate_lines(words) * per_line,
        "finished_lines": row_sums(ends_sentence, lines.offsets, np.int64) * per_line,
        **{
            name: texts.count(byte_class) * per_byte
            for name, byte_class in _BYTE_CLASS_PATTERNS.items()
        },
    }


STATISTIC_NAMES = tuple(compute_document_statistics(Texts([b""])))


def fit_quality_forest(
    documents: DataFrame,
    labels: DataFrame,
    settings: BoostingParams = BoostingParams(),
    max_rows: int = 30_000,
) -> Forest:
    """Train the classifier on the statistics of a seeded sample of at most `max_rows` documents.

    `labels` has `doc_id` and `label`, where 1 means good quality. With no usable labels, every score is 0.5.
    """
    schema = ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    statistics_udf = make_text_udf(
        lambda texts: list(compute_document_statistics(texts).values()), schema
    )
    sample = with_struct_fields(
        sample_labelled_documents(documents, labels, max_rows), statistics_udf("text")
    )
    examples = sample.drop("text").toArrow().sort_by("draw")
    features = np.column_stack([examples[name].to_numpy() for name in STATISTIC_NAMES])
    return fit_boosted_trees(features, examples["label"].to_numpy(), settings)


def score_quality(
    documents: DataFrame, forest: Forest, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`) without a shuffle.

    The score depends only on `text`, so duplicate rows get the same score. Null texts are scored as empty.
    Existing `score` and `predicted` columns are replaced, and empty input returns no rows.
    Texts are never truncated and can use up to 50 times their size in memory.
    """

    def predict_scores(texts: Texts) -> list[np.ndarray]:
        return [
            forest.probabilities(
                np.column_stack(list(compute_document_statistics(texts).values()))
            )
        ]

    scored = with_struct_fields(
        documents, make_text_udf(predict_scores, "score double")("text")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

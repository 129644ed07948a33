"""Detect documents that overlap with benchmark items, to keep evaluation data out of the training set.

The corpus is scanned twice and never shuffled: once to count the frequency of each benchmark shingle, and once to
join its shingles with the window prefixes (see `window_index`). The benchmark is the broadcast side of that join.
If its measured size exceeds `broadcast_bytes`, `window_join` is used instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size, struct

from tileloom.llm.arrays import to_list_array, merge_spans, concat_ranges
from tileloom.llm.texts import Texts, make_text_udf
from tileloom.llm.window_index import (
    OverlapConfig,
    PrefixIndex,
    Windows,
    split_benchmark_words,
    expand_in_chunks,
)
from tileloom.llm.window_join import join_windows
from tileloom.operators.rows import Row, broadcast_if_small, map_rows

BROADCAST_BYTES = 16 << 20

_MATCHES_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    min_hit_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the overlap of each row of `documents` with the `benchmark` items (`item_id`, `text`).

    - `document`: the input row as a struct, to avoid column name collisions.
    - `n_words`: the word count. Words are runs of letters, digits and non-ASCII characters; ASCII case is ignored.
    - `hit_words`: the zero-based positions of the words covered by any matching window.
    - `item_ids`: the distinct ids of the items with a matching window, as sorted strings.
    - `contaminated`: whether there are hits and they cover at least `min_hit_percent` % of the words.

    Null texts on either side have no words. Items with a null id produce hits but are not listed. Duplicate
    documents get identical results, and duplicate items count once. Empty `documents` gives no rows, and an empty
    `benchmark` gives no hits. Texts are never truncated, and searching one uses up to 50 times its size in memory.
    """
    items_df = benchmark.filter("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id", "binary(text) AS content"
    )
    benchmark_bytes = (
        items_df.selectExpr(
            "sum(length(content) + nvl(octet_length(item_id), 0) + 16)"
        ).first()[0]
        or 0
    )
    nested_df = documents.select(struct("*").alias("document"))
    if benchmark_bytes <= broadcast_bytes:
        matches_col = _overlap_column(
            documents, items_df.toArrow(), overlap, col("document.text")
        )
        matches_df = nested_df.withColumn("new", matches_col).select(
            "document", "new.*"
        )
    else:
        matches_df = _find_matches_by_join(nested_df, items_df, overlap)
    hit_count = size("hit_words").cast("long")
    return matches_df.withColumn(
        "contaminated",
        (hit_count > 0) & (100 * hit_count >= min_hit_percent * col("n_words")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    return (
        find_contamination(documents, benchmark, overlap)
        .filter("NOT contaminated")
        .select("document.*")
    )


def _find_matches_by_join(
    nested_df: DataFrame, items_df: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Find benchmark matches with a join. Matches depend only on the text, so its hash is the join key."""
    keyed_df = nested_df.withColumn(
        "key", expr("unhex(sha2(nvl(document.text, ''), 256))")
    )
    hits_df = join_windows(
        keyed_df.selectExpr("key", "binary(document.text) AS content"),
        items_df,
        overlap,
    )
    count_words = make_text_udf(
        lambda texts: [split_benchmark_words(texts).counts], "n long"
    )
    joined_df = keyed_df.withColumn("n_words", count_words("document.text")["n"]).join(
        broadcast_if_small(hits_df), "key", "left"
    )
    return joined_df.selectExpr(
        "document",
        "n_words",
        *(f"nvl({name}, array()) AS {name}" for name in hits_df.columns[1:]),
    )


def _overlap_column(
    documents: DataFrame, items: pa.Table, overlap: OverlapConfig, text: Column
) -> Column:
    items = items.sort_by("item_id")
    windows = Windows(items["content"].to_pylist(), overlap)
    index = PrefixIndex(windows, _corpus_shingle_frequencies(documents, windows))
    ids = items["item_id"].combine_chunks().dictionary_encode()
    id_numbers = ids.indices.fill_null(-1).to_numpy()
    return make_text_udf(
        partial(_find_overlaps, index, id_numbers, ids.dictionary), _MATCHES_SCHEMA
    )(text)


def _corpus_shingle_frequencies(documents: DataFrame, windows: Windows) -> np.ndarray:
    """Count the occurrences of each shingle in `windows` across the corpus."""
    vocab_size = len(windows.vocabulary.members)

    def count_shingles(rows: Iterator[Row]) -> Iterator[Row]:
        counts = np.zeros(vocab_size, np.int64)
        for texts in Texts.batches(row["content"] for row in rows):
            np.add.at(
                counts, windows.occurring_shingles(split_benchmark_words(texts)), 1
            )
        yield {"number": np.flatnonzero(counts), "times": counts[counts > 0]}

    texts_df = documents.selectExpr("binary(text) AS content")
    partial_counts_df = map_rows(
        texts_df, count_shingles, "number array<long>, times array<long>", ["content"]
    )
    totals = (
        partial_counts_df.selectExpr("inline(arrays_zip(number, times))")
        .groupBy("number")
        .sum("times")
        .toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _find_overlaps(
    index: PrefixIndex, id_numbers: np.ndarray, ids: pa.Array, texts: Texts
) -> list:
    words = split_benchmark_words(texts)
    windows = index.windows
    hit_mask = np.zeros(len(words.starts), bool)
    text_item_pairs = np.zeros(0, np.int64)
    for starts, window_ids in index.occurrences(words):
        span_starts, span_ends = merge_spans(
            starts, starts + windows.lengths[window_ids]
        )
        hit_mask[concat_ranges(span_starts, span_ends - span_starts)] = True
        text_indices, window_ids = np.divmod(
            np.unique(words.text_numbers[starts] << 32 | window_ids), 1 << 32
        )
        for match_indices, entries in expand_in_chunks(
            windows.item_offsets, window_ids
        ):
            item_codes = id_numbers[windows.items[entries]]
            text_item_pairs = np.union1d(
                text_item_pairs,
                (text_indices[match_indices] << 32 | item_codes)[item_codes >= 0],
            )

    hits, (text_indices, item_codes) = np.flatnonzero(hit_mask), np.divmod(
        text_item_pairs, 1 << 32
    )
    hit_words = to_list_array(
        hits - words.offsets[words.text_numbers[hits]],
        np.searchsorted(hits, words.offsets),
    )
    return [
        words.counts,
        hit_words,
        to_list_array(
            ids.take(item_codes),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        ),
    ]

"""A distributed version of the `window_index` containment join, for benchmarks that are too large to broadcast.

The corpus is scanned twice regardless of benchmark size: once to count the windows' shingles and once to find their
prefixes. In both scans, a bounded-size Bloom filter discards nearly all irrelevant shingles before the shuffle. Each
prefix hit is shuffled with its surrounding hashes, so verification does not need the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_first,
    collect_set,
    explode,
    expr,
    posexplode,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tileloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    full_window_mask,
    window_hashes,
)
from tileloom.llm.staging import StagingArea, stored
from tileloom.llm.texts import Texts
from tileloom.llm.window_index import OverlapConfig, Windows, split_benchmark_words
from tileloom.session import ship_package

Batches = Iterator[pa.RecordBatch]

# The Bloom filter uses about one 64-bit word per shingle, up to 2**22 words. Overfilling only adds false positives.
_MAX_FILTER_BITS = 22


def join_windows(
    texts: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return `key`, `hit_words` and `item_ids` for each text (`key`, `content`) that contains a benchmark window."""
    ship_package(texts.sparkSession)
    with StagingArea() as staging:
        raw_windows = items.mapInArrow(
            partial(_extract_windows, overlap=overlap),
            "item_id string, length long, shingles array<long>",
        )
        item_windows = staging.keep(
            raw_windows.withColumn("window", xxhash64("length", "shingles"))
        )
        windows = item_windows.drop("item_id").distinct()
        windows = windows.withColumn(
            "required", expr(f"(size(shingles) * {overlap.percent} + 99) div 100")
        )
        tokens = windows.select("*", posexplode("shingles").alias("place", "token"))

        corpus_tokens = _occurrences(
            texts,
            _BloomFilter.of(item_windows.select(explode("shingles").alias("token"))),
            overlap,
            reach=0,
        )
        rarest_first = Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "place"
        )
        ranked_tokens = tokens.join(
            corpus_tokens.groupBy("token").count(), "token", "left"
        )
        ranked_tokens = ranked_tokens.withColumn(
            "rank", row_number().over(rarest_first)
        )
        prefixes = staging.keep(
            ranked_tokens.filter("rank <= size(shingles) - required + 1")
        )

        match_mask_expr = "zip_with(slice(around, before - place + 1, size(shingles)), shingles, (a, b) -> a = b)"
        in_bounds_expr = (
            "before >= place AND before - place + size(shingles) <= size(around)"
        )
        matches = staging.keep(
            _occurrences(
                texts,
                _BloomFilter.of(prefixes),
                overlap,
                reach=overlap.window_words - 1,
            )
            .distinct()
            .join(prefixes, "token")
            .filter(
                f"if({in_bounds_expr}, size(array_remove({match_mask_expr}, false)) >= required, false)"
            )
            .selectExpr("key", "window", "position - place AS start", "length")
        )
        matched_words = matches.selectExpr(
            "key", "explode(sequence(start, start + length - 1)) AS word"
        )
        matched_items = (
            matches.select("key", "window")
            .distinct()
            .join(item_windows, "window")
            .select("key", "item_id")
        )
        return stored(
            matched_words.unionByName(matched_items, allowMissingColumns=True)
            .groupBy("key")
            .agg(*(array_sort(collect_set(name)) for name in ("word", "item_id")))
            .toDF("key", "hit_words", "item_ids")
        )


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter. A token's high bits select a word, and its two lowest 6-bit groups each set a bit."""

    words: np.ndarray
    shift: int

    @classmethod
    def of(cls, tokens: DataFrame) -> _BloomFilter:
        index_bits = min(tokens.count().bit_length() + 1, _MAX_FILTER_BITS)
        bitmask = expr(
            "bit_or(shiftleft(1L, int(token & 63)) | shiftleft(1L, int(shiftright(token, 6) & 63)))"
        )
        nonzero_words = (
            tokens.groupBy(shiftrightunsigned("token", 64 - index_bits))
            .agg(bitmask)
            .toArrow()
        )
        words = np.zeros(1 << index_bits, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64), 64 - index_bits)

    def may_hold(self, tokens: np.ndarray) -> np.ndarray:
        words = self.words[(tokens >> self.shift).view(np.int64)]
        return (words >> (tokens & 63) & words >> (tokens >> 6 & 63) & 1).astype(bool)


def _occurrences(
    texts: DataFrame, wanted: _BloomFilter, overlap: OverlapConfig, reach: int
) -> DataFrame:
    """Return each `token` that passes the Bloom filter, with its text's `key`, its word `position` and its context.

    `around` contains the token and up to `reach` shingles on each side; `before` is the number that precede it.
    """

    def scan_partition(batches: Batches) -> Batches:
        for keys, text_batch in _iter_text_batches(batches):
            words = split_benchmark_words(text_batch)
            for size in range(1, overlap.shingle_words + 1):
                shingles = window_hashes(words.hashes, size)
                positions = np.flatnonzero(
                    wanted.may_hold(shingles) & full_window_mask(words.offsets, size)
                )
                text_indices = words.text_numbers[positions]
                tokens = shingles.view(np.int64)
                starts = np.maximum(positions - reach, words.offsets[text_indices])
                lengths = (
                    np.minimum(
                        positions + reach, words.offsets[text_indices + 1] - size
                    )
                    + 1
                    - starts
                )
                context = to_list_array(
                    tokens[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
                )
                columns = (
                    keys.take(text_indices),
                    tokens[positions],
                    positions - words.offsets[text_indices],
                    positions - starts,
                    context,
                )
                yield pa.record_batch(
                    list(columns), ["key", "token", "position", "before", "around"]
                )

    schema = "key binary, token long, position long, before long, around array<long>"
    return texts.select("key", "content").mapInArrow(scan_partition, schema)


def _extract_windows(batches: Batches, overlap: OverlapConfig) -> Batches:
    for item_ids, text_batch in _iter_text_batches(batches):
        windows = Windows(text_batch.items, overlap)
        window_ids = row_indices(windows.item_offsets)
        counts = windows.shingle_counts[window_ids]
        lengths = windows.lengths[window_ids]
        shingles = windows.shingles[
            concat_ranges(windows.firsts[window_ids], counts)
        ].view(np.int64)
        columns = [
            item_ids.take(windows.items),
            lengths,
            to_list_array(shingles, lengths_to_offsets(counts)),
        ]
        yield pa.record_batch(columns, ["item_id", "length", "shingles"])


def _iter_text_batches(batches: Batches) -> Iterator[tuple[pa.Array, Texts]]:
    """Split (key, content) record batches into `Texts` batches, yielding each with its keys."""
    for keys, contents in (batch.columns for batch in batches):
        for text_batch in Texts.batches(contents.to_pylist()):
            yield keys[: len(text_batch)], text_batch
            keys = keys[len(text_batch) :]

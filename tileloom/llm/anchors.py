"""Filter out text that provably occurs in only one document, so that its suffixes need not be sorted.

A window's anchor is its winnowing fingerprint: the minimum hash of its fixed-size substrings (Schleimer, Wilkerson
and Aiken 2003). Equal windows have equal anchors, so a window is unique if no other document has its anchor.
Adjacent windows usually share an anchor, so only about one record is shuffled per ten bytes. Hash collisions
only let more text through the filter; this module never concludes that two texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tileloom.llm.arrays import (
    GOLDEN_GAMMA,
    batch_by_size,
    repeated_run_mask,
    merge_spans,
    mix,
    run_start_mask,
    full_window_mask,
)
from tileloom.llm.exchange import PACKET_SCHEMA, Exchange, unpack_packets
from tileloom.llm.staging import StagingArea
from tileloom.llm.suffix_ranks import TaskSizeLimits
from tileloom.llm.texts import Texts
from tileloom.operators.rows import Row, map_rows

MIN_WINDOW = 12

_SHARED_ANCHORS_SCHEMA = "doc_id long, shared binary"
_PASSAGES_SCHEMA = (
    "doc_id long, version long, start long, content binary, likeness long"
)
_HASH_CHUNK_BYTES = 64 << 10
# Extra hash bits beyond those needed to number all anchors, so that about one anchor in a thousand collides.
_SPARE_BITS = 10


def find_shared_passages(
    texts_df: DataFrame,
    total_bytes: int,
    window_size: int,
    staging: StagingArea,
    limits: TaskSizeLimits,
) -> DataFrame:
    """Return a materialised table of passages covering every `window_size`-byte substring shared by two documents.

    `texts_df` must have `doc_id`, `version` and `content` columns. A passage's `likeness` is its minimum shared anchor.
    """
    seed_length = window_size // MIN_WINDOW * 8
    bytes_per_anchor = (window_size - seed_length + 2) // 2
    expected_anchors = total_bytes // bytes_per_anchor
    num_buckets = max(
        -(-expected_anchors // limits.records),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    hash_bits = min(expected_anchors.bit_length() + _SPARE_BITS, 62)
    exchange = Exchange(num_buckets, limits.fan_out)
    extractor = _AnchorExtractor(
        window_size,
        seed_length,
        hash_bits,
        limits.passage_bytes,
        limits.records * bytes_per_anchor,
        exchange,
    )

    # Sort for determinism, so that a retried task produces the same packets as the lost attempt.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "version")
    anchors_df = exchange.deliver(
        map_rows(sorted_df, extractor.offer, PACKET_SCHEMA, texts_df.columns)
    )
    matches_df = exchange.deliver(exchange.at_targets(anchors_df, extractor.match))
    shared_anchors_df = staging.keep(
        exchange.at_targets(matches_df, _group_by_document, _SHARED_ANCHORS_SCHEMA)
    )
    candidates_df = texts_df.join(shared_anchors_df, "doc_id")
    passages_df = staging.keep(
        map_rows(candidates_df, extractor.cut, _PASSAGES_SCHEMA, candidates_df.columns)
    )
    staging.release(shared_anchors_df)
    return passages_df


class _TextSegment(NamedTuple):
    row: Row
    start: int
    content: bytes


@dataclass(frozen=True)
class _AnchorExtractor:
    window: int
    seed: int
    bits: int
    piece_bytes: int
    batch_bytes: int
    exchange: Exchange

    def offer(self, rows: Iterator[Row]) -> Iterator[Row]:
        """Send each distinct anchor in a batch to its bucket once.

        For anchors shared within the batch, all (anchor, document) records also go to a bucket chosen per batch
        and are matched there. This avoids skew: no bucket receives every document with a very common anchor.
        """
        for batch in batch_by_size(
            self._pieces(rows), lambda segment: len(segment.content), self.batch_bytes
        ):
            segment_anchors = [anchors for _, _, anchors in self._anchored(batch)]
            doc_ids = np.repeat(
                [segment.row["doc_id"] for segment in batch],
                [len(anchors) for anchors in segment_anchors],
            )
            anchors, doc_ids, is_run_start = _deduplicate_anchors(
                np.concatenate(segment_anchors), doc_ids
            )
            sender = batch[0].row["version"]
            shared_indices = np.flatnonzero(repeated_run_mask(is_run_start))
            anchor_buckets = anchors[is_run_start] // -(
                -(1 << self.bits) // self.exchange.targets
            )
            targets = np.concatenate(
                [
                    anchor_buckets,
                    np.full(len(shared_indices), sender % self.exchange.targets),
                ]
            )
            send_indices = np.concatenate(
                [np.flatnonzero(is_run_start), shared_indices]
            )
            yield from self.exchange.send(
                sender, targets, anchors[send_indices], doc_ids[send_indices]
            )

    def match(self, parcels: Iterator[Row]) -> Iterator[Row]:
        buckets, anchors, doc_ids = unpack_packets(parcels)
        anchors, doc_ids, is_run_start = _deduplicate_anchors(anchors, doc_ids)
        is_shared = repeated_run_mask(is_run_start)
        targets = (
            mix(doc_ids[is_shared].view(np.uint64)) % self.exchange.targets
        ).view(np.int64)
        return self.exchange.send(
            buckets[0], targets, anchors[is_shared], doc_ids[is_shared]
        )

    def cut(self, rows: Iterator[Row]) -> Iterator[Row]:
        for (row, start, content), window_starts, anchors in self._anchored(
            self._pieces(rows)
        ):
            shared_anchors = np.frombuffer(row["shared"], "<i8")
            is_shared = (
                shared_anchors.take(
                    np.searchsorted(shared_anchors, anchors), mode="clip"
                )
                == anchors
            )
            ends = np.append(window_starts[1:] + self.window - 1, len(content))
            begins, ends = merge_spans(window_starts[is_shared], ends[is_shared])
            min_anchors = np.minimum.reduceat(
                anchors[is_shared], np.searchsorted(window_starts[is_shared], begins)
            )
            for begin, end, min_anchor in zip(
                begins.tolist(), ends.tolist(), min_anchors.tolist()
            ):
                yield {
                    **row,
                    "start": start + begin,
                    "content": content[begin:end],
                    "likeness": min_anchor,
                }

    def _pieces(self, rows: Iterable[Row]) -> Iterator[_TextSegment]:
        """Split texts into bounded-size segments that overlap so that every window is fully contained in one."""
        for row in rows:
            for start in range(
                0,
                len(row["content"]) - self.window + 1,
                self.piece_bytes - self.window + 1,
            ):
                yield _TextSegment(
                    row, start, row["content"][start : start + self.piece_bytes]
                )

    def _anchored(
        self, segments: Iterable[_TextSegment]
    ) -> Iterator[tuple[_TextSegment, np.ndarray, np.ndarray]]:
        """Yield each segment with the window offsets where the anchor changes and the anchors at those offsets."""
        for batch in batch_by_size(
            segments, lambda segment: len(segment.content), _HASH_CHUNK_BYTES
        ):
            texts = Texts([segment.content for segment in batch])
            min_hashes = self._smallest_hashes(texts)
            is_run_start = run_start_mask(min_hashes)
            is_run_start[texts.offsets[:-1]] = True
            window_starts = np.flatnonzero(
                is_run_start
                & full_window_mask(texts.offsets, self.window + 1)[: len(is_run_start)]
            )
            anchors = (mix(min_hashes[window_starts]) >> (64 - self.bits)).view(
                np.int64
            )
            bounds = np.searchsorted(window_starts, texts.offsets).tolist()
            for segment, offset, begin, end in zip(
                batch, texts.offsets, bounds, bounds[1:]
            ):
                yield segment, window_starts[begin:end] - offset, anchors[begin:end]

    def _smallest_hashes(self, texts: Texts) -> np.ndarray:
        hashes = texts.octets * GOLDEN_GAMMA
        covered_bytes = 8
        while covered_bytes < self.seed:
            shift = min(covered_bytes, self.seed - covered_bytes)
            combined = hashes[:-shift] >> 29
            combined += hashes[shift:]
            combined *= GOLDEN_GAMMA
            hashes = combined
            covered_bytes = covered_bytes + shift
        while covered_bytes < self.window:
            shift = min(covered_bytes - self.seed + 1, self.window - covered_bytes)
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            covered_bytes += shift
        return hashes


def _deduplicate_anchors(
    anchors: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by anchor and drop consecutive duplicates, leaving one record for an anchor found in only one document.

    Return the anchors, their document IDs and a mask of the first record for each anchor.
    """
    order = np.argsort(anchors)
    anchors, doc_ids = anchors[order], doc_ids[order]
    is_run_start = run_start_mask(anchors, doc_ids)
    return (
        anchors[is_run_start],
        doc_ids[is_run_start],
        run_start_mask(anchors[is_run_start]),
    )


def _group_by_document(parcels: Iterator[Row]) -> Iterator[Row]:
    _, anchors, doc_ids = unpack_packets(parcels)
    order = np.argsort(doc_ids)
    group_starts = np.flatnonzero(run_start_mask(doc_ids[order]))
    for doc_id, shared_anchors in zip(
        doc_ids[order[group_starts]].tolist(),
        np.split(anchors[order], group_starts[1:]),
    ):
        yield {"doc_id": doc_id, "shared": np.sort(shared_anchors).tobytes()}

"""Distributed suffix sorting of passages by prefix doubling (Manber and Myers 1993).

The initial rank of each position is its first seven bytes. Each round pairs the rank at a position with the
rank at an offset, sorts all pairs across the cluster, and uses each pair's sort position as the new rank. This
doubles the prefix length that a rank represents. Positions with a unique rank are dropped from later rounds
(Dementiev et al. 2008), and the rounds stop at the target depth: 7, 14, 28, 50 bytes for a depth of 50.

Positions are grouped into blocks of bounded size. Each block deduplicates its pairs before the shuffle, so a
passage shared by a third of the corpus costs one record per block. The sort is a sample sort: Spark
range-partitions the pairs, and a task merges each range. The sample affects load balance, never the sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    length,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tileloom.llm.arrays import (
    batch_by_size,
    repeated_run_mask,
    lengths_to_offsets,
    row_indices,
    run_start_mask,
    full_window_mask,
)
from tileloom.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    unpack_packets,
    pack,
    get_task_count,
    unpack,
)
from tileloom.llm.staging import StagingArea
from tileloom.llm.texts import Texts
from tileloom.operators.rows import Row, map_rows

SEED_BYTES = 7

_BLOCK_SCHEMA = "route long, layout binary, slots binary, echoes binary, ranks binary, classes binary, sample array<binary>"
# Two slots and a position, each of this bit width, fit in one sort key.
_SLOT_BITS = 21
_MAX_POSITIONS = (1 << _SLOT_BITS) - 1
_SAMPLES_PER_RANGE = 32
# Caps the range boundaries sent to every task at 16 MB.
_MAX_RANGES = 1 << 20

DoublingStep = Callable[["Block", np.ndarray], Row]


@dataclass(frozen=True)
class TaskSizeLimits:
    """Limits on how much data a task holds in memory at once. They do not affect the results."""

    records: int = 1 << 20
    passage_bytes: int = 1 << 16
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if (
            max(self.records, self.passage_bytes) >= _MAX_POSITIONS
            or not 2 <= self.fan_out <= 1 << 16
        ):
            raise ValueError(f"out of range: {self}")


@dataclass(frozen=True)
class Block:
    """Concatenated passages, each followed by one unused separator position.

    `layout` holds the passages' document ids, versions, starts and lengths. Positions that share the prefix
    compared so far form an equivalence class. `slots` holds each position's class, numbered from 1 in ascending
    prefix order, or 0 if its suffix is unique or too short.
    """

    number: int
    layout: np.ndarray
    slots: np.ndarray

    @classmethod
    def read(cls, row: Row) -> Block:
        (backrefs,) = unpack(row["echoes"])
        slots = np.zeros(len(backrefs), np.int64)
        repeat_positions = np.flatnonzero(backrefs > 1)
        slots[backrefs == 1] = unpack(row["slots"])[0]
        slots[repeat_positions] = slots[
            repeat_positions + 1 - backrefs[repeat_positions]
        ]
        return cls(row["route"], unpack(row["layout"]), slots)

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.layout[3] + 1)

    def doc_ids(self) -> np.ndarray:
        """Return the document id of each position."""
        return np.repeat(self.layout[0], self.layout[3] + 1)

    def as_row(self, ranks: np.ndarray, *classes: np.ndarray) -> Row:
        """Serialize the block, storing each slot only at its first position.

        Later positions are stored as back-references (`echoes`), which compress away across a duplicated passage.
        """
        positions = np.arange(len(self.slots))
        first_positions = np.full(len(classes[0]) + 1, len(self.slots))
        np.minimum.at(first_positions, self.slots, positions)
        backrefs = (positions + 1 - first_positions.take(self.slots)) * (self.slots > 0)
        packed = {
            "layout": pack(*self.layout),
            "slots": pack(self.slots[backrefs == 1]),
            "echoes": pack(backrefs),
        }
        return {
            "route": self.number,
            **packed,
            "ranks": pack(ranks),
            "classes": pack(*classes),
        }

    def doubled(
        self, ranks: np.ndarray, offset: int, stride: int, is_last: bool
    ) -> Row:
        """Build the next round's block row, whose classes are the distinct pairs of current classes `offset` apart.

        A class is stored as the indices of its halves in `ranks` and, for the last round, its minimum document id.
        Every `stride`th pair, from a start that varies by block, is also sampled to choose the range boundaries.
        """
        is_active = self.slots > 0
        positions = np.flatnonzero(is_active[:-offset] & is_active[offset:])
        keys = (
            self.slots[positions] << _SLOT_BITS | self.slots[offset:][positions]
        ) << _SLOT_BITS | positions
        keys.sort()
        positions, is_run_start = keys & _MAX_POSITIONS, run_start_mask(
            keys >> _SLOT_BITS
        )
        slots = np.zeros_like(self.slots)
        classes = [
            self.slots[shift:][positions[is_run_start]] - 1 for shift in (0, offset)
        ]
        slots[positions] = np.cumsum(is_run_start)
        sample = _encode_sort_keys(
            *(
                ranks[indices[hash((self.number,)) % stride :: stride]]
                for indices in classes
            )
        )
        if is_last:
            classes.append(
                np.minimum.reduceat(
                    self.doc_ids()[positions], np.flatnonzero(is_run_start)
                )
            )
        return replace(self, slots=slots).as_row(ranks, *classes) | {
            "sample": sample.tolist()
        }


def rank_suffixes(
    passages: DataFrame,
    depth: int,
    staging: StagingArea,
    limits: TaskSizeLimits = TaskSizeLimits(),
) -> DataFrame:
    """Rank suffixes by their first `depth` bytes and return rows for `Block.read`.

    The packed column `ranks` holds the rank of each class, and `classes` the minimum document id for each rank.

    `passages` is a staged table of `doc_id`, `version`, `start`, `content` and `likeness`, and is released here.
    Passages with equal `likeness` are co-located, so most copies are deduplicated within a block before any shuffle.
    """
    total_bytes = passages.agg(F.sum(length("content"))).first()[0] or 0
    num_splits = max(
        -(-total_bytes // limits.records),
        passages.sparkSession.sparkContext.defaultParallelism,
    )
    parts = get_task_count(passages, num_splits)
    stride = max(1, total_bytes // (min(num_splits, _MAX_RANGES) * _SAMPLES_PER_RANGE))
    offsets = _doubling_offsets(depth)
    doubling_steps = [
        partial(
            Block.doubled,
            offset=offset,
            stride=stride,
            is_last=round_number == len(offsets),
        )
        for round_number, offset in enumerate(offsets, start=1)
    ]

    # Long passages tend to have a small `likeness`, so hash it to avoid skewed partition sizes.
    sort_keys = (xxhash64("likeness"), "doc_id", "version", "start")
    sorted_passages = passages.repartitionByRange(
        parts, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_passages = sorted_passages.withColumn("part", spark_partition_id())
    build_blocks = partial(
        _build_seed_blocks,
        parts=parts,
        limit=limits.records,
        doubling=doubling_steps[0],
    )
    blocks = staging.keep(
        map_rows(sorted_passages, build_blocks, _BLOCK_SCHEMA, sorted_passages.columns)
    )
    staging.release(passages)
    to_blocks = Exchange(
        1 + (blocks.agg(F.max("route")).first()[0] or 0), limits.fan_out
    )

    for doubling in [*doubling_steps[1:], None]:
        boundaries = _select_range_boundaries(blocks)
        doubling_round = _DoublingRound(
            boundaries,
            Exchange(len(boundaries) + 1, limits.fan_out),
            to_blocks,
            doubling,
        )
        blocks = doubling_round.apply(blocks, staging)
    return blocks


@dataclass(frozen=True)
class _DoublingRound:
    """Sorts and reranks the pairs of all blocks. Every round but the last then applies the next `doubling` step."""

    splitters: np.ndarray
    to_ranges: Exchange
    to_blocks: Exchange
    doubling: DoublingStep | None

    def apply(self, blocks: DataFrame, staging: StagingArea) -> DataFrame:
        """Run the round and return the reranked blocks.

        The new ranks are staged first, which frees the much larger shuffle of pairs before blocks are written.
        """
        block_classes = blocks.select("route", "ranks", "classes")
        pairs = self.to_ranges.deliver(
            map_rows(
                block_classes, self._send_pairs, PACKET_SCHEMA, block_classes.columns
            )
        )
        rank_updates = staging.keep(
            self.to_blocks.deliver(self.to_ranges.at_targets(pairs, self._sort_range))
        )
        combined = blocks.select("route", "layout", "slots", "echoes").unionByName(
            rank_updates, allowMissingColumns=True
        )
        reranked = staging.keep(
            self.to_blocks.at_targets(combined, self._rerank, _BLOCK_SCHEMA)
        )
        staging.release(blocks, rank_updates)
        return reranked

    def _send_pairs(self, rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            (ranks,), (left, right, *min_doc_ids) = unpack(row["ranks"]), unpack(
                row["classes"]
            )
            pairs = ranks[left], ranks[right]
            split_indices = np.searchsorted(_encode_sort_keys(*pairs), self.splitters)
            range_ids = row_indices(np.concatenate([[0], split_indices, [len(left)]]))
            yield from self.to_ranges.send(
                row["route"],
                range_ids,
                np.full(len(left), row["route"]),
                *pairs,
                *min_doc_ids,
            )

    def _sort_range(self, packets: Iterator[Row]) -> Iterator[Row]:
        """Rank the pairs in one range. The lowest bit of a rank is set if the pair occurs in multiple blocks."""
        records = unpack_packets(packets)
        order = np.argsort(_encode_sort_keys(records[2], records[3]), kind="stable")
        range_ids, block_ids, left, right, *doc_ids = records.take(order, axis=1)
        is_run_start = run_start_mask(left, right)
        local_ranks = np.cumsum(is_run_start) - 1
        ranks = (range_ids << 32 | local_ranks) << 1 | repeated_run_mask(is_run_start)
        min_doc_ids = [
            np.minimum.reduceat(ids, np.flatnonzero(is_run_start))[local_ranks]
            for ids in doc_ids
        ]
        return self.to_blocks.send(range_ids[0], block_ids, ranks, *min_doc_ids)

    def _rerank(self, rows: Iterator[Row]) -> Iterator[Row]:
        """Apply the new ranks to a block and drop its unique suffixes.

        Ranks preserve the order of the pairs, so the sorted updates align with the block's classes.
        """
        block = Block.read(next(rows))
        packets = list(rows)
        if not packets:
            return
        rank_updates = unpack_packets(packets)[1:]
        rank_updates = rank_updates.take(
            np.argsort(rank_updates[0], kind="stable"), axis=1
        )
        is_duplicate = (np.bincount(block.slots)[1:] > 1) | (rank_updates[0] & 1 == 1)
        if is_duplicate.any():
            block = replace(
                block,
                slots=np.append(0, np.cumsum(is_duplicate) * is_duplicate).take(
                    block.slots
                ),
            )
            yield (self.doubling or Block.as_row)(
                block, *rank_updates.compress(is_duplicate, axis=1)
            )


def _doubling_offsets(depth: int) -> list[int]:
    """Return each round's offset. The last is shortened so that its two halves overlap and end exactly at `depth`."""
    offsets, prefix_length = [], SEED_BYTES
    while prefix_length < depth:
        offsets.append(min(prefix_length, depth - prefix_length))
        prefix_length += offsets[-1]
    return offsets


def _build_seed_blocks(
    passages: Iterator[Row], parts: int, limit: int, doubling: DoublingStep
) -> Iterator[Row]:
    batches = batch_by_size(
        passages, lambda passage: len(passage["content"]) + 1, limit
    )
    for index, batch in enumerate(batches):
        texts = Texts([passage["content"] for passage in batch])
        has_full_seed = full_window_mask(texts.offsets, SEED_BYTES + 1)
        seeds = (texts.octets[has_full_seed].byteswap() >> (64 - 8 * SEED_BYTES)).view(
            np.int64
        )
        ranks, rank_indices = np.unique(seeds, return_inverse=True)
        slots = np.zeros(len(has_full_seed), np.int64)
        slots[has_full_seed] = rank_indices + 1
        layout = np.array(
            [
                (row["doc_id"], row["version"], row["start"], len(row["content"]))
                for row in batch
            ]
        ).T
        yield doubling(Block(index * parts + batch[0]["part"], layout, slots), ranks)


def _select_range_boundaries(blocks: DataFrame) -> np.ndarray:
    """Select evenly spaced pairs from the sample as range boundaries.

    `_MAX_RANGES` bounds the sample size. Each task selects from one range partition of the sample.
    """
    sample = (
        blocks.select(explode("sample").alias("pair"))
        .repartitionByRange("pair")
        .distinct()
    )
    indexed = sample.sortWithinPartitions("pair").withColumn(
        "place", monotonically_increasing_id()
    )
    # `place` starts at a multiple of 2**33 in each partition, so every partition but the first also starts a range.
    boundaries = indexed.filter(f"place > 0 AND place % {_SAMPLES_PER_RANGE} = 0")
    return np.sort(np.array(boundaries.toArrow()["pair"].to_pylist(), "S16"))


def _encode_sort_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode rank pairs as order-preserving byte strings."""
    return np.stack([left, right], axis=1, dtype=">i8").view("S16").ravel()

"""Shuffle billions of small integer records as compressed packets instead of one Spark row per record."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tileloom.llm.arrays import run_start_mask
from tileloom.operators.rows import Row, PartitionFunc, map_groups, map_rows

PACKET_SCHEMA = "route long, lane long, payload binary"


@dataclass(frozen=True)
class Exchange:
    """Routes records to targets numbered from 0.

    Each sender emits at most `fan_out` packets. If there are more targets, packets are first grouped by target
    range and then repacked, so they do not shrink to single records as the data grows.
    """

    targets: int
    fan_out: int

    def send(
        self, sender_id: int, targets: np.ndarray, *columns: np.ndarray
    ) -> Iterator[Row]:
        """Pack records into `PACKET_SCHEMA` rows.

        `sender_id` distributes the repacking work and must be stable across task retries.
        """
        return _build_packets(
            np.stack([targets, *columns]), self._spans()[0], sender_id
        )

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Repack the records until each packet's `route` is its final target."""
        for span in self._spans()[1:]:
            parcels = map_groups(
                parcels, ["route", "lane"], [], partial(_repack_packets, span)
            )
        return parcels

    def at_targets(
        self, df: DataFrame, func: PartitionFunc, schema: str = PACKET_SCHEMA
    ) -> DataFrame:
        """Apply `func` to each target's delivered rows, with null-lane rows first.

        Targets are assigned to partitions round-robin, because hash partitioning so few keys would cause heavy skew.
        """

        def apply_per_target(partition: Iterator[Row]) -> Iterator[Row]:
            for _, target_rows in groupby(partition, itemgetter("route")):
                yield from func(target_rows)

        num_tasks = get_task_count(df, self.targets)
        partitioned_df = df.repartitionById(
            num_tasks, (col("route") % num_tasks).cast("int")
        )
        return map_rows(
            partitioned_df.sortWithinPartitions("route", "lane"),
            apply_per_target,
            schema,
            df.columns,
        )

    def _spans(self) -> list[int]:
        """Return the number of targets per route at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.targets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def get_task_count(df: DataFrame, num_work_units: int) -> int:
    """Return the task count: one per unit of work, capped at the session's shuffle partition count."""
    return min(
        num_work_units, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def unpack_packets(parcels: Iterable[Row]) -> np.ndarray:
    """Decode packets into a matrix with the targets in the first row, followed by one row per sent column."""
    return np.concatenate([unpack(packet["payload"]) for packet in parcels], axis=1)


def pack(*columns: np.ndarray | list[int]) -> bytes:
    """Compress integer columns, delta-encoding the ascending ones and grouping bytes by significance."""
    matrix = np.array(columns, "<i8")
    is_ascending = (matrix[:, 1:] >= matrix[:, :-1]).all(axis=1)
    bases = matrix.min(axis=1, initial=np.iinfo(np.int64).max)
    matrix -= bases[:, None]
    for column in compress(matrix, is_ascending):
        column[1:] = column[1:] - column[:-1]
    widths = [
        (max_value.bit_length() + 7) // 8
        for max_value in matrix.view("<u8").max(axis=1, initial=0).tolist()
    ]
    planes = [
        column_bytes[byte_idx::8]
        for column_bytes, width in zip(matrix.view(np.uint8), widths)
        for byte_idx in range(width)
    ]
    header = np.array([*matrix.shape, *chain(*zip(is_ascending, bases, widths))], "<i8")
    return header.tobytes() + pa.compress(
        np.concatenate(planes) if planes else b"", "zstd", asbytes=True
    )


def unpack(payload: bytes) -> np.ndarray:
    num_columns, num_records = np.frombuffer(payload, "<i8", 2).tolist()
    encodings = np.frombuffer(payload, "<i8", 3 * num_columns, 16).reshape(
        num_columns, 3
    )
    num_planes = int(encodings[:, 2].sum())
    content = pa.decompress(
        memoryview(payload)[16 + encodings.nbytes :], num_planes * num_records, "zstd"
    )
    planes = iter(np.frombuffer(content, np.uint8).reshape(num_planes, num_records))
    matrix = np.zeros((num_columns, num_records), "<i8")
    for column, (is_ascending, base, width) in zip(matrix, encodings.tolist()):
        for byte_idx in range(width):
            column.view(np.uint8)[byte_idx::8] = next(planes)
        if is_ascending and width:
            np.cumsum(column, out=column)
        column += base
    return matrix


def _build_packets(records: np.ndarray, span: int, sender_id: int) -> Iterator[Row]:
    routes = records[0] // span
    # A sender's routes fall in a narrow range, and NumPy sorts 16-bit integers in linear time.
    order = np.argsort(routes.astype(np.uint16), kind="stable")
    run_starts = np.flatnonzero(run_start_mask(routes[order]))
    for indices in np.split(order, run_starts)[1:]:
        yield {
            "route": routes[indices[0]],
            "lane": sender_id % span,
            "payload": pack(*records.take(indices, axis=1)),
        }


def _repack_packets(span: int, parcels: Iterator[Row]) -> Iterator[Row]:
    packets = list(parcels)
    return _build_packets(unpack_packets(packets), span, packets[0]["lane"])

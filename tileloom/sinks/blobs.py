"""Offload large values to shared files, so that shuffles and streaming state only carry their locators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

from tileloom.operators.rows import Row
from tileloom.store import Store

LOCATOR_SCHEMA = "STRUCT<file: STRING, start: BIGINT, size: BIGINT>"

MAX_FILE_BYTES = 32 << 20
MAX_FILE_ROWS = 1 << 16

# Values are fetched in batches of about this size. A read only exceeds it if a single value does.
LOT_BYTES, LOT_SPANS = 8 << 20, 1 << 14
# Reading through a gap of this size is much cheaper than an extra request to a remote store.
MAX_GAP_BYTES = 64 << 10


class ByteRange(NamedTuple):
    """A byte range in a file, covering all or part of an offloaded value."""

    file: str
    start: int
    size: int

    @property
    def end(self) -> int:
        return self.start + self.size


def stash(rows: Iterable[Row], column: str, store: Store) -> Iterator[Row]:
    """Offload a binary column to the store and replace it with a `locator`. Values are deduplicated per file.

    Rows are yielded only after their file is fully written, and each task attempt writes its own files, so
    locators remain valid after executor loss.
    """
    rows = iter(rows)
    for first_row in rows:
        file_id = uuid.uuid4().hex
        offsets = {}
        file_size = 0
        pending_rows = []
        path = f"/{file_id[:2]}/{file_id[2:]}"
        for row in chain([first_row], rows):
            if (value := row.pop(column)) not in offsets:
                offsets[value] = file_size
                file_size += len(value)
            pending_rows.append(
                row
                | {
                    "locator": {
                        "file": path,
                        "start": offsets[value],
                        "size": len(value),
                    }
                }
            )
            if file_size >= MAX_FILE_BYTES or len(pending_rows) >= MAX_FILE_ROWS:
                break
        store.write(path, [b"".join(offsets)])
        yield from pending_rows


def fetch_byte_ranges(ranges: Iterable[ByteRange], store: Store) -> Iterator[bytes]:
    """Yield the bytes of each range, in input order.

    Ranges are prefetched in bounded batches. Within a batch, nearby ranges of a file are coalesced into one read.
    """
    open_file = lru_cache(maxsize=16)(store.random_access)
    for batch in _batch_ranges(iter(ranges)):
        bytes_by_range = {}
        for group in _group_nearby_ranges(sorted(set(batch))):
            path, offset, _ = group[0]
            content = open_file(path).read_at(
                max(span.end for span in group) - offset, offset
            )
            bytes_by_range.update(
                (span, content[span.start - offset : span.end - offset])
                for span in group
            )
        yield from map(bytes_by_range.get, batch)


def _batch_ranges(ranges: Iterator[ByteRange]) -> Iterator[list[ByteRange]]:
    for first_range in ranges:
        batch, batch_bytes = [], 0
        for span in chain([first_range], ranges):
            batch.append(span)
            batch_bytes += span.size
            if batch_bytes >= LOT_BYTES or len(batch) >= LOT_SPANS:
                break
        yield batch


def _group_nearby_ranges(sorted_ranges: list[ByteRange]) -> Iterator[list[ByteRange]]:
    group, end = [], 0
    for span in sorted_ranges:
        if group and (
            span.file != group[0].file
            or span.start > end + MAX_GAP_BYTES
            or span.end > group[0].start + LOT_BYTES
        ):
            yield group
            group, end = [], 0
        group.append(span)
        end = max(end, span.end)
    yield group

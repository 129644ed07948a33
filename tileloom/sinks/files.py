"""Write one file per row from the executors, to the path given in each row."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame

from tileloom.operators.rows import Row, map_rows
from tileloom.store import Store, describe_error, read_uri

# A file payload in a row: inline bytes for a small file, otherwise the URI of a staged copy.
PAYLOAD_SCHEMA = "STRUCT<content: BINARY, staged_at: STRING>"
MAX_INLINE_BYTES = 32 << 20

_WRITE_RESULT_SCHEMA = "failed_path STRING, store_error STRING"


def pack(
    chunks: Iterable[bytes], scratch: Store, max_inline_bytes: int = MAX_INLINE_BYTES
) -> Row:
    """Build a payload from byte chunks. Large files are streamed to the scratch folder to keep row size bounded."""
    chunks = iter(chunks)
    buffered_chunks = []
    buffered_bytes = 0
    for chunk in chunks:
        buffered_chunks.append(chunk)
        buffered_bytes += len(chunk)
        if buffered_bytes > max_inline_bytes:
            staging_path = f"/{uuid.uuid4().hex}"
            scratch.write(staging_path, chain(buffered_chunks, chunks))
            return {"content": None, "staged_at": scratch.uri(staging_path)}
    return {"content": b"".join(buffered_chunks), "staged_at": None}


def unpack(content: Row | bytes | str) -> Iterable[bytes]:
    """Return a payload, raw bytes or a string as an iterable of byte chunks."""
    if isinstance(content, dict):
        return (
            read_uri(content["staged_at"])
            if content["staged_at"]
            else [content["content"]]
        )
    return [content.encode() if isinstance(content, str) else content]


def write_files(
    df: DataFrame,
    store: Store,
    file_columns: Mapping[str, str],
    keep_unsaved: Sequence[str] = (),
) -> DataFrame:
    """Write each row's files in the given order, stopping at the row's first failed write.

    `file_columns` maps path columns to content columns; null content is skipped. A store error
    never fails the job: it is reported in `failed_path` and `store_error`. Paths in the optional
    `blocked_paths` column fail without a write attempt. Content columns are dropped, except those in
    `keep_unsaved`, which keep their values only on rows with a failed write.

    The files are written every time the result is evaluated, so materialize it before use.
    """

    def write_partition(partition: Iterator[Row]) -> Iterator[Row]:
        for row in partition:
            row.update(failed_path=None, store_error=None)
            for path_column, content_column in file_columns.items():
                path = row[path_column]
                content = row[content_column]
                if content is not None and (
                    error := try_write_file(
                        store, path, content, row.get("blocked_paths") or ()
                    )
                ):
                    row.update(failed_path=path, store_error=error)
                    break
            else:
                row.update(dict.fromkeys(keep_unsaved))
            yield row

    return map_rows(
        df,
        write_partition,
        _WRITE_RESULT_SCHEMA,
        [*(set(file_columns.values()) - set(keep_unsaved)), "blocked_paths"],
    )


def try_write_file(
    store: Store,
    path: str,
    content: Row | bytes | str,
    blocked_paths: Sequence[str] = (),
) -> str | None:
    """Write one file. Return the error message on a store error, or None on success."""
    try:
        if path in blocked_paths:
            with store.logged("write", path):
                raise PermissionError(f"the store refuses to write {path}")
        store.write(path, unpack(content))
    except OSError as error:
        return describe_error(error)
    return None

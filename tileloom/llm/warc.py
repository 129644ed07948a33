"""Write, index and read web archives (WARC 1.1, ISO 28500).

An index has one row per record: `file`, `record` (zero-based position in the file), `offset` and `length`. It
allows multiple tasks to read a single large file in parallel.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tileloom.llm.arrays import batch_by_size
from tileloom.llm.staging import stored
from tileloom.operators.rows import Row, map_rows
from tileloom.store import Store

INDEX_SCHEMA = "file string, record long, offset long, length long"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_LEVEL = 4
_READ_CHUNK_BYTES = 64 << 10
# Candidate record starts: a gzip member header, or a version line following an uncompressed record.
_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|(?<=\r\n\r\n)WARC/1\.")
# Records that start within the same file split of this size are read in one sequential pass.
_FILE_SPLIT_BYTES = 32 << 20


def write_archives(
    pages: DataFrame,
    store: Store,
    captured_at: datetime,
    target_file_bytes: int = 64 << 20,
) -> DataFrame:
    """Write `page_id`, `url` and `html` as resource records under /warc; return the index with `page_id` and `url`.

    Each record is a separate gzip member. File names combine the first row's serial number with a content hash,
    so a retried task can never overwrite a file with different content.

    A null ID or URL omits the corresponding header, and null HTML produces an empty record marked as truncated.
    Control characters and spaces in a URL are percent-encoded. Duplicate rows each get their own record. Extra
    columns are ignored. Empty input produces no files.
    """
    rows = pages.selectExpr(
        "page_id",
        "url",
        "binary(html) AS html",
        "monotonically_increasing_id() AS serial",
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files, store=store, date=date, limit=target_file_bytes
    )
    return stored(map_rows(rows, write_partition, INDEX_SCHEMA, ["html", "serial"]))


def index_archives(files: DataFrame, store: Store) -> DataFrame:
    """Index the archives listed in `file`. They can come from any writer, uncompressed or gzipped per record.

    Each file is streamed by a single task. A corrupt byte range is indexed as one record that extends to the start
    of the next, so later records remain readable.
    """
    paths = files.select("file").dropna().distinct()
    return stored(
        map_rows(
            paths.repartition(max(paths.count(), 1)),
            partial(_index_files, store=store),
            INDEX_SCHEMA,
        )
    )


def read_records(index: DataFrame, store: Store) -> DataFrame:
    """Add each record's `headers` (with lowercase names) and content `block`, or an `error` if parsing fails."""

    def parse_partition(entries: Iterator[Row]) -> Iterator[Row]:
        for entry, stream in iter_entry_streams(entries, store):
            try:
                yield entry | _parse_record(stream.read(entry["length"]))
            except (ValueError, zlib.error) as error:
                yield entry | {"error": str(error)}

    return map_rows(
        partition_for_sequential_read(index),
        parse_partition,
        "headers map<string, string>, block binary, error string",
    )


def partition_for_sequential_read(index: DataFrame) -> DataFrame:
    """Repartition an index by file split and sort it, sizing by total record bytes, which Spark cannot infer."""
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _FILE_SPLIT_BYTES,
        index.sparkSession.sparkContext.defaultParallelism,
    )
    split_id = expr(f"`offset` div {_FILE_SPLIT_BYTES}")
    return index.repartition(num_partitions, "file", split_id).sortWithinPartitions(
        "file", "offset"
    )


def iter_entry_streams(
    entries: Iterator[Row], store: Store
) -> Iterator[tuple[Row, pa.NativeFile]]:
    """Yield each index entry with a stream positioned at its offset.

    Contiguous entries share a stream, so the caller must read exactly `length` bytes for each entry.
    """
    stream = pa.BufferReader(b"")
    stream_position = None
    try:
        for entry in entries:
            if stream_position != (entry["file"], entry["offset"]):
                stream.close()
                stream = store.open(entry["file"], entry["offset"])
            stream_position = entry["file"], entry["offset"] + entry["length"]
            yield entry, stream
    finally:
        stream.close()


def _write_files(
    pages: Iterator[Row], store: Store, date: str, limit: int
) -> Iterator[Row]:
    records = (
        (
            page | {"html": None},
            zlib.compress(_serialize_record(page, date), _GZIP_LEVEL, _GZIP_WBITS),
        )
        for page in pages
    )
    for batch in batch_by_size(records, lambda record: len(record[1]), limit):
        content = b"".join(member for _, member in batch)
        path = f"/warc/{batch[0][0]['serial']:016x}-{hashlib.sha256(content).hexdigest()[:16]}.warc.gz"
        offset = 0
        store.write(path, [content])
        for record_index, (page, member) in enumerate(batch):
            yield page | {
                "file": path,
                "record": record_index,
                "offset": offset,
                "length": len(member),
            }
            offset += len(member)


def _serialize_record(page: Row, date: str) -> bytes:
    block, url = page["html"] or b"", page["url"]
    digest = hashlib.sha256(block).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((url, date, digest, page['serial']))).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha256:{digest}",
        "WARC-Truncated": "unspecified" if page["html"] is None else None,
        "Page-ID": page["page_id"],
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def _parse_record(content: bytes) -> Row:
    record = (
        content
        if content.startswith(b"WARC/")
        else zlib.decompress(content, _GZIP_WBITS)
    )
    headers, block_start, block_end = _parse_headers(record)
    if record[block_end:] != b"\r\n\r\n":
        raise ValueError("the record does not end where its header says")
    return {"headers": headers, "block": record[block_start:block_end]}


def _parse_headers(record: bytes) -> tuple[dict[str, str], int, int]:
    """Parse a record's headers and return them with the start and end offsets of its content block."""
    header_bytes, separator, _ = record.partition(b"\r\n\r\n")
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not (
        header_bytes.startswith(b"WARC/")
        and separator
        and headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("not a WARC record")
    return (
        headers,
        len(header_bytes) + 4,
        len(header_bytes) + 4 + int(headers["content-length"]),
    )


def _index_files(files: Iterator[Row], store: Store) -> Iterator[Row]:
    for file in files:
        offset = 0
        for record_index, length in enumerate(
            _scan_record_lengths_with_recovery(store, file["file"])
        ):
            yield file | {"record": record_index, "offset": offset, "length": length}
            offset += length


def _scan_record_lengths_with_recovery(store: Store, path: str) -> Iterator[int]:
    def read_chunks(start: int) -> Iterator[bytes]:
        with store.open(path, start) as stream:
            yield from iter(partial(stream.read, _READ_CHUNK_BYTES), b"")

    offset = 0
    while True:
        try:
            for length in _scan_record_lengths(read_chunks(offset)):
                offset += length
                yield length
            return
        except (ValueError, zlib.error):
            length = 1 + _find_next_record_offset(read_chunks(offset + 1))
            offset += length
            yield length


def _scan_record_lengths(chunks: Iterator[bytes]) -> Iterator[int]:
    buffer = b""
    while buffer := buffer + (
        next(chunks, b"") if len(buffer) < _READ_CHUNK_BYTES else b""
    ):
        bytes_read = 0
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        plain_length = (
            _parse_headers(buffer)[2] + 4 if buffer.startswith(b"WARC/") else None
        )
        for chunk in chain([buffer], chunks):
            bytes_read += len(chunk)
            if plain_length is None:
                decompressor.decompress(chunk)
            if decompressor.eof or (
                plain_length is not None and bytes_read >= plain_length
            ):
                buffer = (
                    decompressor.unused_data
                    if decompressor.eof
                    else chunk[len(chunk) - (bytes_read - plain_length) :]
                )
                break
        else:
            raise ValueError("the file ends inside a record")
        yield bytes_read - len(buffer)


def _find_next_record_offset(chunks: Iterator[bytes]) -> int:
    """Return the offset of the next record start (uncompressed or gzipped), or the stream length if there is none."""
    offset = 0
    for chunk, next_chunk in pairwise(chain(chunks, [b""])):
        window = chunk + next_chunk
        # Search slightly into the next chunk to catch a record start whose preceding CRLFs begin in this one.
        for match in _RECORD_START_PATTERN.finditer(window, 0, len(chunk) + 16):
            if _is_record_start(window[match.start() :]):
                return offset + match.start()
        offset += len(chunk)
    return offset


def _is_record_start(content: bytes) -> bool:
    try:
        return (
            content.startswith(b"WARC/")
            or zlib.decompressobj(_GZIP_WBITS).decompress(content, 5) == b"WARC/"
        )
    except zlib.error:
        return False

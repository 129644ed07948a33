"""Read and write binary files of token ids for training, in ascending `doc_id` order or by shard.

A file consists of the eight-byte `MAGIC` header and four `PackedIntegers` sections: the token ids of all its
documents, the token count of each, the zigzag-encoded `doc_id` deltas, and a `doc_id` null mask. File names
include the file's position and a content hash, so a retried task can never overwrite a file with different
content. The manifest lists the committed files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tileloom.llm.arrays import batch_by_size, lengths_to_offsets
from tileloom.llm.simple8b import PackedIntegers
from tileloom.llm.texts import Texts
from tileloom.llm.tokenizing import encoder_for
from tileloom.operators.rows import Row, map_rows
from tileloom.store import Store
from tileloom.workspace import Workspace

MAGIC = b"TOKS8B\x00\x01"
MANIFEST = "token_files"

_MANIFEST_SCHEMA = "shard int, part int, number int, path string, n_documents long, n_tokens long, n_bytes long, sha256 string"
_ENCODE_BATCH_BYTES = 1 << 20
_DECODE_BATCH_TOKENS = 1 << 17
_DOCUMENT_OVERHEAD_BYTES = 256
_FILES_PER_TASK = 8


@dataclass(frozen=True)
class TokenFile:
    """The contents of a token file.

    Document i contains tokens `offsets[i]:offsets[i + 1]`. `ids.decode` can read any range.
    """

    doc_ids: list[int | None]
    offsets: np.ndarray
    ids: PackedIntegers

    @classmethod
    def parse(cls, content: bytes) -> TokenFile:
        if content[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        sections = []
        remaining = memoryview(content)[len(MAGIC) :]
        for _ in range(4):
            section, remaining = PackedIntegers.parse(remaining)
            sections.append(section)
        lengths, zigzag, null_mask = (section.decode() for section in sections[1:])
        raw_doc_ids = np.cumsum(zigzag >> 1 ^ -(zigzag & 1)).view(np.int64).tolist()
        doc_ids = [
            None if is_null else doc_id
            for doc_id, is_null in zip(raw_doc_ids, null_mask)
        ]
        return cls(doc_ids, lengths_to_offsets(lengths.view(np.int64)), sections[0])

    def to_bytes(self) -> bytes:
        deltas = np.diff(
            np.array([doc_id or 0 for doc_id in self.doc_ids], np.int64), prepend=0
        )
        columns = (
            np.diff(self.offsets),
            deltas << 1 ^ deltas >> 63,
            np.array([doc_id is None for doc_id in self.doc_ids]),
        )
        return b"".join(
            [
                MAGIC,
                self.ids.to_bytes(),
                *(PackedIntegers.encode(values).to_bytes() for values in columns),
            ]
        )

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, token offset within this file, and token ids."""
        bounds = zip(self.doc_ids, self.offsets.tolist(), self.offsets[1:].tolist())
        for batch in batch_by_size(
            bounds, lambda document: document[2] - document[1], _DECODE_BATCH_TOKENS
        ):
            batch_start = batch[0][1]
            ids = self.ids.decode(batch_start, batch[-1][2]).astype("<u4")
            for doc_id, start, end in batch:
                yield doc_id, start, ids[start - batch_start : end - batch_start]


def write_token_files(
    documents: DataFrame,
    workspace: Workspace,
    tokenizer_path: str,
    end_id: int,
    file_text_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, write the files under /tokens and return their manifest.

    The manifest has each file's `path`, `n_documents`, `n_tokens`, `n_bytes`, `sha256` and `start`, the number
    of tokens in all preceding files. `tokenizer_path` is only read by the application, not by executors.

    A null text is treated as empty and produces only `end_id`. Rows with a null `doc_id` sort first. Duplicate
    rows are all written; rows that share a `doc_id` are ordered by a hash of their text. Other columns are
    ignored. An empty input produces no files.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "nvl(text, '') AS text", "0 AS shard"
    )
    sorted_texts = texts.withColumn("tie", xxhash64("text")).orderBy("doc_id", "tie")
    return write_token_shards(
        sorted_texts, workspace, tokenizer_path, end_id, file_text_bytes
    )


def write_token_shards(
    documents: DataFrame,
    workspace: Workspace,
    tokenizer_path: str,
    end_id: int,
    file_text_bytes: int = 16 << 20,
) -> DataFrame:
    """Like `write_token_files`, but without a shuffle, for input whose partitions are already sorted by `shard`.

    Output is ordered by shard, and row order is preserved within each. The manifest includes each file's `shard`.
    """
    columns = (
        "bigint(doc_id) AS doc_id",
        "binary(nvl(text, '')) AS content",
        "shard",
        "spark_partition_id() AS part",
    )
    rows = documents.selectExpr(*columns)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    write_partition = partial(
        _write_files,
        store=workspace.store,
        definition=definition,
        end_id=end_id,
        limit=file_text_bytes,
    )
    files = map_rows(rows, write_partition, _MANIFEST_SCHEMA, rows.columns)
    # There is only one row per file, so this unpartitioned window stays small.
    start = F.sum("n_tokens").over(Window.orderBy("shard", "part", "number")) - col(
        "n_tokens"
    )
    return workspace.publish(
        MANIFEST, files.withColumn("start", start).drop("part", "number")
    )


def read_token_files(workspace: Workspace) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32).

    A checksum mismatch in any file fails the job.
    """
    manifest = workspace.table(MANIFEST).read().select("path", "sha256", "start")
    parallelism = workspace.spark.sparkContext.defaultParallelism
    files = manifest.repartition(max(manifest.count() // _FILES_PER_TASK, parallelism))
    read_partition = partial(_read_files, store=workspace.store)
    return map_rows(
        files,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
        files.columns,
    )


class _EncodedBatch(NamedTuple):
    """A batch of tokenized documents buffered for writing. The source texts are not retained."""

    part: int
    text_bytes: int
    doc_ids: list[int | None]
    lengths: np.ndarray
    ids: np.ndarray


def _write_files(
    rows: Iterator[Row], store: Store, definition: str, end_id: int, limit: int
) -> Iterator[Row]:
    def estimate_size(row: Row) -> int:
        return len(row["content"]) + _DOCUMENT_OVERHEAD_BYTES

    def encode_batch(batch: list[Row]) -> _EncodedBatch:
        ids, lengths = encoder_for(definition).encode(
            Texts([row["content"] for row in batch]), end_id
        )
        downcast_ids = ids.astype(np.min_scalar_type(ids.max()))
        return _EncodedBatch(
            batch[0]["part"],
            sum(map(estimate_size, batch)),
            [row["doc_id"] for row in batch],
            lengths,
            downcast_ids,
        )

    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        encoded = map(
            encode_batch,
            batch_by_size(shard_rows, estimate_size, min(_ENCODE_BATCH_BYTES, limit)),
        )
        for file_index, batches in enumerate(
            batch_by_size(encoded, attrgetter("text_bytes"), limit)
        ):
            yield _write_file(batches, shard, file_index, store)


def _write_file(
    batches: list[_EncodedBatch], shard: int, file_index: int, store: Store
) -> Row:
    (partition_id, *_), _, doc_ids, lengths, ids = zip(*batches)
    packed = PackedIntegers.encode(np.concatenate(ids))
    file = TokenFile(
        [*chain(*doc_ids)], lengths_to_offsets(np.concatenate(lengths)), packed
    )
    content = file.to_bytes()
    digest = hashlib.sha256(content).hexdigest()
    path = f"/tokens/{shard:05d}-{partition_id:07d}-{file_index:05d}-{digest[:16]}.s8b"
    counts = {
        "n_documents": len(file.doc_ids),
        "n_tokens": file.ids.count,
        "n_bytes": store.write(path, [content]),
    }
    return {
        "shard": shard,
        "part": partition_id,
        "number": file_index,
        "path": path,
        "sha256": digest,
        **counts,
    }


def _read_files(files: Iterator[Row], store: Store) -> Iterator[Row]:
    for file in files:
        content = store.read(file["path"])
        if hashlib.sha256(content).hexdigest() != file["sha256"]:
            raise ValueError(f"{file['path']} does not match its checksum")
        for doc_id, offset, ids in TokenFile.parse(content).documents():
            yield {
                "doc_id": doc_id,
                "start": file["start"] + offset,
                "n_tokens": len(ids),
                "ids": ids.tobytes(),
            }

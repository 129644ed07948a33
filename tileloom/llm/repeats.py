"""Exact substring deduplication across documents using suffix sorting (Lee et al. 2022)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, flatten

from tileloom.llm.anchors import MIN_WINDOW, find_shared_passages
from tileloom.llm.arrays import merge_spans, find_true_runs
from tileloom.llm.exchange import unpack
from tileloom.llm.grouping import with_group_aggregates
from tileloom.llm.staging import StagingArea, stored
from tileloom.llm.suffix_ranks import Block, TaskSizeLimits, rank_suffixes
from tileloom.operators.rows import Row, map_rows

_DOCUMENT_KEY = ["doc_id", "version"]
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 50, limits: TaskSizeLimits = TaskSizeLimits()
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a lower `doc_id`.

    Returns one row per input row with `doc_id`, `n_bytes`, the removed `spans` (maximal, half-open UTF-8 byte
    ranges) and the `kept` bytes, which may contain partial characters. Substrings are matched against the
    original input and never cross document boundaries; repeats within a single document are preserved.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other. Rows with a null
    ID are excluded from matching and keep their text. Columns other than `doc_id` and `text` are ignored. Empty
    input produces empty output. Texts are never truncated and can use up to 50 times their size in memory.
    """
    if not MIN_WINDOW <= min_bytes <= limits.passage_bytes:
        raise ValueError(
            f"min_bytes must lie between {MIN_WINDOW} and {limits.passage_bytes}"
        )
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS version",
        "binary(nvl(text, '')) AS content",
    )
    with StagingArea() as staging:
        spans = _find_repeated_spans(
            texts.filter("doc_id IS NOT NULL"), min_bytes, staging, limits
        )
        spans_by_doc = stored(
            spans.groupBy(_DOCUMENT_KEY).agg(
                flatten(collect_set("bounds")).alias("bounds")
            )
        )
    return map_rows(
        texts.join(spans_by_doc, _DOCUMENT_KEY, "left"),
        _remove_spans,
        _RESULT_SCHEMA,
        ["version", "content", "bounds"],
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, staging: StagingArea, limits: TaskSizeLimits
) -> DataFrame:
    """Return the spans to remove as `bounds` arrays of alternating start and end offsets. Spans may overlap."""
    digests = staging.keep(
        texts.selectExpr(
            *_DOCUMENT_KEY,
            "unhex(sha2(content, 256)) AS digest",
            "length(content) AS size",
        )
    )
    total_bytes = digests.agg(F.sum("size")).first()[0] or 0
    id_range_aggs = F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    duplicate_groups = with_group_aggregates(
        digests.filter(col("size") >= min_bytes),
        "digest",
        *id_range_aggs,
        having="earliest < latest",
    )
    # Exact duplicates have identical suffixes, so only the earliest copy needs suffix sorting.
    duplicates = staging.keep(
        duplicate_groups.filter("doc_id > earliest")
        .selectExpr(*_DOCUMENT_KEY, "array(0L, size) AS bounds")
        .distinct()
    )
    passages = find_shared_passages(
        texts.join(duplicates, _DOCUMENT_KEY, "anti"),
        total_bytes,
        min_bytes,
        staging,
        limits,
    )
    blocks = rank_suffixes(passages, min_bytes, staging, limits)
    find_repeats = partial(_find_later_occurrences, min_bytes=min_bytes)
    return map_rows(
        blocks,
        find_repeats,
        "doc_id long, version long, bounds array<long>",
        blocks.columns,
    ).union(duplicates)


def _find_later_occurrences(rows: Iterator[Row], min_bytes: int) -> Iterator[Row]:
    for row in rows:
        block, (first_doc_ids,) = Block.read(row), unpack(row["classes"])
        starts, ends = find_true_runs(
            (block.slots > 0) & (first_doc_ids[block.slots - 1] < block.doc_ids())
        )
        bounds = np.column_stack([starts, ends + min_bytes - 1])
        span_offsets = np.searchsorted(starts, block.offsets)
        for passage in np.flatnonzero(np.diff(span_offsets)):
            doc_id, version, start, _ = block.layout[:, passage].tolist()
            doc_bounds = bounds[span_offsets[passage] : span_offsets[passage + 1]] + (
                start - block.offsets[passage]
            )
            yield {"doc_id": doc_id, "version": version, "bounds": doc_bounds.ravel()}


def _remove_spans(rows: Iterator[Row]) -> Iterator[Row]:
    for row in rows:
        content, spans = row["content"], []
        if row["bounds"]:
            starts, ends = (
                offsets.tolist()
                for offsets in merge_spans(row["bounds"][::2], row["bounds"][1::2])
            )
            spans = list(zip(starts, ends))
            content = b"".join(
                content[start:end] for start, end in zip([0, *ends], [*starts, None])
            )
        yield {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["content"]),
            "spans": spans,
            "kept": content,
        }

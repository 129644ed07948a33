"""Exact deduplication of a document stream against its entire history.

Two streaming queries share a workspace. `ingest_documents` hashes and stores each text in the task that reads it,
so texts are never shuffled. `match_digests` keeps one row per digest in Spark's state store, on disk and with no
TTL: the first document's id and text locator. A later document with the same digest is a duplicate only if it
matches that text byte for byte. Each batch therefore reads only the state for its digests and the texts for its hits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    current_timestamp,
    expr,
    struct,
    substring,
)
from pyspark.sql.streaming import StreamingQuery

from tileloom.llm.grouping import with_group_aggregates
from tileloom.operators.rows import Row, map_rows
from tileloom.sinks.blobs import LOCATOR_SCHEMA, ByteRange, fetch_byte_ranges, stash
from tileloom.store import Store
from tileloom.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_termination,
    start_parquet_sink,
    start_stateful_query,
)
from tileloom.workspace import Workspace

DIGEST_BYTES = 16

_FINGERPRINT_SCHEMA = f"doc_id BIGINT, sha256 BINARY, locator {LOCATOR_SCHEMA}"
_FINGERPRINTS = "fingerprints"
_TEXTS = "/tables/admitted_texts"
_MATCHES = "digest_matches"
_LENGTH_BYTES = 4
# Process a backlog in batches of about 500,000 documents per core to limit reprocessing after a failure.
_BATCH_BYTES_PER_CORE = 32 << 20


def deduplicate(
    documents: DataFrame,
    workspace: Workspace,
    state_partitions: int | None = None,
    digest_bytes: int = DIGEST_BYTES,
) -> DataFrame:
    """Process the available rows of a (`doc_id`, `text`) stream and return the duplicate groups of all rows so far.

    Comparison ignores ASCII case and treats null as empty. Texts of any length are hashed and compared in full, so
    a task needs a few times the size of its longest text in memory. Every row counts, including repeated rows. An
    empty stream gives no rows. Other columns are ignored. If interrupted, call again to resume.

    A batch DataFrame is appended to the workspace and streamed from there as additional input.
    """
    if not documents.isStreaming:
        inbox_uri = workspace.folder.uri("/tables/inbox/documents")
        documents.selectExpr("bigint(doc_id)", "string(text)").write.parquet(
            inbox_uri, mode="append"
        )
        documents = workspace.spark.readStream.schema(
            "doc_id BIGINT, text STRING"
        ).parquet(inbox_uri)
    await_termination(ingest_documents(documents, workspace))
    await_termination(
        match_digests(
            workspace, Schedule(state_partitions=state_partitions), digest_bytes
        )
    )
    return read_duplicate_groups(workspace)


def ingest_documents(
    documents: DataFrame, workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Normalise, compress and store each incoming text, and write its id, SHA-256 and locator for `match_digests`."""
    text_store = workspace.folder.below(_TEXTS).as_store()
    input_df = documents.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    fingerprints_df = map_rows(
        input_df,
        lambda partition: stash(_hash_and_compress(partition), "text", text_store),
        _FINGERPRINT_SCHEMA,
        ["text"],
    )
    return start_parquet_sink(fingerprints_df, _FINGERPRINTS, workspace, schedule)


def match_digests(
    workspace: Workspace,
    schedule: Schedule = AVAILABLE_NOW,
    digest_bytes: int = DIGEST_BYTES,
) -> StreamingQuery:
    """Look up each ingested document in the state store and append it to the `digest_matches` table.

    `first_id` is the first document seen with the same digest, and never changes. `differing` is null if both texts
    are byte-identical; otherwise it holds the later text, which resolves the hash collision. The state key length
    `digest_bytes` therefore affects only performance, but it must stay constant for a workspace.
    """
    table = workspace.table(_MATCHES)
    text_store = workspace.folder.below(_TEXTS).as_store()
    max_batch_bytes = (
        _BATCH_BYTES_PER_CORE * workspace.spark.sparkContext.defaultParallelism
    )
    reader = workspace.spark.readStream.schema(_FINGERPRINT_SCHEMA).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    digest = substring("sha256", 1, digest_bytes)
    fingerprints_df = reader.parquet(
        workspace.folder.uri(f"/tables/{_FINGERPRINTS}")
    ).withColumn("digest", digest)
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    timestamped_df = fingerprints_df.withColumn("seen_at", current_timestamp())
    first_seen_df = timestamped_df.groupBy("digest").agg(
        F.min(struct("seen_at", "doc_id", "locator")).alias("entry")
    )

    def verify_matches(batch_df: DataFrame, batch_id: int) -> None:
        matched_df = with_group_aggregates(
            batch_df, "digest", F.max("entry").alias("first")
        ).filter("entry IS NULL")
        sorted_df = matched_df.repartition("locator.file").sortWithinPartitions(
            "first.locator", "locator"
        )
        columns = "doc_id", "sha256", "digest", col("first.doc_id").alias("first_id")
        table.append(
            sorted_df.select(
                *columns, _text_if_different(text_store).alias("differing")
            ),
            mark=batch_id,
        )

    combined_df = fingerprints_df.unionByName(first_seen_df, allowMissingColumns=True)
    return start_stateful_query(
        combined_df, _MATCHES, verify_matches, workspace, schedule
    )


def read_duplicate_groups(workspace: Workspace) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for all rows so far.

    Each duplicate group keeps all rows with its largest id. Rows with a null id are kept only if every id in their
    group is null.
    """
    empty_df = workspace.spark.createDataFrame(
        [], "doc_id BIGINT, sha256 BINARY, digest BINARY, differing BINARY"
    )
    matches_df = workspace.table(_MATCHES).read_or_empty(empty_df)
    matches_df = matches_df.select(
        "doc_id", "sha256", struct("digest", "differing").alias("content")
    )
    groups_df = with_group_aggregates(
        matches_df,
        "content",
        F.max("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
    return groups_df.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(sha256)) AS text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop documents whose id appears in `groups` (see `read_duplicate_groups`) but is never marked `kept`.

    All columns are preserved, and rows with a null id are retained.
    """
    duplicate_ids_df = (
        groups.groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
        .filter("NOT kept")
        .select("doc_id")
    )
    nested_df = documents.select("doc_id", struct("*").alias("row"))
    deduplicated_df = (
        nested_df.filter("doc_id IS NOT NULL")
        .join(duplicate_ids_df, "doc_id", "anti")
        .union(nested_df.filter("doc_id IS NULL"))
    )
    return deduplicated_df.select("row.*")


def _hash_and_compress(rows: Iterator[Row]) -> Iterator[Row]:
    codec = pa.Codec("zstd", 1)
    for row in rows:
        text = (row["text"] or b"").lower()
        blob = len(text).to_bytes(_LENGTH_BYTES, "little") + codec.compress(
            text, asbytes=True
        )
        yield {
            "doc_id": row["doc_id"],
            "sha256": hashlib.sha256(text).digest(),
            "text": blob,
        }


def _text_if_different(text_store: Store) -> Column:
    """Return a row's text if it differs from the text of `first`, or null otherwise.

    Rows with the same locator were already compared when they were stored. Reads for nearby hits are coalesced.
    Equal compressed bytes imply equal texts, so only mismatching blobs are decompressed.
    """

    def compare_texts(batch: pa.Array) -> pa.Array:
        pairs = batch.to_pylist()
        blobs = fetch_byte_ranges(
            (
                ByteRange(**pair[side])
                for pair in pairs
                if pair
                for side in ("own", "first")
            ),
            text_store,
        )
        return pa.array(
            [
                _decompress_if_different(next(blobs), next(blobs)) if pair else None
                for pair in pairs
            ],
            pa.binary(),
        )

    locator_pair = expr(
        "if(locator = first.locator, NULL, struct(locator AS own, first.locator AS first))"
    )
    return arrow_udf(compare_texts, "binary")(locator_pair)


def _decompress_if_different(blob: bytes, first_blob: bytes) -> bytes | None:
    return (
        None
        if blob == first_blob
        or (text := _decompress_text(blob)) == _decompress_text(first_blob)
        else text
    )


def _decompress_text(blob: bytes) -> bytes:
    length = int.from_bytes(blob[:_LENGTH_BYTES], "little")
    return pa.decompress(blob[_LENGTH_BYTES:], length, "zstd", asbytes=True)

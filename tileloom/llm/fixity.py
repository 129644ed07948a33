"""Audit web archive replicas with Merkle trees (Merkle 1987).

Each file has its own tree. Leaves are the records, hashed together with their byte ranges, and each inner node
covers an ordered range of offsets. A replica's tree can be built where the replica is stored, or saved at write
time. Matching roots prove that a file is intact. When roots differ, only the children of mismatched nodes are
compared, so locating a corrupt record takes a few nodes per level.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sha2,
    sort_array,
)

from tileloom.llm.staging import StagingArea, stored
from tileloom.llm.warc import partition_for_sequential_read, iter_entry_streams
from tileloom.operators.rows import Row, map_rows
from tileloom.store import Store

FAN_OUT = 16

# Domain separation: distinct hash prefixes prevent leaves and inner nodes from being mistaken for each other.
_LEAF, _INNER = b"\x00", "\x01"
_HASH_CHUNK_BYTES = 8 << 20
_NODE_KEY = ["file", "position"]

Materializer = Callable[[DataFrame], DataFrame]


def build_merkle_trees(
    index: DataFrame, store: Store, materialize: Materializer = stored
) -> DataFrame:
    """Build a Merkle tree for each indexed file in `store`, from the records at `level` 0 up to the root.

    Each node has `file`, `level`, `position`, a byte range (`offset`, `length`), the number of bytes `found` in
    that range, and a `digest`. A sentinel leaf covers the byte after a file's last record to detect appended data.
    Missing files are treated as empty. Index rows are deduplicated, and those with nulls are dropped. Each level is
    written as a table by `materialize`.
    """
    records = (
        index.select("file", col("record").alias("position"), "offset", "length")
        .dropna()
        .distinct()
    )
    sentinels = records.groupBy("file").agg(
        F.max("position") + 1, expr("max(`offset` + length)"), lit(1)
    )
    ranges = partition_for_sequential_read(
        records.withColumn("beyond", lit(False)).union(sentinels.select("*", lit(True)))
    )
    levels = [
        materialize(
            map_rows(
                ranges, partial(_hash_ranges, store=store), "found long, digest string"
            )
        )
    ]

    child_digests = array_join(
        sort_array(collect_list(F.struct("position", "digest")))["digest"], ""
    )
    digest = sha2(concat(lit(_INNER), child_digests), 256)
    aggregates = [
        F.min("offset"),
        F.sum("length"),
        bool_and("beyond"),
        F.sum("found"),
        digest,
    ]
    max_position = levels[0].agg(F.max("position")).first()[0]
    while max_position:
        parents = levels[-1].groupBy("file", expr(f"position div {FAN_OUT}"))
        levels.append(materialize(parents.agg(*aggregates).toDF(*levels[0].columns)))
        max_position //= FAN_OUT
    return reduce(
        DataFrame.union,
        (nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)),
    )


def diff_merkle_trees(
    trusted: DataFrame, untrusted: DataFrame, materialize: Materializer = stored
) -> list[DataFrame]:
    """Return the nodes of `untrusted` whose digests differ from `trusted`, level by level from the roots down.

    Both inputs must come from `build_merkle_trees` on the same index.
    """
    mismatches: list[DataFrame] = []
    for level in range(trusted.agg(F.max("level")).first()[0] or 0, -1, -1):
        expected, actual = (
            nodes.filter(col("level") == level) for nodes in (trusted, untrusted)
        )
        if mismatches:
            child_positions = f"explode(sequence(position * {FAN_OUT}, (position + 1) * {FAN_OUT} - 1)) AS position"
            child_keys = mismatches[-1].selectExpr("file", child_positions)
            expected, actual = (
                nodes.join(child_keys, _NODE_KEY, "semi")
                for nodes in (expected, actual)
            )
        mismatches.append(
            materialize(actual.join(expected, [*_NODE_KEY, "digest"], "anti"))
        )
    return mismatches


def audit_replica(index: DataFrame, trusted: DataFrame, replica: Store) -> DataFrame:
    """Verify a replica against the `trusted` trees and add a `status` to every index row.

    The status is `intact`, `altered`, `truncated` or `missing`. Bytes after a file's last record produce an extra
    row with status `appended`. Inserting or deleting bytes mid-file alters all later records in that file, since
    they no longer match their indexed offsets. An existing `status` column is replaced, and an empty index returns
    no rows. Records are hashed in chunks, so they can be any length.
    """
    status = expr(
        "CASE WHEN beyond THEN 'appended' WHEN found = 0 THEN 'missing' WHEN found < length THEN 'truncated' "
        "ELSE 'altered' END"
    )
    with StagingArea() as staging:
        leaves = diff_merkle_trees(
            trusted, build_merkle_trees(index, replica, staging.keep), staging.keep
        )[-1]
        corrupted = stored(
            leaves.select(
                "file",
                col("position").alias("record"),
                "offset",
                status.alias("status"),
            )
        )
    return (
        index.drop("status")
        .join(corrupted, ["file", "record", "offset"], "full")
        .fillna({"status": "intact"})
    )


def _hash_ranges(ranges: Iterator[Row], store: Store) -> Iterator[Row]:
    for leaf, stream in iter_entry_streams(ranges, store):
        hasher = hashlib.sha256(
            _LEAF + struct.pack(">QQ", leaf["offset"], leaf["length"])
        )
        bytes_read = 0
        while chunk := stream.read(min(leaf["length"] - bytes_read, _HASH_CHUNK_BYTES)):
            hasher.update(chunk)
            bytes_read += len(chunk)
        yield leaf | {"found": bytes_read, "digest": hasher.hexdigest()}

"""Apply NumPy functions to rows that contain pixel data.

Each row holds a whole tile, block or file, so functions process one row at a time and vectorise within it.
Rows are transferred as Arrow batches in both directions, with only one batch in memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tileloom.session import limit_arrow_batch_size, ship_package
from tileloom.store import flush_logs

Row = dict[str, Any]
PartitionFunc = Callable[[Iterator[Row]], Iterable[Row]]

BROADCAST_BYTES = 32 << 20

# Maximum number of distinct hashes broadcast for a key set.
_KEY_HASHES = 1 << 22
# Each partition function in a task has its own Python worker, which holds a few copies of each input and output batch.
_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 1024
_CONVERSION_CHUNK_ROWS = 256


def map_rows(
    rows: DataFrame,
    func: PartitionFunc,
    added_ddl: str = "",
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each partition, without a shuffle.

    The output schema is the input columns minus `drop_columns`, followed by those declared in `added_ddl`. Columns
    that `func` omits from a row are null. Also limits the session's Arrow batch size unless it already has a limit.
    """
    ship_package(rows.sparkSession)
    limit_arrow_batch_size(rows.sparkSession, _BATCH_BYTES)
    added_schema = StructType.fromDDL(added_ddl) if added_ddl else StructType()
    retained_fields = [
        field
        for field in rows.schema
        if field.name not in (*drop_columns, *added_schema.names)
    ]
    schema = StructType([*retained_fields, *added_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from to_batches(
                func(row for batch in batches for row in iter_python_values(batch)),
                arrow_schema,
            )
        finally:
            flush_logs()

    return rows.mapInArrow(map_batches, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    func: PartitionFunc,
    added_ddl: str = "",
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each group's rows, sorted by `order`.

    Spark sorts, spilling to disk if needed, and each group is streamed to `func`, which decides what to buffer.
    """

    def apply_per_group(partition: Iterator[Row]) -> Iterator[Row]:
        for _, group in groupby(partition, itemgetter(*keys)):
            yield from func(group)

    return map_rows(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order),
        apply_per_group,
        added_ddl,
        drop_columns,
    )


def spread(rows: DataFrame, *keys: str, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a small input so that expensive rows use all cores; return a large input unchanged.

    Rows read directly from files need a few partitions per core, since row groups fill partitions unevenly. For rows
    with an upstream shuffle, pass their source `scan`: Spark coalesces their partitions only if it is tiny.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    has_enough_partitions = (
        rows.rdd.getNumPartitions() >= 2 * cores
        if scan is None
        else scan.rdd.getNumPartitions() >= cores
    )
    # Hash the keys: after a join on the same keys, Spark would optimise away the shuffle and its partition count.
    return (
        rows
        if has_enough_partitions
        else rows.repartition(cores, expr(f"xxhash64({', '.join(keys)})"))
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether the total JSON-serialized size of the rows is at most `BROADCAST_BYTES`."""
    return (
        materialized_df.selectExpr(
            "nvl(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        <= BROADCAST_BYTES
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized DataFrame that will be joined to pixel or file payloads.

    The DataFrame is measured and broadcast if small enough, which avoids shuffling the payloads. Otherwise
    a shuffle hash join shuffles both sides, but never sorts or broadcasts the payload side.
    """
    return materialized_df.hint(
        "broadcast" if fits_broadcast(materialized_df) else "shuffle_hash"
    )


def flag_candidate_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column that is true for every row whose key is in `keys`. False positives are possible.

    Only a bounded set of hashes is broadcast, so the rows are never shuffled, regardless of the number of keys.
    """
    key_hash = pmod(xxhash64(*keys.columns), _KEY_HASHES).alias("_hash")
    hash_lookup = broadcast(
        keys.select(key_hash).distinct().withColumn(name, lit(True))
    )
    return (
        rows.select("*", key_hash)
        .join(hash_lookup, "_hash", "left")
        .select(*rows.columns, isnotnull(name).alias(name))
    )


def anti_join_keys(rows: DataFrame, materialized_keys: DataFrame) -> DataFrame:
    """Anti join large rows against the given keys, shuffling only the rows that might match."""
    if fits_broadcast(materialized_keys):
        return rows.join(
            broadcast(materialized_keys), materialized_keys.columns, "left_anti"
        )
    flagged = flag_candidate_keys(rows, materialized_keys, "_listed")
    # Use a left join: Spark would push an anti join below the filter and shuffle every row.
    excluded_keys = materialized_keys.withColumn("_unwanted", lit(True)).hint(
        "shuffle_hash"
    )
    false_positives = (
        flagged.where("_listed")
        .join(excluded_keys, materialized_keys.columns, "left")
        .where("_unwanted IS NULL")
    )
    return (
        flagged.where("NOT _listed")
        .select(rows.columns)
        .union(false_positives.select(rows.columns))
    )


def deduplicate_large_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key. Duplicates are detected from the key columns, so only candidate rows are shuffled."""
    flagged = flag_candidate_keys(rows, find_duplicate_keys(rows, keys), "_repeated")
    return (
        flagged.where("NOT _repeated")
        .union(first_row_per_key(flagged.where("_repeated"), keys))
        .drop("_repeated")
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).count().where("count > 1").select(*keys)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: str | None = None
) -> DataFrame:
    """Return the first row per key by the SQL sort expression `order`, or an arbitrary row if it is omitted.

    Spark also applies this limit before the shuffle, so a hot key sends one row per task, and columns that
    are unused downstream are still pruned from the scan.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order or keys[0]})"
    return (
        rows.selectExpr("*", f"{row_number_sql} AS _place")
        .where("_place = 1")
        .drop("_place")
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of re-evaluating its expression."""
    return rows.withColumn(name, explode(array(value)))


def iter_python_values(data: pa.RecordBatch | pa.Array) -> Iterator[Any]:
    """Yield Arrow rows or values as Python objects, converting in chunks to avoid holding a large batch twice."""
    for start in range(0, len(data), _CONVERSION_CHUNK_ROWS):
        yield from data.slice(start, _CONVERSION_CHUNK_ROWS).to_pylist()


def to_batches(rows: Iterable[Row], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    payload_columns = [
        field.name
        for field in schema
        if pa.types.is_binary(field.type) or pa.types.is_struct(field.type)
    ]
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append({name: row.get(name) for name in schema.names})
        buffered_bytes += sum(_byte_size(row.get(name)) for name in payload_columns)
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _byte_size(value: Any) -> int:
    if isinstance(value, dict):
        return sum(map(_byte_size, value.values()))
    return len(value) if isinstance(value, bytes) else 0

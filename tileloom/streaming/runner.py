"""Helpers for starting the streaming services and backfilling them from stored tables.

Every service takes streaming DataFrames and a workspace and returns its running query. Spark's checkpoint
gives each batch a stable id, and tables skip ids they have already committed, so a restart neither loses nor
duplicates data. Replays are idempotent too: rerunning one with the same output root adds only new rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tileloom.functions.times import in_range
from tileloom.session import ship_package, shuffle_partitions, staged
from tileloom.sources.tables import read_table
from tileloom.streaming.inbox import Inbox
from tileloom.workspace import Workspace

Service = Callable[..., StreamingQuery]
BatchHandler = Callable[[DataFrame, int], None]

REPLAY_BATCHES = 3

# The arrival time column of each table that is replayed in order.
ARRIVAL_COLUMNS = {"job_events": "received_at", "access_log": "flushed_at"}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Unless the session sets a provider, keep state in RocksDB on the executors' disks, with bounded memory usage.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every partition preallocates megabytes of disk, however little state it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger and state partitioning options for a service.

    With an `every` interval such as "30 seconds" it keeps running; otherwise it processes the available data and stops.
    `state_partitions` applies only on the first start and defaults to the session's shuffle partitions.
    """

    every: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = Schedule()


def start(
    stream: DataFrame,
    name: str,
    batch_handler: BatchHandler,
    workspace: Workspace,
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `batch_handler` on each batch of a stream, resuming from the named checkpoint."""
    return (
        _build_stream_writer(stream, name, workspace, schedule)
        .outputMode(output_mode)
        .foreachBatch(batch_handler)
        .start()
    )


def start_parquet_sink(
    stream: DataFrame, name: str, workspace: Workspace, schedule: Schedule
) -> StreamingQuery:
    """Write a stream to Parquet files in /tables/<name>, from which another stream can consume each row exactly once."""
    return _build_stream_writer(stream, name, workspace, schedule).start(
        workspace.folder.uri(f"/tables/{name}"), "parquet"
    )


def start_stateful_query(
    stream: DataFrame,
    name: str,
    batch_handler: BatchHandler,
    workspace: Workspace,
    schedule: Schedule,
    output_mode: str = "update",
    one_pass: bool = False,
) -> StreamingQuery:
    """Start a stateful query. The last step of `batch_handler` must be to commit the batch id to the named table.

    Spark saves state while it computes a batch, so each batch is computed exactly once. It is staged first, unless
    `one_pass` says the handler reads it only once, and it goes to the noop sink if it is already committed. Staged rows
    are read in the workspace's session, because a stateful query's own session has adaptive query execution disabled.
    """
    table = workspace.table(name)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            with (
                nullcontext(batch_df) if one_pass else staged(batch_df, workspace.spark)
            ) as df:
                batch_handler(df, batch_id)

    conf = (
        dict(_ROCKSDB_STATE_CONF)
        if workspace.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        else {}
    )
    if schedule.state_partitions:
        conf[_SHUFFLE_PARTITIONS_KEY] = str(schedule.state_partitions)
    with _temporary_conf(workspace.spark, conf):
        return start(stream, name, process_batch_once, workspace, schedule, output_mode)


def start_upsert_sink(
    changes: DataFrame,
    name: str,
    keys: Sequence[str],
    workspace: Workspace,
    schedule: Schedule,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Upsert a stateful stream's output into the named table, applying an optional `transform` to each batch first."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        workspace.table(name).upsert(
            transform(batch_df) if transform else batch_df, keys, batch_id
        )

    return start_stateful_query(
        changes,
        name,
        upsert_batch,
        workspace,
        schedule,
        output_mode,
        one_pass=transform is None,
    )


def get_backfill_schedule(*source_dfs: DataFrame) -> Schedule:
    """Return a schedule that caps state partitions at the input's partition count, as each writes files in every batch."""
    num_partitions = sum(df.rdd.getNumPartitions() for df in source_dfs)
    return Schedule(
        state_partitions=max(
            1, min(num_partitions, shuffle_partitions(source_dfs[0].sparkSession))
        )
    )


def replay(
    service: Service,
    workspace: Workspace,
    data_dir: str,
    *tables: str,
    unread: Sequence[str] = (),
) -> None:
    """Backfill a service from stored tables, in a few batches and in no particular order.

    `unread` lists columns to drop because the service does not need them.
    """
    inboxes = [Inbox(workspace, _get_service_name(service), table) for table in tables]
    for inbox in inboxes:
        source_df = read_table(workspace.spark, data_dir, inbox.table).drop(*unread)
        inbox.deliver(inbox.undelivered(source_df), REPLAY_BATCHES)
    streams = [inbox.stream(REPLAY_BATCHES) for inbox in inboxes]
    schedule = get_backfill_schedule(
        *(read_table(workspace.spark, data_dir, table) for table in tables)
    )
    await_termination(service(*streams, workspace=workspace, schedule=schedule))


def replay_in_order(
    service: Service,
    workspace: Workspace,
    data_dir: str,
    table: str,
    count_copies: bool = False,
    strict: bool = False,
) -> None:
    """Backfill a service in equal windows of arrival time.

    Set `count_copies` for services that count every duplicate row. With `strict` ordering, the service is run
    after each window, so that no batch reads only part of one. The last window is delivered even if it is
    empty, which fires any timer that expired just as an earlier run was stopped.
    """
    inbox = Inbox(workspace, _get_service_name(service), table)
    arrival_col = ARRIVAL_COLUMNS[table]
    source_df = read_table(workspace.spark, data_dir, table)
    pending_df = inbox.undelivered(source_df, count_copies)
    schedule = get_backfill_schedule(source_df)
    min_ts, max_ts = pending_df.selectExpr(
        *[f"nvl({agg}(unix_micros({arrival_col})), 0)" for agg in ("min", "max")]
    ).first()
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * i // REPLAY_BATCHES
        for i in range(REPLAY_BATCHES + 1)
    ]
    for start_ts, end_ts in pairwise(boundaries):
        inbox.deliver(
            pending_df.filter(in_range(arrival_col, start_ts, end_ts)),
            even_none=end_ts > max_ts,
        )
        if strict or end_ts > max_ts:
            stream = inbox.stream(None if strict else REPLAY_BATCHES)
            await_termination(service(stream, workspace=workspace, schedule=schedule))


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_service_name(service: Service) -> str:
    return (service.func if isinstance(service, partial) else service).__name__


def _build_stream_writer(
    stream: DataFrame, name: str, workspace: Workspace, schedule: Schedule
) -> DataStreamWriter:
    ship_package(workspace.spark)
    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    writer = stream.writeStream.trigger(**trigger)
    return writer.option("checkpointLocation", workspace.checkpoint(name))


@contextmanager
def _temporary_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Override the session config and restore it on exit. A query started inside the block keeps its own copy."""
    previous = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

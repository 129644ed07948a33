"""Run timeout detection using per-job state and timers.

A job's state holds the start events of its open or overdue runs, and just enough end events to evaluate any late start.
One timer is registered for its next deadline. A finished job's end event stays on disk indefinitely, since its start
event may arrive arbitrarily late, but a batch only touches jobs that have new events or an expired timer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from tileloom.operators.events import RUN_ENDING_STATES
from tileloom.sinks.table import DELETED_COLUMN
from tileloom.streaming.state import (
    MICROS_PER_SECOND,
    prefilter_by_key,
    with_timer_watermark,
)

_STATE_NAME = "runs"
_AlertChange = Row("event_id", "job_id", "ts", "still_open")


class RunEvent(NamedTuple):
    """An event that starts or ends a run. Sorts by `ts`, then `event_id`, like all job events."""

    ts: int
    event_id: int
    starts: bool


def alert_changes(events: DataFrame, limit: int) -> DataFrame:
    """Turn an event stream into a changelog of timeout alerts that are raised, closed or retracted (`DELETED_COLUMN`).

    A run is overdue if its end time, or the stream's latest event time while it is open, is more than `limit` seconds
    after its start. Each batch has at most one row per run.
    """
    state = col("state")
    limit = limit * MICROS_PER_SECOND
    is_start = when(state == "STARTED", True).when(
        state.isin(*RUN_ENDING_STATES), False
    )
    # Other events also advance the watermark. Spark would push a filter below it, so the prefilter drops them instead.
    run_events = with_timer_watermark(
        events.select("job_id", "ts", "event_id", is_start.alias("starts"))
    )
    events_by_job = prefilter_by_key(
        run_events, "job_id", partial(_compact_event_rows, limit=limit)
    ).groupBy("job_id")
    output_schema = "event_id BIGINT, job_id STRING, ts BIGINT, still_open BOOLEAN"
    return events_by_job.transformWithState(
        _RunTimeoutProcessor(limit), output_schema, "Update", "EventTime"
    ).selectExpr(
        "event_id",
        "job_id",
        "timestamp_micros(ts) AS started_at",
        f"timestamp_micros(ts + {limit}) AS deadline",
        "still_open",
        f"still_open IS NULL AS {DELETED_COLUMN}",
    )


def read_open_runs(spark: SparkSession, checkpoint_path: str, limit: int) -> DataFrame:
    """Return the open runs and their deadlines from the state that `alert_changes` last saved.

    Each state partition is read by its own task, and the service can keep running during the read. A run is
    `overdue` once its alert has been raised.
    """
    state_df = spark.read.load(checkpoint_path, "statestore", stateVarName=_STATE_NAME)
    limit = limit * MICROS_PER_SECOND
    return (
        state_df.selectExpr(
            "key.job_id",
            "value.*",
            "array_max(filter(value.marks, mark -> NOT mark.starts)) AS ending",
        )
        .selectExpr(
            "job_id",
            "judged_at",
            "inline(filter(marks, mark -> ending IS NULL OR mark > ending))",
        )
        .selectExpr(
            "event_id",
            "job_id",
            "timestamp_micros(ts) AS started_at",
            f"timestamp_micros(ts + {limit}) AS deadline",
            f"judged_at > ts + {limit} AS overdue",
        )
    )


def compact_run_events(events: Iterable[RunEvent], limit: int) -> list[RunEvent]:
    """Return, in sorted order, the events of one job that can still affect an alert, whatever arrives later.

    Starts of runs that ended on time are dropped, since late events can only shorten a run. Each `limit`-sized window
    needs only its first and last end events: an earlier start ends by the first, and one between the two ends on time.
    """
    events = sorted(set(events))
    retained = {
        start
        for start, end in _pair_run_events(events)
        if end is None or end.ts > start.ts + limit
    }
    for _, end_events in groupby(
        (event for event in events if not event.starts),
        lambda event: event.ts // (limit + 1),
    ):
        first, *rest = end_events
        retained.update([first, *rest[-1:]])
    return sorted(retained)


def evaluate_timeouts(
    events: list[RunEvent], limit: int, now: int
) -> tuple[dict[RunEvent, bool], int | None]:
    """Return a map from each overdue run's start event to whether it is still open, and the time of the next timeout."""
    runs = list(_pair_run_events(events))
    alerts = {
        start: not end
        for start, end in runs
        if (end.ts if end else now) > start.ts + limit
    }
    pending_timeouts = [
        start.ts + limit + 1 for start, end in runs if not end and start not in alerts
    ]
    return alerts, min(pending_timeouts, default=None)


class _RunTimeoutProcessor(StatefulProcessor):
    def __init__(self, limit: int) -> None:
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = "marks ARRAY<STRUCT<ts: BIGINT, event_id: BIGINT, starts: BOOLEAN>>, judged_at BIGINT"
        self.timers, self.state = handle, handle.getValueState(_STATE_NAME, schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        new_events = [RunEvent(row.ts, row.event_id, row.starts) for row in rows]
        return self._judge(key[0], new_events, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return self._judge(key[0], [], timerValues.getCurrentWatermarkInMs())

    def _judge(
        self, job_id: str, new_events: list[RunEvent], now: int
    ) -> Iterator[Row]:
        stored_events, last_evaluated_at = self.state.get() or ([], now)
        previous_events = [RunEvent(*event) for event in stored_events]
        events = compact_run_events(previous_events + new_events, self.limit)
        self.state.update(([tuple(event) for event in events], now))

        previous_alerts, previous_timeout = evaluate_timeouts(
            previous_events, self.limit, last_evaluated_at
        )
        alerts, next_timeout = evaluate_timeouts(events, self.limit, now)
        if next_timeout != previous_timeout:
            if previous_timeout is not None and previous_timeout > now:
                self.timers.deleteTimer(previous_timeout)
            if next_timeout is not None:
                self.timers.registerTimer(next_timeout)
        for start in previous_alerts.keys() | alerts.keys():
            if previous_alerts.get(start) != alerts.get(start):
                yield _AlertChange(start.event_id, job_id, start.ts, alerts.get(start))


def _pair_run_events(
    events: list[RunEvent],
) -> Iterator[tuple[RunEvent, RunEvent | None]]:
    """Pair each start event with the next end event, if any. `events` must be sorted."""
    next_end = None
    for event in reversed(events):
        if event.starts:
            yield event, next_end
        else:
            next_end = event


def _compact_event_rows(jobs: Iterable[list[dict]], limit: int) -> Iterator[dict]:
    for rows in jobs:
        events = (
            RunEvent(row["ts"], row["event_id"], row["starts"])
            for row in rows
            if row["starts"] is not None
        )
        for event in compact_run_events(events, limit):
            yield {"job_id": rows[0]["job_id"], **event._asdict()}

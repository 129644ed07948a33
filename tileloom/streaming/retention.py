"""Stateful tracking of job results with a retention period.

A job's state is the sort key of its latest event, and a timer evicts it when the retention period has passed. The
state therefore holds only jobs within the retention window, however long the stream runs. Eviction is safe: a late
event has either expired itself or is newer than everything that was evicted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from tileloom.operators.events import FINAL_STATES
from tileloom.streaming.state import (
    MICROS_PER_SECOND,
    prefilter_by_key,
    with_timer_watermark,
)

_ResultChange = Row("job_id", "state", "ts", "result")
_place = itemgetter("ts", "event_id")


def result_changes(events: DataFrame, retention: int) -> DataFrame:
    """Turn an event stream into a changelog: a row for each new job result, and a row of nulls when it is removed.

    A result is removed by a later non-final event, or `retention` seconds after the job finished, as measured by the
    stream's latest event time. Each batch has at most one row per job.
    """
    timed_events = with_timer_watermark(
        events.select("job_id", "ts", "event_id", "state", "result")
    )
    retention = retention * MICROS_PER_SECOND
    events_by_job = prefilter_by_key(
        timed_events,
        "job_id",
        partial(_get_unexpired_latest_events, retention=retention),
    ).groupBy("job_id")
    output_schema = "job_id STRING, state STRING, ts BIGINT, result STRING"
    return events_by_job.transformWithState(
        _RetentionProcessor(retention), output_schema, "Update", "EventTime"
    ).selectExpr(
        "job_id",
        "state",
        "timestamp_micros(ts) AS finished_at",
        f"timestamp_micros(ts + {retention}) AS expires_at",
        "result",
    )


class _RetentionProcessor(StatefulProcessor):
    def __init__(self, retention: int) -> None:
        self.retention = retention

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.timers, self.latest = handle, handle.getValueState(
            "latest", "ts BIGINT, event_id BIGINT"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        event = max(rows, key=_place)
        previous = self.latest.get()
        expires_at = event.ts + self.retention
        if expires_at <= timerValues.getCurrentWatermarkInMs() or (
            previous and previous >= _place(event)
        ):
            return
        if previous:
            self.timers.deleteTimer(previous[0] + self.retention)
        self.timers.registerTimer(expires_at)
        self.latest.update(_place(event))
        if event.state in FINAL_STATES:
            yield _ResultChange(event.job_id, event.state, event.ts, event.result)
        elif previous:
            yield _ResultChange(event.job_id, None, None, None)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        self.latest.clear()
        yield _ResultChange(key[0], None, None, None)


def _get_unexpired_latest_events(
    jobs: Iterable[list[dict]], retention: int
) -> list[dict]:
    """Return each job's latest event, unless it has already expired relative to the latest event in the input."""
    latest_events = [max(events, key=_place) for events in jobs]
    max_ts = max(event["ts"] for event in latest_events)
    return [event for event in latest_events if event["ts"] + retention > max_ts]

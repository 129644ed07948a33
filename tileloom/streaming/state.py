"""Helpers that prepare a stream for per-key state and timers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, timestamp_millis, unix_micros

from tileloom.operators.rows import Row, map_rows

MICROS_PER_SECOND = 1_000_000

_PREFILTER_BATCH_SIZE = 50_000
_MAX_WATERMARK = (2**63 - 1) // 1000


def with_timer_watermark(events: DataFrame) -> DataFrame:
    """Convert `ts` to epoch microseconds and use the maximum seen so far as the watermark that fires timers.

    Spark's timers follow the watermark, which has millisecond precision and drops late rows. The watermark is therefore
    set on a helper column that encodes each microsecond as a millisecond, which makes timers exact from 1970 to 2262.
    That column is then dropped, so Spark has no event time column to filter late rows on. Timers fire in the batch after
    the one that advanced the watermark; Spark runs that batch even if no more rows arrive.
    """
    scaled_ts = timestamp_millis(expr(f"least(greatest(ts, 0), {_MAX_WATERMARK})"))
    timed_events = events.withColumn("ts", unix_micros("ts")).withColumn(
        "_clock", scaled_ts
    )
    return timed_events.withWatermark("_clock", "0 seconds").drop("_clock")


def prefilter_by_key(
    df: DataFrame,
    key: str,
    filter_groups: Callable[[Iterable[list[Row]]], Iterable[Row]],
) -> DataFrame:
    """Filter narrow rows map-side, so that a hot key sends few rows to the stateful operator.

    `filter_groups` receives a bounded number of rows at a time, as one list per key, and returns the rows to keep.
    """

    def filter_partition(partition: Iterator[Row]) -> Iterator[Row]:
        while chunk := list(islice(partition, _PREFILTER_BATCH_SIZE)):
            groups = defaultdict(list)
            for row in chunk:
                groups[row[key]].append(row)
            yield from filter_groups(groups.values())

    return map_rows(df, filter_partition)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key across all batches. Each partition is deduplicated first, and the state holds only the keys."""

    def deduplicate_partition(partition: Iterator[Row]) -> Iterator[Row]:
        seen = set()
        for row in partition:
            if row[key] not in seen:
                seen.add(row[key])
                yield row

    return map_rows(df, deduplicate_partition).dropDuplicates([key])

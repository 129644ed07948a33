"""Bounded-size daily summaries of the access log that can be merged over any date range.

Distinct paths are stored as HyperLogLog sketches (Flajolet et al. 2007) and durations as KLL sketches (Karnin, Lang
and Liberty 2016), both built into Spark. Merging them is as accurate as sketching the whole range at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    xxhash64,
)

from tileloom.functions.times import utc_date

SUMMARY_KEY = ["log_date", "operation"]

# 2**14 registers take 16 kB and give a standard error of 0.8 %.
PATH_SKETCH_BITS = 14
# A sketch of this size takes about 25 kB and has a rank error within 0.3 % at 99 % confidence.
DURATION_SKETCH_SIZE = 1000


def daily_summaries(entries: DataFrame) -> DataFrame:
    """Aggregate entries by UTC day and operation, without deduplication. Also supports streaming input."""
    return entries.groupBy(utc_date("ts").alias("log_date"), "operation").agg(
        count("*").alias("calls"),
        expr("count_if(NOT success) AS failures"),
        count("duration_ms").alias("timed_calls"),
        # Hash the path first, because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("path"), PATH_SKETCH_BITS).alias("path_sketch"),
        kll_sketch_agg_double("duration_ms", DURATION_SKETCH_SIZE).alias(
            "duration_sketch"
        ),
    )


def trailing_ranges(summaries: DataFrame, span_days: Sequence[int]) -> DataFrame:
    """Return a trailing date range for each log date and each length in `span_days`."""
    end_dates = summaries.select(col("log_date").alias("last_date")).distinct()
    return end_dates.withColumn("span_days", explode(lit(list(span_days))))


def build_range_report(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Merge the daily summaries by operation over each range of `span_days` ending on `last_date`.

    `calls`, `failures` and `timed_calls` are exact, and `paths` is an approximate distinct count. `p95_ms` is an
    observed duration near the 95th percentile, or null if no call was timed.
    """
    log_date = expr("explode(sequence(date_sub(last_date, span_days - 1), last_date))")
    range_dates = (
        ranges.select("last_date", "span_days")
        .filter("span_days > 0")
        .distinct()
        .withColumn("log_date", log_date)
    )
    return (
        summaries.join(range_dates, "log_date")
        .groupBy("last_date", "span_days", "operation")
        .agg(
            *(F.sum(name).alias(name) for name in ("calls", "failures")),
            hll_sketch_estimate(hll_union_agg("path_sketch")).alias("paths"),
            F.sum("timed_calls").alias("timed_calls"),
            kll_merge_agg_double("duration_sketch", DURATION_SKETCH_SIZE).alias(
                "p95_ms"
            ),
        )
        .withColumn(
            "p95_ms",
            expr(
                "if(timed_calls > 0, kll_sketch_get_quantile_double(p95_ms, 0.95), NULL)"
            ),
        )
    )

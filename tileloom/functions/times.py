"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE, HOUR, DAY = 60, 3600, 86400


def period_number(timestamp: str, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the Unix epoch and the timestamp."""
    return expr(_period_number_sql(timestamp, seconds))


def period_start(timestamp: str, seconds: int) -> Column:
    return expr(
        f"timestamp_seconds({_period_number_sql(timestamp, seconds)} * {seconds})"
    )


def utc_date(timestamp: str) -> Column:
    return expr(_utc_date_sql(timestamp))


def month_number(timestamp: str) -> Column:
    """Return a sequential index for the UTC calendar month."""
    return expr(
        f"year({_utc_date_sql(timestamp)}) * 12 + month({_utc_date_sql(timestamp)})"
    )


def iso_utc(timestamp: str) -> Column:
    """Format the timestamp as ISO 8601 with microseconds and offset, e.g. 2025-09-01T08:00:00.000000+00:00."""
    micros = f"pmod(unix_micros({timestamp}), {DAY * 1_000_000})"
    return expr(
        f"""concat({_utc_date_sql(timestamp)}, 'T', lpad({micros} div 3600000000, 2, '0'), ':',
                   lpad({micros} div 60000000 % 60, 2, '0'), ':', lpad({micros} div 1000000 % 60, 2, '0'), '.',
                   lpad({micros} % 1000000, 6, '0'), '+00:00')"""
    )


def add_seconds(timestamp: str, seconds: int) -> Column:
    return expr(f"timestamp_micros(unix_micros({timestamp}) + {seconds * 1_000_000})")


def micros_between(start: str, end: str) -> Column:
    return expr(f"unix_micros({end}) - unix_micros({start})")


def in_range(timestamp: str, start_micros: int, end_micros: int) -> Column:
    """Check whether the timestamp is in [start, end), in a form that supports predicate pushdown."""
    return expr(
        f"{timestamp} >= timestamp_micros({start_micros}) AND {timestamp} < timestamp_micros({end_micros})"
    )


def _period_number_sql(timestamp: str, seconds: int) -> str:
    micros = f"unix_micros({timestamp})"
    period_micros = seconds * 1_000_000
    return f"(({micros} - pmod({micros}, {period_micros})) div {period_micros})"


def _utc_date_sql(timestamp: str) -> str:
    return f"date_from_unix_date({_period_number_sql(timestamp, DAY)})"

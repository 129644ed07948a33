"""Collect job metrics during table writes, without an extra pass over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr


class Counters:
    """Metrics for a single job run, backed by Spark observations."""

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def watch(self, rows: DataFrame, /, **aggregates: str) -> DataFrame:
        """Return `rows` with an observation attached that computes the given SQL aggregates.

        Write the result next: filters are fine, but there must be no shuffle in between. In the write stage, Spark
        takes each partition's metrics from only one successful task, so retried work is not double-counted.
        """
        self._observations.append(Observation())
        return rows.observe(
            self._observations[-1],
            *(expr(sql).alias(name) for name, sql in aggregates.items()),
        )

    def totals(self) -> dict[str, float]:
        """Return all metrics once the observed DataFrames have been written. Null aggregates default to 0."""
        return {
            name: value or 0
            for observation in self._observations
            for name, value in observation.get.items()
        }


def with_skipped_count(totals: dict[str, float]) -> dict[str, float]:
    """Add a `skipped` count of records that were `examined` but neither `rejected` nor `processed`."""
    return totals | {
        "skipped": totals["examined"] - totals["rejected"] - totals["processed"]
    }

"""Materialize intermediate tables in the session's shared folder so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tileloom.folders import RunFolder
from tileloom.session import get_shared_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet writers and readers buffer a whole row group in memory, and just a few rows of packed data can fill one.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that persists for the lifetime of the shared folder."""
    return _write(rows, RunFolder(get_shared_folder(rows.sparkSession), "table"))


class StagingArea:
    """Context manager for temporary staging tables, which are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, RunFolder] = {}

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame) -> DataFrame:
        folder = RunFolder(get_shared_folder(rows.sparkSession), "staging")
        table = _write(rows, folder)
        self._folders[table] = folder
        return table

    def keep_only(self, rows: DataFrame) -> DataFrame:
        """Stage a DataFrame, then delete all previously staged tables."""
        previous_tables = list(self._folders)
        table = self.keep(rows)
        self.release(*previous_tables)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given staging tables without waiting for the context to exit."""
        for table in tables:
            self._folders.pop(table).remove()


def _write(rows: DataFrame, target: RunFolder) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(target.folder.root)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.folder.root)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes. Spark otherwise retains the unused files until GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)

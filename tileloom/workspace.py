"""Output location for a job's files and tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tileloom.folders import Folder, RunFolder
from tileloom.session import get_shared_folder
from tileloom.settings import DEFAULT_LAYOUT, StoreLayout
from tileloom.sinks.table import Table
from tileloom.store import Store


class Workspace:
    """An output root that holds images and metadata records at their store paths, and tables under `/tables`.

    If `output_root` is omitted, a new folder is created in the session's shared folder. Pass the same root
    again to resume or rerun a job.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_root: str | None = None,
        layout: StoreLayout = DEFAULT_LAYOUT,
    ):
        self.spark, self.log_dir = spark, layout.log_dir
        self.folder = (
            Folder(spark, output_root)
            if output_root
            else RunFolder(get_shared_folder(spark), "output").folder
        )
        self._tables: dict[str, Table] = {}

    @cached_property
    def store(self) -> Store:
        """The store that tasks use to read and write individual files under the output root. Calls are logged."""
        return replace(
            self.folder.as_store(),
            log_dir=self.log_dir,
            user=self.spark.sparkContext.sparkUser(),
        )

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(self.spark, self.folder.below(f"/tables/{name}"))
        return self._tables[name]

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return self.folder.uri(f"/checkpoints/{name}")

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named table with `df` and return the data read back from it."""
        self.table(name).replace(df, partition_by)
        return self.table(name).read()

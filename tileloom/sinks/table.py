"""Output tables with atomic commits.

Spark writes each change to a new folder, and a small commit file then adds that folder to the
table. A job that fails midway therefore leaves the previous version readable, and an upsert writes
only the changed rows. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from tileloom.folders import Folder, RunFolder

# Boolean tombstone column: flags the rows of an upsert whose keys are deleted from the table.
DELETED_COLUMN = "_deleted"

# Upserts are compacted into one folder at this version and again each time the version doubles, so the amortized
# rewrite cost per commit does not grow with the table.
COMPACTION_THRESHOLD = 32

# Pixel data does not benefit from dictionary encoding or statistics, and a few rows are enough to fill a page.
WRITE_OPTIONS = {
    "parquet": {
        "parquet.enable.dictionary#pixels": "false",
        "parquet.column.statistics.enabled#pixels": "false",
        "parquet.page.size.row.check.min": "1",
    },
    "json": {"ignoreNullFields": "false"},
}


@dataclass(frozen=True)
class _Commit:
    version: int
    folder: str
    replaces: bool
    mark: int | None
    keys: list[str]
    file_format: str
    schema: dict


class Table:
    """A table of Parquet or JSON Lines files that supports `replace`, `append` and `upsert`.

    A write may carry a `mark`, a monotonically increasing number such as a streaming batch ID. A write
    at or below the table's high-water mark is skipped, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self.spark = spark
        self.folder = folder
        self._known_version = 0
        self._commits: dict[int, _Commit] = {}
        self._own_folders: dict[int, RunFolder] = {}

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table has never been written."""
        while self.folder.exists(_commit_path(self._known_version + 1)):
            step = 1
            while self.folder.exists(_commit_path(self._known_version + 2 * step)):
                step *= 2
            self._known_version += step
        return self._known_version

    @property
    def mark(self) -> int | None:
        version = self.version
        return self._commit(version).mark if version else None

    def has_reached(self, mark: int | None) -> bool:
        return (
            mark is not None
            and (current_mark := self.mark) is not None
            and current_mark >= mark
        )

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), mark: int | None = None
    ) -> None:
        """Overwrite the table with `rows`."""
        if not self.has_reached(mark):
            self._write(rows, replaces=True, mark=mark, partition_by=partition_by)

    def append(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        mark: int | None = None,
        **options: Any,
    ) -> None:
        """Append rows. `options` accepts `file_format` and DataFrameWriter options."""
        if not self.has_reached(mark):
            self._write(
                rows, replaces=False, mark=mark, partition_by=partition_by, **options
            )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], mark: int | None = None
    ) -> None:
        """Insert, update or delete one row per key."""
        if self.has_reached(mark):
            return
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, lit(False))
        self._write(rows, replaces=False, mark=mark, keys=keys)
        if (
            version := self.version
        ) >= COMPACTION_THRESHOLD and version.bit_count() == 1:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later commits are not visible in it."""
        commits = self._live_commits(self.version)
        if not commits:
            raise FileNotFoundError(f"no table at {self.folder.root}")
        df, keys = self._scan(commits), commits[-1].keys
        if keys and len(commits) > 1:
            dedup_window = Window.partitionBy(*keys).orderBy(desc("commit"))
            df = df.withColumn("_age", row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        if keys:
            df = df.filter(f"{DELETED_COLUMN} IS NOT TRUE")
        return df.drop("commit", "_age", DELETED_COLUMN)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `template_df` if there are no commits."""
        return self.read() if self.version else template_df.filter("false")

    def appended_since(self, version: int) -> DataFrame:
        """Return the rows appended after the given version."""
        commits = [
            self._commit(commit_version)
            for commit_version in range(version + 1, self.version + 1)
        ]
        return self._scan(commits).drop("commit")

    def superseded_folders(self) -> list[str]:
        """Return the URIs of commit folders that still exist but are not referenced by the current version."""
        live_commits = self._live_commits(self.version)
        paths = [
            f"/{self._commit(version).folder}"
            for version in range(1, live_commits[0].version if live_commits else 0)
        ]
        return [self.folder.uri(path) for path in paths if self.folder.exists(path)]

    def drop_superseded(self, version: int | None = None) -> None:
        """Delete the folders written by this instance that are superseded as of `version` (default: current)."""
        commits = self._live_commits(self.version if version is None else version)
        for stale_version in [
            v for v in self._own_folders if commits and v < commits[0].version
        ]:
            self._own_folders.pop(stale_version).remove()

    def _write(
        self,
        rows: DataFrame,
        replaces: bool,
        mark: int | None,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: Any,
    ) -> None:
        version = self.version + 1
        data_dir = RunFolder(self.folder, f"commit={version:010d}")
        writer = rows.write.format(file_format).options(
            **WRITE_OPTIONS[file_format], **options
        )
        writer.partitionBy(*partition_by).save(data_dir.folder.root)
        mark = self.mark if mark is None else mark
        schema = rows.schema.jsonValue()
        commit = _Commit(
            version, data_dir.name, replaces, mark, list(keys), file_format, schema
        )
        self.folder.create(_commit_path(version), json.dumps(asdict(commit)).encode())
        self._commits[version], self._own_folders[version] = commit, data_dir
        # Retain the previous version for in-flight readers.
        if version > 1 and self._commit(version - 1).replaces:
            self.drop_superseded(version - 1)

    def _commit(self, version: int) -> _Commit:
        if version not in self._commits:
            self._commits[version] = _Commit(
                **json.loads(self.folder.read_text(_commit_path(version)))
            )
        return self._commits[version]

    def _live_commits(self, version: int) -> list[_Commit]:
        """Return the commits from the last full overwrite through `version`, inclusive and oldest first."""
        commits = []
        for commit_version in range(version, 0, -1):
            commits.append(self._commit(commit_version))
            if commits[-1].replaces:
                break
        return commits[::-1]

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType.fromJson(commits[-1].schema).add("commit", "string")
        reader = (
            self.spark.read.format(commits[-1].file_format)
            .schema(schema)
            .option("basePath", self.folder.root)
        )
        df = reader.load([self.folder.uri(f"/{commit.folder}") for commit in commits])
        return df.selectExpr(*[f"`{name}`" for name in schema.names])


def _commit_path(version: int) -> str:
    return f"/_commits/{version:010d}.json"

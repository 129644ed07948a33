"""Staging folders that deliver stored rows to a stream exactly once."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, isnull, lit, xxhash64

from tileloom.folders import RunFolder
from tileloom.operators.rows import broadcast_if_small, first_row_per_key
from tileloom.session import SMALL_ROW_GROUPS, checkpoint
from tileloom.sources.tables import SCHEMAS, stream_table
from tileloom.workspace import Workspace


class Inbox:
    """A staging folder for the rows of one table that have been delivered to a service.

    Progress is derived from the folder's contents. Rows are identified by a hash of their values, so delivery is
    unaffected by late arrivals, ordering ties, or how the source table's files were appended or rewritten.
    """

    def __init__(self, workspace: Workspace, service: str, table: str) -> None:
        self.spark, self.table = workspace.spark, table
        self.folder = workspace.folder.below(f"/tables/inbox/{service}/{table}")

    def undelivered(self, rows: DataFrame, count_copies: bool = True) -> DataFrame:
        """Return the rows not yet in the inbox. With `count_copies`, include new duplicates of delivered rows."""
        if not self.folder.exists("/"):
            return rows
        hash_inputs = [*rows.columns, *map(isnull, rows.columns)]
        row_hash = array(xxhash64(*hash_inputs), xxhash64(lit(1), *hash_inputs)).alias(
            "identity"
        )
        hashed_dfs = [
            df.select(row_hash, lit(df is rows).alias("due"))
            for df in (rows, self._read())
        ]
        counts = hashed_dfs[0].union(hashed_dfs[1]).groupBy("identity")
        counts = counts.agg(
            expr("count_if(due) AS due"), expr("count_if(NOT due) AS delivered")
        )
        pending = checkpoint(
            counts.filter("due > delivered" if count_copies else "delivered = 0")
        )
        matched = first_row_per_key(
            rows.select("*", row_hash).join(broadcast_if_small(pending), "identity"),
            ["identity"],
        )
        return matched.withColumn(
            "copy", expr("explode(sequence(delivered + 1, due))")
        ).select(rows.columns)

    def deliver(
        self, rows: DataFrame, min_files: int = 1, even_none: bool = False
    ) -> None:
        """Append rows in at least `min_files` files, given enough rows. `even_none` writes a batch even if empty."""
        row_count = rows.count()
        if row_count or even_none or not self.folder.exists("/"):
            writer = rows.write.options(
                maxRecordsPerFile=ceil(row_count / min_files), **SMALL_ROW_GROUPS
            )
            writer.parquet(RunFolder(self.folder, "delivery").folder.root)

    def stream(self, num_batches: int | None = None) -> DataFrame:
        """Stream the inbox, optionally limiting each micro-batch to `1 / num_batches` of the current files."""
        files_per_batch = num_batches and ceil(
            len(self._read().inputFiles()) / num_batches
        )
        return stream_table(self.spark, self.folder.root, self.table, files_per_batch)

    def _read(self) -> DataFrame:
        return (
            self.spark.read.schema(SCHEMAS[self.table])
            .option("recursiveFileLookup", True)
            .parquet(self.folder.root)
        )

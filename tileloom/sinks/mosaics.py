"""Named mosaic versions, stored as Spark bucketed tables.

All versions in a workspace are bucketed by block key with the same bucket count. A given block is therefore in
the same bucket in every version, and joins on the block key do not shuffle pixel data.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tileloom.folders import RunFolder
from tileloom.operators.mosaics import BLOCK_KEY
from tileloom.session import single_row_df, shuffle_partitions
from tileloom.sinks.table import WRITE_OPTIONS
from tileloom.workspace import Workspace


class MosaicVersions:
    """Read and write mosaic versions. The first write fixes the bucket count at the session's shuffle partitions."""

    def __init__(self, workspace: Workspace) -> None:
        self.spark = workspace.spark
        self._list = workspace.table("mosaic_versions")
        self._folder = workspace.folder.below("/tables/mosaics")
        self._places = workspace.table("mosaic_map_tags")

    @cached_property
    def buckets(self) -> int:
        return (
            self._list.read().first()["buckets"]
            if self._list.version
            else shuffle_partitions(self.spark)
        )

    def write(
        self, name: str, blocks_df: DataFrame, hashed_into: int | None = None
    ) -> DataFrame:
        """Atomically create or overwrite the named version, and return the stored blocks.

        `blocks_df` has `BLOCK_KEY`, `height`, `width`, `pixels`, `mosaic_height` and `mosaic_width`. If it is already
        hash-partitioned by that key, pass its partition count as `hashed_into`: the shuffle is skipped when it
        matches the bucket count.
        """
        if hashed_into != self.buckets:
            blocks_df = blocks_df.repartition(self.buckets, *BLOCK_KEY)
        data_dir = RunFolder(self._folder, "version")
        table_name = _unique_table_name()
        writer = (
            blocks_df.write.format("parquet")
            .options(**WRITE_OPTIONS["parquet"])
            .bucketBy(self.buckets, *BLOCK_KEY)
        )
        writer.sortBy(*BLOCK_KEY).saveAsTable(table_name, path=data_dir.folder.root)
        stored_df = self._detached(table_name)
        entry_df = single_row_df(
            self.spark,
            name=name,
            folder=data_dir.name,
            buckets=self.buckets,
            columns=stored_df.schema.toDDL(),
        )
        self._list.upsert(entry_df, ["name"])
        return stored_df

    def read(self, name: str) -> DataFrame:
        """Read the named version as a bucketed table, regardless of which session wrote it."""
        entry = (
            self._list.version and self._list.read().filter(col("name") == name).first()
        )
        if not entry:
            raise LookupError(f"no version of the mosaics is named {name!r}")
        table_name = _unique_table_name()
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({entry["columns"]}) USING parquet
                CLUSTERED BY ({", ".join(BLOCK_KEY)}) INTO {entry["buckets"]} BUCKETS LOCATION {{folder}}""",
            folder=self._folder.uri(f"/{entry['folder']}"),
        )
        return self._detached(table_name)

    def place_on_map(self, mosaics_df: DataFrame) -> None:
        """Upsert the georeferencing tags (`map_tags`) for each `mosaic_id`."""
        self._places.upsert(mosaics_df.select("mosaic_id", "map_tags"), ["mosaic_id"])

    def map_tags(self) -> DataFrame:
        return self._places.read_or_empty(
            single_row_df(self.spark, mosaic_id=0, map_tags="")
        )

    def _detached(self, table_name: str) -> DataFrame:
        """Load an external table, then drop it from the catalog. Its data files are left intact."""
        df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return df


def _unique_table_name() -> str:
    return f"tileloom_mosaics_{uuid.uuid4().hex}"

"""Spark session utilities, including shared storage and shipping this package to the executors."""

from __future__ import annotations

import io
import os
import re
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tileloom.folders import Folder, RunFolder
from tileloom.store import Store

# Rows hold entire tiles and files, so batches must be much smaller than Spark's defaults.
RECOMMENDED_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.inMemoryColumnarStorage.batchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.worker.reuse": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Parquet options that let many tasks read one file in parallel. A few large rows are enough to fill a row group.
SMALL_ROW_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs produce the same results on any other session."""
    builder = SparkSession.builder.appName("tileloom").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir("file:" + tempfile.mkdtemp(prefix="tileloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession, batch_bytes: int) -> None:
    """Limit Arrow batches sent to Python workers to about `batch_bytes`, unless the session already has a limit.

    By default a batch grows with its partition up to 64 MB, and each worker holds several times that off-heap.
    The setting is not restored afterwards, because Spark only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, batch_bytes)


def single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame without using a Python worker. Integers are cast to BIGINT."""
    literals = [
        lit(value).cast("bigint") if type(value) is int else lit(value)
        for value in values.values()
    ]
    return spark.range(1, numPartitions=1).select(literals).toDF(*values)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession).root)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Store]:
    """Create a shared folder for temporary files and delete it on exit."""
    scratch = RunFolder(get_shared_folder(spark), "scratch")
    try:
        yield scratch.folder.as_store()
    finally:
        scratch.remove()


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a shared staging table, deleted on exit. `spark` is the session that reads it back."""
    spark = spark or rows.sparkSession
    staging_dir = RunFolder(get_shared_folder(spark), "staged")
    try:
        rows.write.options(**SMALL_ROW_GROUPS).parquet(staging_dir.folder.root)
        yield spark.read.schema(rows.schema).parquet(staging_dir.folder.root)
    finally:
        staging_dir.remove()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Spark's Python workers, once per Spark context."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    if sc in _contexts_with_package:
        return
    # Spark pre-initializes stateful processors in a driver-side worker, which does not receive the shipped files.
    python_paths = sc.environment.get("PYTHONPATH"), str(package_dir.parent)
    sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
    if package_dir.is_dir():
        _ship_as_archive(spark, package_dir)
    _contexts_with_package.add(sc)


def _ship_as_archive(spark: SparkSession, package_dir: Path) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in [*package_dir.rglob("*.py"), *package_dir.rglob("*.json")]:
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    shared_folder = get_shared_folder(spark)
    archive_path = f"/{package_dir.name}-{uuid.uuid4().hex[:16]}.zip"
    shared_folder.create(archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(shared_folder.uri(archive_path))

"""Stage pretrained models from the `model_files` table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tileloom.folders import RunFolder
from tileloom.session import get_shared_folder
from tileloom.sinks.files import write_files
from tileloom.sources.tables import read_table


def stage_network_file(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write a model to a file that all executors can read and return its URI. Unknown names raise `LookupError`."""
    store = RunFolder(get_shared_folder(spark), "network").folder.as_store()
    path = "/network.onnx"
    model = read_table(spark, data_dir, "model_files").filter(col("model_name") == name)
    write_results = write_files(
        model.select("content", lit(path).alias("path")), store, {"path": "content"}
    )
    row_count, error = write_results.agg(count("*"), F.max("store_error")).first()
    if error:
        raise OSError(error)
    if not row_count:
        raise LookupError(f"model_files has no network named {name!r}")
    return store.uri(path)

"""Preprocess image files so that any task can open any of them without a join.

PNG and TIFF are decoded in the task that reads them. JPEG and a few rare PNG and TIFF variants are decoded in the
JVM by Spark's image data source. That source only reads files, so they are staged in a scratch directory, then
loaded in batches because Spark collects the file listing on the driver. The raw samples are cached in the same
directory, lightly compressed and keyed by the original file's hash, so no image is encoded or decoded twice.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    substring_index,
    xxhash64,
)

from tileloom.folders import Folder
from tileloom.kernels import jpeg, raster
from tileloom.kernels.decoding import prepare_for_image_source, is_decodable, open_image
from tileloom.operators.rows import Row, map_rows
from tileloom.session import checkpoint
from tileloom.store import Store

# Maximum files per staging directory (a lot), and the file count at which a decode batch (a wave) of lots is full.
LOT_FILES, WAVE_FILES = 1000, 100_000

_BAND_ROWS = 256
_SHAPE_HEADER = struct.Struct("<II")


def inspect_files(
    files: DataFrame, scratch: Store, predicate: str = "true", verified: str = "false"
) -> DataFrame:
    """Prepare files matching `predicate` for `open_inspected`. Return all rows, checkpointed, without `content`.

    `corrupt` flags matching files known to be undecodable. Detection is only guaranteed where `verified` is true.
    """
    candidates = files.withColumns(
        {"content": expr(f"if({predicate}, content, NULL)"), "verify": expr(verified)}
    )
    extra_schema = "staged STRING, lot STRING, corrupt BOOLEAN"
    inspected = checkpoint(
        map_rows(
            candidates,
            partial(_stage_files, scratch=scratch),
            extra_schema,
            ["content", "verify"],
        )
    )
    if not Folder(files.sparkSession, scratch.root).exists("/encoded"):
        return inspected.drop("staged", "lot")

    failed = inspected.selectExpr("staged AS failed").filter("false")
    for staging_dirs in _iter_decode_batches(inspected):
        failed = checkpoint(
            failed.union(_decode(files.sparkSession, staging_dirs, scratch))
        )
    # Give unstaged files non-matching, well-distributed join keys to avoid skew on null.
    join_key = coalesce("staged", F.hash(*inspected.columns).cast("string"))
    joined = inspected.join(failed.distinct(), join_key == col("failed"), "left")
    return joined.withColumn("corrupt", expr("corrupt OR failed IS NOT NULL")).drop(
        "staged", "lot", "failed"
    )


def open_inspected(content: bytes, scratch: Store) -> Iterable[np.ndarray] | None:
    """Return the image as full-width RGB bands from top to bottom, or None if it cannot be fully decoded."""
    if prepare_for_image_source(content) is None:
        return open_image(content)
    compressed = scratch.read_if_present(f"/decoded/{_content_hash(content)}")
    return None if compressed is None else _decompress_bands(compressed)


def _stage_files(files: Iterator[Row], scratch: Store) -> Iterator[Row]:
    attempt_id, staged_count = uuid.uuid4().hex, 0
    for file in files:
        content, file["corrupt"] = file["content"], False
        if content is not None and (prepared := prepare_for_image_source(content)):
            file.update(
                staged=_content_hash(content),
                lot=f"/encoded/{attempt_id}-{staged_count // LOT_FILES}",
            )
            staged_count += 1
            scratch.write(f"{file['lot']}/{file['staged']}.plain", [prepared])
            if prepared.startswith(jpeg.SIGNATURE):
                scratch.write(
                    f"{file['lot']}/{file['staged']}.filled",
                    [jpeg.pad_last_scan(prepared)],
                )
        elif content is not None and file["verify"]:
            file["corrupt"] = not is_decodable(content)
        yield file


def _iter_decode_batches(inspected: DataFrame) -> Iterator[list[str]]:
    batch, batch_file_count = [], 0
    for staging_dir, count in (
        inspected.filter("lot IS NOT NULL").groupBy("lot").count().toLocalIterator()
    ):
        batch.append(staging_dir)
        batch_file_count += count
        if batch_file_count >= WAVE_FILES:
            yield batch
            batch, batch_file_count = [], 0
    if batch:
        yield batch


def _decode(spark: SparkSession, lots: list[str], scratch: Store) -> DataFrame:
    """Decode one batch of staging directories and return the names of undecodable files in `failed`.

    The decoder silently pads truncated JPEGs, so truncation is detected by checking whether a copy with appended
    padding decodes differently. The copies' checksums are broadcast, at most one per file in the batch.
    """

    def read_images(extension: str) -> DataFrame:
        reader = spark.read.format("image").options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
        )
        name = substring_index(substring_index("image.origin", "/", -1), ".", 1)
        return reader.load([scratch.uri(staging_dir) for staging_dir in lots]).select(
            name.alias("name"), "image.*"
        )

    padded_checksums = (
        read_images("filled")
        .groupBy("name")
        .agg(F.min(xxhash64("data")).alias("filled"))
    )
    decoded = read_images("plain").join(broadcast(padded_checksums), "name", "left")
    decoded = decoded.withColumn(
        "whole", expr("width > 0 AND nvl(filled = xxhash64(data), true)")
    )
    return map_rows(
        decoded,
        partial(_write_decoded_images, scratch=scratch),
        "failed STRING",
        decoded.columns,
    )


def _write_decoded_images(images: Iterator[Row], scratch: Store) -> Iterator[Row]:
    for image in images:
        if image["whole"]:
            # Spark's image data source returns greyscale, BGR or BGRA.
            samples = raster.as_image(
                image["data"], image["width"], image["nChannels"]
            )[:, :, 2::-1]
            scratch.write(f"/decoded/{image['name']}", _compress_samples(samples))
        else:
            yield {"failed": image["name"]}


def _compress_samples(samples: np.ndarray) -> Iterator[bytes]:
    bands = (
        raster.to_bytes(samples[top : top + _BAND_ROWS])
        for top in range(0, len(samples), _BAND_ROWS)
    )
    compress = partial(pa.Codec("zstd", 1).compress, asbytes=True)
    return map(compress, chain([_SHAPE_HEADER.pack(*samples.shape[1:])], bands))


def _decompress_bands(compressed: bytes) -> Iterator[np.ndarray]:
    stream = pa.CompressedInputStream(pa.BufferReader(compressed), "zstd")
    width, channels = _SHAPE_HEADER.unpack(stream.read(_SHAPE_HEADER.size))
    while band := stream.read(_BAND_ROWS * width * channels):
        yield raster.to_rgb(raster.as_image(band, width, channels))


def _content_hash(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()

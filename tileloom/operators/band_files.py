"""Write and decode amplitude bands as 16-bit greyscale PNG and TIFF files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, explode, expr, lit

from tileloom.kernels import png, raster, tiff
from tileloom.kernels.decoding import DECODE_ERRORS, iter_sample_bands
from tileloom.operators.bands import BAND_KEY, stretch_contrast
from tileloom.operators.pictures import with_headers
from tileloom.operators.rows import Row, map_groups, map_rows, first_row_per_key
from tileloom.session import ship_package
from tileloom.store import Store, describe_error

_WRITERS = {
    "PNG": ("png", partial(png.encode, bits=16)),
    "TIFF": ("tif", tiff.encode_grey16),
}
_MAX_NAME_LENGTH = 120


def write_band_files(scan_lines: DataFrame, store: Store, folder: str) -> DataFrame:
    """Write a PNG and a TIFF for each non-empty band and return each file's `container`, size and `path`.

    Files are written sequentially, so each one streams through a single task in scan line order. Lines are first
    packed to two bytes per sample and deduplicated. The files are written every time the result is evaluated.
    """
    ship_package(scan_lines.sparkSession)
    sizes = scan_lines.groupBy(*BAND_KEY).agg(
        expr("max(y) + 1 AS height"), F.max(array_size("samples")).alias("width")
    )
    line_column = arrow_udf(_pack_samples, "BINARY")("samples").alias("line")
    packed_lines = scan_lines.filter("size(samples) > 0").select(
        *BAND_KEY, "y", line_column
    )
    rows = first_row_per_key(packed_lines, [*BAND_KEY, "y"]).unionByName(
        sizes.filter("width > 0"), allowMissingColumns=True
    )
    rows = rows.withColumn("container", explode(lit(list(_WRITERS))))
    write_fn = partial(_write, store=store, folder=folder)
    added_schema = "path STRING, size_bytes BIGINT"
    return map_groups(
        rows, [*BAND_KEY, "container"], ["y"], write_fn, added_schema, ["y", "line"]
    )


def decode_band_files(
    files: DataFrame, black_point: int, white_point: int
) -> DataFrame:
    """Decode each file's `content` into contrast-stretched RGB `pixels`, one row per strip starting at line `y`.

    A file's last row holds either the image totals or a failure `reason`, in which case its other rows must
    be discarded.
    """
    if white_point <= black_point:
        raise ValueError("white must be a higher amplitude than black")

    def decode_partition(partition: Iterator[Row]) -> Iterator[Row]:
        for file in partition:
            try:
                yield from _decode_file_parts(file, black_point, white_point)
            except DECODE_ERRORS as error:
                yield file | {"reason": describe_error(error)}

    added_schema = "y INT, pixels BINARY, amplitude_sum BIGINT, max_amplitude INT, sha256 STRING, reason STRING"
    return map_rows(
        with_headers(files).drop("colour_mode", "georeferenced"),
        decode_partition,
        added_schema,
        ["content"],
    )


def _pack_samples(samples: pa.Array) -> pa.Array:
    amplitudes = samples.flatten().fill_null(0).to_numpy().clip(0, 65535).astype("<u2")
    offsets = np.concatenate(
        [[0], 2 * samples.value_lengths().to_numpy().cumsum()]
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(samples),
        [None, pa.py_buffer(offsets), pa.py_buffer(amplitudes)],
    )


def _write(rows: Iterator[Row], store: Store, folder: str) -> Iterator[Row]:
    """Write one band file. The row holding the band's dimensions has a null `y`, so it sorts first."""
    band = next(rows)
    (extension, encode), size = _WRITERS[band["container"]], (
        band["height"],
        band["width"],
    )
    scan_lines = (
        (row["y"], 0, np.frombuffer(row["line"], np.uint8).reshape(1, -1, 2))
        for row in rows
    )
    amplitudes = (
        byte_pairs.view("<u2") for byte_pairs in raster.bands(scan_lines, (*size, 2))
    )
    path = f"{folder}/{_build_file_name(band['scene_name'], band['band'])}.{extension}"
    yield band | {
        "path": path,
        "size_bytes": store.write(path, encode(amplitudes, (*size, 1))),
    }


def _build_file_name(scene_name: str, band: str) -> str:
    """Build a safe file name from arbitrary names, with a hash prefix to avoid collisions after truncation."""
    name = f"{quote(scene_name, safe='')}+{quote(band, safe='')}"
    digest = hashlib.sha256(name.encode()).hexdigest()
    return f"{digest[0]}/{digest[1:17]}_{name[:_MAX_NAME_LENGTH].replace('%', '-')}"


def _decode_file_parts(file: Row, black_point: int, white_point: int) -> Iterator[Row]:
    digest = hashlib.sha256()
    y = 0
    amplitude_sum = 0
    max_amplitude = 0
    part = None
    for band in iter_sample_bands(file["content"]):
        if band.dtype != np.uint16 or band.shape[2] != 1:
            raise ValueError("not a 16-bit grey picture")
        if part:
            yield part
        part = file | {
            "y": y,
            "pixels": stretch_contrast(band, black_point, white_point)
            .repeat(3, axis=2)
            .tobytes(),
        }
        digest.update(part["pixels"])
        y = y + len(band)
        amplitude_sum = amplitude_sum + raster.sample_sum(band)
        max_amplitude = max(max_amplitude, int(band.max()))
    if not part:
        raise ValueError("the picture has no pixels")
    yield part | {
        "amplitude_sum": amplitude_sum,
        "max_amplitude": max_amplitude,
        "sha256": digest.hexdigest(),
    }

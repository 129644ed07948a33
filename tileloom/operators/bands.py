"""Render radar amplitude bands, stored one scan line per row, as greyscale images."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit

from tileloom.functions.pixels import stack_grey_rows
from tileloom.operators.pictures import assemble_pictures
from tileloom.session import ship_package
from tileloom.store import Store

BAND_KEY = ["scene_name", "band"]

# Default black point and white point amplitudes for the contrast stretch.
BLACK, WHITE = 0, 1000

STRIP_LINES = 128


def stretch_contrast(
    amplitudes: np.ndarray, black_point: int, white_point: int
) -> np.ndarray:
    """Linearly map amplitudes between the black and white points to 0..255, rounding half up."""
    shifted = amplitudes.astype(np.int64).clip(black_point, white_point) - black_point
    return (
        (510 * shifted + white_point - black_point) // (2 * (white_point - black_point))
    ).astype(np.uint8)


def render_strips(
    scan_lines: DataFrame, black_point: int = BLACK, white_point: int = WHITE
) -> DataFrame:
    """Render scan lines into greyscale strips of up to `STRIP_LINES` lines.

    Each strip has `y`, `height`, `width`, `pixels`, `grey_sum` and `white_pixels`. Lines are reduced to one byte
    per sample and deduplicated before the shuffle. A strip is as wide as its longest line. A strip with only
    empty lines is kept with width 0, since it still counts towards the image height.
    """
    if white_point <= black_point:
        raise ValueError("white must be a higher amplitude than black")
    ship_package(scan_lines.sparkSession)

    @arrow_udf("STRUCT<bytes: BINARY, total: BIGINT, white: BIGINT>")
    def stretch(samples: pa.Array) -> pa.Array:
        grey = stretch_contrast(
            samples.flatten().fill_null(black_point).to_numpy(),
            black_point,
            white_point,
        )
        offsets = np.concatenate(
            [[0], samples.value_lengths().fill_null(0).to_numpy().cumsum()]
        ).astype(np.int32)
        line_bytes = pa.Array.from_buffers(
            pa.binary(), len(samples), [None, pa.py_buffer(offsets), pa.py_buffer(grey)]
        )
        sums = [
            np.diff(np.concatenate([[0], values.cumsum(dtype=np.int64)])[offsets])
            for values in (grey, grey == 255)
        ]
        return pa.StructArray.from_arrays(
            [line_bytes, *map(pa.array, sums)], ["bytes", "total", "white"]
        )

    return (
        scan_lines.select(*BAND_KEY, "y", stretch("samples").alias("grey"))
        .groupBy(*BAND_KEY, expr(f"y - y % {STRIP_LINES} AS top"))
        .agg(expr("map_from_entries(collect_set(struct(y, grey))) AS lines"))
        .selectExpr(
            *BAND_KEY,
            "top AS y",
            "array_max(map_keys(lines)) - top + 1 AS height",
            "array_max(transform(map_values(lines), line -> length(line.bytes))) AS width",
            "aggregate(map_values(lines), 0L, (sum, line) -> sum + line.total) AS grey_sum",
            "aggregate(map_values(lines), 0L, (sum, line) -> sum + line.white) AS white_pixels",
            "transform_values(lines, (row, line) -> line.bytes) AS pixels",
        )
        .withColumn("pixels", stack_grey_rows("pixels", "y", "height", "width"))
    )


def aggregate_band_totals(strips: DataFrame) -> DataFrame:
    """Aggregate strips into dimensions and pixel totals for each non-empty band."""
    return (
        strips.groupBy(*BAND_KEY)
        .agg(
            expr("max(y + height) AS height"),
            F.max("width").alias("width"),
            F.sum("grey_sum").alias("grey_sum"),
            F.sum("white_pixels").alias("white_pixels"),
        )
        .filter("width > 0")
    )


def assemble_band_images(strips: DataFrame, scratch: Store | None = None) -> DataFrame:
    """Assemble band images with `assemble_pictures`. `strips` is read twice, so it should be materialised."""
    sizes = aggregate_band_totals(strips).selectExpr(
        *BAND_KEY, "height AS picture_height", "width AS picture_width"
    )
    patches = (
        strips.filter("width > 0")
        .withColumn("x", lit(0))
        .join(sizes.hint("shuffle_hash"), BAND_KEY)
    )
    return assemble_pictures(patches, BAND_KEY, 1, scratch)

"""Validate, crop and pad RGB buffers, stored as three samples per pixel in row-major order from the top left."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tileloom.functions.sql import let


def is_complete(pixels: str, height: str, width: str) -> Column:
    """Check whether the buffer length exactly matches the declared dimensions. Never returns null."""
    return expr(is_complete_sql(pixels, height, width))


def is_complete_sql(pixels: str, height: str, width: str) -> str:
    length_matches = f"length({pixels}) = try_multiply(bigint({height}) * {width}, 3)"
    return f"({height} > 0 AND {width} > 0 AND {length_matches}) IS TRUE"


def crops(pixels: str, width: str, parts: str) -> Column:
    """Return one crop for each struct of `part_top`, `part_left`, `part_height` and `part_width` in `parts`."""
    return expr(crops_sql(pixels, width, parts))


def crops_sql(pixels: str, width: str, parts: str) -> str:
    start = f"(part.part_top * {width} + part.part_left) * 3 + 1"
    rows = _concat_rows_sql(
        "part.part_height",
        f"substring(bytes, {start} + line * {width} * 3, part.part_width * 3)",
    )
    crop = f"if(part.part_width = {width}, substring(bytes, {start}, part.part_height * {width} * 3), {rows})"
    return let("bytes", pixels, f"transform({parts}, part -> {crop})")


def padded(pixels: str, width: str, new_height: str, new_width: str) -> Column:
    """Pad the image with black on the bottom and right."""
    row_sql = f"rpad(substring(bytes, line * {width} * 3 + 1, {width} * 3), {new_width} * 3, X'00')"
    return expr(let("bytes", pixels, _concat_rows_sql(new_height, row_sql)))


def stack_grey_rows(rows_by_index: str, top: str, height: str, width: str) -> Column:
    """Build a greyscale image from a map of row index to bytes, padding missing or short rows with black."""
    row_sql = f"rpad(nvl(by_row[{top} + line], X''), {width}, X'00')"
    return expr(let("by_row", rows_by_index, _concat_rows_sql(height, row_sql)))


def _concat_rows_sql(num_rows: str, row_sql: str) -> str:
    """Build SQL that concatenates binary rows. Joining them as strings copies each once, without decoding."""
    return f"binary(array_join(transform(sequence(0, {num_rows} - 1), line -> string({row_sql})), ''))"

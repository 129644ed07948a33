"""Parse format, dimensions and colour mode from image file headers without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_extract

from tileloom.functions.sql import let
from tileloom.kernels import tiff

# Image format for each file extension; unknown extensions default to PNG.
FORMAT_BY_EXTENSION = {
    "jpg": "JPEG",
    "jpeg": "JPEG",
    "png": "PNG",
    "tif": "TIFF",
    "tiff": "TIFF",
    "bmp": "BMP",
}

# JPEG markers: frame headers (SOF), and the markers that no frame header can follow (EOI, SOS).
_FRAME_MARKERS = ", ".join(f"X'FFC{digit}'" for digit in "01235679ABDEF")
_FINAL_MARKERS = "X'FFD9', X'FFDA'"
_SEGMENTS_PER_STRIDE = 32


def picture_header(content: str) -> Column:
    """Parse the header into a struct of container, width, height, colour_mode and georeferenced.

    Returns null unless the content starts with a PNG, TIFF, JPEG or BMP header that includes the dimensions.
    """
    return expr(header_sql(content))


def header_sql(content: str) -> str:
    parsed = f"""
        CASE WHEN startswith(bytes, X'89504E470D0A1A0A') AND substring(bytes, 13, 4) = binary('IHDR') THEN {_png_header_sql()}
             WHEN substring(bytes, 1, 4) IN (X'49492A00', X'4D4D002A') THEN {_tiff_header_sql()}
             WHEN startswith(bytes, X'FFD8') THEN {_jpeg_header_sql()}
             WHEN startswith(bytes, binary('BM')) THEN {_bmp_header_sql()} END"""
    validated = let(
        "found", parsed, "if(found.width IS NULL OR found.height IS NULL, NULL, found)"
    )
    return let("bytes", content, validated)


def file_extension(path: str) -> Column:
    """Return the lowercase file extension, or an empty string if there is none. A leading dot does not count."""
    return lower(regexp_extract(path, r"[^/]\.([^./]*)\z", 1))


def named_format(extension: str) -> Column:
    cases = " ".join(
        f"WHEN '{ext}' THEN '{container}'"
        for ext, container in FORMAT_BY_EXTENSION.items()
    )
    return expr(f"CASE {extension} {cases} ELSE 'PNG' END")


def _read_uint_sql(offset: str | int, size: str | int, little_endian: str = "") -> str:
    """Build SQL that reads an unsigned integer at a zero-based offset, or null past the end of the file."""
    hex_digits = f"hex(substring(bytes, {offset} + 1, {size}))"
    if little_endian:
        swapped = f"reverse(regexp_replace({hex_digits}, '(.)(.)', '$2$1'))"
        hex_digits = (
            swapped
            if little_endian == "true"
            else f"if({little_endian}, {swapped}, {hex_digits})"
        )
    return f"if({offset} + {size} <= length(bytes), bigint(conv({hex_digits}, 16, 10)), NULL)"


def _header_struct_sql(
    container: str,
    width: str,
    height: str,
    colour_mode: str,
    georeferenced: str = "false",
) -> str:
    return f"""named_struct('container', '{container}', 'width', try_cast({width} AS INT),
                            'height', try_cast({height} AS INT), 'colour_mode', {colour_mode},
                            'georeferenced', {georeferenced})"""


def _png_header_sql() -> str:
    mode = f"""CASE {_read_uint_sql(25, 1)} WHEN 0 THEN 'L' WHEN 2 THEN 'RGB' WHEN 3 THEN 'P'
                                     WHEN 4 THEN 'LA' WHEN 6 THEN 'RGBA' END"""
    return _header_struct_sql("PNG", _read_uint_sql(16, 4), _read_uint_sql(20, 4), mode)


def _tiff_header_sql() -> str:
    """Build SQL that looks up the header tags in the first IFD. Each entry is 12 bytes and starts with its tag."""
    header_tags = (
        f"array({tiff.WIDTH}, {tiff.HEIGHT}, {tiff.PHOTOMETRIC}, {tiff.CHANNELS})"
    )
    entry_offset = "start + 12 * nullif(array_position(tags, tag), 0) - 10"
    value_size = f"CASE {_read_uint_sql('entry + 2', 2, 'little')} WHEN 1 THEN 1 WHEN 3 THEN 2 WHEN 4 THEN 4 END"
    value = let(
        "entry",
        entry_offset,
        let("size", value_size, _read_uint_sql("entry + 8", "size", "little")),
    )
    mode = "if(values[2] = 3, 'P', get(array('L', 'LA', 'RGB', 'RGBA'), least(nvl(values[3], 1), 5) - 1))"
    georeferenced = f"nvl(array_contains(tags, {tiff.PIXEL_SCALE}) AND array_contains(tags, {tiff.TIE_POINT}), false)"
    header = _header_struct_sql("TIFF", "values[0]", "values[1]", mode, georeferenced)
    entry_indices = (
        f"slice(sequence(0, {_read_uint_sql('start', 2, 'little')}), 2, 65535)"
    )
    tags = f"transform({entry_indices}, place -> {_read_uint_sql('start + 12 * place - 10', 2, 'little')})"
    parsed = let(
        "tags", tags, let("values", f"transform({header_tags}, tag -> {value})", header)
    )
    return let(
        "little",
        "startswith(bytes, X'49')",
        let("start", _read_uint_sql(4, 4, "little"), parsed),
    )


def _jpeg_header_sql() -> str:
    """Build SQL that scans JPEG segments until it reaches the frame header.

    SQL has no loop with an early exit, so the scan is a fold over batches of segments. There are enough
    batches for any file, and all but the first are normally no-ops.
    """

    def stop_condition_sql(offset: str) -> str:
        marker = f"substring(bytes, {offset} + 1, 2)"
        return f"({offset} IS NULL OR NOT startswith({marker}, X'FF') OR {marker} IN ({_FRAME_MARKERS}, {_FINAL_MARKERS}))"

    next_offset = f"""CASE WHEN {stop_condition_sql("at")} THEN at
                    WHEN substring(bytes, at + 2, 1) = X'FF' THEN at + 1
                    ELSE at + 2 + {_read_uint_sql("at + 2", 2)} END"""
    scan = f"aggregate(sequence(1, {_SEGMENTS_PER_STRIDE}), at, (at, segment) -> {next_offset})"
    for num_batches in (
        _SEGMENTS_PER_STRIDE,
        f"length(bytes) div {_SEGMENTS_PER_STRIDE**2} + 1",
    ):
        scan = f"aggregate(sequence(1, {num_batches}), at, (at, stride) -> if({stop_condition_sql('at')}, at, {scan}))"
    mode = (
        f"CASE {_read_uint_sql('frame + 9', 1)} WHEN 1 THEN 'L' WHEN 3 THEN 'RGB' END"
    )
    header = _header_struct_sql(
        "JPEG", _read_uint_sql("frame + 7", 2), _read_uint_sql("frame + 5", 2), mode
    )
    header_or_null = (
        f"if(substring(bytes, frame + 1, 2) IN ({_FRAME_MARKERS}), {header}, NULL)"
    )
    return let("frame", let("at", "2L", scan), header_or_null)


def _bmp_header_sql() -> str:
    """Build SQL that parses a BMP header.

    The 12-byte header stores 16-bit dimensions. In later versions, a negative height means top-down row order.
    """
    signed_height = _read_uint_sql("18 + side", "side", "true")
    height = let("rows", signed_height, "least(rows, 4294967296 - rows)")
    bit_depth = _read_uint_sql("20 + 2 * side", 2, "true")
    mode = let(
        "bits",
        bit_depth,
        "CASE WHEN bits <= 8 THEN 'P' WHEN bits < 32 THEN 'RGB' WHEN bits = 32 THEN 'RGBA' END",
    )
    field_size = let(
        "kind",
        _read_uint_sql(14, 4, "true"),
        "CASE WHEN kind = 12 THEN 2 WHEN kind BETWEEN 40 AND 124 THEN 4 END",
    )
    return let(
        "side",
        field_size,
        _header_struct_sql("BMP", _read_uint_sql(18, "side", "true"), height, mode),
    )

"""Synthetic test images and minimal encoders implemented independently of the library."""

from __future__ import annotations

import struct
import zlib

import numpy as np

GEO_TAGS = {
    33550: ("d", [10.0, 20.0, 0.0]),
    33922: ("d", [2.0, 3.0, 0.0, 500000.5, 7000000.25, 0.0]),
    34735: ("H", [1, 1, 0, 2, 1024, 0, 1, 1, 3072, 0, 1, 32633]),
}


def make_test_image(
    height: int, width: int, seed: int = 0, channels: int = 3
) -> np.ndarray:
    """Generate colour patches with a horizontal gradient, uniform noise and sparse white pixels."""
    rng = np.random.default_rng(seed)
    patches = rng.integers(30, 200, (height // 11 + 1, width // 13 + 1, channels))
    image = (
        patches.repeat(11, axis=0).repeat(13, axis=1)[:height, :width]
        + np.arange(width)[:, None] % 50
    )
    image = image + rng.integers(-6, 7, image.shape)
    image[rng.random((height, width)) < 0.01] = 255
    return image.clip(0, 255).astype(np.uint8)


def png_file(
    image: np.ndarray,
    filters: tuple[int, ...] = (0,),
    palette: np.ndarray | None = None,
    bits: int = 8,
) -> bytes:
    """Encode a PNG with two IDAT chunks, cycling through `filters` by scanline. Each array channel holds one byte."""
    height, width, channels = image.shape
    padded = np.pad(image.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    paeth_index = np.argmin(
        [
            abs(left + up - upper_left - neighbour)
            for neighbour in (left, up, upper_left)
        ],
        axis=0,
    )
    predictors = [
        0 * left,
        left,
        up,
        (left + up) // 2,
        np.choose(paeth_index, [left, up, upper_left]),
    ]
    row_filters = [filters[y % len(filters)] for y in range(height)]
    scanlines = [
        bytes([f]) + (image[y] - predictors[f][y]).astype(np.uint8).tobytes()
        for y, f in enumerate(row_filters)
    ]
    data = zlib.compress(b"".join(scanlines))
    colour_type = (
        {1: 0, 2: 4, 3: 2, 4: 6}[channels * 8 // bits] if palette is None else 3
    )
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, bits, colour_type, 0, 0, 0))
    ]
    chunks += [] if palette is None else [(b"PLTE", palette.tobytes())]
    chunks += [(b"IDAT", data[:20]), (b"IDAT", data[20:]), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + tag
        + body
        + struct.pack(">I", zlib.crc32(tag + body))
        for tag, body in chunks
    )


def tiff_file(
    image: np.ndarray,
    order: str = "<",
    deflate: bool = False,
    extra: dict | None = None,
    tiled: bool = False,
) -> bytes:
    """Encode a TIFF with 24-row strips or 16x16 tiles. The IFD comes first so a truncated file keeps its header."""
    height, width, channels = image.shape
    strips = [image[top : top + 24].tobytes() for top in range(0, height, 24)]
    if tiled:
        padded = np.pad(image, ((0, 15), (0, 15), (0, 0)))
        strips = [
            padded[y : y + 16, x : x + 16].tobytes()
            for y in range(0, height, 16)
            for x in range(0, width, 16)
        ]
    strips = [zlib.compress(strip) for strip in strips] if deflate else strips
    data_offset = 2048 + 8 * len(strips)
    tags = {
        256: ("H", [width]),
        257: ("I", [height]),
        258: ("H", [8 * image.itemsize] * channels),
        259: ("H", [8 if deflate else 1]),
        262: ("H", [2 if channels >= 3 else 1]),
        273: (
            "I",
            [
                data_offset + sum(map(len, strips[:strip]))
                for strip in range(len(strips))
            ],
        ),
        277: ("H", [channels]),
        278: ("I", [24]),
        279: ("I", [len(strip) for strip in strips]),
        **(extra or {}),
    }
    if tiled:
        del tags[278]
        tags.update(
            {322: ("H", [16]), 323: ("H", [16]), 324: tags.pop(273), 325: tags.pop(279)}
        )
    header = (b"II" if order == "<" else b"MM") + struct.pack(
        f"{order}HIH", 42, 8, len(tags)
    )
    tag_data = b""
    for tag, (type_code, values) in sorted(tags.items()):
        packed = struct.pack(f"{order}{len(values)}{type_code}", *values)
        if len(packed) > 4:
            packed, tag_data = (
                struct.pack(f"{order}I", 14 + 12 * len(tags) + len(tag_data)),
                tag_data + packed,
            )
        header += struct.pack(
            f"{order}HHI4s",
            tag,
            {"H": 3, "I": 4, "d": 12}[type_code],
            len(values),
            packed,
        )
    return (header + bytes(4) + tag_data).ljust(data_offset, b"\0") + b"".join(strips)


def big_tiff_file(image: np.ndarray, deflate: bool = False) -> bytes:
    """Encode an RGB image as a big-endian, single-strip BigTIFF."""
    height, width, _ = image.shape
    data = zlib.compress(image.tobytes(), 1) if deflate else image.tobytes()
    tags = {
        256: width,
        257: height,
        258: 8,
        259: 8 if deflate else 1,
        262: 2,
        273: 16,
        277: 3,
        279: len(data),
    }
    entries = b"".join(
        struct.pack(">HHQQ", tag, 16, 1, value) for tag, value in tags.items()
    )
    return (
        struct.pack(">2sHHHQ", b"MM", 43, 8, 0, 16 + len(data))
        + data
        + struct.pack(">Q", 8)
        + entries
        + bytes(8)
    )


def bmp_file(image: np.ndarray, top_down: bool = False) -> bytes:
    height, width, _ = image.shape
    scanlines = [
        row.tobytes() + bytes(-3 * width % 4)
        for row in (image if top_down else image[::-1])[:, :, ::-1]
    ]
    info_header = struct.pack(
        "<IiiHH24x", 40, width, -height if top_down else height, 1, 24
    )
    return (
        struct.pack("<2sI4xI", b"BM", 54 + sum(map(len, scanlines)), 54)
        + info_header
        + b"".join(scanlines)
    )


def grey_jpeg_file(
    levels: np.ndarray,
    height: int,
    width: int,
    comments: int = 0,
    restart_every: int = 0,
) -> bytes:
    """Encode a JPEG of uniform 8x8 blocks at the given grey levels, with optional leading comment segments."""

    def encode_segment(marker: int, body: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body

    def encode_interval(block_levels: list[int]) -> bytes:
        bits = ""
        for delta in np.diff([128, *block_levels]).tolist():
            size = abs(delta).bit_length()
            bits += (
                f"{size:04b}"
                + (
                    f"{delta if delta > 0 else delta + 2**size - 1:0{size}b}"
                    if size
                    else ""
                )
                + "0"
            )
        bits += "1" * (-len(bits) % 8)
        return int(bits, 2).to_bytes(len(bits) // 8, "big").replace(b"\xff", b"\xff\0")

    blocks = levels.ravel().tolist()
    stride = restart_every or len(blocks)
    intervals = [
        encode_interval(blocks[i : i + stride]) + bytes([0xFF, 0xD0 + i // stride % 8])
        for i in range(0, len(blocks), stride)
    ]
    return b"".join(
        [
            b"\xff\xd8",
            encode_segment(0xFE, b"not a frame: \xff\xc0\0\x0b\x08\0\x01\0\x01")
            * comments,
            b"\xff\xff" + encode_segment(0xDB, bytes([0] + [8] * 64)),
            encode_segment(
                0xC0, struct.pack(">BHHBBBB", 8, height, width, 1, 1, 0x11, 0)
            ),
            encode_segment(
                0xC4,
                bytes(
                    [0x00, 0, 0, 0, 12, *[0] * 12, *range(12), 0x10, 1, *[0] * 15, 0]
                ),
            ),
            encode_segment(0xDD, struct.pack(">H", restart_every)),
            encode_segment(0xDA, bytes([1, 1, 0, 0, 63, 0])),
            b"".join(intervals)[:-2] + b"\xff\xd9",
        ]
    )

"""Parse and validate JPEG segments (ITU-T T.81). Pixel decoding is delegated to Spark's image source."""

from __future__ import annotations

import re
import struct
from itertools import product
from typing import NamedTuple

SIGNATURE = b"\xff\xd8"

# Marker codes.
_SEQUENTIAL_FRAMES = (0xC0, 0xC1)
_PROGRESSIVE_FRAME = 0xC2
_END = 0xD9
_SCAN = 0xDA
_RESTART_INTERVAL = 0xDD
_COLOUR_PROFILE = 0xE2

# Arbitrary non-uniform bytes that contain no marker.
_PADDING = bytes(i * 151 % 255 for i in range(1, 256))

_MARKER_PATTERN = re.compile(rb"\xff[^\x00\xd0-\xd7\xff]")
_RESTART_PATTERN = re.compile(rb"\xff[\xd0-\xd7]")
_COEFFICIENTS = range(64)


class _Frame(NamedTuple):
    """A JPEG frame header. `sampling` maps each channel to its horizontal and vertical sampling factors."""

    height: int
    width: int
    sampling: dict[int, tuple[int, int]]
    progressive: bool

    def units(self, channels: bytes) -> int:
        """Count a scan's minimum coded units (MCUs): blocks for one channel, or block groups for several."""
        max_h_factor, max_v_factor = map(max, zip(*self.sampling.values()))
        h_factor, v_factor = (
            self.sampling[channels[0]] if len(channels) == 1 else (1, 1)
        )
        return (-self.width * h_factor // (8 * max_h_factor)) * (
            -self.height * v_factor // (8 * max_v_factor)
        )


def strip_colour_profile(content: bytes) -> bytes:
    """Remove the colour profile so that the decoder does not apply it.

    Decoders also silently pad truncated files, so this raises if the end marker is missing, a scan
    is too short, or the scans end before every coefficient of every channel is fully coded.
    """
    segments = [SIGNATURE]
    offset = len(SIGNATURE)
    frame = None
    restart_interval = 0
    pending_coefficients = set()
    while (marker_match := _MARKER_PATTERN.search(content, offset)) and marker_match[0][
        1
    ] != _END:
        start, (marker, size) = marker_match.start(), struct.unpack_from(
            ">xBH", content, marker_match.start()
        )
        offset = start + 2 + size
        body = content[start + 4 : offset]
        if marker in (*_SEQUENTIAL_FRAMES, _PROGRESSIVE_FRAME):
            sampling = {
                channel: divmod(factors, 16)
                for channel, factors in zip(body[6::3], body[7::3])
            }
            frame = _Frame(
                *struct.unpack_from(">xHH", body),
                sampling,
                marker == _PROGRESSIVE_FRAME,
            )
            pending_coefficients = set(product(sampling, _COEFFICIENTS))
        elif marker == _RESTART_INTERVAL:
            (restart_interval,) = struct.unpack(">H", body)
        elif (
            marker == _SCAN
            and frame
            and (next_match := _MARKER_PATTERN.search(content, offset))
        ):
            pending_coefficients -= _completed_coefficients(
                frame, body, content[offset : next_match.start()], restart_interval
            )
            offset = next_match.start()
        if marker != _COLOUR_PROFILE:
            segments.append(content[start:offset])
    if not marker_match or not frame or pending_coefficients:
        raise ValueError("the pixel data is cut off")
    return b"".join([*segments, marker_match[0]])


def pad_last_scan(content: bytes) -> bytes:
    """Insert padding before the end marker of a file returned by `strip_colour_profile`.

    The padding changes the decoded pixels only if the last scan is truncated.
    """
    return content[:-2] + _PADDING + content[-2:]


def _completed_coefficients(
    frame: _Frame, header: bytes, data: bytes, restart_interval: int
) -> set[tuple[int, int]]:
    """Return the (channel, coefficient) pairs whose final bit is coded in this scan.

    Raises if a restart marker is missing, or if the data lacks the one bit every block needs for its DC coefficient.
    """
    channels = header[1:-3:2]
    spectral_start, spectral_end, approx_bits = (
        header[-3:] if frame.progressive else (0, _COEFFICIENTS[-1], 0)
    )
    mcu_count = frame.units(channels)
    if (spectral_start == 0 and 8 * len(data) < mcu_count) or 0 < restart_interval * (
        len(_RESTART_PATTERN.findall(data)) + 1
    ) < mcu_count:
        raise ValueError("a scan is cut off")
    return (
        set()
        if approx_bits % 16
        else set(product(channels, range(spectral_start, spectral_end + 1)))
    )

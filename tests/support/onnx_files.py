"""Build a single-layer convolutional ONNX model by encoding its protobuf fields directly."""

from __future__ import annotations

import numpy as np

_FLOAT, _INTS = 1, 7


def build_conv_model(weights: np.ndarray, bias: np.ndarray) -> bytes:
    """Serialize a zero-padded convolution model. `weights` has shape (out_channels, in_channels, 3, 3)."""
    padding = _encode_message((1, "pads"), *[(8, 1)] * 4, (20, _INTS))
    node = _encode_message(
        (1, "tiles"),
        (1, "weights"),
        (1, "bias"),
        (2, "result"),
        (4, "Conv"),
        (5, padding),
    )
    initializers = [
        (
            5,
            _encode_message(
                *[(1, dim) for dim in array.shape],
                (2, _FLOAT),
                (8, name),
                (9, array.astype("<f4").tobytes()),
            ),
        )
        for name, array in (("weights", weights), ("bias", bias))
    ]
    tensor_type = _encode_message((1, _encode_message((1, _FLOAT))))
    graph_io = [
        (field, _encode_message((1, name), (2, tensor_type)))
        for field, name in ((11, "tiles"), (12, "result"))
    ]
    return _encode_message(
        (1, 8),
        (7, _encode_message((1, node), (2, "network"), *initializers, *graph_io)),
        (8, _encode_message((2, 13))),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )

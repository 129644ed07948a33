"""Model registry: load models by name and cache them.

A tile model is any callable that maps a list of (height, width, 3) uint8 arrays of equal shape to the same
number of arrays with the same shape and dtype. Supported model names:

    filter        3x3 median filter followed by an unsharp mask
    identity      returns tiles unchanged
    stencil       a fixed single-layer network for testing the inference path
    stencil16     same as stencil, but requires dimensions divisible by 16, like a network with four stride-2 stages
    pretrained    the restoration network with the weights bundled in this package
    learned       a model saved at `path` by one of the training jobs
    onnx          a network saved at `path` that maps NCHW floats in 0..1 to the same shape
    module:name   a custom factory function that takes `ModelSettings` and returns a tile model
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from importlib import import_module, resources
from typing import Any

import numpy as np

from tileloom.kernels import filters
from tileloom.models import network as restoration_network
from tileloom.models import restoration
from tileloom.settings import ModelSettings
from tileloom.store import read_uri

TileModel = Callable[[Sequence[np.ndarray]], Sequence[np.ndarray]]
Network = Callable[[np.ndarray], np.ndarray]

_ONNX_PROVIDERS = {"cpu": "CPUExecutionProvider", "cuda": "CUDAExecutionProvider"}


@lru_cache(maxsize=8)
def load_model(settings: ModelSettings) -> TileModel:
    """Load the model for the given settings, cached per Python worker."""
    if ":" in settings.name:
        module_name, factory_name = settings.name.split(":")
        return getattr(import_module(module_name), factory_name)(settings)
    if settings.name not in _MODEL_FACTORIES:
        raise ValueError(
            f"unknown model {settings.name!r}; choose from {sorted(_MODEL_FACTORIES)} or give module:function"
        )
    return _MODEL_FACTORIES[settings.name](settings)


def from_filter(tile_filter: Callable[[np.ndarray], np.ndarray]) -> TileModel:
    return lambda tiles: [tile_filter(tile) for tile in tiles]


def from_network(network: Network) -> TileModel:
    """Wrap a network that takes NCHW floats in 0..1; its output is clamped, rescaled and truncated to uint8."""

    def predict(tiles: Sequence[np.ndarray]) -> list[np.ndarray]:
        batch = np.stack(tiles).transpose(0, 3, 1, 2).astype(np.float32, order="C")
        batch /= 255
        output = network(batch)
        if np.isnan(output).any():
            raise ValueError("the network returned NaN")
        return list((output.clip(0, 1) * 255).astype(np.uint8).transpose(0, 2, 3, 1))

    return predict


def stencil_network(batch: np.ndarray, side_multiple: int = 1) -> np.ndarray:
    """Sharpen each channel with a four-neighbour stencil and mix in a fraction of the next channel."""
    if batch.shape[2] % side_multiple or batch.shape[3] % side_multiple:
        raise ValueError(
            f"sides must be multiples of {side_multiple}, not {batch.shape[2]}x{batch.shape[3]}"
        )
    output = 1.25 * batch + 0.25 * batch[:, (1, 2, 0)] + 0.01
    neighbour_term = 0.125 * batch
    output[:, :, 1:] -= neighbour_term[:, :, :-1]
    output[:, :, :-1] -= neighbour_term[:, :, 1:]
    output[:, :, :, 1:] -= neighbour_term[:, :, :, :-1]
    output[:, :, :, :-1] -= neighbour_term[:, :, :, 1:]
    return output


@lru_cache(maxsize=4)
def onnx_session(path: str, device: str = "cpu") -> Any:
    """Create an inference session, single-threaded because Spark already runs one task per core."""
    try:
        import onnxruntime
    except ImportError as error:
        raise ImportError("ONNX networks need onnxruntime on the executors") from error
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        b"".join(read_uri(path)), options, [_ONNX_PROVIDERS[device]]
    )


def _path(settings: ModelSettings) -> str:
    if not settings.path:
        raise ValueError(
            f"the model {settings.name!r} needs a path that every executor can read"
        )
    return settings.path


def _load_learned_model(model_json: bytes) -> TileModel:
    model = json.loads(model_json)
    if model["kind"] == "network":
        return from_network(
            partial(restoration_network.restore, np.array(model["weights"], np.float32))
        )
    return from_filter(
        partial(
            restoration.restore, kind=model["kind"], coefficients=model["coefficients"]
        )
    )


def _load_onnx_model(settings: ModelSettings) -> TileModel:
    session = onnx_session(_path(settings), settings.device)
    input_name = session.get_inputs()[0].name
    return from_network(lambda batch: session.run(None, {input_name: batch})[0])


_MODEL_FACTORIES: dict[str, Callable[[ModelSettings], TileModel]] = {
    "filter": lambda settings: from_filter(filters.enhance),
    "identity": lambda settings: list,
    "stencil": lambda settings: from_network(stencil_network),
    "stencil16": lambda settings: from_network(
        partial(stencil_network, side_multiple=16)
    ),
    "pretrained": lambda settings: _load_learned_model(
        (resources.files(__package__) / "pretrained.json").read_bytes()
    ),
    "learned": lambda settings: _load_learned_model(
        b"".join(read_uri(_path(settings)))
    ),
    "onnx": _load_onnx_model,
}

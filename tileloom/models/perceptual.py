"""LPIPS-style perceptual distance (Zhang et al. 2018).

Both images are passed through a feature extractor, and the feature vector at each spatial position of each layer is
L2-normalized. The squared differences are weighted by channel, averaged over positions and summed over layers.

The extractor is either an ONNX model or a saved bank of whitening filters applied at three scales. Both are frozen,
so a pair's distance depends only on that pair. Distances are comparable only when computed with the same extractor.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from importlib import resources
from itertools import product

import numpy as np

from tileloom.kernels.raster import downsample
from tileloom.models.registry import onnx_session
from tileloom.store import read_uri

# Images are scored in windows of roughly this side length to bound feature map memory. Overlapping margins
# ensure that the features exactly match those of the full image.
WINDOW_SIZE = 768

# The 27 values of a three-channel 3x3 patch, plus a bias term.
PATCH_VALUES = 28

_PROBE_LENGTH, _PROBE_BREADTH = 1536, 64
_BAND_ROWS = 64
_NUM_SCALES = 3
_NUM_FILTERS = 12
# Regularization term, in squared grey levels, that keeps whitening from amplifying low-variance components.
_NOISE_VARIANCE = 25.0

# A feature map of shape (channels, rows, columns) and its per-channel weights.
Layer = tuple[np.ndarray, np.ndarray]
FeatureExtractor = Callable[[np.ndarray], list[Layer]]


def patch_product_sums(image: np.ndarray, rows: slice) -> np.ndarray:
    """Compute the Gram matrix of the 3x3 patches centred on the given rows (27 values plus a constant 1 each)."""
    gram, padded = 0, _to_padded_planes(image)
    for top in range(rows.start, rows.stop, _BAND_ROWS):
        patches = _extract_patches(
            padded[:, top : min(top + _BAND_ROWS, rows.stop) + 2], np.float64
        )
        gram += (patches @ patches.T).astype(np.int64)
    return gram


def learn_filters(gram: np.ndarray) -> np.ndarray:
    """Compute whitening filters from the patches' leading principal components, with the bias in the last column."""
    gram = gram.reshape(PATCH_VALUES, PATCH_VALUES)
    mean = gram[-1, :-1] / gram[-1, -1]
    variances, components = np.linalg.eigh(
        gram[:-1, :-1] / gram[-1, -1] - np.outer(mean, mean)
    )
    filters = (components / np.sqrt(variances.clip(0) + _NOISE_VARIANCE)).T[
        -_NUM_FILTERS:
    ]
    return np.column_stack([filters, -filters @ mean])


@lru_cache(maxsize=4)
def load_features(path: str | None) -> FeatureExtractor:
    """Load a feature extractor from an ONNX model or a JSON filter bank. Use the bundled bank if no path is given."""
    if path and not path.endswith(".json"):
        return partial(_onnx_features, path)
    bundled_path = resources.files(__package__) / "perceptual_filters.json"
    filters_json = b"".join(read_uri(path)) if path else bundled_path.read_bytes()
    return partial(
        _filter_bank_features, np.array(json.loads(filters_json), np.float32)
    )


@dataclass(frozen=True)
class WindowLayout:
    """Tiling parameters for an extractor: window `side` and `margin` in pixels, and each layer's (y, x) stride."""

    side: int
    margin: int
    strides: tuple[tuple[int, int], ...]

    def own_features(
        self, image: np.ndarray, extractor: FeatureExtractor, rows: slice
    ) -> Iterator[list[Layer]]:
        """Yield the layers for each window in the given rows, with margins cropped so that windows do not overlap."""
        height, width, _ = image.shape
        for top, left in product(
            range(rows.start, rows.stop, self.side), range(0, width, self.side)
        ):
            top_margin, left_margin = min(top, self.margin), min(left, self.margin)
            extent = self.side + self.margin
            layers = extractor(
                image[
                    top - top_margin : top + extent, left - left_margin : left + extent
                ]
            )
            yield [
                (
                    layer[
                        :,
                        self._own(top_margin, height - top, stride_y),
                        self._own(left_margin, width - left, stride_x),
                    ],
                    weights,
                )
                for (layer, weights), (stride_y, stride_x) in zip(layers, self.strides)
            ]

    def _own(self, margin: int, remaining: int, stride: int) -> slice:
        return slice(
            margin // stride,
            (margin + self.side) // stride if remaining > self.side else None,
        )


def infer_window_layout(
    extractor: FeatureExtractor, window_size: int = WINDOW_SIZE
) -> WindowLayout:
    """Probe an extractor with noise to infer its strides and a margin that reproduces the full-image features.

    No such margin exists for a network with a global receptive field, so its images are processed without tiling.
    """
    tall_probe = np.random.default_rng(0).integers(
        0, 256, (_PROBE_LENGTH, _PROBE_BREADTH, 3), np.uint8
    )
    wide_probe = tall_probe.transpose(1, 0, 2)
    half_length = _PROBE_LENGTH // 2
    full_features = {1: extractor(tall_probe), 2: extractor(wide_probe)}

    def infer_strides(axis: int, cropped: np.ndarray) -> list[int]:
        size_diffs = (
            a.shape[axis] - b.shape[axis]
            for (a, _), (b, _) in zip(full_features[axis], extractor(cropped))
        )
        return [half_length // max(size_diff, 1) for size_diff in size_diffs]

    def matches_full_image(layout: WindowLayout, axis: int, image: np.ndarray) -> bool:
        parts_by_layer = zip(
            *layout.own_features(image, extractor, slice(0, len(image)))
        )
        stitched = [
            np.concatenate([part for part, _ in parts], axis)
            for parts in parts_by_layer
        ]
        return all(
            a.shape == b.shape and np.allclose(a, b, 1e-4, 1e-4)
            for a, (b, _) in zip(stitched, full_features[axis])
        )

    strides = tuple(
        zip(
            infer_strides(1, tall_probe[:half_length]),
            infer_strides(2, wide_probe[:, :half_length]),
        )
    )
    margin = alignment = math.lcm(*(stride for pair in strides for stride in pair))
    while margin < half_length // 2:
        candidate = WindowLayout(half_length // alignment * alignment, margin, strides)
        if matches_full_image(candidate, 1, tall_probe) and matches_full_image(
            candidate, 2, wide_probe
        ):
            return WindowLayout(
                -(-window_size // alignment) * alignment, margin, strides
            )
        margin *= 2
    return WindowLayout(1 << 30, 0, strides)


def sum_layer_distances(
    image_a: np.ndarray,
    image_b: np.ndarray,
    rows: slice,
    extractor: FeatureExtractor,
    layout: WindowLayout,
) -> Iterator[tuple[int, int, float]]:
    """Yield (layer index, position count, sum of distances) for each layer of each window in the given rows."""
    for layers_a, layers_b in zip(
        *(layout.own_features(image, extractor, rows) for image in (image_a, image_b))
    ):
        for layer_index, ((features_a, weights), (features_b, _)) in enumerate(
            zip(layers_a, layers_b, strict=True)
        ):
            distances = np.tensordot(
                weights,
                np.square(
                    _normalize_channels(features_a) - _normalize_channels(features_b)
                ),
                1,
            )
            yield layer_index, distances.size, float(distances.sum(dtype=np.float64))


def _filter_bank_features(filters: np.ndarray, image: np.ndarray) -> list[Layer]:
    """Apply the filter bank at each scale, adding a constant channel so weak responses stay weak when normalized."""
    augmented_filters = np.vstack(
        [filters, np.eye(1, filters.shape[1], filters.shape[1] - 1, np.float32)]
    )
    layers = []
    while image.size and len(layers) < _NUM_SCALES:
        layer = augmented_filters @ _extract_patches(
            _to_padded_planes(image), np.float32
        )
        layers.append(
            (layer.reshape(-1, *image.shape[:2]), _uniform_weights(augmented_filters))
        )
        image = downsample(image)
    return layers


def _onnx_features(path: str, image: np.ndarray) -> list[Layer]:
    """Run the ONNX model on a single image, converted to channels-first and scaled to [-1, 1].

    The model outputs one feature map per layer and, optionally, one vector of channel weights per layer.
    """
    session = onnx_session(path)
    batch = image.transpose(2, 0, 1)[None].astype(np.float32) / 127.5 - 1
    outputs = session.run(None, {session.get_inputs()[0].name: batch})
    feature_maps = [output[0] for output in outputs if output.ndim == 4]
    weights = [output for output in outputs if output.ndim == 1] or map(
        _uniform_weights, feature_maps
    )
    return list(zip(feature_maps, weights, strict=True))


def _uniform_weights(channels: np.ndarray) -> np.ndarray:
    return np.ones(len(channels), np.float32)


def _normalize_channels(layer: np.ndarray) -> np.ndarray:
    return layer / (np.sqrt(np.square(layer).sum(axis=0)) + 1e-10)


def _to_padded_planes(image: np.ndarray) -> np.ndarray:
    return np.pad(
        np.ascontiguousarray(image.transpose(2, 0, 1)), ((0, 0), (1, 1), (1, 1)), "edge"
    )


def _extract_patches(padded: np.ndarray, dtype: type) -> np.ndarray:
    height = padded.shape[1] - 2
    width = padded.shape[2] - 2
    patches = np.ones((PATCH_VALUES, height, width), dtype)
    for position, (dy, dx) in enumerate(np.ndindex(3, 3)):
        patches[3 * position : 3 * position + 3] = padded[
            :, dy : dy + height, dx : dx + width
        ]
    return patches.reshape(PATCH_VALUES, -1)

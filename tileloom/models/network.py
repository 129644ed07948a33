"""A small convolutional network for image restoration, and its training step.

A 5x5 convolution feeds a hidden ReLU layer, and a 1x1 convolution maps the activations to a residual for each
sample. All weights are trainable and shared across the three channels. They are stored as one flat vector so that
models trained by different tasks can be averaged.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

KERNEL_RADIUS = 2
HIDDEN_UNITS = 32

_NUM_TAPS = (2 * KERNEL_RADIUS + 1) ** 2
_CENTRE_TAP = _NUM_TAPS // 2
# Differences between neighbouring pixels are small, so scale them to roughly the magnitude of the other inputs.
_GAIN = 4
_BATCH_SIZE = 256
_BAND_SAMPLES = 1 << 14


def init_weights(seed: int = 0) -> np.ndarray:
    """Return initial weights with random kernels and a zero output layer, so the initial residual is zero."""
    weights = np.zeros(HIDDEN_UNITS * (_NUM_TAPS + 2), np.float32)
    _split_layers(weights)[0][:] = np.random.default_rng(seed).normal(
        0, _NUM_TAPS**-0.5, (HIDDEN_UNITS, _NUM_TAPS + 1)
    )
    return weights


def restore(weights: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Restore a batch of shape (tiles, channels, height, width) with values in [0, 1], vectorized across tiles.

    Half a grey level is added so that truncating the result rounds it to the nearest level.
    """
    kernels, output_weights = _split_layers(weights)
    padded = np.pad(
        batch,
        (
            (0, 0),
            (0, 0),
            (KERNEL_RADIUS, KERNEL_RADIUS),
            (KERNEL_RADIUS, KERNEL_RADIUS),
        ),
        "edge",
    )
    result = batch + np.float32(0.5 / 255)
    band_rows = max(_BAND_SAMPLES // batch[:, :, 0].size, 1)
    for top in range(0, batch.shape[2], band_rows):
        band = result[:, :, top : top + band_rows]
        hidden = np.maximum(
            kernels
            @ _build_inputs(
                _extract_windows(
                    padded[:, :, top : top + band_rows + 2 * KERNEL_RADIUS]
                )
            ),
            0,
        )
        band += (output_weights @ hidden).reshape(band.shape) / _GAIN
    return result


def examples(clean: np.ndarray, degraded: np.ndarray, rows: range) -> np.ndarray:
    """Build one uint8 training example per sample in `rows`: the degraded patch followed by the clean target."""
    padded = np.pad(
        degraded.transpose(2, 0, 1),
        ((0, 0), (KERNEL_RADIUS, KERNEL_RADIUS), (KERNEL_RADIUS, KERNEL_RADIUS)),
        "edge",
    )
    rows = np.array(rows, np.int64)
    context_rows = padded[:, rows[:, None] + np.arange(2 * KERNEL_RADIUS + 1)]
    return np.vstack(
        [_extract_windows(context_rows), clean.transpose(2, 0, 1)[:, rows].ravel()]
    ).T


def train(
    weights: np.ndarray, shuffle_buffers: Iterable[np.ndarray], learning_rate: float
) -> tuple[np.ndarray, int]:
    """Run one Adam epoch with squared error loss on buffers of `examples`. Return the weights and example count."""
    weights = weights.copy()
    rng = np.random.default_rng(0)
    num_examples = 0
    step = 0
    kernels, output_weights = _split_layers(weights)
    first_moment, second_moment = np.zeros((2, len(weights)), np.float32)
    for buffer in shuffle_buffers:
        order = rng.permutation(len(buffer))
        num_examples = num_examples + len(buffer)
        for start in range(0, len(buffer), _BATCH_SIZE):
            batch = buffer[order[start : start + _BATCH_SIZE]].T / np.float32(255)
            step = step + 1
            inputs = _build_inputs(batch[:_NUM_TAPS])
            hidden = np.maximum(kernels @ inputs, 0)
            errors = (
                output_weights @ hidden - _GAIN * (batch[-1] - batch[_CENTRE_TAP])
            ) / _BATCH_SIZE
            kernel_gradient = output_weights[:, None] * (
                ((hidden > 0) * errors) @ inputs.T
            )
            gradient = np.concatenate([kernel_gradient.ravel(), hidden @ errors])
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weights -= (
                learning_rate
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
    return weights, num_examples


def _split_layers(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the hidden layer's kernels (with the bias in the last column) and the output weights."""
    return (
        weights[:-HIDDEN_UNITS].reshape(HIDDEN_UNITS, _NUM_TAPS + 1),
        weights[-HIDDEN_UNITS:],
    )


def _extract_windows(padded: np.ndarray) -> np.ndarray:
    height, width = (size - 2 * KERNEL_RADIUS for size in padded.shape[-2:])
    offsets = np.ndindex(2 * KERNEL_RADIUS + 1, 2 * KERNEL_RADIUS + 1)
    return np.stack(
        [padded[..., y : y + height, x : x + width] for y, x in offsets]
    ).reshape(_NUM_TAPS, -1)


def _build_inputs(windows: np.ndarray) -> np.ndarray:
    """Build input features: neighbours relative to the centre sample, the centre relative to mid-grey, and a bias."""
    inputs = np.ones((_NUM_TAPS + 1, windows.shape[1]), np.float32)
    inputs[:_NUM_TAPS] = _GAIN * (windows - windows[_CENTRE_TAP])
    inputs[_CENTRE_TAP] = 2 * windows[_CENTRE_TAP] - 1
    return inputs

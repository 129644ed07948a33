"""Tests that the optimized array kernels exactly match the reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support import plain
from tests.support.picture_files import make_test_image
from tileloom.kernels import filters, raster
from tileloom.kernels.canvas import Canvas, blend_area
from tileloom.settings import BLENDING_MODES

IMAGES = arrays(np.uint8, st.tuples(st.integers(1, 75), st.integers(1, 75), st.just(3)))
PLACEMENTS = st.tuples(
    st.integers(0, 29), st.integers(0, 39), st.integers(1, 40), st.integers(1, 40)
)


@pytest.mark.parametrize("name", ["median", "blur", "sharpen", "enhance"])
@given(IMAGES)
@settings(deadline=None)
def test_filters_match_reference(name, image):
    result = getattr(filters, name)(image)
    assert result.dtype == np.uint8 and np.array_equal(
        result, getattr(plain, name)(image)
    )


def test_blur_is_exact_on_noise():
    noise = np.random.default_rng(0).integers(0, 256, (700, 900, 3), np.uint8)
    assert np.array_equal(filters.blur(noise), plain.blur(noise))


def test_blur_rounds_half_up():
    """The divisor for a single-row image is only 30 ** 3, so a long row produces dozens of rounding ties."""
    row = np.random.default_rng(1).integers(0, 256, (1, 400_000, 3), np.uint8)
    assert np.array_equal(filters.blur(row), plain.blur(row))


@pytest.mark.parametrize("level", [0, 1, 128, 255])
def test_enhance_leaves_uniform_tile_unchanged(level):
    assert (filters.enhance(np.full((33, 70, 3), level, np.uint8)) == level).all()


@pytest.mark.parametrize("mode", BLENDING_MODES)
@given(st.lists(PLACEMENTS, min_size=1, max_size=12))
@settings(deadline=None)
def test_canvas_and_blend_area_match_reference(mode, placements):
    tiles = [
        (y, x, make_test_image(height, width, seed) // 64 * 85)
        for seed, (y, x, height, width) in enumerate(placements)
    ]
    canvas = Canvas(0, 0, 30, 40, mode, 0.5)
    for placement, (_, _, samples) in zip(placements, tiles, strict=True):
        canvas.add(*placement, samples[canvas.visible(*placement)])
    expected = plain.blend(tiles, mode, 30, 40).data
    assert np.array_equal(canvas.finish(), expected)
    assert np.array_equal(blend_area(0, 0, 30, 40, tiles, mode, 0.5), expected)


@pytest.mark.parametrize("mode", BLENDING_MODES)
def test_tiling_and_blending_round_trip_is_lossless(mode):
    image = np.random.default_rng(0).integers(0, 256, (768, 1000, 3), np.uint8)
    canvas = Canvas(0, 0, 768, 1000, mode, 0.5)
    for y, x, height, width in plain.grid(768, 1000, 256, 64):
        canvas.add(y, x, height, width, image[y : y + height, x : x + width])
    assert np.array_equal(canvas.finish(), image)


def test_moments_and_squared_error_are_exact_for_bright_images():
    a, b = np.random.default_rng(0).integers(250, 256, (2, 333, 777, 3))
    expected = [a.size, a.sum(), b.sum(), (a * a).sum(), (b * b).sum(), (a * b).sum()]
    assert (
        list(raster.compute_moments(a.astype(np.uint8), b.astype(np.uint8)).values())
        == expected
    )
    assert (
        raster.squared_error(a.astype(np.uint8), (255 - b).astype(np.uint8))
        == ((a + b - 255) ** 2).sum()
    )

"""Polygon sampling, point-in-polygon tests and convex hulls."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

import numpy as np

Point = tuple[float, float]

_GOLDEN_RATIO = (5**0.5 - 1) / 2


def sample_uniform_points(
    ring: np.ndarray, num_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the latitudes and longitudes of equal-area sample points in a polygon, sorted by latitude.

    The polygon is decomposed into trapezoids at its vertex latitudes, and a golden-ratio lattice is
    mapped onto them with an area-preserving transform. There is no rejection sampling, so thin shapes
    are sampled as densely as compact ones.
    """
    slab_bounds = np.unique(ring[:, 0])
    start, end = ring, np.roll(ring, -1, axis=0)
    first_slab = np.searchsorted(slab_bounds, np.minimum(start[:, 0], end[:, 0]))
    slab_counts = (
        np.searchsorted(slab_bounds, np.maximum(start[:, 0], end[:, 0])) - first_slab
    )
    edge = np.arange(len(ring)).repeat(slab_counts)
    slab = (
        first_slab[edge]
        + np.arange(len(edge))
        - (slab_counts.cumsum() - slab_counts)[edge]
    )
    slope = (end[edge, 1] - start[edge, 1]) / (end[edge, 0] - start[edge, 0])
    bottom_lon, top_lon = (
        start[edge, 1] + slope * (slab_bounds[slab + step] - start[edge, 0])
        for step in (0, 1)
    )

    west_to_east = np.lexsort((bottom_lon + top_lon, slab))
    west = west_to_east[0::2]
    east = west_to_east[1::2]
    bottom_widths = (bottom_lon[east] - bottom_lon[west]).clip(0)
    top_widths = (top_lon[east] - top_lon[west]).clip(0)
    areas = (bottom_widths + top_widths) * np.diff(slab_bounds)[slab[west]]
    if not areas.sum() > 0:
        return np.empty(0), np.empty(0)

    cumulative_areas = areas.cumsum()
    target_areas = (np.arange(num_points) + 0.5) / num_points * cumulative_areas[-1]
    trapezoid = np.searchsorted(cumulative_areas, target_areas)
    area_fraction = 1 - (cumulative_areas[trapezoid] - target_areas) / areas[trapezoid]
    bottom_width = bottom_widths[trapezoid]
    top_width = top_widths[trapezoid]
    west = west[trapezoid]
    width = np.sqrt(
        (bottom_width**2 + area_fraction * (top_width**2 - bottom_width**2)).clip(0)
    )
    height_fraction = (
        area_fraction
        * (bottom_width + top_width)
        / np.maximum(bottom_width + width, np.finfo(float).tiny)
    )
    lat = slab_bounds[slab[west]] + height_fraction * np.diff(slab_bounds)[slab[west]]
    lon = (
        bottom_lon[west]
        + height_fraction * (top_lon[west] - bottom_lon[west])
        + width * ((np.arange(num_points) * _GOLDEN_RATIO + 0.5) % 1)
    )
    order = np.argsort(lat)
    return lat[order], lon[order]


def contains_points(ring: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Return a mask of the points inside the ring, using the even-odd rule. Points must be sorted by latitude."""
    inside = np.zeros(len(lat), bool)
    vertices = ring.tolist()
    point_offsets = np.searchsorted(lat, ring[:, 0]).tolist()
    for index, (end_lat, end_lon) in enumerate(vertices):
        start_lat, start_lon = vertices[index - 1]
        candidates = slice(*sorted((point_offsets[index - 1], point_offsets[index])))
        if candidates.start < candidates.stop:
            slope = (end_lon - start_lon) / (end_lat - start_lat)
            inside[candidates] ^= lon[candidates] < start_lon + slope * (
                lat[candidates] - start_lat
            )
    return inside


def padded_convex_hull(
    sorted_points: Iterable[Point], margin: float = 1e-9
) -> list[Point]:
    """Return the convex hull, padded by `margin` so that rounding errors cannot exclude an input point."""
    offsets = list(product((-margin, margin), repeat=2))
    return _convex_hull(
        sorted(
            (lat + dlat, lon + dlon)
            for lat, lon in _convex_hull(sorted_points)
            for dlat, dlon in offsets
        )
    )


def _convex_hull(sorted_points: Iterable[Point]) -> list[Point]:
    """Compute the convex hull with Andrew's monotone chain, keeping only the current hull in memory."""
    chains = {1: [], -1: []}
    for point in sorted_points:
        for orientation, chain in chains.items():
            while (
                len(chain) > 1 and orientation * _cross_product(*chain[-2:], point) <= 0
            ):
                chain.pop()
            chain.append(point)
    return chains[1] + chains[-1][-2:0:-1]


def _cross_product(a: Point, b: Point, c: Point) -> float:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

"""Row-by-row reference implementation of scene footprints and harvest selection, using exact geometry."""

from __future__ import annotations

import hashlib
import math
from datetime import date
from fractions import Fraction
from functools import cache
from xml.etree import ElementTree

import numpy as np

from tests.support.tables import rows_of, run_sql
from tileloom.plans.scenes_sql import SCENE_CATALOG

BAND = "Amplitude_HH"


def parse_footprint(manifest_xml: str | None) -> tuple[str, list | None]:
    if manifest_xml is None:
        return "no_manifest", None
    document = ElementTree.Element("document")
    try:
        document.append(ElementTree.fromstring(manifest_xml))
    except ElementTree.ParseError:
        return "bad_xml", None
    element = document.find(".//{*}frameSet/{*}frame/{*}footPrint/{*}coordinates")
    if element is None:
        return "no_footprint", None
    try:
        ring = [
            (float(lat), float(lon))
            for lat, lon in (pair.split(",") for pair in (element.text or "").split())
        ]
    except ValueError:
        return "bad_coordinates", None
    is_valid = len(ring) >= 3 and all(
        math.isfinite(value) for point in ring for value in point
    )
    return ("ok", ring) if is_valid else ("bad_coordinates", None)


def rings_intersect(ring_a: list, ring_b: list) -> bool:
    if not _boxes_intersect(ring_a, ring_b):
        return False
    candidate_edges = [
        edge for edge in _ring_edges(ring_b) if _boxes_intersect(edge, ring_a)
    ]
    for a, b in (
        (a, b)
        for a in _ring_edges(ring_a)
        for b in candidate_edges
        if _boxes_intersect(a, b)
    ):
        if (
            _cross_product(*a, b[0]) * _cross_product(*a, b[1]) <= 0
            and _cross_product(*b, a[0]) * _cross_product(*b, a[1]) <= 0
        ):
            return True
    return _is_inside_ring(ring_a[0], ring_b) or _is_inside_ring(ring_b[0], ring_a)


def _ring_edges(ring: list) -> list[tuple]:
    return list(zip(ring, ring[1:] + ring[:1], strict=True))


def _boxes_intersect(points_a: list, points_b: list) -> bool:
    axes = zip(zip(*points_a, strict=True), zip(*points_b, strict=True), strict=True)
    return all(
        min(coords_a) <= max(coords_b) and min(coords_b) <= max(coords_a)
        for coords_a, coords_b in axes
    )


def _cross_product(*points: tuple) -> Fraction:
    a, b, c = ([Fraction(value) for value in point] for point in points)
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _is_inside_ring(point: tuple, ring: list) -> bool:
    upward_edges = [sorted(edge) for edge in _ring_edges(ring)]
    return (
        sum(
            low[0] <= point[0] < high[0] and _cross_product(low, high, point) > 0
            for low, high in upward_edges
        )
        % 2
        == 1
    )


def covered_share(
    area: list, footprints: list[list], num_scanlines: int = 1000
) -> float:
    """Estimate the fraction of the area covered by footprints from exact lengths along lines of latitude."""
    min_lat = min(lat for lat, _ in area)
    max_lat = max(lat for lat, _ in area)
    lats = (
        min_lat + (np.arange(num_scanlines) + 0.5) / num_scanlines * (max_lat - min_lat)
    )[:, None]
    crossings = []
    for ring in (area, *footprints):
        (lat, lon), (next_lat, next_lon) = np.array(ring).T, np.roll(ring, -1, axis=0).T
        edge_fraction = (lats - lat) / np.where(next_lat == lat, 1, next_lat - lat)
        lons = np.sort(
            np.where(
                (lat > lats) != (next_lat > lats),
                lon + edge_fraction * (next_lon - lon),
                1e6,
            )
        )
        crossings.append(lons[:, (lons < 1e6).any(axis=0)])
    breakpoints = np.sort(np.hstack(crossings))
    midpoints = (breakpoints[:, 1:, None] + breakpoints[:, :-1, None]) / 2
    in_area, *in_footprints = [
        (lons[:, None] < midpoints).sum(axis=2) % 2 == 1 for lons in crossings
    ]
    return float(
        np.diff(breakpoints)[in_area & np.any(in_footprints, axis=0)].sum()
        / np.diff(breakpoints)[in_area].sum()
    )


def area_rings(data_dir: str) -> dict[str, list]:
    return {
        area["area_name"]: [(p["lat"], p["lon"]) for p in area["ring"]]
        for area in rows_of(data_dir, "areas")
    }


@cache
def scenes(data_dir: str) -> list[dict]:
    """Return the catalog rows with each footprint's `status`, `ring` and intersecting `areas`."""
    bodies_by_key = {
        row["object_key"]: row["body"] for row in rows_of(data_dir, "scene_objects")
    }
    catalog = run_sql(data_dir, SCENE_CATALOG)
    areas = area_rings(data_dir)
    for scene in catalog:
        scene["status"], scene["ring"] = parse_footprint(
            bodies_by_key.get(scene["prefix"] + "manifest.safe")
        )
        scene["areas"] = [
            name
            for name, ring in areas.items()
            if scene["ring"] and rings_intersect(scene["ring"], ring)
        ]
    return catalog


def image_path(scene_name: str) -> str:
    return f"/data/scenes/{scene_name}/image/{scene_name}_{BAND}.png"


@cache
def candidates(data_dir: str) -> list[dict]:
    """Return the scenes matching the default request, with `outcome` and `downloaded` added."""
    stored_paths = {
        row["path"]
        for row in rows_of(data_dir, "stored_files")
        if row["path"].startswith("/data/scenes/")
    }
    lines = rows_of(data_dir, "band_lines")
    scenes_with_band = {
        line["scene_name"] for line in lines if line["band"] == BAND and line["samples"]
    }
    matches = []
    for scene in scenes(data_dir):
        name, product_key = scene["scene_name"], (
            scene["product"],
            scene["mode"],
            scene["pol"],
        )
        if product_key == ("GRD", "EW", "DH") and date(2025, 9, 8) <= scene[
            "acq_date"
        ] <= date(2025, 10, 24):
            outcomes = {
                "rendered": image_path(name) in stored_paths,
                "no_footprint": scene["status"] != "ok",
                "outside": not scene["areas"],
                "no_band": name not in scenes_with_band,
                "ready": True,
            }
            downloaded = any(
                path.startswith(f"/data/scenes/{name}/") for path in stored_paths
            )
            matches.append(
                {
                    **scene,
                    "outcome": next(filter(outcomes.get, outcomes)),
                    "downloaded": downloaded,
                }
            )
    return matches


def selected_scenes(data_dir: str, limit: int = 1000) -> list[dict]:
    """Return the scenes selected for harvest, with the rendered greyscale image in `grey`."""
    ready = sorted(
        (scene for scene in candidates(data_dir) if scene["outcome"] == "ready"),
        key=lambda s: s["prefix"],
    )
    scenes_by_name = {scene["scene_name"]: scene for scene in reversed(ready)}
    names = sorted(
        scenes_by_name, key=lambda name: hashlib.sha256(name.encode()).digest()
    )[:limit]
    return [
        {**scenes_by_name[name], "grey": _render_scene(data_dir, name)}
        for name in names
    ]


def amplitude_bands(data_dir: str) -> dict[tuple[str, str], np.ndarray]:
    """Return the unstretched raster of each non-empty band, keyed by (scene name, band)."""
    lines_by_band, bands = {}, {}
    for row in rows_of(data_dir, "band_lines"):
        lines_by_band.setdefault((row["scene_name"], row["band"]), {})[row["y"]] = [
            v or 0 for v in row["samples"] or ()
        ]
    for key, lines in lines_by_band.items():
        bands[key] = np.zeros((max(lines) + 1, max(map(len, lines.values())), 1), int)
        for y, line in lines.items():
            bands[key][y, : len(line), 0] = line
    return {key: band.clip(0, 65535) for key, band in bands.items() if band.size}


def _render_scene(data_dir: str, scene_name: str) -> np.ndarray:
    rows = rows_of(data_dir, "band_lines")
    lines = {
        row["y"]: row["samples"] or []
        for row in rows
        if row["scene_name"] == scene_name and row["band"] == BAND
    }
    image = np.zeros((max(lines) + 1, max(map(len, lines.values())), 1), int)
    for y, samples in lines.items():
        image[y, : len(samples), 0] = [
            min(255, max(0, (255 * (value or 0) + 500) // 1000)) for value in samples
        ]
    return image

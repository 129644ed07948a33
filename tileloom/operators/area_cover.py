"""Estimate the fraction of an area covered by the union of many footprints.

Each area is represented by uniformly spaced sample points, and each footprint by a bitmask with one bit per
point. The union of any number of footprints is then a bitwise OR, which Spark can partially aggregate
before the shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, isnull

from tileloom.kernels import polygons
from tileloom.operators.rows import Row, map_groups

# With this many lattice points, the typical estimation error is about 0.001.
AREA_SAMPLE_POINTS = 8192


def compute_area_coverage(
    matches: DataFrame, areas: DataFrame, *keys: str
) -> DataFrame:
    """Return the number of matched `scenes` and their `covered_share`, grouped by `area_name` and `keys`.

    Each area's matches are hashed into salt buckets (the `lane` column). The area's outline is replicated
    once per bucket and sorted before that bucket's footprints.
    """
    num_buckets = matches.sparkSession.sparkContext.defaultParallelism
    outline_expr = "to_json(array(ring.lat, ring.lon)) AS outline"
    corners_expr = "concat(ring.lat, ring.lon) AS corners"
    outlines = areas.selectExpr("area_name", outline_expr).selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS lane"
    )
    scenes = matches.selectExpr(
        "area_name", *keys, corners_expr, f"pmod(hash(*), {num_buckets}) AS lane"
    )
    combined = scenes.unionByName(outlines, allowMissingColumns=True)
    drop_cols = ["corners", "outline", "lane"]
    union_fn = partial(_union_footprints, keys=keys)
    sort_cols = [isnull("outline"), *keys]
    return (
        map_groups(
            combined,
            ["area_name", "lane"],
            sort_cols,
            union_fn,
            "scenes LONG, words ARRAY<LONG>",
            drop_cols,
        )
        .selectExpr("area_name", *keys, "scenes", "posexplode(words) AS (place, word)")
        .filter("word != 0 OR place = 0")
        .groupBy("area_name", *keys, "place")
        .agg(F.sum("scenes").alias("scenes"), bit_or("word").alias("word"))
        .groupBy("area_name", *keys)
        .agg(
            F.max("scenes").alias("scenes"),
            expr(f"sum(bit_count(word)) / {AREA_SAMPLE_POINTS} AS covered_share"),
        )
    )


def _union_footprints(rows: Iterator[Row], keys: Sequence[str]) -> Iterator[Row]:
    outline = next(rows)["outline"]
    for _, scenes in groupby(rows, lambda scene: [scene[key] for key in keys]):
        points = _sample_area_points(outline)
        covered_mask = False
        for scene_count, scene in enumerate(scenes, start=1):
            covered_mask = covered_mask | polygons.contains_points(
                np.reshape(scene["corners"], (2, -1)).T, *points
            )
        yield {
            **scene,
            "scenes": scene_count,
            "words": (
                np.packbits(covered_mask).view(np.int64) if covered_mask.size else [0]
            ),
        }


@lru_cache(maxsize=256)
def _sample_area_points(outline: str) -> tuple[np.ndarray, np.ndarray]:
    return polygons.sample_uniform_points(
        np.array(json.loads(outline), np.float64).T, AREA_SAMPLE_POINTS
    )

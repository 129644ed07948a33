"""Compute offsets that equalise brightness across overlapping tiles.

The offsets minimise the squared brightness differences across all seams, weighted by shared pixel count, plus a
regularisation term that anchors each tile to its original brightness. This gives a sparse, diagonally dominant
linear system per mosaic, which for large mosaics does not fit in one task. It is solved by overlapping domain
decomposition (restricted additive Schwarz, Cai and Sarkis 1999): each region is solved with a margin of
neighbouring tiles and updates only the corrections of the tiles it owns. A tile's influence decays quickly with
distance, so one or two iterations usually suffice, and the residual provides the convergence criterion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tileloom.operators.rows import Row, map_groups
from tileloom.operators.tiles import TILE_KEY
from tileloom.session import checkpoint

# Region side length and margin width, in units of the mosaic's mean tile size.
REGION_TILES = 96
MARGIN_TILES = 16

_LOCAL_TOLERANCE = 1e-6


def level_brightness(
    tiles: DataFrame,
    seams: DataFrame,
    anchor_weight: float,
    tolerance: float,
    region_tiles: int = REGION_TILES,
    margin_tiles: int = MARGIN_TILES,
) -> DataFrame:
    """Return each tile's number of `neighbours` and a brightness `correction` within `tolerance` of the optimum."""
    if anchor_weight <= 0 or tolerance <= _LOCAL_TOLERANCE:
        raise ValueError(
            f"anchor_weight must be positive and tolerance above {_LOCAL_TOLERANCE}"
        )
    adjacency = (
        seams.selectExpr(
            "mosaic_id",
            "shared_pixels",
            "stack(2, tile_a, tile_b, -mean_difference, tile_b, tile_a, mean_difference) AS (tile_index, other, step)",
        )
        .groupBy(*TILE_KEY)
        .agg(
            expr("flatten(collect_list(array(other, shared_pixels))) AS links"),
            expr("sum(shared_pixels * step) AS pull"),
        )
    )
    mean_tile_sizes = tiles.groupBy("mosaic_id").agg(
        expr("avg(height) AS tile_height"), expr("avg(width) AS tile_width")
    )
    state = checkpoint(
        tiles.join(mean_tile_sizes, "mosaic_id")
        .join(adjacency, TILE_KEY, "left")
        .selectExpr(
            *TILE_KEY,
            "y / tile_height AS row",
            "x / tile_width AS column",
            f"{anchor_weight}D * width * height AS anchor",
            "nvl(links, array()) AS links",
            "0D AS correction",
            "nvl(pull, 0D) AS residual",
        )
    )
    # The error of each correction is bounded by the maximum of abs(residual) / anchor over its mosaic.
    while not (
        unconverged := state.filter(f"abs(residual) > {tolerance}D * anchor").select(
            "mosaic_id"
        )
    ).isEmpty():
        active_tiles = state.filter("size(links) > 0").join(
            unconverged.distinct(), "mosaic_id", "left_semi"
        )
        deltas = _solve_regions(active_tiles, region_tiles, margin_tiles)
        updates = {
            name: expr(f"{name} + nvl({name}_change, 0)")
            for name in ("correction", "residual")
        }
        state = checkpoint(
            state.join(deltas, TILE_KEY, "left")
            .withColumns(updates)
            .select(*state.columns)
        )
    return state.selectExpr(
        *TILE_KEY, "int(size(links) / 2) AS neighbours", "correction"
    )


def _solve_regions(tiles: DataFrame, region_size: int, margin: int) -> DataFrame:
    for axis in ("row", "column"):
        regions_expr = f"sequence(floor(greatest({axis} - {margin}, 0) / {region_size}), floor(({axis} + {margin}) / {region_size}))"
        tiles = tiles.selectExpr("*", f"explode({regions_expr}) AS region_{axis}")
    members = tiles.selectExpr(
        "* EXCEPT (row, column, correction)",
        f"floor(row / {region_size}) = region_row AND floor(column / {region_size}) = region_column AS own",
    )
    region_key = ["mosaic_id", "region_row", "region_column"]
    drop_columns = [name for name in members.columns if name not in TILE_KEY]
    return (
        map_groups(
            members,
            region_key,
            ["tile_index"],
            _solve_region,
            "correction DOUBLE, residual DOUBLE",
            drop_columns,
        )
        .groupBy(*TILE_KEY)
        .agg(
            F.sum("correction").alias("correction_change"),
            F.sum("residual").alias("residual_change"),
        )
    )


def _solve_region(group: Iterator[Row]) -> Iterator[Row]:
    """Yield correction deltas for the tiles a region owns, and residual deltas for them and their neighbours."""
    tiles = list(group)
    tile_ids, anchor, residual, is_owned = (
        np.array([tile[name] for tile in tiles])
        for name in ("tile_index", "anchor", "residual", "own")
    )
    if not is_owned.any():
        return
    neighbour_ids, weight = (
        np.concatenate([tile["links"] for tile in tiles]).reshape(-1, 2).T
    )
    source = np.arange(len(tiles)).repeat([len(tile["links"]) // 2 for tile in tiles])
    affected_ids = np.union1d(tile_ids, neighbour_ids)
    positions = affected_ids.searchsorted(tile_ids)
    target = affected_ids.searchsorted(neighbour_ids)
    diagonal = anchor + np.bincount(source, weight)

    def matvec(vector: np.ndarray) -> np.ndarray:
        result = -np.bincount(target, weight * vector[source], len(affected_ids))
        result[positions] += diagonal * vector
        return result

    # Conjugate gradient method with a Jacobi (diagonal) preconditioner.
    delta = np.zeros(len(tiles))
    direction = residual / diagonal
    rho = residual @ direction
    while (abs(residual) > _LOCAL_TOLERANCE * anchor).any():
        matvec_direction = matvec(direction)[positions]
        step_size = rho / (direction @ matvec_direction)
        delta = delta + step_size * direction
        residual = residual - step_size * matvec_direction
        rho, rho_prev = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / rho_prev * direction

    corrections = np.zeros(len(affected_ids))
    corrections[positions] = delta * is_owned
    for row in zip(
        affected_ids.tolist(),
        corrections.tolist(),
        (-matvec(delta * is_owned)).tolist(),
        strict=True,
    ):
        if any(row[1:]):
            yield {
                "mosaic_id": tiles[0]["mosaic_id"],
                "tile_index": row[0],
                "correction": row[1],
                "residual": row[2],
            }

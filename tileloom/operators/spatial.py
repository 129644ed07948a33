"""Spatial joins between polygons.

Polygons are keyed by the coarse grid cells that their bounding boxes cover, which makes the join an
equi-join. Spark broadcasts a side only if it is small enough, and otherwise shuffles by cell and splits
skewed cells. The exact intersection test runs once per pair, in the first cell that the two boxes share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, inline, lit

from tileloom.functions.geometry import (
    bounding_box,
    boxes_intersect,
    interior_grid_points,
    polygons_intersect,
    ring_edges,
)
from tileloom.kernels.polygons import padded_convex_hull
from tileloom.operators.components import (
    MAX_EDGES_PER_TASK,
    connected_components,
    relabel,
)
from tileloom.operators.rows import Row, map_groups
from tileloom.session import checkpoint

CELL_DEGREES = 5

_AXIS_LIMITS = {"lat": 90, "lon": 180}
_CELL_KEY = ["cell_lat", "cell_lon"]
_PERIOD_CELL_KEY = ["period", "degrees", *_CELL_KEY]
_BORDER_KEY = ["degrees", *_CELL_KEY, "a", "b"]


def join_areas(
    footprints: DataFrame, areas: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return the footprint columns and `area_name`, one row per area that a footprint's `ring` intersects.

    A left join also returns rows with a null `area_name`, possibly several per footprint, even if it has matches.
    """
    area_cells = _with_other_prefix(
        _explode_grid_cells(_with_bbox_and_edges(areas)), _CELL_KEY, "area_name"
    )
    joined = _explode_grid_cells(_with_bbox_and_edges(footprints)).join(
        area_cells, _spatial_join_condition(_CELL_KEY), how
    )
    return joined.select(*footprints.columns, "area_name")


def assign_overlap_groups(
    footprints: DataFrame,
    key: str,
    kind: Sequence[str],
    max_days: int,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Add a `group` column that identifies each footprint's connected component in the overlap graph.

    Two footprints are linked if their `kind` columns match, their `acq_date` differs by at most `max_days` and
    their rings intersect. In a dense area nearly all pairs qualify, so pairs are never enumerated. Footprints that
    contain the same grid point must intersect, so each is linked to a single representative. That leaves few groups
    per location, and only their members along a shared border have to be compared.
    """
    shapes = checkpoint(
        _with_bbox_and_edges(footprints).withColumn(
            "points", interior_grid_points("edges", "box")
        )
    )
    grid_points = _explode_periods(
        shapes.select(key, *kind, "acq_date", inline("points")), max_days
    )
    point_key = [*kind, "period", "lat", "lon"]
    point_links = grid_points.join(
        grid_points.groupBy(*point_key).agg(F.min(key).alias("b")), point_key
    ).selectExpr(f"{key} AS a", "b")
    grouped = shapes.drop("points", "ring").withColumn("group", col(key))
    grouped = checkpoint(
        relabel(grouped, "group", connected_components(point_links, max_edges_per_task))
    )
    border_links = _find_cross_border_links(
        _border_members(grouped, kind, max_days), max_days
    )
    return relabel(
        grouped.drop("box", "edges"),
        "group",
        connected_components(border_links, max_edges_per_task),
    )


def find_neighbouring_groups(
    grouped: DataFrame, kind: Sequence[str], max_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shapes indexed by grid cell, and each shape paired with every group indexed in a cell it covers.

    Cell sizes differ by factors of four between grid levels. A shape is indexed at the finest level whose cells are at
    least as large as the shape, so a cell holds few groups, however small and dense the footprints are. Each shape
    also probes the coarser levels in use to find its larger neighbours.
    """
    extents = [
        f"{_clamp_coordinate_sql(f'box.max_{axis}', axis)} - {_clamp_coordinate_sql(f'box.min_{axis}', axis)}"
        for axis in _AXIS_LIMITS
    ]
    shapes = grouped.withColumn(
        "own_degrees",
        expr(f"power(4, ceil(log(4, greatest({', '.join(extents)}, 1e-9))))"),
    )
    cell_sizes = lit(shapes.agg(collect_set("own_degrees")).first()[0] or [1.0])
    shapes = shapes.withColumn("degrees", explode(cell_sizes)).filter(
        "degrees >= own_degrees"
    )
    probes = _explode_periods(_explode_grid_cells(shapes, "degrees"), max_days)
    indexed = probes.filter("degrees = own_degrees")
    join_keys = [*kind, *_PERIOD_CELL_KEY]
    group_boxes = indexed.groupBy(*join_keys, col("group").alias("b")).agg(
        _bbox_intersection()
    )
    return indexed, probes.join(group_boxes, join_keys)


def _border_members(
    grouped: DataFrame, kind: Sequence[str], max_days: int
) -> DataFrame:
    """For each cell, probe group `a` and indexed group `b`, return the shapes whose box intersects the other group's."""
    indexed, candidates = find_neighbouring_groups(grouped, kind, max_days)
    is_canonical_pair = expr("if(degrees = own_degrees, group < b, group != b)")
    join_keys = [*kind, *_PERIOD_CELL_KEY, "b"]
    shape_columns = ["acq_date", "box", "edges"]
    a_members = checkpoint(
        candidates.filter(
            is_canonical_pair & boxes_intersect("box", "near_box")
        ).selectExpr(*join_keys, "group AS a", *shape_columns)
    )
    b_members = indexed.withColumnRenamed("group", "b").join(
        a_members.groupBy(*join_keys, "a").agg(_bbox_intersection()), join_keys
    )
    b_members = b_members.filter(boxes_intersect("box", "near_box")).selectExpr(
        *_BORDER_KEY, "false AS in_a", *shape_columns
    )
    return checkpoint(
        b_members.union(
            a_members.selectExpr(*_BORDER_KEY, "true", *shape_columns)
        ).distinct()
    )


def _bbox_intersection() -> Column:
    bounds = ", ".join(
        f"{bound}(box.{bound}_{axis}) AS {bound}_{axis}"
        for axis in _AXIS_LIMITS
        for bound in ("min", "max")
    )
    return expr(f"struct({bounds}) AS near_box")


def _find_cross_border_links(members: DataFrame, max_days: int) -> DataFrame:
    """Find intersecting groups. Prefiltering on the other group's convex hull avoids pairing up near misses."""

    def compute_hull(vertices: Iterator[Row]) -> Iterator[Row]:
        first = next(vertices)
        ring = padded_convex_hull(
            (vertex["lat"], vertex["lon"]) for vertex in chain([first], vertices)
        )
        yield {**first, "in_a": not first["in_a"], "ring": ring}

    side_key = [*_BORDER_KEY, "in_a"]
    vertices = members.selectExpr(*side_key, "inline(edges.a)")
    hulls = map_groups(
        vertices,
        side_key,
        ["lat", "lon"],
        compute_hull,
        "ring ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>",
    )
    candidates = members.join(
        hulls.select(*side_key, ring_edges("ring").alias("hull")), side_key
    )
    candidates = checkpoint(
        candidates.filter(polygons_intersect("edges", "box", "hull")).drop("hull")
    )
    join_condition = expr(
        f"abs(datediff(acq_date, other_date)) <= {max_days}"
    ) & _spatial_join_condition(_BORDER_KEY, "degrees")
    b_candidates = _with_other_prefix(
        candidates.filter("NOT in_a"), _BORDER_KEY, "acq_date AS other_date"
    )
    return (
        candidates.filter("in_a")
        .join(b_candidates, join_condition, "left_semi")
        .select("a", "b")
    )


def _explode_periods(rows: DataFrame, max_days: int) -> DataFrame:
    """Explode rows so that two share a `period` if and only if their dates are at most `max_days` apart."""
    return rows.selectExpr(
        "*",
        f"explode(sequence(unix_date(acq_date) - {max_days}, unix_date(acq_date))) AS period",
    )


def _with_bbox_and_edges(polygons: DataFrame) -> DataFrame:
    return polygons.withColumns(
        {"box": bounding_box("ring"), "edges": ring_edges("ring")}
    )


def _explode_grid_cells(
    shapes: DataFrame, degrees: str | int = CELL_DEGREES
) -> DataFrame:
    for axis in _AXIS_LIMITS:
        cells_sql = f"sequence({_cell_index_sql(f'box.min_{axis}', axis, degrees)}, {_cell_index_sql(f'box.max_{axis}', axis, degrees)})"
        shapes = shapes.selectExpr(
            "*", f"explode_outer(if(edges IS NULL, NULL, {cells_sql})) AS cell_{axis}"
        )
    return shapes


def _cell_index_sql(coordinate: str, axis: str, degrees: str | int) -> str:
    return f"floor({_clamp_coordinate_sql(coordinate, axis)} / {degrees})"


def _clamp_coordinate_sql(coordinate: str, axis: str) -> str:
    """Return SQL that clamps a coordinate to its valid range, which bounds the number of cells per polygon."""
    return f"least(greatest({coordinate}, -{_AXIS_LIMITS[axis]}), {_AXIS_LIMITS[axis]})"


def _with_other_prefix(
    shapes: DataFrame, keys: Sequence[str], *extra_exprs: str
) -> DataFrame:
    return shapes.selectExpr(
        *extra_exprs, *[f"{name} AS other_{name}" for name in (*keys, "box", "edges")]
    )


def _spatial_join_condition(
    keys: Sequence[str], degrees: str | int = CELL_DEGREES
) -> Column:
    """Build a join condition that matches keys in the boxes' first shared cell, then tests for exact intersection."""
    key_conditions = [f"{name} = other_{name}" for name in keys]
    overlap_corner = {
        axis: f"greatest(box.min_{axis}, other_box.min_{axis})" for axis in _AXIS_LIMITS
    }
    first_cell_conditions = [
        f"{_cell_index_sql(coordinate, axis, degrees)} >= cell_{axis}"
        for axis, coordinate in overlap_corner.items()
    ]
    prefilter = expr(
        " AND ".join(key_conditions + first_cell_conditions)
    ) & boxes_intersect("box", "other_box")
    return prefilter & polygons_intersect("edges", "box", "other_edges")

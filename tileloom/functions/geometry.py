"""Planar polygons represented as rings of (lat, lon) points.

Rings are implicitly closed. A polygon includes its boundary and its interior, defined by the even-odd rule;
it may be concave and have either winding order. Coordinates do not wrap at the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tileloom.functions.sql import let

_AXES = ("lat", "lon")
_NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def parse_ring(text: str) -> Column:
    """Parse "lat,lon lat,lon ..." into points in input order; null if any is malformed or there are fewer than three."""
    lat, lon = (
        f"try_cast(split_part(word, ',', {part_index}) AS DOUBLE)"
        for part_index in (1, 2)
    )
    point = rf"if(word RLIKE r'\A{_NUMBER_PATTERN},{_NUMBER_PATTERN}\z', named_struct('lat', {lat}, 'lon', {lon}), NULL)"
    points = rf"transform(regexp_extract_all({text}, r'(?U)\S+', 0), word -> {point})"
    all_finite = (
        "forall(points, p -> greatest(abs(p.lat), abs(p.lon)) < double('Infinity'))"
    )
    return expr(
        let("points", points, f"if(size(points) >= 3 AND {all_finite}, points, NULL)")
    )


def bounding_box(ring: str) -> Column:
    return expr(
        f"""named_struct('min_lat', array_min({ring}.lat), 'max_lat', array_max({ring}.lat),
                         'min_lon', array_min({ring}.lon), 'max_lon', array_max({ring}.lon))"""
    )


def ring_edges(ring: str) -> Column:
    """Return a ring's edges as structs of endpoints `a` and `b`, the format the predicates below expect."""
    return expr(
        f"transform({ring}, (p, i) -> named_struct('a', p, 'b', {ring}[(i + 1) % size({ring})]))"
    )


def boxes_intersect(left: str, right: str) -> Column:
    return expr(
        f"""{left}.min_lat <= {right}.max_lat AND {right}.min_lat <= {left}.max_lat
            AND {left}.min_lon <= {right}.max_lon AND {right}.min_lon <= {left}.max_lon"""
    )


def polygons_intersect(edges: str, bbox: str, other_edges: str) -> Column:
    """Return whether two polygons intersect: their boundaries share a point, or one contains the other.

    `other_edges` is prefiltered by the first polygon's bounding box before the pairwise edge comparison,
    so a long coastline needs only a linear scan.
    """
    overlaps_bbox = " AND ".join(
        f"least(f.a.{axis}, f.b.{axis}) <= {bbox}.max_{axis} AND greatest(f.a.{axis}, f.b.{axis}) >= {bbox}.min_{axis}"
        for axis in _AXES
    )
    edges_intersect = f"exists({other_edges}, f -> {overlaps_bbox} AND exists({edges}, e -> {_edges_intersect_sql('e', 'f')}))"
    is_contained = f"{_contains_point_sql(other_edges, f'{edges}[0].a')} OR {_contains_point_sql(edges, f'{other_edges}[0].a')}"
    return expr(f"{edges_intersect} OR {is_contained}")


def interior_grid_points(edges: str, bbox: str) -> Column:
    """Return the points of a coarse grid over the bounding box that fall inside the polygon.

    The grid step is a power of two, so grids for polygons of different sizes share points.
    """
    half_extents = f"{bbox}.max_lat / 2 - {bbox}.min_lat / 2, {bbox}.max_lon / 2 - {bbox}.min_lon / 2"
    magnitude = f"greatest(abs({bbox}.min_lat), abs({bbox}.min_lon), 1)"
    step = f"power(2, floor(log2(greatest(least({half_extents}), greatest({half_extents}) / 128, {magnitude} / 1e9))))"
    rows, columns = (
        f"sequence(ceil({bbox}.min_{axis} / step), floor({bbox}.max_{axis} / step))"
        for axis in _AXES
    )
    row = f"transform({columns}, j -> named_struct('lat', i * step, 'lon', j * step))"
    grid = f"flatten(transform({rows}, i -> {row}))"
    return expr(
        let(
            "step",
            step,
            f"filter({grid}, point -> {_contains_point_sql(edges, 'point')})",
        )
    )


def _orientation_sql(edge: str, point: str) -> str:
    """Return SQL evaluating to 1, 0 or -1 when the point is left of, on or right of the line through the edge."""
    return f"""signum(({edge}.b.lon - {edge}.a.lon) * ({point}.lat - {edge}.a.lat)
                      - ({edge}.b.lat - {edge}.a.lat) * ({point}.lon - {edge}.a.lon))"""


def _edges_intersect_sql(left: str, right: str) -> str:
    conditions = []
    for e, f in ((left, right), (right, left)):
        conditions += [
            f"least({e}.a.{axis}, {e}.b.{axis}) <= greatest({f}.a.{axis}, {f}.b.{axis})"
            for axis in _AXES
        ]
    for e, f in ((left, right), (right, left)):
        conditions.append(
            f"{_orientation_sql(e, f'{f}.a')} * {_orientation_sql(e, f'{f}.b')} <= 0"
        )
    return " AND ".join(conditions)


def _contains_point_sql(edges: str, point: str) -> str:
    straddles = f"(side.a.lat > {point}.lat) != (side.b.lat > {point}.lat)"
    crosses_ray = f"{straddles} AND {_orientation_sql('side', point)} = signum(side.b.lat - side.a.lat)"
    return f"size(filter({edges}, side -> {crosses_ray})) % 2 = 1"

"""Compute tile offsets from image dimensions alone.

In "clamped" edge mode, all tiles are equal squares and the last tile on each axis is shifted back to align with
the image edge. In "ragged" mode, a tile starts at every stride and edge tiles are truncated.
All functions expect the columns `height`, `width`, `tile_size` and `overlap`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Grid:
    """Python equivalent of `tile_grid`, for tasks that have already validated the header by decoding the image."""

    side: int
    ys: list[int]
    xs: list[int]

    @classmethod
    def of(cls, image: Mapping[str, int], edge: str) -> Grid:
        lengths = image["height"], image["width"]
        side = (
            min(image["tile_size"], *lengths)
            if edge == "clamped"
            else image["tile_size"]
        )
        stride = max(side - image["overlap"], 1)
        if edge == "clamped":
            return cls(
                side,
                *(
                    [*range(0, length - side, stride), length - side]
                    for length in lengths
                ),
            )
        return cls(side, *([*range(0, length, stride)] for length in lengths))


def tile_grid(edge: str) -> Column:
    """Return a struct of tile size `side` and offsets `ys` and `xs`, or null if the size or overlap is invalid."""
    return expr(grid_sql(edge))


def grid_sql(edge: str) -> str:
    grid = f"named_struct('side', {_tile_size_sql(edge)}, 'ys', {_starts('height', edge)}, 'xs', {_starts('width', edge)})"
    return f"if({valid_grid_sql(edge)}, {grid}, NULL)"


def grid_fits(edge: str) -> Column:
    return expr(valid_grid_sql(edge))


def valid_grid_sql(edge: str) -> str:
    is_single_tile = (
        f"greatest(height, width) <= {_tile_size_sql(edge)}"
        if edge == "clamped"
        else "false"
    )
    return f"(height > 0 AND width > 0 AND overlap >= 0 AND (overlap < {_tile_size_sql(edge)} OR {is_single_tile}))"


def tile_count(edge: str) -> Column:
    return expr(
        f"if({valid_grid_sql(edge)}, {_axis_tile_count_sql('height', edge)} * {_axis_tile_count_sql('width', edge)}, NULL)"
    )


def tile_pixels(edge: str) -> Column:
    """Return the total pixel count across all tiles, which measures the image's inference cost."""
    return expr(
        f"if({valid_grid_sql(edge)}, try_multiply({_tiled_length_sql('height', edge)}, {_tiled_length_sql('width', edge)}), NULL)"
    )


def _tile_size_sql(edge: str) -> str:
    return "least(tile_size, height, width)" if edge == "clamped" else "tile_size"


def _stride_sql(edge: str) -> str:
    return f"greatest({_tile_size_sql(edge)} - overlap, 1)"


def _starts(axis: str, edge: str) -> str:
    if edge == "ragged":
        return f"sequence(0, {axis} - 1, {_stride_sql(edge)})"
    last_offset = f"{axis} - {_tile_size_sql(edge)}"
    return f"array_union(sequence(0, {last_offset}, {_stride_sql(edge)}), array({last_offset}))"


def _axis_tile_count_sql(axis: str, edge: str) -> str:
    if edge == "ragged":
        return f"(({axis} - 1) div {_stride_sql(edge)} + 1)"
    return f"(({axis} - {_tile_size_sql(edge)} + {_stride_sql(edge)} - 1) div {_stride_sql(edge)} + 1)"


def _tiled_length_sql(axis: str, edge: str) -> str:
    if edge == "ragged":
        # Full tiles come first. The rest are truncated at the edge, so each is one stride shorter than the last.
        stride = _stride_sql(edge)
        count = _axis_tile_count_sql(axis, edge)
        full_count = (
            f"(greatest(bigint({axis}) - tile_size + {stride}, 0) div {stride})"
        )
        return f"({full_count} * tile_size + ({count} - {full_count}) * (2L * {axis} - {stride} * ({full_count} + {count} - 1)) div 2)"
    return f"{_axis_tile_count_sql(axis, edge)} * {_tile_size_sql(edge)}"

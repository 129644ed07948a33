"""A splittable Spark data source for TIFF files of any size.

    spark.read.format("tiff").load(folder)

Files are split by byte range, like Parquet files, so planning needs only the listing and opens no files. Each task
reads the TIFF directory, decodes the strips or tiles that start in its range, and emits them as patches that never
cross a mosaic block boundary. Row size and task memory are bounded regardless of file or strip size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tileloom.folders import Folder
from tileloom.kernels import raster, tiff
from tileloom.kernels.decoding import DECODE_ERRORS, read_geo_fields
from tileloom.operators.mosaics import BLOCK_SIZE
from tileloom.operators.rows import Row, to_batches
from tileloom.session import ship_package
from tileloom.store import Store, describe_error

TASK_BYTES = 64 << 20

# Estimated cost of opening a file, expressed in bytes read.
_FILE_OPEN_COST_BYTES = 256 << 10
_READ_AHEAD_BYTES = 4 << 20
# Thin strips are merged up to the height of a block, subject to this size limit.
_MAX_MERGED_BYTES = 64 << 20


class Window(NamedTuple):
    """A pixel window covering rows [top, bottom) and columns [left, right). Defaults to the whole image."""

    top: int = 0
    left: int = 0
    bottom: int = 2**31
    right: int = 2**31

    def meets(self, y: int, x: int, height: int, width: int) -> bool:
        return max(y, self.top) < min(y + height, self.bottom) and max(
            x, self.left
        ) < min(x + width, self.right)

    def crops(
        self, bands: Iterable[raster.PlacedImage]
    ) -> Iterator[raster.PlacedImage]:
        for y, x, band in bands:
            if self.meets(y, x, *band.shape[:2]):
                top, left = max(y, self.top), max(x, self.left)
                yield top, left, band[
                    top - y : self.bottom - y, left - x : self.right - x
                ]


def read_tiffs(
    spark: SparkSession,
    path: str,
    task_bytes: int = TASK_BYTES,
    window: Window = Window(),
) -> DataFrame:
    """Register the data source and read a single file or all files under a folder."""
    ship_package(spark)
    spark.dataSource.register(TiffSource)
    options = {
        "taskBytes": task_bytes,
        "minTasks": spark.sparkContext.defaultParallelism,
    }
    return spark.read.load(
        Folder(spark, path).resolved(), TiffSource.name(), **options, **window._asdict()
    )


class TiffSource(DataSource):
    """Data source with one row per patch: RGB `pixels`, position, image size and `path` relative to the folder.

    A corrupt file never fails a task. It produces a row with only `path` and `error`, alongside any patches decoded
    from other parts of the file. `taskBytes` caps the bytes read per task, and `minTasks` sets the parallelism for
    small inputs. If any of `top`, `left`, `bottom` or `right` is set, only the strips or tiles that intersect that
    `Window` are decoded.

    For georeferenced images, the patch at the origin includes `map_tags` as JSON.
    """

    @classmethod
    def name(cls) -> str:
        return "tiff"

    def schema(self) -> str:
        geometry_fields = (
            "picture_height INT, picture_width INT, y INT, x INT, height INT, width INT"
        )
        return f"path STRING, {geometry_fields}, pixels BINARY, map_tags STRING, error STRING"

    def reader(self, schema: StructType) -> DataSourceReader:
        split_options = int(self.options.get("taskBytes", TASK_BYTES)), int(
            self.options.get("minTasks", 1)
        )
        window = Window(
            **{
                side: int(self.options[side])
                for side in Window._fields
                if side in self.options
            }
        )
        return _TiffReader(
            self.options["path"], *split_options, window, to_arrow_schema(schema)
        )


@dataclass
class _TiffReader(DataSourceReader):
    root: str
    task_bytes: int
    min_tasks: int
    window: Window
    schema: pa.Schema

    def partitions(self) -> list[InputPartition]:
        """Split large files and pack small ones into partitions, each with a store and (path, start, stop) ranges."""
        store, files = _list_file_sizes(self.root)
        total_bytes = sum(size + _FILE_OPEN_COST_BYTES for _, size in files)
        max_split_bytes = min(self.task_bytes, total_bytes // self.min_tasks + 1)
        tasks = [[]]
        current_bytes = 0
        for path, size in files:
            for start in range(0, max(size, 1), max_split_bytes):
                if current_bytes >= max_split_bytes:
                    tasks.append([])
                    current_bytes = 0
                tasks[-1].append((path, start, min(start + max_split_bytes, size)))
                current_bytes += (
                    min(max_split_bytes, size - start) + _FILE_OPEN_COST_BYTES
                )
        return [InputPartition((store, ranges)) for ranges in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        store, ranges = partition.value
        return to_batches(
            (
                row
                for split in ranges
                for row in _read_range(store, *split, self.window)
            ),
            self.schema,
        )


class _FileBytes:
    """A file wrapper that supports bytes-style slicing, backed by a read-ahead buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._start = 0
        self._held = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            num_bytes = min(max(stop - start, _READ_AHEAD_BYTES), self._size - start)
            self._start, self._held = start, self._file.read_at(num_bytes, start)
        return self._held[start - self._start : stop - self._start]


def _list_file_sizes(root: str) -> tuple[Store, list[tuple[str, int]]]:
    parent, _, name = root.rpartition("/")
    if name and (file_info := Store(parent or "/").status(f"/{name}")):
        return Store(parent or "/"), [(f"/{name}", file_info.size)]
    return Store(root), sorted(Store(root).file_sizes().items())


def _read_range(
    store: Store, path: str, start: int, stop: int, window: Window
) -> Iterator[Row]:
    with store.random_access(path) as file:
        content = _FileBytes(file)
        try:
            layout = tiff.Layout(content)
            image_metadata = {
                "path": path,
                "picture_height": layout.height,
                "picture_width": layout.width,
            }
            for y, x, band in _merge_adjacent_bands(
                _read_bands(layout, start, stop, window)
            ):
                for left in (
                    x,
                    *range(
                        x - x % BLOCK_SIZE + BLOCK_SIZE, x + band.shape[1], BLOCK_SIZE
                    ),
                ):
                    patch = raster.to_rgb(
                        band[:, left - x : left - x + BLOCK_SIZE - left % BLOCK_SIZE]
                    )
                    bounds = {
                        "y": y,
                        "x": left,
                        "height": patch.shape[0],
                        "width": patch.shape[1],
                    }
                    tags = _read_map_tags_json(content) if y == left == 0 else None
                    yield {
                        **image_metadata,
                        **bounds,
                        "pixels": raster.to_bytes(patch),
                        "map_tags": tags,
                    }
        except DECODE_ERRORS as error:
            yield {"path": path, "error": describe_error(error)}


def _read_map_tags_json(content: _FileBytes) -> str | None:
    fields = read_geo_fields(content, (*tiff.GEOTIFF_TAGS, tiff.MODEL_TRANSFORMATION))
    return json.dumps(fields) if fields else None


def _read_bands(
    layout: tiff.Layout, start: int, stop: int, window: Window
) -> Iterator[raster.PlacedImage]:
    for segment in layout.pieces(start, stop):
        if window.meets(segment.top, segment.left, segment.rows, layout.piece_width):
            yield from window.crops(layout.read(segment, BLOCK_SIZE))


def _merge_adjacent_bands(
    bands: Iterable[raster.PlacedImage],
) -> Iterator[raster.PlacedImage]:
    """Merge vertically adjacent bands within the same row of blocks."""
    buf, top, left, bottom = [], 0, 0, 0
    for y, x, band in bands:
        if buf and (
            (y, x) != (bottom, left)
            or y % BLOCK_SIZE == 0
            or (y - top) * band[0].nbytes > _MAX_MERGED_BYTES
        ):
            yield top, left, np.concatenate(buf)
            buf = []
        top = top if buf else y
        left = x
        bottom = y + len(band)
        buf.append(band)
    if buf:
        yield top, left, np.concatenate(buf)

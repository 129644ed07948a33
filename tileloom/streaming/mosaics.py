"""Incremental mosaics that handle late and retried tiles at a cost proportional to the change, not the history.

Pixels are offloaded to blob storage by the task that reads them and are never shuffled. Spark's state holds the latest
attempt of each tile and the pixel locations of each block's tiles. A batch blends only the blocks whose tiles have
changed, reading just the scanlines they need, and upserts them into the `merged_blocks` table.

A stored block covers only the extent of its own tiles. It is padded with black to the mosaic's edge at read time, so
a change in the mosaic's extent does not rewrite any stored block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import tee
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, sha2, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from tileloom.folders import RunFolder
from tileloom.functions.pixels import padded
from tileloom.kernels import raster
from tileloom.kernels.canvas import Canvas
from tileloom.operators.mosaics import (
    BLOCK_SIZE,
    BLOCK_KEY,
    BLOCK_SUMMARY_COLUMNS,
    split_tiles_by_block,
    with_block_sizes,
    with_pixels,
)
from tileloom.operators.rows import map_rows
from tileloom.operators.tiles import TILE_KEY, prefilter_attempts
from tileloom.settings import DEFAULT_SETTINGS, Settings
from tileloom.sinks.blobs import LOCATOR_SCHEMA, ByteRange, fetch_byte_ranges, stash
from tileloom.sinks.table import DELETED_COLUMN
from tileloom.sources.tables import stream_parquet
from tileloom.store import Store
from tileloom.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    replay,
    await_termination,
    get_backfill_schedule,
    start_stateful_query,
)
from tileloom.workspace import Workspace

_BLOCKS_TABLE = "merged_blocks"
_POSITION_COLUMNS = ("y", "x", "height", "width")
# A null `file` is a tombstone: the tile has been removed from that position.
_TILE_FIELDS = ("tile_index", *_POSITION_COLUMNS, "file", "start")
_TILE_SCHEMA = (
    "tile_index BIGINT, y INT, x INT, height INT, width INT, file STRING, start BIGINT"
)
_BLOCKS_PER_TASK = 512
# Neighbouring tiles tend to arrive together, so they share one state entry.
_TILES_PER_BATCH = 64

_place_of = itemgetter(*_POSITION_COLUMNS)
_tile_of = itemgetter(*_TILE_FIELDS)
_Move = Row("mosaic_id", *_TILE_FIELDS)
_Block = Row(*BLOCK_KEY, "tiles")


def blend_tiles_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay the tiles through `serve_mosaics` and return the final blocks."""
    workspace = Workspace(spark, output_root)
    replay(serve_mosaics, workspace, data_dir, "tiles")
    return merged_blocks(workspace).select(*BLOCK_SUMMARY_COLUMNS)


def serve_mosaics(
    attempts: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep mosaics up to date from a stream of tiles that may be late, duplicated or retried."""
    return _start_mosaic_query(
        _offload_tile_pixels(attempts, workspace), workspace, settings, schedule
    )


def merge_tiles(
    attempts: DataFrame, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge a static table of tile attempts into the mosaics and return `merged_blocks`.

    The merge is idempotent, and an interrupted merge is completed by the next one.
    """
    tiles = _offload_tile_pixels(attempts, workspace)
    inbox = workspace.folder.below("/tables/inbox/merge_tiles")
    tiles.write.parquet(RunFolder(inbox, "delivery").folder.root)
    tile_stream = stream_parquet(workspace.spark, inbox.root, tiles.schema.toDDL())
    await_termination(
        _start_mosaic_query(
            tile_stream, workspace, settings, get_backfill_schedule(attempts)
        )
    )
    return merged_blocks(workspace)


def merged_blocks(workspace: Workspace) -> DataFrame:
    """Return the current blocks, sized to their mosaic's extent, with `mosaic_height` and `mosaic_width`."""
    stored_blocks = workspace.table(_BLOCKS_TABLE).read()
    extents = stored_blocks.groupBy("mosaic_id").agg(
        expr(f"max(block_y * {BLOCK_SIZE}L + height) AS mosaic_height"),
        expr(f"max(block_x * {BLOCK_SIZE}L + width) AS mosaic_width"),
    )
    # Join only the keys on mosaic_id, so a large mosaic's pixels stay partitioned by block and cause no skew.
    blocks = stored_blocks.join(
        with_block_sizes(
            stored_blocks.select(BLOCK_KEY).join(extents, "mosaic_id")
        ).hint("merge"),
        BLOCK_KEY,
    )
    needs_padding = expr("height < block_height OR width < block_width")
    padded_pixels = padded("pixels", "width", "block_height", "block_width")
    resized_columns = {
        "pixels": when(needs_padding, padded_pixels).otherwise(col("pixels")),
        "sha256": when(needs_padding, sha2(padded_pixels, 256)).otherwise(
            col("sha256")
        ),
        "height": col("block_height"),
        "width": col("block_width"),
    }
    return blocks.withColumns(resized_columns).drop("block_height", "block_width")


def _pixel_store(workspace: Workspace) -> Store:
    return workspace.folder.below("/tables/tile_pixels").as_store()


def _offload_tile_pixels(attempts: DataFrame, workspace: Workspace) -> DataFrame:
    offload_pixels = partial(stash, column="pixels", store=_pixel_store(workspace))
    tiles = map_rows(
        prefilter_attempts(attempts),
        offload_pixels,
        f"locator {LOCATOR_SCHEMA}",
        ["pixels"],
    )
    return tiles.select(
        *TILE_KEY, "attempt", *_POSITION_COLUMNS, "locator.file", "locator.start"
    )


def _start_mosaic_query(
    tiles: DataFrame, workspace: Workspace, settings: Settings, schedule: Schedule
) -> StreamingQuery:
    blend = partial(_blend, store=_pixel_store(workspace), settings=settings)

    def upsert_blocks(changed_blocks: DataFrame, batch_id: int) -> None:
        num_blocks = changed_blocks.count()
        num_partitions = max(
            num_blocks // _BLOCKS_PER_TASK + 1,
            min(num_blocks, workspace.spark.sparkContext.defaultParallelism),
        )
        blend_schema = f"height INT, width INT, pixels BINARY, sample_sum BIGINT, {DELETED_COLUMN} BOOLEAN"
        blocks = map_rows(
            changed_blocks.repartition(num_partitions, *BLOCK_KEY),
            blend,
            blend_schema,
            ["tiles"],
        )
        workspace.table(_BLOCKS_TABLE).upsert(
            blocks.withColumn("sha256", sha2("pixels", 256)), BLOCK_KEY, batch_id
        )

    tile_buckets = tiles.withColumn(
        "lot", expr(f"tile_index div {_TILES_PER_BATCH}")
    ).groupBy("mosaic_id", "lot")
    tile_changes = tile_buckets.transformWithState(
        _LatestAttemptProcessor(), f"mosaic_id BIGINT, {_TILE_SCHEMA}", "Append", "None"
    )
    changes_by_block = (
        split_tiles_by_block(tile_changes)
        .select(*BLOCK_KEY, *_TILE_FIELDS)
        .groupBy(*BLOCK_KEY)
    )
    block_schema = f"mosaic_id BIGINT, block_y INT, block_x INT, tiles ARRAY<STRUCT<{_TILE_SCHEMA}>>"
    block_changes = changes_by_block.transformWithState(
        _BlockTilesProcessor(), block_schema, "Append", "None"
    )
    return start_stateful_query(
        block_changes, _BLOCKS_TABLE, upsert_blocks, workspace, schedule, "append"
    )


class _LatestAttemptProcessor(StatefulProcessor):
    """Emits each attempt that supersedes its tile's stored attempt, plus a tombstone for the previous position."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        attempt_schema = (
            "tile_index BIGINT, attempt INT, y INT, x INT, height INT, width INT"
        )
        self.best = handle.getValueState(
            "best", f"tiles ARRAY<STRUCT<{attempt_schema}>>"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        (stored_attempts,) = self.best.get() or ([],)
        latest_attempts = {index: fields for index, *fields in stored_attempts}
        for tile in sorted(rows, key=itemgetter("attempt"), reverse=True):
            previous = latest_attempts.get(tile.tile_index)
            if previous and previous[0] >= tile.attempt:
                continue
            if previous:
                yield _Move(tile.mosaic_id, tile.tile_index, *previous[1:], None, None)
            latest_attempts[tile.tile_index] = tile.attempt, *_place_of(tile)
            yield _Move(tile.mosaic_id, *_tile_of(tile))
        self.best.update(
            ([(index, *fields) for index, fields in latest_attempts.items()],)
        )


class _BlockTilesProcessor(StatefulProcessor):
    """Emits all current tiles of each changed block, sorted by tile index."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState(
            "current", f"tiles ARRAY<STRUCT<{_TILE_SCHEMA}>>"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        (stored_tiles,) = self.current.get() or ([],)
        tiles_by_index = {tile[0]: tuple(tile) for tile in stored_tiles}
        for change in sorted(rows, key=lambda row: row.file is not None):
            tiles_by_index[change.tile_index] = change.file and _tile_of(change)
        current_tiles = sorted(filter(None, tiles_by_index.values()))
        self.current.update((current_tiles,))
        yield _Block(*key, current_tiles)


def _tile_byte_range_in_block(block: dict, tile: dict) -> ByteRange:
    """Return the byte range of the tile's scanlines that overlap the block."""
    (row_slice, _), row_stride = (
        raster.overlap(
            tile["y"], tile["height"], block["block_y"] * BLOCK_SIZE, BLOCK_SIZE
        ),
        3 * tile["width"],
    )
    return ByteRange(
        tile["file"],
        tile["start"] + row_slice.start * row_stride,
        (row_slice.stop - row_slice.start) * row_stride,
    )


def _blend(blocks: Iterator[dict], store: Store, settings: Settings) -> Iterator[dict]:
    blocks, lookahead = tee(blocks)
    scanlines = fetch_byte_ranges(
        (
            _tile_byte_range_in_block(block, tile)
            for block in lookahead
            for tile in block["tiles"] or ()
        ),
        store,
    )
    for block in blocks:
        if not (tiles := block["tiles"]):
            yield block | {DELETED_COLUMN: True}
            continue
        top = block["block_y"] * BLOCK_SIZE
        left = block["block_x"] * BLOCK_SIZE
        height = min(
            max(tile["y"] + tile["height"] for tile in tiles) - top, BLOCK_SIZE
        )
        width = min(max(tile["x"] + tile["width"] for tile in tiles) - left, BLOCK_SIZE)
        canvas = Canvas(
            top, left, height, width, settings.blending, settings.sigma_ratio
        )
        for tile in tiles:
            _, col_slice = canvas.visible(*_place_of(tile))
            canvas.add(
                *_place_of(tile),
                raster.as_image(next(scanlines), tile["width"])[:, col_slice],
            )
        yield with_pixels(block, canvas.finish())

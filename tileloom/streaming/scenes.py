"""Streaming service that emits alerts for new radar scenes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tileloom.operators.scenes import parse_footprints
from tileloom.operators.spatial import join_areas
from tileloom.session import cached
from tileloom.sources.tables import read_table
from tileloom.streaming.runner import AVAILABLE_NOW, Schedule, replay, start
from tileloom.workspace import Workspace


def scene_alerts_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay the bucket listing through `serve_scene_alerts` and return all alerts."""
    workspace = Workspace(spark, output_root)
    areas = read_table(spark, data_dir, "areas")
    replay(
        partial(serve_scene_alerts, areas=areas), workspace, data_dir, "scene_objects"
    )
    return workspace.table("scene_alerts").read()


def serve_scene_alerts(
    objects: DataFrame,
    areas: DataFrame,
    workspace: Workspace,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Emit an alert for each area a scene intersects as soon as its manifest lands; quarantine invalid manifests."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_footprints(batch_df)) as manifests:
            invalid_manifests = manifests.filter("status != 'ok'").selectExpr(
                "prefix", "status AS reason", "modified_at AS landed_at"
            )
            workspace.table("quarantined_manifests").append(
                invalid_manifests, mark=batch_id
            )
            alerts = join_areas(manifests.filter("status = 'ok'"), areas)
            alerts = alerts.selectExpr(
                "prefix",
                "area_name",
                "scene_name",
                "acq_date",
                "modified_at AS landed_at",
            )
            workspace.table("scene_alerts").append(alerts, mark=batch_id)

    return start(objects, "scene_alerts", process_batch, workspace, schedule)

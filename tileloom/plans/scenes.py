"""Jobs that catalog the radar scene bucket and analyze its ground coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    datediff,
    expr,
    lead,
    sort_array,
    struct,
)

from tileloom.functions.geometry import bounding_box
from tileloom.operators.area_cover import compute_area_coverage
from tileloom.operators.scenes import (
    SCENE_TYPE_COLUMNS,
    catalog,
    parse_footprints,
    with_prefixes,
    with_scene_columns,
)
from tileloom.operators.spatial import join_areas, assign_overlap_groups
from tileloom.session import checkpoint
from tileloom.settings import DEFAULT_REQUEST, HarvestRequest
from tileloom.sources.tables import read_table
from tileloom.workspace import Workspace


def scene_catalog(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build a scene catalog from the bucket listing, and quarantine object keys that match no scene.

    The table is partitioned by product, mode and polarisation and sorted by date, enabling data skipping on all four.
    """
    workspace = Workspace(spark, output_root)
    objects = read_table(spark, data_dir, "scene_objects")
    unmatched_objects = with_scene_columns(with_prefixes(objects)).filter(
        "acq_date IS NULL"
    )
    workspace.table("stray_objects").replace(
        unmatched_objects.select("object_key", "size_bytes", "modified_at")
    )
    cluster_columns = [*SCENE_TYPE_COLUMNS, "acq_date"]
    scenes = (
        catalog(objects)
        .hint("rebalance", *cluster_columns)
        .sortWithinPartitions(*cluster_columns)
    )
    return workspace.publish("scene_catalog", scenes, SCENE_TYPE_COLUMNS)


def scene_calendar(
    spark: SparkSession, data_dir: str, request: HarvestRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Count scenes by type for each day in the requested date range, including days with no scenes."""
    start = f"DATE '{request.start}'"
    end = f"DATE '{request.end}'"
    metrics = {
        "scenes": "count(*)",
        "with_manifest": "count_if(has_manifest)",
        "total_bytes": "sum(total_bytes)",
    }
    return (
        catalog(read_table(spark, data_dir, "scene_objects"))
        .groupBy(
            *SCENE_TYPE_COLUMNS,
            expr(f"if(acq_date BETWEEN {start} AND {end}, acq_date, NULL) AS day"),
        )
        .agg(
            struct(
                *[expr(f"{agg_sql} AS {name}") for name, agg_sql in metrics.items()]
            ).alias("totals")
        )
        .groupBy(*SCENE_TYPE_COLUMNS)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(day, totals)) FILTER (WHERE day IS NOT NULL)) AS by_day"
            )
        )
        .selectExpr("*", f"explode(sequence({start}, {end})) AS acq_date")
        .selectExpr(
            "acq_date",
            *SCENE_TYPE_COLUMNS,
            *[f"nvl(by_day[acq_date].{name}, 0) AS {name}" for name in metrics],
        )
    )


def scene_footprints(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Parse each scene's ground footprint from its manifest, and quarantine missing or malformed manifests.

    `status` is "no_manifest", "bad_xml", "no_footprint", "bad_coordinates" or "ok". Only "ok" rows have a `ring`
    (as given in the manifest) and a bounding box. Writes the `scene_footprints` and `bad_manifests` tables.
    """
    workspace = Workspace(spark, output_root)
    objects = read_table(spark, data_dir, "scene_objects")
    footprints = (
        catalog(objects)
        .select("prefix")
        .join(parse_footprints(objects), "prefix", "left")
    )
    footprints = footprints.withColumn("box", bounding_box("ring")).selectExpr(
        "prefix",
        "nvl(status, 'no_manifest') AS status",
        "ring",
        "array_size(ring) AS points",
        "box.*",
    )
    published = workspace.publish("scene_footprints", footprints)
    workspace.table("bad_manifests").replace(
        published.filter("status != 'ok'").selectExpr("prefix", "status AS reason")
    )
    return published


def scenes_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scenes to the areas of interest that their footprints intersect, including boundary-only contact."""
    return _match_footprints_to_areas(spark, data_dir).select(
        "prefix", "area_name", "scene_name", "acq_date"
    )


def area_revisit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area's revisit frequency and its longest gap between acquisition dates.

    A scene listed under multiple dates is counted on the earliest. The window sorts only each area's distinct dates.
    """
    daily_visits = (
        _match_footprints_to_areas(spark, data_dir)
        .groupBy("area_name", "scene_name")
        .agg(sort_array(collect_set("acq_date")).alias("days"))
        .selectExpr("area_name", "posexplode(days) AS (place, day)")
        .groupBy("area_name", "day")
        .agg(expr("count_if(place = 0) AS new_scenes"))
        .withColumn(
            "gap",
            datediff(
                lead("day").over(Window.partitionBy("area_name").orderBy("day")), "day"
            ),
        )
    )
    return (
        read_table(spark, data_dir, "areas")
        .join(daily_visits, "area_name", "left")
        .groupBy("area_name")
        .agg(
            expr("nvl(sum(new_scenes), 0) AS scenes"),
            expr("int(count(day)) AS days_seen"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.max("gap").alias("longest_gap_days"),
            expr(
                "min_by(day, struct(-gap, day)) FILTER (WHERE gap IS NOT NULL) AS gap_start"
            ),
        )
    )


def area_coverage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each area covered by the union of each day's scene footprints.

    Returns one row per area and day with scenes. The estimate is typically accurate to about 0.001.
    """
    return compute_area_coverage(
        _match_footprints_to_areas(spark, data_dir),
        read_table(spark, data_dir, "areas"),
        "acq_date",
    )


def footprint_overlap_groups(
    spark: SparkSession, data_dir: str, max_days: int = 2
) -> DataFrame:
    """Group scenes of the same type that overlap within `max_days`, directly or transitively, for mosaicking.

    Returns one row per scene with a footprint. Each group is identified by its smallest prefix.
    """
    scenes = _read_valid_footprints(spark, data_dir).select(
        "prefix", *SCENE_TYPE_COLUMNS, "acq_date", "ring"
    )
    assignments = checkpoint(
        assign_overlap_groups(scenes, "prefix", SCENE_TYPE_COLUMNS, max_days).select(
            "prefix", "acq_date", "group"
        )
    )
    group_stats = assignments.groupBy("group").agg(
        F.min("prefix").alias("group_prefix"),
        count("*").alias("group_size"),
        F.min("acq_date").alias("first_date"),
        F.max("acq_date").alias("last_date"),
    )
    return assignments.join(group_stats, "group").drop("group", "acq_date")


def _read_valid_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_footprints(read_table(spark, data_dir, "scene_objects")).filter(
        "status = 'ok'"
    )


def _match_footprints_to_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_areas(
        _read_valid_footprints(spark, data_dir), read_table(spark, data_dir, "areas")
    )

"""Harvest jobs: select radar scenes over the areas of interest, render them and enhance the images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    isnotnull,
    lit,
    sha2,
    struct,
)

from tileloom.functions import paths
from tileloom.operators.bands import (
    BAND_KEY,
    BLACK,
    WHITE,
    assemble_band_images,
    aggregate_band_totals,
    render_strips,
)
from tileloom.operators.counters import Counters, with_skipped_count
from tileloom.operators.enhancer import Enhancer
from tileloom.operators.pictures import shape_rejection_reason, tile_setting_columns
from tileloom.operators.ranks import rank_top_n
from tileloom.operators.records import as_json
from tileloom.operators.rows import deduplicate_large_rows, first_row_per_key, spread
from tileloom.operators.scenes import (
    catalog,
    parse_footprints,
    prefilter_objects,
    with_prefixes,
)
from tileloom.operators.spatial import join_areas
from tileloom.plans.scenes import scenes_in_areas
from tileloom.session import checkpoint, single_row_df, scratch_folder
from tileloom.settings import (
    DEFAULT_LAYOUT,
    DEFAULT_REQUEST,
    DEFAULT_SETTINGS,
    HarvestRequest,
    Settings,
    StoreLayout,
)
from tileloom.sinks.files import write_files
from tileloom.sources.files import read_files
from tileloom.sources.tables import read_table
from tileloom.workspace import Workspace

_RECEIPT_SCHEMA = "STRUCT<height: INT, width: INT, sha256: STRING>"
_OUTCOME_COUNTERS = {
    "examined": "count(*)",
    "rejected": "count_if(outcome IN ('no_footprint', 'outside', 'no_band'))",
    "ready": "count_if(outcome = 'ready')",
}
_SCENE_COUNTERS = {
    "processed": "count(*)",
    "rendered": "count_if(store_error IS NULL)",
    "pixels": "sum(bigint(height) * width)",
}


def harvest_outcomes(
    spark: SparkSession,
    data_dir: str,
    request: HarvestRequest = DEFAULT_REQUEST,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Plan a harvest by labelling each candidate scene as ready or with the reason it is skipped.

    `outcome` is the first match among "rendered", "no_footprint", "outside", "no_band" and "ready". A scene is
    `downloaded` if the store lists any file in its folder.
    """
    outcomes = checkpoint(
        _classify_scenes(spark, data_dir, request, layout).drop(
            "objects", "total_bytes"
        )
    )
    # There are only five outcomes, so their counts are small enough to broadcast.
    counts = broadcast(
        outcomes.groupBy("outcome").agg(F.count("*").alias("outcome_count"))
    )
    return outcomes.join(counts, "outcome").select(
        "prefix", "scene_name", "outcome", "downloaded", "outcome_count"
    )


def harvest_scenes(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    request: HarvestRequest = DEFAULT_REQUEST,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Sample up to `max_scenes` ready scenes, list the objects to fetch for them, and render one band of each.

    Writes a greyscale PNG file per scene and the tables `harvest_outcomes`, `fetch_list`, `harvested_scenes` and
    `harvest_report`, which holds the run's counters.

    Scenes are sampled by name hash, so the selection is deterministic. A restart under the same `output_root`
    resumes the stored selection and renders only scenes whose image has no receipt (completion marker) yet.
    """
    return _run_harvest(
        Workspace(spark, output_root, layout), data_dir, request, layout
    ).drop("store_error")


def enhance_harvested_scenes(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    request: HarvestRequest = DEFAULT_REQUEST,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Harvest scenes from the bucket, then tile, filter and blend them and compute quality metrics.

    Every harvested scene gets a row in the `scene_records` table; `status` is "enhanced", "size" if the image
    dimensions are outside the allowed range, or "storage" if a write failed.
    """
    workspace = Workspace(spark, output_root, settings.layout)
    status = coalesce(
        shape_rejection_reason(settings),
        expr("if(store_error IS NULL, 'enhanced', 'storage')"),
    )
    scenes = _run_harvest(workspace, data_dir, request, settings.layout).withColumns(
        tile_setting_columns(settings)
    )
    scenes = scenes.withColumn("status", status).drop("sha256", "store_error")
    content_ref = struct(
        concat(lit(workspace.store.uri("")), "image_path").alias("staged_at")
    )
    pictures = spread(
        scenes.filter("status = 'enhanced'").withColumn("content", content_ref),
        "scene_name",
    )
    metric_columns = ["num_tiles", "psnr_db", "ssim", "sha256"]
    path = paths.scene_image_path(settings.layout, f"{request.band}_enhanced").alias(
        "enhanced_path"
    )
    with scratch_folder(spark) as scratch:
        enhanced = Enhancer(settings, scratch).apply(
            pictures, "scene_name", sizes=scenes
        )
        enhanced = enhanced.select("scene_name", *metric_columns, "enhanced", path)
        written = write_files(
            enhanced, workspace.store, {"enhanced_path": "enhanced"}
        ).drop("failed_path")
        records = scenes.join(written, "scene_name", "left")
        records = records.withColumn(
            "status", expr("if(store_error IS NULL, status, 'storage')")
        )
        records = workspace.publish("scene_records", records)
    return records.select("scene_name", "status", "height", "width", *metric_columns)


def sample_scenes(
    spark: SparkSession,
    data_dir: str,
    request: HarvestRequest = DEFAULT_REQUEST,
    size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Draw a deterministic sample of scenes, giving each day equal weight regardless of its scene count.

    Uses weighted sampling without replacement with weight 1 / (scenes that day), implemented by taking the
    scenes with the smallest exponential keys of that rate (Efraimidis and Spirakis 2006).
    """
    candidates = catalog(read_table(spark, data_dir, "scene_objects"), request).select(
        "prefix", "acq_date"
    )
    # The request's date range bounds the number of days, so the counts are safe to collect and broadcast.
    daily_counts = (
        candidates.groupBy("acq_date")
        .agg(F.count("*").alias("that_day"))
        .selectExpr("collect_list(struct(*)) AS days", "sum(that_day) AS candidates")
        .selectExpr("inline(days)", "candidates")
    )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}L, prefix), 12) + 0.5D) / {2**52}D"
    )
    weighted = candidates.join(broadcast(daily_counts), "acq_date")
    sampled = rank_top_n(
        weighted, "draw_no", size, f"-ln({uniform_expr}) * that_day", "prefix"
    )
    return sampled.select("draw_no", "prefix", "acq_date", "candidates")


def scene_download_plan(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """List objects that are missing locally or differ in size, for scenes over the areas of interest.

    Fetching the objects in the `download_plan` table completes interrupted downloads.
    """
    local_files = read_table(spark, data_dir, "stored_files").filter(
        col("path").startswith(f"{layout.scenes_dir}/")
    )
    plan = (
        _list_scene_files(
            scenes_in_areas(spark, data_dir),
            read_table(spark, data_dir, "scene_objects"),
            layout,
        )
        .join(
            local_files.selectExpr("path AS local_path", "size_bytes AS local_bytes"),
            "local_path",
            "left",
        )
        .filter("local_bytes IS DISTINCT FROM size_bytes")
        .withColumn("reason", expr("if(local_bytes IS NULL, 'absent', 'size_differs')"))
        .select(
            "object_key",
            "scene_name",
            "local_path",
            "reason",
            "size_bytes",
            "local_bytes",
        )
    )
    return Workspace(spark, output_root).publish("download_plan", plan)


def render_bands(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    black: int = BLACK,
    white: int = WHITE,
) -> DataFrame:
    """Render and store every amplitude band as a greyscale image, stretched linearly from `black` to `white`.

    Missing lines and samples are black. Writes the `band_strips` table, and returns each image's dimensions, totals
    and the SHA-256 of its greyscale bytes.
    """
    strips = render_strips(read_table(spark, data_dir, "band_lines"), black, white)
    strips = Workspace(spark, output_root).publish("band_strips", strips)
    return aggregate_band_totals(strips).join(
        assemble_band_images(strips).select(*BAND_KEY, "sha256"), BAND_KEY
    )


def band_stretch_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples clipped by the fixed stretch in each band, and suggest limits from amplitude percentiles.

    Amplitudes are 16-bit, so a band's histogram stays small regardless of sample count and gives exact percentiles.
    """
    lines = deduplicate_large_rows(
        read_table(spark, data_dir, "band_lines"), *BAND_KEY, "y"
    )
    percentiles = [
        expr(
            f"min(amplitude) FILTER (WHERE 100 * reached >= {percent} * samples) AS p{percent:02d}"
        )
        for percent in (2, 50, 98)
    ]
    return (
        lines.selectExpr("band", "explode(samples) AS amplitude")
        .filter("amplitude > 0")
        .groupBy("band", "amplitude")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY band ORDER BY amplitude) AS reached",
            "sum(count) OVER (PARTITION BY band) AS samples",
        )
        .groupBy("band", "samples")
        .agg(expr(f"sum(if(amplitude > {WHITE}, count, 0)) AS clipped"), *percentiles)
    )


def _classify_scenes(
    spark: SparkSession, data_dir: str, request: HarvestRequest, layout: StoreLayout
) -> DataFrame:
    objects = read_table(spark, data_dir, "scene_objects")
    areas = read_table(spark, data_dir, "areas")
    if request.areas:
        areas = areas.filter(col("area_name").isin(*request.areas))
    area_matches = (
        join_areas(
            parse_footprints(objects, request).filter("status = 'ok'"), areas, "left"
        )
        .groupBy("prefix")
        .agg(expr("count(area_name) > 0 AS meets_area"))
    )
    local_scenes = (
        paths.filter_files_under(
            read_table(spark, data_dir, "stored_files"), layout.scenes_dir
        )
        .selectExpr("path", "substring_index(subfolder, '/', 1) AS scene_name")
        .groupBy("scene_name")
        .agg(
            bool_or(col("path") == paths.scene_image_path(layout, request.band)).alias(
                "rendered"
            )
        )
    )
    non_empty_lines = _read_band_lines(spark, data_dir, request).filter(
        "size(samples) > 0"
    )
    outcome = """CASE WHEN rendered THEN 'rendered' WHEN meets_area IS NULL THEN 'no_footprint'
                      WHEN NOT meets_area THEN 'outside' WHEN has_band THEN 'ready' ELSE 'no_band' END"""
    return (
        catalog(objects, request)
        .join(area_matches, "prefix", "left")
        .join(local_scenes, "scene_name", "left")
        .join(
            non_empty_lines.selectExpr("scene_name", "true AS has_band").distinct(),
            "scene_name",
            "left",
        )
        .withColumns({"outcome": expr(outcome), "downloaded": isnotnull("rendered")})
        .select(
            "prefix", "scene_name", "outcome", "downloaded", "objects", "total_bytes"
        )
    )


def _run_harvest(
    workspace: Workspace, data_dir: str, request: HarvestRequest, layout: StoreLayout
) -> DataFrame:
    """Run a harvest. The report is written last and marks the selection complete; until then the same request resumes it."""
    spark = workspace.spark
    selection = workspace.table("harvest_choice")
    report = workspace.table("harvest_report")
    is_incomplete = selection.version and not report.has_reached(selection.version)
    if (
        previous_attempt := is_incomplete
        and selection.read().filter(col("request") == repr(request)).first()
    ):
        counts = {name: previous_attempt[name] for name in _OUTCOME_COUNTERS}
    else:
        plan_counters = Counters()
        outcomes = plan_counters.watch(
            _classify_scenes(spark, data_dir, request, layout), **_OUTCOME_COUNTERS
        )
        sampled, counts = (
            _select_scenes(
                workspace.publish("harvest_outcomes", outcomes), request, layout
            ),
            plan_counters.totals(),
        )
        selection.replace(
            sampled.withColumns({name: lit(count) for name, count in counts.items()})
        )
    selected = _with_receipts(selection.read(), workspace, layout)

    objects = prefilter_objects(read_table(spark, data_dir, "scene_objects"), request)
    to_fetch = _list_scene_files(selected.filter("NOT downloaded"), objects, layout)
    workspace.table("fetch_list").replace(
        to_fetch.select("scene_name", "object_key", "size_bytes", "local_path")
    )

    counters = Counters()
    scenes = _render_pending_scenes(
        selected, _read_band_lines(spark, data_dir, request), workspace, counters
    )
    report.replace(
        single_row_df(spark, **with_skipped_count(counts | counters.totals())),
        mark=selection.version,
    )
    return scenes


def _select_scenes(
    outcomes: DataFrame, request: HarvestRequest, layout: StoreLayout
) -> DataFrame:
    """Select up to `max_scenes` ready scenes. A scene listed under several days is deduplicated to its smallest prefix."""
    return (
        first_row_per_key(
            outcomes.filter("outcome = 'ready'"), ["scene_name"], "prefix"
        )
        .orderBy(sha2("scene_name", 256))
        .limit(request.max_scenes)
        .withColumns(
            {
                "image_path": paths.scene_image_path(layout, request.band),
                "request": lit(repr(request)),
            }
        )
        .selectExpr("*", "concat(image_path, '.json') AS receipt_path")
    )


def _render_pending_scenes(
    selected: DataFrame, lines: DataFrame, workspace: Workspace, counters: Counters
) -> DataFrame:
    """Write the image and then the receipt for each selected scene that has no receipt yet."""
    pending = selected.filter("receipt IS NULL").select(
        "scene_name", "image_path", "receipt_path"
    )
    strips = checkpoint(render_strips(lines.join(pending, "scene_name", "left_semi")))
    with scratch_folder(workspace.spark) as scratch:
        pictures = (
            assemble_band_images(strips, scratch)
            .join(pending, "scene_name", "left")
            .withColumn("rendered", struct("height", "width", "sha256"))
            .withColumn("receipt", as_json(col("rendered")))
        )
        written = write_files(
            pictures, workspace.store, {"image_path": "png", "receipt_path": "receipt"}
        )
        scenes = selected.join(
            written.select("scene_name", "rendered", "store_error"),
            "scene_name",
            "left",
        ).selectExpr(
            "scene_name",
            "prefix",
            "if(downloaded, 0, objects) AS fetch_objects",
            "if(downloaded, 0, total_bytes) AS fetch_bytes",
            *[
                f"nvl(receipt, rendered).{name} AS {name}"
                for name in ("height", "width", "sha256")
            ],
            "if(store_error IS NULL, image_path, NULL) AS image_path",
            "store_error",
        )
        return workspace.publish(
            "harvested_scenes", counters.watch(scenes, **_SCENE_COUNTERS)
        )


def _with_receipts(
    selected: DataFrame, workspace: Workspace, layout: StoreLayout
) -> DataFrame:
    """Add the `receipt` that a previous attempt wrote after each scene's image, or null if there is none."""
    if not workspace.folder.exists(layout.scenes_dir):
        return selected.withColumn("receipt", lit(None).cast(_RECEIPT_SCHEMA))
    receipt = from_json(col("content").cast("string"), _RECEIPT_SCHEMA)
    receipt_files = read_files(selected, workspace.store, "receipt_path")
    return checkpoint(receipt_files.withColumn("receipt", receipt).drop("content"))


def _list_scene_files(
    scenes: DataFrame, objects: DataFrame, layout: StoreLayout
) -> DataFrame:
    """Return the scenes' objects, excluding folder markers, with their destination `local_path` in the store."""
    return (
        with_prefixes(objects.filter("NOT endswith(object_key, '/')"))
        .join(scenes, "prefix", "left_semi")
        .withColumn("scene_name", expr("split_part(prefix, '/', 7)"))
        .withColumn(
            "local_path", concat_ws("/", lit(layout.scenes_dir), "scene_name", "rest")
        )
    )


def _read_band_lines(
    spark: SparkSession, data_dir: str, request: HarvestRequest
) -> DataFrame:
    return read_table(spark, data_dir, "band_lines").filter(col("band") == request.band)

"""Command-line interface: `python -m tileloom <command>` or `spark-submit tileloom/__main__.py <command>`."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from importlib import import_module
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tileloom import plans, streaming
from tileloom.folders import Folder
from tileloom.kernels import filters
from tileloom.operators.bands import BLACK, WHITE
from tileloom.operators.comparison import compare_mosaics, locate_changes
from tileloom.operators.summaries import build_range_report
from tileloom.plans.enhancement import enhance_files
from tileloom.plans.harvest import enhance_harvested_scenes, harvest_scenes
from tileloom.plans.imports import import_band_folder, import_tiff_folder
from tileloom.plans.mosaics import (
    MODEL_RECEPTIVE_RADIUS,
    export_version,
    filter_version,
    infer_version,
)
from tileloom.plans.pictures import ingest_files, validate_files
from tileloom.plans.uploads import accept_and_process
from tileloom.session import build_session, cached, single_row_df
from tileloom.settings import (
    DEFAULT_REQUEST,
    DEFAULT_SETTINGS,
    HarvestRequest,
    Settings,
)
from tileloom.sinks.mosaics import MosaicVersions
from tileloom.sinks.sheets import SHEET_SIDE
from tileloom.sources.files import as_uploads, read_folder, read_one_file
from tileloom.sources.tables import read_table, stream_table
from tileloom.streaming.access import serve_daily_summaries
from tileloom.streaming.jobs import open_runs, serve_live_results, serve_timeout_alerts
from tileloom.streaming.mosaics import serve_mosaics
from tileloom.streaming.pictures import serve_uploads, watch_folder
from tileloom.streaming.runner import Schedule, await_termination
from tileloom.workspace import Workspace

_MAX_DISPLAY_ROWS = 20

# Services whose only input is a single stream: output table -> (service, source table).
_SERVICES = {
    "timeout_alerts": (serve_timeout_alerts, "job_events"),
    "live_results": (serve_live_results, "job_events"),
    "upload_outcomes": (serve_uploads, "uploads"),
    "merged_blocks": (serve_mosaics, "tiles"),
    "daily_summaries": (serve_daily_summaries, "access_log"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if options.command == "enhance" and not (options.dry_run or options.output_root):
        parser.error("enhance needs --output-root or --dry-run")
    return options.action(spark or build_session(options.master), options)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first parameters are `spark` and `data_dir`, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            module = import_module(f"{package.__name__}.{module_info.name}")
            for name, func in inspect.getmembers(module, inspect.isfunction):
                has_job_signature = list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    has_job_signature
                    and func.__module__ == module.__name__
                    and not name.startswith("_")
                ):
                    jobs[name] = func
    return jobs


def _enhance(spark: SparkSession, options: argparse.Namespace) -> int:
    """Enhance images. Exit with status 1 if none were enhanced or, in a dry run, if any file fails validation."""
    files = _files(spark, options)
    settings = _build_settings(spark, options)
    if options.dry_run:
        with cached(validate_files(files, settings)) as validation_df:
            validation_df.groupBy("verdict").count().show()
            return 0 if validation_df.filter("verdict != 'valid'").isEmpty() else 1
    workspace = Workspace(spark, options.output_root, settings.layout)
    results = enhance_files(files, workspace, settings)
    results.select("image_id", "enhanced_path", "psnr_db", "ssim", "error").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    report = workspace.table("enhance_report").read().first()
    summary = "enhanced {processed} pictures in {tiles} tiles ({tiles_per_second:.1f} tiles/s per core)"
    print(f"{summary.format(**report.asDict())}, rejected {report['rejected']} files")
    if report["skipped"]:
        print(
            f"passed over {report['skipped']} files, because a later one of the same day has the same image id"
        )
    return 0 if report["processed"] else 1


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load images into a table of RGB rasters."""
    validation_df = ingest_files(
        _files(spark, options),
        Workspace(spark, options.output_root),
        _build_settings(spark, options),
    )
    validation_df.groupBy("verdict").count().show()
    return 0


def _upload(spark: SparkSession, options: argparse.Namespace) -> int:
    """Process each image as an upload job and store all its tiles. Exit with status 1 unless all jobs complete."""
    settings = _build_settings(spark, options)
    uploads = as_uploads(_files(spark, options), options.params)
    outcomes = accept_and_process(
        uploads, Workspace(spark, options.output_root, settings.layout), settings
    )
    outcomes.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if outcomes.selectExpr("every(status = 'completed')").first()[0] else 1


def _watch(spark: SparkSession, options: argparse.Namespace) -> int:
    """Enhance images added to a folder since the last run, once or continuously."""
    settings = _build_settings(spark, options)
    workspace = Workspace(spark, options.output_root, settings.layout)
    watch_folder(options.folder, workspace, settings, Schedule(options.every))
    return 0


def _serve(spark: SparkSession, options: argparse.Namespace) -> int:
    """Incrementally update a table from new Parquet files in a folder, once or continuously."""
    (service, source_table), settings = _SERVICES[options.table], _build_settings(
        spark, options
    )
    stream_df = stream_table(spark, options.folder, source_table)
    workspace = Workspace(spark, options.output_root, settings.layout)
    await_termination(
        service(
            stream_df,
            workspace,
            **_filter_kwargs(
                service, settings=settings, schedule=Schedule(options.every)
            ),
        )
    )
    return 0


def _running(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the open runs tracked by the timeout_alerts service, ordered by deadline with overdue runs last."""
    runs = open_runs(Workspace(spark, options.output_root))
    runs.orderBy("overdue", "deadline").show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Report storage calls, distinct paths and tail latency for a date range, using the daily summaries."""
    date_range_df = single_row_df(spark, last_date=options.end).withColumn(
        "span_days", lit((options.end - options.start).days + 1)
    )
    summaries = Workspace(spark, options.output_root).table("daily_summaries").read()
    build_range_report(summaries, date_range_df).orderBy(desc("calls")).show(
        _MAX_DISPLAY_ROWS
    )
    return 0


def _harvest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Select radar scenes by date, type and area, and render one band of each."""
    request_args = {
        field.name: getattr(options, field.name) for field in fields(HarvestRequest)
    }
    request = HarvestRequest(**{**request_args, "areas": tuple(options.areas)})
    settings = _build_settings(spark, options)
    if options.enhance:
        enhance_harvested_scenes(
            spark, options.data_dir, options.output_root, request, settings
        )
    else:
        harvest_scenes(
            spark, options.data_dir, options.output_root, request, settings.layout
        )
    report = (
        Workspace(spark, options.output_root).table("harvest_report").read().first()
    )
    print(
        f"examined {report['examined']} scenes, found {report['ready']} ready, rendered {report['rendered']}"
    )
    return 0


def _import_tiffs(spark: SparkSession, options: argparse.Namespace) -> int:
    """Import TIFF files of any size as a mosaic version. Exit with status 1 if any file was quarantined."""
    workspace = Workspace(spark, options.output_root)
    blocks = import_tiff_folder(options.folder, workspace, options.version)
    blocks.groupBy("path", "mosaic_id", "mosaic_height", "mosaic_width").count().show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return _show_failures(workspace.table("quarantined_tiffs").read())


def _import_bands(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load 16-bit greyscale PNG and TIFF files as stretched RGB rasters. Exit with status 1 if any file was rejected."""
    workspace = Workspace(spark, options.output_root)
    import_band_folder(options.folder, workspace, options.black, options.white).show(
        _MAX_DISPLAY_ROWS
    )
    return _show_failures(workspace.table("rejected_band_files").read())


def _filter(spark: SparkSession, options: argparse.Namespace) -> int:
    """Filter a stored mosaic version without seams and save the result as another version."""
    filter_version(
        MosaicVersions(Workspace(spark, options.output_root)),
        options.source,
        options.target,
        options.using,
    )
    return 0


def _infer(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the configured model on a stored mosaic version without seams and save the result as another version."""
    versions = MosaicVersions(Workspace(spark, options.output_root))
    infer_version(
        versions,
        options.source,
        options.target,
        _build_settings(spark, options).model,
        options.reach,
    )
    return 0


def _export(spark: SparkSession, options: argparse.Namespace) -> int:
    """Export a stored mosaic version as TIFF sheets, preserving any georeferencing."""
    sheets = export_version(
        Workspace(spark, options.output_root), options.version, options.side
    )
    sheets.drop("sha256").show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _changes(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show where two stored mosaic versions differ, largest changes first."""
    versions = MosaicVersions(Workspace(spark, options.output_root))
    changes = locate_changes(
        *map(versions.read, options.versions), versions.buckets, options.tolerance
    )
    changes.orderBy(desc("largest_change")).show(_MAX_DISPLAY_ROWS)
    return 0


def _compare(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show PSNR and SSIM between two stored mosaic versions, lowest PSNR first."""
    versions = MosaicVersions(Workspace(spark, options.output_root))
    metrics = compare_mosaics(*map(versions.read, options.versions), versions.buckets)
    metrics.orderBy("psnr_db").show(_MAX_DISPLAY_ROWS)
    return 0


def _superseded(spark: SparkSession, options: argparse.Namespace) -> int:
    """Print the folders a table no longer references, such as those with expired results, for a retention job."""
    for uri in (
        Workspace(spark, options.output_root).table(options.table).superseded_folders()
    ):
        print(uri)
    return 0


def _show_failures(failed_files: DataFrame) -> int:
    if failed_files.isEmpty():
        return 0
    failed_files.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 1


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a job on a folder of input tables and show or save the result."""
    job = discover_jobs()[options.job]
    settings = _build_settings(spark, options)
    job_kwargs = _filter_kwargs(
        job, output_root=options.output_root, settings=settings, layout=settings.layout
    )
    result = job(spark, options.data_dir, **job_kwargs)
    if options.save_as:
        result.write.parquet(options.save_as)
    else:
        result.show(_MAX_DISPLAY_ROWS)
    return 0


def _filter_kwargs(func: Callable, **kwargs: object) -> dict[str, object]:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(func).parameters
    }


def _files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.image:
        return read_one_file(spark, options.image, options.image_id)
    if options.folder:
        return read_folder(spark, options.folder)
    return read_table(spark, options.data_dir, "image_files")


def _build_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    settings = (
        Settings.from_file(options.settings) if options.settings else DEFAULT_SETTINGS
    )
    if settings.model.path:
        return replace(
            settings,
            model=replace(settings.model, path=Folder(spark, settings.model.path).root),
        )
    return settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tileloom", description="Tile, enhance and track satellite pictures."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that `run` offers.")

    def add_command(
        name: str, action: Callable, needs_output: bool
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--output-root",
            required=needs_output,
            help="folder for the files and tables written",
        )
        subparser.add_argument("--settings", help="JSON or YAML file with settings")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.set_defaults(action=action)
        return subparser

    enhance_parser = add_command("enhance", _enhance, needs_output=False)
    enhance_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="only validate the files' names and headers",
    )
    upload_parser = add_command("upload", _upload, needs_output=True)
    upload_parser.add_argument(
        "--params",
        help="a JSON object with any of tile_size, overlap, blending and use_mock",
    )
    for image_parser in (
        enhance_parser,
        upload_parser,
        add_command("ingest", _ingest, needs_output=True),
    ):
        source_group = image_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--image", help="one picture file")
        source_group.add_argument("--folder", help="a folder or glob of picture files")
        source_group.add_argument(
            "--data-dir", help="a folder with the table image_files"
        )
        image_parser.add_argument(
            "--image-id", help="the id for --image; by default its name"
        )

    serve_parser = add_command("serve", _serve, needs_output=True)
    serve_parser.add_argument("table", choices=_SERVICES)
    for stream_parser in (
        serve_parser,
        add_command("watch", _watch, needs_output=True),
    ):
        stream_parser.add_argument("--folder", required=True)
        stream_parser.add_argument(
            "--every", help='keep running and look this often, such as "30 seconds"'
        )

    harvest_parser = add_command("harvest", _harvest, needs_output=True)
    harvest_parser.add_argument(
        "--data-dir", required=True, help="folder with the input tables"
    )
    for range_parser, bound in product(
        (harvest_parser, add_command("report", _report, needs_output=True)),
        ("start", "end"),
    ):
        range_parser.add_argument(
            f"--{bound}",
            type=date.fromisoformat,
            required=True,
            help="yyyy-mm-dd, included",
        )
    for name in ("product", "mode", "pol", "band"):
        harvest_parser.add_argument(f"--{name}", default=getattr(DEFAULT_REQUEST, name))
    harvest_parser.add_argument(
        "--areas", nargs="+", default=(), help="names of areas; by default all"
    )
    harvest_parser.add_argument(
        "--max-scenes", type=int, default=DEFAULT_REQUEST.max_scenes
    )
    harvest_parser.add_argument(
        "--enhance", action="store_true", help="also enhance the rendered pictures"
    )

    tiffs_parser = add_command("import-tiffs", _import_tiffs, needs_output=True)
    tiffs_parser.add_argument(
        "--folder", required=True, help="a folder of TIFF files, or one file"
    )
    tiffs_parser.add_argument(
        "--version", default="imported", help="the name to store the mosaics under"
    )

    bands_parser = add_command("import-bands", _import_bands, needs_output=True)
    bands_parser.add_argument("--folder", required=True)
    bands_parser.add_argument(
        "--black", type=int, default=BLACK, help="the amplitude shown as black"
    )
    bands_parser.add_argument(
        "--white", type=int, default=WHITE, help="the amplitude shown as white"
    )

    filter_parser = add_command("filter", _filter, needs_output=True)
    filter_parser.add_argument(
        "--using", choices=filters.FILTERS_BY_NAME, default="enhance"
    )
    infer_parser = add_command("infer", _infer, needs_output=True)
    infer_parser.add_argument(
        "--reach",
        type=int,
        default=MODEL_RECEPTIVE_RADIUS,
        help="how many pixels far the model looks",
    )
    for transform_parser, name in product(
        (filter_parser, infer_parser), ("source", "target")
    ):
        transform_parser.add_argument(name)

    changes_parser = add_command("changes", _changes, needs_output=True)
    changes_parser.add_argument(
        "--tolerance",
        type=int,
        default=0,
        help="ignore changes of up to so many grey levels",
    )
    for comparison_parser in (
        changes_parser,
        add_command("compare", _compare, needs_output=True),
    ):
        comparison_parser.add_argument("versions", nargs=2, metavar="version")

    export_parser = add_command("export", _export, needs_output=True)
    export_parser.add_argument("version")
    export_parser.add_argument(
        "--side",
        type=int,
        default=SHEET_SIDE,
        help="the largest side of a sheet, in pixels",
    )

    add_command("running", _running, needs_output=True)
    add_command("superseded", _superseded, needs_output=True).add_argument(
        "table", help="such as job_results"
    )

    run_parser = add_command("run", _run, needs_output=False)
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see `jobs`"
    )
    run_parser.add_argument(
        "--data-dir", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--save-as", help="write the returned rows to this new Parquet folder"
    )
    return parser

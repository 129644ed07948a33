"""Group the objects in a bucket listing into radar scenes and parse their ground footprints."""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from tileloom.functions.geometry import parse_ring
from tileloom.operators.rows import Row, map_rows, with_column_evaluated_once
from tileloom.settings import HarvestRequest

MANIFEST = "manifest.safe"
FOOTPRINT_PATH = ["frameSet", "frame", "footPrint", "coordinates"]

SCENE_TYPE_COLUMNS = ["product", "mode", "pol"]
SCENE_COLUMNS = ["prefix", "scene_name", *SCENE_TYPE_COLUMNS, "acq_date"]

# product/year/month/day/mode/pol/scene_name/, with no leading zeros in the date.
_PREFIX_PATTERN = r"\A[^/]+/([1-9]\d{3}/[1-9]\d?/[1-9]\d?)/[^/]+/[^/]+/[^/]+/\z"


def with_prefixes(objects: DataFrame) -> DataFrame:
    """Split each object key after its seventh slash into `prefix` and `rest`; shorter keys get a null prefix.

    This is the only per-object work. Scene validation runs once per prefix.
    """
    prefix_sql = "substring_index(object_key, '/', 7)"
    return objects.selectExpr(
        "*",
        f"if({prefix_sql} = object_key, NULL, concat({prefix_sql}, '/')) AS prefix",
        f"substring(object_key, length({prefix_sql}) + 2) AS rest",
    )


def with_scene_columns(prefixes: DataFrame) -> DataFrame:
    """Add the scene columns parsed from `prefix`. `acq_date` is null if it is not a valid scene prefix."""
    date_sql = f"try_cast(replace(regexp_extract(prefix, r'{_PREFIX_PATTERN}'), '/', '-') AS DATE)"
    parsed = with_column_evaluated_once(
        prefixes,
        "parsed",
        expr(f"struct(split(prefix, '/') AS pieces, {date_sql} AS day)"),
    )
    segment_indices = {"scene_name": 6, "product": 0, "mode": 4, "pol": 5}
    segment_exprs = [
        f"get(parsed.pieces, {index}) AS {name}"
        for name, index in segment_indices.items()
    ]
    return parsed.selectExpr(
        "* EXCEPT (parsed)", *segment_exprs, "parsed.day AS acq_date"
    )


def catalog(objects: DataFrame, request: HarvestRequest | None = None) -> DataFrame:
    """Aggregate objects into one row per scene, optionally filtered to the requested scene type and date range."""
    aggregates = {
        "objects": "count(*)",
        "total_bytes": "sum(size_bytes)",
        "last_modified": "max(modified_at)",
        "has_manifest": f"bool_or(rest = '{MANIFEST}')",
    }
    prefixes = with_prefixes(prefilter_objects(objects, request)).groupBy("prefix")
    prefixes = prefixes.agg(
        *[expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregates.items()]
    )
    return _filter_requested_scenes(prefixes, request).select(
        *SCENE_COLUMNS, *aggregates
    )


def prefilter_objects(objects: DataFrame, request: HarvestRequest | None) -> DataFrame:
    """Prefilter objects for a request with a cheap predicate that is pushed down to the scan."""
    if request is None:
        return objects
    key = col("object_key")
    return objects.filter(
        key.startswith(f"{request.product}/")
        & key.contains(f"/{request.mode}/{request.pol}/")
    )


def parse_footprints(
    objects: DataFrame, request: HarvestRequest | None = None
) -> DataFrame:
    """Return one row per manifest object, with its `modified_at`, a `status` and, if that is "ok", the `ring`.

    Spark's XML functions either fail the job on a malformed document or accept corruption near its end, so a
    streaming parser extracts the coordinates element. Its text is parsed into points in the JVM.
    """

    def parse_manifests(partition: Iterator[Row]) -> Iterator[Row]:
        for manifest in partition:
            yield {**manifest, **_extract_coordinates(manifest["body"])}

    candidates = prefilter_objects(objects, request).filter(
        f"endswith(object_key, '/{MANIFEST}')"
    )
    manifests = _filter_requested_scenes(
        with_prefixes(candidates).filter(f"rest = '{MANIFEST}'"), request
    )
    manifests = manifests.select(*SCENE_COLUMNS, "modified_at", "body")
    raw_coordinates = map_rows(
        manifests, parse_manifests, "text STRING, problem STRING", ["body"]
    )
    return with_column_evaluated_once(
        raw_coordinates, "ring", parse_ring("text")
    ).selectExpr(
        *SCENE_COLUMNS,
        "modified_at",
        "nvl(problem, if(ring IS NULL, 'bad_coordinates', 'ok')) AS status",
        "ring",
    )


def _filter_requested_scenes(
    prefixes: DataFrame, request: HarvestRequest | None
) -> DataFrame:
    scenes = with_scene_columns(prefixes).filter("acq_date IS NOT NULL")
    if request is None:
        return scenes
    is_requested_type = array(*SCENE_TYPE_COLUMNS) == lit(
        [request.product, request.mode, request.pol]
    )
    return scenes.filter(is_requested_type).filter(
        f"acq_date BETWEEN DATE '{request.start}' AND DATE '{request.end}'"
    )


def _extract_coordinates(body: str | None) -> Row:
    """Extract the text of the first element matching `FOOTPRINT_PATH`, at any depth and in any namespace."""
    if body is None:
        return {"problem": "no_manifest"}
    parser, path, text_chunks = expat.ParserCreate(), [], None

    def start_element(name: str, attributes: dict) -> None:
        nonlocal text_chunks
        path.append(name.rpartition(":")[2])
        if text_chunks is None and path[-len(FOOTPRINT_PATH) :] == FOOTPRINT_PATH:
            text_chunks, path[:] = [], [name]
            parser.CharacterDataHandler = text_chunks.append

    def end_element(name: str) -> None:
        path.pop()
        if not path:
            parser.StartElementHandler = parser.EndElementHandler = (
                parser.CharacterDataHandler
            ) = None

    parser.StartElementHandler, parser.EndElementHandler = start_element, end_element
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return {"problem": "bad_xml"}
    return (
        {"problem": "no_footprint"}
        if text_chunks is None
        else {"text": "".join(text_chunks)}
    )

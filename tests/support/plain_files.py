"""Row-by-row reference implementation of image file and upload validation, used to verify job output."""

from __future__ import annotations

import json
import struct
from functools import cache

from tests.support import plain
from tests.support.java_pictures import decode_any
from tests.support.tables import rows_of

EXTENSIONS = ("tif", "tiff", "png", "jpg", "jpeg")
NULL_HEADER = dict.fromkeys(("container", "width", "height", "colour_mode"))


def header(content: bytes) -> dict:
    try:
        return dict(zip(NULL_HEADER, _parse_header(content), strict=True))
    except (struct.error, LookupError):
        return NULL_HEADER


def _parse_header(content: bytes) -> tuple:
    if content[:4] == b"\x89PNG":
        return (
            "PNG",
            *struct.unpack(">II", content[16:24]),
            {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}[content[25]],
        )
    if content[:2] == b"\xff\xd8":
        offset = 2
        while content[offset + 1] != 0xC0:
            offset += (
                1
                if content[offset + 1] == 0xFF
                else 2 + struct.unpack_from(">H", content, offset + 2)[0]
            )
        height, width, channels = struct.unpack_from(">HHB", content, offset + 5)
        return "JPEG", width, height, {1: "L", 3: "RGB"}[channels]
    if content[:2] == b"BM" and content[14] == 40:
        return "BMP", *map(abs, struct.unpack_from("<ii", content, 18)), "RGB"
    byte_order = {b"II": "<", b"MM": ">"}[content[:2]]
    ifd_offset = struct.unpack_from(f"{byte_order}I", content, 4)[0]
    tags = {}
    for entry in range(struct.unpack_from(f"{byte_order}H", content, ifd_offset)[0]):
        tag, field_type, _, value = struct.unpack_from(
            f"{byte_order}HHI4s", content, ifd_offset + 2 + 12 * entry
        )
        tags[tag] = struct.unpack_from(
            byte_order + ("H" if field_type == 3 else "I"), value
        )[0]
    return "TIFF", tags[256], tags[257], {1: "L", 3: "RGB"}[tags[277]]


@cache
def checked_files(data_dir: str) -> list[dict]:
    """Return files in arrival order with header fields, `verdict`, `full_verdict` and, if valid, `image`."""
    files = []
    for row in sorted(
        rows_of(data_dir, "image_files"),
        key=lambda row: (row["arrived_at"], row["file_id"]),
    ):
        name = row["path"].split("/")[-1]
        file = {
            **row,
            **header(row["content"] or b""),
            "run_date": row["arrived_at"].date(),
        }
        file["extension"] = name.split(".")[-1].lower() if "." in name[1:] else ""
        if row["content"] is None:
            file["verdict"] = "missing"
        elif file["extension"] not in EXTENSIONS:
            file["verdict"] = "format"
        elif file["container"] in (None, "BMP"):
            file["verdict"] = "unreadable"
        else:
            file["verdict"] = (
                "valid"
                if all(64 <= file[dim] <= 16384 for dim in ("height", "width"))
                else "size"
            )
        file["image"] = (
            decode_any(row["content"]) if file["verdict"] == "valid" else None
        )
        file["full_verdict"] = (
            "corrupt"
            if file["verdict"] == "valid" and file["image"] is None
            else file["verdict"]
        )
        files.append(file)
    return files


def accepted_files(data_dir: str) -> list[dict]:
    return [file for file in checked_files(data_dir) if file["full_verdict"] == "valid"]


@cache
def enhanced_files(data_dir: str) -> list[dict]:
    results = []
    for file in accepted_files(data_dir):
        tile_grid = plain.grid(file["height"], file["width"])
        result = plain.enhance_tiled(file["image"], tile_grid)
        stem = f"{file['run_date']}/{file['image_id']}"
        paths = {
            "original_path": f"/data/input/{stem}_original.{file['extension']}",
            "enhanced_path": f"/data/output/{stem}_enhanced.png",
            "metadata_path": f"/data/metadata/{stem}.json",
        }
        metrics = {
            "num_tiles": len(tile_grid),
            **plain.metrics(file["image"], result),
            "sha256": plain.sha256(result),
        }
        results.append({**file, **paths, **metrics})
    return results


def latest_daily_files(data_dir: str) -> list[dict]:
    return list(
        {
            (file["image_id"], file["run_date"]): file
            for file in enhanced_files(data_dir)
        }.values()
    )


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@cache
def checked_uploads(data_dir: str) -> list[dict]:
    """Return one record per job with its `status`. Queued jobs also include their settings and `image`."""
    jobs = []
    for upload in {row["job_id"]: row for row in rows_of(data_dir, "uploads")}.values():
        params = parse_json_object(upload["params"] or "{}")
        if (
            not upload["filename"]
            .lower()
            .endswith(tuple(f".{extension}" for extension in EXTENSIONS))
        ):
            jobs.append({**upload, "status": "bad_format"})
        elif params is None:
            jobs.append({**upload, "status": "bad_params"})
        else:
            options = {"tile_size": 512, "overlap": 32}
            options.update(
                {key: value for key, value in params.items() if value is not None}
            )
            size, overlap = (
                options[key] if _is_int32(options[key]) else None
                for key in ("tile_size", "overlap")
            )
            settings = {
                "tile_size": size,
                "overlap": overlap,
                "blending": (
                    options["blending"]
                    if options.get("blending") in ("average", "none")
                    else "gaussian"
                ),
                "use_mock": options.get("use_mock") is True,
                "usable": None not in (size, overlap) and 0 <= overlap < size,
            }
            image = (
                None
                if upload["content"].startswith(b"BM")
                else decode_any(upload["content"])
            )
            jobs.append({**upload, "status": "queued", **settings, "image": image})
    return jobs


def queued_uploads(data_dir: str) -> list[dict]:
    return [job for job in checked_uploads(data_dir) if job["status"] == "queued"]


def upload_grid(job: dict) -> list[tuple]:
    if not job["usable"] or job["image"] is None:
        return []
    return plain.grid(
        *job["image"].shape[:2], job["tile_size"], job["overlap"], "ragged"
    )


@cache
def upload_outcomes(data_dir: str) -> list[dict]:
    outcomes = []
    for job in checked_uploads(data_dir):
        outcome = {
            "job_id": job["job_id"],
            **dict.fromkeys(("error", "height", "width", "tiles_count", "sha256")),
        }
        if job["status"] != "queued":
            outcome.update(status="refused", error=job["status"])
        elif not (tile_grid := upload_grid(job)):
            outcome.update(
                status="failed", error="unreadable" if job["usable"] else "settings"
            )
        else:
            result = (
                plain.enhance_tiled(job["image"], tile_grid, job["blending"])
                if job["use_mock"]
                else job["image"]
            )
            height, width, _ = result.shape
            outcome.update(
                status="completed",
                height=height,
                width=width,
                tiles_count=len(tile_grid),
            )
            outcome["sha256"] = plain.sha256(result)
        outcomes.append(outcome)
    return outcomes


def _is_int32(value: object) -> bool:
    return type(value) is int and -(2**31) <= value < 2**31

"""Small edge-case tables. All data is synthetic, including the corrupt files and malformed text."""

from __future__ import annotations

import json
import struct
from itertools import product

import numpy as np

from tests.support.picture_files import (
    GEO_TAGS,
    bmp_file,
    grey_jpeg_file,
    png_file,
    make_test_image,
    tiff_file,
)
from tests.support.tables import at

UPLOAD_TASK = "app.tasks.process_uploaded_image"


def job(number: int) -> str:
    return f"{number:08x}-0000-4000-8000-{number:012x}"


def box(
    lat: float, lon: float, height: float, width: float
) -> list[tuple[float, float]]:
    return [
        (lat, lon),
        (lat, lon + width),
        (lat + height, lon + width),
        (lat + height, lon),
    ]


def manifest(points: list[tuple[float, float]] | str) -> str:
    text = (
        points
        if isinstance(points, str)
        else " ".join(f"{lat},{lon}" for lat, lon in points)
    )
    return (
        '<?xml version="1.0" encoding="UTF-8"?><m xmlns:s="urn:s" xmlns:g="urn:g"><g:coordinates>0,0</g:coordinates>'
        f"<s:frameSet><s:frame><s:footPrint><g:coordinates>{text}</g:coordinates></s:footPrint></s:frame>"
        "<s:frame><s:footPrint><g:coordinates>1,1 2,2 3,1</g:coordinates></s:footPrint></s:frame></s:frameSet></m>"
    )


def make_area_row(name: str, points: list[tuple[float, float]]) -> tuple:
    return name, [{"lat": lat, "lon": lon} for lat, lon in points]


def tile(
    mosaic_id: int,
    index: int,
    y: int,
    x: int,
    image: np.ndarray,
    attempt: int = 1,
    day: float = 0,
) -> tuple:
    return (
        mosaic_id,
        index,
        attempt,
        x,
        y,
        image.shape[1],
        image.shape[0],
        at(days=day),
        image.tobytes(),
    )


def pair(
    pair_id: int, chain_name: str | None, original: np.ndarray, processed: np.ndarray
) -> tuple:
    return (
        pair_id,
        chain_name,
        *original.shape[:2],
        original.tobytes(),
        *processed.shape[:2],
        processed.tobytes(),
    )


def build_edge_case_tables() -> dict[str, list[tuple]]:
    builders = (
        image_files,
        uploads,
        job_events,
        worker_tasks,
        tiles,
        image_pairs,
        scene_objects,
        band_lines,
        areas,
    )
    return {
        builder.__name__: builder()
        for builder in (*builders, run_records, stored_files, access_log)
    }


def image_files() -> list[tuple]:
    valid_png = png_file(make_test_image(70, 101, 1), (0, 1, 2, 3, 4))
    jpeg = grey_jpeg_file(
        make_test_image(9, 11, 2, 1), 67, 85, comments=70, restart_every=7
    )
    files = [
        ("plain", "/in/a.png", 0, valid_png),
        ("twice", "/in/early.png", 1, png_file(make_test_image(64, 64, 3))),
        ("twice", "/in/tied.PNG", 1, png_file(make_test_image(65, 90, 4, 1), (4,))),
        ("twice", "/in/late but cut.png", 2, valid_png[:900]),
        (
            "twice",
            "/in/next day.png",
            24,
            png_file(make_test_image(80, 64, 5, 4), (3,)),
        ),
        (
            "twice",
            "/in/much later.png",
            900,
            png_file(make_test_image(66, 66, 6, 2), (2, 1)),
        ),
        (
            "Twice",
            "/in/palette.png",
            23.999,
            png_file(
                make_test_image(64, 99, 7, 1) % 16, (4, 0), make_test_image(1, 16, 8)
            ),
        ),
        ("Кадр 50%", "/in/küste 50%.jpeg", 300, jpeg),
        (
            "large",
            "/in/large.png",
            400,
            png_file(make_test_image(530, 1000, 9), (1, 4)),
        ),
        (
            "flat",
            "/in/really a png.tif",
            500,
            png_file(np.full((64, 100, 3), 77, np.uint8)),
        ),
        (
            "map",
            "/in/map.tif",
            600,
            tiff_file(make_test_image(100, 66, 10), ">", True, GEO_TAGS),
        ),
        (
            "no crs",
            "/in/b.tiff",
            601,
            tiff_file(
                make_test_image(64, 70, 11, 1),
                extra=GEO_TAGS | {34735: ("H", [1, 1, 0, 0])},
            ),
        ),
        (
            "scale only",
            "/in/c.tif",
            602,
            tiff_file(make_test_image(64, 64, 12), extra={33550: GEO_TAGS[33550]}),
        ),
        (
            "cut map",
            "/in/d.tif",
            603,
            tiff_file(make_test_image(64, 64, 13), extra=GEO_TAGS)[:-10],
        ),
        ("cut jpeg", "/in/e.jpg", 604, jpeg[:-40]),
        ("absent", "/in/f.gif", 605, None),
        ("empty", "/in/g.png", 606, b""),
        (
            "text",
            "/in/h.jpg",
            607,
            b"BMW <html>not found, but long enough for a header</html>",
        ),
        ("short header", "/in/i.png", 608, valid_png[:20]),
        ("no directory", "/in/j.tif", 609, b"II*\0\xff\xff\xff\xff"),
        ("no frame", "/in/k.jpg", 610, jpeg[:300]),
        ("small", "/in/l.png", 611, png_file(make_test_image(63, 200, 14))),
        (
            "wide",
            "/in/m.png",
            612,
            valid_png[:16] + struct.pack(">I", 16385) + valid_png[20:],
        ),
        ("bitmap", "/in/n.bmp", 613, bmp_file(make_test_image(64, 65, 15))),
        (
            "renamed bitmap",
            "/in/o.png",
            614,
            bmp_file(make_test_image(66, 67, 16), top_down=True),
        ),
        ("hidden", "/in.d/.png", 615, valid_png),
        ("no extension", "/in.d/p", 616, valid_png),
        ("trailing space", "/in/q.png ", 617, valid_png),
    ]
    return [
        (2**40 + index, name, path, at(hours=hour), data)
        for index, (name, path, hour, data) in enumerate(files)
    ]


def uploads() -> list[tuple]:
    valid_png = png_file(make_test_image(50, 75, 1), (4,))
    requests = [
        ("a.png", None, valid_png),
        ("../../escape.PNG", "", valid_png),
        (
            "batch 7/снимок 50%.Tiff",
            '{"tile_size": 32, "overlap": 8, "use_mock": true}',
            tiff_file(make_test_image(57, 49, 2)),
        ),
        (
            "b.png",
            '{"tile_size": 24, "overlap": 20, "use_mock": true, "blending": "average"}',
            valid_png,
        ),
        (
            "c.png",
            '{"tile_size": 33, "overlap": 9, "use_mock": true, "blending": "none"}',
            valid_png,
        ),
        (
            "d.png",
            '{"tile_size": 16, "overlap": 5, "use_mock": "true", "blending": "None"}',
            valid_png,
        ),
        (
            "e.png",
            '{"tile_size": 9, "tile_size": 40, "overlap": null, "more": {"overlap": 1}}',
            valid_png,
        ),
        (
            ".jpg",
            '{"tile_size": 2147483647, "overlap": 0, "use_mock": true}',
            png_file(make_test_image(1, 1, 3)),
        ),
        (
            "f.png",
            '{"tile_size": 300, "overlap": 40, "use_mock": true}',
            png_file(make_test_image(290, 540, 4)),
        ),
        *[
            ("g.png", f'{{"tile_size": {size}}}', valid_png)
            for size in ('"512"', "512.0", "[512]", "2147483648", "32")
        ],
        ("h.png", '{"overlap": -1}', valid_png),
        *[
            ("i.png", params, valid_png)
            for params in (" ", "null", "[{}]", "{} x", "{},{}")
        ],
        *[
            ("i.png", params, valid_png)
            for params in ("{'a': 1}", '{"a": NaN}', '{"a": 1,}')
        ],
        *[(name, "{", valid_png) for name in ("j.gif", "k.png ", "png")],
        *[
            ("l.png", " {} ", data)
            for data in (b"", valid_png[:200], bmp_file(make_test_image(8, 8, 5)))
        ],
        (
            "m.png",
            '{"tile_size": 2, "overlap": 1}',
            valid_png[:16] + struct.pack(">II", 2**31 - 1, 2**31 - 1) + valid_png[24:],
        ),
        (
            "n.png",
            '{"tile_size": {"a": 1, "a": 2}, "overlap": 3, "use_mock": true}',
            valid_png,
        ),
        (
            "o.png",
            '{"overlap": 5, "use_mock": true, "overlap": {"a": 1, "a": 2}, "use_mock": {"a": 1, "a": 2}}',
            valid_png,
        ),
        (
            "p.jpg",
            '{"tile_size": 20, "overlap": 4, "use_mock": true}',
            grey_jpeg_file(make_test_image(4, 5, 6, 1), 27, 33),
        ),
    ]
    rows = [
        (job(index), at(hours=index), *upload) for index, upload in enumerate(requests)
    ]
    return rows + rows[2:5] * 3


def job_events() -> list[tuple]:
    """Build event rows from (state, seconds since upload, arrival delay in days, worker, result) tuples."""
    completed = '{"status": "completed"}'
    events_by_job = {
        job(0): [
            ("PENDING", 0, 9),
            ("STARTED", 5, 0, "w1"),
            ("SUCCESS", 7205, 5, "w1", completed),
        ],
        job(1): [
            ("STARTED", 0, 0, "w1"),
            ("SUCCESS", 7200.000001, 0, "w2", '{"status": "failed"}'),
        ],
        job(2): [
            ("STARTED", 0, 0, "w2"),
            ("RETRY", 9, 0),
            ("STARTED", 9, 0),
            ("FAILURE", 10800, 0, "w2", "lost"),
        ],
        job(3): [
            ("SUCCESS", -1, 0),
            ("STARTED", 1, 0, "W1"),
            ("STARTED", 2, 8, "w1"),
            ("REVOKED", 10800.5, 0),
        ],
        job(4): [("SUCCESS", 0, 0, "w1", completed), ("STARTED", 0, 0, "w1")],
        job(5): [("PENDING", 0, 0)],
        job(6): [("PENDING", 0, 0)],
        job(7): [("PENDING", 0, 0)],
        job(8): [("FAILURE", 3, 7), ("SUCCESS", 4, 0, None, '{"status": "compl')],
        job(9): [
            ("STARTED", 0, 0, "unknown"),
            ("SUCCESS", 0.25, 0, None, '{"status": 7}'),
        ],
        job(10): [("success", 0, 0)],
        "legacy-7": [("PENDING", 0, 0)],
        job(100): [("SUCCESS", 96400, 0, "w1", completed)],
        job(101): [
            ("FAILURE", 92800.000001, 9, "w1", "just in time"),
            ("SUCCESS", 5, 9),
        ],
        job(102): [("STARTED", 89200, 0, "w3"), ("REVOKED", 92800, 0)],
        job(103): [("SUCCESS", 89100, 4, "w1", completed), ("STARTED", 89150, 0, "w3")],
    }
    rows = []
    for hour, (job_id, events) in enumerate(events_by_job.items()):
        for state, seconds, days_late, *rest in events:
            sent_at = at(hours=hour, seconds=seconds)
            received_at = at(hours=hour, seconds=seconds, days=days_late)
            rows.append(
                (
                    len(rows),
                    job_id,
                    sent_at,
                    received_at,
                    state,
                    *[*rest, None, None][:2],
                )
            )
    return rows + rows[1:6] * 2


def worker_tasks() -> list[tuple]:
    overlapping_ids = job(1)[:-8] + job(5)
    rows = [
        (
            job(5),
            "w2",
            "reserved",
            0,
            UPLOAD_TASK,
            f"['{job(5)}', '/up/{job(5)}/x{job(4)}.png']",
        ),
        ("t1", "w9", "active", 10, UPLOAD_TASK, f"['{overlapping_ids}']"),
        ("t2", "w9", "active", 2, UPLOAD_TASK, f"['{job(5)}', '{job(999)}', 'legacy-7"),
        ("t3", "w1", "active", 0, "app.tasks.other", f"['{job(6)}']"),
        ("t4", "w1", "active", 1, None, f"['{job(6)}']"),
        (job(7), "w1", "reserved", 0, UPLOAD_TASK, None),
        ("t5", "W1", "reserved", 0, UPLOAD_TASK, ""),
    ]
    return rows + rows[:2]


def tiles() -> list[tuple]:
    source = make_test_image(420, 560, 1).astype(int)
    origins = product((0, 100, 200, 280, 292), (0, 110, 220, 330, 432))
    rows = [
        tile(
            1,
            index,
            y,
            x,
            np.uint8((source[y : y + 128, x : x + 128] + index * 7 % 23).clip(0, 255)),
            day=index,
        )
        for index, (y, x) in enumerate(origins)
        if index != 12
    ]
    small = make_test_image(20, 20, 2)
    black = np.zeros((32, 32, 3), np.uint8)
    rows += [
        tile(1, 3, 0, 330, make_test_image(128, 128, 3), attempt=3, day=0),
        tile(1, 3, 0, 330, make_test_image(128, 128, 4), attempt=2, day=24),
        (*rows[0][:2], 2, *rows[0][3:8], None),
        (*rows[1][:2], 2, *rows[1][3:8], rows[1][8] + b"\0"),
        (*rows[20][:2], 2, *rows[20][3:]),
        *[
            tile(
                2, 11 - depth, 250 - depth, 240 + depth, make_test_image(16, 32, depth)
            )
            for depth in range(12)
        ],
        tile(2, 12, 200, 255, make_test_image(90, 1, 5)),
        tile(2, 13, 256, 180, make_test_image(2, 90, 6)),
        tile(3, 0, 0, 0, small),
        tile(3, 1, 0, 20, small),
        tile(3, 2**33, 450, 40000, np.full((300, 256, 3), 250, np.uint8), day=20),
        tile(4, 0, 0, 0, small),
        tile(4, 1, 300, 300, small),
        tile(4, 1, 5, 5, small, attempt=2, day=23),
        tile(5, 0, 0, 0, small),
        tile(5, 1, 10, 260, small, attempt=2, day=23),
        tile(6, 0, 0, 0, make_test_image(1, 1, 7)),
        (7, 0, 1, 0, 0, 4, 4, at(), b"short"),
        tile(8, 0, 100, 100, black),
        tile(-9, 0, 0, 0, make_test_image(3, 700, 8)),
    ]
    return rows + rows[5:8] * 4


def image_pairs() -> list[tuple]:
    def add_noise(image: np.ndarray) -> np.ndarray:
        return (
            (image + np.random.default_rng(image.size).normal(4, 9, image.shape))
            .clip(0, 255)
            .astype(np.uint8)
        )

    shapes = [(7, 7), (6, 40), (1, 30), (33, 21), (175, 200), (177, 181), (771, 179)]
    rows = [
        pair(
            n,
            "noise",
            make_test_image(*shape, n),
            add_noise(make_test_image(*shape, n)),
        )
        for n, shape in enumerate(shapes)
    ]
    original = make_test_image(24, 30, 9)
    flat = np.full((16, 16, 3), 100, np.uint8)
    return rows + [
        pair(10, None, original, original),
        pair(
            11,
            "unknown",
            make_test_image(176, 176, 1),
            255 - make_test_image(176, 176, 1),
        ),
        pair(12, "flat", flat, flat + 20),
        pair(13, "flat", 0 * flat, 0 * flat + 255),
        pair(14, "same/../é", flat, flat),
        pair(15, "noise", original, add_noise(original)[:21, :27]),
        pair(16, "noise", original, make_test_image(30, 24, 2)),
        (17, "noise", 24, 30, original.tobytes(), 24, 30, original.tobytes()[:-1]),
        (18, "noise", 24, 30, None, 24, 30, original.tobytes()),
        (19, "noise", None, 30, original.tobytes(), 24, 30, original.tobytes()),
        (20, "noise", 0, 0, b"", 0, 0, b""),
        (
            21,
            "noise",
            -24,
            -30,
            original.tobytes(),
            2**31 - 1,
            2**31 - 1,
            original.tobytes(),
        ),
    ]


def areas() -> list[tuple]:
    bay = [
        (10, 10),
        (10, 20),
        (20, 20),
        (20, 17),
        (13, 17),
        (13, 13),
        (20, 13),
        (20, 10),
        (10, 10),
    ]
    coast = [(-30 + step / 20, 40 + np.sin(step / 3)) for step in range(200)] + [
        (-20, 45),
        (-30, 45),
    ]
    return [
        make_area_row("box", box(0, 0, 5, 5)),
        make_area_row("Øy", box(2, 2, 1, 1)[::-1]),
        make_area_row("bay", bay),
        make_area_row("thin", [(30, 30), (40, 40), (40, 40.001)]),
        make_area_row("coast", coast),
        make_area_row("unseen", box(-80, -170, 1, 1)),
    ]


def scene_objects() -> list[tuple]:
    inner_box = box(1, 1, 3, 3)
    scenes = [
        ("inside", "9/8", manifest(inner_box)),
        ("inside", "9/10", manifest(inner_box)),
        ("around", "10/24", manifest(box(-1, -1, 7, 7)[::-1])),
        ("edge", "9/12", manifest(box(5, 1, 2, 2))),
        ("corner", "9/12", manifest(box(7, 3, 1, 1) + [(7, 3)])),
        ("near miss", "9/15", manifest(box(5.000001, 1, 2, 2))),
        ("in the gap", "9/15", manifest(box(14, 14, 2, 2))),
        ("across", "9/15", manifest(box(15, 5, 1, 20))),
        ("crossing", "9/17", manifest(box(0, 11.3, 30, 0.01))),
        ("half", "9/20", manifest(box(29, 29, 6, 20))),
        ("other half", "9/20", manifest("\n\t +33,3.3e1 \t 38.,33  38,39 .33e2,39\n")),
        ("shore", "9/21", manifest([(-28, 38), (-24, 39), (-23, 42), (-27.5, 41)])),
        ("dateline", "9/22", manifest([(3, 179), (3, -179), (4, -179), (4.5, 179)])),
        ("bow tie", "9/25", manifest([(-2, -2), (7, 7), (-2, 7), (7, -2)])),
        ("point", "9/28", manifest([(5, 5)] * 3)),
        ("far out", "9/28", manifest(box(1e12, 1e12, 1e6, 1e6))),
        ("too early", "9/7", manifest(inner_box)),
        ("too late", "10/25", manifest(inner_box)),
        *[
            (name, "10/1", manifest(inner_box))
            for name in ("done", "no lines", "other band")
        ],
        ("null body", "9/9", None),
        *[
            (f"bad xml {n}", "9/9", body)
            for n, body in enumerate(
                ("", manifest(inner_box)[:-2], manifest(inner_box) + "x")
            )
        ],
        (
            "no footprint",
            "9/9",
            "<m><frame><footPrint><coordinates>1,1 2,2 3,1</coordinates></footPrint></frame></m>",
        ),
        *[
            (f"bad points {n}", "9/9", manifest(text))
            for n, text in enumerate(
                [
                    "",
                    *(
                        f"1,1 2,2 {p}"
                        for p in ("", "3", "3,1,0", "NaN,1", "1e999,1", "3d,1")
                    ),
                ]
            )
        ],
    ]
    objects = {}
    for name, day, body in scenes:
        prefix = f"GRD/2025/{day}/EW/DH/{name}/"
        objects |= {
            f"{prefix}manifest.safe": body,
            f"{prefix}data/hh.tiff": None,
            f"{prefix}data/": None,
            prefix: None,
        }
    objects |= {
        "GRD/2025/9/9/EW/DH/nested/old/manifest.safe": manifest(inner_box),
        "GRD/2025/9/9/EW/DH/marker only/": None,
    }
    other_prefixes = [
        "SLC/2025/9/9/IW/DV/s",
        "grd/2025/9/9/EW/DH/s",
        "007/2024/2/29/EW/a=b:é/s",
    ]
    invalid_prefixes = [
        "GRD/2025/09/9/EW/DH/s",
        "GRD/2025/2/29/EW/DH/s",
        "GRD/2025/9/9//DH/s",
        "GRD/2025/9/9/EW/DH",
        "/GRD",
    ]
    objects |= {
        f"{prefix}/manifest.safe": manifest(inner_box)
        for prefix in other_prefixes + invalid_prefixes
    }
    return [
        (key, 10 + index, at(hours=index), body)
        for index, (key, body) in enumerate(objects.items())
    ]


def band_lines() -> list[tuple]:
    def make_scanlines(
        name: str, height: int, width: int, band: str = "Amplitude_HH"
    ) -> list[tuple]:
        amplitudes = make_test_image(height, width, height, 1)[:, :, 0].astype(int) * 5
        return [(name, band, y, line) for y, line in enumerate(amplitudes.tolist())]

    rows = [
        *make_scanlines("inside", 70, 90),
        *[
            line
            for line in make_scanlines("around", 530, 64)
            if not 120 <= line[2] < 400
        ],
        *make_scanlines("done", 3, 3),
        *make_scanlines("other band", 3, 3, "amplitude_hh"),
        ("edge", "Amplitude_HH", 1, [0, 1, 2, None, 998, 999, 1000, 1001, 65535]),
        ("edge", "Amplitude_HH", 2, [500]),
        ("edge", "Amplitude_HH", 3, []),
        ("edge", "Amplitude_HH", 300, None),
        ("half", "Amplitude_HH", 0, [None]),
        ("no lines", "Amplitude_HH", 0, []),
        ("no lines", "Amplitude_HH", 1, None),
        ("unlisted", "Silent", 0, [0, 0]),
    ]
    return rows + rows[:3] * 2 + rows[-8:]


def run_records() -> list[tuple]:
    def make_body(**overrides: object) -> str:
        record = {
            "image_id": "a",
            "original_shape": [100, 200, 3],
            "num_tiles": 4,
            "inference_time_sec": 2.5,
            "total_time_sec": 3,
            "model": "filter",
            "metrics": {"psnr_db": 30.123456789012345, "ssim": 0.9},
            "processed_at_utc": "2025-09-10T23:30:00.250000+00:00",
            "enhanced_path": "/x",
            "error": None,
            "local_fallback": False,
        }
        return json.dumps(record | overrides, indent=2)

    bodies = [
        make_body(),
        make_body(
            num_tiles=9, inference_time_sec=4, model="filter", note={"model": "n/a"}
        ),
        make_body(
            processed_at_utc="2025-09-11T02:00:00+03:00",
            num_tiles=20,
            inference_time_sec=9.25,
        ),
        make_body(
            image_id="b_original",
            metrics={"psnr_db": float("inf"), "ssim": 1},
            model=None,
        ),
        make_body(
            image_id="Мишень",
            local_fallback=True,
            error='line\n"two"',
            model="steady",
            num_tiles=1,
        ),
        make_body(
            image_id="c",
            model="steady",
            processed_at_utc="2025-09-10T00:00:00Z",
            local_fallback="true",
        ),
        make_body(
            image_id="d",
            num_tiles="many",
            model=5,
            metrics=[1],
            original_shape="big",
            error=7,
            total_time_sec="3",
        ),
        make_body(
            image_id="e",
            num_tiles=4.5,
            original_shape=[7.5, 8],
            metrics={"psnr_db": "Infinity"},
            model="odd",
        ),
        make_body(
            image_id="f",
            num_tiles=2**31,
            original_shape=[1],
            inference_time_sec=None,
            model="odd",
        ),
        make_body(image_id="g", inference_time_sec=0, model="instant"),
        make_body(image_id="h", model="faster", num_tiles=2),
        make_body(image_id="h", model="faster", num_tiles=3, inference_time_sec=1),
        *[make_body(image_id=image_id) for image_id in ("", None, 12)],
        *[
            make_body(processed_at_utc=ts)
            for ts in ("2025-09-10T10:00:00", "2025-09-10", "2025-02-30T10:00:00Z", 5)
        ],
        *[
            None,
            "",
            make_body()[:-5],
            make_body() + "}",
            f"[{make_body()}]",
            "null",
            "{}",
        ],
    ]
    rows = [
        (index, at(days=(70 - 25 * index) % 90), body)
        for index, body in enumerate(bodies)
    ]
    return rows + rows[:4]


def stored_files() -> list[tuple]:
    tile_names = "000_original 000_enhanced 001_original 002_enhanced 003_mock 999_original 1000_mock 0100_mock 01_mock"
    job_files = [f"tiles/tile_{name}.png" for name in tile_names.split()]
    job_files += [
        "tiles/old/tile_000_mock.png",
        "tiles/A.PNG",
        "tiles/b.tif",
        "tiles/c.jpeg",
        "tiles/обзор.jpg",
    ]
    job_files += [
        "result_enhanced.png",
        "result_a.png",
        "results/a.png",
        "tiles/result.png",
        "metadata.json",
    ]
    files = [
        *[
            (f"/data/processed/{job(0)}/{name}", size, 1)
            for size, name in enumerate(job_files)
        ],
        *[(f"/data/processed/{job(number)}/deep/er/x", 5, 2) for number in range(2, 9)],
        ("/data/processed/uploads/tiles/tile_000_original.png", 5, 999),
        ("/data/processed/loose.png", 5, 999),
        ("/data/input/2025-09-10/plain_original.png", 5, 0),
        ("/data/output/2025-09-10/plain_enhanced.png", 5, 0),
        ("/data/metadata/2025-09-10/plain.json", 5, 1),
        ("/data/input/2025-09-10/twice_original.png", 5, 1),
        ("/data/output/2025-09-10/twice_enhanced.png", 0, 2),
        ("/data/metadata/2025-09-10/twice.json", 5, 0.5),
        ("/data/input/2025-09-10/a_original.tif", 5, 1),
        ("/data/input/2025-09-10/a_original.png", 0, 1),
        ("/data/output/2025-09-10/a_enhanced.png", 6, 1),
        ("/data/metadata/2025-09-10/a.json", 7, 1),
        ("/data/input/2025-09-10/b_original_original.png", 5, 1),
        ("/data/output/2025-02-30/a_enhanced.png", 6, 3),
        ("/data/output/2025-9-10/plain_enhanced.png", 6, 99),
        ("/app/data/local_output/a_enhanced.png", 0, 3),
        ("/app/data/local_output/plain_enhanced.png", 4, 23.9),
        ("/app/data/local_output/twice_enhanced.png", 0, 1),
        ("/app/data/local_output/note.txt", 4, 1),
        ("/data/scenes/done/image/done_Amplitude_HH.png", 0, 1),
        ("/data/scenes/edge/image/edge_Amplitude_VV.png", 9, 1),
        ("/data/scenes/inside/manifest.safe", 10, 1),
        ("/data/scenes/inside/data/hh.tiff", 0, 1),
        ("/data/scenes/around", 1, 1),
    ]
    return [(path, size, at(hours=hour)) for path, size, hour in files]


def access_log() -> list[tuple]:
    def make_entry(
        minute: float,
        success: bool,
        path: str = "/logs",
        operation: str = "write",
        delay: float = 0,
    ) -> tuple:
        seed = int(minute * 10)
        size, duration = (None, None) if seed % 3 == 0 else (seed % 1000, seed % 17 / 4)
        error = None if success or seed % 2 else 'timed "out"\n\tat \\ 海 🛰 \u2028'
        user = (None, "", "Etl", "etl", "unknown")[seed % 7 % 5]
        return (
            path,
            at(minutes=minute),
            operation,
            size,
            duration,
            success,
            error,
            user,
            at(minutes=minute + delay),
        )

    rows = [
        make_entry(1438.1, False, "/data/input/2025-09-10/twice_original.png"),
        make_entry(1438.2, False, "/data/output/2025-09-11/twice_enhanced.png"),
        make_entry(1438.3, True, operation="read"),
        make_entry(1440, True, operation="read"),
        make_entry(1443.9, False, "/data/metadata/2025-09-10/plain.json"),
        make_entry(1443.9, False, "/tied"),
        make_entry(1443.9, True, "/tied"),
        make_entry(1449, False),
        make_entry(1449.1, False, "/data/metadata/2025-09-10/Twice.json", "Write"),
        make_entry(2000.1, False),
        make_entry(2000.2, True, "/data/metadata/2025-09-10/plain.json"),
        *[
            make_entry(3000 + step * 5.1, False, operation="exists")
            for step in range(3)
        ],
        make_entry(29999.1234567, True, delay=60),
        make_entry(29999.2, True, delay=60.000001),
        make_entry(30100.4, True, operation="read", delay=50000),
        make_entry(90000.1, True, operation="mkdir", delay=-89000),
        make_entry(40000.5, True, operation="delete"),
    ]
    return rows + rows[7:10] * 3

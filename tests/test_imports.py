"""Tests for range reads of large TIFFs and for 16-bit amplitude band files. All file corruption is synthetic."""

import tracemalloc
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import plain
from tests.support.java_pictures import convert_image, encode_image
from tests.support.picture_files import (
    big_tiff_file,
    png_file,
    make_test_image,
    tiff_file,
)
from tests.support.plain_scenes import amplitude_bands
from tests.support.tables import assert_rows_equal, collect_rows, stored_files
from tileloom.cli import main
from tileloom.kernels import png, tiff
from tileloom.kernels.decoding import decode_rgb
from tileloom.plans import imports
from tileloom.sources.tiff import Window, read_tiffs


def write_input_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def block_summaries(image):
    origins = product(range(0, image.shape[0], 256), range(0, image.shape[1], 256))
    return [
        {
            "block_y": y // 256,
            "block_x": x // 256,
            **plain.summary(image[y:, x:][:256, :256]),
        }
        for y, x in origins
    ]


@pytest.mark.parametrize("task_bytes", [300_000, 1 << 30])
def test_all_encodings_yield_same_blocks_and_invalid_files_are_quarantined(
    tmp_path, workspace, task_bytes
):
    image = make_test_image(530, 300)
    differences = np.diff(image, axis=1, prepend=np.uint8(0))
    valid_files = {
        "raw.tif": tiff_file(image),
        "deep/50% é/no extension": tiff_file(image, ">", deflate=True),
        "_tiled.tif": tiff_file(image, tiled=True, deflate=True),
        "differenced.tif": tiff_file(
            differences, deflate=True, extra={317: ("H", [2])}
        ),
        "lzw.tif": encode_image(image, "tif", compression="LZW"),
        "packbits.tif": encode_image(image, "tif", compression="PackBits"),
        "one strip.tif": big_tiff_file(image),
    }
    deflated = valid_files["differenced.tif"]
    invalid_files = {
        "cut.tif": valid_files["raw.tif"][:-1],
        "late damage.tif": deflated[:-3000] + bytes(40) + deflated[-2960:],
        "no directory.tif": b"II*\0\xff\xff\xff\xff",
        "empty.tif": b"",
        "other.png": png_file(image[:9]),
    }
    folder = write_input_files(
        tmp_path / "in",
        {**valid_files, "grey.tif": tiff_file(image[:, :, :1]), **invalid_files},
    )
    blocks_df = imports.import_tiff_folder(folder, workspace, task_bytes=task_bytes)

    images = {
        **dict.fromkeys(valid_files, image),
        "grey.tif": image[:, :, :1].repeat(3, axis=2),
    }
    expected = [
        {"path": f"/{name}", **block}
        for name in images
        for block in block_summaries(images[name])
    ]
    assert_rows_equal(blocks_df.select(*expected[0]), expected)
    reasons = dict(workspace.table("quarantined_tiffs").read().collect())
    assert (
        reasons.keys() == {f"/{name}" for name in invalid_files}
        and "cut off" in reasons["/cut.tif"]
    )


@pytest.mark.parametrize(
    "encode", [tiff_file, big_tiff_file], ids=["many strips", "one strip"]
)
def test_single_file_is_split_across_tasks_with_bounded_row_size(
    spark, tmp_path, encode
):
    write_input_files(tmp_path, {"large.tif": encode(make_test_image(1500, 700))})
    patches_df = read_tiffs(spark, str(tmp_path / "large.tif"), task_bytes=500_000)
    patches_df = patches_df.withColumn("task", spark_partition_id())
    stats = patches_df.selectExpr(
        "count(DISTINCT task)", "max(length(pixels))", "sum(length(pixels))"
    ).first()
    assert stats[0] >= 6 and stats[1] <= 256 * 256 * 3 and stats[2] == 1500 * 700 * 3


def test_windowed_read_decodes_only_intersecting_strips_and_tiles(spark, tmp_path):
    image = make_test_image(530, 300)
    files = {
        "strips": tiff_file(image, deflate=True),
        "tiles": tiff_file(image, tiled=True, deflate=True),
    }
    files = {
        name: content[:-3000] + bytes(900) + content[-2100:]
        for name, content in files.items()
    }
    assert not any(decode_rgb(content) is not None for content in files.values())
    folder = write_input_files(
        tmp_path,
        {**files, "one strip": big_tiff_file(image), "small": tiff_file(image[:9])},
    )
    reconstructed = {
        f"/{name}": np.zeros(image.shape, int) for name in (*files, "one strip")
    }
    for patch in collect_rows(
        read_tiffs(spark, folder, 100_000, Window(250, 33, 300, 9000))
    ):
        samples = plain.parse_image(patch["pixels"], patch["height"], patch["width"])
        reconstructed[patch["path"]][patch["y"] :, patch["x"] :][
            : patch["height"], : patch["width"]
        ] += samples
    expected = np.pad(image[250:300, 33:], [(250, 230), (33, 0), (0, 0)])
    assert all(np.array_equal(actual, expected) for actual in reconstructed.values())


def test_large_compressed_strip_is_streamed_with_bounded_memory():
    layout = tiff.Layout(
        big_tiff_file(np.zeros((40_000, 1000, 3), np.uint8), deflate=True)
    )
    tracemalloc.start()
    try:
        num_rows = sum(
            len(band)
            for segment in layout.pieces()
            for _, _, band in layout.read(segment)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert num_rows == 40_000 and peak_bytes < 10 << 20


def test_empty_folder_imports_no_rows(tmp_path, workspace):
    (tmp_path / "in").mkdir()
    assert imports.import_tiff_folder(str(tmp_path / "in"), workspace).isEmpty()
    assert imports.import_band_folder(str(tmp_path / "in"), workspace).isEmpty()


def test_cli_import_filter_and_compare(spark, tmp_path, root, capsys):
    image = make_test_image(300, 280)
    output_args = ["--output-root", root]
    folder = write_input_files(tmp_path / "in", {"a.tif": tiff_file(image)})
    assert main(["import-tiffs", "--folder", folder, *output_args], spark) == 0
    assert (
        main(["filter", "imported", "smooth", "--using", "blur", *output_args], spark)
        == 0
    )
    assert main(["compare", "imported", "smooth", *output_args], spark) == 0
    assert f" {((image - plain.blur(image)) ** 2).sum()}|" in capsys.readouterr().out


def test_exported_amplitudes_round_trip_through_independent_reader(
    spark, data_dir, root
):
    files = collect_rows(imports.export_band_files(spark, data_dir, root))
    bands = amplitude_bands(data_dir)
    assert sorted((file["scene_name"], file["band"]) for file in files) == sorted(
        [*bands, *bands]
    )
    stored = stored_files(root)
    for file in files:
        png_bytes = convert_image(stored[file["path"]].read_bytes(), "png")
        assert np.array_equal(
            np.concatenate([*png.bands(png_bytes)]),
            bands[file["scene_name"], file["band"]],
        )


def test_16_bit_greyscale_files_are_contrast_stretched_and_others_rejected(
    tmp_path, workspace
):
    amplitudes = make_test_image(600, 70, channels=1).astype(np.uint16) * 5
    amplitudes[7, 7] = 65535
    png_bytes = png_file(
        amplitudes.astype(">u2").view(np.uint8), (0, 1, 2, 3, 4), bits=16
    )
    differences = np.diff(amplitudes, axis=1, prepend=np.uint16(0))
    valid_files = {
        "a.png": png_bytes,
        "little.tif": tiff_file(amplitudes.astype("<u2"), tiled=True),
        "big.tif": tiff_file(differences.astype(">u2"), ">", True, {317: ("H", [2])}),
        "lzw.tif": convert_image(png_bytes, "tif", compression="LZW"),
    }
    invalid_files = {
        "cut.png": png_bytes[:-900],
        "shallow.png": png_file(make_test_image(9, 9, channels=1)),
        "text": b"no",
        "empty": b"",
    }
    imported_df = imports.import_band_folder(
        write_input_files(tmp_path / "in", valid_files | invalid_files), workspace
    )

    rgb = np.minimum((255 * amplitudes.astype(int) + 500) // 1000, 255).repeat(
        3, axis=2
    )
    expected_stats = {
        "height": 600,
        "width": 70,
        "amplitude_sum": amplitudes.sum(),
        "max_amplitude": 65535,
    }
    assert_rows_equal(
        imported_df.select(*expected_stats, "sha256"),
        [expected_stats | {"sha256": plain.sha256(rgb)}] * len(valid_files),
    )
    chunks = collect_rows(workspace.table("band_rasters").read().orderBy("path", "y"))
    assert b"".join(chunk["pixels"] for chunk in chunks) == rgb.astype(
        np.uint8
    ).tobytes() * len(valid_files)
    rejects = collect_rows(workspace.table("rejected_band_files").read())
    assert sorted(reject["path"].rsplit("/", 1)[1] for reject in rejects) == sorted(
        invalid_files
    )
    assert all(
        np.array_equal(decode_rgb(content), (amplitudes >> 8).repeat(3, axis=2))
        for content in valid_files.values()
    )

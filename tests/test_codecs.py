"""Tests for image encoding and decoding, cross-checked against the JVM image reader."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support.java_pictures import convert_image, encode_image
from tests.support.picture_files import (
    GEO_TAGS,
    bmp_file,
    grey_jpeg_file,
    png_file,
    make_test_image,
    tiff_file,
)
from tests.support.plain_files import accepted_files
from tileloom.functions.headers import picture_header
from tileloom.kernels import jpeg, png, tiff
from tileloom.kernels.decoding import (
    decode_rgb,
    prepare_for_image_source,
    is_decodable,
    read_geo_fields,
    open_image,
)
from tileloom.operators import inspection
from tileloom.operators.inspection import open_inspected, inspect_files
from tileloom.session import scratch_folder

IMAGES = arrays(
    np.uint8, st.tuples(st.integers(1, 30), st.integers(1, 12), st.integers(1, 4))
)

SAMPLE_FILES = [
    png_file(make_test_image(20, 30), (0, 1, 2, 3, 4)),
    tiff_file(make_test_image(30, 20), ">", True, GEO_TAGS),
    grey_jpeg_file(make_test_image(3, 4, channels=1), 20, 30, restart_every=5),
    bmp_file(make_test_image(9, 7)),
]


def concat_bands(read_bands, content):
    return np.concatenate([*read_bands(content)])


def decode_with_jvm(content):
    return decode_rgb(convert_image(content, "png"))


def inspect_contents(spark, contents):
    """Inspect the files and return each image as a Spark task would read it, or None if it is corrupt."""
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "number INT, content BINARY"
    )
    with scratch_folder(spark) as scratch:
        corrupt_flags = dict(
            inspect_files(files_df, scratch, verified="true").collect()
        )
        band_readers = [open_inspected(content, scratch) for content in contents]
    assert corrupt_flags == {
        index: bands is None for index, bands in enumerate(band_readers)
    }
    return [bands and np.concatenate(list(bands)) for bands in band_readers]


@given(IMAGES, st.lists(st.integers(0, 4), min_size=1, max_size=6))
@settings(deadline=None)
def test_png_decoder_reverses_row_filters(image, filters):
    assert (concat_bands(png.bands, png_file(image, tuple(filters))) == image).all()


@pytest.mark.parametrize("filters", [(2,), (4,), (3, 0, 2)])
def test_png_decoder_reverses_row_filters_across_bands(filters):
    assert (
        concat_bands(png.bands, png_file(make_test_image(1100, 9), filters))
        == make_test_image(1100, 9)
    ).all()


@given(IMAGES, st.sampled_from("<>"), st.booleans(), st.booleans())
@settings(deadline=None)
def test_decodes_tiff_strips_and_tiles(image, byte_order, deflate, tiled):
    assert (
        concat_bands(tiff.bands, tiff_file(image, byte_order, deflate, tiled=tiled))
        == image
    ).all()


def test_colour_modes_are_converted_to_rgb():
    image = make_test_image(30, 20, channels=4)
    palette = make_test_image(1, 256)[0]
    grey = image[:, :, :1]
    differences = np.diff(image[:, :, :3], axis=1, prepend=np.uint8(0))
    palette_16bit = ("H", (palette.T.astype(int) * 257).ravel().tolist())
    cases = {
        png_file(image): image[:, :, :3],
        png_file(image[:, :, :2]): grey,
        png_file(grey, palette=palette): palette[grey[:, :, 0]],
        tiff_file(grey, extra={262: ("H", [0])}): 255 - grey,
        tiff_file(grey, extra={262: ("H", [3]), 320: palette_16bit}): palette[
            grey[:, :, 0]
        ],
        tiff_file(differences, deflate=True, extra={317: ("H", [2])}): image[:, :, :3],
        bmp_file(image[:, :7, :3]): image[:, :7, :3],
        bmp_file(image[:, :, :3], top_down=True): image[:, :, :3],
    }
    for content, expected in cases.items():
        assert (
            decode_rgb(content).shape[2] == 3
            and (decode_rgb(content) == expected).all()
        )


def test_uniform_jpeg_blocks_round_trip_exactly(spark):
    levels = make_test_image(4, 5, channels=1)
    for decoded in inspect_contents(
        spark,
        [
            grey_jpeg_file(levels, 27, 33, restart_every=interval)
            for interval in (0, 1, 5)
        ],
    ):
        assert (decoded == levels.repeat(8, axis=0).repeat(8, axis=1)[:27, :33]).all()


def test_encoding_variants_match_jvm_and_are_rejected_when_truncated(spark):
    contents = [
        encode_image(
            make_test_image(75, 101, channels=channels), file_format, **options
        )
        for channels in (1, 3)
        for file_format, options in (
            ("jpg", {}),
            ("jpg", {"progressive": True}),
            ("png", {"progressive": True}),
            ("tif", {"compression": "LZW"}),
            ("tif", {"compression": "PackBits"}),
        )
    ]
    assert all(
        (decode_rgb(content) is None) == content.startswith(jpeg.SIGNATURE)
        for content in contents
    )
    for content, image in zip(contents, inspect_contents(spark, contents), strict=True):
        assert (image == decode_with_jvm(content)).all()
    truncated = [
        content[: len(content) * tenths // 10]
        for content in contents
        for tenths in (3, 9)
    ]
    assert all(image is None for image in inspect_contents(spark, truncated))


def test_jpeg_with_insufficient_pixel_data_is_rejected():
    content = SAMPLE_FILES[2]
    assert prepare_for_image_source(content) and prepare_for_image_source(
        content + b"trailer"
    )
    assert not any(
        prepare_for_image_source(content[:length]) for length in range(len(content))
    )
    assert not prepare_for_image_source(
        grey_jpeg_file(make_test_image(3, 4, channels=1), 30_000, 30_000)
    )


def test_truncated_jpeg_with_appended_end_marker_is_corrupt_in_any_batch(
    spark, monkeypatch
):
    """The corrupt files are synthetic: valid JPEGs truncated inside their last scan."""
    images = [make_test_image(75, 101, channels=channels) for channels in (1, 3)]
    valid = [
        encode_image(image, "jpg", progressive=progressive)
        for image in images
        for progressive in (False, True)
    ]
    last_scan_sizes = [len(content) - content.rindex(b"\xff\xda") for content in valid]
    truncated = [
        content[: -size // divisor] + b"\xff\xd9"
        for content, size in zip(valid, last_scan_sizes)
        for divisor in (2, 20)
    ]
    original_decode = inspection._decode
    decode_calls = []
    monkeypatch.setattr(inspection, "WAVE_FILES", 3)
    monkeypatch.setattr(
        inspection,
        "_decode",
        lambda *args: decode_calls.append(args) or original_decode(*args),
    )
    assert [image is None for image in inspect_contents(spark, valid + truncated)] == [
        False
    ] * len(valid) + [True] * len(truncated)
    assert len(decode_calls) == 4


def test_jpeg_truncated_at_marker_boundary_is_corrupt(spark):
    """The corrupt files are synthetic: valid JPEGs truncated between scans or on either side of a restart marker."""
    progressive = encode_image(make_test_image(75, 101), "jpg", progressive=True)
    with_restarts = SAMPLE_FILES[2]
    truncated = [
        progressive[: scan.start()] for scan in re.finditer(rb"\xff\xda", progressive)
    ]
    truncated += [
        with_restarts[:end]
        for marker in re.finditer(rb"\xff[\xd0-\xd7]", with_restarts)
        for end in marker.span()
    ]
    images = inspect_contents(
        spark,
        [progressive, with_restarts, *(content + b"\xff\xd9" for content in truncated)],
    )
    assert len(truncated) > 10 and [image is None for image in images] == [
        False
    ] * 2 + [True] * len(truncated)


@pytest.mark.parametrize("channels", [1, 3])
def test_staged_image_is_read_in_bands_without_reencoding(spark, channels):
    content = encode_image(make_test_image(600, 70, channels=channels), "jpg")
    with scratch_folder(spark) as scratch:
        inspect_files(
            spark.createDataFrame([(content,)], "content BINARY").selectExpr("1", "*"),
            scratch,
        )
        bands = list(open_inspected(content, scratch))
        assert not any(
            scratch.read(path).startswith(png.SIGNATURE)
            for path in scratch.file_sizes()
        )
    assert [len(band) for band in bands] == [256, 256, 88]
    assert np.array_equal(np.concatenate(bands), decode_with_jvm(content))


@pytest.mark.parametrize("compression", ["LZW", "PackBits"])
def test_uniform_and_noisy_images_round_trip_through_jvm_tiff_compression(
    spark, compression
):
    noise = np.random.default_rng(0).integers(0, 256, (20, 9000, 3), np.uint8)
    for image in (noise, noise // 128, 0 * noise, noise[:1, :1]):
        assert (
            decode_rgb(encode_image(image, "tif", compression=compression)) == image
        ).all()


@pytest.mark.parametrize("shape", [(1, 1), (3, 2), (9, 5), (1100, 7)])
def test_interlaced_png_round_trips_at_8_and_16_bits(spark, shape):
    image = make_test_image(*shape)
    image_16bit = make_test_image(*shape, channels=2)
    assert np.array_equal(
        decode_rgb(encode_image(image, "png", progressive=True)), image
    )
    interlaced = convert_image(png_file(image_16bit, bits=16), "png", progressive=True)
    assert np.array_equal(concat_bands(png.bands, interlaced), image_16bit.view(">u2"))


def test_tiled_tiff_decoding_matches_jvm(spark):
    content = tiff_file(make_test_image(40, 50), deflate=True, tiled=True)
    assert (decode_rgb(content) == decode_with_jvm(content)).all()


@pytest.mark.on_samples
def test_sample_file_decoding_matches_jvm(spark, data_dir):
    for file in accepted_files(data_dir):
        assert (file["image"] == decode_with_jvm(file["content"])).all()


def test_encoded_files_are_readable_by_jvm(spark):
    image = make_test_image(70, 45)
    tags = read_geo_fields(SAMPLE_FILES[1])
    bands = [image[:32], image[32:64], image[64:]]
    files = {
        "png": b"".join(png.encode(bands, image.shape)),
        "grey": b"".join(png.encode([image[:, :, :1]], (70, 45, 1))),
        "tiff": b"".join(tiff.encode(bands, image.shape, tags)),
    }
    decoded = {name: decode_with_jvm(content) for name, content in files.items()}
    assert (decoded["png"] == image).all() and (decoded["tiff"] == image).all()
    assert (decoded["grey"] == image[:, :, :1]).all()
    assert read_geo_fields(files["tiff"]) == tags != []


@pytest.mark.parametrize(
    "content", [*SAMPLE_FILES[:2], SAMPLE_FILES[3]], ids=["png", "tiff", "bmp"]
)
def test_file_with_truncated_pixel_data_is_not_decodable(content):
    assert is_decodable(content)
    assert not any(
        is_decodable(content[:length]) for length in range(len(content) - 20)
    )


@pytest.mark.parametrize("encode", [png_file, tiff_file])
def test_image_too_large_to_buffer_is_fully_validated_on_open(encode):
    content = encode(make_test_image(700, 20))
    assert (
        np.concatenate([*open_image(content, held_samples=100)])
        == make_test_image(700, 20)
    ).all()
    assert open_image(content[:-30], held_samples=100) is None


def test_random_corruption_never_raises(spark):
    """The corrupt files are synthetic: valid files with random bytes overwritten near the start."""
    rng, corrupted = np.random.default_rng(0), []
    for content in SAMPLE_FILES * 400:
        mutated = np.frombuffer(content, np.uint8).copy()
        mutated[rng.integers(0, 160, 2)] = rng.choice([0, 1, 3, 8, 127, 128, 255], 2)
        corrupted.append(mutated.tobytes())
    headers_df = spark.createDataFrame(zip(corrupted), "content BINARY").select(
        "content", picture_header("content")
    )
    for content, header in headers_df.collect():
        image = decode_rgb(bytes(content))
        assert is_decodable(bytes(content)) == (image is not None)
        assert (
            image is None
            or header is None
            or image.shape == (header["height"], header["width"], 3)
        )

"""Tests for model loading, batched tile inference and recovery from model failures."""

from operator import itemgetter

import numpy as np
import pytest

from tests.support import plain
from tests.support.awkward_tables import pair
from tests.support.onnx_files import build_conv_model
from tests.support.picture_files import make_test_image
from tests.support.plain_pairs import comparable_pairs
from tests.support.tables import arrow_schema, assert_rows_equal, rows_of, write_tables
from tileloom.models.registry import load_model
from tileloom.operators.tiles import run_model
from tileloom.plans.quality import perceptual_distance
from tileloom.plans.tiles import infer_tiles_batched
from tileloom.settings import ModelSettings

LOADS, BATCHES = [], []


def recording_model(settings):
    def predict(tiles):
        BATCHES.append([tile.shape for tile in tiles])
        return [255 - tile for tile in tiles]

    LOADS.append(settings)
    return predict


def faulty_model(settings):
    return {
        "raises on batches": lambda tiles: [255 - tile for (tile,) in [tiles]],
        "drops tiles": lambda tiles: [255 - tiles[0]],
        "crops": lambda tiles: [tile[1:] for tile in tiles],
        "returns floats": lambda tiles: [tile / 255 for tile in tiles],
        "returns nothing": lambda tiles: None,
    }[settings.path]


def make_tiles(*sizes):
    images = [make_test_image(size, size, seed) for seed, size in enumerate(sizes)]
    return [
        {
            "height": len(image),
            "width": len(image),
            "pixels": image.tobytes(),
            "image": image,
        }
        for image in images
    ]


def test_tiles_are_batched_by_shape_and_model_is_loaded_once():
    settings = ModelSettings(f"{__name__}:recording_model", batch_size=3)
    tiles = make_tiles(8, 9, 8, 8, 8, *range(1, 60))
    for _ in range(2):
        BATCHES.clear()
        results = list(run_model(tiles, settings))
    assert LOADS == [settings]
    assert BATCHES[0] == [(8, 8, 3)] * 3
    assert all(len(batch) <= 3 and len(set(batch)) == 1 for batch in BATCHES)
    assert sorted(tile["pixels"] for tile in results) == sorted(
        tile["pixels"] for tile in tiles
    )
    assert all(
        tile["route"] == "batch" and (tile["result"] == 255 - tile["image"]).all()
        for tile in results
    )


@pytest.mark.parametrize("fault", ["raises on batches", "drops tiles"])
def test_failed_batch_is_retried_per_tile(fault):
    results = list(
        run_model(make_tiles(8, 8, 8), ModelSettings(f"{__name__}:faulty_model", fault))
    )
    assert [(tile["route"], tile["error"]) for tile in results] == [
        ("single", None),
        ("single", None),
        ("batch", None),
    ]
    assert all((tile["result"] == 255 - tile["image"]).all() for tile in results)


@pytest.mark.parametrize("fault", ["crops", "returns floats", "returns nothing"])
def test_tile_is_passed_through_when_retry_fails(fault):
    results = list(
        run_model(make_tiles(8, 8, 8), ModelSettings(f"{__name__}:faulty_model", fault))
    )
    assert [tile["route"] for tile in results] == ["passthrough"] * 3
    assert all(
        tile["error"] and (tile["result"] == tile["image"]).all() for tile in results
    )


@pytest.mark.parametrize("name", ["no such model", "onnx", "learned"])
def test_model_load_failure_raises_instead_of_passing_through(name):
    with pytest.raises(ValueError, match="model"):
        list(run_model(make_tiles(8), ModelSettings(name)))


@pytest.fixture
def stencil_file(tmp_path):
    weights = np.zeros((3, 3, 3, 3))
    for channel in range(3):
        weights[channel, channel] = [
            [0, -0.125, 0],
            [-0.125, 1.25, -0.125],
            [0, -0.125, 0],
        ]
        weights[channel, (channel + 1) % 3, 1, 1] = 0.25
    (tmp_path / "stencil.onnx").write_bytes(build_conv_model(weights, np.full(3, 0.01)))
    return str(tmp_path / "stencil.onnx")


def test_onnx_network_matches_numpy_implementation(spark, awkward_dir, stencil_file):
    onnx_df = infer_tiles_batched(
        spark, awkward_dir, model=ModelSettings("onnx", stencil_file, batch_size=4)
    )
    assert_rows_equal(onnx_df, infer_tiles_batched(spark, awkward_dir))


def test_perceptual_distance_with_onnx_network(spark, tmp_path):
    weights = np.zeros((3, 3, 3, 3))
    weights[:, :, 1, 1] = np.eye(3)
    (tmp_path / "colours.onnx").write_bytes(build_conv_model(weights, np.zeros(3)))
    images = make_test_image(150, 40), plain.blur(make_test_image(150, 40)).astype(
        np.uint8
    )
    a, b = (
        (image - 127.5) / np.linalg.norm(image - 127.5, axis=2, keepdims=True)
        for image in images
    )
    data_dir = write_tables(tmp_path, image_pairs=[pair(1, None, *images)])
    distance = perceptual_distance(
        spark, data_dir, str(tmp_path / "colours.onnx")
    ).first()["lpips"]
    assert distance == pytest.approx(((a - b) ** 2).sum(axis=2).mean(), rel=1e-4)


@pytest.mark.parametrize("window", [40, 768])
def test_windowed_perceptual_distance_matches_full_image_reference(
    spark, sample_dirs, tmp_path, window
):
    tables = {
        name: list(
            map(
                itemgetter(*arrow_schema(name).names),
                rows_of(str(sample_dirs / "sf0.01"), name),
            )
        )
        for name in ("model_files", "image_pairs")
    }
    for index, shape in enumerate([(1, 1), (1, 97), (33, 1296), (1537, 49), (81, 113)]):
        tables["image_pairs"].append(
            pair(
                -1 - index,
                None,
                make_test_image(*shape),
                make_test_image(*shape) // 9 * 9,
            )
        )
    data_dir = write_tables(tmp_path, **tables)
    model_bytes = next(
        row["content"]
        for row in rows_of(data_dir, "model_files")
        if row["task"] == "features"
    )
    onnx_session = pytest.importorskip("onnxruntime").InferenceSession(model_bytes)
    distances = dict(
        perceptual_distance(spark, data_dir, window=window)
        .select("pair_id", "lpips")
        .collect()
    )
    for pair_id, _, *images in comparable_pairs(data_dir):
        inputs = {"pictures": np.float32(images).transpose(0, 3, 1, 2) / 127.5 - 1}
        expected = 0
        for layer in range(1, 6):
            features, weights = onnx_session.run(
                [f"features_{layer}", f"weights_{layer}"], inputs
            )
            a, b = features / (np.linalg.norm(features, axis=1, keepdims=True) + 1e-10)
            expected += (weights * ((a - b) ** 2).mean(axis=(1, 2))).sum()
        assert distances[pair_id] == pytest.approx(expected, rel=1e-5, abs=1e-8)


def test_filter_bank_distance_is_independent_of_window_size(spark, awkward_dir):
    full_image_df, windowed_df = (
        perceptual_distance(spark, awkward_dir, network=None, window=window)
        for window in (1000, 16)
    )
    assert_rows_equal(windowed_df, full_image_df, tolerance=1e-7)


def test_unknown_feature_network_raises(spark, awkward_dir):
    with pytest.raises(LookupError, match="percept_base"):
        perceptual_distance(spark, awkward_dir)


def test_bundled_network_batch_inference_matches_per_tile_inference():
    model = load_model(ModelSettings("pretrained"))
    tiles = [make_test_image(48, 64, seed) for seed in range(4)]
    assert (
        np.array(model(tiles)) == np.array([model([tile])[0] for tile in tiles])
    ).all()

"""Image quality metrics comparing original images with their processed versions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, expr, get, lit, row_number

from tileloom.functions.quality import psnr, squared_error, ssim, sum_moments
from tileloom.kernels import filters, raster, similarity
from tileloom.models import perceptual
from tileloom.operators.pairs import (
    comparable,
    measure_strips,
    pair_moments,
    with_status,
)
from tileloom.operators.rows import Row
from tileloom.settings import DEFAULT_SETTINGS, Settings
from tileloom.sources.models import stage_network_file
from tileloom.sources.tables import read_table


def pair_psnr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak signal-to-noise ratio (PSNR) of each pair, pooling all channels.

    Identical images score +Infinity, and black against white scores 0. `status` gives the reason when a pair
    cannot be compared.
    """
    return (
        _pair_moments_with_status(spark, data_dir)
        .withColumns({"squared_error": squared_error(), "psnr_db": psnr()})
        .selectExpr(
            "pair_id",
            "status",
            "samples",
            "squared_error",
            "squared_error / samples AS mse",
            "psnr_db",
        )
    )


def pair_ssim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global structural similarity (SSIM) of each pair over all samples, without a sliding window."""
    mean_columns = [
        expr("sum_a / samples AS mean_original"),
        expr("sum_b / samples AS mean_processed"),
    ]
    return _pair_moments_with_status(spark, data_dir).select(
        "pair_id", "status", *mean_columns, ssim().alias("ssim")
    )


def pair_metrics_cropped(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute PSNR and SSIM over the common crop as the main job does, downsampling very large crops to half size."""
    pairs = _read_complete_pairs(spark, data_dir).selectExpr(
        "*",
        "status != 'ok' AS cropped",
        f"bigint(height) * width > {settings.halve_metrics_above} AS halved",
    )
    keys = ["pair_id", "height", "width", "cropped", "halved"]
    return pair_moments(pairs, keys).select(
        *keys, psnr().alias("psnr_db"), ssim().alias("ssim")
    )


def pair_metrics_half_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSNR and SSIM over the common crop at half size, a cheaper option for very large images."""
    pairs = (
        _read_complete_pairs(spark, data_dir)
        .filter("height >= 2 AND width >= 2")
        .withColumn("halved", lit(True))
    )
    halved_dims = [expr(f"int({dim} div 2) AS {dim}") for dim in ("height", "width")]
    moments = pair_moments(pairs, ["pair_id", "height", "width", "halved"])
    return moments.select(
        "pair_id", *halved_dims, psnr().alias("psnr_db"), ssim().alias("ssim")
    )


def windowed_ssim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and minimum SSIM over all 7x7 windows to detect local degradation.

    Windows lie entirely inside the image and use sample variances. A pair with a side under 7 pixels has no windows.
    """
    window_size = len(similarity.BOX_WINDOW)

    def score_strip(
        original: np.ndarray, processed: np.ndarray, rows: slice
    ) -> Iterator[Row]:
        if min(original.shape[:2]) < window_size:
            yield {"windows": 0}
            return
        bessel_correction = window_size**2 / (window_size**2 - 1)
        scores = np.multiply(
            *similarity.compute_ssim_terms(
                original, processed, similarity.BOX_WINDOW, bessel_correction
            )
        )
        yield {
            "windows": scores.size,
            "total": float(scores.sum()),
            "lowest": float(scores.min()),
        }

    schema = "windows BIGINT, total DOUBLE, lowest DOUBLE"
    return (
        measure_strips(
            _read_comparable_pairs(spark, data_dir),
            ["pair_id"],
            score_strip,
            schema,
            below=window_size - 1,
        )
        .groupBy("pair_id")
        .agg(
            F.sum("windows").alias("windows"),
            expr("try_divide(sum(total), sum(windows)) AS ssim"),
            F.min("lowest").alias("min_ssim"),
        )
    )


def multiscale_ssim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-scale MS-SSIM, which better tracks perceived quality; null if a side is under 176 pixels."""
    window = similarity.GAUSSIAN_WINDOW
    num_scales = len(similarity.SCALE_EXPONENTS)
    max_downscale = 2 ** (num_scales - 1)

    def score_strip(
        original: np.ndarray, processed: np.ndarray, rows: slice
    ) -> Iterator[Row]:
        images = original, processed
        for scale in range(num_scales):
            strips = [
                image[: (rows.stop >> scale) + len(window) - 1] for image in images
            ]
            if len(strips[0]) >= len(window):
                luminance, structure = similarity.compute_ssim_terms(*strips, window)
                for channel, scores in enumerate(
                    luminance * structure if scale == num_scales - 1 else structure
                ):
                    yield {
                        "scale": scale,
                        "channel": channel,
                        "windows": scores.size,
                        "total": float(scores.sum()),
                    }
            images = [similarity.downsample_unrounded(image) for image in images]

    height_or_null = expr(
        f"if(least(height, width) >= {len(window) * max_downscale}, height, NULL)"
    )
    pairs = _read_comparable_pairs(spark, data_dir).withColumn("height", height_or_null)
    schema = "scale INT, channel INT, windows BIGINT, total DOUBLE"
    exponent = get(lit(list(similarity.SCALE_EXPONENTS)), "scale")
    return (
        measure_strips(
            pairs,
            ["pair_id"],
            score_strip,
            schema,
            below=(len(window) - 1) * max_downscale,
            align=max_downscale,
        )
        .repartition("pair_id")
        .groupBy("pair_id", "channel", "scale")
        .agg(
            F.pow(expr("greatest(sum(total) / sum(windows), 0)"), exponent).alias(
                "factor"
            )
        )
        .groupBy("pair_id", "channel")
        .agg(F.product("factor").alias("score"))
        .groupBy("pair_id")
        .agg(avg("score").alias("ms_ssim"))
    )


def perceptual_distance(
    spark: SparkSession,
    data_dir: str,
    network_path: str | None = None,
    network: str | None = "percept_base",
    window: int = perceptual.WINDOW_SIZE,
) -> DataFrame:
    """Compute each pair's learned perceptual distance (`lpips`): 0 if identical, higher for visible degradation.

    `status` gives the reason when a pair has no distance. The feature extractor is loaded from `network_path` if
    set, otherwise from the named `network`, which must exist in the `model_files` table. If both are None, the
    bundled filter bank is used. `window` limits memory use per task and does not affect the result.
    """
    path = network_path or (network and stage_network_file(spark, data_dir, network))
    layout = perceptual.infer_window_layout(perceptual.load_features(path), window)

    def score_strip(
        original: np.ndarray, processed: np.ndarray, rows: slice
    ) -> Iterator[Row]:
        for sums in perceptual.sum_layer_distances(
            original, processed, rows, perceptual.load_features(path), layout
        ):
            yield dict(zip(("layer", "places", "total"), sums))

    pairs = with_status(read_table(spark, data_dir, "image_pairs"))
    pairs = pairs.withColumn("height", expr("if(status = 'ok', height, NULL)"))
    strip_options = {
        "above": layout.margin,
        "below": layout.margin,
        "align": layout.side,
    }
    return (
        measure_strips(
            pairs,
            ["pair_id", "status"],
            score_strip,
            "layer INT, places BIGINT, total DOUBLE",
            **strip_options,
        )
        .repartition("pair_id")
        .groupBy("pair_id", "status", "layer")
        .agg(expr("try_divide(sum(total), sum(places)) AS mean"))
        .groupBy("pair_id", "status")
        .agg(F.sum("mean").alias("lpips"))
    )


def enhancement_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether the built-in enhancer brings each degraded image closer to its original.

    Returns PSNR and SSIM against the original before and after; `improved` means a strictly smaller error.
    """
    stages = ("before", "after")

    def score_strip(
        original: np.ndarray, processed: np.ndarray, rows: slice
    ) -> Iterator[Row]:
        for stage, image in zip(
            stages, (processed, filters.enhance(processed)), strict=True
        ):
            yield {
                "stage": stage,
                **raster.compute_moments(original[rows], image[rows]),
            }

    margin = filters.ENHANCE_RADIUS
    schema = f"stage STRING, {raster.MOMENT_COLUMNS}"
    pivot_columns = [
        expr(f"max({metric}) FILTER (WHERE stage = '{stage}') AS {metric}_{stage}")
        for metric, stage in product(("psnr", "ssim", "error"), stages)
    ]
    return (
        measure_strips(
            _read_comparable_pairs(spark, data_dir),
            ["pair_id"],
            score_strip,
            schema,
            margin,
            margin,
        )
        .repartition("pair_id")
        .groupBy("pair_id", "stage")
        .agg(*sum_moments())
        .withColumns({"psnr": psnr(), "ssim": ssim(), "error": squared_error()})
        .groupBy("pair_id")
        .agg(*pivot_columns)
        .selectExpr(
            "* EXCEPT (error_before, error_after)",
            "error_after < error_before AS improved",
        )
    )


def sharpen_setting_sweep(
    spark: SparkSession,
    data_dir: str,
    strengths: Sequence[int] = (50, 100, 150, 200),
    thresholds: Sequence[int] = (3, 10),
) -> DataFrame:
    """Grid-search the enhancer's sharpening settings, ranking them by squared error for each degradation chain.

    The median filter and blur are the expensive steps and do not depend on the settings, so they are computed once.
    """

    def score_strip(
        original: np.ndarray, processed: np.ndarray, rows: slice
    ) -> Iterator[Row]:
        denoised = filters.median(processed)
        reference, denoised, blurred = (
            original[rows],
            denoised[rows],
            filters.blur(denoised)[rows],
        )
        for strength, threshold in product(strengths, thresholds):
            error = raster.squared_error(
                reference, filters.unsharp_mask(denoised, blurred, strength, threshold)
            )
            stats = {
                "first_strip": rows.start == 0,
                "samples": reference.size,
                "error": error,
            }
            yield {"strength": strength, "threshold": threshold, **stats}

    margin = filters.ENHANCE_RADIUS
    schema = (
        "strength INT, threshold INT, first_strip BOOLEAN, samples BIGINT, error BIGINT"
    )
    rank_window = Window.partitionBy("chain_name").orderBy(
        "squared_error", "strength", "threshold"
    )
    return (
        measure_strips(
            _read_comparable_pairs(spark, data_dir),
            ["chain_name"],
            score_strip,
            schema,
            margin,
            margin,
        )
        .groupBy("chain_name", "strength", "threshold")
        .agg(
            count_if("first_strip").alias("pairs"),
            F.sum("error").alias("squared_error"),
            expr("sum(error) / sum(samples) AS mse"),
        )
        .withColumn("place", row_number().over(rank_window))
    )


def _pair_moments_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = with_status(read_table(spark, data_dir, "image_pairs"))
    return pair_moments(
        pairs.withColumn("height", expr("if(status = 'ok', height, NULL)")),
        ["pair_id", "status"],
    )


def _read_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_status(read_table(spark, data_dir, "image_pairs")).filter(
        "status != 'bad_pixels'"
    )


def _read_comparable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparable(read_table(spark, data_dir, "image_pairs"))

"""Compute PSNR and SSIM from the exact sums `samples`, `sum_a`, `sum_b`, `sum_aa`, `sum_bb` and `sum_ab`.

Integer sums are order-independent, so the metrics do not depend on how an image was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tileloom.kernels.raster import MOMENTS
from tileloom.kernels.similarity import C1, C2


def sum_moments() -> list[Column]:
    """Return aggregate expressions that combine an image's partial sums."""
    return [expr(f"sum({name}) AS {name}") for name in MOMENTS]


def squared_error() -> Column:
    return expr("sum_aa - 2 * sum_ab + sum_bb")


def psnr() -> Column:
    """Return the peak signal-to-noise ratio in decibels, or +Infinity for identical images."""
    mse = "(sum_aa - 2 * sum_ab + sum_bb) / samples"
    return expr(
        f"if(sum_aa + sum_bb = 2 * sum_ab, double('Infinity'), 20 * log10(255 / sqrt({mse})))"
    )


def ssim() -> Column:
    """Return the global structural similarity over all samples, without a sliding window."""
    a, b, aa, bb, ab = (f"try_divide({name}, samples)" for name in MOMENTS[1:])
    luminance = f"(2 * {a} * {b} + {C1}D) / ({a} * {a} + {b} * {b} + {C1}D)"
    structure = f"(2 * ({ab} - {a} * {b}) + {C2}D) / (({aa} - {a} * {a}) + ({bb} - {b} * {b}) + {C2}D)"
    return expr(f"({luminance}) * ({structure})")

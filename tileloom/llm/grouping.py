"""Per-group aggregates for heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, pmod

_NUM_SALTS = 64


def with_group_aggregates(
    df: DataFrame, key: str, *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Add per-group aggregates to each row, keeping only the groups that satisfy `having`.

    A window would send each group to a single task. Instead, this aggregates before the shuffle and joins back
    on the key and a salt derived from `doc_id`. A group's aggregates are replicated only for the salts it contains.
    """
    salted = df.withColumn("salt", pmod(F.hash("doc_id"), _NUM_SALTS))
    groups = (
        salted.groupBy(key)
        .agg(*aggregates, expr("bit_or(shiftleft(1L, salt)) AS salts"))
        .filter(having)
    )
    salts = expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> bit_get(salts, salt) = 1)"
    )
    return salted.join(groups.withColumn("salt", explode(salts)), [key, "salt"]).drop(
        "salt", "salts"
    )

"""Exact order statistics for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def rank_top_n(df: DataFrame, rank_column: str, n: int, *order_by: str) -> DataFrame:
    """Return the first `n` rows in ascending `order_by` order, with a 1-based rank as the leading column.

    Each task keeps only its local top `n` rows, which avoids sorting the full dataset in a single partition.
    """
    return (
        df.selectExpr(f"struct({', '.join(order_by)}) AS rank", "struct(*) AS row")
        .orderBy("rank")
        .limit(n)
        .selectExpr("sort_array(collect_list(struct(rank, row))) AS best")
        .selectExpr("posexplode(best.row)")
        .selectExpr(f"pos + 1 AS {rank_column}", "col.*")
    )


def exact_median(
    df: DataFrame, key: str, value_expr: str, bucket_width: int
) -> DataFrame:
    """Compute the `median` of non-negative integers per key, averaging the middle two for an even count.

    Spark's built-in exact median collects a group's values in one task. Here a histogram locates the buckets
    containing the middle ranks, and only their distinct values, at most `bucket_width` per bucket, are sorted.
    """
    values = df.selectExpr(
        key, f"{value_expr} AS value", f"{value_expr} div {bucket_width} AS bucket"
    ).dropna(subset="value")
    median_buckets = (
        values.groupBy(key, "bucket")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(Window.partitionBy(key).orderBy("bucket"))
            - col("count"),
        )
        .withColumn("total", F.sum("count").over(Window.partitionBy(key)))
        .selectExpr(
            "*", "(total + 1) div 2 - before AS low", "total div 2 + 1 - before AS high"
        )
        .filter("high >= 1 AND low <= count")
        .select(key, "bucket", "low", "high")
    )
    middle_exprs = [
        f"max(value) FILTER (WHERE {rank} BETWEEN reached - count + 1 AND reached)"
        for rank in ("low", "high")
    ]
    return (
        values.groupBy(key, "bucket", "value")
        .count()
        .join(median_buckets, [key, "bucket"])
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy(key, "bucket").orderBy("value")),
        )
        .groupBy(key)
        .agg(expr(f"({middle_exprs[0]} + {middle_exprs[1]}) / 2 AS median"))
    )

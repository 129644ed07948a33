"""Prefix and positional filtering to prune pairs of sets without comparing them (Xiao, Wang, Lin and Yu 2008).

Pages built from one template are too alike for LSH bands and sketches to separate, but shingle frequencies can.
With a group's shingles ordered by document frequency, the overlap of two sets is bounded by the number of shingles
from their rarest shared one onward. This bound is exact for a template and never prunes a similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, row_number, xxhash64

from tileloom.llm.grouping import with_group_aggregates
from tileloom.llm.staging import StagingArea
from tileloom.operators.rows import Row, map_rows


def find_candidate_links(
    members: DataFrame, threshold_pct: int, staging: StagingArea
) -> DataFrame:
    """Return links (`a`, `b`) connecting all members of a group whose Jaccard index may reach `threshold_pct` %.

    `members` has `group`, `doc_id`, `n_shingles`, the 64-bit `shingles` as bytes, and `settled`. A group's
    `settled` members are already known to be connected, so pairs of them are skipped.
    """
    shingle_sets = members.select(
        "group",
        "doc_id",
        "n_shingles",
        "settled",
        "shingles",
        xxhash64("shingles").alias("set"),
    )
    exploded = map_rows(
        shingle_sets, _decode_shingles, "shingles array<long>"
    ).withColumn("shingles", explode("shingles"))
    tokens = exploded.withColumn("token", xxhash64("group", "shingles")).drop(
        "group", "shingles"
    )

    shared_tokens = with_group_aggregates(
        tokens, "token", count("*").alias("holders"), having="holders > 1"
    )
    frequency_window = Window.partitionBy("doc_id", "set").orderBy(
        desc("holders"), "token"
    )
    ranked = shared_tokens.withColumn(
        "most_shared", row_number().over(frequency_window).cast("long")
    )
    prefixes = staging.keep(
        ranked.filter(f"100 * most_shared >= {threshold_pct} * n_shingles").drop(
            "set", "holders"
        )
    )

    min_sizes = expr("min(n_shingles) AS smallest"), expr(
        "min(if(settled, NULL, n_shingles)) AS smallest_unsettled"
    )
    combined_size = "n_shingles + if(settled, smallest_unsettled, smallest)"
    positional_filter = (
        f"{100 + threshold_pct} * most_shared >= {threshold_pct} * ({combined_size})"
    )
    candidates = staging.keep(
        with_group_aggregates(prefixes, "token", *min_sizes)
        .filter(positional_filter)
        .select("doc_id", "token")
    )
    staging.release(prefixes)
    return with_group_aggregates(
        candidates, "token", F.min("doc_id").alias("first")
    ).selectExpr("doc_id AS a", "first AS b")


def _decode_shingles(rows: Iterator[Row]) -> Iterator[Row]:
    for row in rows:
        yield row | {"shingles": np.frombuffer(row["shingles"], np.int64)}

"""k-means for embeddings in exact integer arithmetic, so results are independent of partitioning and hardware.

Vectors are quantised and packed into `bit_planes` once, reducing them to about a third of their size. Each
iteration scans that table once: tasks assign their vectors using popcounts and emit one partial sum per cluster.
Vectors are never shuffled, skewed cluster sizes add no cost, and only centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, concat, count, expr, lit, posexplode, sha2

from tileloom.llm import bit_planes
from tileloom.llm.staging import StagingArea, stored
from tileloom.session import ship_package

Batches = Iterator[pa.RecordBatch]

# Number of vector-centroid pairs compared at once, sized so their popcounts fit in the CPU cache.
_PAIRS_PER_BATCH = 4096
_COMPONENTS_PER_BATCH = 1 << 18
_MAX_COMPONENT = 2.0**62


@dataclass(frozen=True)
class KMeansParams:
    """k-means parameters. Each component x is quantised to floor(`scale` * x); `seed` selects the initial centroids."""

    clusters: int = 8
    rounds: int = 10
    scale: int = 1024
    seed: int = 0
    dimensions: int = 64

    def __post_init__(self) -> None:
        if min(self.clusters, self.scale, self.dimensions) < 1 or self.rounds < 0:
            raise ValueError(f"out of range: {self}")


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments and per-cluster statistics.

    `members` has each vector's `vec_id`, `cluster` and squared `distance` to its centroid. `clusters` has one row
    per centroid: its `cluster` id, integer `centroid` vector, `size` and `inertia` (the sum of member distances).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame, options: KMeansParams = KMeansParams()
) -> ClusteringResult:
    """Cluster the rows whose `embedding` has exactly `dimensions` components, none of them null or non-finite.

    Centroids are initialised to the vectors with the smallest SHA-256 of "<seed>:<vec_id>". Each iteration assigns
    every vector to the nearest centroid, breaking ties by lowest cluster id, and updates each non-empty cluster's
    centroid to the floor of its mean. Vectors are reassigned after the last iteration.

    The number of centroids is capped at the number of vectors, and empty input gives empty results. Duplicate rows
    count separately. Rows with a null id are clustered too, but are sampled last during initialisation. Other
    columns are ignored. Quantised components are clipped to +/-2**62. A distance or inertia that overflows 64 bits
    is null, though the assignment is still exact.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    valid_size_df = embeddings.filter(array_size("embedding") == options.dimensions)
    vectors_df = valid_size_df.selectExpr("bigint(vec_id)", "embedding")
    with StagingArea() as staging:
        packed_df = staging.keep(
            vectors_df.mapInArrow(
                partial(_pack_embeddings, options=options), "vec_id long, planes binary"
            )
        )
        centroids = _init_centroids(packed_df, options)
        for _ in range(options.rounds):
            previous, centroids = centroids, _update_centroids(packed_df, centroids)
            if np.array_equal(previous, centroids):
                break
        assign = partial(_assign_clusters, centroids=centroids)
        members_df = stored(
            packed_df.mapInArrow(assign, "vec_id long, cluster int, distance long")
        )

    stats_df = members_df.groupBy("cluster").agg(count("*"), total_distance("distance"))
    stats_by_cluster = {cluster: stats for cluster, *stats in stats_df.collect()}
    rows = [
        (cluster, centroid, *stats_by_cluster.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    schema = "cluster int, centroid array<long>, size long, inertia long"
    return ClusteringResult(members_df, spark.createDataFrame(rows, schema))


def total_distance(column: str) -> Column:
    """Return an exact sum aggregate that is null if the sum or any of its terms overflows 64 bits."""
    return expr(f"if(every({column} IS NOT NULL), try_sum({column}), NULL)")


def _init_centroids(packed_df: DataFrame, options: KMeansParams) -> np.ndarray:
    sample_key = sha2(concat(lit(f"{options.seed}:"), "vec_id"), 256)
    sampled_rows = (
        packed_df.orderBy(sample_key.asc_nulls_last(), "planes")
        .limit(options.clusters)
        .collect()
    )
    if not sampled_rows:
        return np.zeros((0, options.dimensions), np.int64)
    column = pa.array([bytes(row["planes"]) for row in sampled_rows])
    num_words = bit_planes.word_count(options.dimensions)
    return bit_planes.from_planes(bit_planes.from_column(column, num_words))[
        :, : options.dimensions
    ]


def _update_centroids(packed_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    schema = "cluster int, size long, sums array<decimal(38, 0)>"
    partial_sums_df = packed_df.select("planes").mapInArrow(
        partial(_sum_by_cluster, centroids=centroids), schema
    )
    components_df = partial_sums_df.select(
        "cluster", "size", posexplode("sums").alias("component", "sum")
    )
    updated = centroids.copy()
    for cluster, component, size, total in (
        components_df.groupBy("cluster", "component").sum("size", "sum").collect()
    ):
        updated[cluster, component] = int(total) // size
    return updated


def _pack_embeddings(batches: Batches, options: KMeansParams) -> Batches:
    scale = options.scale
    batch_size = _COMPONENTS_PER_BATCH // options.dimensions + 1
    for ids, embeddings in (
        batch.columns for batch in _slice_batches(batches, batch_size)
    ):
        values = (
            embeddings.flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64)
            .reshape(len(ids), -1)
        )
        is_finite = np.isfinite(values).all(axis=1)
        limit = _MAX_COMPONENT / scale
        planes = bit_planes.to_planes(
            np.floor(scale * values[is_finite].clip(-limit, limit)).astype(np.int64)
        )
        yield pa.record_batch(
            {"vec_id": ids.filter(is_finite), "planes": bit_planes.to_column(planes)}
        )


def _centroid_distances(
    batches: Batches, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield input slices with their bit planes and squared centroid distances, minus each vector's squared norm."""
    centroid_planes = bit_planes.to_planes(centroids)
    batch_size = _PAIRS_PER_BATCH // max(len(centroids), 1) + 1
    squared_norms = bit_planes.squared_norms(centroid_planes)[:, None]
    for batch in _slice_batches(batches, batch_size):
        planes = bit_planes.from_column(batch["planes"], centroid_planes.shape[2])
        yield batch, planes, squared_norms - 2 * bit_planes.dot_products(
            planes, centroid_planes
        )


def _slice_batches(batches: Batches, batch_size: int) -> Batches:
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _sum_by_cluster(batches: Batches, centroids: np.ndarray) -> Batches:
    sizes = np.zeros(len(centroids), np.int64)
    sums = np.zeros(centroids.shape, object)
    for _, planes, distances in _centroid_distances(batches, centroids):
        clusters = distances.argmin(axis=0)
        sizes += np.bincount(clusters, minlength=len(centroids))
        sums += bit_planes.group_sums(planes, clusters, len(centroids))[
            :, : centroids.shape[1]
        ]
    nonempty_clusters = np.flatnonzero(sizes).astype(np.int32)
    totals = pa.array(sums[nonempty_clusters].tolist(), pa.list_(pa.decimal128(38)))
    yield pa.record_batch(
        {"cluster": nonempty_clusters, "size": sizes[nonempty_clusters], "sums": totals}
    )


def _assign_clusters(batches: Batches, centroids: np.ndarray) -> Batches:
    for batch, planes, distances in _centroid_distances(batches, centroids):
        min_distances = distances.min(axis=0) + bit_planes.squared_norms(planes)
        overflow_mask = min_distances > np.iinfo(np.int64).max
        distance = pa.array(
            np.where(overflow_mask, 0, min_distances).astype(np.int64),
            mask=overflow_mask,
        )
        clusters = distances.argmin(axis=0).astype(np.int32)
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "cluster": clusters, "distance": distance}
        )

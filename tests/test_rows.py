"""Tests for the row mapping, repartitioning, anti-join and deduplication helpers."""

import pyarrow as pa
import pytest
import tracemalloc
from itertools import chain

from tileloom.operators import rows as rows_module
from tileloom.operators.rows import (
    deduplicate_large_rows,
    map_groups,
    map_rows,
    spread,
    anti_join_keys,
)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    session.conf.unset(MAX_BATCH_BYTES_KEY)
    return session


@pytest.mark.parametrize("count", [200, 1000])
def test_worker_memory_is_bounded_regardless_of_partition_size(plain_session, count):
    def track_peak_memory(rows):
        # Trigger Arrow's lazy pandas import before tracing so it is excluded from the measurement.
        pa.array([0])
        tracemalloc.start()
        try:
            for row in rows:
                yield {**row, "peak": tracemalloc.get_traced_memory()[1]}
        finally:
            tracemalloc.stop()

    files_df = plain_session.range(0, count, 1, 1).selectExpr(
        "binary(rpad(string(id), 65536, '.')) AS content"
    )
    result_df = map_rows(files_df, track_peak_memory, "peak BIGINT")
    total_bytes, peak_bytes = result_df.selectExpr(
        "sum(length(content))", "max(peak)"
    ).first()
    assert total_bytes == count * 65536
    assert peak_bytes < 8 << 20


def test_map_rows_preserves_rows_larger_than_batch_limit(plain_session):
    df = plain_session.range(0, 6, 1, 1).selectExpr(
        "binary(repeat(string(id), int(id % 3 * 3000000))) AS content"
    )
    assert (
        map_rows(df, iter).selectExpr("md5(content)").collect()
        == df.selectExpr("md5(content)").collect()
    )


def test_map_rows_preserves_configured_batch_limit(plain_session):
    plain_session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    assert map_rows(plain_session.range(3), iter).count() == 3
    assert plain_session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


def test_map_groups_preserves_sort_order_across_batches(spark):
    def check_sort_order(group):
        first_row = next(group)
        ids = [row["id"] for row in chain([first_row], group)]
        yield {**first_row, "rows": len(ids), "ascending": ids == sorted(ids)}

    skewed_df = spark.range(30_000, 0, -1, 7).selectExpr(
        "id", "if(id > 2, 'hot', string(id)) AS key"
    )
    result_df = map_groups(
        skewed_df,
        ["key"],
        ["id"],
        check_sort_order,
        "rows INT, ascending BOOLEAN",
        ["id"],
    )
    assert sorted(result_df.collect()) == [
        ("1", 1, True),
        ("2", 1, True),
        ("hot", 29_998, True),
    ]


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    single_partition_df = spark.range(0, 100, 1, 1)
    many_partitions_df = spark.range(0, 100, 1, 50)
    assert (
        spread(single_partition_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert spread(many_partitions_df, "id") is many_partitions_df


@pytest.mark.parametrize("hashes", [7, 1 << 22])
def test_anti_join_and_deduplication_are_exact_despite_hash_collisions(
    spark, monkeypatch, hashes
):
    monkeypatch.setattr(rows_module, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(rows_module, "_KEY_HASHES", hashes)
    assert sorted(
        row.id for row in anti_join_keys(spark.range(40), spark.range(3)).collect()
    ) == [*range(3, 40)]
    assert sorted(
        row.id
        for row in deduplicate_large_rows(
            spark.range(40).union(spark.range(3)), "id"
        ).collect()
    ) == [*range(40)]

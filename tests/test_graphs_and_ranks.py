"""Tests for connected components and order statistics."""

from collections import defaultdict
from itertools import pairwise
from statistics import median

import numpy as np
import pytest

from tileloom.operators.components import connected_components
from tileloom.operators.ranks import exact_median


@pytest.mark.parametrize("task_edges", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, task_edges):
    chain = range(200)
    star = range(1000, 1100)
    pairs = [(2000, 2001), (3001, 3000)]
    edges = [
        *pairwise(chain),
        *[(1050, node) for node in star],
        *pairs,
        *pairs,
        (4000, 4000),
    ]
    nodes_by_component = defaultdict(list)
    for row in connected_components(
        spark.createDataFrame(edges, "a INT, b INT"), task_edges
    ).collect():
        nodes_by_component[row["component"]].append(row["node"])
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(chain),
        list(star),
        *map(sorted, pairs),
    ]


@pytest.mark.parametrize("bucket_width", [1, 7, 1000])
def test_exact_median(spark, bucket_width):
    rng = np.random.default_rng(0)
    groups = {
        size: rng.integers(0, 60, size).tolist()
        for size in (1, 2, 3, 4, 10, 11, 500, 501)
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [(0, None)]
    medians_df = exact_median(
        spark.createDataFrame(rows, "size INT, amount LONG"),
        "size",
        "amount",
        bucket_width,
    )
    assert dict(medians_df.collect()) == {
        key: median(values) for key, values in groups.items()
    }

"""Link similar members within groups without enumerating all pairs.

Each task compares the members of at most two blocks, skips pairs it knows are connected, and returns only a
spanning forest. A large group is first compared against one of its blocks, which takes linear time and fully
connects a group of duplicates. If few members remain outside the largest component, they are compared with all
others. If many remain, that would be quadratic, so the group is considered "loose" and the caller can split it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, struct

from tileloom.llm.staging import StagingArea
from tileloom.operators.components import connected_components, relabel
from tileloom.operators.rows import Row, map_groups

# Takes a list of members and returns a comparator: (member index, candidate indices) -> indices of similar candidates.
ComparatorFactory = Callable[[list[Row]], Callable[[int, np.ndarray], np.ndarray]]

# A group is loose if the members outside its largest component need more than this many blocks.
_SMALL_GROUP_MAX_BLOCKS = 2
# The first pass over a large group stops after this many consecutive members produce no new link.
_EARLY_STOP_PATIENCE = 32


def spanning_links(
    members: DataFrame,
    comparison: ComparatorFactory,
    staging: StagingArea,
    link_loose: Callable[[DataFrame], DataFrame] | None = None,
    leads: str = "false",
) -> DataFrame:
    """Return links (`a`, `b`) with the same connected components as the similar pairs of all groups.

    `members` is a materialized table with `group`, `doc_id`, `blocks` (the number of blocks the group must be
    split into to fit in a task), and any columns the comparator reads. The few members that match the `leads`
    predicate are compared with all others first.

    If given, `link_loose` computes the remaining links for loose groups. It receives their members with
    `core_label` (an id in the group's largest component) and `settled` (whether the member is in that component).
    """
    block = expr(f"if({leads}, 0, pmod(xxhash64(doc_id), blocks))")
    members = members.withColumns(
        {"label": col("doc_id"), "leads": expr(leads), "block": block}
    )
    partners = "if(block = 0 AND blocks > 1, sequence(1, blocks - 1), array(0L))"
    is_large = col("blocks") > 2
    links = staging.keep(
        _compare_blocks(
            members, partners, comparison, is_large & lit(link_loose is not None)
        )
    )
    if members.filter(is_large).isEmpty():
        return links

    labelled = staging.keep(
        relabel(members.filter(is_large), "label", connected_components(links))
    )
    unresolved = staging.keep(_find_unresolved_blocks(labelled))

    def get_block_members(blocks: DataFrame) -> DataFrame:
        return labelled.join(blocks, ["group", "block"]).withColumn(
            "settled", expr("label = core_label")
        )

    if link_loose is not None:
        is_loose = col("rest_blocks") > _SMALL_GROUP_MAX_BLOCKS
        if not unresolved.filter(is_loose).isEmpty():
            links = links.union(
                link_loose(get_block_members(unresolved.filter(is_loose)))
            )
        unresolved = unresolved.filter(~is_loose)
    if unresolved.isEmpty():
        return links

    id_hash = "xxhash64(doc_id)"
    block = expr(
        f"if(settled, pmod({id_hash}, core_blocks), core_blocks + pmod({id_hash}, rest_blocks))"
    )
    partners = "array_remove(sequence(if(settled, core_blocks, 0), core_blocks + rest_blocks - 1), block)"
    reassigned = get_block_members(unresolved).withColumn("block", block)
    return links.union(
        staging.keep(_compare_blocks(reassigned, partners, comparison, lit(False)))
    )


def _find_unresolved_blocks(labelled: DataFrame) -> DataFrame:
    """Return a row per block of each multi-component group, with block counts for its largest component and the rest."""
    return (
        labelled.groupBy("group", "blocks", "label")
        .count()
        .groupBy("group", "blocks")
        .agg(
            F.max(struct("count", "label")).alias("core"), F.sum("count").alias("total")
        )
        .filter("core.count < total")
        .selectExpr(
            "`group`",
            "core.label AS core_label",
            "ceil(blocks * core.count / total) AS core_blocks",
            "ceil(blocks * (total - core.count) / total) AS rest_blocks",
            "explode(sequence(0, blocks - 1)) AS block",
        )
    )


def _compare_blocks(
    members: DataFrame, partners: str, comparison: ComparatorFactory, may_stop: Column
) -> DataFrame:
    """Compare each block with its `partners`. Where `may_stop` allows early stopping, a later pass finds missed links."""
    block_pairs = members.withColumn("may_stop", may_stop).withColumn(
        "partner", explode(expr(partners))
    )
    block_pairs = block_pairs.selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )
    build_forest = partial(_build_spanning_forest, comparison=comparison)
    order_by = [desc("leads"), "doc_id"]
    return map_groups(
        block_pairs,
        ["group", "low", "high"],
        order_by,
        build_forest,
        "a long, b long",
        block_pairs.columns,
    )


def _build_spanning_forest(
    rows: Iterator[Row], comparison: ComparatorFactory
) -> Iterator[Row]:
    members = list(rows)
    find_similar = comparison(members)
    root_by_label = {}
    last_linked = 0
    roots = np.array(
        [
            root_by_label.setdefault(member["label"], index)
            for index, member in enumerate(members)
        ]
    )
    for i, member in enumerate(members):
        candidates = i + np.flatnonzero(roots[i:] != roots[i])
        if not len(candidates) or (
            member["may_stop"] and i - last_linked > _EARLY_STOP_PATIENCE
        ):
            return
        merge_mask = np.zeros(len(members), bool)
        merge_mask[roots[find_similar(i, candidates)]] = True
        roots[merge_mask[roots]] = roots[i]
        for root in np.flatnonzero(merge_mask).tolist():
            last_linked = i
            yield {"a": member["doc_id"], "b": members[root]["doc_id"]}

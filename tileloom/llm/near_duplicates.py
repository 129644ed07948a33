"""Near-duplicate detection with MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

Only ids, band keys and 128-byte sketches are shuffled to find candidate clusters. Full shingle sets are computed
only for members of those clusters, and are used to verify every link. A large LSH bucket that the sketches do not
connect becomes a single candidate cluster, which `prefix_filter` splits in linear time. Clusters that still do not
split, such as long chains of revisions, are searched using the candidates from their bands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tileloom.llm.arrays import to_list_array, lengths_to_offsets, row_sums
from tileloom.llm.grouping import with_group_aggregates
from tileloom.llm.linking import spanning_links
from tileloom.llm.prefix_filter import find_candidate_links
from tileloom.llm.sketches import SimilarityConfig, hamming_distances
from tileloom.llm.staging import StagingArea, stored
from tileloom.llm.texts import Texts, make_text_udf, with_struct_fields
from tileloom.operators.components import connected_components, relabel
from tileloom.operators.rows import Row, first_row_per_key

BLOCK_DOCUMENTS = 512

# In a block of full shingle sets, a document with more shingles than this takes up proportionally more slots.
_SHINGLES_PER_BLOCK_SLOT = 2048
_SIGNATURE_SCHEMA = "n_shingles long, digest binary, bands array<long>, sketch binary"


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Similar documents are linked. `component_id` is the smallest id in the connected component, and that document
    is the one kept. Words are delimited by ASCII whitespace, with A to Z lowercased.

    Null or blank texts have no shingles and no links. Rows that share an id are treated as one document with the
    union of their links. Rows with a null id are never linked and always kept. Other columns are ignored, and empty
    input returns no rows. Texts are never truncated and can use up to 50 times their size in memory.
    `block_documents` limits the data held per task and does not affect the result.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "text"
    )
    with StagingArea() as staging:
        signature_udf = make_text_udf(
            partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
        )
        signatures = staging.keep(
            with_struct_fields(texts, signature_udf("text")).drop("text")
        )
        linkable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        duplicates = staging.keep(_find_identical_shingle_sets(linkable))
        deduplicated = first_row_per_key(
            linkable.join(duplicates, ["doc_id", "digest"], "anti"),
            ["doc_id", "digest"],
            "version",
        )
        deduplicated = staging.keep(deduplicated)
        candidate_links = _find_candidate_links(
            deduplicated, similarity, block_documents, staging
        )
        candidates = _find_components(candidate_links).join(
            deduplicated.select("doc_id", "version", "n_shingles", "sketch"), "doc_id"
        )
        candidates = _with_block_counts(staging.keep(candidates), block_documents)

        shingles_udf = make_text_udf(
            partial(_compute_shingle_sets, similarity), "shingles binary"
        )
        # Use a key distinct from the join key so each task deduplicates locally and Spark can split a skewed join.
        with_texts = first_row_per_key(
            candidates.join(texts, ["doc_id", "version"]), ["struct(doc_id, version)"]
        )
        members = staging.keep(
            with_struct_fields(with_texts, shingles_udf("text")).drop("text", "version")
        )
        links = _verify_links(
            members, deduplicated, candidate_links, similarity, block_documents, staging
        )
        labels = staging.keep(
            _find_components(links.union(duplicates.select("doc_id", "first")))
        )
        groups = with_group_aggregates(labels, "group", F.min("doc_id").alias("first"))
        return stored(
            signatures.join(groups, "doc_id", "left")
            .select(
                "doc_id",
                "n_shingles",
                coalesce("first", "doc_id").alias("component_id"),
            )
            .withColumn("kept", expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all its columns, per document that `find_near_duplicate_groups` keeps.

    Rows with a null id are always kept. Among rows that share an id, the one with the longest text is kept. Rows
    with a unique id go through one anti join, which shuffles them only if Spark cannot broadcast the materialized ids.
    """
    id_counts = (
        find_near_duplicate_groups(documents, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stored(id_counts.filter("NOT kept OR count > 1").drop("count"))
    rows = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = rows.join(duplicate_ids, "doc_id", "anti")
    multi_row_ids = duplicate_ids.filter("kept")
    if not multi_row_ids.isEmpty():
        longest_first = "octet_length(row.text) DESC, hash(row.text)"
        deduplicated = deduplicated.union(
            first_row_per_key(
                rows.join(multi_row_ids, "doc_id", "semi"),
                ["struct(doc_id)"],
                longest_first,
            )
        )
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def _find_identical_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a smaller id, `first`, which represents them downstream."""
    id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    duplicates = with_group_aggregates(
        signatures.select("doc_id", "digest"),
        "digest",
        *id_bounds,
        having="first < last",
    )
    return duplicates.filter("doc_id > first").drop("last").distinct()


def _find_candidate_links(
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
    staging: StagingArea,
) -> DataFrame:
    """Return links connecting all documents that share an LSH bucket and have similar sketches."""
    bands = signatures.select("doc_id", explode("bands").alias("group"))
    collisions = with_group_aggregates(
        bands, "group", count("*").alias("size"), having="size > 1"
    )
    buckets = collisions.select(
        "doc_id", "group", ceil(col("size") / block_documents).alias("blocks")
    )
    members = staging.keep(
        buckets.join(signatures.select("doc_id", "n_shingles", "sketch"), "doc_id")
    )
    return spanning_links(
        members, partial(_make_sketch_comparator, similarity), staging, _link_all
    )


def _link_all(loose: DataFrame) -> DataFrame:
    return loose.select("doc_id", "core_label")


def _verify_links(
    members: DataFrame,
    signatures: DataFrame,
    candidate_links: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
    staging: StagingArea,
) -> DataFrame:
    """Return links verified against the full shingle sets.

    A cluster's smallest member is compared first, since documents that match through a template also match the template.
    """
    verify = partial(
        spanning_links,
        comparison=partial(_make_jaccard_comparator, similarity),
        staging=staging,
        leads="smallest",
    )

    def regroup(loose: DataFrame, groups: DataFrame) -> DataFrame:
        shingle_sets = staging.keep(
            loose.select("doc_id", "n_shingles", "sketch", "shingles").join(
                groups, "doc_id"
            )
        )
        return staging.keep(_with_block_counts(shingle_sets, block_documents))

    def verify_with_prefix_filter(loose: DataFrame) -> DataFrame:
        groups = _find_components(
            find_candidate_links(loose, similarity.percent, staging)
        )
        return verify(regroup(loose, groups), link_loose=verify_candidate_pairs)

    def verify_candidate_pairs(loose: DataFrame) -> DataFrame:
        """Verify each candidate link, then search only the LSH buckets that still span multiple components."""
        ids = loose.select("doc_id", "group", col("doc_id").alias("label")).distinct()
        pairs = (
            candidate_links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .filter("a < b")
            .distinct()
        )
        for endpoint in ("a", "b"):
            pairs = pairs.join(
                ids.select(col("doc_id").alias(endpoint)), endpoint, "semi"
            )
        links = verify(
            regroup(
                loose,
                pairs.selectExpr(
                    "xxhash64(a, b) `group`", "explode(array(a, b)) doc_id"
                ),
            )
        )
        labels = connected_components(links.union(loose.select("doc_id", "label")))
        labelled = staging.keep(
            relabel(ids, "label", labels).join(
                signatures.select("doc_id", "bands"), "doc_id"
            )
        )
        return links.union(
            verify(
                regroup(
                    loose, _find_unresolved_members(labelled, block_documents, staging)
                )
            )
        )

    return verify(members, link_loose=verify_with_prefix_filter)


def _find_unresolved_members(
    labelled: DataFrame, block_documents: int, staging: StagingArea
) -> DataFrame:
    """Return the members of LSH buckets that contain multiple labels, with each bucket as a `group`.

    A cluster's unresolved members stay in one group if its buckets overlap enough to make a single search cheaper.
    """
    bands = labelled.withColumn("band", explode("bands")).withColumn(
        "band", xxhash64("group", "band")
    )
    aggregates = expr("min(label) < max(label) AS undecided"), expr(
        f"ceil(count(*) / {block_documents}) AS meetings"
    )
    unresolved = staging.keep(
        with_group_aggregates(
            bands.drop("bands"), "band", *aggregates, having="undecided"
        )
    )
    single_group_cost = (
        f"count(DISTINCT doc_id) * ceil(count(DISTINCT doc_id) / {block_documents})"
    )
    with_strategy = with_group_aggregates(
        unresolved, "group", expr(f"sum(meetings) < {single_group_cost} AS by_band")
    )
    return with_strategy.selectExpr(
        "doc_id", "if(by_band, band, `group`) AS `group`"
    ).distinct()


def _with_block_counts(members: DataFrame, block_documents: int) -> DataFrame:
    """Add the number of `blocks` needed for each group's shingle sets, and flag the group's `smallest` member."""
    num_slots = F.sum(greatest(col("n_shingles") / _SHINGLES_PER_BLOCK_SLOT, lit(1)))
    size_key = struct("n_shingles", "doc_id")
    aggregates = ceil(num_slots / block_documents).alias("blocks"), F.min(
        size_key
    ).alias("smallest")
    return with_group_aggregates(members, "group", *aggregates).withColumn(
        "smallest", col("smallest") == size_key
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).selectExpr(
        "node AS doc_id", "component AS `group`"
    )


def _compute_signatures(similarity: SimilarityConfig, texts: Texts) -> list:
    shingle_sets = similarity.shingle_sets(texts)
    minhashes = similarity.minhashes(shingle_sets)
    bands = similarity.band_keys(minhashes)
    return [
        [len(shingles) for shingles in shingle_sets],
        [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
        to_list_array(bands.ravel(), np.arange(len(shingle_sets) + 1) * bands.shape[1]),
        [sketch.tobytes() for sketch in similarity.odd_sketches(minhashes)],
    ]


def _compute_shingle_sets(similarity: SimilarityConfig, texts: Texts) -> list:
    return [[shingles.tobytes() for shingles in similarity.shingle_sets(texts)]]


def _make_sketch_comparator(
    similarity: SimilarityConfig, members: list[Row]
) -> Callable[[int, np.ndarray], np.ndarray]:
    sizes = np.array([member["n_shingles"] for member in members])
    sketches = np.frombuffer(
        b"".join(member["sketch"] for member in members), np.uint64
    ).reshape(len(members), -1)

    def find_similar(i: int, candidates: np.ndarray) -> np.ndarray:
        smaller = np.minimum(sizes[candidates], sizes[i])
        larger = np.maximum(sizes[candidates], sizes[i])
        candidates = candidates[100 * smaller >= similarity.percent * larger]
        return candidates[
            hamming_distances(sketches[i], sketches[candidates])
            <= similarity.max_distance
        ]

    return find_similar


def _make_jaccard_comparator(
    similarity: SimilarityConfig, members: list[Row]
) -> Callable[[int, np.ndarray], np.ndarray]:
    filter_by_sketch = _make_sketch_comparator(similarity, members)
    shingle_sets = [np.frombuffer(member["shingles"], np.uint64) for member in members]
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    def find_similar(i: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_sketch(i, candidates)
        if not len(candidates):
            return candidates
        candidate_shingles = np.concatenate([shingle_sets[j] for j in candidates])
        is_shared = (
            shingle_sets[i].take(
                np.searchsorted(shingle_sets[i], candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlap = row_sums(is_shared, lengths_to_offsets(sizes[candidates]), np.int64)
        return candidates[
            100 * overlap
            >= similarity.percent * (sizes[i] + sizes[candidates] - overlap)
        ]

    return find_similar

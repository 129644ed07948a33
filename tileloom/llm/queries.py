"""Queries that run each operator on a full table with production settings, given a session and a data directory.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast, col, crc32, sha2

from tileloom.llm.clustering import KMeansParams, cluster_embeddings, total_distance
from tileloom.llm.decontamination import find_contamination
from tileloom.llm.exact_copies import deduplicate
from tileloom.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from tileloom.llm.mixing import cycling_weights, plan_mix
from tileloom.llm.near_duplicates import find_near_duplicate_groups
from tileloom.llm.quality_classifier import fit_quality_forest, score_quality
from tileloom.llm.quality_rules import apply_quality_rules, fit_ngram_model
from tileloom.llm.repeats import remove_repeated_substrings
from tileloom.llm.token_files import read_token_files, write_token_files
from tileloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tileloom.llm.training import in_fold
from tileloom.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rules_table
from tileloom.operators.rows import spread
from tileloom.sources.tables import stream_parquet, table_path
from tileloom.streaming.runner import get_backfill_schedule
from tileloom.workspace import Workspace

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
BATCH_BYTES_PER_CORE = 1 << 30
K_MEANS = KMeansParams(seed=3)
INFILLING = InfillingConfig(seed=1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, "documents")), "doc_id")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col` from the labels table, aliasing the latter to `label`."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", col(label_col).alias("label")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining text."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to rules mined from the matched pages."""
    verdicts = filter_urls(
        spark.read.parquet(table_path(data_dir, "pages")),
        create_rules_table(spark, URL_RULES),
    )
    return verdicts.withColumn("evidence", array_join("evidence", " "))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 150% of the corpus, capped at two epochs per source."""
    plan = plan_mix(read_documents(spark, data_dir), cycling_weights(*SOURCE_WEIGHTS))
    return plan.documents.select("doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the quality rules."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_ngram_model(documents, read_labels(spark, data_dir, "quality"))
    return apply_quality_rules(documents, model).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One of four folds is excluded from training and flagged as `held_out`."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_scores(score_toxicity(documents, model), held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 75% on five-word shingles) and flag the document to keep."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quality with a tree ensemble. One of five folds is excluded from training and flagged as `held_out`."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    forest = fit_quality_forest(
        documents, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_scores(score_quality(documents, forest), held_out)


def token_checksums(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    workspace = Workspace(spark, output_root)
    write_token_files(
        spark.read.parquet(table_path(data_dir, "documents")),
        workspace,
        get_tokenizer_path(),
        EOS_TOKEN_ID,
    )
    return read_checksums(workspace)


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer file path. `folder` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def read_checksums(workspace: Workspace) -> DataFrame:
    return read_token_files(workspace).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_contamination(
        read_documents(spark, data_dir).select("doc_id", "text"), benchmark
    ).selectExpr(
        "document.doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def exact_copies(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Group exact duplicates and pick the ID to keep. Reruns with the same `output_root` only process new files."""
    workspace = Workspace(spark, output_root)
    backlog = spark.read.parquet(table_path(data_dir, "documents"))
    source_glob = table_path(data_dir, "{documents}")
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    documents = stream_parquet(
        spark,
        source_glob,
        "doc_id BIGINT, text STRING",
        maxBytesPerTrigger=max_batch_bytes,
    )
    return deduplicate(
        documents, workspace, get_backfill_schedule(backlog).state_partitions
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8); return each vector's cluster and squared distance, with inertia and the centroid hash."""
    result = cluster_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings")), K_MEANS
    )
    clusters = result.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        result.clusters.agg(total_distance("inertia")).scalar().alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return result.members.join(broadcast(clusters), "cluster").select(
        *result.members.columns, *clusters.columns[1:]
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the transformed and restored text."""
    transformed = fill_in_middle(
        spark.read.parquet(table_path(data_dir, "documents")), INFILLING
    )
    return transformed.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_original_text(options=INFILLING), 256).alias("restored_sha256"),
    )


def _select_scores(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")

"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last return input rows with every column preserved, regardless of column name, and empty input produces empty
output. See the operator docstrings for null and duplicate handling; in short, the first stage drops null and empty
texts, and the second removes duplicate rows. Texts of any length are processed in full, so a task can need up to
50 times the size of the longest text in memory.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tileloom.llm.decontamination import drop_contaminated
from tileloom.llm.mixing import cycling_weights, assign_shards, mix_documents
from tileloom.llm.near_duplicates import drop_near_duplicates
from tileloom.llm.quality_rules import fit_ngram_model, quality_verdict
from tileloom.llm.queries import (
    EOS_TOKEN_ID,
    SOURCE_WEIGHTS,
    read_checksums,
    read_labels,
    get_tokenizer_path,
)
from tileloom.llm.staging import StagingArea, stored
from tileloom.llm.token_files import write_token_shards
from tileloom.operators.rows import spread
from tileloom.session import build_session
from tileloom.sources.tables import table_path
from tileloom.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the n-gram model on `docs` and drop rows that fail the quality rules, including null and empty texts."""
    model = fit_ngram_model(docs, read_labels(spark, sf_dir, "quality"))
    return spread(docs, "doc_id").filter(quality_verdict("text", model)["kept"])


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Rows with no words or a null ID are retained."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Retains texts with no words and does not deduplicate."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Null counts as a source; texts with no words are dropped."""
    return mix_documents(docs, cycling_weights(*SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and read back each row's `start`, `n_tokens` and checksum.

    Each shard preserves the overall source mix in a seeded order, so a trainer can read the files sequentially.
    """
    workspace = Workspace(spark, output_root)
    write_token_shards(
        assign_shards(docs), workspace, get_tokenizer_path(), EOS_TOKEN_ID
    )
    return read_checksums(workspace)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet for the next stage.

    Token files are written to `output_root`, or to a new directory under `spark.checkpoint.dir` by default.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *preprocessing_stages, (_, final_stage) = STAGES
    with StagingArea() as staging:
        for _, stage in preprocessing_stages:
            docs = staging.keep_only(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir, output_root))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output-root",
        required=True,
        help="folder for the token files and their manifest",
    )
    args = parser.parse_args(argv)
    checksums_df = run(spark or build_session(), args.data_dir, args.output_root)
    doc_count, token_count = checksums_df.selectExpr(
        "count(*)", "nvl(sum(n_tokens), 0)"
    ).first()
    print(f"wrote {doc_count} documents with {token_count} tokens")


if __name__ == "__main__":
    main()

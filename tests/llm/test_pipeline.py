from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, junk, generate_text
from tests.support.tables import collect_rows
from tileloom.llm.staging import stored
from tileloom.llm.token_files import MANIFEST, read_token_files

QUESTION = generate_text(40, "question")
CLEAN_ROWS = [
    (doc_id, generate_text(100, doc_id), ("books", "forum", None)[doc_id % 3])
    for doc_id in range(90)
]
JUNK_TEXTS = [junk(80, seed) for seed in range(30)]
LOW_QUALITY_ROWS = [
    (100 + number, text, "forum")
    for number, text in enumerate(JUNK_TEXTS + EDGE_CASE_TEXTS)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1], "forum"),
    (201, replace_random_words(CLEAN_ROWS[1][1], 1, 1), "books"),
    CLEAN_ROWS[2],
]
CONTAMINATED_ROWS = [(300, f"{generate_text(100, 'quoting')} {QUESTION}", "books")]


@pytest.fixture
def tables(spark, frame, tmp_path):
    labels = (
        [(row[0], 1) for row in CLEAN_ROWS[:60]]
        + [(row[0], 0) for row in LOW_QUALITY_ROWS[:21]]
        + [(None, None)]
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def write_documents(rows):
        frame(rows).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write_documents


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_stage_removes_only_expected_rows(spark, tables):
    null_id_rows = [(None, generate_text(100, "unnamed"), "books")]
    data_dir = tables(
        CLEAN_ROWS
        + null_id_rows
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    quality_filtered, deduplicated, decontaminated, mixed, written = (
        df.collect() for df in stage_dfs[1:]
    )

    assert ids(quality_filtered) == ids(
        CLEAN_ROWS + null_id_rows + DUPLICATE_ROWS + CONTAMINATED_ROWS
    )
    assert ids(deduplicated) == ids(CLEAN_ROWS + null_id_rows + CONTAMINATED_ROWS)
    assert ids(decontaminated) == ids(CLEAN_ROWS + null_id_rows)
    assert set(mixed) <= set(decontaminated) and max(ids(mixed).values()) == 2
    docs_per_source = Counter(row.source for row in mixed)
    for source, target in plain.compute_mix_targets(
        {"books": 3100, "forum": 3000, None: 3000}
    ).items():
        assert abs(100 * docs_per_source[source] - target) <= 60
    assert ids(written) == ids(mixed)


def test_each_stage_handles_null_empty_and_very_long_texts_in_isolation(
    spark, frame, tables
):
    data_dir = tables([])
    edge_case_rows = [
        (900, None, None),
        (901, "", "books"),
        (902, generate_text(350_000, "long"), "books"),
    ]
    retained_ids_by_stage = {
        name: set(
            ids(
                stage(
                    spark,
                    frame(CLEAN_ROWS + LOW_QUALITY_ROWS + edge_case_rows),
                    data_dir,
                )
                .select("doc_id")
                .collect()
            )
        )
        & {900, 901, 902}
        for name, stage in corpus_pipeline.STAGES
    }
    assert retained_ids_by_stage == dict.fromkeys(
        retained_ids_by_stage, {900, 901, 902}
    ) | {"quality_rules": {902}, "source_mixing": {902}}


def test_empty_table(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0


def test_cli_writes_contiguous_token_stream_of_clean_documents(
    spark, tables, root, workspace, capsys
):
    corpus_pipeline.main(
        [
            "--data-dir",
            tables(CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS),
            "--output-root",
            root,
        ],
        spark,
    )
    token_offset = 0
    for row in collect_rows(read_token_files(workspace).orderBy("start")):
        assert row["doc_id"] < len(CLEAN_ROWS) and row["start"] == token_offset
        token_offset += row["n_tokens"]
    assert f"wrote 135 documents with {token_offset} tokens" in capsys.readouterr().out
    assert workspace.table(MANIFEST).read().select("shard").distinct().count() > 5

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text, words
from tests.support.tables import assert_rows_equal, run_sql
from tileloom.llm import queries_sql, staging, window_join
from tileloom.llm.decontamination import drop_contaminated, find_contamination
from tileloom.llm.queries import benchmark_overlap
from tileloom.llm.texts import Texts
from tileloom.llm.window_index import (
    OverlapConfig,
    PrefixIndex,
    Windows,
    split_benchmark_words,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_WORDS = [f"q{number}" for number in range(30)]
ITEMS = [
    (2, " ".join(QUESTION_WORDS)),
    (10, "Intro: " + ", ".join(QUESTION_WORDS[10:25]).upper()),
    (10, "a second text under one id"),
    (3, "Two words"),
    (3, "Two words"),
    (4, "one"),
    (5, "a " * 20),
    (6, None),
    (7, "?!"),
    (None, "an item that has no id"),
    (8, "äöü 日本語 😀 ÄÖÜ"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(QUESTION_WORDS),
    "-".join(QUESTION_WORDS[3:16]).upper(),
    " ".join(QUESTION_WORDS[:12]),
    " ".join(QUESTION_WORDS[12:24]),
    " ".join(reversed(QUESTION_WORDS)),
    replace_random_words(" ".join(QUESTION_WORDS), 2, 0),
    " ".join(QUESTION_WORDS[:6] + ["changed"] + QUESTION_WORDS[7:13]),
    " ".join(QUESTION_WORDS[:13] + words(247, 1)),
    " ".join(words(248, 2) + QUESTION_WORDS[17:]),
    "An item that has no id, and a second text under one ID.",
    "words two",
    "words",
    generate_text(40_000, "long") + " two_words",
]


@pytest.mark.parametrize(
    "percent, broadcast_bytes", [(100, 1 << 20), (70, 1 << 20), (100, 200), (70, 200)]
)
def test_contamination_matches_sliding_window_reference(
    spark, frame, percent, broadcast_bytes
):
    rows = [*enumerate(TEXTS), (11, TEXTS[11]), (None, TEXTS[12])]
    benchmark_df = spark.createDataFrame(ITEMS, ITEMS_SCHEMA)
    result_df = find_contamination(
        frame(rows),
        benchmark_df,
        OverlapConfig(percent=percent),
        broadcast_bytes=broadcast_bytes,
    )
    expected = [
        {"doc_id": doc_id, **plain.compute_contamination(text, ITEMS, percent)}
        for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.select("document.doc_id", "*").drop("document"), expected
    )


def test_large_benchmark_scans_twice_without_staging_text(spark, frame, monkeypatch):
    original_occurrences = window_join._occurrences
    original_write = staging._write
    scans = []
    staged_columns = set()
    monkeypatch.setattr(
        window_join,
        "_occurrences",
        lambda *a, **kw: scans.append(kw) or original_occurrences(*a, **kw),
    )
    monkeypatch.setattr(
        staging,
        "_write",
        lambda df, target: staged_columns.update(df.columns)
        or original_write(df, target),
    )
    items = [(item_id, generate_text(40, item_id)) for item_id in range(3000)]
    docs_df = frame(
        [
            (1, f"{generate_text(99, 'one')} {items[2999][1]}"),
            (2, generate_text(99, "two")),
        ]
    )
    result_df = find_contamination(
        docs_df,
        spark.createDataFrame(items, ITEMS_SCHEMA).coalesce(1),
        broadcast_bytes=1,
    )
    assert dict(result_df.select("document.doc_id", "item_ids").collect()) == {
        1: ["2999"],
        2: [],
    }
    assert len(scans) == 2 and not staged_columns & {"document", "text", "content"}


def test_drops_documents_at_five_percent_overlap(spark, frame):
    docs_df = frame(
        [
            (size, " ".join(QUESTION_WORDS[:13] + words(size - 13, 1)))
            for size in (260, 261)
        ]
        + [(0, None)]
    )
    clean_df = drop_contaminated(docs_df, spark.createDataFrame(ITEMS, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 261]
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "rows, items", [([], ITEMS), ([(1, "one"), (2, None)], []), ([(1, None)], ITEMS)]
)
def test_empty_documents_or_benchmark(spark, frame, rows, items):
    assert drop_contaminated(
        frame(rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).count() == len(rows)


@pytest.mark.parametrize("percent, indexed", [(100, 1), (70, 4)])
def test_indexes_only_rarest_shingles(percent, indexed):
    windows = Windows(
        [" ".join(QUESTION_WORDS[:13]).encode()], OverlapConfig(percent=percent)
    )
    frequent_words = split_benchmark_words(
        Texts([" ".join(QUESTION_WORDS[:9]).encode()] * 5)
    )
    index = PrefixIndex(
        windows, np.bincount(windows.occurring_shingles(frequent_words), minlength=11)
    )
    assert len(index.tokens.members) == indexed
    assert not len(index.tokens.find(windows.shingles_of(frequent_words.hashes))[0])


def test_query_matches_sql_on_sample_data(spark, samples):
    expected = run_sql(samples, queries_sql.BENCHMARK_OVERLAP)
    assert any(row["contaminated"] for row in expected)
    assert_rows_equal(benchmark_overlap(spark, samples), expected)

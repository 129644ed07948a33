from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support.tables import assert_rows_equal, collect_rows, run_sql
from tileloom.llm.chunks import MAX_CHUNK, MIN_CHUNK, ChunkCache, chunk_bounds
from tileloom.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from tileloom.llm.queries import infilled_texts
from tileloom.llm.queries_sql import INFILLED_TEXTS
from tileloom.llm.texts import Texts

MARKERS = InfillingConfig().markers
ADDED_COLUMNS = ["n", "form", "prefix_chars", "middle_chars", "output"]


def outline(cache, text):
    return next(cache.outlines(Texts([text.encode()])))


def test_chunk_bounds_are_independent_of_other_texts_in_batch():
    texts = [generate_text(count, count).encode() for count in (90_000, 3, 700)] + [
        b"",
        b"a" * 9000,
    ]
    batch_bounds = list(chunk_bounds(Texts(texts)))
    assert batch_bounds == [next(chunk_bounds(Texts([text]))) for text in texts]
    assert batch_bounds == list(chunk_bounds(Texts(texts[::-1])))[::-1]
    for text, bounds in zip(texts, batch_bounds):
        assert bounds[-1] == len(text)
        assert all(
            MIN_CHUNK <= end - start <= MAX_CHUNK
            for start, end in pairwise(bounds[:-1])
        )


def test_shared_passage_hits_cache_at_any_offset():
    cache = ChunkCache(MARKERS)
    passage = generate_text(5000, "shared")
    chunk_count = len(outline(cache, passage).summaries)
    for i in range(1, 11):
        outline(cache, generate_text(i, i) + passage + generate_text(i, -i))
    assert cache.summary.cache_info().hits > 9 * chunk_count > 300


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("aé日😀́<P>", max_size=9), st.integers(1, 200)), max_size=4
    )
)
def test_summaries_map_code_points_to_byte_offsets_with_small_cache(runs):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    result = outline(ChunkCache(MARKERS, capacity=2), text)
    assert (result.code_points, result.marked) == (len(text), "<P>" in text)
    assert all(
        result.byte_offset(i) == len(text[:i].encode()) for i in range(len(text) + 1)
    )


def test_detects_marker_spanning_chunk_boundary():
    cache, split_marker_count = ChunkCache(MARKERS), 0
    for prefix_length in range(MAX_CHUNK - 4, MAX_CHUNK + 2):
        result = outline(cache, "a" * prefix_length + "<S>")
        split_marker_count += not any(summary.marked for summary in result.summaries)
        assert result.marked and not outline(cache, "a" * prefix_length + "<S >").marked
    assert split_marker_count == 2


def test_fill_in_middle_matches_reference_and_round_trips(frame):
    marker_texts = [
        "<P>",
        "a <S> b",
        generate_text(900, 1) + "<M>",
        "<p> <P >",
        "<<<PP>>><S<M",
        "S>M>P><",
    ]
    texts = [*EDGE_CASE_TEXTS, *marker_texts, "😀", "é"] * 6 + [
        generate_text(400_000, "long")
    ]
    rows = [
        *enumerate(texts, start=-5),
        (3, "twice over"),
        (3, "twice over"),
        (None, "no id"),
        (None, None),
    ]
    docs_df = frame(rows).selectExpr("*", "1 AS n", "2 AS Form", "3 AS output")
    result_df = fill_in_middle(docs_df)
    expected = [
        {
            "doc_id": doc_id,
            **plain.apply_fill_in_middle(doc_id, text),
            "restored": text or "",
        }
        for doc_id, text in rows
    ]

    assert {row["form"] for row in expected} == {"plain", "psm", "spm"}
    assert any(row["middle_chars"] == 0 for row in expected)
    assert_rows_equal(
        result_df.select(
            "doc_id", *ADDED_COLUMNS, restore_original_text().alias("restored")
        ),
        expected,
    )
    assert result_df.columns[:-5] == docs_df.columns[:-3]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_custom_markers_and_rates(frame):
    config = InfillingConfig(
        100, 100, 7, "<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>"
    )
    result_df = fill_in_middle(
        frame([(doc_id, f"<P> {generate_text(30, doc_id)}") for doc_id in range(20)]),
        config,
    )
    for row in collect_rows(
        result_df.select(
            "text", "output", restore_original_text(options=config).alias("restored")
        )
    ):
        assert (
            row["output"].startswith("<|fim_suffix|>")
            and row["restored"] == row["text"]
        )


@pytest.mark.parametrize("marker", ["", "<S>", "<S>x", "aa", "x<"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="marker"):
        InfillingConfig(prefix_marker=marker)


def test_empty_table(frame):
    assert fill_in_middle(frame([])).isEmpty()


def test_query_matches_sql_on_sample_data(spark, samples):
    assert_rows_equal(infilled_texts(spark, samples), run_sql(samples, INFILLED_TEXTS))

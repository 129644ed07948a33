"""Tests for vectorised text processing and shared operator helpers."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count

from tests.llm import plain
from tileloom.llm.arrays import merge_spans
from tileloom.llm.exchange import pack, unpack
from tileloom.llm.grouping import with_group_aggregates
from tileloom.llm.staging import StagingArea
from tileloom.llm.texts import NOT_SPACE, Texts
from tileloom.session import get_shared_folder


@given(st.lists(st.text("abé \n\t\0", max_size=40), min_size=1, max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Texts([text.encode() for text in texts]).runs(NOT_SPACE)
    expected = [word for text in texts for word in plain.split(text)]
    assert words.counts.tolist() == [len(plain.split(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes.tolist())))
        == len(set(expected))
        == len(set(words.hashes.tolist()))
    )


def test_long_word_hash_depends_on_chunk_order():
    assert (
        len(set(Texts([b"aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"]).runs(NOT_SPACE).hashes))
        == 2
    )


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merged_spans_preserve_coverage_without_overlap_or_adjacency(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    assert {
        position
        for span in zip(merged_starts, merged_ends)
        for position in range(*span)
    } == {start + offset for start, length in spans for offset in range(length)}
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(values, sorted(values))).tolist() == [values, sorted(values)]


def test_group_aggregates_are_added_to_rows_without_window_function(spark):
    df = spark.range(900).selectExpr(
        "id AS doc_id", "if(id < 600, 0, id div 2 + id % 7 * 1000) AS key"
    )
    result_df = with_group_aggregates(df, "key", count("*").alias("n"), having="n > 1")
    assert sorted(result_df.select("doc_id", "n").collect()) == [
        (doc_id, 600) for doc_id in range(600)
    ]
    assert "Window" not in result_df._jdf.queryExecution().toString()


def test_staged_tables_exist_in_shared_folder_until_context_exit(spark):
    folder = get_shared_folder(spark)
    with StagingArea() as staging:
        path = "/" + "/".join(
            staging.keep(spark.range(3)).inputFiles()[0].split("/")[-2:]
        )
        assert folder.exists(path)
    assert not folder.exists(path)

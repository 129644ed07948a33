from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, pairs, generate_text
from tests.support.tables import assert_rows_equal, collect_rows, rows_of
from tileloom.llm.mixing import (
    MixConfig,
    apportion_blocks,
    cycling_weights,
    assign_shards,
    mix_documents,
    named_weights,
    plan_mix,
)
from tileloom.llm.queries import source_mix

SOURCES = ["hot"] * 12 + ["Z", "a", "", "é", "\uffff", "😀", None, None]
ROWS = [
    *(
        (number, generate_text(20 + number * 37 % 300, number), SOURCES[number % 20])
        for number in range(200)
    ),
    *((300 + number, text, "odd") for number, text in enumerate(EDGE_CASE_TEXTS)),
    *[(400, generate_text(50, "twice"), "a")] * 2,
    (401, None, "wordless"),
    (402, generate_text(20_000, "long"), "hot"),
    (None, generate_text(30, "unnamed"), None),
]


def sum_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


def assert_valid_plan(rows, documents, tolerance):
    source_sizes = sum_by_source(
        [
            {"source": source, "size": len(plain.split(text))}
            for _, text, source in documents
        ],
        "size",
    )
    targets = plain.compute_mix_targets(source_sizes)
    sampled_words = sum_by_source(rows, "taken")
    assert Counter(pairs(rows, "doc_id", "size")) == Counter(
        (row[0], len(plain.split(row[1]))) for row in documents
    )
    for row in rows:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(sampled_words[row["source"]] - row["target"]) <= tolerance
        assert 0 <= row["taken"] <= 2 * row["size"]


@pytest.mark.parametrize("house, shards", [(0, 2), (3, 5), (200, 7)])
def test_quotas_match_sequential_highest_quotient_apportionment(spark, house, shards):
    votes = {
        "a": 53.0,
        "b": 24.0,
        "c": 23.0,
        "tied": 5.0,
        "too": 5.0,
        None: 5.0,
        "one": 1.0,
        "none": 0.0,
    }
    seat_assignments = plain.allocate_seats(votes, house)
    expected = []
    for shard in range(shards):
        start = house * shard // shards
        end = house * (shard + 1) // shards
        for source in votes:
            counts = {
                "first_block": seat_assignments[:start].count(source),
                "blocks": seat_assignments[start:end].count(source),
            }
            expected.append(
                {"source": source, "votes": votes[source], "shard": shard, **counts}
            )
    sources_df = spark.createDataFrame(
        list(votes.items()), "source string, votes double"
    )
    assert_rows_equal(apportion_blocks(sources_df, "votes", house, shards), expected)


@pytest.mark.parametrize("block_words", [16, 2048])
def test_plan_meets_targets_and_balances_shards(frame, block_words):
    plan = plan_mix(
        frame(ROWS),
        cycling_weights(5, 2, 1),
        MixConfig(shards=5, block_words=block_words),
    )
    rows = collect_rows(plan.documents)
    pieces = collect_rows(plan.pieces())
    assert_valid_plan(
        rows, ROWS, min(block_words, max(row["target"] for row in rows) / 1000 + 1)
    )

    words_by_doc = Counter()
    sampled_words = Counter()
    words_by_shard_and_source = Counter()
    for piece in pieces:
        assert piece["n_words"] > 0
        words_by_doc[piece["doc_id"]] += piece["n_words"]
        words_by_shard_and_source[piece["shard"], piece["source"]] += piece["n_words"]
    for row in rows:
        sampled_words[row["doc_id"]] += row["taken"]
    assert words_by_doc == sampled_words
    for quota in collect_rows(plan.quotas):
        assert (
            0
            <= quota["blocks"] * block_words
            - words_by_shard_and_source[quota["shard"], quota["source"]]
            < block_words
        )


def test_tiny_source_gets_partial_block_without_reducing_other_quotas(frame):
    rows = [
        *((doc_id, "word " * 999, "large") for doc_id in range(700)),
        (-1, "word " * 100, "tiny"),
    ]
    plan = plan_mix(frame(rows), col("source_size"))
    assert sum_by_source(collect_rows(plan.documents), "taken") == {
        "large": 512 * 2048,
        "tiny": 150,
    }
    assert sum_by_source(collect_rows(plan.quotas), "blocks") == {
        "large": 512,
        "tiny": 1,
    }


def test_plan_depends_on_seed_but_not_on_partitioning(frame):
    def collect_allocations(documents_df, seed):
        plan = plan_mix(documents_df, cycling_weights(5, 2, 1), MixConfig(seed=seed))
        return Counter(plan.documents.select("doc_id", "taken").collect())

    assert (
        collect_allocations(frame(ROWS[::-1]).repartition(7), 0)
        == collect_allocations(frame(ROWS), 0)
        != collect_allocations(frame(ROWS), 1)
    )


def test_mix_repeats_or_drops_whole_documents(frame):
    sources = ["books"] * 10 + [None] * 20 + ["spam"] * 10
    input_rows = [
        (doc_id, generate_text(10, doc_id), source)
        for doc_id, source in enumerate(sources)
    ]
    documents_df = frame([*input_rows, (99, None, "books")])
    mixed_df = mix_documents(
        documents_df, named_weights({"books": 9, None: 1}), MixConfig(share=0.75)
    )
    rows = collect_rows(mixed_df)
    assert mixed_df.columns == documents_df.columns
    assert Counter(Counter(pairs(rows, "source", "doc_id", "text")).values()) == {
        2: 10,
        1: 10,
    }
    assert Counter(row["source"] for row in rows) == {"books": 20, None: 10}
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_mix_matches_plan_when_stream_ends_within_duplicate_rows(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tileloom.operators.rows.BROADCAST_BYTES", broadcast_bytes)
    duplicate_rows = [(500, "one row over and over", "echo")] * 9000 + [
        (None, "no name", "unnamed")
    ] * 900
    documents_df = frame(ROWS + duplicate_rows)
    weight = col("source_size")
    plan = plan_mix(documents_df, weight)
    monkeypatch.setattr("tileloom.llm.mixing.plan_mix", lambda *_: plan)
    expected = Counter()
    for row in collect_rows(plan.documents.filter("size > 0")):
        expected[row["source"], row["doc_id"]] += int(row["taken"] / row["size"] + 0.5)
    assert 12_000 < expected["echo", 500] < 15_000

    mixed_df = mix_documents(documents_df, weight)
    assert mixed_df.columns == documents_df.columns
    assert (
        Counter(map(tuple, mixed_df.select("source", "doc_id").collect())) == expected
    )


def test_each_shard_preserves_source_proportions_and_has_no_duplicates(frame):
    unique_rows = [
        (
            doc_id,
            generate_text(10 + doc_id % 11, doc_id),
            ("web", "web", None)[doc_id % 3],
        )
        for doc_id in range(900)
    ]
    rows = [
        *unique_rows,
        *[(1000 + number, generate_text(15, number), "books") for number in range(150)]
        * 2,
        (None, None, "none"),
    ]

    def collect_sharded_rows(documents_df):
        return sorted(
            collect_rows(
                assign_shards(documents_df, MixConfig(block_words=8, shards=6))
            ),
            key=lambda row: row["shard"],
        )

    sharded_rows = [
        row | {"size": len(plain.split(row["text"]))}
        for row in collect_sharded_rows(frame(rows))
    ]
    assert Counter(pairs(sharded_rows, "doc_id", "text", "source")) == Counter(rows)
    assert len(set(pairs(sharded_rows, "doc_id", "shard"))) == len(rows)
    for shard in range(6):
        words_by_source = sum_by_source(
            [row for row in sharded_rows if row["shard"] == shard], "size"
        )
        assert all(
            abs(words_by_source[source] - total / 6) < 8 + 20
            for source, total in sum_by_source(sharded_rows, "size").items()
        )
    assert pairs(
        collect_sharded_rows(frame(rows[::-1]).repartition(7)), "doc_id", "shard"
    ) == pairs(sharded_rows, "doc_id", "shard")


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_tables_without_words(frame, rows):
    assert_valid_plan(
        collect_rows(plan_mix(frame(rows), cycling_weights(5, 2, 1)).documents), rows, 0
    )
    assert mix_documents(frame(rows), cycling_weights(5, 2, 1)).isEmpty()


def test_query_on_sample_data(spark, samples):
    documents = pairs(rows_of(samples, "documents"), "doc_id", "text", "source")
    source_by_doc = {doc_id: source for doc_id, _, source in documents}
    rows = [
        row | {"source": source_by_doc[row["doc_id"]]}
        for row in collect_rows(source_mix(spark, samples))
    ]
    assert_valid_plan(rows, documents, min(row["target"] for row in rows) / 200)

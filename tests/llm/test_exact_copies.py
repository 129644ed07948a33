from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, pairs, generate_text
from tests.support.tables import assert_rows_equal, collect_rows, run_sql
from tileloom.folders import Folder
from tileloom.llm.exact_copies import deduplicate, drop_exact_duplicates
from tileloom.llm.queries import exact_copies
from tileloom.llm.queries_sql import EXACT_COPIES
from tileloom.workspace import Workspace

LONG_TEXT = generate_text(400_000, "long")
FIRST_BATCH = [
    *enumerate(
        [*EDGE_CASE_TEXTS, "Hello", "hello ", "Ärger", LONG_TEXT + "a"], start=100
    ),
    (5, "twice"),
    (5, "twice"),
]
SECOND_BATCH = [
    *enumerate(
        [*EDGE_CASE_TEXTS, "HELLO", "ärger", "ÄRGER", LONG_TEXT + "A", LONG_TEXT + "b"],
        start=20,
    ),
    *((number, "Hot" if number % 2 else "hOT") for number in range(200, 500)),
    *[
        (900, "hello"),
        (5, "other text"),
        (None, "one"),
        (None, "unnamed"),
        (None, None),
    ],
]


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a helper that appends documents to an input directory and returns a streaming DataFrame over it."""

    def append_batch(rows):
        docs_df = frame(rows).selectExpr(
            "*", "1 AS digest", "2 AS locator", "3 AS sha256"
        )
        docs_df.write.parquet(str(tmp_path / "inbox"), mode="append")
        return spark.readStream.schema(docs_df.schema).parquet(str(tmp_path / "inbox"))

    return append_batch


def state(spark, root):
    state_df = spark.read.format("statestore").load(
        f"{root}/checkpoints/digest_matches"
    )
    return {row["key"]["digest"]: row["value"]["min"] for row in collect_rows(state_df)}


@pytest.mark.parametrize(
    "digest_bytes", [16, 0], ids=["distinct digests", "all digests collide"]
)
def test_duplicate_groups_match_reference_across_restarts(
    spark, root, deliver, digest_bytes
):
    def process_batch(rows):
        return deduplicate(
            deliver(rows), Workspace(spark, root), digest_bytes=digest_bytes
        )

    assert_rows_equal(
        process_batch(FIRST_BATCH), plain.exact_duplicate_groups(FIRST_BATCH)
    )
    initial_state = state(spark, root)
    assert_rows_equal(
        process_batch(SECOND_BATCH),
        plain.exact_duplicate_groups(FIRST_BATCH + SECOND_BATCH),
    )

    final_state = state(spark, root)
    assert len(final_state) == (
        len({plain.lower(text) for _, text in FIRST_BATCH + SECOND_BATCH})
        if digest_bytes
        else 1
    )
    assert all(final_state[digest] == entry for digest, entry in initial_state.items())
    assert list(Path(root).glob("checkpoints/digest_matches/state/0/*/2.changelog"))


def test_batch_reads_only_texts_with_matching_digests(spark, root, deliver):
    unrelated_rows = [(doc_id, generate_text(20, doc_id)) for doc_id in range(50)]
    deduplicate(deliver(unrelated_rows), Workspace(spark, root))
    assert sum(
        path.write_bytes(b"spoiled for the test")
        for path in Path(root).glob("tables/admitted_texts/*/*")
    )
    deduplicate(deliver([(60, "Later")]), Workspace(spark, root))
    groups_df = deduplicate(deliver([(55, "later")]), Workspace(spark, root))
    assert_rows_equal(
        groups_df,
        plain.exact_duplicate_groups([*unrelated_rows, (60, "Later"), (55, "later")]),
    )


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before storing", "after storing"]
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, root, deliver, monkeypatch, stored
):
    original_create = Folder.create
    rows = [(1, "a"), (2, "A"), (3, "b")]

    def fail_on_commit(folder, path, content):
        if stored or not path.startswith("/_commits/"):
            original_create(folder, path, content)
        if path.startswith("/_commits/"):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Folder, "create", fail_on_commit)
        deduplicate(deliver(rows), Workspace(spark, root))
    assert_rows_equal(
        deduplicate(deliver([(0, "B")]), Workspace(spark, root)),
        plain.exact_duplicate_groups([*rows, (0, "B")]),
    )


def test_drop_exact_duplicates_preserves_all_columns(workspace, frame):
    rows = [
        (1, "a"),
        (2, "A"),
        (3, "b"),
        (3, "c"),
        (4, "b"),
        (None, "a"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_exact_duplicates(
        frame(rows), deduplicate(frame(rows), workspace)
    )
    assert deduplicated_df.columns == frame(rows).columns
    assert set(pairs(collect_rows(deduplicated_df))) == set(rows) - {
        (1, "a"),
        (5, None),
    }


def test_empty_stream(workspace, deliver):
    assert deduplicate(deliver([]), workspace).isEmpty()


def test_query_matches_sql_on_sample_data(spark, samples):
    assert_rows_equal(exact_copies(spark, samples), run_sql(samples, EXACT_COPIES))

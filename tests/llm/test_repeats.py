import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, pairs, generate_text
from tests.support.tables import assert_rows_equal, collect_rows, rows_of
from tileloom.llm.exchange import unpack
from tileloom.llm.queries import repeated_passages
from tileloom.llm.repeats import remove_repeated_substrings
from tileloom.llm.staging import StagingArea
from tileloom.llm.suffix_ranks import (
    Block,
    TaskSizeLimits,
    _select_range_boundaries,
    rank_suffixes,
)

# Small enough that a few kilobytes of input trigger many blocks, passage splitting and multi-hop shuffles.
TINY_TASK_SIZES = TaskSizeLimits(records=1500, passage_bytes=300, fan_out=6)


def make_edge_case_rows():
    base_text = generate_text(300, "base")
    footer = generate_text(30, "footer")
    digits = "".join(map(str, range(100, 200)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x" * 49,
        "x" * 50,
        "y" + "x" * 70,
        base_text,
        *(
            replace_random_words(base_text, n_edits, n_edits)
            for n_edits in (1, 5, 25, 60)
        ),
        *(f"{generate_text(20, seed)} {footer}" for seed in range(40)),
        f"{generate_text(40, 'own')} {generate_text(40, 'own')}",
        f"{generate_text(12_000, 'long')} {base_text}",
        digits,
        *(
            f"<{digits[start : start + length]}>"
            for start, length in ((0, 49), (60, 50), (120, 51))
        ),
        digits[180:230] + digits[240:290],
        "first half of a string " + "q" * 10,
        "q" * 10 + " that two neighbours only have together",
        "first half of a string "
        + "q" * 10
        + "\n"
        + "q" * 10
        + " that two neighbours only have together",
    ]
    doc_ids = random.Random(1).sample(range(-50, 10**12, 10**9), len(texts))
    shared_text = generate_text(25, "one id")
    id_edge_cases = [
        (7, f"a {shared_text}"),
        (7, f"b {shared_text}"),
        (8, shared_text),
        (8, shared_text),
        (None, base_text),
        (None, None),
    ]
    return [*zip(doc_ids, texts), *id_edge_cases, (-(2**63), "z")]


@pytest.mark.parametrize(
    "width, sizes",
    [(50, TaskSizeLimits()), (50, TINY_TASK_SIZES), (14, TaskSizeLimits())],
)
def test_substring_removal_matches_brute_force(frame, width, sizes):
    rows = make_edge_case_rows()
    assert_rows_equal(
        remove_repeated_substrings(frame(rows), width, sizes),
        plain.remove_repeated_spans(rows, width),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(50, 1)), (2, generate_text(50, 2)), (3, None)]]
)
def test_tables_without_repeated_substrings(frame, rows):
    assert_rows_equal(
        remove_repeated_substrings(frame(rows)), plain.remove_repeated_spans(rows)
    )


def test_non_unique_suffixes_are_ranked_lexicographically(spark):
    rng, depth = random.Random(2), 20
    shared_bytes = bytes(rng.choices(b"\x00\x01\xff", k=600))
    contents = [
        shared_bytes[start : start + 90] + rng.randbytes(30)
        for start in rng.sample(range(500), 40)
    ]
    rows = [
        (doc_id, 0, 0, content, doc_id % 5) for doc_id, content in enumerate(contents)
    ]
    passages_df = spark.createDataFrame(
        rows, "doc_id long, version long, start long, content binary, likeness long"
    )
    ranked_prefixes = []
    with StagingArea() as staging:
        for row in collect_rows(
            rank_suffixes(staging.keep(passages_df), depth, staging, TINY_TASK_SIZES)
        ):
            block, (ranks,) = Block.read(row), unpack(row["ranks"])
            text = b"".join(contents[doc_id] + b"-" for doc_id in block.layout[0])
            ranked_prefixes += [
                (ranks[slot - 1], text[offset : offset + depth])
                for offset, slot in enumerate(block.slots)
                if slot
            ]
    prefix_counts = Counter(
        content[offset : offset + depth]
        for content in contents
        for offset in range(len(content) - depth + 1)
    )
    assert [prefix for _, prefix in sorted(ranked_prefixes)] == sorted(
        prefix for prefix in prefix_counts.elements() if prefix_counts[prefix] > 1
    )
    assert (
        len(set(ranked_prefixes))
        == len(dict(ranked_prefixes))
        == sum(count > 1 for count in prefix_counts.values())
    )


def test_range_boundaries_selected_in_parallel_limit_range_size(spark):
    """Use a skewed sample in which a single pair accounts for a third of the rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    blocks_df = session.range(9000).selectExpr(
        "array(binary(lpad(string(least(id, 6000)), 16, '0'))) AS sample"
    )
    gaps = np.diff([0, *map(int, _select_range_boundaries(blocks_df)), 6001])
    assert gaps.min() > 0 and gaps.max() == 32 and 1 < (gaps < 32).sum() <= 4


def test_rejects_too_small_min_bytes(frame):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_substrings(frame([]), 5)


def test_query_on_sample_data(spark, samples):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": sum(span["end"] - span["start"] for span in row["spans"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in plain.remove_repeated_spans(pairs(rows_of(samples, "documents")))
    ]
    assert_rows_equal(repeated_passages(spark, samples), expected)

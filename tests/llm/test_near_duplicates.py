import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tests.support.tables import assert_rows_equal, run_sql
from tileloom.llm import linking, queries_sql
from tileloom.llm.linking import spanning_links
from tileloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tileloom.llm.prefix_filter import find_candidate_links
from tileloom.llm.queries import near_duplicates
from tileloom.llm.sketches import SimilarityConfig, hamming_distances
from tileloom.llm.staging import StagingArea
from tileloom.operators.components import connected_components


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_edge_case_rows():
    base_text = generate_text(150, "base")
    long_text = generate_text(30_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text, base_text.replace(" ", "\t ").replace("k", "K")] * 20,
        *(replace_random_words(base_text, 1 + seed % 7, seed) for seed in range(70)),
        *(
            make_numbered_words("chain", start, start + 100)
            for start in range(0, 200, 10)
        ),
        *(
            make_numbered_words("just", 0, 104),
            make_numbered_words("just", 0, 79),
            make_numbered_words("short", 0, 104),
            make_numbered_words("short", 0, 78),
        ),
        *(
            make_numbered_words("on", 0, 74),
            make_numbered_words("on", 10, 84),
            make_numbered_words("off", 0, 74),
            make_numbered_words("off", 11, 85),
        ),
        *(
            "ÄPFEL und birnen",
            "äpfel und birnen",
            long_text,
            replace_random_words(long_text, 300, "long"),
        ),
    ]
    doc_ids = random.Random(1).sample(range(-50, 10**12, 10**9), len(texts))
    text_a = generate_text(60, "one")
    text_b = generate_text(60, "other")
    id_edge_cases = [
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (8, replace_random_words(text_a, 1, 8)),
        (3, replace_random_words(text_b, 1, 3)),
        (None, text_a),
        (None, None),
    ]
    return [*zip(doc_ids, texts), *id_edge_cases]


@pytest.mark.parametrize("block_documents", [512, 4])
def test_groups_match_all_pairs_comparison(frame, block_documents):
    rows = make_edge_case_rows()
    assert_rows_equal(
        find_near_duplicate_groups(frame(rows), block_documents=block_documents),
        plain.near_duplicate_groups(rows),
    )


def test_empty_table(frame):
    assert drop_near_duplicates(frame([])).count() == 0


def test_deduplication_keeps_one_row_per_group_and_all_columns(frame):
    text = generate_text(80, 1)
    documents_df = frame(
        [
            (5, text),
            (2, replace_random_words(text, 1, 2)),
            (2, replace_random_words(text, 1, 2)),
            (9, None),
            (10, ""),
            (None, text),
        ]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        2,
        9,
        10,
    ]


def test_lsh_bands_and_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    for n_shared, should_pass in ((300, True), (160, False)):
        shingles = rng.integers(2**64, size=(300, 400), dtype=np.uint64)
        n_unique = (400 - n_shared) // 2
        left_minhashes = config.minhashes(list(shingles[:, n_unique:]))
        right_minhashes = config.minhashes(list(shingles[:, :-n_unique]))
        distances = hamming_distances(
            config.odd_sketches(left_minhashes), config.odd_sketches(right_minhashes)
        )
        bits = config.sketch_bits
        jaccard_estimates = 1 + bits / 4 / config.samples * np.log(
            1 - 2 * distances / bits
        )
        assert jaccard_estimates.mean() == pytest.approx(n_shared / 400, abs=0.01)
        assert ((distances <= config.max_distance) == should_pass).all()
        if should_pass:
            assert jaccard_estimates.std() < 0.027
            assert (
                (config.band_keys(left_minhashes) == config.band_keys(right_minhashes))
                .any(axis=1)
                .all()
            )


def test_comparison_count_is_linear_for_large_duplicate_group(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_matcher(members):
        assert len(members) < 100

        def match_all(member, candidates):
            comparison_count.add(len(candidates))
            return candidates

        return match_all

    members_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0L AS `group`", "100L AS blocks"
    )
    with StagingArea() as staging:
        links = spanning_links(members_df, make_matcher, staging).collect()
    assert {doc_id for link in links for doc_id in link} == set(range(2000))
    assert comparison_count.value < 6000


def get_prefix_filter_groups(spark, shingle_sets, settled_ids=()):
    """Map each set's index to its candidate group after prefix filtering, omitting unlinked sets."""
    rows = [
        (
            0,
            doc_id,
            len(shingles),
            doc_id in settled_ids,
            np.array(sorted(shingles), np.int64).tobytes(),
        )
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    members_df = spark.createDataFrame(
        rows,
        "group long, doc_id long, n_shingles long, settled boolean, shingles binary",
    )
    with StagingArea() as staging:
        return dict(
            connected_components(
                find_candidate_links(members_df, 75, staging)
            ).collect()
        )


def test_prefix_filter_has_no_false_negatives(spark):
    rng = random.Random(3)
    shingle_sets = [
        set(
            rng.sample(range(doc_id % 60 * 9, doc_id % 60 * 9 + 12), rng.randint(6, 11))
        )
        for doc_id in range(240)
    ]
    groups = get_prefix_filter_groups(spark, shingle_sets, range(100))
    settled_ids = range(100)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(240), 2)
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected_pairs = [
        (a, b) for a, b in similar_pairs if not (a in settled_ids and b in settled_ids)
    ]
    assert len(expected_pairs) > 20 and all(
        groups[a] == groups[b] for a, b in expected_pairs
    )


def test_prefix_filter_links_only_near_duplicates_among_templated_pages(spark):
    pages = [
        {*range(100), *range(1000 * number, 1000 * number + 17)}
        for number in range(1, 301)
    ]
    assert get_prefix_filter_groups(
        spark, [*pages, pages[5] | {-1}, pages[9] - {0}]
    ) == {5: 5, 300: 5, 9: 9, 301: 9}


@pytest.fixture
def sent(monkeypatch):
    """Record how many full shingle sets each block comparison sends to its tasks."""
    original_compare_blocks = linking._compare_blocks
    counts = []

    def compare_blocks_spy(members, partners, *args):
        if "shingles" in members.columns:
            counts.append(members.selectExpr(f"explode({partners})").count())
        return original_compare_blocks(members, partners, *args)

    monkeypatch.setattr(linking, "_compare_blocks", compare_blocks_spy)
    return counts


def test_exact_duplicate_rows_are_compared_once(frame, sent):
    text = generate_text(80, 1)
    rows = [*[(1, text)] * 200, (2, replace_random_words(text, 1, 2))]
    assert_rows_equal(
        find_near_duplicate_groups(frame(rows)), plain.near_duplicate_groups(rows)
    )
    assert sent == [2]


def test_templated_pages_are_grouped_exactly_without_comparing_all_block_pairs(
    frame, sent
):
    body_length_ranges = {"close": (18, 26), "distant": (40, 50), "mixed": (8, 34)}
    texts = [
        f"{make_numbered_words(name, 0, 104)} {make_numbered_words(f'{name}{page}x', 0, low + page % (high - low))}"
        for name, (low, high) in body_length_ranges.items()
        for page in range(200)
    ]
    rows = list(enumerate([*texts, *(f"{text} again" for text in texts[::25])]))
    assert_rows_equal(
        find_near_duplicate_groups(frame(rows), block_documents=4),
        plain.near_duplicate_groups(rows),
    )
    assert sum(sent) < 6 * len(rows)


def test_links_skipped_in_first_pass_are_found_later(frame):
    pages = [
        f"{make_numbered_words('frame', 0, 104)} {make_numbered_words(f'page{page}x', 0, 20)}"
        for page in range(300)
    ]
    rows = list(enumerate([*pages, *(f"{page} again" for page in pages[-20:])]))
    assert_rows_equal(
        find_near_duplicate_groups(frame(rows), block_documents=64),
        plain.near_duplicate_groups(rows),
    )


def test_comparison_cost_scales_linearly_with_revision_chain_length(frame, sent):
    """Each text is similar only to its neighbours. Every 100 texts, similarity drops just below the threshold and breaks the chain."""
    totals = []
    for length in (300, 600):
        starts = [10 * number + 4 * (number // 100) for number in range(length)]
        random.Random(0).shuffle(starts)
        rows = list(
            enumerate(
                make_numbered_words("word", start, start + 100) for start in starts
            )
        )
        assert_rows_equal(
            find_near_duplicate_groups(frame(rows), block_documents=4),
            plain.near_duplicate_groups(rows),
        )
        totals.append(sum(sent))
        sent.clear()
    assert totals[1] < 2.2 * totals[0] < 30 * 600


def test_query_on_sample_data(spark, samples):
    assert_rows_equal(
        near_duplicates(spark, samples), run_sql(samples, queries_sql.NEAR_DUPLICATES)
    )

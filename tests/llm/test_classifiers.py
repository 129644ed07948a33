"""Tests for the quality rules, the boosted-tree quality classifier and the toxicity model."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, generate_text, words
from tests.support.tables import assert_rows_equal, collect_rows, rows_of
from tileloom.llm import queries
from tileloom.llm.boosting import BoostingParams, fit_boosted_trees
from tileloom.llm.features import BUCKETS, CsrMatrix
from tileloom.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_forest,
    score_quality,
)
from tileloom.llm.quality_rules import (
    NgramModel,
    apply_quality_rules,
    fit_ngram_model,
    fit_platt_scaling,
)
from tileloom.llm.texts import Texts
from tileloom.llm.toxicity import (
    FactorizationMachine,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tileloom.llm.training import collect_examples, sample_labelled_documents, sigmoid

QUALITY_DOCS = [
    (
        number,
        junk(90, number) if number % 4 == 0 else generate_text(60 + number, number),
    )
    for number in range(160)
]
QUALITY_LABELS = [(number, int(number % 4 > 0)) for number in range(120)]
SCORERS = [(fit_quality_forest, score_quality), (fit_toxicity_model, score_toxicity)]


def test_sampling_skips_invalid_labels_and_respects_limits(frame, label_frame):
    docs_df = frame(
        [
            (1, "a"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (4, "d"),
            (5, "e"),
            (None, "f"),
            (6, "long" * 99),
        ]
    )
    labels_df = label_frame(
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (3, None),
            (4, 0),
            (4, 1),
            (5, 7),
            (None, 1),
            (6, 1),
            (99, 0),
        ]
    )
    texts, targets = collect_examples(
        sample_labelled_documents(docs_df, labels_df, 100), max_bytes=50
    )
    assert sorted(zip(texts, targets)) == [(b"", 0), (b"a", 1)]
    assert (
        sample_labelled_documents(
            frame(QUALITY_DOCS), label_frame(QUALITY_LABELS), 17
        ).count()
        == 17
    )


def test_base_counts_match_reference(frame, label_frame):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(unique_words[:count]) for count in (49, 50)),
        *(
            " ".join([*unique_words[:25], *words(count, 1), *unique_words[:25]])
            for count in (49, 50)
        ),
        "a b c\na b c x <a> #*$%&| a b",
        "c a b",
        generate_text(60_000, "long"),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[12])]
    result_df = apply_quality_rules(
        frame(rows), fit_ngram_model(frame(rows), label_frame([]))
    )
    expected = [{"doc_id": doc_id, **plain.base_counts(text)} for doc_id, text in rows]
    expected = [
        row | {"kept": not row["base_failed"], "quality": 0.5} for row in expected
    ]
    assert_rows_equal(result_df.select(*expected[0]), expected)


def test_model_rejects_low_quality_text_that_passes_base_rules(frame, label_frame):
    model = fit_ngram_model(frame(QUALITY_DOCS), label_frame(QUALITY_LABELS))
    held_out = collect_rows(apply_quality_rules(frame(QUALITY_DOCS[120:]), model))
    assert all(
        not row["base_failed"] and row["kept"] == (row["doc_id"] % 4 > 0)
        for row in held_out
    )
    assert apply_quality_rules(frame([]), model).count() == 0


@pytest.mark.parametrize("text", [*EDGE_CASE_TEXTS[1:], generate_text(20, 1)])
def test_regression_uses_sqrt_frequencies_of_all_ngrams(text):
    tokens = plain.split(text)
    terms = Counter(
        [
            *zip(tokens),
            *pairwise(tokens),
            *(text[start : start + 3] for start in range(len(text) - 2)),
        ]
    )
    margin = sum(0.1 * (count / terms.total()) ** 0.5 for count in terms.values()) - 1
    model = NgramModel(np.full(BUCKETS, 0.1, np.float32), -1.0)
    assert model.probabilities(Texts([b"before", text.encode(), b"after"]))[
        1
    ] == pytest.approx(sigmoid(margin))


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:],
        generate_text(200, 1),
        junk(50, 0),
        junk(50, 2),
        'So, 1 (one): "no no"',
    ],
)
def test_document_statistics_match_reference(text):
    content = text.encode()
    base_counts = plain.base_counts(text)
    tokens = [word.encode() for word in plain.split(text)]
    lines = [line for line in content.split(b"\n") if line]
    per_word = {
        "word_length": sum(map(len, tokens)),
        "short_words": sum(len(word) <= 3 for word in tokens),
        "long_words": sum(len(word) > 20 for word in tokens),
        "stuttered_words": sum(
            word == next_word for word, next_word in pairwise(tokens)
        ),
        "distinct_words": len(set(tokens)),
        "repeated_words": base_counts["n_repeat_words"],
    }
    punctuated_lines = sum(line[-1:] in b'.!?"' for line in lines)
    per_line = {
        "words_per_line": len(tokens),
        "duplicate_lines": base_counts["n_dup_lines"],
        "finished_lines": punctuated_lines,
    }
    char_classes = {
        "lower_case": b"a-z",
        "upper_case": b"A-Z",
        "digits": b"0-9",
        "not_ascii": b"\x80-\xff",
    }
    char_classes |= {
        "symbols": b"#*$%&|<>",
        "full_stops": b".",
        "commas": b",;:",
        "exclamations": b"!?",
    }
    per_byte = {
        name: len(re.findall(b"[%s]" % chars, content))
        for name, chars in char_classes.items()
    }
    expected = {"bytes": len(content), "words": len(tokens), "lines": len(lines)}
    for counts, units in ((per_word, tokens), (per_line, lines), (per_byte, content)):
        expected |= {name: count / max(len(units), 1) for name, count in counts.items()}
    actual = compute_document_statistics(Texts([b"before", content, b"after"]))
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)


def test_factorization_machine_margins_match_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.5]), rng.normal(size=30), rng.normal(size=(4, 30))
    )
    matrix = CsrMatrix(np.array([0, 0, 1, 12, 30]), rng.permutation(30), rng.random(30))
    expected = []
    for start, end in pairwise(matrix.offsets):
        terms = list(zip(matrix.columns[start:end], matrix.values[start:end]))
        interaction_sum = sum(
            a @ b
            for a, b in combinations([model.factors[:, i] * x for i, x in terms], 2)
        )
        expected.append(
            0.5 + sum(model.weights[i] * x for i, x in terms) + interaction_sum
        )
    assert model.margins(matrix) == pytest.approx(expected)


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.4 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.4, -1), abs=0.06)


def test_boosted_trees_learn_nonlinear_boundary_and_match_naive_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (abs(np.hypot(rows[:, 0], rows[:, 1]) - 1.2) < 0.5).astype(int)
    forest = fit_boosted_trees(
        rows[:2500], labels[:2500], BoostingParams(feature_share=1)
    )
    assert ((forest.probabilities(rows[2500:]) > 0.5) == labels[2500:]).mean() > 0.93

    def traverse_tree(row, features, thresholds, leaves, node=0):
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    margins = np.array(
        [
            forest.base + sum(traverse_tree(row, *tree) for tree in trees)
            for row in rows[:50]
        ]
    )
    assert forest.probabilities(rows[:50]) == pytest.approx(sigmoid(margins))


def test_latent_factors_learn_interactions_that_linear_model_cannot():
    # Synthetic insults and groups. Each insult is toxic for only one group, so no single word predicts the label.
    insults = ["zorblat", "quixnog"]
    groups = ["glimfolk", "brundics"]
    rng = random.Random(0)
    choices = [(rng.randrange(2), rng.randrange(2)) for _ in range(1200)]
    texts = [
        " ".join([insults[insult], *words(6, i), groups[group]]).encode()
        for i, (insult, group) in enumerate(choices)
    ]
    labels = np.array([insult == group for insult, group in choices], float)

    def compute_accuracy(rank):
        scores = ToxicityModel.fit(texts[:1000], labels[:1000], rank).scores(
            Texts(texts[1000:])
        )
        return ((scores > 0.5) == labels[1000:]).mean()

    assert compute_accuracy(rank=0) < 0.65
    assert compute_accuracy(rank=4) > 0.95


@pytest.mark.parametrize("fit, score", SCORERS)
@pytest.mark.parametrize(
    "labels", [QUALITY_LABELS, [(1, 1), (2, 1)], [(200, 0), (201, 1)], []]
)
def test_scores_every_row_using_only_its_text(frame, label_frame, fit, score, labels):
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, "long")], 200),
        (None, QUALITY_DOCS[5][1]),
        QUALITY_DOCS[5],
    ]
    docs_df = frame(QUALITY_DOCS + edge_cases)
    rows = collect_rows(score(docs_df, fit(docs_df, label_frame(labels))))
    assert len(rows) == len(QUALITY_DOCS + edge_cases)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert len({(row["text"] or "", row["score"]) for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )


@pytest.mark.parametrize("fit, score", SCORERS)
def test_empty_table(frame, label_frame, fit, score):
    assert score(frame([]), fit(frame([]), label_frame(QUALITY_LABELS))).count() == 0


@pytest.mark.parametrize(
    "query, label, folds, fold, rare, least",
    [
        (queries.toxicity_scores, "toxic", 4, 2, 1, 0.9),
        (queries.quality_scores, "quality", 5, 0, 0, 0.97),
    ],
)
def test_held_out_f1_score_on_sample_data(
    spark, sample_dirs, query, label, folds, fold, rare, least
):
    sf_dir = str(sample_dirs / "sf0.1")
    scores = {row["doc_id"]: row for row in collect_rows(query(spark, sf_dir))}
    assert len(scores) == len(rows_of(sf_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % folds == fold)
        for doc_id, row in scores.items()
    )
    held_out = [
        row for row in rows_of(sf_dir, "labels") if scores[row["doc_id"]]["held_out"]
    ]
    true_ids = {row["doc_id"] for row in held_out if row[label] == rare}
    predicted_ids = {
        row["doc_id"] for row in held_out if scores[row["doc_id"]]["predicted"] == rare
    }
    assert (
        2 * len(true_ids & predicted_ids) / (len(true_ids) + len(predicted_ids))
        >= least
    )


@pytest.mark.parametrize(
    "query, folds, fold",
    [(queries.toxicity_scores, 4, 2), (queries.quality_scores, 5, 0)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, samples, tmp_path, query, folds, fold
):
    flip_exprs = [
        f"abs({name} - int(crc32(string(doc_id)) % {folds} = {fold})) {name}"
        for name in ("quality", "toxic")
    ]
    labels_df = spark.read.parquet(f"{samples}/labels.parquet")
    labels_df.selectExpr("doc_id", *flip_exprs).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{samples}/documents.parquet")
    assert_rows_equal(query(spark, str(tmp_path)), query(spark, samples))


def test_quality_rules_query_on_sample_data(spark, samples):
    rows = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_verdicts(spark, samples))
    }
    for document in rows_of(samples, "documents"):
        assert (
            plain.base_counts(document["text"]).items()
            <= rows[document["doc_id"]].items()
        )
    labelled_rows = [
        (rows[row["doc_id"]], row["quality"]) for row in rows_of(samples, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"] == (quality and not row["base_failed"])
                for row, quality in labelled_rows
            ]
        )
        > 0.99
    )

"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def remove_repeated_spans(rows: list[tuple], width: int = 50) -> list[dict]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, content in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(content) - width + 1):
            first_doc_ids.setdefault(content[start : start + width], doc_id)
    results = []
    for doc_id, content in encoded_docs:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[content[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(content),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    return results


def shingles(text: str | None) -> set[tuple]:
    words = split(lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def near_duplicate_groups(rows: list[tuple]) -> list[dict]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [row for row in doc_shingles if row[0] is not None and row[1]], 2
    ):
        if groups[id_a] != groups[id_b] and 100 * len(set_a & set_b) >= 75 * len(
            set_a | set_b
        ):
            min_id, max_id = sorted((groups[id_a], groups[id_b]))
            groups = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in groups.items()
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(ngrams),
            "component_id": groups[doc_id],
            "kept": groups[doc_id] == doc_id,
        }
        for doc_id, ngrams in doc_shingles
    ]


def base_counts(text: str | None) -> dict:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + shift
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for shift in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def compute_contamination(
    text: str | None, items: list[tuple], percent: int = 100
) -> dict:
    """Slide each benchmark window over the full text and count matching three-word shingles."""

    def tokenize(source: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(source))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(source)) for item_id, source in items
    ):
        window_size, n = min(len(item_words), 13), min(len(item_words), 3)
        doc_ngrams, item_ngrams = (
            list(zip(*(tokens[shift:] for shift in range(n))))
            for tokens in (words, item_words)
        )
        count = window_size - n + 1
        for item_start in range(
            len(item_words) - window_size + 1
            if set(doc_ngrams) & set(item_ngrams)
            else 0
        ):
            for start in range(len(words) - window_size + 1):
                if (
                    100
                    * sum(
                        doc_ngrams[start + k] == item_ngrams[item_start + k]
                        for k in range(count)
                    )
                    >= percent * count
                ):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(str(item_id) for item_id in matched_ids - {None}),
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


def compute_mix_targets(sizes: dict) -> dict:
    """Allocate 150% of the total word count using cycling weights 5, 2, 1, capping each source at twice its size."""
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=source_order))
    }
    capped: set = set()
    while True:
        budget = Fraction(3, 2) * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: (
                2 * sizes[source]
                if source in capped
                else budget * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return {source: float(target) for source, target in targets.items()}
        capped |= over_cap


def allocate_seats(votes: dict, seat_count: int) -> list:
    """Return the source assigned to each seat, in allocation order, using the Sainte-Lague method."""
    winners: list = []
    for _ in range(seat_count):
        sources = sorted(votes, key=source_order)
        winners.append(
            max(
                sources,
                key=lambda source: Fraction(votes[source])
                / (2 * winners.count(source) + 1),
            )
        )
    return winners


def source_order(source: str | None) -> tuple:
    return source is None, source or ""


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact_duplicate_groups(rows: list[tuple]) -> list[dict]:
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    results = []
    for text, ids in groups.items():
        keep_id = max(set(ids) - {None}, default=None)
        group_fields = {
            "keep_id": keep_id,
            "group_size": len(ids),
            "text_sha256": sha256(text),
        }
        results += [
            {"doc_id": doc_id, "kept": doc_id == keep_id, **group_fields}
            for doc_id in ids
        ]
    return results


def k_means(
    rows: list[tuple], k: int, iterations: int, seed: int, dimensions: int
) -> tuple[list[dict], list[list]]:
    """Return cluster assignments and final centroids, computed with arbitrary-precision integers."""
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        vectors, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"))
    )
    centroids = [vector for _, vector in shuffled[:k]]

    def find_nearest(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(iterations):
        cluster_ids = [find_nearest(vector)[1] for _, vector in vectors]
        for cluster_id in set(cluster_ids):
            members = [
                vector
                for (_, vector), assigned_id in zip(vectors, cluster_ids)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [
        dict(zip(("vec_id", "distance", "cluster"), (vec_id, *find_nearest(vector))))
        for vec_id, vector in vectors
    ]
    return assignments, centroids


def apply_fill_in_middle(doc_id: int | None, text: str | None, seed: int = 0) -> dict:
    text, digest = text or "", sha256(f"{seed}:{doc_id}")
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or hash_values[2] % 100 >= 90
    ):
        return {
            "n": len(text),
            "form": "plain",
            "prefix_chars": None,
            "middle_chars": None,
            "output": text,
        }
    middle_start, middle_end = sorted(
        value % (len(text) + 1) for value in hash_values[:2]
    )
    parts = {
        "p": "<P>" + text[:middle_start],
        "s": "<S>" + text[middle_end:],
        "m": "<M>" + text[middle_start:middle_end],
    }
    form = "spm" if hash_values[3] % 100 < 20 else "psm"
    lengths = {
        "n": len(text),
        "prefix_chars": middle_start,
        "middle_chars": middle_end - middle_start,
    }
    return {
        **lengths,
        "form": form,
        "output": "".join(parts[letter] for letter in form),
    }

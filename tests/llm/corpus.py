"""Small test corpora and text generators. All text in these tests is synthetic."""

from __future__ import annotations

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "two\nwords",
    "no\u00a0break\u2003here \x1c \x85 and \x00 nul",
    "ÄÖÜ äöü 日本語 😀 " * 9,
    "x" * 3000,
    "a " * 400,
    "line\nline\r\nline\n\n \n \nline",
]

_SYLLABLES = "ka lo mi ne ru sa ti vo wen dar ül ña é po ster".split()


def words(word_count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(word_count: int, seed: object) -> str:
    """Generate nine-word sentences with a line break after every fourth sentence."""
    separators = {8: ". ", 17: ". ", 26: ". ", 35: ".\n"}
    return "".join(
        word + separators.get(i % 36, " ")
        for i, word in enumerate(words(word_count, seed))
    ).strip()


def replace_random_words(text: str, edit_count: int, seed: object) -> str:
    """Replace `edit_count` randomly chosen words with new, unique words."""
    tokens = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(tokens)), edit_count):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def junk(word_count: int, seed: int) -> str:
    """Generate low-quality text: a navigation menu, symbol noise or all caps, depending on the seed."""
    tokens = words(word_count, f"junk{seed}")
    return [" | ".join(tokens), "### ".join(tokens), "!! ".join(tokens).upper()][
        seed % 3
    ]


def pairs(rows: list[dict], *columns: str) -> list[tuple]:
    return [
        tuple(row[column] for column in columns or ("doc_id", "text")) for row in rows
    ]

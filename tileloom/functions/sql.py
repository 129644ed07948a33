"""Helpers for building SQL expression strings."""

from __future__ import annotations


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `body` with `name` bound to `value`.

    Spark re-evaluates expressions inside a lambda for every element, and each read of a binary column
    copies it. A bound value is evaluated only once.
    """
    return f"transform(array({value}), {name} -> {body})[0]"

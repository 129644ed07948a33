"""Load image pairs from a data directory as NumPy arrays."""

from __future__ import annotations

from tests.support import plain
from tests.support.tables import rows_of


def checked_pairs(data_dir: str) -> list[tuple]:
    """Validate each image pair and return (pair_id, status, original, processed) tuples."""
    pairs = []
    for row in rows_of(data_dir, "image_pairs"):
        a, b = (
            plain.parse_image(row[c], row[f"{c}_height"], row[f"{c}_width"])
            for c in ("original", "processed")
        )
        status = (
            "bad_pixels"
            if a is None or b is None
            else "ok" if a.shape == b.shape else "shape_mismatch"
        )
        pairs.append((row["pair_id"], status, a, b))
    return pairs


def cropped_pairs(data_dir: str) -> list[tuple]:
    return [
        (pair_id, status, a[: b.shape[0], : b.shape[1]], b[: a.shape[0], : a.shape[1]])
        for pair_id, status, a, b in checked_pairs(data_dir)
        if status != "bad_pixels"
    ]


def comparable_pairs(data_dir: str) -> list[tuple]:
    """Return (pair_id, chain_name, original, processed) for each valid pair with matching shapes."""
    chain_names = {
        row["pair_id"]: row["chain_name"] for row in rows_of(data_dir, "image_pairs")
    }
    return [
        (
            pair_id,
            "unknown" if chain_names[pair_id] is None else chain_names[pair_id],
            a,
            b,
        )
        for pair_id, status, a, b in checked_pairs(data_dir)
        if status == "ok"
    ]

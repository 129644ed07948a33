"""Word shingling, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham 2014).

An odd sketch flips one bit per MinHash sample. Shared samples cancel when two sketches are XORed, so the
popcount reflects only the samples that differ. The estimate gets more precise as set similarity increases.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np

from tileloom.llm.arrays import mix, window_hashes
from tileloom.llm.texts import NOT_SPACE, Texts

_MAX_BANDS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts with at least `percent`% Jaccard similarity on shingles of `shingle_words` words.

    The LSH banding and the sketch distance threshold are derived from `miss_chance`, which bounds each filter's
    false negative rate for pairs exactly at the similarity threshold. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    samples: int = 512
    sketch_bits: int = 1024
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 25 <= self.percent < 100
            or self.shingle_words < 1
            or self.samples < _MAX_BANDS
            or self.sketch_bits % 64
        ):
            raise ValueError(f"out of range: {self}")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective LSH (bands, rows per band) that fits within `_MAX_BANDS` and the signature length."""

        def get_required_bands(rows_per_band: int) -> int:
            return math.ceil(
                math.log(self.miss_chance)
                / math.log1p(-((self.percent / 100) ** rows_per_band))
            )

        rows_per_band = 1
        while get_required_bands(rows_per_band + 1) <= min(
            _MAX_BANDS, self.samples // (rows_per_band + 1)
        ):
            rows_per_band += 1
        return get_required_bands(rows_per_band), rows_per_band

    @cached_property
    def max_distance(self) -> float:
        """The maximum Hamming distance between sketches for a pair to remain a candidate."""
        jaccard = self.percent / 100
        n_bits = self.sketch_bits
        load_factor = 2 * self.samples * (1 - jaccard) / n_bits
        parity_bias = math.exp(-2 * load_factor)
        sketch_variance = n_bits / 4 * (1 - parity_bias**2 * (1 + 4 * load_factor))
        sampling_variance = parity_bias**2 * 4 * self.samples * jaccard * (1 - jaccard)
        return NormalDist(
            n_bits / 2 * (1 - parity_bias),
            math.sqrt(sketch_variance + sampling_variance),
        ).inv_cdf(1 - self.miss_chance)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix(np.arange(1, self.samples + 1, dtype=np.uint64)) | 1

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Non-blank texts shorter than a shingle get one."""
        words = texts.lowered().runs(NOT_SPACE)
        shingles = window_hashes(words.hashes, self.shingle_words)
        return [
            (
                np.unique_counts(shingles[start : end - self.shingle_words + 1]).values
                if end - start >= self.shingle_words
                else window_hashes(words.hashes[start:end], self.shingle_words)[:1]
            )
            for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist())
        ]

    def minhashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature per set. Each sample is hashed with its position in the signature."""
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64)
            for shingles in shingle_sets
        ]
        starts = np.cumsum([0, *map(len, padded_sets[:-1])])
        shingles = np.concatenate(padded_sets).astype(np.uint32) | 1
        permuted = np.empty_like(shingles)
        min_values = np.empty((self.samples, len(shingle_sets)), np.uint32)
        for multiplier, row in zip(self._multipliers.astype(np.uint32), min_values):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=row
            )
        return mix(min_values.T * self._multipliers)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        n_bands, rows_per_band = self.banding
        return (
            minhashes[:, : n_bands * rows_per_band]
            .reshape(-1, n_bands, rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, minhashes: np.ndarray) -> np.ndarray:
        """Compute one sketch per set as 64-bit words. Each bit is the parity of the number of samples hashed to it."""
        n_sets, n_bits = len(minhashes), self.sketch_bits
        bit_idx = (minhashes % n_bits).view(np.int64) + n_bits * np.arange(n_sets)[
            :, None
        ]
        parities = np.bincount(bit_idx.ravel(), minlength=n_sets * n_bits) & 1
        return np.packbits(parities.astype(bool)).view(np.uint64).reshape(n_sets, -1)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(others ^ sketch).sum(axis=-1)

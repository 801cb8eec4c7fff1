"""Shingle sets and their bottom-k sketches (Broder, 1997).

A single hash function orders all shingles, and a set's sketch is its ``k`` smallest hashes. The
``k`` smallest values across two sketches are a uniform sample of the union of their sets, so the
fraction of them present in both sketches estimates the Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnhouse.llm.words import WordOffsets, mix64, hash_with_tags


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their shingle Jaccard similarity is >= ``threshold``.

    Sketches are only used to prune pairs, and ``miss_probability`` bounds the false negative rate
    for a pair exactly at the threshold. A larger ``sketch_size`` prunes more at the same rate.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold within (0, 1]"
            )
        if self.min_shared < 1:
            raise ValueError(
                "The sketch is too small for this threshold and miss probability"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point rounding error."""
        return Fraction(str(self.threshold))

    @property
    def min_shared(self) -> int:
        """The minimum number of union sketch values a pair must share to remain a candidate."""
        k, p = self.sketch_size, self.ratio
        cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return sum(probability <= self.miss_probability for probability in cdf)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    words = WordOffsets(pc.ascii_lower(texts))
    hashes = words.hashes()
    window_starts, window_hashes = words.windows(hashes, width)
    word_ends = np.cumsum(words.counts)
    sets = []
    for shingles, count, end in zip(
        np.split(window_hashes, np.searchsorted(window_starts, word_ends[:-1])),
        words.counts,
        word_ends,
    ):
        if 0 < count < width:
            shingles = mix64(
                hash_with_tags(hashes[end - count : end], np.arange(count))
            ).sum(keepdims=True)
        shingles = np.sort(shingles.view(np.int64))
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


class ShingleSetComparator:
    """Runs one-to-many Jaccard comparisons over a bounded collection of non-empty shingle sets."""

    def __init__(
        self, sets: list[np.ndarray], sketch_size: int, min_shared: int, ratio: Fraction
    ):
        self._min_shared, self._ratio = min_shared, ratio
        # Dense ranks preserve hash order and are small enough to index a lookup table.
        unique_hashes, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._sets = np.split(ranks, np.cumsum(self._sizes[:-1]))
        self._marks = np.zeros(len(unique_hashes), bool)
        self._padding = len(unique_hashes)
        self._sketches = np.full((len(sets), sketch_size), self._padding, np.int32)
        for sketch, shingles in zip(self._sketches, self._sets):
            sketch[: len(shingles)] = shingles[:sketch_size]

    def similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidate indices that pass the sketch filter and the exact Jaccard check."""
        candidates = candidates[self._may_be_similar(query, candidates)]
        self._marks[self._sets[query]] = True
        intersection = np.array(
            [np.count_nonzero(self._marks[self._sets[i]]) for i in candidates], int
        )
        self._marks[self._sets[query]] = False
        union = self._sizes[query] + self._sizes[candidates] - intersection
        return candidates[
            intersection * self._ratio.denominator >= union * self._ratio.numerator
        ]

    def _may_be_similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        sketches = self._sketches[candidates]
        k = sketches.shape[1]
        merged = np.sort(
            np.hstack(
                [sketches, np.broadcast_to(self._sketches[query], sketches.shape)]
            )
        )
        is_first = np.diff(merged, prepend=-1) != 0
        in_union_sketch = (np.cumsum(is_first, axis=1) <= k) & (merged != self._padding)
        n_shared = (in_union_sketch & ~is_first).sum(1)
        n_union = (in_union_sketch & is_first).sum(1)
        return n_shared * k >= n_union * self._min_shared

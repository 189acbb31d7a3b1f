"""Word shingles, their MinHash signatures (Broder, 1997) and their exact Jaccard similarity."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from siftline.functions.arrays import to_list_array
from siftline.llm.batches import as_lists, counts_to_offsets, owners
from siftline.llm.words import RollingHash, Words, mix64

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """MinHash near-duplicate detection with a Jaccard threshold and a maximum false negative rate.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text becomes a set of 64-bit hashes of
    its ``shingle_words``-word shingles; a shorter text is a single shingle. Two texts are near duplicates
    if the Jaccard similarity of their sets is at least ``similarity``.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            min(self.shingle_words, self.coordinates) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "shingle_words and coordinates must be positive, and similarity above 0 and up to 1"
            )
        if not self.matches_needed:
            raise ValueError("too few coordinates for this similarity and miss rate")

    @property
    def matches_needed(self) -> int:
        """The most coordinate matches that can be required while missing at most ``miss_rate`` of pairs at the threshold."""
        n, p = self.coordinates, self.similarity
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words(texts, lower=True)
        text_indices, starts, ends = words.windows(self.shingle_words, keep_short=True)
        shingles = RollingHash(words.hashes()).of(starts, ends)
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return np.split(shingles[is_first], counts_to_offsets(is_first)[bounds[1:-1]])

    def shingle_lists(self, texts: pa.Array) -> list:
        """Return the shingle sets as a single list column."""
        sets = self.shingle_sets(texts)
        return [
            as_lists(
                [len(shingle_set) for shingle_set in sets],
                np.concatenate(sets).view(np.int64),
            )
        ]

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count, shingle set digest and MinHash signature of 31-bit values."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        non_empty = np.flatnonzero(sizes)
        starts = counts_to_offsets(sizes)[non_empty]
        min_hashes = np.zeros((len(sets), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        ):
            min_hashes[non_empty, coordinate] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        digests = pa.array(
            [hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets]
        )
        return [
            sizes,
            digests,
            to_list_array((mix64(min_hashes) >> 33).astype(np.int32)),
        ]

    def connect(self, sets: list[np.ndarray]) -> np.ndarray:
        """Label each set with the smallest index in its connected component of similar sets. Meant for a few hundred sets."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        intersections = _intersection_sizes(sets)
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        is_similar = threshold.denominator * intersections >= threshold.numerator * (
            sizes[:, None] + sizes - intersections
        )
        return merge_components(
            np.arange(len(sets)), *np.nonzero(np.triu(is_similar, 1))
        )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose. Only valid off the diagonal."""
    _, element_ids, set_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = set_counts[element_ids] > 1
    rows = owners([len(shingle_set) for shingle_set in sets])[is_shared]
    columns = (np.cumsum(set_counts > 1) - 1)[element_ids[is_shared]]
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = np.count_nonzero(set_counts > 1)
    chunk_width = max(1, min(num_columns, _MATRIX_CELLS // len(sets)))
    for chunk_start in range(0, num_columns, chunk_width):
        in_chunk = (chunk_start <= columns) & (columns < chunk_start + chunk_width)
        incidence = np.zeros((len(sets), chunk_width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by each edge (union-find). ``roots`` maps each node to its component's smallest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots

"""Similarity spaces for nearest-neighbour joins. Each defines sort keys for a batch and a scorer for a block."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from siftline.functions.arrays import set_cosine, to_matrix, token_sets, normalise_rows
from siftline.functions.text import Unit

_SIGN_BITS = 32
_MINHASHES, _MINHASH_BITS = 7, 9
# Above this document frequency in a block, a column in a matrix product is cheaper than enumerating a token's pairs.
_COMMON_TOKEN_FRACTION = 1 / 16
_PAIR_BATCH_SIZE = 1 << 16
_QUANTISATION_SCALE = 2.0**26


class Comparison(NamedTuple):
    """``merit`` is a query-by-candidate ranking matrix; ``score(rows, columns)`` returns exact similarities."""

    merit: np.ndarray
    score: Callable[[np.ndarray, np.ndarray], np.ndarray]


# Compares the query points at the given indices of a block with a slice of candidates from the same block.
Scorer = Callable[[np.ndarray, slice], Comparison]


@dataclass(frozen=True)
class VectorSpace:
    """Cosine similarity of dense vectors, sorted by the signs of random projections (Charikar, 2002).

    If ``key_dimensions`` is set, only that many leading dimensions determine the sort order.
    """

    key_dimensions: int | None = None
    passes: int = 5

    def sort_keys(self, values: pa.Array, passes: int) -> np.ndarray:
        """Return one sort key per point for each pass."""
        points = to_matrix(values)[:, : self.key_dimensions]
        hyperplanes = np.random.RandomState(0).standard_normal(
            (passes, points.shape[1], _SIGN_BITS)
        )
        return np.hstack(
            [
                np.packbits(points @ planes > 0, axis=1).view(">u4")
                for planes in hyperplanes
            ]
        ).astype(np.int64)

    def scorer(self, values: pa.Array) -> Scorer:
        """Build a scorer for a block of points."""
        points = normalise_rows(to_matrix(values))

        def compare(queries: np.ndarray, candidates: slice) -> Comparison:
            left, right = points[queries], points[candidates]
            return Comparison(
                left @ right.T,
                lambda rows, columns: (left[rows] * right[columns]).sum(axis=1),
            )

        return compare


class QuantisedVectorSpace(VectorSpace):
    """Cosine similarity to six decimal places, independent of how the vectors are partitioned into blocks."""

    def scorer(self, values: pa.Array) -> Scorer:
        points = quantise_vectors(values)

        def compare(queries: np.ndarray, candidates: slice) -> Comparison:
            left, right = points[queries], points[candidates]
            return Comparison(
                merit=dequantise_cosines(left @ right.T),
                score=lambda rows, columns: dequantise_cosines(
                    (left[rows] * right[columns]).sum(axis=1)
                ),
            )

        return compare


def quantise_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale vectors to a fixed norm and round to integers, so dot products are exact in any summation order."""
    return np.rint(normalise_rows(to_matrix(vectors)) * _QUANTISATION_SCALE)


def dequantise_cosines(dot_products: np.ndarray) -> np.ndarray:
    return (dot_products / _QUANTISATION_SCALE**2).round(6)


@dataclass(frozen=True)
class TextSpace:
    """Token-set cosine similarity of normalised texts, sorted by MinHash signature (Broder, 1997)."""

    unit: Unit = "words"
    passes: int = 6

    def sort_keys(self, values: pa.Array, passes: int) -> np.ndarray:
        """Return one sort key per text for each pass."""
        sets = token_sets(values, self.unit)
        hashes = sets.hashes()
        starts = np.cumsum(sets.sizes) - sets.sizes
        multipliers = (
            np.random.RandomState(0).randint(
                0, 1 << 63, (passes, _MINHASHES), dtype=np.uint64
            )
            * 2
            + 1
        )
        keys = np.zeros((passes, len(values)), np.uint64)
        for pass_keys, pass_multipliers in zip(keys, multipliers):
            for multiplier in pass_multipliers:
                minhashes = np.minimum.reduceat(hashes * multiplier, starts)
                pass_keys[:] = (pass_keys << _MINHASH_BITS) | (
                    (minhashes >> 24) % (1 << _MINHASH_BITS)
                )
        return keys.T.astype(np.int64)

    def scorer(self, values: pa.Array) -> Scorer:
        """Build a scorer for a block of texts."""
        sets = token_sets(values, self.unit)
        counter = _TokenOverlapCounter(sets)

        def compare(queries: np.ndarray, candidates: slice) -> Comparison:
            overlap = counter.count(queries, candidates)
            left = sets.sizes[queries]
            right = sets.sizes[candidates]
            rank_scores = np.square(overlap)
            rank_scores /= right.astype(np.float32)
            return Comparison(
                rank_scores,
                lambda rows, columns: set_cosine(
                    overlap[rows, columns], left[rows], right[columns]
                ),
            )

        return compare


class _TokenOverlapCounter:
    """Counts shared tokens, using a matrix product for common tokens and an inverted index for rare ones.

    The vocabulary grows with block size but the number of common tokens does not, so the cost per pair is constant.
    """

    def __init__(self, sets: TokenSets):
        num_texts = len(sets.sizes)
        doc_freq = np.bincount(sets.codes)
        is_common = doc_freq > max(1, _COMMON_TOKEN_FRACTION * num_texts)
        common = is_common[sets.codes]
        rare = (~is_common & (doc_freq > 1))[sets.codes]
        incidence = np.zeros((is_common.sum(), num_texts), bool)
        incidence[(np.cumsum(is_common) - 1)[sets.codes[common]], sets.rows[common]] = (
            True
        )
        # Merge tokens that always co-occur, as in a fixed phrase, into one column weighted by their count.
        patterns = (
            np.packbits(incidence, axis=1).view(f"V{(num_texts + 7) // 8}").ravel()
        )
        _, unique_idx, weights = np.unique(
            patterns, return_index=True, return_counts=True
        )
        self.holds = incidence[unique_idx].T.astype(np.float32, order="C")
        self.weights = weights.astype(np.float32)
        self.tokens = sets.codes[rare] << 32
        self.counts = np.bincount(sets.rows[rare], minlength=num_texts)
        self.starts = np.cumsum(self.counts) - self.counts
        self.index = np.sort(self.tokens | sets.rows[rare])
        self.owners = self.index & 0xFFFFFFFF

    def count(self, queries: np.ndarray, candidates: slice) -> np.ndarray:
        overlap = (self.holds[queries] * self.weights) @ self.holds[candidates].T
        tokens = self.tokens[_concat_ranges(self.starts[queries], self.counts[queries])]
        starts = np.searchsorted(self.index, tokens | candidates.start)
        hit_counts = np.searchsorted(self.index, tokens | candidates.stop) - starts
        offsets = np.repeat(
            np.arange(len(queries)) * overlap.shape[1] - candidates.start,
            self.counts[queries],
        )
        batch_bounds = (
            np.flatnonzero(np.diff(np.cumsum(hit_counts) // _PAIR_BATCH_SIZE)) + 1
        )
        for batch in map(slice, [0, *batch_bounds], [*batch_bounds, len(hit_counts)]):
            flat_idx = (
                np.repeat(offsets[batch], hit_counts[batch])
                + self.owners[_concat_ranges(starts[batch], hit_counts[batch])]
            )
            np.add.at(overlap.reshape(-1), flat_idx, np.float32(1))
        return overlap


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


Space = VectorSpace | TextSpace

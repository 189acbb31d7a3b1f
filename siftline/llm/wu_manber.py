"""Multi-pattern search for word sequences, skipping positions where no match can end (Wu and Manber, 1994)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from siftline.llm.batches import index_pairs
from siftline.llm.words import GOLDEN, Words

_LANE_WORDS = 128


class PatternSet:
    """A set of word sequences from ``source``, each defined by its start index and length.

    The shortest pattern limits the maximum shift, so patterns of very different lengths use
    separate search tables.
    """

    def __init__(self, source: Words, starts: np.ndarray, lengths: np.ndarray):
        self._source = source
        self._starts = starts
        self.lengths = lengths
        hashes = source.hashes()
        length_buckets = np.frexp(lengths)[1]
        groups = (
            np.flatnonzero(length_buckets == bucket)
            for bucket in np.unique(length_buckets)
        )
        self._tables = [
            _SearchTables(hashes, starts[indices], indices, int(lengths[indices].min()))
            for indices in groups
        ]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return (start index, pattern index) for every match within a single text, including overlapping matches."""
        hashes = words.hashes()
        matches = [np.zeros((2, 0), np.int64)]
        for tables in self._tables:
            matches += [
                self._confirmed(words, *candidates)
                for candidates in tables.candidates(hashes)
            ]
        return tuple(np.hstack(matches))

    def _confirmed(
        self, words: Words, starts: np.ndarray, patterns: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that fit within their text and match their pattern byte for byte."""
        lengths = self.lengths[patterns]
        is_match = (
            starts + lengths
            <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
        )
        for offset in range(lengths.max(initial=0)):
            active = np.flatnonzero(is_match & (offset < lengths))
            expected = self._source.spellings(self._starts[patterns[active]] + offset)
            is_match[active] = pc.equal(
                words.spellings(starts[active] + offset), expected
            ).to_numpy(zero_copy_only=False)
        return np.stack([starts[is_match], patterns[is_match]])


class _SearchTables:
    """The shift table and suffix buckets for the first ``span`` words of each pattern in a group."""

    def __init__(
        self, hashes: np.ndarray, starts: np.ndarray, patterns: np.ndarray, span: int
    ):
        self._span = span
        self._block = min(3, (span + 2) // 2)
        self._spare_bits = 64 - min(24, len(starts).bit_length() + 8)
        max_shift = min(span - self._block + 1, 255)
        self._shifts = np.full(1 << 64 - self._spare_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[
                self._block_hashes(hashes, starts + span - 1 - shift)
                >> self._spare_bits
            ] = shift
        keys = self._bucket_keys(hashes, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = patterns[order]

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (start index, pattern index) for zero-shift positions matching a pattern's suffix and prefix hashes."""
        starts = self._stops(hashes) - (self._span - 1)
        keys = self._bucket_keys(hashes, starts)
        low = np.searchsorted(self._keys, keys)
        high = np.searchsorted(self._keys, keys, "right")
        return (
            (starts[hits], self._patterns[entries])
            for hits, entries in index_pairs(low, high - low)
        )

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the word positions with a shift of 0. The scan is vectorised over lanes, with one cursor per lane."""
        cursors = np.arange(self._span - 1, len(hashes), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(hashes))
        hits = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._block_hashes(hashes, cursors) >> self._spare_bits
            ]
            hits.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(hits)

    def _block_hashes(self, hashes: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
        combined = hashes[last_indices]
        for offset in range(1, self._block):
            combined = combined * GOLDEN + hashes[last_indices - offset]
        return combined

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (bucket id) into the high bits and the prefix hash (sort key) into the low bits."""
        suffix, prefix = (
            self._block_hashes(hashes, starts + end - 1)
            for end in (self._span, self._block)
        )
        return suffix >> 32 << 32 | prefix >> 32

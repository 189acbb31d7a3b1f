"""Sample anchor positions so that equal windows select the same anchor (mod-sampling; Groot Koerkamp and Pibiri, 2024)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftline.llm.batches import from_binary_array, counts_to_offsets
from siftline.llm.words import GOLDEN

TRAIL_CHARS, TRAIL_BITS = 10, 3
_RANK_BITS = 14
# Every line gets the same padding, so reads past its end do not depend on the next line.
_PADDING = "\n" * 2 * TRAIL_CHARS


class AnchoredLines:
    """Padded, concatenated lines, with each character represented by its last UTF-8 byte.

    ``starts`` holds the offset of each line. ``trails`` holds a fingerprint for each position, made of
    three bits from each of the ten characters starting there.
    """

    def __init__(self, lines: pa.Array):
        padded = pc.binary_join_element_wise(
            pa.concat_arrays([lines.cast(pa.string()), pa.array([""])]), _PADDING, ""
        )
        sizes, encoded = from_binary_array(padded, np.uint8)
        is_last_byte = np.append(encoded[1:] & 0xC0 != 0x80, True)
        offsets = counts_to_offsets(sizes[:-1])
        self.starts = offsets - np.searchsorted(np.flatnonzero(~is_last_byte), offsets)
        self.lengths = np.diff(self.starts) - len(_PADDING)
        char_bytes = encoded[is_last_byte]
        self._fours = np.ndarray(
            len(char_bytes) - 3, "<u4", char_bytes, strides=(1,)
        ).copy()
        self._anchors: dict[int, np.ndarray] = {}
        self.trails = (
            (char_bytes ^ char_bytes >> TRAIL_BITS) & (1 << TRAIL_BITS) - 1
        ).astype(np.uint32)
        for step in (1, 2, 4, 8):
            self.trails[:-step] |= self.trails[step:] << TRAIL_BITS * step

    def anchors(self, stride: int) -> np.ndarray:
        """Return the anchor position of the window starting at each position.

        Of the window's first ``stride`` positions, the anchor is the one congruent modulo ``stride`` to the
        position of its minimum-hash 4-gram. The minimum is taken over the first ``2 * stride`` 4-grams, so
        a window must contain that many unless the stride is one.
        """
        if stride not in self._anchors:
            bits = len(self._fours).bit_length()
            positions = np.arange(
                len(self._fours),
                dtype=np.uint32 if bits + _RANK_BITS <= 32 else np.int64,
            )
            minima = (self._fours * 0x9E3779B1 >> 32 - _RANK_BITS).astype(
                positions.dtype, copy=False
            ) << bits | positions
            covered = 1
            while step := min(covered, 2 * stride - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            minima &= (1 << bits) - 1
            self._anchors[stride] = (
                minima - (minima - positions[: len(minima)]) // stride * stride
            )
        return self._anchors[stride]

    def distinct_anchors(
        self, stride: int, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (counts, positions) of the distinct anchors in each line's first ``window_counts`` windows."""
        anchors = self.anchors(stride)[: self.starts[-1]]
        is_new = np.append(True, anchors[1:] != anchors[:-1])
        is_new[self.starts[:-1]] = True
        span_lengths = np.stack(
            [window_counts, np.diff(self.starts) - window_counts], axis=1
        ).ravel()
        is_new &= np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
        window_starts = np.flatnonzero(is_new)
        return np.diff(np.searchsorted(window_starts, self.starts)), anchors.take(
            window_starts
        ).astype(np.int64)

    def hashes(
        self, positions: np.ndarray, width: int, seeds: np.ndarray
    ) -> np.ndarray:
        """Return a seeded 64-bit hash of the ``width`` characters starting at each position."""
        hashes = seeds.view(np.uint64) * GOLDEN
        for offset in range(0, width, 4):
            hashes += (
                self._fours[offset:].take(positions)
                & (1 << 8 * min(4, width - offset)) - 1
            )
            hashes *= GOLDEN
            hashes ^= hashes >> 29
        return hashes

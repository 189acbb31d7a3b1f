"""Split batches of texts into words, and hash words and n-grams deterministically across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftline.llm.batches import (
    from_binary_array,
    counts_to_offsets,
    owners,
    concat_ranges,
)

# Lookup tables marking which bytes belong to a word. All non-ASCII characters are word characters.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The odd constants of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ values >> 30) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


class Words:
    """The words in a batch of texts, indexed across the whole batch. Null texts have no words.

    ``data`` holds the UTF-8 texts, each prefixed with a space, and ``sizes`` their byte lengths including it.
    ``starts`` and ``ends`` are the words' byte offsets in ``data``. Text ``i`` has ``counts[i]`` words,
    starting at word index ``offsets[i]``.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_WHITESPACE, lower: bool = False
    ):
        texts = texts.cast(pa.string()).fill_null("")
        self.sizes, data = from_binary_array(
            pc.binary_join_element_wise("", texts, " "), np.uint8
        )
        raw = data.tobytes() + b" " * 8
        self._raw = raw.lower() if lower else raw
        self.data = np.frombuffer(self._raw, np.uint8, len(data))
        is_word_byte = np.frombuffer(self._raw.translate(alphabet), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = (
            np.searchsorted(self._edges, counts_to_offsets(self.sizes), "right") // 2
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return owners(self.counts)

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        boundaries = self._edges if len(self) else np.zeros(1, np.int64)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self._raw)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        blocks = np.ndarray(len(self._raw) - 7, "<u8", self._raw, strides=(1,))
        lengths = self.ends - self.starts

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN
            )

        hashes = hash_blocks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, start, end) for every sliding window of ``width`` words within a text.

        With ``keep_short``, a shorter text with at least one word produces a single window.
        """
        counts = np.maximum(self.counts - width + 1, (self.counts > 0) & keep_short)
        starts = concat_ranges(self.offsets[:-1], counts)
        return (
            owners(counts),
            starts,
            starts + np.repeat(np.minimum(self.counts, width), counts),
        )


class RollingHash:
    """Computes the polynomial hash of any contiguous range of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), GOLDEN))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(int(GOLDEN), -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

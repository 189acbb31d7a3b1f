"""Recompression (Jeż, 2015): locally consistent parsing of a word sequence.

Each level replaces runs of one symbol, and pairs of symbols, with new symbols. A new symbol is identified
by a hash of what it replaces, so all tasks agree on symbols without a shared dictionary. Whether it is
created depends only on a few neighbouring words, called its context. Two occurrences of a substring
therefore have the same interior symbols: those whose context lies inside the substring.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from siftline.llm.batches import counts_to_offsets, find_runs
from siftline.llm.words import GOLDEN, RollingHash, mix64


class Symbols(NamedTuple):
    """A sequence of symbol hashes and the word range of each one's context. Starts and ends are both ascending."""

    names: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


class WindowRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: anchor hash, hash of the covered words, first window and count."""

    anchors: np.ndarray
    names: np.ndarray
    first_windows: np.ndarray
    counts: np.ndarray


def max_level_for_width(width: int) -> int:
    """Return the highest level whose contexts span about half a window. By level, they average 4, 9, 16, 26... words."""
    return max(1, int(math.log((width + 11) / 12.4, 1.5)))


def recompress(word_hashes: np.ndarray, levels: int) -> Symbols:
    """Return the top-level symbols of a sequence of word hashes, which must not be empty."""
    symbols = Symbols(
        word_hashes, np.arange(len(word_hashes)), np.arange(1, len(word_hashes) + 1)
    )
    for _ in range(levels):
        symbols = _build_next_level(symbols, len(word_hashes))
    return symbols


def _build_next_level(symbols: Symbols, num_words: int) -> Symbols:
    """Merge each run of equal symbols, and each other adjacent pair whose hash is a strict local minimum."""
    hashes = symbols.names
    in_run = hashes[:-1] == hashes[1:]
    pair_hashes = np.pad(
        np.where(in_run, 0, mix64(hashes[:-1] * GOLDEN + hashes[1:]) | 1), 1
    )
    in_pair = (pair_hashes[1:-1] < pair_hashes[:-2]) & (
        pair_hashes[1:-1] < pair_hashes[2:]
    )
    first = np.flatnonzero(np.concatenate([[True], ~(in_run | in_pair)]))
    counts = np.diff(first, append=len(hashes))
    last = first + counts - 1
    is_singleton = counts == 1
    merged_hashes = mix64(
        (hashes[first] * GOLDEN + hashes[last]) * GOLDEN + counts.view(np.uint64)
    )

    # A symbol stays unmerged when its lower-hash pair is beaten by the next pair outward, so its context grows on that side.
    extends_left = pair_hashes[first] < pair_hashes[first + 1]
    starts = np.concatenate([[-1, -1], symbols.context_starts])[
        first + 1 - (is_singleton & extends_left)
    ]
    ends = np.concatenate([symbols.context_ends, [num_words + 1] * 2])[
        last + 1 + (is_singleton & ~extends_left)
    ]
    return Symbols(np.where(is_singleton, hashes[first], merged_hashes), starts, ends)


def group_windows_by_anchor(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> WindowRuns:
    """Group the windows of ``width`` words at ``starts`` by anchor. Identical windows have the same anchor.

    A window's anchor is its top-level interior symbol with the smallest hash, combined with its context's hash.
    A window with no interior symbol, such as one inside a long run, uses its own hash as the anchor.
    """
    if not len(starts):
        return WindowRuns(word_hashes[:0], word_hashes[:0], starts, starts)
    symbols = recompress(word_hashes, max_level_for_width(width))
    interior_starts = counts_to_offsets(
        np.bincount(symbols.context_starts + 1, minlength=len(word_hashes) + 1)
    )[starts + 1]
    interior_ends = counts_to_offsets(
        np.bincount(symbols.context_ends, minlength=len(word_hashes) + 1)
    )[starts + width + 1]
    has_interior = interior_starts < interior_ends
    anchor_indices = -1 - starts
    anchor_indices[has_interior] = _range_argmin(
        symbols.names, interior_starts[has_interior], interior_ends[has_interior]
    )

    first_windows, counts = find_runs(anchor_indices)
    rolling_hash = RollingHash(word_hashes)
    symbol_indices = anchor_indices[first_windows][has_interior[first_windows]]
    run_hashes = rolling_hash.of(
        starts[first_windows], starts[first_windows] + counts + width - 1
    )
    anchors = run_hashes.copy()
    context_hashes = rolling_hash.of(
        symbols.context_starts[symbol_indices], symbols.context_ends[symbol_indices]
    )
    anchors[has_interior[first_windows]] = (
        symbols.names[symbol_indices] + context_hashes
    )
    return WindowRuns(anchors, run_hashes, first_windows, counts)


def _range_argmin(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the minimum hash in each range, using a sparse table. Ties go to the first index."""
    level = np.frexp(ends - starts)[1].astype(np.int64) - 1
    sparse_table = np.tile(
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64),
        (level.max(initial=0) + 1, 1),
    )
    for row in range(1, len(sparse_table)):
        half = 1 << row - 1
        np.minimum(
            sparse_table[row - 1, :-half],
            sparse_table[row - 1, half:],
            out=sparse_table[row, :-half],
        )
    flat = sparse_table.ravel()
    row_offsets = level * len(hashes)
    return (
        np.minimum(flat[row_offsets + starts], flat[row_offsets + ends - (1 << level)])
        & 0xFFFFFFFF
    ).view(np.int64)

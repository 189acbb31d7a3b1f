"""Check whether the edit distance between strings is within a threshold.

Single pairs use a banded bit-parallel algorithm (Hyyrö, 2003). Batches of pairs use diagonal transition,
which tracks the furthest row reachable on each diagonal for each number of edits (Ukkonen, 1985).
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np

from siftline.llm.batches import counts_to_offsets, slice_by_weight

_DIAGONAL_BATCH_SIZE = 1 << 15


def within_edits(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``limit``.

    Only the ``2 * limit + 1`` diagonals around the main one can affect the result. Their cells in one column
    of the distance matrix are encoded as two bit vectors: the positive and negative vertical deltas.
    """
    for _ in ("head", "tail"):
        prefix_length = len(commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    short, long = sorted((first, second), key=len)
    if len(long) <= limit:
        return True
    distance = len(long) - len(short)
    if distance > limit:
        return False
    band_mask = (2 << 2 * limit) - 1
    bottom_row_bit = 1 << 2 * limit
    target_diagonal_bit = 1 << limit - distance
    vertical_neg = (1 << limit) - 1
    vertical_pos = band_mask ^ vertical_neg
    # For each character of the shorter string: the column where it last entered the band, and its match mask there.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, column: int) -> int:
        last_column, mask = match_masks.get(character, (column, 0))
        return mask >> column - last_column

    for column in range(-limit, len(long)):
        if column + limit < len(short):
            match_masks[short[column + limit]] = (
                column,
                get_match_mask(short[column + limit], column) | bottom_row_bit,
            )
        if column < 0:
            continue
        matches = get_match_mask(long[column], column)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & target_diagonal_bit
        if distance > limit:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


class ByteHashedLines:
    """Lines with each character hashed to one byte. Collisions can reduce an edit distance but never increase it.

    ``eights`` holds the eight bytes starting at each position, and ``starts`` the offset of each line.
    ``verbatim`` marks the lines that hashing leaves unchanged.
    """

    def __init__(self, lines: list[str]):
        self.lengths = np.array([len(line) for line in lines], np.int64)
        self.starts = counts_to_offsets(self.lengths)
        code_points = np.frombuffer(
            "".join([*lines, " " * 8]).encode("utf-32-le"), np.uint32
        )
        self.verbatim = (
            np.diff(np.searchsorted(np.flatnonzero(code_points > 255), self.starts))
            == 0
        )
        char_bytes = (code_points ^ code_points >> 8).astype(np.uint8)
        self.eights = np.ndarray(
            len(char_bytes) - 7, "<u8", char_bytes, strides=(1,)
        ).copy()

    def within_edits(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return, for each pair of line indices, whether the hashed lines are within its edit distance limit."""
        short = np.where(self.lengths[first] <= self.lengths[second], first, second)
        long = first + second - short
        within_limit = np.zeros(len(first), bool)
        length_diffs = self.lengths[long] - self.lengths[short]
        # A batch evaluates every diagonal that any of its pairs needs, so group pairs that need similar diagonals.
        order = np.flatnonzero(length_diffs <= limits)
        order = order[np.lexsort([length_diffs[order], limits[order] >> 2])]
        for pairs in (
            order[chunk]
            for chunk in slice_by_weight(limits[order] + 1, _DIAGONAL_BATCH_SIZE)
        ):
            within_limit[pairs] = self._reach_the_end(
                short[pairs], long[pairs], limits[pairs]
            )
        return within_limit

    def _reach_the_end(
        self, short: np.ndarray, long: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        within_limit, pairs = np.zeros(len(short), bool), np.arange(len(short))
        length_diffs = self.lengths[long] - self.lengths[short]
        wavefront = np.zeros((1, len(short)), np.int64)
        min_diagonal = 0
        edits = 0
        while True:
            diagonals = np.arange(min_diagonal, min_diagonal + len(wavefront))[:, None]
            ends = np.minimum(self.lengths[short], self.lengths[long] - diagonals)
            wavefront = np.minimum(wavefront, ends)
            positions = (
                self.starts[short] + wavefront,
                self.starts[long] + diagonals + wavefront,
            )
            wavefront += self._agreeing(*positions, ends - wavefront)
            target_diagonal_rows = wavefront[
                np.minimum(length_diffs - min_diagonal, len(wavefront) - 1),
                np.arange(len(pairs)),
            ]
            within_limit[pairs] = done = (length_diffs <= edits) & (
                target_diagonal_rows == self.lengths[short]
            )
            if not (active := ~done & (limits > edits)).any():
                return within_limit
            if not active.all():
                pairs, short, long, limits, length_diffs = (
                    array[active]
                    for array in (pairs, short, long, limits, length_diffs)
                )
                wavefront = wavefront[:, active]
            next_wavefront = np.zeros((len(wavefront) + 2, len(pairs)), np.int64)
            next_wavefront[2:] = wavefront
            wavefront += 1
            np.maximum(next_wavefront[1:-1], wavefront, out=next_wavefront[1:-1])
            np.maximum(next_wavefront[:-2], wavefront, out=next_wavefront[:-2])
            edits += 1
            low = max(min_diagonal - 1, int((length_diffs - limits).min()) + edits)
            high = int((length_diffs + limits).max()) - edits
            wavefront = next_wavefront[low - min_diagonal + 1 : high - min_diagonal + 2]
            min_diagonal = low

    def _agreeing(
        self, first: np.ndarray, second: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length in bytes at each pair of positions, capped at ``max_lengths``."""

        def count_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            diff_bits = self.eights.take(left, mode="clip") ^ self.eights.take(
                right, mode="clip"
            )
            return np.bitwise_count(~diff_bits & diff_bits - 1) >> 3

        first = first.ravel()
        second = second.ravel()
        flat_max_lengths = max_lengths.ravel()
        counts = count_prefix_bytes(first, second).astype(np.int64)
        active = np.flatnonzero(counts == 8)
        n_compared = 8
        while len(active := active[flat_max_lengths[active] > n_compared]):
            offsets = np.arange(n_compared, 4 * n_compared, 8)
            block_matches = count_prefix_bytes(
                first[active, None] + offsets, second[active, None] + offsets
            )
            n_full_blocks = np.cumprod(block_matches[:, :-1] == 8, axis=1).sum(axis=1)
            counts[active] += (
                8 * n_full_blocks + block_matches[np.arange(len(active)), n_full_blocks]
            )
            active = active[counts[active] == 4 * n_compared]
            n_compared = 4 * n_compared
        return np.minimum(counts, flat_max_lengths).reshape(max_lengths.shape)

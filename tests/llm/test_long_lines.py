"""Tests for the long-line segment index. All lines and edits are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from siftline.llm import long_lines
from siftline.llm.long_lines import EditTolerance
from tests.llm.support import apply_random_edits, random_text


def pack_entries(lines: list[str], tolerance: EditTolerance) -> pa.Table:
    table = pa.table(
        {
            "node": range(len(lines)),
            "chars": [len(line) for line in lines],
            "line": lines,
        }
    )
    length_classes = list(tolerance.classes(max(map(len, lines))))
    return pa.Table.from_batches(
        long_lines._packed_entries(
            iter(table.to_batches()), tolerance, length_classes, 4, 0, 1
        )
    )


def buckets(lines: list[str], tolerance: EditTolerance) -> dict[int, set[int]]:
    buckets_by_node = defaultdict(set)
    for batch in long_lines._find_candidate_buckets(
        iter(pack_entries(lines, tolerance).sort_by("cell").to_batches()), tolerance.far
    ):
        for row in batch.to_pylist():
            buckets_by_node[row["node"]].add(row["bucket"])
    return buckets_by_node


def test_paragraph_index_uses_under_three_bytes_per_character():
    rng = random.Random(0)
    lines = [random_text(rng, rng.randint(80, 150)) for _ in range(300)]
    assert pack_entries(lines, EditTolerance(2, 20)).nbytes < 3 * sum(map(len, lines))


def test_paragraphs_sharing_only_one_segment_rarely_become_candidates():
    rng, lines = random.Random(1), []
    for _ in range(200):
        prefix = random_text(rng, 9)[:19]
        lines += [(prefix + random_text(rng, 120))[:500] for _ in range(2)]
    assert len(buckets(lines, EditTolerance(2, 20))) < 10


@pytest.mark.parametrize(
    "edits, chars_per_edit",
    [(2, 20), (0, 20), (3, 20), (0, 3), (1, 4), (2, 7), (2, 50)],
)
def test_near_duplicates_share_bucket_regardless_of_edit_positions(
    edits, chars_per_edit
):
    rng = random.Random(2)
    tolerance = EditTolerance(edits, chars_per_edit)
    pairs = []
    for length in [
        *(
            tolerance.grows_from + rng.randrange(length_span)
            for length_span in [60, 600] * 1500
        ),
        300_000,
    ]:
        line, limit = (
            "".join(rng.choices("abcdefghijklm é中🙂", k=length)),
            length // chars_per_edit,
        )
        # Worst case: one edit in every segment but one leaves only a single segment intact.
        width = rng.choice(
            [length // (limit + 1), [*tolerance.classes(length)][-1].segment]
        )
        intact_segment = rng.choice([0, limit, rng.randint(0, limit)])
        edit_types = rng.choice([[0], [1], [0, 1, 2], [0, 2]])
        edited_chars = list(line)
        for pos in (
            i * width + rng.randrange(width)
            for i in range(limit + 1)
            if i != intact_segment
        ):
            edited_chars[pos] = ["", "#", f"#{line[pos]}"][rng.choice(edit_types)]
        pairs.append(
            (
                line,
                "".join(
                    apply_random_edits(rng, line, limit, "#")
                    if length % 7 == 0
                    else edited_chars
                ),
            )
        )
    buckets_by_node = buckets(
        [line for side in zip(*pairs, strict=True) for line in side], tolerance
    )
    assert [
        pair
        for i, pair in enumerate(pairs)
        if not buckets_by_node[i] & buckets_by_node[len(pairs) + i]
    ] == []

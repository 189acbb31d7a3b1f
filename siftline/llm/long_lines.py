"""Segment index for an edit-distance join whose threshold grows with line length.

The longer line of a pair is split into k + 1 segments, where k is its edit threshold. The last segment
``i`` preceded by ``i`` edits appears unchanged in the shorter line, and the next segment has at most one edit.
A candidate pair must therefore share both a segment and one of the two context substrings that follow it:
the near context, or the far context shifted by up to one character. In a large corpus, unrelated lines
often share a segment but rarely share its context too.

Each segment-length window selects a content-defined anchor, so identical windows select the same anchor
and there are no false negatives. A line probes with the substrings at all of its anchors. A segment is indexed
by the substring at its anchor, under each length class it could match and each position range (zone) it
could shift to. This produces about one key per four characters, so keys are shuffled as packed arrays
instead of rows, a few length classes at a time. Each pass keeps only the candidates that pass the filter in
:mod:`siftline.llm.sketches`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siftline.llm.anchors import TRAIL_BITS, TRAIL_CHARS, AnchoredLines
from siftline.llm.batches import (
    to_binary_array,
    from_binary_array,
    owners,
    slice_by_weight,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)
from siftline.llm.sketches import filter_candidates_by_sketch
from siftline.session import get_parallelism

# An entry is three 32-bit words: a key, a tag, and a fingerprint (trail) of the far context plus a character each side.
# Tag layout, from high to low bits: near-context hash, two role flags (probe, segment), low bits of the node id.
_ENTRY = ["keys", "tags", "trails"]
_NODE_BITS = 16
_SEGMENT = 1 << _NODE_BITS
_PROBE = 2 << _NODE_BITS
_NEAR_SHIFT = _NODE_BITS + 2
_PASSES, _LEAST_PASS_CHARS = 8, 1 << 26
_HASHED_CHARS = 1 << 17
_PACKED_CHARS = 1 << 22
_CELL_CHARS = 1 << 20
_MIN_CELL_BITS = 8
_CHARS_PER_TASK = 1 << 24
# At this combined key and near-context width, chance matches are rare. Any extra segment width increases the stride.
_TELLING_WIDTH, _LONGEST_STRIDE = 21, 8


class LengthClass(NamedTuple):
    """Probe substring parameters for lines of ``shortest`` to ``longest`` characters."""

    shortest: int
    longest: int
    segment: int
    stride: int
    near: int
    zone: int


@dataclass(frozen=True)
class EditTolerance:
    """Edit-distance threshold: the larger of ``edits`` and one edit per ``chars_per_edit`` of the longer line."""

    edits: int
    chars_per_edit: int

    def limit(self, chars: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.edits, chars // self.chars_per_edit)

    @property
    def grows_from(self) -> int:
        """The minimum line length at which the threshold exceeds ``edits``."""
        return (self.edits + 1) * self.chars_per_edit

    @property
    def far(self) -> int:
        """The far-context length: half of the shortest segment, capped at what fits in a trail."""
        return min(TRAIL_CHARS - 2, (self.grows_from // (self.edits + 2) + 1) // 2)

    def reach(self, chars: int) -> int:
        """Return an upper bound on the length of any near-duplicate of a line with ``chars`` characters."""
        return chars + max(self.edits, chars // (self.chars_per_edit - 1))

    def classes(self, max_line_length: int) -> Iterator[LengthClass]:
        """Yield the length classes of all lines that could match a line of at least ``grows_from`` characters."""
        shortest = self.grows_from - self.edits - 1
        while shortest <= max_line_length:
            longest = shortest + shortest // 4
            edits = max(shortest, self.grows_from) // self.chars_per_edit
            segment_width = edits * self.chars_per_edit // (edits + 1)
            near_width = min(max(0, segment_width - self.far - 1), TRAIL_CHARS)
            stride = min(
                max(1, segment_width + near_width - _TELLING_WIDTH + 1), _LONGEST_STRIDE
            )
            yield LengthClass(
                shortest, longest, segment_width, stride, near_width, 2 * edits
            )
            shortest = longest + 1


def segment_buckets(
    lines: DataFrame, tolerance: EditTolerance, wave_bytes: int
) -> DataFrame | None:
    """Return candidate buckets as (bucket, node, keys), or None if no line has at least ``grows_from`` characters.

    Near-duplicates share a bucket if the longer line reaches that length. ``lines`` must have ``line``, its
    length ``chars``, and a ``node`` id that increases within each partition. Keys with the same minimum node
    form one bucket, and ``keys`` counts a line's keys in it. Sketches are shuffled about ``wave_bytes`` at a time.
    """
    lengths, char_totals = (
        column.to_numpy()
        for column in lines.groupBy("chars").sum("chars").toArrow().columns
    )
    if (max_line_length := int(lengths.max(initial=0))) < tolerance.grows_from:
        return None
    classes = list(tolerance.classes(max_line_length))
    bucket_dfs = []
    # Weight classes with shorter strides more heavily, since they produce more keys per character.
    weights = np.array(
        [
            char_totals[
                (lengths >= length_class.shortest) & (lengths <= length_class.longest)
            ].sum()
            for length_class in classes
        ]
    )
    weights = (
        weights
        * (2 * _LONGEST_STRIDE + 1)
        // [2 * length_class.stride + 1 for length_class in classes]
    )
    chars_per_pass = max(_LEAST_PASS_CHARS, int(weights.sum()) // _PASSES + 1)
    parallelism = get_parallelism(lines.sparkSession)
    for chunk in slice_by_weight(weights, chars_per_pass):
        pass_classes = classes[chunk]
        chars = int(weights[chunk].sum())
        max_match_length = min(
            max_line_length, tolerance.reach(pass_classes[-1].longest)
        )
        num_tasks = parallelism * (1 + chars // (parallelism * _CHARS_PER_TASK))
        pass_lines = lines.filter(
            col("chars").between(pass_classes[0].shortest, max_match_length)
        ).select("node", "chars", "line")
        pass_lines = pass_lines.coalesce(num_tasks)
        cell_bits = max(_MIN_CELL_BITS, (chars // _CELL_CHARS).bit_length())
        # If line lengths are skewed, as in wrapped text, shard the dominant class's keys across several passes.
        num_shards = 1 + chars // (3 * chars_per_pass)
        for shard in range(num_shards):
            pack = partial(
                _packed_entries,
                tolerance=tolerance,
                classes=pass_classes,
                cell_bits=cell_bits,
                share=shard,
                shares=num_shards,
            )
            packed = pass_lines.mapInArrow(
                pack,
                "cell BIGINT, base BIGINT, keys BINARY, tags BINARY, trails BINARY",
            )
            cells = packed.repartition(num_tasks, "cell").sortWithinPartitions("cell")
            candidates = cells.mapInArrow(
                partial(_find_candidate_buckets, far=tolerance.far),
                "bucket BIGINT, node BIGINT",
            )
            members = candidates.groupBy("bucket", "node").agg(
                F.count("*").alias("keys")
            )
            bucket_dfs.append(
                filter_candidates_by_sketch(
                    members,
                    pass_lines,
                    tolerance.limit,
                    max_match_length,
                    num_tasks,
                    wave_bytes,
                )
            )
    return reduce(DataFrame.union, bucket_dfs)


def _packed_entries(
    batches: Iterator[pa.RecordBatch],
    tolerance: EditTolerance,
    classes: list[LengthClass],
    cell_bits: int,
    share: int,
    shares: int,
) -> Iterator[pa.RecordBatch]:
    """Yield packed entries for key shard ``share``, grouped by ``cell`` (hash partition) and ``base`` (node high bits)."""
    for batch in batches:
        bases = batch["node"].to_numpy() >> _NODE_BITS << _NODE_BITS
        for start, count in zip(*find_runs(bases), strict=True):
            run = batch.slice(start, count)
            for lines in (
                run[chunk]
                for chunk in slice_by_weight(run["chars"].to_numpy(), _PACKED_CHARS)
            ):
                sub_batches = (
                    lines[chunk]
                    for chunk in slice_by_weight(
                        lines["chars"].to_numpy(), _HASHED_CHARS
                    )
                )
                entry_chunks = [
                    entries
                    for sub_batch in sub_batches
                    for entries in _build_segment_entries(sub_batch, tolerance, classes)
                ]
                if entry_chunks:
                    cells, entries = _group_by_cell(
                        cell_bits, *map(np.concatenate, zip(*entry_chunks, strict=True))
                    )
                    columns = [cells, np.full(len(cells), bases[start]), *entries]
                    packed = pa.record_batch(columns, ["cell", "base", *_ENTRY])
                    yield (
                        packed.filter(pa.array(cells % shares == share))
                        if shares > 1
                        else packed
                    )


def _group_by_cell(
    cell_bits: int, partition_hashes: np.ndarray, *entries: np.ndarray
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return the distinct cells and their packed entries. A narrow dtype lets the cells sort in linear time."""
    cells = (partition_hashes >> 32 - cell_bits).astype(
        np.min_scalar_type((1 << cell_bits) - 1)
    )
    order = np.argsort(cells, kind="stable")
    starts, counts = find_runs(cells.take(order))
    return cells[order[starts]].astype(np.int64), [
        to_binary_array(counts, column.take(order)) for column in entries
    ]


def _build_segment_entries(
    lines: pa.RecordBatch, tolerance: EditTolerance, classes: list[LengthClass]
) -> Iterator[list[np.ndarray]]:
    """For each length class, yield probe entries for its lines and segment entries for lines that could match them.

    Each item is [partition hashes, keys, tags, trails]. The partition hash is an extra key word that selects the cell.
    """
    anchored = AnchoredLines(lines["line"])
    chars = anchored.lengths
    limits = tolerance.limit(anchored.lengths)
    nodes = (lines["node"].to_numpy() & (1 << _NODE_BITS) - 1).astype(np.uint32)

    def build_entries(
        length_class: LengthClass,
        positions: np.ndarray,
        zones: np.ndarray,
        tags: np.ndarray,
    ) -> list[np.ndarray]:
        width = length_class.segment - length_class.stride + 1
        keys = anchored.hashes(positions, width, zones + (length_class.shortest << 32))
        near_hashes = (
            anchored.trails[width:].take(positions)
            & (1 << TRAIL_BITS * length_class.near) - 1
        ) * 0x9E3779B1
        far_trails = anchored.trails[width + length_class.near - 1 :].take(positions)
        return [
            (keys >> 32).astype(np.uint32),
            keys.astype(np.uint32),
            near_hashes >> _NEAR_SHIFT << _NEAR_SHIFT | tags,
            far_trails,
        ]

    for length_class in classes:
        in_range = (chars >= length_class.shortest) & (
            chars - limits <= length_class.longest
        )
        if not in_range.any():
            continue
        in_class = in_range & (chars <= length_class.longest)
        anchors = anchored.anchors(length_class.stride)
        counts = (limits + 1) * (in_range & (chars >= tolerance.grows_from))
        line_idx = owners(counts)
        segment_no = concat_ranges(np.zeros_like(counts), counts)
        positions = anchors.take(
            anchored.starts[line_idx] + segment_no * length_class.segment
        ).astype(np.int64)
        offsets = positions - anchored.starts[line_idx]
        # In a line of equal or shorter length, each shift to the right costs one insertion and one deletion.
        first_zone = (offsets - segment_no) // length_class.zone
        last_zone = (
            offsets + np.minimum(segment_no, limits[line_idx] // 2)
        ) // length_class.zone
        segment_idx, zones = owners(last_zone - first_zone + 1), concat_ranges(
            first_zone, last_zone - first_zone + 1
        )
        # In its line's own length class and zone, a segment reuses the probe entry.
        segment_only = np.flatnonzero(
            zones
            != np.where(in_class[line_idx], offsets // length_class.zone, -1)[
                segment_idx
            ]
        )
        yield build_entries(
            length_class,
            positions[segment_idx[segment_only]],
            zones[segment_only],
            nodes[line_idx[segment_idx[segment_only]]] | _SEGMENT,
        )

        if in_class.any():
            is_segment = np.zeros(len(anchors), bool)
            is_segment[positions] = True
            counts, positions = anchored.distinct_anchors(
                length_class.stride,
                np.maximum(0, chars - length_class.segment + 1) * in_class,
            )
            tags = np.repeat(nodes | _PROBE, counts) | is_segment.take(
                positions
            ) * np.uint32(_SEGMENT)
            yield build_entries(
                length_class,
                positions,
                (positions - np.repeat(anchored.starts[:-1], counts))
                // length_class.zone,
                tags,
            )


def _find_candidate_buckets(
    batches: Iterator[pa.RecordBatch], far: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        for start, count in zip(*find_runs(batch["cell"].to_numpy()), strict=True):
            yield _find_cell_buckets(batch.slice(start, count), far)


def _find_cell_buckets(cell: pa.RecordBatch, far: int) -> pa.RecordBatch:
    """Return (bucket, node) for lines that match on a key and on either its near or its far context."""
    counts, keys = from_binary_array(cell["keys"], np.uint32)
    indices, group_sizes = _find_duplicate_keys(keys)
    tags, trails = (
        from_binary_array(cell[name], np.uint32)[1].take(indices)
        for name in ("tags", "trails")
    )
    nodes = (
        np.repeat(cell["base"].to_numpy(), counts)[indices]
        | tags & (1 << _NODE_BITS) - 1
    )
    keys = owners(group_sizes) << TRAIL_BITS * (TRAIL_CHARS - 2)
    near_matches, near_buckets = _match_probes_to_index(
        keys | tags >> _NEAR_SHIFT, tags, nodes
    )

    segment_idx = np.flatnonzero(tags & _SEGMENT != 0)
    entry_idx = np.concatenate([np.arange(len(tags)), segment_idx, segment_idx])
    shifts = np.repeat(
        np.uint32([TRAIL_BITS, 0, 2 * TRAIL_BITS]),
        [len(tags), len(segment_idx), len(segment_idx)],
    )
    far_contexts = trails[entry_idx] >> shifts & (1 << TRAIL_BITS * far) - 1
    roles = np.append(tags, np.full(2 * len(segment_idx), _SEGMENT, np.uint32))
    far_matches, far_buckets = _match_probes_to_index(
        keys[entry_idx] | far_contexts, roles, nodes[entry_idx]
    )

    near_bucket_by_entry = np.full(len(tags), -1)
    near_bucket_by_entry[near_matches] = near_buckets
    is_new = near_bucket_by_entry[entry_idx[far_matches]] != far_buckets
    matches = np.append(near_matches, entry_idx[far_matches[is_new]])
    return pa.record_batch(
        {"bucket": np.append(near_buckets, far_buckets[is_new]), "node": nodes[matches]}
    )


def _match_probes_to_index(
    keys: np.ndarray, roles: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return entry indices and bucket ids (minimum node) for keys that are indexed, probed and shared by several lines."""
    indices, group_sizes = _find_duplicate_keys(keys)
    starts = np.cumsum(group_sizes) - group_sizes
    nodes = nodes[indices]
    min_nodes = np.minimum.reduceat(nodes, starts)
    roles = np.bitwise_or.reduceat(roles[indices], starts)
    is_match = (
        (min_nodes < np.maximum.reduceat(nodes, starts))
        & (roles & _SEGMENT != 0)
        & (roles & _PROBE != 0)
    )
    return indices[np.repeat(is_match, group_sizes)], np.repeat(
        min_nodes[is_match], group_sizes[is_match]
    )


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys that occur more than once, grouped by key, and the size of each group."""
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    equals_next = (packed[1:] ^ packed[:-1]) < 1 << index_bits
    packed = packed[
        np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    ]
    return (packed & (1 << index_bits) - 1).view(np.int64), find_runs(
        packed >> index_bits
    )[1]

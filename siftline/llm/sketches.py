"""Prune false-positive candidates of an edit-distance join with compact sketches, before joining in their text.

The larger the corpus, the more unrelated lines share a segment with any given line. A sketch stores the parities
of a line's hashed 4-grams in a bit vector whose size is a power of two that scales with the line length. An edit
removes at most four 4-grams and adds at most four, so the sketches of two lines differ by at most eight bits per edit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siftline.llm.batches import (
    to_binary_array,
    from_binary_array,
    counts_to_offsets,
    slice_by_weight,
    concat_ranges,
    rebatch_by_key,
)
from siftline.llm.buckets import (
    NodeSet,
    as_tiles,
    process_tiles_in_batches,
    pairs_in_tiles,
)
from siftline.llm.edit_distance import ByteHashedLines
from siftline.llm.segments import find_oversized_buckets
from siftline.operators.checkpoints import compressed_copy, materialise
from siftline.operators.joins import lookup_join

EditLimit = Callable[[np.ndarray], np.ndarray]

_NGRAM_SIZE = 4
_LEAST_BITS, _LEAST_BITS_PER_CHAR = 256, 1.25
_SKETCHED_CHARS = 1 << 16
_COMPARED_WORDS = 1 << 15
_BLOCK_ROWS, _BLOCK_CHARS = 1 << 12, 1 << 26
_MEMBER = ["bucket", "node", "keys"]
_MEMBER_BYTES = 64


def filter_candidates_by_sketch(
    members: DataFrame,
    lines: DataFrame,
    limit: EditLimit,
    max_length: int,
    num_partitions: int,
    wave_bytes: int,
) -> DataFrame:
    """Return the (bucket, node, keys) rows whose line may match another in its bucket, with no false negatives.

    ``lines`` has each ``node`` with its ``line`` and ``chars``, up to ``max_length``. ``limit`` maps a length to its
    maximum edit distance, which must be less than half that length. Oversized buckets are hash-partitioned into
    blocks, and only lines with no match in their own block are compared with the rest of the bucket.
    """

    def filter_tiles(tiles: DataFrame) -> DataFrame:
        tiles = tiles.select("tile", "side", *_MEMBER, "settled").join(
            sketches.hint("merge"), "node"
        )
        by_tile = tiles.repartition(num_partitions, "tile").sortWithinPartitions(
            "tile", "side"
        )
        return by_tile.mapInArrow(
            partial(_filter_matching_members, limit=limit),
            "bucket BIGINT, node BIGINT, keys BIGINT",
        )

    def filter_in_batches(tiles: DataFrame) -> DataFrame:
        bytes_per_char = 2 * _LEAST_BITS_PER_CHAR / 8
        estimated_bytes = tiles.count() * (_MEMBER_BYTES + bytes_per_char * max_length)
        if estimated_bytes > wave_bytes:
            node_counts = tiles.groupBy("node").count().join(candidate_lines, "node")
            estimated_bytes = node_counts.selectExpr(
                f"sum(count * ({_MEMBER_BYTES} + {bytes_per_char}D * chars))"
            ).first()[0]
        return process_tiles_in_batches(
            tiles, int(estimated_bytes), wave_bytes, filter_tiles
        )

    with compressed_copy(members) as candidates:
        candidate_lines = NodeSet(candidates).inside(lines)
        sketches = candidate_lines.mapInArrow(
            _add_sketches, "node BIGINT, chars INT, sketch BINARY"
        )
        candidates = candidates.selectExpr(
            "*", f"{min(1, max(1 / _BLOCK_ROWS, max_length / _BLOCK_CHARS))}D AS load"
        )
        oversized = find_oversized_buckets(candidates)
        with_blocks = lookup_join(candidates, oversized, "bucket", "left")
        tile_expr = (
            "xxhash64(bucket, pmod(xxhash64(node), coalesce(blocks, 1))) AS tile"
        )
        matched = filter_in_batches(
            with_blocks.selectExpr("*", tile_expr, "0 AS side", "false AS settled")
        )
        if not oversized.count:
            return matched
        match_flags = matched.selectExpr("bucket", "node", "true AS settled")
        flagged = (
            with_blocks.filter("blocks > 1")
            .join(match_flags, ["bucket", "node"], "left")
            .fillna({"settled": False})
        )
        with compressed_copy(flagged) as oversized_members:
            return matched.union(
                materialise(filter_in_batches(as_tiles(oversized_members)).distinct())
            )


def _add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunks = slice_by_weight(batch["chars"].to_numpy(), _SKETCHED_CHARS)
        sketches = pa.concat_arrays(
            [_compute_sketches(batch["line"][chunk].to_pylist()) for chunk in chunks]
        )
        yield batch.select(["node", "chars"]).append_column("sketch", sketches)


def _compute_sketches(lines: list[str]) -> pa.Array:
    hashed_lines = ByteHashedLines(lines)
    lengths = hashed_lines.lengths
    num_bits = 1 << np.ceil(
        np.log2(np.maximum(_LEAST_BITS, _LEAST_BITS_PER_CHAR * lengths))
    ).astype(np.int64)
    bit_offsets = counts_to_offsets(num_bits)
    hashes = hashed_lines.eights[:-1].astype(np.uint32) * 0x9E3779B1
    hashes ^= hashes >> 15
    hashes *= 0x85EBCA6B
    hashes ^= hashes >> 16
    bins = np.repeat(bit_offsets[:-1], lengths)
    bins += hashes & np.repeat((num_bits - 1).astype(np.uint32), lengths)
    # Send 4-grams that cross a line boundary to an extra bin, which is discarded.
    bins[hashed_lines.starts[1:, None] - np.arange(1, _NGRAM_SIZE)] = bit_offsets[-1]
    parities = np.bincount(bins)[:-1].astype(np.uint8) & 1
    return to_binary_array(num_bits >> 3, np.packbits(parities))


def _filter_matching_members(
    batches: Iterator[pa.RecordBatch], limit: EditLimit
) -> Iterator[pa.RecordBatch]:
    """Yield the unsettled members that pass the length and sketch filters against another member of their tile."""
    for members in rebatch_by_key(batches, "tile"):
        sizes, words = from_binary_array(members["sketch"], np.uint64)
        starts = counts_to_offsets(sizes)[:-1]
        half_sizes = sizes >> 1
        # XOR-folding a sketch in half gives the sketch of the same line at half the bit width.
        folded_starts = len(words) + (starts >> 1)
        words = np.append(
            words,
            words[concat_ranges(starts, half_sizes)]
            ^ words[concat_ranges(starts + half_sizes, half_sizes)],
        )
        lengths = members["chars"].to_numpy().astype(np.int64)
        limits = limit(lengths)
        settled = members["settled"].to_numpy(zero_copy_only=False)
        matched = settled.copy()
        for left, right in pairs_in_tiles(members):
            max_edits = np.maximum(limits[left], limits[right])
            to_compare = np.flatnonzero(
                (np.abs(lengths[left] - lengths[right]) <= max_edits)
                & ~(matched[left] & matched[right])
            )
            pairs = np.stack([left[to_compare], right[to_compare]])
            max_edits = max_edits[to_compare]
            counts = sizes[pairs].min(axis=0)
            pair_offsets = np.where(
                sizes[pairs] > counts, folded_starts[pairs], starts[pairs]
            )
            for chunk in slice_by_weight(counts, _COMPARED_WORDS):
                lhs, rhs = (
                    words[concat_ranges(offsets[chunk], counts[chunk])]
                    for offsets in pair_offsets
                )
                hamming = np.add.reduceat(
                    np.bitwise_count(lhs ^ rhs),
                    counts_to_offsets(counts[chunk])[:-1],
                    dtype=np.int64,
                )
                matched[
                    pairs[:, chunk][:, hamming <= 2 * _NGRAM_SIZE * max_edits[chunk]]
                ] = True
        yield members.select(_MEMBER).filter(pa.array(matched & ~settled))

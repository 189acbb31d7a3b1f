"""Compare the members of each index bucket pairwise within tasks, regardless of bucket skew.

A member is a row with a ``bucket``, a ``node`` id and a ``load``: the fraction of a block that it occupies.
A block is the amount of data that a task holds at once. Pairs are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from siftline.llm.batches import index_pairs, find_runs, rebatch_by_key
from siftline.operators.checkpoints import materialise, materialise_and_measure
from siftline.operators.joins import lookup_join


class NodeSet:
    """A bitmap of node ids. Consecutive ids take one bit each, so a table can be filtered without shuffling it."""

    _WORD, _BIT = "shiftright(node, 6) AS word", "shiftleft(1L, int(node & 63))"

    def __init__(self, rows: DataFrame):
        bits = rows.selectExpr(self._WORD, f"{self._BIT} AS bit")
        self._words = materialise_and_measure(
            bits.groupBy("word").agg(bit_or("bit").alias("bits"))
        )

    def inside(self, rows: DataFrame) -> DataFrame:
        joined = lookup_join(rows.selectExpr("*", self._WORD), self._words, "word")
        return joined.filter(f"bits & {self._BIT} != 0").select(rows.columns)

    def outside(self, rows: DataFrame) -> DataFrame:
        joined = lookup_join(
            rows.selectExpr("*", self._WORD), self._words, "word", "left"
        )
        return joined.filter(f"coalesce(bits, 0) & {self._BIT} = 0").select(
            rows.columns
        )


def as_tiles(members: DataFrame) -> DataFrame:
    """Add ``tile`` and ``side``, so that each pair in a bucket is compared once unless both are ``settled``.

    Each bucket is hash-partitioned into separate blocks of open (not ``settled``) and ``settled`` members.
    A tile is a single open block (side 0), or an open block (side -1) paired with a later block (side 1).
    """
    block_counts = members.groupBy("bucket").agg(
        expr("ceil(sum(if(settled, 0, load))) AS open_blocks"),
        expr("ceil(sum(if(settled, load, 0))) AS settled_blocks"),
    )
    split_buckets = materialise_and_measure(
        block_counts.filter("open_blocks > 1 OR settled_blocks > 0")
    )
    joined = lookup_join(members, split_buckets, "bucket", "left").fillna(
        {"open_blocks": 1, "settled_blocks": 0}
    )
    block_pairs = joined.filter("open_blocks > 0").selectExpr(
        *members.columns,
        "if(settled, open_blocks, 0) + pmod(xxhash64(node), if(settled, settled_blocks, open_blocks)) AS block",
        "explode(sequence(0, open_blocks + if(settled, 0, settled_blocks) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        *members.columns,
        "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
        "int(sign(block - other)) AS side",
    )


def process_tiles_in_batches(
    tiles: DataFrame,
    shuffle_bytes: int,
    wave_bytes: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to tiles totalling ``shuffle_bytes``, in batches of about ``wave_bytes``, and union the results.

    A row is replicated to every tile that it is in, so the copies grow faster than the input. Each batch takes whole
    tiles and frees its shuffle files before the next begins, so the copies are never all on disk at once.
    """
    n_batches = 1 + shuffle_bytes // wave_bytes
    results = (
        materialise(transform(tiles.filter(f"pmod(tile, {n_batches}) = {batch_id}")))
        for batch_id in range(n_batches)
    )
    return reduce(DataFrame.union, results)


def visit_tiles(
    members: DataFrame,
    process_batch: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by ``tile``, sort each tile by ``side``, and pass batches of whole tiles to ``process_batch``."""
    partitioned = members.repartition("tile").sortWithinPartitions(
        "tile", "side", "node"
    )
    return partitioned.mapInArrow(
        lambda batches: map(process_batch, rebatch_by_key(batches, "tile")), schema
    )


def pairs_in_tiles(members: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices of the member pairs to compare, in bounded batches."""
    starts, sizes = find_runs(members["tile"].to_numpy())
    sides = members["side"].to_numpy()
    ends = np.repeat(starts + sizes, sizes)
    right_starts = np.repeat(starts + np.add.reduceat(sides < 0, starts), sizes)
    candidate_starts = np.select(
        [sides < 0, sides == 0], [right_starts, np.arange(1, len(sides) + 1)], ends
    )
    return index_pairs(candidate_starts, ends - candidate_starts)

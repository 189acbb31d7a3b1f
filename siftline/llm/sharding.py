"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from siftline.llm.documents import unique_column_name

DEFAULT_SLOTS = 65_537
# The lookup table is broadcast, so cap it at a few tens of megabytes regardless of the input size.
MAX_SLOTS = 1 << 21


def build_lookup_table(
    shards: int | Iterable[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard assigned to each slot, given a shard count or explicit shard ids.

    Slots are assigned round-robin, with each shard taking the first free slot in its own permutation.
    Slot counts therefore differ by at most one, and adding or removing a shard reassigns few slots
    between the other shards, provided that there are about a hundred slots per shard.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime number up to {MAX_SLOTS}")
    if not 1 <= len(shard_ids) <= slots:
        raise ValueError(f"there must be from 1 to {slots} shards")
    slot_to_shard: list[int | None] = [None] * slots
    for shard, permutation in islice(
        cycle(
            [(shard_id, _slot_permutation(shard_id, slots)) for shard_id in shard_ids]
        ),
        slots,
    ):
        slot_to_shard[
            next(slot for slot in permutation if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return a slot permutation seeded only by the shard id. ``slots`` is prime, so any step visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot``, a hash of the key columns, and its assigned ``shard``, without a shuffle.

    Every row is assigned a shard. Rows with equal keys, including nulls and duplicates, share a shard.
    Existing columns named ``slot`` or ``shard`` are replaced, and empty input produces empty output.
    """
    slot_to_shard = split(
        lit(",".join(map(str, build_lookup_table(shards, slots)))), ","
    ).cast("array<int>")
    slot_col = unique_column_name(df, "_slot")
    shard_col = unique_column_name(df, "_shard")
    lookup_df = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(slot_to_shard).alias(slot_col, shard_col)
    )
    row_slot = pmod(xxhash64(*keys), lit(slots)).cast("int")
    sharded_df = df.join(broadcast(lookup_df), row_slot == col(slot_col))
    return sharded_df.withColumns(
        {"slot": col(slot_col), "shard": col(shard_col)}
    ).drop(slot_col, shard_col)


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write rows as Parquet to a new directory, partitioned by shard. Large shards are written by several tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_path
    )

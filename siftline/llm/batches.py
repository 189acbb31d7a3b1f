"""Vectorised helpers for the Arrow batches that a task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 16


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last element, is at most ``limit``."""
    starts, _ = find_runs(counts_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = _PIECE_BYTES, row_bytes: int = 64
) -> Iterator[slice]:
    """Return slices of whole texts of about ``target_bytes`` per slice, to keep derived arrays small."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes, target_bytes
    )


def index_pairs(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each position with every index in its range, yielding the pairs in bounded batches."""
    for chunk in slice_by_weight(counts, _PAIR_BATCH_SIZE):
        yield owners(counts[chunk]) + chunk.start, concat_ranges(
            starts[chunk], counts[chunk]
        )


def as_lists(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(counts: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack consecutive lists of fixed-width values into one binary value per list."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_binary_array(
    binaries: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary values into (counts, values). The inverse of :func:`to_binary_array`."""
    binaries = binaries.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return np.diff(offsets) // values.itemsize, values


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by an integer key column, so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)

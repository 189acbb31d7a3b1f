"""Convert word spans between Arrow list columns and boolean masks over the words of a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from siftline.llm.batches import as_lists, counts_to_offsets, owners
from siftline.llm.words import Words

SPANS_TYPE = "ARRAY<STRUCT<start: INT, length: INT>>"


def span_ranges(
    spans: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's (text index, start word index in the batch, length). Null lists are treated as empty."""
    text_indices = owners(spans.value_lengths().fill_null(0).to_numpy())
    starts, lengths = (
        field.to_numpy().astype(np.int64) for field in spans.flatten().flatten()
    )
    return text_indices, words.offsets[text_indices] + starts, lengths


def build_word_mask(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words covered by at least one range."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(words) + 1)
        for bounds in (starts, starts + lengths)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def count_marked(mask: np.ndarray, words: Words) -> np.ndarray:
    """Count the words selected by the mask in each text."""
    return np.diff(counts_to_offsets(mask)[words.offsets])


def mask_to_spans(mask: np.ndarray, words: Words) -> pa.ListArray:
    """Return each text's runs of selected words as spans, with offsets relative to the text's first word."""
    continues = np.concatenate([[False], mask[:-1] & mask[1:], [False]])[
        : len(words) + 1
    ]
    continues[words.offsets] = False
    starts = np.flatnonzero(mask & ~continues[:-1])
    inclusive_ends = np.flatnonzero(mask & ~continues[1:])
    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
    fields = [
        (starts - words.offsets[text_indices]).astype(np.int32),
        (inclusive_ends + 1 - starts).astype(np.int32),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "length"])
    return as_lists(np.bincount(text_indices, minlength=len(words.counts)), spans)

"""Substring deduplication: remove passages that occur earlier in the corpus, detected by shared anchor symbols.

Recompression assigns the same anchor symbol to identical word windows. Consecutive windows that share
an anchor form a run, and runs are shuffled by anchor. A run identical to an earlier one is a duplicate
in full. Different runs that share an anchor, as at the boundaries of a repeated passage, are ambiguous,
and a second shuffle compares their windows individually.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from siftline.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    owners,
    slice_by_bytes,
    concat_ranges,
    rebatch_by_key,
)
from siftline.llm.documents import (
    IDENTITY_COLUMNS,
    annotate,
    select_texts_with_identity,
    join_document_results,
)
from siftline.llm.recompression import group_windows_by_anchor
from siftline.llm.spans import (
    SPANS_TYPE,
    count_marked,
    build_word_mask,
    span_ranges,
    mask_to_spans,
)
from siftline.llm.words import RollingHash, Words, mix64
from siftline.operators.checkpoints import materialise

_OPEN, _REPEATED, _IN_DOUBT = range(3)
_WINDOW_RUN_SCHEMA = "anchor BIGINT, name BIGINT, doc BIGINT, variant INT, start INT, length INT, verdict INT"


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20
) -> DataFrame:
    """Remove repeated passages from ``text``, and add ``n_words``, ``n_removed`` and ``removed_spans``.

    Words are split on ASCII whitespace and compared without normalisation, using 128-bit fingerprints of
    word sequences. A word is removed if it lies in a window of ``width`` words that also occurs earlier,
    either in a document with a smaller id or in the same document. Duplicates are detected on the original
    input. Each word is removed with its trailing whitespace, and spans use zero-based word offsets.

    Every row is returned. Null and empty texts are unchanged, and long texts are never truncated.
    Duplicate rows are treated as one document and get the same result. See :mod:`siftline.llm.documents`
    for the handling of null ids, duplicate ids and column name conflicts.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = select_texts_with_identity(docs, key, text)
    runs = materialise(
        _classify_corpus_runs(texts, partial(_build_anchored_runs, width=width))
    )
    ambiguous_docs = texts.join(
        materialise(_collect_spans_by_document(runs, _IN_DOUBT)), IDENTITY_COLUMNS
    )
    resolved = _classify_corpus_runs(
        ambiguous_docs, partial(_build_single_window_runs, width=width)
    )
    joined, result_col = join_document_results(
        docs,
        materialise(_collect_spans_by_document(runs.union(resolved), _REPEATED)),
        key,
        text,
    )
    schema = (
        f"`{text}` STRING, n_words BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}"
    )
    return annotate(
        joined,
        partial(_cut, width=width),
        schema,
        col(text),
        col(result_col)["windows"],
    ).drop(result_col)


def _collect_spans_by_document(runs: DataFrame, verdict: int) -> DataFrame:
    """Collect each document's ``windows`` with the given verdict, as spans of window start positions."""
    matching_runs = runs.where(col("verdict") == verdict)
    return matching_runs.groupBy(*IDENTITY_COLUMNS).agg(
        expr("sort_array(collect_set(struct(start, length))) AS windows")
    )


def _classify_corpus_runs(
    texts: DataFrame, build_runs: Callable[[pa.RecordBatch], pd.DataFrame]
) -> DataFrame:
    """Classify the runs from ``build_runs`` across the whole corpus and return the duplicate and ambiguous ones."""

    def classify_map_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in slice_by_bytes(batch["text"], 8 << 20)
        ):
            runs = pd.concat(
                [build_runs(docs[chunk]) for chunk in slice_by_bytes(docs["text"])],
                ignore_index=True,
            )
            yield from _to_record_batches(_classify_runs_by_anchor(runs, final=False))

    def classify_reduce_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            yield from _to_record_batches(
                _classify_runs_by_anchor(batch.to_pandas(), final=True)
            )

    by_anchor = (
        texts.mapInArrow(classify_map_side, _WINDOW_RUN_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return by_anchor.mapInArrow(classify_reduce_side, _WINDOW_RUN_SCHEMA).drop(
        "anchor", "name"
    )


def _classify_runs_by_anchor(runs: pd.DataFrame, final: bool) -> pd.DataFrame:
    """Classify unresolved runs that share an anchor.

    Before the shuffle, two distinct runs per anchor stay unresolved, which is enough to mark all others as
    ambiguous. This limits skew: however common a passage is, its anchors get at most two rows from each batch.
    """
    verdicts = runs["verdict"].to_numpy().copy()
    candidates = runs[(verdicts == _OPEN) & runs["anchor"].duplicated(keep=False)]
    candidates = candidates.iloc[
        np.lexsort(
            [candidates[name] for name in ("start", "variant", "doc", "name", "anchor")]
        )
    ]

    def matches_previous(df: pd.DataFrame, *columns: str, lag: int = 1) -> np.ndarray:
        values = df[list(columns)].to_numpy()
        return np.concatenate(
            [np.zeros(lag, bool), (values[lag:] == values[:-lag]).all(axis=1)]
        )[: len(df)]

    same_words = matches_previous(candidates, "anchor", "name")
    same_position = same_words & matches_previous(
        candidates, *IDENTITY_COLUMNS, "start"
    )
    distinct_runs = candidates[~same_words]
    is_ambiguous = (
        distinct_runs["anchor"].duplicated(keep=False)
        if final
        else matches_previous(distinct_runs, "anchor", lag=2)
    )
    verdicts[candidates.index[same_words]] = _REPEATED
    verdicts[distinct_runs.index[is_ambiguous]] = _IN_DOUBT
    runs = runs.assign(verdict=verdicts).drop(candidates.index[same_position])

    is_unresolved = runs["verdict"] == _OPEN
    return (
        runs[~is_unresolved]
        if final
        else pd.concat(
            [runs[is_unresolved], _merge_adjacent_runs(runs[~is_unresolved])]
        )
    )


def _merge_adjacent_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent runs with the same verdict, assigning synthetic anchors used only to balance the shuffle."""
    keys = runs[[*IDENTITY_COLUMNS, "verdict", "start"]].to_numpy()
    deltas = np.diff(keys, axis=0)
    is_adjacent = ~deltas[:, :-1].any(axis=1) & (
        deltas[:, -1] == runs["length"].to_numpy()[:-1]
    )
    group_starts = np.flatnonzero(np.concatenate([[len(runs) > 0], ~is_adjacent]))
    lengths = np.add.reduceat(runs["length"].to_numpy(), group_starts, dtype=np.int32)
    shuffle_keys = mix64(
        mix64(keys[group_starts, 0].view(np.uint64))
        + keys[group_starts, -1].view(np.uint64)
    ).view(np.int64)
    return runs.iloc[group_starts].assign(anchor=shuffle_keys, name=0, length=lengths)


def _build_anchored_runs(docs: pa.RecordBatch, width: int) -> pd.DataFrame:
    words = Words(docs["text"])
    text_ids, starts, _ = words.windows(width)
    anchors, run_hashes, first, counts = group_windows_by_anchor(
        words.hashes(), starts, width
    )
    return _build_unresolved_runs(
        docs,
        anchors,
        run_hashes,
        text_ids[first],
        starts[first] - words.offsets[text_ids[first]],
        counts,
    )


def _build_single_window_runs(docs: pa.RecordBatch, width: int) -> pd.DataFrame:
    """Build one run per listed window, using the two halves of its fingerprint as ``anchor`` and ``name``."""
    words = Words(docs["text"])
    text_ids, span_starts, counts = span_ranges(docs["windows"], words)
    text_ids = text_ids[owners(counts)]
    starts = concat_ranges(span_starts, counts)
    hashes = words.hashes()
    anchors, run_hashes = (
        RollingHash(word_hashes).of(starts, starts + width)
        for word_hashes in (hashes, mix64(hashes))
    )
    return _build_unresolved_runs(
        docs,
        anchors,
        run_hashes,
        text_ids,
        starts - words.offsets[text_ids],
        np.ones_like(starts),
    )


def _build_unresolved_runs(
    docs: pa.RecordBatch, anchors, run_hashes, texts, starts, counts
) -> pd.DataFrame:
    columns = {"anchor": anchors.view(np.int64), "name": run_hashes.view(np.int64)}
    columns |= {name: docs[name].to_numpy()[texts] for name in IDENTITY_COLUMNS}
    columns |= {"start": starts.astype(np.int32), "length": counts.astype(np.int32)}
    return pd.DataFrame(columns | {"verdict": np.full(len(starts), _OPEN, np.int32)})


def _to_record_batches(runs: pd.DataFrame) -> list[pa.RecordBatch]:
    return pa.table(
        {name: column.to_numpy() for name, column in runs.items()}
    ).to_batches(1 << 16)


def _cut(texts: pa.Array, windows: pa.Array, width: int) -> list:
    words = Words(texts)
    _, starts, counts = span_ranges(windows, words)
    removal_mask = build_word_mask(words, starts, counts + width - 1)
    spans = mask_to_spans(removal_mask, words)
    text_ids, span_starts, span_lengths = span_ranges(spans, words)
    bounds = counts_to_offsets(words.sizes)
    byte_starts = words.starts[span_starts]
    byte_sizes = (
        np.minimum(
            np.append(words.starts, bounds[-1])[span_starts + span_lengths],
            bounds[text_ids + 1],
        )
        - byte_starts
    )
    output_bytes = np.delete(
        words.data,
        np.concatenate([bounds[:-1], concat_ranges(byte_starts, byte_sizes)]),
    )
    output_sizes = (
        words.sizes - 1 - np.bincount(text_ids, byte_sizes, len(texts)).astype(np.int64)
    )
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    deduplicated = (
        to_binary_array(output_sizes, output_bytes)
        .view(pa.string())
        .take(nullable_indices)
    )
    return [deduplicated, words.counts, count_marked(removal_mask, words), spans]

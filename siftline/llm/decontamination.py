"""Detect benchmark contamination: document passages that also occur in benchmark items."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from siftline.llm.batches import as_lists, owners, concat_ranges, find_runs
from siftline.llm.documents import annotate, unique_column_name
from siftline.llm.shipping import WorkerCachedObject
from siftline.llm.spans import (
    SPANS_TYPE,
    count_marked,
    build_word_mask,
    span_ranges,
    mask_to_spans,
)
from siftline.llm.words import ALPHANUMERIC, RollingHash, Words
from siftline.llm.wu_manber import PatternSet
from siftline.operators.checkpoints import materialise, materialise_and_measure


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    width: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An
    n-gram is ``width`` consecutive words of an item, or all the words of a shorter item. A document
    word is a hit if it is part of a matching n-gram. Spans use zero-based word offsets, and
    ``item_ids`` lists the distinct ids of the items with a matching n-gram, as sorted strings.

    Rows are searched in full and independently, so duplicate rows get the same result. Null and empty
    texts have no words, in either input. An item with a null id produces hits but is not listed. An empty
    benchmark matches nothing. Existing columns with the same names as the output columns are replaced.

    The documents are not shuffled. The benchmark is measured and broadcast in blocks of about
    ``block_bytes``, and the documents are scanned once per block.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    items = benchmark.select(
        *(col(name).cast("string") for name in (item_key, item_text))
    ).toDF("id", "text")
    items = materialise_and_measure(items.distinct())
    n_blocks = max(1, math.ceil(items.size / block_bytes))
    matches_col = unique_column_name(docs, "_items")
    schema = f"n_words BIGINT, n_hit BIGINT, hit_spans {SPANS_TYPE}, {matches_col} ARRAY<STRING>"
    annotated = docs.withColumns(
        {
            "hit_spans": array().cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for block in range(n_blocks):
        block_items = items.rows.filter(
            pmod(xxhash64("id", "text"), lit(n_blocks)) == block
        ).toArrow()
        index = _BenchmarkIndex(
            block_items["id"].combine_chunks(),
            block_items["text"].combine_chunks(),
            width,
        )
        search = partial(
            _find_benchmark_matches, WorkerCachedObject(docs.sparkSession, index)
        )
        annotated = annotate(
            materialise(annotated) if block else annotated,
            search,
            schema,
            col(text),
            col("hit_spans"),
        )
        annotated = annotated.withColumn(
            "item_ids", array_union("item_ids", matches_col)
        ).drop(matches_col)
    return annotated.withColumns(
        {
            "item_ids": sort_array(array_compact("item_ids")),
            "contaminated": col("n_hit") > 0,
        }
    )


class _BenchmarkIndex:
    """The distinct n-grams of benchmark items as search patterns, each mapped to its source items."""

    def __init__(self, ids: pa.Array, texts: pa.Array, width: int):
        words = Words(texts, ALPHANUMERIC, lower=True)
        item_indices, starts, ends = words.windows(width, keep_short=True)
        ngram_hashes = RollingHash(words.hashes()).of(starts, ends)
        _, first_indices, pattern_ids = np.unique(
            ngram_hashes, return_index=True, return_inverse=True
        )
        self.patterns = PatternSet(
            words, starts[first_indices], (ends - starts)[first_indices]
        )
        pattern_item_pairs = np.unique(pattern_ids << 32 | item_indices)
        self._ids = ids
        self._items = pattern_item_pairs.astype(np.int32)
        self._starts, self._counts = find_runs(pattern_item_pairs >> 32)

    def item_ids(
        self, texts: np.ndarray, pattern_ids: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Return, for each of ``n_texts`` texts, the ids of the items whose patterns occur in it."""
        texts, pattern_ids = np.divmod(np.unique(texts << 32 | pattern_ids), 1 << 32)
        counts = self._counts[pattern_ids]
        pairs = np.unique(
            texts[owners(counts)] << 32
            | self._items[concat_ranges(self._starts[pattern_ids], counts)]
        )
        return as_lists(
            np.bincount(pairs >> 32, minlength=n_texts),
            self._ids.take(pairs & 0xFFFFFFFF),
        )


def _find_benchmark_matches(
    windows: WorkerCachedObject, texts: pa.Array, previous_spans: pa.Array
) -> list:
    words = Words(texts, ALPHANUMERIC, lower=True)
    starts, pattern_ids = windows.value.patterns.occurrences(words)
    _, previous_starts, previous_lengths = span_ranges(previous_spans, words)
    lengths = np.append(windows.value.patterns.lengths[pattern_ids], previous_lengths)
    hit_mask = build_word_mask(words, np.append(starts, previous_starts), lengths)
    item_ids = windows.value.item_ids(
        np.searchsorted(words.offsets, starts, "right") - 1, pattern_ids, len(texts)
    )
    return [
        words.counts,
        count_marked(hit_mask, words),
        mask_to_spans(hit_mask, words),
        item_ids,
    ]

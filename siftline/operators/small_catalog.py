"""Match records against a catalog small enough to broadcast, scoring them map-side without a shuffle."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StructType

from siftline.functions.arrays import set_cosine, token_sets, top_k_per_row
from siftline.functions.text import Unit
from siftline.operators.checkpoints import SizedTable
from siftline.operators.rarity import EPSILON

# Scoring time per text is linear in the catalog size, so limit the row count as well as the size in bytes.
MAX_BROADCAST_ENTRIES = 100_000

_CELLS_PER_CHUNK = 1 << 18


def is_broadcastable(catalog: SizedTable) -> bool:
    """Return whether the catalog is small enough to collect and broadcast to every executor."""
    return catalog.fits_broadcast and catalog.count <= MAX_BROADCAST_ENTRIES


class _InvertedIndex(NamedTuple):
    """An index from each token to the catalog entries that contain it."""

    unit: Unit
    vocabulary: pa.Array
    sizes: np.ndarray
    postings: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, normalised_texts: pa.Array, unit: Unit) -> _InvertedIndex:
        entry_sets = token_sets(normalised_texts, unit)
        postings = entry_sets.rows[np.argsort(entry_sets.codes, kind="stable")]
        # Reserve an empty posting list at the end for out-of-vocabulary tokens.
        lengths = np.bincount(
            entry_sets.codes, minlength=len(entry_sets.vocabulary) + 1
        )
        return cls(
            unit,
            entry_sets.vocabulary,
            entry_sets.sizes,
            postings,
            np.cumsum(lengths) - lengths,
            lengths,
        )

    def search(
        self, texts: pa.Array, top_k: int | None, min_score: float
    ) -> tuple[np.ndarray, ...]:
        """Return matches as (text index, entry index, score) arrays, ordered by text and then descending score."""
        query_sets = token_sets(texts, self.unit)
        num_entries = len(self.sizes)
        token_ids = (
            pc.index_in(query_sets.vocabulary, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()[query_sets.codes]
        )
        chunk_results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        chunk_size = max(1, _CELLS_PER_CHUNK // max(num_entries, 1))
        for start in range(0, len(texts) if num_entries else 0, chunk_size):
            query_sizes = query_sets.sizes[start : start + chunk_size]
            low, high = np.searchsorted(query_sets.rows, [start, start + chunk_size])
            overlaps = self._overlaps(
                query_sets.rows[low:high] - start, token_ids[low:high], len(query_sizes)
            )
            ranking_scores = overlaps * overlaps / np.maximum(self.sizes, 1)
            if top_k is None:
                row_idx, entry_idx = np.nonzero(
                    ranking_scores >= (min_score**2 * query_sizes - EPSILON)[:, None]
                )
                order = np.lexsort((-ranking_scores[row_idx, entry_idx], row_idx))
                row_idx, entry_idx = row_idx[order], entry_idx[order]
            else:
                row_idx, entry_idx = top_k_per_row(ranking_scores, top_k)
            scores = set_cosine(
                overlaps[row_idx, entry_idx],
                query_sizes[row_idx],
                self.sizes[entry_idx],
            )
            chunk_results.append(
                tuple(
                    values[scores >= min_score]
                    for values in (row_idx + start, entry_idx, scores)
                )
            )
        return tuple(map(np.concatenate, zip(*chunk_results)))

    def _overlaps(
        self, row_idx: np.ndarray, token_ids: np.ndarray, num_rows: int
    ) -> np.ndarray:
        lengths = self.lengths[token_ids]
        num_entries = len(self.sizes)
        posting_idx = np.arange(lengths.sum()) + np.repeat(
            self.starts[token_ids] - (np.cumsum(lengths) - lengths), lengths
        )
        flat_idx = (
            np.repeat(row_idx * num_entries, lengths) + self.postings[posting_idx]
        )
        return np.bincount(flat_idx, minlength=num_rows * num_entries).reshape(
            num_rows, num_entries
        )


def build_match_lists(
    catalog: pa.Table,
    row_idx: np.ndarray,
    entry_idx: np.ndarray,
    scores: np.ndarray,
    num_rows: int,
) -> pa.Array:
    """Build a list of (catalog columns, score, match_no) structs for each of ``num_rows`` input rows."""
    offsets = np.searchsorted(row_idx, np.arange(num_rows + 1)).astype(np.int32)
    ranks = np.arange(1, len(row_idx) + 1, dtype=np.int32) - offsets[row_idx]
    columns = [
        *(col.combine_chunks() for col in catalog.take(entry_idx).columns),
        pa.array(scores),
        pa.array(ranks),
    ]
    matches = pa.StructArray.from_arrays(
        columns, [*catalog.column_names, "score", "match_no"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets), matches)


def match_list_type(catalog_df: DataFrame) -> ArrayType:
    """Return the Spark type of the lists produced by :func:`build_match_lists`."""
    return ArrayType(
        StructType(list(catalog_df.schema.toNullable()))
        .add("score", "double")
        .add("match_no", "integer")
    )


def build_broadcast_matcher(
    catalog_df: DataFrame,
    tie_breakers: list[Column],
    unit: Unit,
    top_k: int | None,
    min_score: float,
):
    """Build a UDF that maps normalised text to its list of matches, scoring each distinct text once per batch."""
    tie_cols = {f"_tie_{i}": col for i, col in enumerate(tie_breakers)}
    table = (
        catalog_df.withColumns(tie_cols)
        .toArrow()
        .sort_by([(name, "ascending") for name in tie_cols])
    )
    # Use a plain tuple: a broadcast cannot ship this package's classes to the executors, only their data.
    index = tuple(_InvertedIndex.of(table["_normalised"].combine_chunks(), unit))
    catalog_broadcast = catalog_df.sparkSession.sparkContext.broadcast(
        (index, table.drop_columns(["_normalised", *tie_cols]))
    )

    @arrow_udf(match_list_type(catalog_df.drop("_normalised")))
    def catalog_matches(texts: pa.Array) -> pa.Array:
        index, catalog = catalog_broadcast.value
        encoded_texts = texts.dictionary_encode()
        matches = _InvertedIndex(*index).search(
            encoded_texts.dictionary, top_k, min_score
        )
        return build_match_lists(catalog, *matches, len(encoded_texts.dictionary)).take(
            encoded_texts.indices
        )

    return catalog_matches

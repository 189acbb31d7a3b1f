"""BM25 (Robertson and Zaragoza, 2009): corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siftline.llm.batches import (
    counts_to_offsets,
    owners,
    slice_by_bytes,
    concat_ranges,
    find_runs,
)
from siftline.llm.words import ALPHANUMERIC, Words

_SATURATION, _LENGTH_EFFECT = 1.2, 0.75
_HASH_BUCKET_BITS = 18
# Two extra slots after the term hash buckets hold the total document and word counts.
_DOCUMENTS = 1 << _HASH_BUCKET_BITS
_WORDS = (1 << _HASH_BUCKET_BITS) + 1
_DENSE_TERM_FRACTION = 1 / 24


class Terms(NamedTuple):
    """The distinct terms of each text in a batch as 32-bit hashes, ordered by text, with their term frequencies."""

    texts: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    text_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        words = Words(texts, ALPHANUMERIC, lower=True)
        keys = np.sort(words.texts() << 32 | (words.hashes() >> 32).view(np.int64))
        run_starts, counts = find_runs(keys)
        return cls(
            keys[run_starts] >> 32,
            keys[run_starts].astype(np.uint32),
            counts,
            words.counts,
        )


@dataclass(frozen=True)
class CorpusStatistics:
    """Document frequencies. Terms share a fixed number of hash buckets, so this takes 2 MB for any corpus."""

    cells: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, text: str) -> CorpusStatistics:
        partial_counts = docs.select(col(text).cast("string")).mapInArrow(
            _count_document_frequencies, "cell INT, count BIGINT"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        bucket_counts = np.zeros(_WORDS + 1, np.int64)
        bucket_counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        return cls(bucket_counts)

    @property
    def documents(self) -> int:
        return int(self.cells[_DOCUMENTS])

    @property
    def words(self) -> int:
        return int(self.cells[_WORDS])

    def frequencies(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each term's document frequency, which is close for all but rare terms."""
        return np.minimum(self.cells[hashes >> 32 - _HASH_BUCKET_BITS], self.documents)

    def weights(self, terms: Terms) -> np.ndarray:
        """Return each term's contribution to its document's BM25 score for a query containing the term."""
        idf = np.log((self.documents + 1) / (self.frequencies(terms.hashes) + 0.5))
        relative_lengths = terms.text_lengths * (self.documents / max(self.words, 1))
        length_norm = _SATURATION * (
            1 - _LENGTH_EFFECT + _LENGTH_EFFECT * relative_lengths
        )
        return (
            idf
            * terms.counts
            * (_SATURATION + 1)
            / (terms.counts + length_norm[terms.texts])
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bucket_counts = np.zeros(_WORDS + 1, np.int64)
    for texts in (
        batch[0][chunk] for batch in batches for chunk in slice_by_bytes(batch[0])
    ):
        terms = Terms.of(texts)
        bucket_counts += np.bincount(
            terms.hashes >> 32 - _HASH_BUCKET_BITS, minlength=len(bucket_counts)
        )
        bucket_counts[[_DOCUMENTS, _WORDS]] += len(texts), terms.text_lengths.sum()
    nonempty_buckets = np.flatnonzero(bucket_counts)
    yield pa.record_batch(
        {
            "cell": nonempty_buckets.astype(np.int32),
            "count": bucket_counts[nonempty_buckets],
        }
    )


class ShardIndex:
    """An inverted index of consecutive documents, built from per-document term counts, term hashes and weights.

    The postings of a common term are stored as a dense row, which is faster to sum than a posting list.
    """

    def __init__(
        self, term_counts: np.ndarray, hashes: np.ndarray, weights: np.ndarray
    ):
        keys = np.sort(
            hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
        )
        order = (keys & 0xFFFFFFFF).view(np.int64)
        self._starts, self._lengths = find_runs(keys >> 32)
        self._documents = owners(term_counts)[order]
        self._weights = weights[order].astype(np.float32)
        self._offsets = counts_to_offsets(term_counts)
        self._terms = np.empty(len(hashes), np.int64)
        self._terms[order] = owners(self._lengths)

        common_terms = np.flatnonzero(
            self._lengths > max(8, _DENSE_TERM_FRACTION * len(term_counts))
        )
        postings = concat_ranges(
            self._starts[common_terms], self._lengths[common_terms]
        )
        self._dense = np.zeros((len(common_terms), len(term_counts)), np.float32)
        self._dense[owners(self._lengths[common_terms]), self._documents[postings]] = (
            self._weights[postings]
        )
        self._starts[common_terms], self._lengths[common_terms] = (
            np.arange(len(common_terms)),
            0,
        )

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every document against a query made of all the terms of document ``query_doc``."""
        terms = self._terms[self._offsets[query_doc] : self._offsets[query_doc + 1]]
        starts = self._starts[terms]
        lengths = self._lengths[terms]
        postings = concat_ranges(starts, lengths)
        sparse_scores = np.bincount(
            self._documents[postings], self._weights[postings], self._dense.shape[1]
        )
        return sparse_scores + self._dense[starts[lengths == 0]].sum(axis=0)

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from siftline.llm.batches import index_pairs, slice_by_bytes, rebatch_by_key
from siftline.llm.spans import build_word_mask, span_ranges, mask_to_spans
from siftline.llm.words import ALPHANUMERIC, RollingHash, Words
from tests.llm.support import ascii_lower, spaced_words

texts = st.lists(st.none() | st.text("aB1_-é🙂 \n\t\x00 ", max_size=40), max_size=6)
no_deadline = settings(deadline=None)


def to_word_lists(words: Words) -> list[list[str]]:
    decoded_words = [
        word.decode() for word in words.spellings(np.arange(len(words))).to_pylist()
    ]
    return [
        decoded_words[start : start + count]
        for start, count in zip(words.offsets, words.counts)
    ]


@no_deadline
@given(texts)
def test_word_splitting_matches_reference_patterns(input_texts):
    sliced = pa.array(["skipped", *input_texts], pa.string())[1:]
    assert to_word_lists(Words(sliced)) == [spaced_words(text) for text in input_texts]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in input_texts
    ]
    assert to_word_lists(Words(sliced, ALPHANUMERIC, lower=True)) == expected


@no_deadline
@given(st.lists(st.text("ab\x00", min_size=1, max_size=20), min_size=3, max_size=30))
def test_rolling_hashes_match_only_for_equal_ngrams(tokens):
    words = Words(pa.array([" ".join(tokens * 2)]))
    _, starts, ends = words.windows(3)
    hashes = RollingHash(words.hashes()).of(starts, ends).tolist()
    ngrams = [tuple((tokens * 2)[start : start + 3]) for start in starts]
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@no_deadline
@given(texts, st.randoms())
def test_word_mask_round_trips_through_spans(input_texts, rng):
    words = Words(pa.array(input_texts, pa.string()))
    mask = np.array([rng.random() < 0.6 for _ in range(len(words))], bool)
    text_indices, starts, lengths = span_ranges(mask_to_spans(mask, words), words)
    assert (build_word_mask(words, starts, lengths) == mask).all()
    assert (starts + lengths <= words.offsets[text_indices + 1]).all()


def test_slices_cover_batch_and_pair_chunks_are_bounded():
    batch = pa.array(["x" * size for size in (10, 5000, 0, 700, 700, 700)])
    assert [
        (chunk.start, chunk.stop) for chunk in slice_by_bytes(batch, 1000, row_bytes=0)
    ] == [(0, 2), (2, 5), (5, 6)]
    sizes = [
        len(left) for left, _ in index_pairs(np.zeros(1000, int), np.full(1000, 1000))
    ]
    assert sum(sizes) == 1_000_000 and max(sizes) < 70_000


@no_deadline
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_keeps_each_key_in_one_batch(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert (
        sum(rebatched, []) == sorted(keys)
        and sum(len(set(batch_keys)) for batch_keys in rebatched) == len(set(keys))
        and all(rebatched)
    )

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftline.llm import queries, queries_sql
from siftline.llm.decontamination import find_contamination
from siftline.llm.words import Words
from siftline.llm.wu_manber import PatternSet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, physical_plan, values


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id BIGINT, text STRING")


def reference_contamination(text: str, items: list[str]) -> tuple:
    words, *tokenized_items = (
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))
        for raw_text in (text, *items)
    )
    hit_positions, matched_ids = set(), set()
    for item_id, item_words in enumerate(tokenized_items):
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids), bool(hit_positions)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=11), max_size=6),
    st.lists(st.text("abc", max_size=200), max_size=4),
)
def test_pattern_search_finds_all_matches_within_text_boundaries(patterns, texts):
    pattern_words, text_words = (
        Words(pa.array([" ".join(chars) for chars in strings], pa.string()))
        for strings in (patterns, texts)
    )
    matches = zip(
        *PatternSet(
            pattern_words, pattern_words.offsets[:-1], pattern_words.counts
        ).occurrences(text_words)
    )
    assert sorted(matches) == [
        (offset + start, pattern_id)
        for offset, text in zip(text_words.offsets, texts)
        for start in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 2000], ids=["one block", "several blocks"]
)
def test_contamination_matches_reference(spark, small_batches, block_bytes):
    rng = random.Random(0)
    items = [
        random_text(rng, count) for count in (1, 2, 3, 5, 9, 10, 11, *[30] * 12)
    ] + ["", "?"]
    items.append(items[-3].upper())

    def make_excerpt() -> str:
        words = rng.choice(items).split()[rng.choice([0, 0, 5, 21]) :]
        return (
            rng.choice([" ", ", ", "_"])
            .join(apply_random_edits(rng, words, rng.randint(0, 1), ["x"]))
            .title()
        )

    texts = [
        f"{random_text(rng, rng.randint(0, 150))} {make_excerpt()} {make_excerpt()}"
        for _ in range(150)
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        block_bytes=block_bytes,
    )
    assert values(result_df, "n_words", "n_hit", "item_ids", "contaminated") == [
        reference_contamination(text, items) for text in texts
    ]


def test_handles_edge_case_rows(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (10, "two words"),
            (10, "two words"),
            (9, "Two, words!"),
            (None, "nameless"),
            (1, None),
        ],
    )
    long_text = random_text(random.Random(1), 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{long_text} two words"),
        *[(None, "a nameless one")] * 2,
    ]
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows), "item_ids", "n_hit"),
        benchmark_df,
    )
    hits_df = result_df.filter("contaminated").selectExpr(
        "doc_id", "item_ids", "inline(hit_spans)"
    )
    assert_same_rows(hits_df, [(20, ["10", "9"], 200_000, 2), *[(None, [], 1, 1)] * 2])
    assert result_df.count() == len(rows) and "Exchange" not in physical_plan(result_df)
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_benchmark_or_documents(spark):
    assert values(
        find_contamination(documents(spark, ["a b"]), make_benchmark_df(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_reference_sql(spark, data_dir, sql):
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir), sql, queries_sql.BENCHMARK_OVERLAP
    )

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftline.llm import queries, queries_sql
from siftline.llm.recompression import recompress, group_windows_by_anchor
from siftline.llm.substring_dedup import remove_repeated_passages
from siftline.llm.words import mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, values

sequences = st.lists(st.integers(1, 3), max_size=40)


def hash_tokens(tokens) -> np.ndarray:
    return mix64(np.array(tokens, np.uint64))


def reference_substring_dedup(texts: list[str], width: int) -> list[list[str]]:
    seen, results = set(), []
    for words in map(spaced_words, texts):
        removed_indices = set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed_indices.update(range(start, start + width))
            seen.add(window)
        results.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return results


def assert_matches_reference(spark, texts: list[str], width: int) -> None:
    actual = values(
        remove_repeated_passages(documents(spark, texts), width=width),
        "text",
        "n_words",
        "n_removed",
    )
    assert [spaced_words(text) for text, _, _ in actual] == reference_substring_dedup(
        texts, width
    )
    assert all(
        n_words - n_removed == len(spaced_words(text))
        for text, n_words, n_removed in actual
    )


@settings(max_examples=500, deadline=None)
@given(sequences, sequences.filter(len), sequences, st.integers(1, 4))
def test_substring_interior_symbols_are_independent_of_context(
    prefix, substring, suffix, levels
):
    def get_interior_symbols(tokens: list[int], offset: int) -> list[tuple]:
        hashes, starts, ends = recompress(hash_tokens(tokens), levels)
        symbols = zip(
            hashes.tolist(), (starts - offset).tolist(), (ends - offset).tolist()
        )
        return [
            symbol
            for symbol in symbols
            if symbol[1] >= 0 and symbol[2] <= len(substring)
        ]

    assert get_interior_symbols(
        [*prefix, *substring, *suffix], len(prefix)
    ) == get_interior_symbols(substring, 0)


def test_anchors_group_multiple_windows():
    groups = group_windows_by_anchor(
        hash_tokens(range(1, 50_000)), np.arange(49_000), 20
    )
    assert groups.counts.sum() == 49_000 and groups.counts.mean() > 6


@pytest.mark.parametrize("width", [1, 3, 20, 50])
def test_matches_reference_on_duplicates_runs_and_periodic_text(
    spark, small_batches, width
):
    rng = random.Random(width)
    sources = [
        random_text(rng, 300).split(),
        rng.choices("ab", k=300),
        ["a"] * 120,
        ["x", "y", "z"] * 50,
    ]
    sources.append(
        [
            word
            for word in random_text(rng, 30).split()
            for _ in range(rng.randint(1, 25))
        ]
    )

    def sample_excerpt() -> list[str]:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return apply_random_edits(
            rng,
            source[start : start + rng.randint(0, 90)],
            rng.randint(0, 2),
            ["a", "A", "new"],
        )

    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            sample_excerpt() + sample_excerpt() + sample_excerpt()
        )
        for _ in range(200)
    ]
    assert_matches_reference(spark, texts, width)


def test_keeps_only_first_occurrence_of_frequent_passage(spark, no_broadcast):
    rng = random.Random(5)
    passage = random_text(rng, 60)
    assert_matches_reference(
        spark,
        [
            f"{random_text(rng, 25)} {passage} {random_text(rng, 25)}"
            for _ in range(600)
        ],
        20,
    )


def test_preserves_whitespace_around_remaining_words(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, ["a b c", "  x\ty\na  b\nc z\n"]), width=3
    )
    assert values(deduped_df, "text", "removed_spans") == [
        ("a b c", []),
        ("  x\ty\nz\n", [{"start": 2, "length": 3}]),
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(6)
    long_text = random_text(rng, 200_000)
    repeated_text = random_text(rng, 30)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        *[(30, repeated_text)] * 3,
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*unchanged_rows, (21, f"new {long_text}"), (None, f"own {repeated_text}")],
        ),
        "n_words",
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [*unchanged_rows, (21, "new "), (None, "own ")],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_duplicate_ids_and_empty_input(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "a b left"), (1, "a b right")]), width=2
    )
    assert sorted(row.n_removed for row in deduped_df.collect()) == [0, 2]
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir, sql):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir), sql, queries_sql.REPEATED_PASSAGES
    )

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftline.llm import long_lines, queries
from siftline.llm.buckets import visit_tiles
from siftline.llm.edit_distance import ByteHashedLines, within_edits
from siftline.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, read_rows_by_key, values


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Check whether the edit distance is at most `limit` by recursively trying each edit at the first mismatch."""
    if left == right or limit == 0 or abs(len(left) - len(right)) > limit:
        return left == right
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], limit - 1
        )
        for i, j in edit_offsets
    )


def distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance by filling the full dynamic programming table row by row."""
    code_points = np.array([ord(char) for char in right])
    col_indices = np.arange(len(right) + 1)
    row = col_indices
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - col_indices) + col_indices
    return int(row[-1])


@cache
def fourgrams(line: str) -> frozenset[str]:
    return frozenset(line[start : start + 4] for start in range(len(line) - 3))


def is_near_duplicate(
    line: str,
    other: str,
    max_edits: int = 2,
    min_chars: int = 20,
    chars_per_edit: int | None = 20,
) -> bool:
    min_len, max_len = sorted((len(line), len(other)))
    limit = (
        max(max_edits, max_len // chars_per_edit if chars_per_edit else 0)
        if min_len >= min_chars
        else 0
    )
    if limit <= 3 or max_len - min_len > limit:
        return is_within_edit_distance(line, other, limit)
    return (
        len(fourgrams(line) - fourgrams(other)) <= 4 * limit
        and distance(line, other) <= limit
    )


def reference_line_dedup(
    texts: list[str], max_edits: int = 2, **options
) -> list[tuple[str, list[int]]]:
    seen, results = [], []
    for text in texts:
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            if line.strip() and any(
                is_near_duplicate(line, other, max_edits, **options) for other in seen
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen.append(line)
        results.append(("\n".join(kept_lines), removed_indices))
    return results


@settings(max_examples=2000, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 4))
def test_bit_parallel_edit_check_matches_brute_force(left, right, limit):
    assert within_edits(left, right, limit) == is_within_edit_distance(
        left, right, limit
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "é", "a" * 35]), max_size=8).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_batched_edit_check_matches_reference_distance(lines):
    left, right, limits = np.indices((len(lines), len(lines), 40)).reshape(3, -1)
    distances = np.array([[distance(line, other) for other in lines] for line in lines])
    assert (
        ByteHashedLines(lines).within_edits(left, right, limits)
        == (distances[left, right] <= limits)
    ).all()


def test_removes_paragraph_with_one_replaced_word(spark):
    words = random_text(random.Random(4), 40).split()
    texts = [
        " ".join(words),
        " ".join([*words[:20], "whizz", *words[21:]]),
        " ".join(words[:30] + words[:10]),
    ]
    assert values(remove_repeated_lines(documents(spark, texts)), "text") == [
        texts[0],
        "",
        texts[2],
    ]


@pytest.mark.parametrize("chars_per_edit", [7, 20, 50])
def test_edit_limit_scales_with_line_length(
    spark, monkeypatch, small_batches, chars_per_edit
):
    monkeypatch.setattr("siftline.llm.long_lines._LEAST_PASS_CHARS", 150_000)
    rng, pairs = random.Random(5), []
    for length in [*range(40, 130), *range(130, 900, 13), 2500]:
        for edit in (lambda _: "", lambda _: "#", lambda char: f"#{char}"):
            for extra_edit in (0, 1):
                line, num_segments = (
                    random_text(rng, length, "abcdefgé中🙂")[:length],
                    max(2, length // chars_per_edit) + 1,
                )
                # Worst case: one edit in every segment but one leaves only a single segment intact.
                width, intact_segment = length // num_segments, rng.choice(
                    [0, num_segments - 1, rng.randrange(num_segments)]
                )
                edit_positions = {
                    i * width + width // 2
                    for i in range(num_segments)
                    if extra_edit or i != intact_segment
                }
                edited_line = "".join(
                    edit(char) if pos in edit_positions else char
                    for pos, char in enumerate(line)
                )
                pairs.append(rng.sample([line, edited_line], 2))
    expected = [
        [1] if is_near_duplicate(*pair, chars_per_edit=chars_per_edit) else []
        for pair in pairs
    ]
    cleaned_df = remove_repeated_lines(
        documents(spark, map("\n".join, pairs)), chars_per_edit=chars_per_edit
    )
    assert (
        values(cleaned_df, "removed_lines") == expected
        and 0.5 <= expected.count([1]) / len(pairs) < 0.8
    )


def test_dedup_matches_reference_for_many_paragraph_variants(spark):
    rng = random.Random(6)
    paragraph = random_text(rng, 22)
    texts = [
        "".join(apply_random_edits(rng, paragraph, rng.randint(1, 9), "xyz"))
        for _ in range(150)
    ]
    cleaned_df = remove_repeated_lines(documents(spark, texts), block_rows=20)
    assert values(cleaned_df, "text", "removed_lines") == reference_line_dedup(texts)


@pytest.mark.parametrize("chars_per_edit", [None, 20])
@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_detects_near_duplicates_across_line_lengths(
    spark, small_batches, max_edits, chars_per_edit
):
    rng = random.Random(max_edits)
    originals = [random_text(rng, 40, "abcé🙂")[:length] for length in range(12, 112)]
    lines = [
        "".join(apply_random_edits(rng, line, rng.randint(0, 4), "aé "))
        for line in originals
        for _ in range(6)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    cleaned_df = remove_repeated_lines(
        documents(spark, texts), max_edits=max_edits, chars_per_edit=chars_per_edit
    )
    assert values(cleaned_df, "text", "removed_lines") == reference_line_dedup(
        texts, max_edits, chars_per_edit=chars_per_edit
    )


@pytest.mark.parametrize("kind", ["counters", "one template", "two fields", "typos"])
def test_dedup_matches_reference_for_skewed_segments(spark, request, kind):
    if kind == "one template":
        request.getfixturevalue("no_broadcast")
    rng = random.Random(1)
    notice = "This page was served to you by our friendly machine"
    line_factories = {
        "counters": lambda: f"{notice} {rng.randrange(10_000):04}",
        "one template": lambda: f"{notice} {''.join(rng.choices('abcdefgh', k=rng.randint(5, 7)))}",
        "two fields": lambda: notice.join(random_text(rng, 1, "ab") for _ in range(2)),
        "typos": lambda: "".join(
            apply_random_edits(rng, notice, rng.randint(1, 3), "xyz")
        ),
    }
    texts = [line_factories[kind]() for _ in range(500)]
    cleaned_df = remove_repeated_lines(documents(spark, texts), block_rows=40)
    assert values(cleaned_df, "text", "removed_lines") == reference_line_dedup(texts)


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    def visit_tiles_spy(tiles_df, *args):
        comparison_counts.append(
            tiles_df.groupBy("tile")
            .count()
            .selectExpr("coalesce(sum(count * count), 0)")
            .first()[0]
        )
        return visit_tiles(tiles_df, *args)

    monkeypatch.setattr("siftline.llm.line_dedup.visit_tiles", visit_tiles_spy)
    rng, comparison_counts = random.Random(3), []
    prefix = random_text(rng, 40)
    texts = [f"{prefix} {random_text(rng, 9)[:18]}." for _ in range(5000)]
    docs_df = documents(spark, [*texts, f"{texts[9][:-5]}!{texts[9][-5:]}"])
    cleaned_df = remove_repeated_lines(docs_df, block_rows=100, chars_per_edit=None)
    assert (
        values(cleaned_df.filter("text = ''"), "doc_id") == [5000]
        and sum(comparison_counts) < 5000
    )


def test_avoids_shuffling_text_of_paragraphs_that_only_share_phrases(
    spark, monkeypatch
):
    def visit_tiles_spy(tiles_df, *args):
        shuffled_row_counts.append(tiles_df.count())
        return visit_tiles(tiles_df, *args)

    monkeypatch.setattr("siftline.llm.line_dedup.visit_tiles", visit_tiles_spy)
    rng, shuffled_row_counts = random.Random(7), []
    phrases = [random_text(rng, 20)[:36] for _ in range(40)]
    texts = [
        "".join(rng.choice(phrases) + random_text(rng, 60)[:120] for _ in range(3))
        for _ in range(1000)
    ]
    cleaned_df = remove_repeated_lines(
        documents(spark, [*texts, f"{texts[9][:200]} whizz {texts[9][200:]}"])
    )
    assert (
        values(cleaned_df.filter("text = ''"), "doc_id") == [1000]
        and sum(shuffled_row_counts) < 50
    )


def test_large_candidate_group_is_shuffled_in_bounded_batches(spark, monkeypatch):
    def visit_tiles_spy(tiles_df, *args):
        shuffled_char_counts.append(
            tiles_df.selectExpr("coalesce(sum(length(line)), 0)").first()[0]
        )
        return visit_tiles(tiles_df, *args)

    monkeypatch.setattr("siftline.llm.line_dedup.visit_tiles", visit_tiles_spy)
    monkeypatch.setattr(
        "siftline.llm.line_dedup._LEAST_WAVE_BYTES", 30_000, raising=False
    )
    rng, shuffled_char_counts = random.Random(10), []
    paragraph = random_text(rng, 40)
    texts = [
        "".join(apply_random_edits(rng, paragraph, rng.randint(7, 13), "xyz"))
        for _ in range(80)
    ]
    cleaned_df = remove_repeated_lines(documents(spark, texts), block_rows=16)
    assert values(cleaned_df, "text", "removed_lines") == reference_line_dedup(texts)
    assert max(shuffled_char_counts) < 60_000 < sum(shuffled_char_counts) / 2


def test_dedup_matches_reference_when_prefiltering_skewed_bucket(
    spark, monkeypatch, either_way
):
    monkeypatch.setattr("siftline.llm.sketches._BLOCK_ROWS", 16)
    rng = random.Random(8)
    prefix = random_text(rng, 12)[:40]
    texts = [
        (prefix + random_text(rng, 60))[: rng.randint(200, 210)] for _ in range(80)
    ]
    texts += [
        "".join(apply_random_edits(rng, text, rng.randint(6, 12), "xyz"))
        for text in texts[::2]
    ]
    cleaned_df = remove_repeated_lines(documents(spark, texts))
    assert values(cleaned_df, "text", "removed_lines") == reference_line_dedup(texts)


def test_equal_length_lines_are_indexed_in_multiple_passes(spark, monkeypatch):
    def packed_entries_spy(batches, **options):
        for batch in original_packed_entries(batches, **options):
            bytes_per_pass[options.get("share", 0)].add(batch.nbytes)
            yield batch

    original_packed_entries = long_lines._packed_entries
    bytes_per_pass = [spark.sparkContext.accumulator(0) for _ in range(3)]
    monkeypatch.setattr(long_lines, "_packed_entries", packed_entries_spy)
    monkeypatch.setattr(long_lines, "_LEAST_PASS_CHARS", 6000)
    rng = random.Random(9)
    texts = [random_text(rng, 40)[:80] for _ in range(300)]
    near_duplicates = [
        "".join(
            "#" if pos % 16 == 8 and pos > 16 else char for pos, char in enumerate(text)
        )
        for text in texts
    ]
    assert (
        values(remove_repeated_lines(documents(spark, texts + near_duplicates)), "text")
        == texts + [""] * 300
    )
    assert (
        max(acc.value for acc in bytes_per_pass)
        < sum(acc.value for acc in bytes_per_pass) / 2
    )


def test_matches_against_removed_lines_and_keeps_blank_or_distinct_short_lines(spark):
    prefix = "a line that is long enough "
    texts = [
        f"{prefix}aaaa\n\nYes.\n \nYes.",
        f"{prefix}aabb\n\nYes!\n ",
        f"{prefix}bbbb",
    ]
    cleaned_rows = values(
        remove_repeated_lines(documents(spark, texts)), "text", "n_lines"
    )
    assert cleaned_rows == [(f"{prefix}aaaa\n\nYes.\n ", 5), ("\nYes!\n ", 4), ("", 1)]


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"!{long_text}?"),
        *[(30, "twice\ntwice")] * 2,
        (None, "twice\nlast"),
    ]
    cleaned_df = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines")
    )
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, ""),
        *[(30, "twice")] * 2,
        (None, "last"),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)
    assert_same_rows(
        cleaned_df.filter("doc_id < 4").select("n_lines"), [(0,), (0,), (2,), (3,)]
    )
    assert_conflicting_columns_preserved(cleaned_df)


def test_shared_line_is_kept_once_across_distinct_texts_with_same_id(spark):
    cleaned_df = remove_repeated_lines(
        documents(spark, [(1, "shared\nleft"), (1, "shared\nright")])
    )
    assert sorted(row.removed_lines for row in cleaned_df.collect()) == [[], [0]]


def test_handles_document_with_many_lines_and_empty_input(spark):
    cleaned_df = remove_repeated_lines(
        documents(spark, ["\n".join(["a", "b"] * 50_000)])
    )
    assert values(cleaned_df.filter("text != ''"), "text", "n_lines") == [
        ("a\nb", 100_000)
    ]
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_sample_output_has_unique_lines_and_drops_only_near_duplicates(spark, data_dir):
    source_rows = read_rows_by_key(data_dir, "documents")
    cleaned_rows = collect_by_key(queries.repeated_lines(spark, data_dir))
    input_lines = {
        line
        for row in source_rows.values()
        for line in row["text"].split("\n")
        if line.strip()
    }
    output_lines = [
        line
        for row in cleaned_rows.values()
        for line in row["text"].split("\n")
        if line.strip()
    ]
    assert set(cleaned_rows) == set(source_rows) and len(output_lines) == len(
        set(output_lines)
    )
    assert all(
        any(is_near_duplicate(line, other) for other in input_lines - {line})
        for line in input_lines - set(output_lines)
    )

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from siftline.llm import queries, queries_sql
from siftline.llm.buckets import as_tiles, pairs_in_tiles
from siftline.llm.minhash import MinHash
from siftline.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows


def reference_components(texts: list[str], width: int) -> list[tuple]:
    word_lists = [spaced_words(ascii_lower(text)) for text in texts]
    shingles = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        min_id, max_id = sorted((component_ids[i], component_ids[j]))
        if (
            min_id != max_id
            and shingles[i]
            and 100 * len(shingles[i] & shingles[j])
            >= 80 * len(shingles[i] | shingles[j])
        ):
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def test_signature_collisions_match_binomial_distribution():
    rng = random.Random(0)
    minhash = MinHash(shingle_words=1)
    word_lists = [
        [f"{pair_id}-{rng.random()}" for _ in range(100)] for pair_id in range(2000)
    ]
    texts = pa.array(
        [
            " ".join(words[word_slice])
            for words in word_lists
            for word_slice in (slice(90), slice(10, None))
        ]
    )
    signatures = np.array(minhash.sketch(texts)[2].to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * minhash.coordinates, rel=0.01)
    assert collisions.var() == pytest.approx(0.16 * minhash.coordinates, rel=0.15)
    assert collisions.min() >= minhash.matches_needed > minhash.coordinates / 2


def test_bucket_members_are_paired_once_unless_both_are_settled(spark):
    columns = (
        "id AS node",
        "id % 3 AS bucket",
        "0.13D AS load",
        "id % 3 = 2 OR id % 3 = 1 AND id % 5 > 0 AS settled",
    )
    members_df = spark.range(120).selectExpr(*columns)
    tiles = (
        as_tiles(members_df)
        .orderBy("tile", "side")
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    nodes = tiles["node"].to_numpy()
    candidate_pairs = [
        tuple(sorted(pair))
        for left, right in pairs_in_tiles(tiles)
        for pair in zip(nodes[left], nodes[right])
    ]
    all_pairs = combinations(members_df.collect(), 2)
    assert sorted(candidate_pairs) == [
        (a.node, b.node)
        for a, b in all_pairs
        if a.bucket == b.bucket and not (a.settled and b.settled)
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_transitive_duplicate_clusters_match_all_pairs_reference(
    spark, small_batches, width
):
    rng, texts = random.Random(width), []
    for _ in range(30):
        words = random_text(rng, rng.randint(1, 200)).split()
        for _ in range(rng.randint(1, 14)):
            words = apply_random_edits(
                rng,
                words,
                rng.randint(0, 1 + len(words) // (5 * width)),
                random_text(rng, 9).split(),
            )
            texts.append(rng.choice([" ", "\n"]).join(words))
    rng.shuffle(texts)
    result_df = find_near_duplicates(documents(spark, texts), minhash=MinHash(width))
    assert_same_rows(result_df, reference_components(texts, width))


def test_large_clusters_near_similarity_threshold_match_reference(spark, either_way):
    rng = random.Random(7)
    base_words = random_text(rng, 120).split()
    extra_words = random_text(rng, 45).split()
    word_lists = [
        apply_random_edits(
            rng, base_words, rng.choice([1, 1, 2, 8, 12]), random_text(rng, 9).split()
        )
        for _ in range(250)
    ]
    word_lists += [
        apply_random_edits(rng, base_words + extra_words, 1, ["other"])
        for _ in range(100)
    ]
    word_lists += [
        base_words + random_text(rng, rng.randint(10, 60)).split() for _ in range(100)
    ]
    texts = [" ".join(words) for words in word_lists] + [
        " ".join(base_words).upper()
    ] * 200
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), minhash=MinHash(2), block_rows=64
    )
    assert_same_rows(result_df, reference_components(texts, 2))


def test_long_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    def as_tiles_spy(members_df):
        tile_row_counts.append((tiles_df := as_tiles(members_df)).count())
        return tiles_df

    monkeypatch.setattr("siftline.llm.signature_join.as_tiles", as_tiles_spy)
    rng, tile_row_counts = random.Random(9), []
    passage = random_text(rng, 200)
    texts = [f"{passage} {random_text(rng, 30)}" for _ in range(1500)]
    result_df = find_near_duplicates(
        documents(spark, [*texts, f"{texts[7]} again"]), block_rows=64
    )
    assert [
        (row.doc_id, row.component_id) for row in result_df.filter("NOT kept").collect()
    ] == [(1500, 7)]
    assert tile_row_counts[0] < 1500 * MinHash().coordinates / 2


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d", "A B C D E", "k l m n o p q", "k l m n o p q r s"]
    result_df = find_near_duplicates(documents(spark, texts), minhash=MinHash(1))
    assert_same_rows(
        result_df, [(0, 4, 0, True), (1, 5, 0, False), (2, 7, 2, True), (3, 9, 3, True)]
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(8), 150_000)
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (19, None),
        (20, long_text),
        (30, "said twice"),
    ]
    duplicate_rows = [
        (21, f"{long_text} more"),
        (30, "said twice"),
        (None, "SAID twice"),
        (31, "ONE"),
    ]
    docs_df = with_conflicting_columns(documents(spark, retained_rows + duplicate_rows))
    component_by_doc = {
        row.doc_id: row.component_id for row in find_near_duplicates(docs_df).collect()
    }
    assert component_by_doc == {
        **{doc_id: doc_id for doc_id, _ in retained_rows},
        21: 20,
        None: 30,
        31: EDGE_CASE_TEXTS.index("one"),
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), retained_rows)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_duplicate_ids_empty_input_and_invalid_config(spark):
    assert (
        drop_near_duplicates(documents(spark, [(1, "a b"), (1, "A  b")])).count() == 1
    )
    assert find_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="too few coordinates"):
        MinHash(similarity=0.1, coordinates=8)


def test_near_duplicates_matches_reference_sql(spark, data_dir, sql):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), sql, queries_sql.NEAR_DUPLICATES
    )

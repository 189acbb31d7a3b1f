from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from siftline.operators import joins
from siftline.operators.checkpoints import materialise_and_measure
from siftline.operators.components import connected_components
from siftline.operators.duplicates import cluster_similar, dedupe_similar
from siftline.operators.self_join import find_similarity_edges
from tests.support import BLANK_TEXTS, assert_same_rows, cosine, words


def edited_copies(seed: int, count: int) -> list[str | None]:
    """Generate texts of roughly 1 to 30 words from a small vocabulary.

    Most are near-duplicates of earlier texts; about a third derive from the first text.
    """
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    token_lists = [rng.sample(vocabulary, 24)]
    while len(token_lists) < count:
        bases = [
            token_lists[0],
            rng.choice(token_lists),
            rng.sample(vocabulary, rng.choice([1, 2, 3, 9, 30])),
        ]
        tokens = [word for word in rng.choice(bases) if rng.random() > 0.06]
        token_lists.append(tokens + rng.sample(vocabulary, rng.randint(0, 2)))
    texts = [*map(" ".join, token_lists), *BLANK_TEXTS]
    rng.shuffle(texts)
    return texts


def find_similar_pairs(texts, threshold) -> list[tuple[int, int, float]]:
    token_sets = [words(text) for text in texts]
    scored = (
        (a, b, cosine(token_sets[a], token_sets[b]))
        for a in range(len(token_sets))
        for b in range(a)
    )
    return [pair for pair in scored if pair[2] >= threshold]


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right, *_ in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(
    ("threshold", "bucket_size"), [(0.9, 256), (0.9, 4), (0.6, 6), (1.0, 256)]
)
def test_deduplication_matches_brute_force(spark, threshold, bucket_size):
    texts = edited_copies(seed=bucket_size, count=300)
    earliest_match = {
        a: (b, score) for a, b, score in reversed(find_similar_pairs(texts, threshold))
    }
    df = spark.createDataFrame(list(enumerate(texts)) * 2, "id INT, text STRING")
    result_df = dedupe_similar(df, "id", "text", threshold, bucket_size=bucket_size)
    assert_same_rows(
        result_df,
        [(i, *earliest_match.get(i, (None, None))) for i in range(len(texts))],
    )


def test_clusters_match_brute_force_without_broadcast(spark, no_broadcast):
    texts = edited_copies(seed=5, count=150)
    sites = [f"site{i % 7}" if i % 11 == 0 else None for i in range(len(texts))]
    same_site_pairs = [
        (a, b)
        for a in range(len(sites))
        for b in range(a)
        if sites[a] and sites[a] == sites[b]
    ]
    components = reference_components(
        range(len(texts)), find_similar_pairs(texts, 0.9) + same_site_pairs
    )
    df = spark.createDataFrame(
        list(zip(range(len(texts)), texts, sites)), "id INT, text STRING, site STRING"
    )
    clusters_df = cluster_similar(
        df, "id", "text", 0.9, col("site"), unit="words", bucket_size=30
    )
    assert_same_rows(
        clusters_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_edge_count_is_linear_for_near_duplicates_with_one_extra_token(spark):
    common_tokens = [f"w{i}" for i in range(40)]
    outlier = [(0, common_tokens[:30] + [f"x{i}" for i in range(4)])]
    cluster = [(i, [*common_tokens, f"own{i}"]) for i in range(1, 3001)]
    edges_df = find_similarity_edges(
        materialise_and_measure(
            spark.createDataFrame(outlier + cluster, "id INT, tokens ARRAY<STRING>")
        ),
        0.9,
    )
    assert_same_rows(edges_df.select("id", "other"), [(i, 1) for i in range(2, 3001)])


def test_edge_count_is_linear_for_near_duplicates_with_replaced_tokens(spark):
    rng = random.Random(3)
    original = [f"w{i}" for i in range(50)]
    replacements = {
        i: [f"e{i}x{j}" for j in range(rng.randint(1, 4))] for i in range(2000)
    }
    cluster = [
        (i, rng.sample(original, 50 - len(tokens)) + tokens)
        for i, tokens in replacements.items()
    ]
    edges_df = find_similarity_edges(
        materialise_and_measure(
            spark.createDataFrame(cluster, "id INT, tokens ARRAY<STRING>")
        ),
        0.9,
    )
    assert len(cluster) - 1 <= edges_df.count() < 10 * len(cluster)


def make_near_duplicate_cluster(count: int) -> list[str]:
    """Generate variants of a 40-word text with up to five words replaced, except for five outliers with nine."""
    rng = random.Random(count)
    original = [f"w{i}" for i in range(40)]
    edit_counts = [rng.randint(1, 5) for _ in range(count - 5)] + [9] * 5
    replacements = [f"e{i}" for i in range(count // 2)]
    return [
        " ".join(rng.sample(original, 40 - n) + rng.sample(replacements, n))
        for n in edit_counts
    ]


def test_cluster_without_common_representative_matches_brute_force(spark):
    texts = make_near_duplicate_cluster(700)
    pairs = find_similar_pairs(texts, 0.9)
    df = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")
    token_sets = materialise_and_measure(
        df.selectExpr("id", "split(text, ' ') AS tokens")
    )
    edges = sorted(find_similarity_edges(token_sets, 0.9, bucket_size=20).collect())
    assert {a: b for a, b, _ in reversed(edges)} == {
        a: b for a, b, _ in reversed(pairs)
    }
    assert reference_components(range(700), edges) == reference_components(
        range(700), pairs
    )


def test_candidate_pair_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    def counting_join(*args, **kwargs):
        pair_counts[-1] += (joined_df := joins.salted_join(*args, **kwargs)).count()
        return joined_df

    for module in ("self_join", "edited_copies"):
        monkeypatch.setattr(f"siftline.operators.{module}.salted_join", counting_join)
    pair_counts = []
    for count in (1500, 6000):
        pair_counts.append(0)
        df = spark.createDataFrame(
            list(enumerate(make_near_duplicate_cluster(count))), "id INT, text STRING"
        )
        find_similarity_edges(
            materialise_and_measure(df.selectExpr("id", "split(text, ' ') AS tokens")),
            0.9,
            bucket_size=20,
        )
    assert 0 < pair_counts[1] < 6 * pair_counts[0]


def test_connected_components_handles_long_chain_star_and_loops(spark):
    chain = [(node, node + 1) for node in range(1000, 1400)]
    star = [(node, 900) for node in range(500, 800)]
    edges = [*chain, *star, (1, 2), (2, 1), (2, 2)]
    components = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame([*edges, (7, 7)], "a INT, b INT")
    )
    assert_same_rows(
        result_df, [(node, min(component)) for node, component in components.items()]
    )


def test_texts_without_tokens_form_singleton_clusters(spark):
    df = spark.createDataFrame([(1, None), (2, "?")], "id INT, text STRING")
    assert_same_rows(cluster_similar(df, "id", "text", 0.9), [(1, 1, 1), (2, 2, 1)])

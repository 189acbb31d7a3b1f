from __future__ import annotations

import math
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from siftline.functions.arrays import token_sets
from siftline.functions.spaces import TextSpace, VectorSpace
from siftline.operators.neighbours import plan_blocks, knn_join, knn_self_join
from siftline.plans import retrieval
from siftline.sources.store import TableStore
from tests.support import collect_by_key, cosine, read_rows_by_key, words

UNUSABLE_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [0.0] * 64,
    *([1.0] * 63 + [invalid] for invalid in (None, math.nan, -math.inf)),
]


def add_vectors(tables, vectors, first_id=0) -> str:
    return tables.add(
        "embeddings",
        [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors, first_id)
        ],
    )


def unit(vectors) -> np.ndarray:
    matrix = np.array(vectors, np.float32).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def collect_neighbours(df) -> dict:
    """Collect (neighbour, score) pairs per id, asserting that they are distinct and ranked by descending score."""
    neighbours = defaultdict(list)
    for query_id, rank, neighbour_id, score in sorted(df.collect()):
        neighbours[query_id].append((neighbour_id, score))
        assert (
            rank == len(neighbours[query_id]) == len(dict(neighbours[query_id]))
            and query_id != neighbour_id
        )
    assert all(
        pairs == sorted(pairs, key=lambda pair: (-pair[1], pair[0]))
        for pairs in neighbours.values()
    )
    return neighbours


@pytest.mark.parametrize("copies", [0, 1000])
def test_vector_knn_approximates_exact_neighbours(spark, tables, copies):
    vectors = np.random.default_rng(1).normal(size=(3000, 64))
    vectors[:copies] = vectors[0]
    add_vectors(tables, [*vectors.tolist(), *UNUSABLE_VECTORS])
    neighbours = collect_neighbours(retrieval.vector_knn_join(spark, tables.dir))
    cosines = unit(vectors) @ unit(vectors).T - 9 * np.eye(3000)
    assert sorted(neighbours) == list(range(3000)) and {
        len(pairs) for pairs in neighbours.values()
    } == {5}
    assert all(
        abs(score - cosines[i, j]) < 1e-12
        for i, pairs in neighbours.items()
        for j, score in pairs
    )
    assert (
        sum(score for pairs in neighbours.values() for _, score in pairs)
        >= 0.93 * np.sort(cosines)[:, -5:].sum()
    )
    assert neighbours == collect_neighbours(
        retrieval.vector_knn_join(spark, tables.dir)
    )


def test_blocking_prunes_most_pairs_with_near_exact_total_similarity(spark, tables):
    vectors = np.random.default_rng(4).normal(size=(100_000, 64))
    num_blocks, num_passes = plan_blocks(len(vectors), VectorSpace(), 5)
    neighbours_df = retrieval.vector_knn_join(
        spark, add_vectors(tables, vectors.tolist())
    ).filter("vec_id < 300")
    exact_sum = np.sort(unit(vectors[:300]) @ unit(vectors).T)[:, -6:-1].sum()
    assert (
        num_passes <= 5
        and num_passes / num_blocks < 0.1
        and sum(row.cosine for row in neighbours_df.collect()) >= 0.92 * exact_sum
    )


def test_cell_training_raises_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr("siftline.operators.cells._MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        retrieval.train_index_cells(spark, data_dir)


def test_knn_returns_all_other_vectors_when_fewer_than_k(spark, tables):
    add_vectors(tables, [[1.0] * 64, [-1.0] * 64, [2.0] * 64])
    neighbours = collect_neighbours(retrieval.vector_knn_join(spark, tables.dir))
    assert neighbours == {
        0: [(2, 1.0), (1, -1.0)],
        1: [(0, -1.0), (2, -1.0)],
        2: [(0, 1.0), (1, -1.0)],
    }


def test_knn_join_finds_exact_matches_for_skewed_queries(spark):
    entries = np.random.default_rng(2).normal(size=(400, 16)).tolist()
    expected_ids = [*range(400), *[7] * 5000]
    queries_df = spark.createDataFrame(
        [(f"q{i:04}", entries[entry_id]) for i, entry_id in enumerate(expected_ids)],
        ["id", "vector"],
    )
    catalog_df = spark.createDataFrame(list(enumerate(entries)), ["id", "vector"])
    neighbours = collect_neighbours(
        knn_join(queries_df, catalog_df, VectorSpace(), k=2, block_size=50)
    )
    assert [pairs[0][0] for pairs in neighbours.values()] == expected_ids


def test_lookalike_prospects_approximate_exact_neighbours(spark, data_dir):
    tokens = {
        key: words(row["description"])
        for key, row in read_rows_by_key(data_dir, "prospect_companies").items()
    }
    top_scores = (
        sorted(cosine(tokens[key], tokens[other]) for other in tokens if other != key)[
            -5:
        ]
        for key in tokens
    )
    exact_sum = sum(score for scores in top_scores for score in scores if score >= 0.5)
    neighbours = collect_neighbours(retrieval.lookalike_prospects(spark, data_dir))
    for key, pairs in neighbours.items():
        assert len(pairs) <= 5 and all(
            0.5 <= score == pytest.approx(cosine(tokens[key], tokens[other]))
            for other, score in pairs
        )
    assert (
        sum(score for pairs in neighbours.values() for _, score in pairs)
        >= 0.95 * exact_sum
    )


def test_block_is_tokenised_once_across_scoring_steps(spark, monkeypatch):
    def token_sets_spy(values, unit):
        tokenised_count.add(len(values))
        return token_sets(values, unit)

    tokenised_count = spark.sparkContext.accumulator(0)
    rng = np.random.default_rng(5)
    monkeypatch.setattr("siftline.functions.spaces.token_sets", token_sets_spy)
    monkeypatch.setattr("siftline.operators.neighbours._ROWS_PER_STEP", 30)
    monkeypatch.setattr("siftline.operators.neighbours._ENTRIES_PER_STEP", 70)
    word_sets = [{f"w{number}" for number in rng.zipf(1.3, 20)} for _ in range(200)]
    texts_df = spark.createDataFrame(
        [(key, " ".join(tokens)) for key, tokens in enumerate(word_sets)],
        ["id", "text"],
    )
    neighbours = collect_neighbours(knn_self_join(texts_df, TextSpace(), 3))
    for query_id, tokens in enumerate(word_sets):
        exact_scores = sorted(
            (cosine(tokens, other) for other in word_sets if other is not tokens),
            reverse=True,
        )
        assert [score for _, score in neighbours[query_id]] == pytest.approx(
            exact_scores[:3]
        )
    # Sampling and key sorting also tokenise every text.
    assert 0 < tokenised_count.value <= 3 * len(word_sets)


def test_rare_tokens_are_excluded_from_dense_block_matrix():
    texts = pa.array([f"common left{i // 2} right{(i + 1) // 2}" for i in range(4000)])
    tracemalloc.start()
    try:
        ranking_scores, score_fn = TextSpace().scorer(texts)(
            np.array([2001]), slice(2000, 2004)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert score_fn(np.zeros(4, int), np.arange(4)).tolist() == [2 / 3, 1, 2 / 3, 1 / 3]
    assert ranking_scores.argmax() == 1 and peak_bytes < 4 << 20


def test_cells_are_converged_partitioned_and_independent_of_file_layout(
    spark, tables, target, tmp_path
):
    vectors = np.random.default_rng(3).normal(size=(900, 64))
    vectors[:300] = vectors[0]
    add_vectors(tables, [*vectors.tolist(), *UNUSABLE_VECTORS])
    assignments = collect_by_key(retrieval.train_index_cells(spark, tables.dir, target))
    cells = np.array([row["cell_no"] for row in assignments.values()])
    points = unit(vectors)
    assert set(cells) == set(range(16)) and len(set(cells[:300])) == 1
    centroids = np.array([points[cells == cell].mean(axis=0) for cell in range(16)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row["centre_distance"] for row in assignments.values()] == pytest.approx(
        distances[range(900), cells], abs=1e-9
    )
    assert (distances.argmin(axis=1) == cells).mean() >= 0.95

    store = TableStore(spark, target)
    assert np.allclose(store.properties("vector_cells")["means"], centroids)
    assert (
        list(collect_by_key(store.read("vector_cells", parts=[3])))
        == np.flatnonzero(cells == 3).tolist()
    )

    multi_file_tables = type(tables)(tmp_path / "pieces")
    for offset in (600, 0, 300):
        add_vectors(multi_file_tables, vectors[offset : offset + 300].tolist(), offset)
    assert (
        collect_by_key(retrieval.train_index_cells(spark, multi_file_tables.dir))
        == assignments
    )


@pytest.mark.parametrize("distinct", [0, 3, 16])
def test_assigns_one_cell_per_distinct_vector_up_to_cell_count(spark, tables, distinct):
    add_vectors(tables, np.eye(64)[:distinct].tolist() * 3 + UNUSABLE_VECTORS)
    assignments = retrieval.train_index_cells(spark, tables.dir).collect()
    assert sorted(row.cell_no for row in assignments) == sorted(
        list(range(distinct)) * 3
    )

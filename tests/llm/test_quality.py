from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siftline.llm import queries
from siftline.llm.boosting import fit_boosted_trees
from siftline.llm.quality import QualityClassifier
from siftline.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import agreement, collect_by_key, read_rows_by_key, values


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, quality INT")


def test_boosted_trees_learn_xor_and_match_manual_traversal():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    targets = ((features[:, 1] > 0.4) ^ (features[:, 3] > -0.3)).astype(int)
    model = fit_boosted_trees(
        features[:4000], targets[:4000], trees=40, depth=3, learning_rate=0.3
    )
    scores = model.probabilities(features[4000:])
    assert ((scores >= 0.5) == targets[4000:]).mean() > 0.96

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 0) -> float:
        while node < 7:
            node = 2 * node + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            )
        return model.leaves[tree, node - 7]

    log_odds = np.array(
        [
            model.prior + sum(get_leaf_value(tree, row) for tree in range(40))
            for row in features[4000:4020]
        ]
    )
    assert scores[:20] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_text_statistics_are_correct_and_independent_of_batching():
    texts = ["Go go go go.\nStop 12!", "12! 12!", *EDGE_CASE_TEXTS]
    batch_stats = text_statistics(pa.array(texts))
    assert batch_stats.tolist() == [
        text_statistics(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]
    first_text_stats = dict(zip(STATISTICS, batch_stats[0]))
    expected = {
        "words": 6,
        "words_per_line": 3,
        "digit_share": 2 / 21,
        "doubled_word_share": 1 / 6,
    }
    assert {name: first_text_stats[name] for name in expected} == pytest.approx(
        expected
    )
    assert np.isfinite(batch_stats).all() and not batch_stats[2:4].any()


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    predictions = collect_by_key(queries.quality_scores(spark, data_dir))
    labels_by_id = read_rows_by_key(data_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    for label in (0, 1):
        held_out_ids = [
            doc_id
            for doc_id, row in labels_by_id.items()
            if predictions[doc_id]["held_out"] and row["quality"] == label
        ]
        assert (
            agreement(
                (predictions[doc_id]["predicted"], label) for doc_id in held_out_ids
            )
            >= 0.95
        )

    flipped_labels = [
        {**row, "quality": row["quality"] ^ predictions[doc_id]["held_out"]}
        for doc_id, row in labels_by_id.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    spark.read.parquet(f"{data_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_key(queries.quality_scores(spark, str(tmp_path))) == predictions


def test_handles_edge_case_rows_and_capped_training_sample(spark):
    rng = random.Random(0)
    texts = [
        random_text(rng, 50) if doc_id % 2 else "BUY!! " * rng.randint(5, 50)
        for doc_id in range(400)
    ]
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    train_df = documents(spark, [*enumerate(texts), (1, texts[1])])
    model = QualityClassifier.fit(train_df, labels(spark, label_rows), max_examples=60)
    assert [
        score >= 0.5 for score in values(model.score(documents(spark, texts)), "score")
    ] == [False, True] * 200

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(rng, 200_000)),
        *[(20, "twice")] * 2,
    ]
    scored_df = model.score(with_conflicting_columns(documents(spark, rows), "score"))
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert scored_df.filter("doc_id < 2").select("score").distinct().count() == 1
    assert_conflicting_columns_preserved(scored_df)


def test_handles_empty_input_and_single_class_labels(spark):
    docs_df = documents(spark, ["a", "b c"])
    empty_df = documents(spark, [])
    empty_model = QualityClassifier.fit(empty_df, labels(spark, []))
    assert (
        values(empty_model.score(docs_df), "score") == [0.5, 0.5]
        and empty_model.score(empty_df).collect() == []
    )
    assert (
        min(
            values(
                QualityClassifier.fit(docs_df, labels(spark, [(0, 1)])).score(docs_df),
                "score",
            )
        )
        > 0.5
    )

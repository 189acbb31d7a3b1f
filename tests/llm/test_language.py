from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from siftline.llm import queries
from siftline.llm.language import LanguageIdentifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import agreement, collect_by_key, read_rows_by_key, values

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"north": "aeikmnstu", "south": "aeilmnorv", "east": "αεικμνστο"}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(list(rows), "text STRING, lang STRING")


def test_scores_match_reference_kernel_ridge_regression(spark):
    rng = random.Random(0)
    examples = [
        (random_text(rng, 4, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(6)
    ]
    test_texts = [random_text(rng, 4, alphabet) for alphabet in ALPHABETS.values()]

    def compute_kernel_matrix(texts: list[str]) -> np.ndarray:
        def extract_ngrams(text: str) -> set[str]:
            return {
                f" {text} "[start : start + size]
                for size in (1, 2, 3, 4)
                for start in range(len(text) + 3 - size)
            }

        pairs = [
            (extract_ngrams(text), extract_ngrams(example))
            for text in texts
            for example, _ in examples
        ]
        return np.reshape(
            [len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in pairs], (len(texts), -1)
        )

    targets = np.array(
        [[lang == label for lang in ALPHABETS] for _, label in examples], float
    )
    dual_coefs = np.linalg.solve(
        compute_kernel_matrix([text for text, _ in examples])
        + 0.1 * np.eye(len(examples)),
        targets,
    )
    predictions_df = LanguageIdentifier.fit(
        make_labelled_df(spark, examples), ridge=0.1
    ).predict(documents(spark, test_texts))
    assert values(predictions_df, "lang_pred") == list(ALPHABETS)
    assert values(predictions_df, "score") == pytest.approx(
        (compute_kernel_matrix(test_texts) @ dual_coefs).max(axis=1).clip(0, 1),
        abs=0.03,
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    predictions = collect_by_key(queries.document_languages(spark, data_dir))
    source_rows = read_rows_by_key(data_dir, "documents")
    assert set(predictions) == set(source_rows) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    held_out_ids = [doc_id for doc_id, row in predictions.items() if row["held_out"]]
    assert (
        agreement(
            (predictions[doc_id]["lang_pred"], source_rows[doc_id]["lang"])
            for doc_id in held_out_ids
        )
        >= 0.98
    )

    masked_label = when(queries.held_out(), "secret").otherwise(col("lang"))
    masked_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "lang", masked_label
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    masked_predictions = values(
        queries.document_languages(spark, str(tmp_path)), "lang_pred"
    )
    assert masked_predictions == [row["lang_pred"] for row in predictions.values()]


def test_learns_rare_language_from_small_sample(spark, either_way):
    rng = random.Random(1)
    class_sizes = {"north": 2000, "south": 300, "east": 3}
    rows = [
        (random_text(rng, 20, ALPHABETS[lang]), lang)
        for lang, size in class_sizes.items()
        for _ in range(size)
    ]
    model = LanguageIdentifier.fit(
        make_labelled_df(spark, rows + rows[:1] * 2000), max_examples=60, landmarks=12
    )
    test_df = documents(
        spark, [random_text(rng, 20, alphabet) for alphabet in ALPHABETS.values()] * 10
    )
    assert values(model.predict(test_df), "lang_pred") == list(ALPHABETS) * 10


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    rows = [
        (random_text(rng, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(5)
    ]
    model = LanguageIdentifier.fit(
        make_labelled_df(
            spark, [*rows, (None, "none"), ("123", "digits"), ("text", None)]
        )
    )
    assert model.languages == sorted(ALPHABETS)
    long_text = "1234 " * 100_000 + random_text(rng, 50, ALPHABETS["east"])
    predictions_df = model.predict(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_TEXTS, long_text]), "score"
        )
    )
    predictions = values(predictions_df, "lang_pred", "score")
    assert predictions[:6] == [("und", 0.0)] * 6 and predictions[-1][0] == "east"
    assert all(lang in ALPHABETS and 0 <= score <= 1 for lang, score in predictions[6:])
    assert_conflicting_columns_preserved(predictions_df)
    assert (
        len(set(model.predict(documents(spark, [(None, "twice")] * 2)).collect())) == 1
    )
    assert model.predict(documents(spark, [])).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageIdentifier.fit(make_labelled_df(spark, []))
    assert values(
        model.predict(documents(spark, ["some text"])), "lang_pred", "score"
    ) == [("und", 0.0)]

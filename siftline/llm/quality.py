"""Score document quality with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from siftline.functions.arrays import to_list_array
from siftline.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from siftline.llm.documents import annotate, deterministic_uniform
from siftline.llm.text_statistics import STATISTICS, text_statistics


@dataclass(frozen=True)
class QualityClassifier:
    """A binary quality classifier whose features come only from the document text."""

    forest: GradientBoostedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        max_examples: int = 50_000,
        num_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.2,
    ) -> QualityClassifier:
        """Train on ``docs`` joined on ``key`` with ``labels``, where 1 is good and 0 is bad.

        At most ``max_examples`` labels are sampled by key hash, which bounds the data that is
        broadcast and collected. Null keys and labels other than 0 and 1 are ignored, and duplicate
        rows count once. With no training examples, the model scores every text 0.5.
        """
        valid_labels_df = labels.select(
            col(key).alias("id"), col(label).cast("int").alias("label")
        )
        valid_labels_df = valid_labels_df.filter(
            "id IS NOT NULL AND label IN (0, 1)"
        ).distinct()
        sampled_labels_df = valid_labels_df.filter(
            deterministic_uniform("id") * valid_labels_df.count() < max_examples
        ).orderBy(deterministic_uniform("id"), "label")
        texts_df = docs.select(col(key).alias("id"), col(text).alias("text"))
        examples_df = texts_df.join(
            broadcast(sampled_labels_df.limit(max_examples)), "id"
        )
        features_df = (
            annotate(
                examples_df, _compute_features, "statistics ARRAY<DOUBLE>", col("text")
            )
            .drop("text")
            .distinct()
        )
        sample = (
            features_df.orderBy(deterministic_uniform("id"), "label", "statistics")
            .limit(max_examples)
            .toArrow()
        )
        feature_matrix = (
            sample["statistics"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(STATISTICS))
        )
        return cls(
            fit_boosted_trees(
                feature_matrix,
                sample["label"].to_numpy(),
                num_trees,
                depth,
                learning_rate,
            )
        )

    def score(
        self, docs: DataFrame, text: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add ``output_col`` with the probability, from 0 to 1, that each document's full text is good.

        Rows are scored independently, without a shuffle, so duplicate rows get the same score. Null is
        scored as an empty text. An existing column with the same name is replaced.
        """
        forest = self.forest

        def predict_probabilities(texts: pa.Array) -> list:
            return [forest.probabilities(text_statistics(texts))]

        return annotate(
            docs, predict_probabilities, f"`{output_col}` DOUBLE", col(text)
        )


def _compute_features(texts: pa.Array) -> list:
    return [to_list_array(text_statistics(texts))]

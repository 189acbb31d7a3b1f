"""Predicting a yes-or-no outcome with MLlib, from a model that is kept in a store and applied from there."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from siftline.sources.store import TableStore


@dataclass(frozen=True)
class OutcomeModel:
    """The probability of a boolean outcome from numeric columns, by logistic regression.

    It is stored as plain weights and applied as a native expression, so it also works on streams.
    """

    store: TableStore
    name: str

    def train(
        self, rows: DataFrame, features: Sequence[str], outcome: str
    ) -> OutcomeModel:
        total, positive = rows.agg(count("*"), count_if(outcome)).first()
        weights, intercept = [0.0] * len(features), math.log(
            (positive + 0.5) / (total - positive + 0.5)
        )
        if 0 < positive < total:
            vector = array_to_vector(array(*features).cast("array<double>"))
            examples = rows.select(
                vector.alias("features"), col(outcome).cast("double").alias("label")
            )
            model = LogisticRegression(
                regParam=min(0.3, 30 / total), maxIter=50, tol=1e-4
            ).fit(examples)
            weights, intercept = model.coefficients.toArray().tolist(), model.intercept
        # Rounding removes the last digits, which vary with the order in which tasks finish.
        rounded = {name: round(weight, 5) for name, weight in zip(features, weights)}
        self.store.describe(
            self.name, {"weights": rounded, "intercept": round(intercept, 5)}
        )
        return self

    def probability(self) -> Column:
        saved = self.store.properties(self.name)
        margin = sum(
            (col(name) * weight for name, weight in saved["weights"].items()),
            lit(saved["intercept"]),
        )
        return 1 / (1 + exp(-margin))


def area_under_roc(rows: DataFrame, probability: str, outcome: str) -> float | None:
    """The chance that a positive row outscores a negative one; None unless both occur.

    Probabilities are taken to four decimals, so the window sees at most 10,001 rows.
    """
    cells = rows.groupBy(F.round(probability, 4).alias("score")).agg(
        count_if(outcome).cast("double").alias("positives"),
        count_if(~col(outcome)).alias("negatives"),
    )
    beaten = F.sum("negatives").over(Window.orderBy("score")) - col("negatives") / 2
    area = "try_divide(sum(positives * beaten), sum(positives) * sum(negatives))"
    return cells.withColumn("beaten", beaten).selectExpr(area).first()[0]

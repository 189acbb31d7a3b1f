"""Predict manually assigned tags from text, using naive Bayes on terms significantly associated with a tag.

Training is a single aggregation regardless of the number of tags: it counts the texts containing each
hashed term per tag value. The stored model is sparse, with weights only for nonzero counts, so it grows
with the training data rather than with terms times tag values. Weights are stored as integers so that
their sums are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    ln,
    map_from_entries,
    regexp_replace,
    rint,
    sha2,
    split,
    struct,
    try_element_at,
    when,
)

from siftline.functions.text import fold
from siftline.functions.values import percent
from siftline.operators.checkpoints import measure
from siftline.operators.joins import apply_to_distinct_values, salted_join
from siftline.sources.store import TableStore

TERM_BUCKETS = 1 << 16

# Synthetic term appended to every text. Its count is the class size and its weight is the class prior.
_BIAS_TERM = TERM_BUCKETS
_WEIGHT_UNIT = 1e-6
_CELLS_PER_CHUNK = 1 << 20
_SMOOTHING = 0.3
# A term is significant if its G statistic is this many standard deviations above the value expected by chance.
_SIGNIFICANCE = 3
# Non-significant terms keep this fraction of their weight, enough to classify a text with no significant terms.
_CHANCE_WEIGHT = 0.02


def with_terms(df: DataFrame, text: str) -> DataFrame:
    """Add ``terms``: the distinct hashed unigrams and bigrams of a text, with all numbers normalised to one token."""
    tokenised_df = df.withColumn(
        "_words", split(regexp_replace(fold(text), "[0-9]+", "0"), " ")
    )
    unigrams = f"transform(_words, word -> pmod(hash(word), {TERM_BUCKETS}))"
    bigrams = f"transform(_words, (word, place) -> pmod(hash(word, get(_words, place + 1)), {TERM_BUCKETS}))"
    return tokenised_df.withColumn(
        "terms", expr(f"array_union({unigrams}, {bigrams})")
    ).drop("_words")


@dataclass(frozen=True)
class TextTagger:
    """A persisted model that predicts tag columns for rows prepared by :func:`with_terms`."""

    store: TableStore
    name: str

    def train(self, df: DataFrame, tags: Sequence[str]) -> TextTagger:
        """Train and save the model, fitting each tag on the rows where it is not null."""
        labels = array(
            *(
                struct(lit(tag).alias("tag"), col(tag).cast("string").alias("value"))
                for tag in tags
            )
        )
        training_df = df.select(
            inline(labels), array_append("terms", _BIAS_TERM).alias("terms")
        ).dropna()
        tag_types = {tag: df.schema[tag].dataType.simpleString() for tag in tags}
        self.store.replace(
            self.name, _weights(training_df), properties={"types": tag_types}
        )
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_<tag>`` column for every tag.

        A prediction is null only if the text is null or the tag had no training examples. Ties resolve
        to the value that sorts first. The model is broadcast if its measured size is small enough and
        joined otherwise; both strategies give the same result.
        """
        tag_types = self.store.properties(self.name)["types"]
        weights_df = self.store.read(self.name)
        packed_weights = measure(_pack_weights_by_class(weights_df))
        df = df.withColumn("_terms", array_append("terms", _BIAS_TERM))
        if packed_weights.count and packed_weights.fits_broadcast:
            df = df.withColumn(
                "_best", _build_broadcast_predictor(packed_weights.rows)("_terms")
            )
        else:
            df = apply_to_distinct_values(
                df,
                "_terms",
                lambda distinct_df: _predict_by_join(distinct_df, weights_df),
            )
        predictions = when(isnotnull("terms"), map_from_entries("_best"))
        prediction_cols = {
            f"predicted_{tag}": try_element_at(predictions, lit(tag)).cast(dtype)
            for tag, dtype in tag_types.items()
        }
        return df.withColumns(prediction_cols).drop("_best", "_terms")


def tag_agreement(df: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return how often ``predicted_<tag>`` matches each tag, over the rows where the tag is not null."""
    tag_counts = [
        struct(
            lit(tag).alias("tag"),
            count(tag).alias("tagged_rows"),
            count_if(col(tag) == col(f"predicted_{tag}")).alias("agreeing"),
        )
        for tag in tags
    ]
    report_df = df.agg(array(*tag_counts).alias("tallies")).select(inline("tallies"))
    return report_df.withColumn("agreement_pct", percent("agreeing", "tagged_rows"))


def _weights(training_df: DataFrame) -> DataFrame:
    """Compute the model weights as (tag, value, term, weight) rows.

    A weight is the term's log-likelihood for a tag value, relative to a value never seen with that term.
    Terms that are not significant under a G-test are down-weighted. Otherwise, the many names and
    numbers that occur in only one or two texts would outweigh the few informative terms.
    """
    counts_df = (
        training_df.withColumn("term", explode("terms"))
        .groupBy("tag", "value", "term")
        .count()
    )
    tag_stats_df = training_df.groupBy("tag").agg(
        count("*").alias("texts"), count_distinct("value").alias("classes")
    )
    class_window = Window.partitionBy("tag", "value")
    term_window = Window.partitionBy("tag", "term")
    class_prior = F.max("count").over(class_window) / col("texts")
    expected_df = counts_df.join(broadcast(tag_stats_df), "tag").withColumn(
        "share", class_prior
    )
    expected_df = expected_df.withColumn(
        "expected", col("share") * F.sum("count").over(term_window)
    )
    g_statistic = F.sum(expr("2 * count * ln(count / expected)")).over(term_window)
    is_significant = g_statistic > expr(
        f"classes - 1 + {_SIGNIFICANCE} * sqrt(2 * (classes - 1))"
    )
    damping = when(is_significant, 1).otherwise(_CHANCE_WEIGHT)
    term_weight = expr(f"ln(1 + count / ({_SMOOTHING}D * classes * share))") * damping
    weight = when(col("term") == _BIAS_TERM, ln("count")).otherwise(term_weight)
    return expected_df.select(
        "tag",
        "value",
        "term",
        rint(weight / _WEIGHT_UNIT).cast("bigint").alias("weight"),
    )


def _predict_by_join(distinct_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Join distinct ``_terms`` rows to the weights and add ``_best``, the most likely (tag, value) per tag."""
    keyed_df = distinct_df.withColumn("text", sha2(col("_terms").cast("string"), 256))
    terms_df = keyed_df.select("text", explode("_terms").alias("term"))
    scores_df = (
        salted_join(terms_df, weights_df, ["term"])
        .groupBy("text", "tag", "value")
        .agg(expr("-sum(weight) AS rank"))
    )
    predictions_df = scores_df.groupBy("text", "tag").agg(
        expr("min(struct(rank, value)).value AS value")
    )
    predictions_df = predictions_df.groupBy("text").agg(
        expr("collect_list(struct(tag, value)) AS _best")
    )
    return keyed_df.join(predictions_df, "text").drop("text")


def _pack_weights_by_class(weights_df: DataFrame) -> DataFrame:
    """Pack the model into one (tag, value, terms, weights) row per class for broadcasting.

    This avoids repeating the tag and value for every weight. Each row holds at most one weight per
    term bucket, regardless of the training set size.
    """
    classes_df = weights_df.groupBy("tag", "value").agg(
        expr("collect_list(struct(term, weight)) AS own")
    )
    return classes_df.selectExpr(
        "tag", "value", "own.term AS terms", "own.weight AS weights"
    )


def _build_broadcast_predictor(packed_df: DataFrame):
    """Broadcast the model and return a UDF that maps terms to the most likely (tag, value) per tag."""
    table = packed_df.toArrow().sort_by([("tag", "ascending"), ("value", "ascending")])
    term_lists = table["terms"].combine_chunks()
    weights = pc.list_flatten(table["weights"]).to_numpy()
    terms = term_lists.flatten().to_numpy()
    class_indices = pc.list_parent_indices(term_lists).to_numpy()
    classes = table.select(["tag", "value"]).to_struct_array().combine_chunks()
    tag_offsets = [0, *pc.run_end_encode(classes.field("tag")).run_ends.to_pylist()]
    term_order = np.argsort(terms, kind="stable")
    postings = class_indices[term_order], weights[term_order], np.bincount(terms)
    broadcast_model = packed_df.sparkSession.sparkContext.broadcast((classes, postings))

    @arrow_udf("array<struct<tag: string, value: string>>")
    def predict_classes(term_lists: pa.Array) -> pa.Array:
        classes, postings = broadcast_model.value
        chunk_size = max(1, _CELLS_PER_CHUNK // (64 * len(classes)))
        predictions = []
        for start in range(0, len(term_lists), chunk_size):
            scores = _compute_class_scores(
                term_lists[start : start + chunk_size], len(classes), *postings
            )
            predictions.append(
                np.column_stack(
                    [
                        low + scores[:, low:high].argmax(axis=1)
                        for low, high in pairwise(tag_offsets)
                    ]
                )
            )
        offsets = np.arange(len(term_lists) + 1, dtype=np.int32) * (
            len(tag_offsets) - 1
        )
        return pa.ListArray.from_arrays(
            offsets, classes.take(np.vstack(predictions).ravel())
        )

    return predict_classes


def _compute_class_scores(
    term_lists: pa.Array,
    width: int,
    class_indices: np.ndarray,
    weights: np.ndarray,
    posting_lengths: np.ndarray,
) -> np.ndarray:
    """Return a matrix of summed weights with one row per text and one column per class.

    Postings must be sorted by term; ``posting_lengths`` holds the number of postings for each term.
    """
    terms = term_lists.flatten().to_numpy()
    text_indices = pc.list_parent_indices(term_lists).to_numpy()
    match_counts = posting_lengths[terms]
    posting_indices = np.arange(match_counts.sum()) + np.repeat(
        np.cumsum(posting_lengths)[terms] - np.cumsum(match_counts), match_counts
    )
    cell_indices = (
        np.repeat(text_indices * width, match_counts) + class_indices[posting_indices]
    )
    return np.bincount(
        cell_indices, weights[posting_indices], len(term_lists) * width
    ).reshape(-1, width)

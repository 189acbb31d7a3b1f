"""Identify languages with a string kernel and kernel ridge regression (Ionescu, Popescu and Cahill, 2016).

The kernel counts the character n-grams shared by two texts, over all lengths up to a maximum, and is
normalised so that self-similarity is 1. The Nyström method (Williams and Seeger, 2001) represents
each text by its kernel values against a small set of landmark texts, and a one-vs-rest ridge
regression is fitted for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, col, lit, row_number

from siftline.functions.arrays import to_list_array, to_matrix
from siftline.llm.batches import to_binary_array, from_binary_array, slice_by_bytes
from siftline.llm.documents import annotate, deterministic_uniform
from siftline.operators.checkpoints import materialise, materialise_and_measure
from siftline.operators.joins import lookup_join

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_NGRAM_HASH_BITS = 16
_EXAMPLES_PER_TASK = 1000
# An odd number near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier that uses only the document text.

    ``weights`` is the product of the landmark n-gram vectors and their regression coefficients, so a single
    matrix multiplication evaluates a batch against all landmarks and scores every language.
    """

    languages: list[str]
    weights: np.ndarray
    longest_gram: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        language: str = "lang",
        max_examples: int = 8_000,
        landmarks: int = 256,
        longest_gram: int = 4,
        ridge: float = 1e-2,
    ) -> LanguageIdentifier:
        """Fit the model on at most ``max_examples`` labelled rows whose text contains a letter.

        Examples and ``landmarks`` are sampled by text hash and balanced across languages where enough
        rows are available. Duplicate texts count once. If there are no training examples, the model
        predicts ``und`` for every text.
        """
        examples = _sample_examples(
            docs.select(col(text).cast("string"), col(language).cast("string")),
            max_examples,
        )
        landmark_df = examples.orderBy("turn", "language").limit(landmarks)
        packed = annotate(
            landmark_df,
            lambda texts: [_pack_ngram_vectors(texts, longest_gram)],
            "grams BINARY",
            col("text"),
        )
        landmark_ngrams = packed.select("grams").toArrow()["grams"].combine_chunks()
        if not len(landmark_ngrams):
            return cls(
                [UNDETERMINED],
                np.zeros((1 << _NGRAM_HASH_BITS, 1), np.float32),
                longest_gram,
            )
        _, bits = from_binary_array(landmark_ngrams, np.uint8)
        bits_bc = docs.sparkSession.sparkContext.broadcast(bits)

        def compute_kernels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                kernels = to_list_array(
                    _project_texts(
                        batch["text"],
                        _unpack_normalised_columns(bits_bc.value),
                        longest_gram,
                    )
                )
                yield batch.select(["language", "turn"]).append_column(
                    "kernels", kernels
                )

        sample = examples.mapInArrow(
            compute_kernels, "language STRING, turn INT, kernels ARRAY<FLOAT>"
        ).toArrow()
        sample = sample.sort_by([("turn", "ascending"), ("language", "ascending")])
        kernels = to_matrix(sample["kernels"].combine_chunks())
        languages, labels = np.unique(
            sample["language"].to_numpy(), return_inverse=True
        )
        # The landmarks sort first, so the leading rows form the landmark-to-landmark kernel matrix.
        normal_matrix = kernels.T @ kernels + ridge * kernels[: len(landmark_ngrams)]
        coefficients = np.linalg.lstsq(
            normal_matrix, kernels.T @ (labels[:, None] == np.arange(len(languages)))
        )[0]
        return cls(
            languages.tolist(),
            _unpack_normalised_columns(bits) @ coefficients.astype(np.float32),
            longest_gram,
        )

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the predicted language as ``lang_pred`` and its regression output, clipped to [0, 1], as ``score``.

        Each text is classified in full and independently, without a shuffle, so duplicate rows get the same
        result. Null texts and texts without letters get ``und`` and a score of 0. Ties resolve to the
        language that sorts first. Existing columns with the output names are overwritten.
        """
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)
        languages = pa.array(self.languages)
        longest_gram = self.longest_gram

        def predict_batch(texts: pa.Array) -> list:
            class_scores = _project_texts(texts, weights_bc.value, longest_gram)
            has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
            labels = languages.take(class_scores.argmax(axis=1))
            scores = class_scores.max(axis=1).astype(np.float64)
            return [
                pc.if_else(has_letter, labels, UNDETERMINED),
                pc.if_else(has_letter, scores.clip(0, 1).round(4), 0.0),
            ]

        return annotate(
            docs, predict_batch, "lang_pred STRING, score DOUBLE", col(text)
        )


def _sample_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Return a deduplicated, stratified sample as (text, language, turn); ``turn`` is the 1-based rank per language."""
    valid = labelled.toDF("text", "language").filter(
        col("language").isNotNull() & col("text").rlike(_LETTER)
    )
    text_counts = materialise_and_measure(
        valid.groupBy("language").agg(approx_count_distinct("text").alias("texts"))
    )
    if text_counts.count > max_examples:
        raise ValueError(
            f"{text_counts.count} languages need more than {max_examples} examples"
        )
    quota = max_examples // max(text_counts.count, 1)
    sample_key = deterministic_uniform(lit(1), "text")
    sampled = lookup_join(valid, text_counts, "language").filter(
        sample_key * col("texts") < 1.25 * quota + 20
    )
    rank = row_number().over(Window.partitionBy("language").orderBy(sample_key))
    ranked = (
        sampled.select("text", "language")
        .distinct()
        .withColumn("turn", rank)
        .filter(col("turn") <= quota)
    )
    return materialise(ranked.repartition(-(-max_examples // _EXAMPLES_PER_TASK)))


def _ngram_presence_vectors(texts: pa.Array, longest_gram: int) -> Iterator[np.ndarray]:
    """Yield presence vectors of hashed, case-insensitive n-grams in chunks of a few dozen texts."""
    for chunk in slice_by_bytes(texts, row_bytes=16 << 10):
        padded = [f" {text or ''} ".lower() for text in texts[chunk].to_pylist()]
        code_points = np.frombuffer(
            "".join(padded).replace("\n", " ").encode("utf-32-le"), np.uint32
        )
        lengths = np.array([len(text) for text in padded])
        row_offsets = np.repeat(np.arange(len(padded)) << _NGRAM_HASH_BITS, lengths)
        ends = np.cumsum(lengths)
        # N-grams that cross a text boundary go to a trailing sentinel slot, which is discarded.
        presence = np.zeros((len(padded) << _NGRAM_HASH_BITS) + 1, bool)
        hashes = np.ones(len(code_points), np.uint32)
        cross_boundary = ends[:0]
        for offset in range(longest_gram):
            hashes = (
                hashes[: len(code_points[offset:])] ^ code_points[offset:]
            ) * _HASH_MULTIPLIER
            indices = row_offsets[: len(hashes)] + (hashes >> 32 - _NGRAM_HASH_BITS)
            indices[cross_boundary[cross_boundary < len(indices)]] = -1
            presence[indices] = True
            cross_boundary = np.append(cross_boundary, np.maximum(ends - offset - 1, 0))
        yield presence[:-1].reshape(len(padded), -1)


def _project_texts(
    texts: pa.Array, projection: np.ndarray, longest_gram: int
) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by ``projection``."""
    matrices = (
        presence.astype(np.float32)
        for presence in _ngram_presence_vectors(texts, longest_gram)
    )
    return np.concatenate(
        [
            matrix @ projection / np.sqrt(matrix.sum(axis=1, keepdims=True))
            for matrix in matrices
        ]
    )


def _pack_ngram_vectors(texts: pa.Array, longest_gram: int) -> pa.Array:
    bits = np.concatenate(
        [
            np.packbits(presence)
            for presence in _ngram_presence_vectors(texts, longest_gram)
        ]
    )
    return to_binary_array(np.full(len(texts), len(bits) // len(texts)), bits)


def _unpack_normalised_columns(bits: np.ndarray) -> np.ndarray:
    """Unpack bit-packed presence vectors into the L2-normalised columns of a matrix."""
    presence = np.unpackbits(bits).reshape(-1, 1 << _NGRAM_HASH_BITS).astype(np.float32)
    presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
    return presence.T

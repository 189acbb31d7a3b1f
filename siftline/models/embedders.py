"""Registry of named embedders. Each maps a text column to unit vectors, or null for blank text.

The built-in embedders use feature hashing (Weinberger et al., 2009), so they capture only lexical similarity.
For semantic similarity, register a trained model with :func:`register_embedder` and :class:`ModelEmbedder`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

from siftline.functions.arrays import to_list_array, token_sets, normalise_rows
from siftline.functions.text import Unit, fold, squash, text_or_null

# The "titled-text" embedder reserves the first TITLE_DIMENSIONS dimensions for the title.
TITLE_DIMENSIONS = 192


@dataclass(frozen=True)
class HashedEmbedder:
    """Concatenates hashed token sets. ``layout`` has one (unit, dimensions, weight) per normalised text from ``inputs``."""

    inputs: Callable[[Column], list[Column]]
    layout: Sequence[tuple[Unit, int, float]]

    def __call__(self, text: Column) -> Column:
        return self.udf()(*self.inputs(text))

    def udf(self):
        layout = self.layout

        @arrow_udf("array<float>")
        def embed(*texts: pa.Array) -> pa.Array:
            blocks = [
                weight * _hash_embed(text, unit, width)
                for text, (unit, width, weight) in zip(texts, layout)
            ]
            vectors = normalise_rows(np.hstack(blocks)).astype(np.float32)
            return to_list_array(vectors, missing=pa.array(~vectors.any(axis=1)))

        return embed


def _hash_embed(normalised_texts: pa.Array, unit: Unit, width: int) -> np.ndarray:
    tokens = token_sets(normalised_texts, unit)
    hashes = tokens.hashes()
    # Slightly unequal weights keep two tokens of opposite sign from cancelling to a zero vector.
    weights = np.where(hashes >> 63, -1.0, 1.0) * (
        1 + (hashes >> 24 & 0xFFFFFFFF) / 2**36
    )
    flat_indices = tokens.rows * width + (hashes % width).astype(np.int64)
    return normalise_rows(
        np.bincount(flat_indices, weights, len(normalised_texts) * width).reshape(
            -1, width
        )
    )


@dataclass(frozen=True)
class ModelEmbedder:
    """Wraps a trained model. ``connect`` runs once per task and returns a function that embeds a list of texts."""

    connect: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]]

    def __call__(self, text: Column) -> Column:
        return self.udf()(*self.inputs(text))

    def inputs(self, text: Column) -> list[Column]:
        return [text_or_null(text)]

    def udf(self):
        """Return an embedding UDF that deduplicates the texts in each batch and skips nulls."""
        connect = self.connect

        @arrow_udf("array<float>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = connect()
            for texts in batches:
                encoded = texts.dictionary_encode()
                vectors = (
                    model(encoded.dictionary.to_pylist())
                    if len(encoded.dictionary)
                    else np.zeros((0, 1))
                )
                yield to_list_array(
                    normalise_rows(np.asarray(vectors, np.float64)).astype(np.float32)
                ).take(encoded.indices)

        return embed.asNondeterministic()


Embedder = HashedEmbedder | ModelEmbedder


def _abbreviation_inputs(text: Column) -> list[Column]:
    """Build name-matching inputs that ignore accents, digits and spacing, and embed "LMNVL" close to "Lumnovel"."""
    normalised = fold(regexp_replace(text, r"\p{M}", ""))
    unaccented = translate(
        normalised, "àáâãäåçèéêëìíîïñòóôõöùúûü", "aaaaaaceeeeiiiinooooouuuu"
    )
    letters = regexp_replace(unaccented, " |(?<!^)[0-9]", "")
    consonants = regexp_replace(letters, "(?<!^)[aeiou]", "")
    return [letters, consonants, left(consonants, lit(4))]


def _titled_text_inputs(text: Column) -> list[Column]:
    """Split at the first newline into a title, which dominates similarity, and a description, which breaks near ties."""
    return [
        squash(substring_index(text, "\n", 1)),
        fold(regexp_extract(text, r"(?s)\n(.*)", 1)),
    ]


_EMBEDDERS: dict[str, Embedder] = {
    "words": HashedEmbedder(lambda text: [fold(text)], [("words", 256, 1.0)]),
    "abbreviations": HashedEmbedder(
        _abbreviation_inputs,
        [("trigrams", 192, 0.7), ("trigrams", 192, 0.6), ("trigrams", 128, 0.6)],
    ),
    "titled-text": HashedEmbedder(
        _titled_text_inputs, [("trigrams", TITLE_DIMENSIONS, 0.96), ("words", 64, 0.28)]
    ),
}


def register_embedder(name: str, embedder: Embedder) -> None:
    """Make an embedder available to indexes and jobs as ``embedder=name``."""
    _EMBEDDERS[name] = embedder


def get_embedder(name: str) -> Embedder:
    """Return the embedder registered as ``name``, or raise ValueError if it is unknown."""
    if name not in _EMBEDDERS:
        raise ValueError(
            f"unknown embedder {name!r}; registered: {', '.join(sorted(_EMBEDDERS))}"
        )
    return _EMBEDDERS[name]

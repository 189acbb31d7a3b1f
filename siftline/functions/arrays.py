"""NumPy views of Arrow batches, for the vectorised steps that run on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from siftline.functions.text import Unit


class TokenSets(NamedTuple):
    """The distinct tokens of a batch of texts, as (row, code) pairs ordered by row."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    sizes: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each pair's token, deterministic across processes."""
        return pd.util.hash_array(
            self.vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )[self.codes]


def token_sets(normalised: pa.Array, unit: Unit) -> TokenSets:
    """Tokenise normalised texts as :func:`siftline.functions.text.tokens` does. Nulls have no tokens."""
    normalised = normalised.fill_null("")
    rows, tokens = _words(normalised) if unit == "words" else _trigrams(normalised)
    encoded = tokens.dictionary_encode()
    pairs = np.sort(rows << 32 | encoded.indices.to_numpy())
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    rows = pairs >> 32
    return TokenSets(
        rows,
        pairs & 0xFFFFFFFF,
        encoded.dictionary,
        np.bincount(rows, minlength=len(normalised)),
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    word_lists = pc.split_pattern(texts, " ")
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return pc.list_parent_indices(word_lists).filter(
        non_empty
    ).to_numpy(), words.filter(non_empty)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return row indices and trigrams, packing each trigram's three 21-bit code points into one integer."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join(padded).encode("utf-32-le"), dtype=np.uint32
    ).astype(np.int64)
    rows = np.repeat(np.arange(len(padded)), [len(text) for text in padded])
    same_row = rows[:-2] == rows[2:]
    packed = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    return rows[:-2][same_row], pa.array(packed[same_row])


def set_cosine(
    overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Compute set cosine similarity, matching :func:`siftline.functions.text.cosine` exactly."""
    overlap = overlap.astype(np.float64)
    product = np.maximum(left_size.astype(np.float64) * right_size, 1.0)
    root = np.sqrt(product)
    return np.where(
        root == np.rint(root), overlap / root, np.sqrt(overlap * overlap / product)
    )


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top ``k`` scores, highest first.

    Ties go to the lowest column index, and -inf is never selected. ``scores`` is modified in place.
    """
    rows = np.arange(len(scores))
    top_cols = np.full((len(scores), min(k, scores.shape[1])), -1)
    for rank in range(top_cols.shape[1]):
        best_cols = scores.argmax(axis=1)
        top_cols[:, rank] = np.where(scores[rows, best_cols] > -np.inf, best_cols, -1)
        scores[rows, best_cols] = -np.inf
    return np.nonzero(top_cols >= 0)[0], top_cols[top_cols >= 0]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack non-null, equal-length vectors as the rows of a matrix."""
    lengths = pc.min_max(pc.list_value_length(vectors)).as_py()
    if vectors.null_count or lengths["min"] != lengths["max"]:
        raise ValueError("vectors must be present and of one length")
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), lengths["max"] or 0)


def to_list_array(matrix: np.ndarray, missing: pa.Array | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with nulls where ``missing`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets), pa.array(matrix.ravel()), mask=missing
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
    return matrix / np.where(norms > 0, norms, 1.0)

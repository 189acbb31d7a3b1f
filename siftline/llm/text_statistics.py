"""Language-independent text statistics that distinguish prose from menus, keyword stuffing and other low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from siftline.llm.batches import find_runs
from siftline.llm.words import RollingHash, Words

# Character classes to count. Each byte is assigned to the first class that contains it.
_CHAR_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "line_break": b"\n",
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "exclamation": b"!?",
    "comma": b",;:",
    "quote": b"'\"()-",
    "symbol": string.punctuation.encode(),
    "control": bytes(range(128)),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_TO_CHAR_CLASS = bytes(
    [byte in members for members in _CHAR_CLASSES.values()].index(True)
    for byte in range(256)
)
_REPEAT_WIDTHS = (1, 2, 5)

STATISTICS = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    *(
        f"{name}_{width}_gram_share"
        for width in _REPEAT_WIDTHS
        for name in ("repeated", "commonest")
    ),
    "words",
    "words_per_line",
    "mean_word_length",
    "word_length_variance",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "sentence_end_share",
    "doubled_word_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text. Null and empty texts produce all zeros."""
    words, n_texts = Words(texts), len(texts)
    class_ids = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    bins = np.repeat(np.arange(n_texts) * len(_CHAR_CLASSES), words.sizes) + class_ids
    counts = dict(
        zip(
            _CHAR_CLASSES,
            np.bincount(bins, minlength=n_texts * len(_CHAR_CLASSES))
            .reshape(n_texts, -1)
            .T,
            strict=True,
        )
    )
    counts["space"] -= 1
    stats = {
        f"{char_class}_share": count / np.maximum(words.sizes - 1, 1)
        for char_class, count in counts.items()
    }

    hashes = words.hashes()
    word_to_text = words.texts()
    lengths = words.ends - words.starts
    rolling_hash = RollingHash(hashes)
    divisor = np.maximum(words.counts, 1)
    for width in _REPEAT_WIDTHS:
        text_ids, starts, ends = words.windows(width)
        run_starts, ngram_counts = find_runs(
            np.sort(
                text_ids << 40 | (rolling_hash.of(starts, ends) >> 24).view(np.int64)
            )
        )
        max_repeats = np.zeros(n_texts, np.int64)
        np.maximum.at(max_repeats, text_ids[run_starts], ngram_counts - 1)
        stats[f"repeated_{width}_gram_share"] = (
            np.bincount(text_ids[run_starts], ngram_counts - 1, n_texts) / divisor
        )
        stats[f"commonest_{width}_gram_share"] = max_repeats / divisor

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_text, word_values, n_texts) / divisor

    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        word_to_text[1:] == word_to_text[:-1]
    )
    stats |= {
        "words": words.counts,
        "words_per_line": words.counts / (counts["line_break"] + 1),
        "mean_word_length": mean_per_text(lengths),
        "word_length_variance": mean_per_text(lengths**2) - mean_per_text(lengths) ** 2,
        "short_word_share": mean_per_text(lengths <= 3),
        "long_word_share": mean_per_text(lengths >= 20),
        "capitalised_word_share": mean_per_text(
            class_ids[words.starts] == _BYTE_TO_CHAR_CLASS[ord("A")]
        ),
        "sentence_end_share": mean_per_text(words.data[words.ends - 1] == ord(".")),
        "doubled_word_share": mean_per_text(repeats_previous),
    }
    return np.column_stack([stats[name] for name in STATISTICS])

"""Helpers for building small test corpora. All texts and edits are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = "doc variant id node bucket line lines first load wrapper host _work _WORK_ _doc _slot _items _host".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "?!",
    "🙂",
    "one",
    "İstanbul ẞ ǅ",
    "a b c\x00d",
    "x" * 70_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows: Iterable) -> DataFrame:
    """Build a DataFrame in shuffled order from (doc_id, text) pairs, or from texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), "doc_id BIGINT, text STRING"
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*CONFLICTING_COLUMNS, "dotted.name", *extra_columns)
        }
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    distinct_rows = (
        df.select(*CONFLICTING_COLUMNS, "`dotted.name`").distinct().collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioubdgklmnprsté"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def apply_random_edits(
    rng: random.Random, tokens: Iterable[str], num_edits: int, vocab: Iterable[str]
) -> list[str]:
    """Return a copy of ``tokens`` with ``num_edits`` random insertions, deletions or substitutions."""
    tokens, vocab = list(tokens), list(vocab)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        tokens[position : position + num_deleted] = rng.choices(vocab, k=num_inserted)
    return tokens

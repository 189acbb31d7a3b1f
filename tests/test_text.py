from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from siftline.functions.arrays import set_cosine, token_sets, top_k_per_row
from siftline.functions.text import cosine, match_band, similarity
from siftline.functions.values import (
    calendar_month,
    two_decimals,
    web_host,
    whole_number,
)
from tests import support

normalised_texts = st.lists(
    st.text("abé7星𠮷", min_size=1, max_size=5), max_size=4
).map(" ".join)


def apply_column_function(spark, column_fn, inputs, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(inputs)), f"id INT, value {data_type}")
    return support.values(
        df.select("id", column_fn(col("value")).alias("result")), "result"
    )


@pytest.mark.parametrize("unit", ["words", "trigrams"])
def test_similarity_matches_brute_force(spark, unit):
    texts = [
        "Café Öst",
        "CAFÉ  öst!",
        "cafe ost",
        "a",
        "a a a b",
        "𠮷野家 本店",
        "𠮷野家",
        "x_y",
        "x y",
        "",
        "?!",
    ]
    pairs = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    scored_df = spark.createDataFrame(pairs, "id INT, a STRING, b STRING").withColumn(
        "score", similarity("a", "b", unit)
    )
    tokenise = getattr(support, unit)
    expected = [support.cosine(tokenise(a), tokenise(b)) for _, a, b in pairs]
    assert support.values(scored_df, "score") == pytest.approx(expected)
    assert apply_column_function(
        spark, lambda text: similarity(text, lit("a"), unit), [None]
    ) == [None]


def test_mathematically_equal_scores_are_equal_doubles(spark):
    cases = [
        (overlap * n, 7, right_size * n * n)
        for overlap, right_size in [(1, 3), (2, 5), (3, 7)]
        for n in range(1, 12)
    ]
    df = spark.createDataFrame(
        [(i, *case) for i, case in enumerate(cases)], "id INT, s INT, a INT, b INT"
    )
    scores = support.values(df.withColumn("score", cosine(df.s, df.a, df.b)), "score")
    assert len(set(scores)) == 3
    assert scores == set_cosine(*map(np.array, zip(*cases))).tolist()


@given(
    st.lists(normalised_texts | st.none(), max_size=6),
    st.sampled_from(["words", "trigrams"]),
)
def test_vectorised_token_overlap_matches_python_sets(texts, unit):
    tokens = token_sets(pa.array(texts, pa.string()), unit)
    expected = [getattr(support, unit)(text) for text in texts]
    actual = [set(tokens.codes[tokens.rows == row]) for row in range(len(texts))]
    assert tokens.sizes.tolist() == [len(token_set) for token_set in expected]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_top_k_per_row_breaks_ties_by_lowest_index_and_skips_masked_cells():
    rows, columns = top_k_per_row(
        np.array([[1.0, 3.0, 3.0], [-np.inf, 0.0, -np.inf]]), 2
    )
    assert list(zip(rows, columns)) == [(0, 1), (0, 2), (1, 1)]


def test_match_band_lower_bounds_are_inclusive(spark):
    bands = apply_column_function(
        spark, match_band, [0.9, 0.8999, 0.7, 0.5, 0.4999, None], "double"
    )
    assert bands == ["near_identical", "strong", "strong", "review", "dissimilar", None]


def test_amounts_are_formatted_in_fixed_point_notation(spark):
    amounts = [1.005, -2.675, 12345678.9, 1e40, math.nan, -math.inf, None]
    expected = [
        "1.01",
        "-2.68",
        "12345678.90",
        "1" + "0" * 40 + ".00",
        None,
        None,
        None,
    ]
    assert apply_column_function(spark, two_decimals, amounts, "double") == expected


def test_invalid_values_become_null(spark):
    assert apply_column_function(
        spark, whole_number, ["$12,500", "9" * 19, "many"]
    ) == [12500, None, None]
    dates = [
        "2024-02-29",
        "02/28/2025",
        "2025-02-29",
        "2025-2-3",
        "2025-02-03\n",
        "0000-01-01",
        None,
    ]
    assert apply_column_function(spark, calendar_month, dates) == [
        "2024-02",
        "2025-02",
        *[None] * 5,
    ]
    websites = [" HTTP://WWW.A.example/x", "www.www.b.example", "https://", None]
    assert apply_column_function(spark, web_host, websites) == [
        "a.example",
        "www.b.example",
        None,
        None,
    ]

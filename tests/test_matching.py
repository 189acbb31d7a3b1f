from __future__ import annotations

import random

import pytest

from siftline.operators.matching import match_catalog, score_pairs
from siftline.operators.verdicts import validate_matches
from tests import support
from siftline.sources.tables import read_table, stream_table
from siftline.streaming.records import stream_merchant_matching
from tests.support import (
    BLANK_TEXTS,
    assert_same_rows,
    physical_plan,
    rank_matches,
    values,
)


def random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = "ab abc bcd café öst 星野 12 x".split()
    return [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 4))) for _ in range(count)
    ]


TEXTS = [*random_texts(1, 40), *["ab abc"] * 30, "unheard of", *BLANK_TEXTS]
CATALOG = dict(enumerate([None, "--", *random_texts(2, 25)]))


def make_input_dfs(spark, texts=TEXTS, catalog=CATALOG):
    records_df = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")
    return records_df, spark.createDataFrame(
        list(catalog.items())[::-1], "key INT, name STRING"
    )


@pytest.mark.parametrize(
    ("unit", "top", "min_score"),
    [("trigrams", 1, 0.0), ("words", 3, 0.0), ("words", None, 0.5)],
)
def test_matches_equal_brute_force(spark, either_way, unit, top, min_score):
    records_df, catalog_df = make_input_dfs(spark)
    matched_df = match_catalog(
        records_df,
        "text",
        catalog_df,
        "key",
        "name",
        unit=unit,
        top=top,
        min_score=min_score,
    )
    expected = [
        (record_id, text, key, CATALOG[key], score, rank)
        for record_id, text in enumerate(TEXTS)
        for rank, (key, score) in enumerate(
            rank_matches(text, CATALOG, getattr(support, unit))[:top], 1
        )
        if support.words(text) and score >= min_score
    ]
    assert_same_rows(matched_df, expected)


def test_score_pairs_ranks_null_texts_last(spark, either_way):
    records_df, catalog_df = make_input_dfs(
        spark, ["b", "?", None], {1: None, 2: "a", 3: "b"}
    )
    scored_df = score_pairs(
        records_df, "text", catalog_df, "key", "name", unit="words"
    ).orderBy("id", "match_no")
    assert [(row.key, row.score, row.match_no) for row in scored_df.collect()] == [
        *[(3, 1.0, 1), (2, 0.0, 2), (1, None, 3)],
        *[(2, 0.0, 1), (3, 0.0, 2), (1, None, 3)],
        *[(1, None, 1), (2, None, 2), (3, None, 3)],
    ]


@pytest.mark.parametrize(("entries", "expected"), [({}, None), ({7: None}, 7)])
def test_keep_unmatched_preserves_records_when_catalog_has_no_names(
    spark, entries, expected
):
    records_df, catalog_df = make_input_dfs(spark, ["a", None], entries)
    matched_df = match_catalog(
        records_df, "text", catalog_df, "key", "name", keep_unmatched=True
    )
    assert values(matched_df, "key") == [expected, None]


def test_small_catalog_plan_has_no_shuffle_and_one_python_udf(spark):
    records_df, catalog_df = make_input_dfs(spark)
    plan = physical_plan(
        match_catalog(records_df, "text", catalog_df, "key", "name").filter(
            "score > 0.5"
        )
    )
    assert "Exchange" not in plan and "Join" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_default_validation_keeps_rejected_matches(spark):
    records_df, catalog_df = make_input_dfs(
        spark, ["Acme Tools", "Zenith"], {1: "ACME tools"}
    )
    validated_df = validate_matches(
        match_catalog(records_df, "text", catalog_df, "key", "name"), "text", "name"
    )
    assert values(validated_df, "match_confirmed", "confidence") == [
        (True, "near_identical"),
        (False, "dissimilar"),
    ]


def test_stream_matching_requires_foreach_batch_for_any_catalog_size(
    spark, tables, either_way
):
    tables.add_texts("merchant_canonical", "canonical_name", ["Acme", "Zenith"])
    tables.add_texts("merchant_transactions", "merchant_name_raw", ["ZENITH"])
    stream_df = stream_table(spark, tables.dir, "merchant_transactions")
    catalog_df = read_table(spark, tables.dir, "merchant_canonical")
    with pytest.raises(ValueError, match="foreachBatch"):
        match_catalog(
            stream_df, "merchant_name_raw", catalog_df, "merchant_id", "canonical_name"
        )
    assert stream_merchant_matching(spark, tables.dir).collect() == [
        ("000", "001", 1.0)
    ]

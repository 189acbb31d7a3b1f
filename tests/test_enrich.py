from __future__ import annotations

import json

import pytest

from siftline.functions.fields import Field, fields_from_example, response_format
from siftline.functions.lexicon import Lexicon, first_sentence_with_cue
from siftline.functions.rules import capture, form_field
from siftline.operators.enrich import classify, enrich, extract_entities, extract_like
from tests.support import BLANK_TEXTS, physical_plan, values, words


def texts(spark, *inputs):
    return spark.createDataFrame(list(enumerate(inputs)), "id INT, text STRING")


def classify_texts(spark, labels, lexicon, *inputs):
    return values(
        classify(texts(spark, *inputs), "text", {"label": labels}, {"label": lexicon}),
        "label",
    )


def test_label_words_are_used_as_default_keywords(spark):
    labels = ["other", "billing_issue", "c++ (legacy)"]
    actual = classify_texts(
        spark,
        labels,
        None,
        "An ISSUE with billing",
        "legacy C",
        "billing or legacy",
        "nothing",
    )
    assert actual == ["billing_issue", "c++ (legacy)", "billing_issue", "other"]


@pytest.mark.parametrize(
    ("pick", "expected"), [("most", "c"), ("first", "b"), ("priority", "a")]
)
def test_label_selection_strategies(spark, pick, expected):
    lexicon = Lexicon({"a": "ant", "b": "bee", "c": "cat, cow*"}, "none", pick)
    assert classify_texts(
        spark, ["none", "b", "a", "c"], lexicon, "bee bee ant cat cows", "beer"
    ) == [expected, "none"]


def test_longer_and_ignored_phrases_suppress_shorter_matches(spark):
    lexicon = Lexicon(
        {"glad": "happy", "sad": "not happy"}, "flat", "priority", ignore="happy hour"
    )
    actual = classify_texts(
        spark, lexicon.labels(), lexicon, "NOT  happy!", "happy hour", "so happy"
    )
    assert actual == ["sad", "flat", "glad"]


def test_output_is_restricted_to_allowed_labels(spark):
    assert classify_texts(
        spark, ["b"], Lexicon({"a": "ant", "b": "bee"}, "a"), "ant"
    ) == ["b"]
    match_all_field = Field("label", capture("(.+)"), labels=("yes",))
    assert values(
        enrich(texts(spark, "yes", "maybe"), "text", [match_all_field]), "label"
    ) == ["yes", None]


@pytest.mark.parametrize("labels", [[], ["a", "a"], ["a", ""], "ab"])
def test_invalid_label_lists_fail_fast(spark, labels):
    with pytest.raises(ValueError, match="labels"):
        classify(texts(spark, "x"), "text", {"label": labels})


def test_blank_text_returns_null(spark):
    assert classify_texts(spark, ["a"], None, *BLANK_TEXTS) == [None] * len(BLANK_TEXTS)
    result_df = extract_entities(
        texts(spark, "?", "word"), "text", ["name"], into="found"
    )
    assert values(result_df, "found") == [None, {"name": None}]


def test_form_field_requires_full_label_match(spark):
    forms = [
        "Issue Type: no\nA: 1 | TYPE:  x y | B: 2",
        "Type\ncell value\nType: later",
        "Type:\nnext line",
        "Types: z",
    ]
    result_df = enrich(
        texts(spark, *forms), "text", [Field("kind", form_field("Type"))]
    )
    assert values(result_df, "kind") == ["x y", "cell value", None, None]


def test_entities_without_rules_use_form_fields_or_default_patterns(spark):
    # The email address is a dummy value.
    note = "Order ID: A-7\nPaid $1,200.50 on 2025-03-04, write to kim@shop.example."
    names = ["order_id", "paid_amount", "date", "contact_email", "colour"]
    result_df = extract_entities(texts(spark, note), "text", names)
    assert values(result_df, *names) == [
        ("A-7", "$1,200.50", "2025-03-04", "kim@shop.example", None)
    ]


def test_fields_and_response_schema_are_inferred_from_sample(spark):
    sample = '{"ok": false, "count": 0, "ratio": 0.0, "name": "", "tags": []}'
    result_df = extract_like(
        texts(spark, "OK: yes\nCount: 1,200 units\nRatio: -0.5"), "text", sample
    )
    assert result_df.dtypes[2:] == [
        ("ok", "boolean"),
        ("count", "bigint"),
        ("ratio", "double"),
        ("name", "string"),
        ("tags", "string"),
    ]
    assert values(result_df, "ok", "count", "ratio", "name") == [
        (True, 1200, -0.5, None)
    ]
    properties = json.loads(response_format(fields_from_example(sample)))[
        "json_schema"
    ]["schema"]["properties"]
    assert [prop["type"] for prop in properties.values()] == [
        "boolean",
        "integer",
        "number",
        "string",
        "string",
    ]


@pytest.mark.parametrize("sample", ["[1]", '"text"', "{}", "{broken"])
def test_sample_must_be_non_empty_json_object(sample):
    with pytest.raises(ValueError):
        fields_from_example(sample)


def test_plan_normalises_text_once_without_shuffle_or_python_udf(spark):
    plan = physical_plan(
        classify(texts(spark, "x"), "text", {"a": ["p", "q"], "b": ["r", "s"]})
    )
    assert plan.count("regexp_replace") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_rules_match_at_end_of_long_text(spark):
    long_text = "filler 🙂 " * 50_000 + "end. The hose leaks.\nSize: 3"
    fields = [
        Field("passage", first_sentence_with_cue("leak*")),
        Field("size", type="bigint"),
    ]
    assert values(
        enrich(texts(spark, long_text), "text", fields), "passage", "size"
    ) == [("The hose leaks.", 3)]

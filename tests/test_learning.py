"""Tests for model training and prediction. Inline call transcripts and chat messages are synthetic."""

from __future__ import annotations

from statistics import mean

import pytest

from siftline.operators.tagging import TextTagger, with_terms
from siftline.plans import learning
from siftline.session import BROADCAST_BYTES, setting
from siftline.sources.store import TableStore
from siftline.sources.tables import stream_table
from siftline.streaming.runner import AppendTable, await_completion
from tests.support import (
    BLANK_TEXTS,
    SourceTables,
    agreement,
    collect_by_key,
    parse_iso_date,
    read_rows_by_key,
    values,
    words,
)

CASES = [
    (learning.learn_chat_moderation, "chat_logs", "message_text"),
    (learning.learn_incident_types, "player_reports", "description"),
    (learning.learn_call_tags, "customer_calls", "transcript"),
    (learning.learn_maintenance_tags, "maintenance_logs", "technician_notes"),
    (learning.learn_prospect_tags, "prospect_companies", "description"),
]


@pytest.mark.parametrize("size", ["data_dir", "large_data_dir"])
@pytest.mark.parametrize(
    ("job", "table", "text"), CASES, ids=[table for _, table, _ in CASES]
)
def test_tagger_generalises_to_held_out_rows(spark, request, size, job, table, text):
    input_dir = request.getfixturevalue(size)
    source = read_rows_by_key(input_dir, table)
    predictions_df = job(spark, input_dir)
    rows = collect_by_key(predictions_df)
    assert set(rows) == {key for key, row in source.items() if words(row[text])}
    assert all(
        row["held_out"] == (key[-1] in "05") and None not in row.values()
        for key, row in rows.items()
    )
    for column in predictions_df.columns[2:]:
        tag = column.removeprefix("predicted_")
        assert (
            agreement(
                (row[column], source[key][tag])
                for key, row in rows.items()
                if row["held_out"]
            )
            >= 0.75
        )


def test_held_out_tags_do_not_leak_into_training(spark, tables, target):
    calls = [
        {
            "call_id": "1",
            "transcript": "wrong invoice",
            "issue_type": "billing",
            "resolved": True,
        },
        {"call_id": "2", "transcript": "no signal", "issue_type": "coverage"},
        {
            "call_id": "5",
            "transcript": "NO SIGNAL",
            "issue_type": "secret",
            "sentiment": "secret",
        },
        *(
            {"call_id": f"blank{i}", "transcript": text}
            for i, text in enumerate(BLANK_TEXTS)
        ),
    ]
    predictions_df = learning.learn_call_tags(
        spark, tables.add("customer_calls", calls * 2), target
    )
    assert values(predictions_df, "predicted_issue_type") == [
        "billing",
        "coverage",
        "coverage",
    ]
    assert (
        values(predictions_df, "predicted_sentiment", "predicted_resolved")
        == [(None, True)] * 3
    )
    assert (
        TableStore(spark, target).properties("call_tags_held_out")["agreement"][0][
            "agreement_pct"
        ]
        == 0
    )


def test_predictions_are_null_without_training_labels(spark, tables):
    tables.add_texts("player_reports", "description", ["one", "two"])
    assert values(
        learning.learn_incident_types(spark, tables.dir), "predicted_incident_type"
    ) == [None, None]


def test_churn_auc_exceeds_random_baseline(spark, large_data_dir, target):
    rows = [
        row
        for row in learning.predict_customer_churn(
            spark, large_data_dir, target
        ).collect()
        if row.held_out
    ]
    churned_scores, retained_scores = (
        [row.churn_probability for row in rows if row.churned == outcome]
        for outcome in (True, False)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in churned_scores
        for neg in retained_scores
    )
    assert auc >= 0.62
    assert TableStore(spark, target).properties("churn_held_out")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.002)


def test_held_out_calls_after_cutoff_do_not_affect_churn_probabilities(
    spark, data_dir, tmp_path
):
    calls = list(read_rows_by_key(data_dir, "customer_calls").values())
    pre_cutoff_ids = {
        call["customer_id"]
        for call in calls
        if parse_iso_date(call["call_date"]) and call["call_date"] < "2025-10-01"
    }
    churn_calls = [
        {
            "call_id": f"later {key}",
            "customer_id": key,
            "call_date": "2025-10-01",
            "issue_type": "churn",
        }
        for key in pre_cutoff_ids - {None}
        if key[-1] in "05"
    ]
    before_df = learning.predict_customer_churn(spark, data_dir)
    after_df = learning.predict_customer_churn(
        spark, SourceTables(tmp_path).add("customer_calls", churn_calls + calls)
    )
    assert set(collect_by_key(before_df)) == pre_cutoff_ids - {None}
    assert values(before_df, "history_calls", "churn_probability") == values(
        after_df, "history_calls", "churn_probability"
    )
    assert all(
        churned
        for held_out, churned in values(after_df, "held_out", "churned")
        if held_out
    )


def test_churn_model_handles_single_class_training_data(spark, tables):
    tables.add_texts(
        "customer_calls", "transcript", [None], customer_id="C1", call_date="2025-01-01"
    )
    assert (
        0
        < learning.predict_customer_churn(spark, tables.dir).first().churn_probability
        < 0.5
    )


def test_saved_tagger_labels_streaming_input(spark, tables, target):
    for key, (text, label) in enumerate(
        [("well played", "safe"), ("shut up", "warning"), ("SHUT UP!", None)], 1
    ):
        tables.add(
            "chat_logs",
            [{"message_id": str(key), "message_text": text, "expected_label": label}],
        )
    learning.learn_chat_moderation(spark, tables.dir, target)
    store = TableStore(spark, target)
    messages_df = with_terms(
        stream_table(spark, tables.dir, "chat_logs"), "message_text"
    )
    labelled_table = AppendTable(
        store, "labelled", TextTagger(store, "chat_moderation").predict(messages_df)
    )
    await_completion(labelled_table.start())
    assert values(labelled_table.read(), "predicted_expected_label") == [
        "safe",
        "warning",
        "warning",
    ]


def test_tagger_supports_high_cardinality_labels(spark, target, either_way):
    text_expr = "concat('put it on shelf ', translate(id % 300, '0123456789', 'abcdefghij')) AS text"
    df = with_terms(
        spark.range(900).selectExpr("id", "id % 300 AS shelf", text_expr), "text"
    )
    predictions_df = (
        TextTagger(TableStore(spark, target), "shelves")
        .train(df, ["shelf"])
        .predict(df)
    )
    assert values(predictions_df, "predicted_shelf") == values(df, "shelf")


def test_predictions_match_with_and_without_broadcast(spark, data_dir, request):
    broadcast_rows = collect_by_key(learning.learn_call_tags(spark, data_dir))
    request.getfixturevalue("no_broadcast")
    assert collect_by_key(learning.learn_call_tags(spark, data_dir)) == broadcast_rows


def test_model_is_broadcast_when_weights_fit_threshold(spark, target):
    label_expr = "concat('a tag value with a rather long name ', id % 4) AS shelf"
    text_expr = "concat_ws(' ', chr(97 + id % 4), translate(string(id), '0123456789', 'ghijklmnop')) AS text"
    df = with_terms(spark.range(400).selectExpr("id", label_expr, text_expr), "text")
    store = TableStore(spark, target)
    tagger = TextTagger(store, "shelves").train(df, ["shelf"])
    with setting(spark, BROADCAST_BYTES, str(20 * store.read("shelves").count())):
        broadcast_df = tagger.predict(df)
    with setting(spark, BROADCAST_BYTES, str(10 * store.read("shelves").count())):
        joined_df = tagger.predict(df)
    plans = [
        result_df._jdf.queryExecution().optimizedPlan().toString()
        for result_df in (broadcast_df, joined_df)
    ]
    assert ["Join" in plan for plan in plans] == [False, True]
    assert (
        values(broadcast_df, "predicted_shelf")
        == values(joined_df, "predicted_shelf")
        == values(df, "shelf")
    )

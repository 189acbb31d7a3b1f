"""Tests for predicted labels and extracted fields: agreement with ground truth, and aggregate reports."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from siftline.plans import entities, extraction, labelling, linking
from siftline.presets.telco import CATEGORY_BY_ISSUE
from tests.support import (
    BLANK_TEXTS,
    agreement,
    assert_same_rows,
    collect_by_key,
    round_half_up,
    read_rows_by_key,
    values,
    words,
)

SEVERE = ("harassment", "hate_speech", "threat")
GRADES = {
    "safe": "safe",
    "offensive_language": "warning",
    **dict.fromkeys(SEVERE, "violation"),
}


def as_grade(severity: str) -> str:
    return severity.replace("ban_worthy", "violation")


def as_category(label: str) -> str:
    return label.split("_")[0].title()


# (job, prediction column, prediction-to-tag converter, source table, ground-truth column)
EVALUATION_CASES = [
    (
        labelling.moderate_chat,
        "moderation_label",
        GRADES.get,
        "chat_logs",
        "expected_label",
    ),
    (entities.enrich_flagged_chat, "severity", as_grade, "chat_logs", "expected_label"),
    (
        extraction.extract_report_details,
        "incident_category",
        str,
        "player_reports",
        "incident_type",
    ),
    (
        extraction.extract_call_details,
        "issue_type",
        str,
        "customer_calls",
        "issue_type",
    ),
    (
        extraction.extract_call_details,
        "customer_sentiment",
        str,
        "customer_calls",
        "sentiment",
    ),
    (
        extraction.extract_call_details,
        "resolution_achieved",
        bool,
        "customer_calls",
        "resolved",
    ),
    (
        extraction.extract_maintenance_causes,
        "failure_category",
        str,
        "maintenance_logs",
        "category",
    ),
    (
        extraction.extract_maintenance_causes,
        "severity",
        str,
        "maintenance_logs",
        "severity",
    ),
    (
        labelling.label_maintenance_logs,
        "failure_category",
        as_category,
        "maintenance_logs",
        "category",
    ),
    (
        labelling.label_maintenance_logs,
        "severity_label",
        str,
        "maintenance_logs",
        "severity",
    ),
]


def compute_label_distribution(pairs) -> list[tuple]:
    """Return (group, label, count, group total, percentage) for each distinct (group, label) pair."""
    pair_counts = Counter(pairs)
    totals = Counter(group for group, _ in pair_counts.elements())
    return [
        (*pair, count, totals[pair[0]], round_half_up(100 * count / totals[pair[0]], 1))
        for pair, count in pair_counts.items()
    ]


@pytest.mark.parametrize(("job", "column", "as_tag", "table", "tag"), EVALUATION_CASES)
def test_predictions_agree_with_ground_truth(
    spark, data_dir, job, column, as_tag, table, tag
):
    source = read_rows_by_key(data_dir, table)
    predictions = collect_by_key(job(spark, data_dir))
    pairs = [
        (as_tag(row[column]), source[key][tag])
        for key, row in predictions.items()
        if row[column] is not None
    ]
    assert agreement(pairs) >= 0.75


@pytest.mark.parametrize(
    ("job", "table", "text"),
    [
        (labelling.moderate_chat, "chat_logs", "message_text"),
        (labelling.label_calls, "customer_calls", "transcript"),
        (labelling.label_lead_quality, "prospect_companies", "description"),
        (labelling.label_maintenance_logs, "maintenance_logs", "technician_notes"),
        (extraction.extract_report_details, "player_reports", "description"),
    ],
)
def test_labels_ignore_case_and_are_null_only_for_blank_text(
    spark, data_dir, tables, job, table, text
):
    texts = [
        *(row[text] for row in read_rows_by_key(data_dir, table).values()),
        *BLANK_TEXTS,
    ]
    key_col = next(iter(next(iter(read_rows_by_key(data_dir, table).values()))))
    all_texts = [*texts, *(value and value.upper() for value in texts)]
    tables.add(
        table,
        [
            {key_col: f"{i:06}", text: value, "created_at": "2025"}
            for i, value in enumerate(all_texts)
        ],
    )
    labelled_df = job(spark, tables.dir)
    labels = values(labelled_df, *labelled_df.columns[1:])
    assert labels[: len(texts)] == labels[len(texts) :]
    assert [row[-1] is None for row in labels] == [
        not words(value) for value in all_texts
    ]


def test_chat_reports_match_label_counts(spark, data_dir):
    labels = values(
        labelling.moderate_chat(spark, data_dir), "expected_label", "moderation_label"
    )
    matrix = compute_label_distribution(pair for pair in labels if None not in pair)
    assert_same_rows(labelling.chat_confusion_matrix(spark, data_dir), matrix)
    overall = [
        row[1:]
        for row in compute_label_distribution(("all", label) for _, label in labels)
    ]
    assert_same_rows(labelling.chat_label_shares(spark, data_dir), overall)


def test_severity_and_lead_reports_match_label_counts(spark, any_dir):
    severities = values(
        labelling.label_maintenance_logs(spark, any_dir),
        "severity_original",
        "severity_label",
    )
    matrix = compute_label_distribution(pair for pair in severities if None not in pair)
    assert_same_rows(
        labelling.severity_confusion_matrix(spark, any_dir), [row[:4] for row in matrix]
    )
    leads = compute_label_distribution(
        values(
            labelling.label_lead_quality(spark, any_dir),
            "funding_stage",
            "lead_quality",
        )
    )
    assert_same_rows(
        labelling.lead_quality_by_funding_stage(spark, any_dir),
        [row[:4] for row in leads],
    )


def test_call_label_agreement_maps_issue_types_to_categories(spark, data_dir):
    calls = read_rows_by_key(data_dir, "customer_calls")
    labels = collect_by_key(labelling.label_calls(spark, data_dir))
    pairs = [
        (calls[key]["issue_type"], row["call_category"]) for key, row in labels.items()
    ]
    pairs, expected = [pair for pair in pairs if None not in pair], {}
    for tag in {None, *dict(pairs)}:
        tag_pairs = [pair for pair in pairs if tag in (None, pair[0])]
        match_count = sum(
            CATEGORY_BY_ISSUE.get(issue) == label for issue, label in tag_pairs
        )
        top_label = Counter(sorted(label for _, label in tag_pairs)).most_common(1)[0][
            0
        ]
        expected[tag] = (
            tag,
            len(tag_pairs),
            match_count,
            round_half_up(100 * match_count / len(tag_pairs), 1),
            top_label,
        )
    assert expected[None][3] >= 75
    assert_same_rows(labelling.call_label_agreement(spark, data_dir), expected.values())
    assert_same_rows(
        labelling.call_confusion_matrix(spark, data_dir),
        compute_label_distribution(pairs),
    )


def test_explicit_signals_determine_lead_quality(spark, tables):
    texts = [
        "Budget approved.",
        "BUDGET APPROVED, but asked not to be contacted",
        "Hiring is frozen; budget approved",
    ]
    tables.add_texts(
        "prospect_companies", "description", texts, created_at="2025-01-01"
    )
    labelled_df = labelling.label_lead_quality(spark, tables.dir)
    assert values(labelled_df, "lead_quality") == [
        "hot_lead",
        "not_qualified",
        "hot_lead",
    ]


def test_transaction_risk_increases_with_amount(spark, tables):
    amounts = [-0.005, 1.005, 300.0, 2000.0, 1e21, math.nan, None]
    merchant = {"merchant_name_raw": "$5 Shop"}
    rows = [
        {"transaction_id": str(key), "amount": amount, **merchant}
        for key, amount in enumerate(amounts)
    ]
    labelled_df = labelling.label_transaction_risk(
        spark, tables.add("merchant_transactions", rows * 2)
    )
    formatted_amounts = ["-0.01", "1.01", "300.00", "2000.00", f"{10**21}.00"]
    assert values(labelled_df, "record_text") == [
        *(f"Transaction of ${amount} at $5 Shop" for amount in formatted_amounts),
        None,
        None,
    ]
    assert values(labelled_df, "risk_label")[1:] == [
        "low_risk",
        "medium_risk",
        "high_risk",
        "potential_fraud",
        None,
        None,
    ]


def test_incident_counts_and_top_prospects_match_extraction_tables(spark, any_dir):
    counts_df = extraction.incident_counts(spark, any_dir)
    groups = Counter(
        values(
            extraction.extract_report_details(spark, any_dir), *counts_df.columns[:3]
        )
    )
    assert_same_rows(counts_df, [(*group, count) for group, count in groups.items()])
    top_df = extraction.top_prospects_by_fit(spark, any_dir)
    scored = [
        row
        for row in values(
            extraction.extract_prospect_facts(spark, any_dir), *top_df.columns[1:]
        )
        if row[-1]
    ]
    assert {row[-1] for row in scored} <= set(range(1, 11))
    expected_top = sorted(scored, key=lambda row: -row[-1])[:20]
    assert_same_rows(top_df, [(rank, *row) for rank, row in enumerate(expected_top, 1)])


def test_resolution_rates_match_extraction_table(spark, any_dir):
    outcomes = defaultdict(list)
    for row in extraction.extract_call_details(spark, any_dir).collect():
        outcomes[row.issue_type, row.churn_risk].append(bool(row.resolution_achieved))
    expected = [
        (*group, len(flags), round_half_up(100 * sum(flags) / len(flags), 1))
        for group, flags in outcomes.items()
    ]
    assert_same_rows(extraction.call_resolution_rates(spark, any_dir), expected)


def test_downtime_report_matches_extraction_table(spark, any_dir):
    logs = read_rows_by_key(any_dir, "maintenance_logs")
    groups = defaultdict(list)
    expected = []
    for row in extraction.extract_maintenance_causes(spark, any_dir).collect():
        groups[row.failure_category, row.severity].append(
            (logs[row.log_id]["downtime_hours"], row.supplier_involved)
        )
    for group, group_rows in groups.items():
        hours = [
            value
            for value, _ in group_rows
            if value is not None and math.isfinite(value)
        ]
        mean = round_half_up(math.fsum(hours) / len(hours), 2) if hours else None
        expected.append(
            (
                *group,
                len(group_rows),
                mean,
                sum(bool(involved) for _, involved in group_rows),
            )
        )
    assert_same_rows(extraction.downtime_by_failure_category(spark, any_dir), expected)


def test_review_queue_ranks_players_without_join_fanout(spark, data_dir):
    labels = values(
        labelling.moderate_chat(spark, data_dir), "player_id", "moderation_label"
    )
    message_counts = Counter(player for player, _ in labels)
    severe_counts = Counter(player for player, label in labels if label in SEVERE)
    reporters = defaultdict(list)
    for row in read_rows_by_key(data_dir, "player_reports").values():
        if row["status"] == "pending_review" and row["reported_player_id"] is not None:
            reporters[row["reported_player_id"]].append(row["reporting_player_id"])
    queue = [
        (
            key,
            len(ids),
            len(set(ids) - {None, key}),
            message_counts[key],
            severe_counts[key],
        )
        for key, ids in reporters.items()
    ]
    ranked = enumerate(sorted(queue, key=lambda row: (-row[4], -row[2], row[0])), 1)
    assert_same_rows(
        linking.player_review_queue(spark, data_dir),
        [(rank, *row) for rank, row in ranked],
    )

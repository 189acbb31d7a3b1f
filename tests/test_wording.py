"""Tests for the built-in classifiers on wording that differs from the sample tables. All sentences are synthetic."""

from __future__ import annotations

import pytest

from siftline.plans import entities, extraction, labelling
from tests.support import agreement, values

NOTES = ("maintenance_logs", "technician_notes")
CHAT = ("chat_logs", "message_text")
REPORTS = ("player_reports", "description")
CALLS = ("customer_calls", "transcript")
LEADS = ("prospect_companies", "description")

# Held-out examples, some of which contain no lexicon keywords. Do not extend the lexicons to fit them.
UNSEEN_EXAMPLES = {
    (labelling.moderate_chat, CHAT, "moderation_label"): {
        "Anyone up for another round after this?": "safe",
        "That was not stupid at all, clever move": "safe",
        "I can find you some potions at the market": "safe",
        "No threat on the left flank, push now": "safe",
        "What an idiot, you walked right into it": "offensive_language",
        "You play like a broken toaster": "offensive_language",
        "Just uninstall, the whole server laughs at you": "harassment",
        "People of your kind ruin every country": "hate_speech",
        "I know where you live and I am on my way": "threat",
        "One day I will break your legs": "threat",
    },
    (labelling.label_maintenance_logs, NOTES, "severity_label"): {
        "Press halted after the motor burned out": "critical",
        "Had to hit the emergency stop when the chain let go": "critical",
        "The whole hall is standing until we get a new pump": "critical",
        "Filler is on reduced speed until Friday": "major",
        "Two orders delayed while we swap the drive": "major",
        "We lose a third of our throughput to jams": "major",
        "Slight rattle in the cover, not critical": "minor",
        "It isn't a major problem, only a scuffed label": "minor",
        "Routine check of the air dryer, all in order": "informational",
        "Logged the meter reading as usual": "informational",
    },
    (labelling.label_calls, CALLS, "call_category"): {
        "Why was I charged twice in March?": "billing_issue",
        "There is an amount on my invoice that I cannot place": "billing_issue",
        "You debited far too much from my bank": "billing_issue",
        "The wifi dies whenever it rains": "technical_problem",
        "I get no signal in the kitchen": "technical_problem",
        "Web pages take minutes to open": "technical_problem",
        "Could I move up to a bigger package?": "plan_change_request",
        "I am switching unless you beat their price": "churn_risk",
        "What time does your shop open?": "general_enquiry",
        "Your engineer was so friendly, please thank them": "positive_feedback",
    },
    (labelling.label_lead_quality, LEADS, "lead_quality"): {
        "Their head of data asked us for a demo next week": "hot_lead",
        "They put out a tender for a new warehouse": "hot_lead",
        "The contract only lacks a signature": "hot_lead",
        "Two analysts joined our webinar": "warm_lead",
        "Currently evaluating several vendors": "warm_lead",
        "They are not ready to buy and not evaluating anything": "cold_lead",
        "Told us twice that they are not interested": "cold_lead",
        "A bakery with four branches": "cold_lead",
        "The firm went out of business in May": "not_qualified",
        "It is one of our own subsidiaries": "not_qualified",
    },
}


@pytest.mark.parametrize(
    ("job", "source", "text", "expected"),
    [
        (
            extraction.extract_maintenance_causes,
            NOTES,
            "Not critical, no hazard",
            {"severity": "minor"},
        ),
        (
            extraction.extract_maintenance_causes,
            NOTES,
            "There wasn't any smoke, no hazard",
            {"safety_risk": False},
        ),
        (
            extraction.extract_maintenance_causes,
            NOTES,
            "No supplier to blame",
            {"supplier_involved": True},
        ),
        (
            labelling.moderate_chat,
            CHAT,
            "I will find you a better sword",
            {"moderation_label": "safe"},
        ),
        (
            extraction.extract_report_details,
            REPORTS,
            "Nice player, filed by accident",
            {"severity_level": "low", "recommended_action": "manual_review"},
        ),
        (
            extraction.extract_call_details,
            CALLS,
            "I am not upset",
            {"customer_sentiment": "neutral"},
        ),
        (
            labelling.label_lead_quality,
            LEADS,
            "Unsubscribed. Budget approved.",
            {"lead_quality": "hot_lead"},
        ),
        (
            entities.enrich_product_documents,
            ("product_documents", "document_text"),
            "Personal loan for good credit. Card not required.",
            {"product_type": "unsecured_loan"},
        ),
    ],
)
def test_handles_negations_and_explicit_statements(
    spark, tables, job, source, text, expected
):
    assert (
        job(spark, tables.add_texts(*source, [text])).select(*expected).first().asDict()
        == expected
    )


@pytest.mark.parametrize(("job", "source", "column"), UNSEEN_EXAMPLES)
def test_accuracy_on_unseen_examples_meets_threshold(
    spark, tables, job, source, column
):
    labels_by_text = UNSEEN_EXAMPLES[job, source, column]
    assert (
        agreement(
            zip(
                values(job(spark, tables.add_texts(*source, labels_by_text)), column),
                labels_by_text.values(),
            )
        )
        >= 0.7
    )

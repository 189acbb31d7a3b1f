"""Compare entity extraction with pure-Python reference implementations. The edge-case texts are synthetic."""

from __future__ import annotations

import json
import time

import pytest

from siftline.plans import entities, extraction
from tests.support import BLANK_TEXTS, collect_by_key, first, read_rows_by_key, words

MONEY = r"\$\d+(?:,\d\d\d)*"
SUM = r"\$\d+(?:\.\d+)?(?:[KMB]\b)?"
RATE = r"\d+(?:\.\d+)?%"
BATCH = r"\bLOT[- ]\d{4}[- ]\d+\b"
READING = r"\b\d+(?:\.\d+)? ?(?:%|(?:mm/s|mm|ms|bar|amps|°C)\b)"
EDGE_CASE_TEXTS = [
    "Nearly 3 rounds near  Old Mill; CLIPS and a Replay. @plr7_x @y",
    "Agent: $5 within 2 weeks\nCustomer: my Mobile bill is $1,204.50, not $3. Fix it WITHIN 48 HOURS",
    "Raised $2.5M. Revenues flat; revenue was about $900k, up 12.5%. 1,200 staff. It runs on A + B",
    "Maximum of $5,000 for 12–24 Months. Income: none. Fee 1%, APR from 3% to 4.5%",
    "Vendor: Acme. lot 2024 0000017 at 4.2 mm/s. ACTION: none. Work order 77",
    *BLANK_TEXTS,
]


def lower_or_none(text: str | None) -> str | None:
    return text and text.lower()


def report(text: str) -> dict:
    return {
        "location_in_game": first(r"\bnear\s+(\w+\s+\w+)", text),
        "evidence_type": lower_or_none(
            first(r"\b(screenshot|replay|clip|recording)\b", text)
        )
        or "none",
        "duration_of_incident": first(r"\b\d+ (?:seconds|minutes|rounds)\b", text),
    }


def prospect(text: str) -> dict:
    return {
        "company_size": first(r"(\d[\d,]*)\s+(?:employees|staff)\b", text),
        "funding_amount": first(rf"\braised\s+({SUM})", text),
        "annual_revenue": first(SUM, text, after="revenue"),
        "growth_rate": first(RATE, text),
        "technology_platform": first(r"\b(?:stack:|runs on\b)([^.]*)", text),
        "pain_point": first(r"\bchallenge:([^.]*)", text),
    }


def call(text: str) -> dict:
    customer_text = "\n".join(
        line for line in text.split("\n") if line.lower().startswith("customer:")
    )
    return {
        "amount_disputed": first(MONEY + r"(?:\.\d+)?", customer_text),
        "service_affected": lower_or_none(
            first(r"\b(broadband|mobile|landline|television)\b", text)
        ),
        "resolution_timeline": first(r"\bwithin\s+(\d+\s+(?:hours|days))\b", text),
    }


def note(text: str) -> dict:
    return {
        "component_batch_id": first(BATCH, text),
        "supplier_name": first(r"^:?([^.]*)", text, after="supplier|vendor"),
        "measurement_value": first(READING, text),
        "corrective_action_taken": first(r"\baction:([^.]*)", text),
    }


def typed_note(text: str) -> dict:
    batch = first(BATCH, text)
    reading = first(READING, text)
    order = first(r"\bwork order\s+(\d+)", text)
    return {
        "component_batch_id": batch and batch.upper().replace(" ", "-"),
        "reading": reading and float(first(r"[\d.]+", reading)),
        "work_order": order and int(order),
        "supplier_involved": (
            bool(words(text) & {"supplier", "vendor"}) if words(text) else None
        ),
    }


def product(text: str) -> dict:
    return {
        "minimum_income": first(MONEY, text, after="income"),
        "maximum_amount": first(MONEY, text, after="maximum|max"),
        "apr_range": first(rf"{RATE}(?:\s*(?:-|–|to)\s*{RATE})?", text, after="apr"),
        "loan_term": first(r"\b\d+(?:\s*(?:-|–|to)\s*\d+)? (?:months|years)\b", text),
    }


# (job, table, text column, reference extractor, columns that must be substrings of the text)
CASES = [
    (
        entities.report_entities,
        "player_reports",
        "description",
        report,
        ["reported_player_action"],
    ),
    (entities.prospect_entities, "prospect_companies", "description", prospect, []),
    (
        entities.call_entities,
        "customer_calls",
        "transcript",
        call,
        ["issue_description", "customer_request", "resolution_offered"],
    ),
    (
        entities.maintenance_entities,
        "maintenance_logs",
        "technician_notes",
        note,
        ["failure_symptom"],
    ),
    (
        entities.enrich_product_documents,
        "product_documents",
        "document_text",
        product,
        [],
    ),
    (
        extraction.extract_by_example,
        "maintenance_logs",
        "technician_notes",
        typed_note,
        [],
    ),
    (
        extraction.extract_call_details,
        "customer_calls",
        "transcript",
        lambda _: {},
        ["key_complaint"],
    ),
    (
        extraction.extract_product_terms,
        "product_documents",
        "document_text",
        lambda _: {},
        ["key_benefit"],
    ),
]


@pytest.mark.parametrize("awkward", [False, True], ids=["sample", "awkward"])
@pytest.mark.parametrize(
    ("job", "table", "column", "read", "passages"),
    CASES,
    ids=[job.__name__ for job, *_ in CASES],
)
def test_entities_match_reference(
    spark, data_dir, tables, awkward, job, table, column, read, passages
):
    input_dir = (
        tables.add_texts(table, column, EDGE_CASE_TEXTS, created_at="2025-01-01")
        if awkward
        else data_dir
    )
    source = read_rows_by_key(input_dir, table)
    actual = collect_by_key(job(spark, input_dir))
    assert set(actual) == set(source)
    for key, row in actual.items():
        text = source[key][column] or ""
        assert row == row | read(text)
        assert all((row[name] or "") in text for name in passages)


def test_response_json_matches_typed_fields(spark, tables):
    extracted_df = extraction.extract_by_example(
        spark, tables.add_texts("maintenance_logs", "technician_notes", EDGE_CASE_TEXTS)
    )
    responses = [
        json.loads(row["response_json"] or "null")
        for row in collect_by_key(extracted_df).values()
    ]
    assert responses == [
        typed_note(text) if words(text) else None for text in EDGE_CASE_TEXTS
    ]


def test_only_flagged_messages_are_enriched(spark, data_dir):
    messages = read_rows_by_key(data_dir, "chat_logs")
    actual = collect_by_key(entities.enrich_flagged_chat(spark, data_dir))
    assert set(actual) == {
        key
        for key, row in messages.items()
        if row["expected_label"] not in (None, "safe")
    }
    for key, row in actual.items():
        text = messages[key]["message_text"] or ""
        assert (
            row["target_player"] == first("(?a)@([a-z0-9]+)", text.upper())
            and (row["offensive_term"] or "") in text
        )


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        *(case[:3] for case in CASES[:5]),
        (entities.transaction_entities, "merchant_transactions", "merchant_name_raw"),
    ],
)
def test_long_repetitive_texts_finish_within_time_limit(
    spark, tables, job, table, column
):
    fragments = [
        " ",
        "1",
        ",000",
        "1.",
        "a",
        "a ",
        "\n",
        "|",
        ".",
        "$1",
        "near ",
        "APR ",
    ]
    tables.add_texts("merchant_canonical", "canonical_name", ["Acme"])
    tables.add_texts(
        table,
        column,
        [fragment * 200_000 + "7" for fragment in fragments],
        created_at="2025-01-01",
    )
    start_time = time.monotonic()
    assert len(job(spark, tables.dir).collect()) == len(fragments)
    assert time.monotonic() - start_time < 120

"""Tests for incremental jobs under temporary model outages and micro-batch backlogs. All rows are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from siftline.models.endpoints import Endpoint, register_endpoint
from siftline.sources.store import TableStore
from siftline.streaming import gold, records
from siftline.streaming.layers import ENRICHED, GOLD
from tests.support import assert_same_rows, make_form_pdf, make_upload_row, values

# (job, source table, row factory). The factory builds the n-th row, whose text ends in n.
JOBS = {
    "surveys": (
        gold.surveys_to_gold,
        "document_files",
        lambda n: make_upload_row(f"telco/a/{n}.pdf", make_form_pdf(f"NPS Score: {n}")),
    ),
    "chat": (
        records.stream_chat_moderation,
        "chat_logs",
        lambda n: {"message_id": f"{n}", "message_text": f"{n}"},
    ),
    "products": (
        records.stream_product_terms,
        "product_documents",
        lambda n: {"product_id": f"{n}", "document_text": f"{n}"},
    ),
    "prospects": (
        records.stream_prospect_upserts,
        "prospect_companies",
        lambda n: {
            "prospect_id": f"{n % 3}",
            "created_at": f"{n}",
            "description": f"{n}",
        },
    ),
}


@pytest.fixture
def outage(tmp_path) -> Path:
    """Register the "flaky" endpoint, which fails on odd numbers while the returned marker file exists."""
    marker = tmp_path / "outage"

    def client(prompt: str, response_format: str) -> str:
        number = int(prompt.split()[-1])
        if number % 2 and marker.exists():
            raise ConnectionError("the server is down")
        numeric_fields = dict.fromkeys(
            ("nps_score", "apr_low", "apr_high", "employee_count"), number
        )
        return json.dumps({**numeric_fields, "moderation_label": "threat"})

    register_endpoint("flaky", Endpoint(lambda: client, attempts=1))
    marker.touch()
    return marker


@pytest.mark.parametrize("name", JOBS)
def test_output_after_outage_recovery_matches_clean_run(
    spark, tables, target, outage, caplog, name
):
    job, table, make_row = JOBS[name]
    for numbers in ((1, 2, -1), (4, 5)):
        outage_rows = job(
            spark,
            tables.add(table, [make_row(number) for number in numbers]),
            target,
            "flaky",
        ).collect()
    assert "the server is down" in caplog.text
    outage.unlink()
    expected = job(spark, tables.dir, model="flaky").collect()
    assert set(outage_rows) != set(expected)
    for _ in range(2):
        assert_same_rows(job(spark, tables.dir, target, "flaky"), expected)


def test_interrupted_retry_does_not_duplicate_rows(
    spark, tables, target, outage, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("the application is lost")

    job, table, make_row = JOBS["products"]
    job(spark, tables.add(table, [make_row(1), make_row(2)]), target, "flaky")
    outage.unlink()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "drop_parts", simulate_crash)
        job(spark, tables.dir, target, "flaky")
    assert values(
        job(spark, tables.add(table, [make_row(3)]), target, "flaky"), "apr_low"
    ) == [1, 2, 3]


@pytest.mark.parametrize(
    ("name", "appended", "merged"),
    [
        ("surveys", f"telco/{ENRICHED}", f"telco/{GOLD}"),
        ("prospects", "prospect_versions", "enriched_prospects"),
    ],
)
def test_micro_batch_backlog_is_merged_once(
    spark, tables, target, monkeypatch, name, appended, merged
):
    monkeypatch.setattr("siftline.sources.tables._SPLIT_BYTES", 1)
    (job, table, make_row), store = JOBS[name], TableStore(spark, target)
    for number in range(-1, 9):
        tables.add(table, [make_row(number)])
    for _ in range(2):
        job(spark, tables.dir, target)
    assert store.version(appended) >= 10 and store.version(merged) == 1
    assert (store.read(appended).count(), store.read(merged).count()) == (
        (9, 9) if name == "surveys" else (10, 3)
    )

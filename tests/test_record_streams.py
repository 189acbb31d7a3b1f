"""Tests for incremental record jobs. Each job call is a restart. Inline chat messages and offers are synthetic."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from siftline.plans.labelling import moderate_chat
from siftline.plans.retrieval import refresh_prospect_index
from siftline.sources.store import TableStore
from siftline.streaming import records
from siftline.streaming.gold import ingest_uploads
from tests.support import assert_same_rows, values


def make_message(message_id: str, sent_at: str | None, text: str | None) -> dict:
    return {"message_id": message_id, "sent_at": sent_at, "message_text": text}


def test_daily_counts_include_late_messages_and_exclude_duplicates(
    spark, tables, target
):
    duplicate = make_message("1", "2025-12-01 10:00:00", "good game")
    tables.add(
        "chat_logs",
        [duplicate, duplicate, make_message("2", "2025-02-30 10:00:00", "shut up")],
    )
    records.stream_chat_moderation(spark, tables.dir, target)
    tables.add(
        "chat_logs",
        [
            duplicate,
            make_message("3", "2025-01-01 10:00:00", "watch your back"),
            make_message("4", None, "?"),
        ],
    )
    expected = [
        (date(2025, 1, 1), 1, 1, 1, 1),
        (date(2025, 12, 1), 1, 1, 0, 0),
        (None, 2, 1, 1, 0),
    ]
    for _ in range(2):
        assert_same_rows(
            records.stream_chat_moderation(spark, tables.dir, target), expected
        )


def test_streaming_chat_label_counts_match_batch_job(spark, data_dir):
    labels = values(moderate_chat(spark, data_dir), "moderation_label")
    labelled_count = len(labels) - labels.count(None)
    totals = records.stream_chat_moderation(spark, data_dir).groupBy().sum().first()
    assert totals == (
        len(labels),
        labelled_count,
        labelled_count - labels.count("safe"),
        labels.count("threat"),
    )


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, tables, target, monkeypatch
):
    tables.add_texts("merchant_canonical", "canonical_name", ["Acme", "Zenith"])
    tables.add_texts("merchant_transactions", "merchant_name_raw", ["ZENITH", None])
    original_append = TableStore.append

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("the application is lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "append", append_and_crash)
        records.stream_merchant_matching(spark, tables.dir, target)
    tables.add_texts("merchant_transactions", "merchant_name_raw", ["ZENITH"])
    matched_df = records.stream_merchant_matching(spark, tables.dir, target)
    assert_same_rows(
        matched_df, [("000", "001", 1.0), ("000", "001", 1.0), ("001", None, None)]
    )


def test_product_rule_results_are_counted_per_run(spark, tables, target):
    tables.add_texts(
        "product_documents",
        "document_text",
        ["APR 5%", "APR 9%-3%"],
        product_name="Loan",
    )
    records.stream_product_terms(spark, tables.dir, target)
    tables.add_texts(
        "product_documents", "document_text", ["APR 5%"], product_name="Loan"
    )
    tables.add("product_documents", [{"product_id": "002", "document_text": "APR 1%"}])
    terms_df = records.stream_product_terms(spark, tables.dir, target)
    assert values(terms_df, "outcome") == ["accepted", "quarantined", "accepted"]
    assert values(terms_df, "failed_rules") == ["", "valid_apr", "has_product_name"]
    expected_counts = [
        (1, "has_product_name", 2, 0),
        (1, "valid_apr", 1, 1),
        (2, "has_product_name", 0, 1),
        (2, "valid_apr", 1, 0),
    ]
    assert_same_rows(
        TableStore(spark, target).read("product_rule_counts"), expected_counts
    )


def test_prospect_upserts_handle_out_of_order_versions(spark, tables, target):
    batches = [
        [
            ("A", "2025-05-01", "10 staff"),
            ("B", "2025-05-01", "Seed, 20 staff"),
            ("C", "2025-05-01", "5 staff"),
        ],
        [
            ("A", "2025-01-01", "99 staff"),
            ("B", "2025-06-01", None),
            ("D", "2025-01-01", "Public"),
        ],
    ]
    for batch in batches:
        tables.add(
            "prospect_companies",
            [
                dict(zip(("prospect_id", "created_at", "description"), row))
                for row in batch
            ],
        )
        current_df = records.stream_prospect_upserts(spark, tables.dir, target)
    assert values(current_df, "employee_count", "funding_stage") == [
        (10, None),
        (None, None),
        (5, None),
        (None, "Public"),
    ]


def test_prospect_index_syncs_with_source_table(spark, tables, target):
    for day, texts in (
        ("2025-01-01", ["same", "old", "gone"]),
        ("2025-02-01", ["same", "new", "", "added"]),
    ):
        tables.add_texts("prospect_companies", "description", texts, created_at=day)
        changes_df = refresh_prospect_index(spark, tables.dir, target)
    assert values(changes_df, "sync_action") == [
        "unchanged",
        "updated",
        "deleted",
        "inserted",
    ]
    assert values(changes_df, "indexed_text") == ["same", "new", None, "added"]


def test_loose_files_are_ingested_once(spark, tmp_path, target):
    (tmp_path / "inbox").mkdir()
    for name in ("a.pdf", "b.pdf", "c.txt"):
        (tmp_path / "inbox" / name).write_bytes(b"same bytes")
        bronze_df = ingest_uploads(
            spark, str(tmp_path / "inbox"), target, loose_files=True
        )
    assert (
        values(bronze_df, "content_sha256")
        == [hashlib.sha256(b"same bytes").hexdigest()] * 2
    )

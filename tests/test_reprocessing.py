"""Tests for reprocessing document layers after a definition change and for refresh auditing. All documents are synthetic."""

from __future__ import annotations

import pytest

from siftline.models.endpoints import Endpoint, register_endpoint
from siftline.presets import mfg
from siftline.sources.store import TableStore
from siftline.sources.tables import stream_table
from siftline.streaming.audit import build_outage_report, refresh_and_track
from siftline.streaming.gold import reprocess_stored_documents
from siftline.streaming.layers import BRONZE, ENRICHED, GOLD, PARSED, DocumentLayers
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_form_pdf,
    make_upload_row,
)

REPAIR_OPTIONS = {"fields": mfg.REPAIR_FIELDS, "rules": mfg.REPAIR_RULES}
REPORTS = [
    make_upload_row(
        "mfg/a/kept.pdf",
        make_form_pdf(
            "Failure Mode: Wear", "Downtime (hours): 2", "Corrective Action: Oiled"
        ),
    ),
    make_upload_row(
        "mfg/a/added.pdf", make_form_pdf("Failure Mode: Leak", "Downtime (hours): -1")
    ),
    make_upload_row("mfg/a/removed.pdf", make_form_pdf("Downtime (hours): 3")),
    make_upload_row(
        "mfg/a/replaced.pdf", make_form_pdf("Failure Mode: Jam", "Downtime (hours): 4")
    ),
    make_upload_row("mfg/b/replaced.pdf", make_form_pdf("Failure Mode: Crack"), day=2),
    make_upload_row("mfg/a/unreadable.pdf", b"no document"),
]


@pytest.fixture
def open_layers(spark, tables, target):
    tables.add("document_files", REPORTS)
    return lambda **options: DocumentLayers(
        "mfg", stream_table(spark, tables.dir, "document_files"), target, **options
    )


def refresh_and_count_rows(layers: DocumentLayers) -> list[int]:
    return [progress.rows for progress in layers.refresh().values()]


def test_gold_changes_are_reported_once(spark, tables, target):
    input_dir = tables.add("document_files", REPORTS)
    expected = [
        ("kept.pdf", "kept", "mfg/a/kept.pdf", "mfg/a/kept.pdf", "Wear", 2.0, "Oiled"),
        ("added.pdf", "added", None, "mfg/a/added.pdf", "Leak", -1.0, None),
        ("removed.pdf", "removed", "mfg/a/removed.pdf", None, None, None, None),
        (
            "replaced.pdf",
            "replaced",
            "mfg/a/replaced.pdf",
            "mfg/b/replaced.pdf",
            "Crack",
            None,
            None,
        ),
    ]
    assert_same_rows(reprocess_stored_documents(spark, input_dir, target), expected)
    assert [
        row.gold_change
        for row in reprocess_stored_documents(spark, input_dir, target).collect()
    ] == ["kept"] * 3
    assert TableStore(spark, target).child("mfg").version(GOLD) == 2


def test_definition_change_reprocesses_stored_text_once_then_runs_incrementally(
    tables, open_layers
):
    open_layers().refresh()
    progress = (layers := open_layers(**REPAIR_OPTIONS)).refresh()
    assert [progress[layer].rows for layer in (BRONZE, PARSED, ENRICHED)] == [0, 0, 6]
    assert progress[ENRICHED].failures == {"has_failure_mode": 2, "valid_downtime": 3}
    assert list(collect_by_key(layers.quarantined())) == [
        "mfg/a/removed.pdf",
        "mfg/a/unreadable.pdf",
    ]
    assert len(collect_by_key(layers.accepted())) == 4
    tables.add(
        "document_files",
        [make_upload_row("mfg/c/late.pdf", make_form_pdf("Failure Mode: Rust"))],
    )
    assert refresh_and_count_rows(open_layers(**REPAIR_OPTIONS)) == [1, 1, 1, 4]


@pytest.mark.parametrize(
    ("step", "resumed", "third"),
    [("replace", REPAIR_OPTIONS, "added"), ("drop_parts", {}, "removed")],
)
def test_interrupted_rebuild_leaves_gold_intact_and_can_resume_or_roll_back(
    open_layers, monkeypatch, step, resumed, third
):
    def simulate_crash(*_, **__):
        raise OSError("the application is lost")

    open_layers().refresh()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, step, simulate_crash)
        open_layers(**REPAIR_OPTIONS).refresh()
    layers = open_layers(**resumed)
    assert list(collect_by_key(layers.gold("mfg"))) == [
        "kept.pdf",
        "removed.pdf",
        "replaced.pdf",
    ]
    layers.refresh()
    assert set(collect_by_key(layers.gold("mfg"))) == {
        "kept.pdf",
        "replaced.pdf",
        f"{third}.pdf",
    }
    assert len(collect_by_key(layers.statuses())) == len(REPORTS)


def test_custom_rules_require_single_vertical(spark, tables):
    with pytest.raises(ValueError, match="one vertical"):
        DocumentLayers(
            "all",
            stream_table(spark, tables.add("document_files", []), "document_files"),
            **REPAIR_OPTIONS,
        )


def test_files_are_tracked_through_an_outage(tables, open_layers):
    def failing_model(prompt: str, response_format: str) -> str:
        raise ConnectionError("the server is down")

    register_endpoint("down", Endpoint(lambda: failing_model, attempts=1))
    assert refresh_and_track(open_layers())[ENRICHED].failed_calls == 0
    tables.add(
        "document_files",
        [
            make_upload_row("mfg/c/late.pdf", make_form_pdf("Downtime (hours): 1")),
            make_upload_row("mfg/c/bad.pdf", b"?"),
        ],
    )
    assert (
        refresh_and_track(layers := open_layers(model="down"))[ENRICHED].failed_calls
        == 1
    )
    assert layers.gold("mfg").count() == 3

    def get_outage_status(path: str) -> tuple:
        return tuple(
            collect_by_key(build_outage_report(layers, outage_run=2))[path].values()
        )[2:]

    assert get_outage_status("mfg/c/late.pdf") == (2, "waiting", "waiting", None, False)
    assert refresh_and_track(open_layers())[PARSED].rows == 0
    assert get_outage_status("mfg/c/late.pdf") == (2, "waiting", "accepted", 3, True)
    assert get_outage_status("mfg/c/bad.pdf") == (
        2,
        "quarantined",
        "quarantined",
        2,
        False,
    )
    assert get_outage_status("mfg/a/kept.pdf") == (1, "accepted", "accepted", 1, True)

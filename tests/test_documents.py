from __future__ import annotations

import os
from collections import Counter

import pytest

from siftline.plans import documents
from siftline.sources import decoders
from siftline.sources.store import TableStore
from tests.plain_documents import (
    extract_bullets,
    extract_fields,
    extract_form_value,
    evaluate_rules,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    first,
    make_form_pdf,
    make_zip,
    pdf,
    physical_plan,
    read_rows_by_key,
    make_upload_row,
    values,
)

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


@pytest.fixture
def mixed_uploads(tables) -> str:
    """Synthetic uploads, including deliberately misnamed and corrupt files."""
    files = {
        "mfg/a/1.dat": make_form_pdf("Severity:  major", ("Asset", "Press")),
        "mfg/a/2.pdf": make_zip(
            {
                "word/document.xml": "<document><p><t>A</t></p><p><t>letter</t></p></document>"
            }
        ),
        "mfg/a/3.pdf": pdf(b"q /Im1 Do Q"),
        "mfg/a/4.png": PNG_SIGNATURE,
        "mfg/a/5.pdf": b"<html>Not found</html>",
        "mfg/a/6.pdf": b"",
        "mfg/a/7.pdf": make_form_pdf("cut")[:-9],
    }
    return tables.add(
        "document_files",
        [make_upload_row(path, content) for path, content in files.items()],
    )


def test_every_pdf_has_parsed_text_or_error(data_dir, parsed_files):
    files = read_rows_by_key(data_dir, "document_files")
    assert set(parsed_files) == {
        path for path, row in files.items() if path.endswith(".pdf") and row["length"]
    }
    for path, row in parsed_files.items():
        content = files[path]["content"]
        is_readable = (
            content.startswith(b"%PDF-")
            and b"%%EOF" in content[-8:]
            and b"/Encrypt" not in content
        )
        assert (
            (row["error"] is None)
            == (row["raw_text"] is not None)
            == (is_readable and b"/Image" not in content)
        )
        assert row["page_count"] == (
            row["raw_text"] and int(first(r"/Count (\d+)", content.decode("latin-1")))
        )


def test_rerun_overwrites_parsed_table(spark, mixed_uploads, target):
    runs = [
        documents.parsed_documents_table(spark, mixed_uploads, target) for _ in range(2)
    ]
    assert_same_rows(runs[1], runs[0].collect())
    assert values(runs[1], "raw_text") == [None] * 4
    stored_df = TableStore(spark, target).read("parsed_documents")
    assert "processed_at" in stored_df.columns and "content" not in stored_df.columns


def test_file_format_is_detected_from_content(spark, mixed_uploads):
    parsed_df = documents.parse_mixed_formats(spark, mixed_uploads)
    assert values(parsed_df, "file_format") == [
        "pdf",
        "docx",
        "pdf",
        "image",
        "other",
        "other",
        "pdf",
    ]
    assert values(parsed_df, "parsed_text") == [
        "Severity: major Asset Press",
        "A letter",
        *[None] * 5,
    ]
    assert [bool(error) for error in values(parsed_df, "error")] == [False] * 2 + [
        True
    ] * 5


def test_unreadable_uploads_are_counted_by_reason(spark, mixed_uploads):
    report = collect_by_key(
        documents.unreadable_uploads(spark, mixed_uploads), "reason"
    )
    assert [row["file_count"] for row in report.values()] == [1] * 5
    assert report["the file is cut off"]["example_path"] == "mfg/a/7.pdf"


def test_ocr_runs_only_on_scanned_documents(spark, mixed_uploads):
    assert (
        values(documents.read_scanned_documents(spark, mixed_uploads), "status")
        == ["waiting"] * 2
    )
    ocr_df = documents.read_scanned_documents(
        spark, mixed_uploads, lambda data: ["seen" if b"PNG" in data else ""]
    )
    assert values(ocr_df, "status", "recognised_text") == [
        ("illegible", None),
        ("recognised", "seen"),
    ]


def test_jobs_use_registered_decoders(spark, mixed_uploads, monkeypatch):
    monkeypatch.setattr(decoders, "_DECODERS", decoders.get_decoders())
    decoders.register_decoder("image", lambda data: ["a picture"])
    assert (
        values(
            documents.read_scanned_documents(spark, mixed_uploads), "recognised_text"
        )
        == ["a picture"] * 2
    )
    decoders.register_decoder("pdf", lambda data: ["Severity: Critical"])
    severities = values(
        documents.parsed_inspection_reports(spark, mixed_uploads), "severity"
    )
    assert severities == [None, "critical", None, "critical"]


@pytest.mark.parametrize(
    ("vertical", "job"),
    [
        ("fins", documents.parsed_product_sheets),
        ("gaming", documents.parsed_appeals),
        ("dnb", documents.parsed_prospects),
        ("telco", documents.parsed_surveys),
        ("mfg", documents.parsed_inspection_reports),
    ],
)
def test_parsed_tables_have_expected_fields_and_varied_inferred_values(
    spark, any_dir, vertical, job
):
    parsed_files = collect_by_key(documents.parsed_documents_table(spark, any_dir))
    rows = collect_by_key(job(spark, any_dir))
    assert set(rows) == {
        path for path in parsed_files if path.startswith(f"{vertical}/")
    }
    inferred_cols = set(next(iter(rows.values()))) - {
        "path",
        "filename",
        *extract_fields(vertical, None),
    }
    for path, row in rows.items():
        text = parsed_files[path]["raw_text"]
        assert row == {
            name: extract_fields(vertical, text).get(name, value)
            for name, value in row.items()
        }
        assert all((row[name] is None) == (text is None) for name in inferred_cols)
    assert len(rows) < 50 or all(
        len({row[name] for row in rows.values()} - {None}) > 1 for name in inferred_cols
    )


def test_document_entities_match_source_text(spark, any_dir):
    parsed_files = collect_by_key(documents.parsed_documents_table(spark, any_dir))
    labels = {
        "apr_range": "APR",
        "min_income": "Minimum Income",
        "max_amount": "Maximum Amount",
        "company_name": "Company",
        "primary_pain_point": "Main Challenge",
        "component_batch_id": "Component Batch",
        "supplier_name": "Supplier",
        "downtime_hours": "Downtime (hours)",
    }
    entities_df = documents.document_entities(spark, any_dir)
    assert physical_plan(entities_df).count("MapInArrow") == 1
    rows = entities_df.collect()
    assert Counter(row.path for row in rows) == dict.fromkeys(parsed_files, 4)
    for path, entity, value in rows:
        text = parsed_files[path]["raw_text"] or ""
        free_text_values = {
            "supporting_evidence": next(iter(extract_bullets(text)), None),
            "industry_sector": first(r"(\S+)\s+sector\b", text),
            "employee_count": first(r"(\S+)\s+employees\b", text),
        }
        assert value == free_text_values.get(
            entity,
            extract_form_value(text, labels.get(entity, entity.replace("_", " "))),
        )


def test_each_rule_is_evaluated_on_all_files_in_its_vertical(spark, any_dir):
    parsed_files = collect_by_key(documents.parsed_documents_table(spark, any_dir))
    results = Counter(
        (row["vertical"], rule, passed)
        for row in parsed_files.values()
        for rule, passed in evaluate_rules(row["vertical"], row["raw_text"]).items()
    )
    report_df = documents.expectation_report(spark, any_dir).select(
        "vertical", "rule_name", "passed", "failed"
    )
    rules = {result[:2] for result in results}
    assert_same_rows(
        report_df,
        [(*rule, results[*rule, True], results[*rule, False]) for rule in rules],
    )


def test_expectation_report_includes_rules_without_files(spark, mixed_uploads):
    report = collect_by_key(
        documents.expectation_report(spark, mixed_uploads), "rule_name"
    )
    assert len(report) == 8 and report["valid_downtime"]["failed"] == 4
    assert [report["has_nps"][name] for name in ("passed", "failed", "pass_pct")] == [
        0,
        0,
        None,
    ]


def test_list_documents_ranks_newest_first_per_vertical(spark, tmp_path):
    folder = tmp_path / "up loads"
    files = {
        "a/x/old.pdf": 1587,
        "a/new 100%.pdf": 256,
        "a/x/no.PDF": 1,
        "a/empty.pdf": 0,
        "b/1/2/é.pdf": 1,
    }
    for seconds, (path, size) in enumerate(files.items()):
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(b"x" * size)
        os.utime(folder / path, (seconds + 1000, seconds + 1000))
    actual = values(
        documents.list_documents(spark, str(folder)), "path", "size_kb", "row_no"
    )
    assert actual == [
        ("a/new 100%.pdf", 0.3, 1),
        ("a/x/old.pdf", 1.5, 2),
        ("b/1/2/é.pdf", 0.0, 1),
    ]

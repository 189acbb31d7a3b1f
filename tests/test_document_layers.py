from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext

from siftline.plans import labelling, linking, routing
from siftline.sources import decoders
from siftline.sources.files import stream_folder
from siftline.sources.pdf import read_pdf
from siftline.sources.tables import stream_table
from siftline.streaming import gold
from siftline.streaming.layers import BRONZE, ENRICHED, GOLD, PARSED, DocumentLayers
from tests.plain_documents import extract_fields, passes, evaluate_rules
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_form_pdf,
    round_half_up,
    parse_iso_date,
    read_rows_by_key,
    make_upload_row,
    values,
    words,
)

GOLD_JOBS = {
    "fins": gold.product_sheets_to_gold,
    "gaming": gold.ban_appeals_to_gold,
    "dnb": gold.prospect_profiles_to_gold,
    "telco": gold.surveys_to_gold,
    "mfg": gold.inspection_reports_to_gold,
}


@pytest.fixture(scope="module")
def lake(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("lake"))


@pytest.fixture(scope="module")
def gold_rows(spark, data_dir, lake) -> dict[str, dict]:
    return {
        vertical: collect_by_key(job(spark, data_dir, lake))
        for vertical, job in GOLD_JOBS.items()
    }


def make_inspection_upload(
    path: str, downtime: str, day: int, mode: str = "Belt Tear"
) -> dict:
    return make_upload_row(
        path,
        make_form_pdf(f"Failure Mode: {mode}", ("Downtime (hours)", downtime)),
        day,
    )


def make_layers(spark, tables, target) -> DocumentLayers:
    return DocumentLayers(
        " MFG ", stream_table(spark, tables.dir, "document_files"), target
    )


@pytest.mark.parametrize("vertical", GOLD_JOBS)
def test_gold_keeps_latest_valid_record_per_filename(
    data_dir, parsed_files, gold_rows, vertical
):
    uploads = read_rows_by_key(data_dir, "document_files")
    files = [
        row
        for row in parsed_files.values()
        if row["vertical"] == vertical and passes(vertical, row["raw_text"])
    ]
    latest = {
        row["filename"]: row
        for row in sorted(
            files, key=lambda row: uploads[row["path"]]["modification_time"]
        )
    }
    assert set(gold_rows[vertical]) == set(latest)
    for filename, row in gold_rows[vertical].items():
        expected_fields = extract_fields(vertical, latest[filename]["raw_text"])
        assert row == {
            name: expected_fields.get(name, value) for name, value in row.items()
        }
        assert all(
            value is not None
            for name, value in row.items()
            if name not in expected_fields
        )
        modified_at = uploads[latest[filename]["path"]]["modification_time"]
        assert row["file_modified_at"].utctimetuple() == modified_at.utctimetuple()


def test_invalid_files_are_quarantined_with_failed_rules(spark, data_dir, parsed_files):
    expected = []
    for path, row in parsed_files.items():
        if not passes(row["vertical"], row["raw_text"]):
            failed = sorted(
                rule
                for rule, passed in evaluate_rules(
                    row["vertical"], row["raw_text"]
                ).items()
                if not passed
            )
            expected.append(
                (
                    path,
                    row["vertical"],
                    row["filename"],
                    ",".join(failed),
                    row["raw_text"] is None,
                )
            )
    assert_same_rows(gold.quarantine_documents(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("report", "vertical", "wanted", "rank", "limit"),
    [
        (gold.gold_products_by_rate, "fins", bool, lambda row: row["apr_low"], None),
        (
            gold.gold_appeals_newest_first,
            "gaming",
            bool,
            lambda row: -row["file_modified_at"].timestamp(),
            None,
        ),
        (gold.gold_top_prospects, "dnb", bool, lambda row: -row["fit_score"], 20),
        (
            gold.gold_detractor_follow_up,
            "telco",
            lambda row: row["nps_score"] <= 6 or row["follow_up_required"],
            lambda row: row["nps_score"],
            None,
        ),
        (
            gold.gold_critical_incidents,
            "mfg",
            lambda row: row["severity"] == "critical",
            lambda row: -row["downtime_hours"],
            None,
        ),
    ],
    ids=GOLD_JOBS,
)
def test_gold_reports_assign_row_numbers_in_sort_order(
    spark, data_dir, lake, gold_rows, report, vertical, wanted, rank, limit
):
    report_df = report(spark, data_dir, target=lake)
    ordered = enumerate(
        sorted(filter(wanted, gold_rows[vertical].values()), key=rank)[:limit], 1
    )
    assert_same_rows(
        report_df,
        [
            (row_no, *(row[name] for name in report_df.columns[1:]))
            for row_no, row in ordered
        ],
    )


def test_net_promoter_scores(spark, data_dir, lake, gold_rows):
    labels = defaultdict(Counter)
    for row in gold_rows["telco"].values():
        labels[row["issue_type"]][row["nps_label"]] += 1
    scores = {
        issue: 100 * (counts["promoter"] - counts["detractor"]) / counts.total()
        for issue, counts in labels.items()
    }
    report_df = gold.gold_net_promoter_scores(spark, data_dir, lake).select(
        "issue_type", "net_promoter_score"
    )
    assert_same_rows(
        report_df, [(issue, round_half_up(score, 1)) for issue, score in scores.items()]
    )


def test_critical_batches_are_traced_to_their_components(
    spark, data_dir, lake, gold_rows
):
    critical = [
        row for row in gold_rows["mfg"].values() if row["severity"] == "critical"
    ]
    expected = []
    for key, part in read_rows_by_key(data_dir, "components").items():
        batch_id = (part["batch_id"] or "").strip().upper()
        if matches := [
            row for row in critical if row["component_batch_id"] == batch_id
        ]:
            hours = sum(row["downtime_hours"] for row in matches)
            latest = max(row["file_modified_at"] for row in matches)
            expected.append(
                (
                    key,
                    batch_id,
                    part["part_number"],
                    part["supplier"],
                    len(matches),
                    hours,
                    latest,
                )
            )
    assert expected
    assert_same_rows(linking.trace_critical_batches(spark, data_dir, lake), expected)


def test_churn_watchlist_joins_detractors_to_call_history(
    spark, data_dir, lake, gold_rows
):
    playbooks = collect_by_key(routing.route_calls_to_playbooks(spark, data_dir))
    calls = read_rows_by_key(data_dir, "customer_calls")
    scores, expected = defaultdict(list), []
    for row in sorted(
        gold_rows["telco"].values(), key=lambda row: row["file_modified_at"]
    ):
        scores[row["customer_id"]].append(row["nps_score"])
    for customer in (
        customer
        for customer, nps_scores in scores.items()
        if customer and nps_scores[-1] <= 6
    ):
        customer_calls = [
            call for call in calls.values() if call["customer_id"] == customer
        ]
        valid_calls = [
            call
            for call in customer_calls
            if parse_iso_date(call["call_date"]) and words(call["transcript"])
        ]
        last_call_id = max(
            ((call["call_date"], call["call_id"]) for call in valid_calls),
            default=(None, None),
        )[1]
        unresolved = sum(call["resolved"] is False for call in customer_calls)
        history = (
            len(customer_calls),
            unresolved,
            last_call_id,
            last_call_id and playbooks[last_call_id]["playbook_id"],
        )
        expected.append(
            (customer, scores[customer][-1], len(scores[customer]), *history)
        )
    assert_same_rows(linking.churn_watchlist(spark, data_dir, lake), expected)


def test_appeal_case_files_include_player_history(spark, data_dir, lake, gold_rows):
    appeals = sorted(
        gold_rows["gaming"].values(), key=lambda row: row["file_modified_at"]
    )
    latest = {row["player_id"]: row["filename"] for row in appeals if row["player_id"]}
    reports = read_rows_by_key(data_dir, "player_reports").values()
    upheld = Counter(
        row["reported_player_id"] for row in reports if row["status"] == "actioned"
    )
    message_counts = Counter(
        values(labelling.moderate_chat(spark, data_dir), "player_id")
    )
    cases_df = linking.appeal_case_files(spark, data_dir, lake)
    expected = [
        (player, filename, upheld[player], message_counts[player])
        for player, filename in latest.items()
    ]
    assert_same_rows(
        cases_df.select("player_id", "filename", "upheld_reports", "message_count"),
        expected,
    )


def test_incremental_runs_process_only_new_files_including_late_arrivals(
    spark, tables, target
):
    tables.add(
        "document_files",
        [
            make_inspection_upload("mfg/1/a.pdf", "1", day=5),
            make_inspection_upload("mfg/1/b.pdf", "2", day=5),
        ],
    )
    make_layers(spark, tables, target).refresh_and_report()
    new_uploads = [
        make_inspection_upload("mfg/2/a.pdf", "9", day=1),
        make_inspection_upload("mfg/3/a.pdf", "-1", day=9),
        make_inspection_upload("mfg/2/b.pdf", "3", day=5, mode=""),
        make_upload_row("mfg/2/c.pdf", b"not a PDF"),
        make_inspection_upload("telco/2/d.pdf", "4", day=5),
    ]
    tables.add("document_files", new_uploads)
    for _ in range(2):
        run_log_df = make_layers(spark, tables, target).refresh_and_report()
    runs = {(row.run_no, row.layer): row for row in run_log_df.collect()}
    added = [
        [runs[run_no, layer].rows_added for layer in (BRONZE, PARSED, ENRICHED, GOLD)]
        for run_no in (1, 2, 3)
    ]
    assert added == [[2, 2, 2, 2], [4, 4, 2, 0], [0, 0, 0, 0]]
    assert runs[2, ENRICHED].rule_failures == {
        "has_failure_mode": 2,
        "valid_downtime": 2,
    }
    assert values(make_layers(spark, tables, target).gold("mfg"), "downtime_hours") == [
        1.0,
        3.0,
    ]


def test_refresh_resumes_after_partial_run(spark, tables, target):
    tables.add("document_files", [make_inspection_upload("mfg/1/a.pdf", "1", day=5)])
    make_layers(spark, tables, target).refresh(last_layer=PARSED)
    resumed = make_layers(spark, tables, target)
    assert [result.rows for result in resumed.refresh().values()] == [0, 0, 1, 1]
    assert values(resumed.gold("mfg"), "downtime_hours") == [1.0]


def test_vertical_without_files_has_empty_gold_table(spark, tables):
    tables.add("document_files", [make_upload_row("mfg/1/a.pdf", b"not a PDF")])
    assert gold.gold_products_by_rate(spark, tables.dir).count() == 0
    with pytest.raises(ValueError, match="unknown vertical"):
        gold.refresh_layers(spark, tables.dir, "retail")


def test_running_streams_propagate_new_files_to_gold(spark, tmp_path, target):
    input_dir = tmp_path / "inbox"
    (input_dir / "mfg").mkdir(parents=True)
    layers = DocumentLayers("mfg", stream_folder(spark, str(input_dir)), target)
    queries = layers.keep_running("200 milliseconds")
    try:
        for hours in (1, 2):
            (tmp_path / "draft").write_bytes(
                make_form_pdf(f"Downtime (hours): {hours}")
            )
            (tmp_path / "draft").rename(input_dir / "mfg" / f"report {hours}.pdf")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(layers.gold("mfg"), "filename", "downtime_hours") == [
        ("report 1.pdf", 1.0),
        ("report 2.pdf", 2.0),
    ]


def test_task_retry_does_not_drop_or_duplicate_files(
    spark, tables, target, monkeypatch
):
    def crash_on_first_attempt(data: bytes) -> list[str]:
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return read_pdf(data)

    monkeypatch.setattr(decoders, "_DECODERS", {"pdf": crash_on_first_attempt})
    tables.add(
        "document_files",
        [
            make_inspection_upload(f"mfg/1/{hours}.pdf", str(hours), day=1)
            for hours in range(3)
        ],
    )
    assert values(
        gold.inspection_reports_to_gold(spark, tables.dir, target), "downtime_hours"
    ) == [0.0, 1.0, 2.0]
    assert make_layers(spark, tables, target).parsed.read().count() == 3

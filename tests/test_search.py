from __future__ import annotations

import uuid
from pathlib import Path

import numpy as np
import pytest

from siftline.models.embedders import ModelEmbedder, register_embedder
from siftline.operators.search import KeywordIndex, VectorIndex, join_hits_to_records
from siftline.plans import retrieval
from siftline.sources.store import TableStore
from tests.support import (
    BLANK_TEXTS,
    collect_by_key,
    physical_plan,
    to_lower_alphanumeric,
    read_rows_by_key,
    values,
)


def make_records_df(spark, texts_by_id: dict):
    return spark.createDataFrame(list(texts_by_id.items()), "id STRING, text STRING")


def test_embeddings_are_unit_vectors_and_cluster_by_failure_mode(spark, data_dir):
    entries = collect_by_key(retrieval.build_search_index(spark, data_dir))
    logs = read_rows_by_key(data_dir, "maintenance_logs")
    assert set(entries) == {
        key
        for key, log in logs.items()
        if to_lower_alphanumeric(log["technician_notes"])
    }
    labelled_keys = [key for key in entries if logs[key]["failure_mode"]]
    vectors = np.array([entries[key]["embedding"] for key in labelled_keys])
    modes = np.array([logs[key]["failure_mode"] for key in labelled_keys])
    cosines = vectors @ vectors.T
    same_mode = modes[:, None] == modes
    assert np.allclose(cosines.diagonal(), 1, atol=1e-4)
    assert cosines[same_mode].mean() > cosines[~same_mode].mean() + 0.05


def test_embeddings_ignore_case_and_whitespace(spark, tables):
    tables.add_texts(
        "maintenance_logs",
        "technician_notes",
        ["Straße leak", " STRASSE\t LEAK", *BLANK_TEXTS],
    )
    first, second = values(retrieval.build_search_index(spark, tables.dir), "embedding")
    assert first == second


def test_sync_embeds_only_changed_records_and_matches_full_rebuild(
    spark, target, tmp_path, either_way
):
    call_log_dir = str(tmp_path)

    def counting_model(texts):
        for text in texts:
            Path(call_log_dir, f"{uuid.uuid4().hex}.call").write_text(text)
        return [[len(text), 1] for text in texts]

    register_embedder("counting", ModelEmbedder(lambda: counting_model))
    store = TableStore(spark, target)
    initial_df = make_records_df(
        spark, {"1": "same", "2": "old", "3": "cleared", "4": "gone", "5": None}
    )
    updated_df = make_records_df(
        spark, {"1": "same", "2": "Old", "3": "...", "5": "filled", "6": "new"}
    )
    index = VectorIndex(store, "notes").build(initial_df, "id", "text", "counting")
    actions = values(index.sync(updated_df, "id", "text"), "sync_action")
    assert actions == [
        "unchanged",
        "updated",
        "deleted",
        "deleted",
        "inserted",
        "inserted",
    ]
    assert (
        set(values(index.sync(updated_df, "id", "text"), "sync_action"))
        == {"unchanged"}
        and store.version("notes") == 2
    )
    embedded_texts = sorted(
        call_file.read_text() for call_file in tmp_path.glob("*.call")
    )
    assert embedded_texts == ["Old", "cleared", "filled", "gone", "new", "old", "same"]
    rebuilt_index = VectorIndex(store, "fresh").build(
        updated_df, "id", "text", "counting"
    )
    assert collect_by_key(index.entries()) == collect_by_key(rebuilt_index.entries())


@pytest.mark.parametrize(
    ("kind", "options"),
    [(KeywordIndex, {}), (VectorIndex, {}), (VectorIndex, {"cells": 2})],
)
def test_sync_is_incremental_and_atomic(spark, target, monkeypatch, kind, options):
    snapshots = [
        {"1": "pump oil", "2": "fan", "3": "pump"},
        {"1": "pump oil", "2": "pump fan"},
        {"2": "a", "3": "pump"},
    ]
    store = TableStore(spark, target)
    original_append = TableStore.append
    index = kind(store, "notes").build(
        make_records_df(spark, snapshots[0]), "id", "text", **options
    )
    initial_files = set(store.read("notes").inputFiles())
    initial_hits = collect_by_key(index.search("pump"))

    def fail_on_entries_append(self, table, *args):
        if table == "notes":
            raise OSError("the application is lost")
        original_append(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "append", fail_on_entries_append)
        index.sync(make_records_df(spark, {"9": "other"}), "id", "text")
    assert collect_by_key(index.search("pump")) == initial_hits
    for snapshot in snapshots[1:]:
        index.sync(make_records_df(spark, snapshot), "id", "text")
        rebuilt_index = kind(store, "fresh").build(
            make_records_df(spark, snapshot), "id", "text", **options
        )
        assert collect_by_key(index.search("pump")) == collect_by_key(
            rebuilt_index.search("pump")
        )
    assert (
        initial_files < set(store.read("notes").inputFiles())
        and store.read("notes").filter("record_id = '1'").count() <= 2
    )


def test_join_hits_to_records_handles_large_result_sets(spark, target, either_way):
    records_df = spark.range(1600).selectExpr("string(id) AS id", "'pump' AS text")
    hits_df = (
        KeywordIndex(TableStore(spark, target), "notes")
        .build(records_df, "id", "text")
        .search("pump", 1500)
    )
    assert join_hits_to_records(hits_df, records_df, "id").count() == 1500


def test_default_probes_reach_90_percent_recall(spark, large_data_dir, target):
    queries = [
        retrieval.NOTES_QUERY,
        "grinding noise from the bearing",
        "conveyor belt is frayed",
        "breaker tripped",
    ]
    queries += [
        "controller rebooted after an update",
        "sensor readings drift",
        "valve sticks",
        "scratches on parts",
    ]
    index = VectorIndex(TableStore(spark, target), "maintenance_note_cells")
    recalled_count = 0
    for query in queries:
        approximate_ids = values(
            retrieval.search_notes_by_embedding(
                spark, large_data_dir, query, 10, target
            ),
            "log_id",
        )
        recalled_count += len(
            set(approximate_ids) & set(values(index.search(query, 10), "record_id"))
        )
    assert recalled_count >= 0.9 * 10 * len(queries)


def test_probing_all_cells_matches_exact_search(spark, target):
    texts = {f"{i:03}": f"pump{i % 9} valve{i % 5} line{i}" for i in range(120)}
    store = TableStore(spark, target)
    records_df = make_records_df(spark, texts)
    flat_index = VectorIndex(store, "flat").build(records_df, "id", "text")
    partitioned_index = VectorIndex(store, "divided").build(
        records_df, "id", "text", cells=6
    )
    assert collect_by_key(
        partitioned_index.search(texts["017"], probes=6)
    ) == collect_by_key(flat_index.search(texts["017"]))
    single_probe_df = partitioned_index.search(texts["017"], 1, probes=1)
    assert values(single_probe_df, "record_id") == ["017"]
    assert len({Path(file).parent for file in single_probe_df.inputFiles()}) == 1
    assert flat_index.search("?!").count() == 0


def test_keyword_search_pushes_down_query_terms(spark, target):
    index = KeywordIndex(TableStore(spark, target), "notes").build(
        make_records_df(spark, {"1": "a b", "2": "c"}), "id", "text"
    )
    assert "PushedFilters: [In(word, [a,z])]" in physical_plan(index.search("A, z"))
    assert values(index.search("A, z"), "record_id", "score") == [("1", 0.5)]
    assert index.search("...").count() == 0
    with pytest.raises(ValueError, match="number of results"):
        index.search("a", 0)


def test_embedding_search_returns_relevant_notes(spark, data_dir):
    notes = values(
        retrieval.search_notes_by_embedding(spark, data_dir), "technician_notes"
    )
    assert len(notes) == 5 and all("coolant" in note.lower() for note in notes)


def test_uploaded_profiles_match_prospects_with_same_company_name(spark, data_dir):
    names = {
        key: to_lower_alphanumeric(row["company_name"])
        for key, row in read_rows_by_key(data_dir, "prospect_companies").items()
    }
    matches = collect_by_key(
        retrieval.retrieve_and_validate_prospects(spark, data_dir)
    ).values()
    known_profiles = [
        row
        for row in matches
        if row["profile_company"]
        and to_lower_alphanumeric(row["profile_company"]) in names.values()
    ]
    is_correct = [
        row["match_confirmed"]
        and names[row["prospect_id"]] == to_lower_alphanumeric(row["profile_company"])
        for row in known_profiles
    ]
    assert len(known_profiles) >= 40 and sum(is_correct) >= 0.97 * len(known_profiles)
    assert all(row["reason"] and 0 <= row["score"] <= 1 for row in matches)
    assert not any(
        row["match_confirmed"] for row in matches if row["profile_company"] is None
    )


def test_stored_index_is_reused_until_rebuilt(spark, tables, target):
    hit_counts = []
    for notes, rebuild in (
        (["hose"], False),
        (["hose", "cracked hose"], False),
        ([], True),
    ):
        tables.add_texts("maintenance_logs", "technician_notes", notes)
        hit_counts.append(
            retrieval.search_maintenance_notes(
                spark, tables.dir, target=target, rebuild=rebuild
            ).count()
        )
    assert hit_counts == [1, 1, 2]

"""Parity tests comparing the SQL statements over all verticals' records with the equivalent DataFrame jobs."""

from __future__ import annotations

import numpy as np
import pytest

from siftline.operators.search import KeywordIndex, VectorIndex
from siftline.plans import entities, labelling, retrieval, statements
from siftline.presets import fins
from siftline.sources.store import TableStore
from siftline.sql import build_entity_struct_sql, register_functions, register_search
from tests.support import (
    assert_same_rows,
    collect_by_key,
    physical_plan,
    read_rows_by_key,
    values,
)

LABELLING_JOBS = {
    "chat_logs": labelling.moderate_chat,
    "merchant_transactions": labelling.label_transaction_risk,
    "prospect_companies": labelling.label_lead_quality,
    "customer_calls": labelling.label_calls,
    "maintenance_logs": labelling.label_maintenance_logs,
}
ENTITY_JOBS = {
    "player_reports": entities.report_entities,
    "prospect_companies": entities.prospect_entities,
    "customer_calls": entities.call_entities,
    "maintenance_logs": entities.maintenance_entities,
    "product_documents": entities.enrich_product_documents,
}


def test_sql_labels_match_labelling_jobs(spark, any_dir):
    expected = [
        (table, key, name, row[name])
        for table, job in LABELLING_JOBS.items()
        for key, row in collect_by_key(job(spark, any_dir)).items()
        for name in statements.RECORD_LABELS[table]
    ]
    assert_same_rows(
        labels_df := statements.sql_classify_records(spark, any_dir), expected
    )
    assert "Python" not in physical_plan(labels_df)


def test_sql_entities_match_entity_jobs(spark, any_dir):
    expected = []
    for table, job in ENTITY_JOBS.items():
        for key, row in collect_by_key(job(spark, any_dir)).items():
            for name in statements.RECORD_ENTITIES[table]:
                extracted = (
                    None
                    if (name, row[name]) == ("evidence_type", "none")
                    else row[name]
                )
                value, passage = (
                    (None, extracted)
                    if name in statements.PASSAGE_ENTITIES
                    else (extracted, None)
                )
                expected.append((table, key, name, value, passage))
    assert_same_rows(
        entities_df := statements.sql_extract_entities(spark, any_dir), expected
    )
    assert "Python" not in physical_plan(entities_df)


def test_extracted_entity_is_independent_of_other_requested_entities(spark):
    register_functions(spark)
    for names in (
        ["apr_range"],
        ["product_name", "min_income", "apr_range"],
        ["apr_range", "loan_term"],
    ):
        entities_df = spark.sql(
            f"SELECT e.* FROM (SELECT {build_entity_struct_sql(':text', names)} AS e)",
            {"text": "APR of 7%"},
        )
        assert entities_df.first().asDict() == dict.fromkeys(names) | {
            "apr_range": "7%"
        }


def test_text_without_amount_is_low_risk(spark):
    register_functions(spark)
    assert (
        spark.sql(
            f"SELECT ai_classify('Coffee at the station', ARRAY{fins.RISK_LABELS})"
        ).first()[0]
        == "low_risk"
    )


def test_similar_records_returns_nearest_neighbours_with_source_text(
    spark, any_dir, target
):
    hits = (
        statements.sql_similar_records(spark, any_dir, target=target)
        .orderBy("hit_no")
        .collect()
    )
    for index_name, index_table, source_table, text_col in (
        ("notes", retrieval.NOTES_INDEX, "maintenance_logs", "technician_notes"),
        ("prospects", retrieval.PROSPECT_INDEX, "prospect_companies", "description"),
    ):
        entries, records = collect_by_key(
            VectorIndex(TableStore(spark, target), index_table).entries()
        ), read_rows_by_key(any_dir, source_table)
        for query_no in (1, 2):
            query_hits = [
                hit
                for hit in hits
                if (hit.index_name, hit.query_no) == (index_name, query_no)
            ]
            cosines = [
                np.dot(entry["embedding"], query_hits[0].query_embedding)
                for entry in entries.values()
            ]
            assert [hit.score for hit in query_hits] == pytest.approx(
                sorted(cosines, reverse=True)[:5], abs=1e-5
            )
            assert query_hits == sorted(
                query_hits, key=lambda hit: (-hit.score, hit.record_id)
            )
            assert all(
                hit.record_text == records[hit.record_id][text_col]
                for hit in query_hits
            )
            assert all(
                hit.embedding == entries[hit.record_id]["embedding"]
                for hit in query_hits
            )
        last_entry = entries[max(entries)]
        assert (query_hits[0].query_text, query_hits[0].query_embedding) == (
            last_entry["text"],
            last_entry["embedding"],
        )


@pytest.mark.parametrize("kind", [KeywordIndex, VectorIndex])
def test_registered_search_reflects_index_sync(spark, target, kind):
    def make_index_args(*rows):
        return spark.createDataFrame(list(rows), "id STRING, text STRING"), "id", "text"

    index = kind(TableStore(spark, target), "notes").build(
        *make_index_args(("a", "oil leak"), ("b", "oil"))
    )
    register_search(spark, [index])
    search_sql = "SELECT * FROM vector_search(index => 'notes', query => 'oil leak', num_results => 5)"
    assert values(spark.sql(search_sql), "record_id") == ["a", "b"]
    index.sync(*make_index_args(("a", None), ("b", "oil"), ("c", "oil leak")))
    assert values(spark.sql(search_sql), "record_id") == ["c", "b"]


def test_keyword_sync_reports_added_and_removed_hits_and_writes_only_changes(
    spark, tables, target
):
    def append_and_refresh(created_at: str, **descriptions):
        versions = [
            {"prospect_id": key, "description": text, "created_at": created_at}
            for key, text in descriptions.items()
        ]
        return retrieval.refresh_prospect_keyword_index(
            spark, tables.add("prospect_companies", versions), target, "depot"
        )

    first_df = append_and_refresh(
        "2025-01-01", kept="depot", cleared="Depot!", edited="depot", other="shop"
    )
    assert values(first_df, "score_before", "score_after") == [(None, 1.0)] * 3
    second_df = append_and_refresh(
        "2025-02-01", cleared=None, edited="shop", new="a big new depot"
    )
    removed_hits = [("cleared", 1.0, None, None), ("edited", 1.0, None, None)]
    assert_same_rows(
        second_df,
        [
            *removed_hits,
            ("kept", 1.0, 1.0, "depot"),
            ("new", None, 0.5, "a big new depot"),
        ],
    )
    store = TableStore(spark, target)
    assert {
        row.record_id for row in store.read("prospect_words", ["sync-1"]).collect()
    } == {"edited", "new"}
    append_and_refresh("2025-03-01", kept="depot")
    assert store.version("prospect_words") == 2

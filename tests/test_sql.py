from __future__ import annotations

import json
import re

import pytest
from pyspark.errors import PythonException

from siftline.functions.lexicon import Lexicon
from siftline.functions.rules import capture
from siftline.models.embedders import ModelEmbedder, register_embedder
from siftline.models.endpoints import Endpoint, register_endpoint
from siftline.operators.enrich import classify
from siftline.operators.search import KeywordIndex, VectorIndex
from siftline.plans import documents, entities, labelling, retrieval, statements
from siftline.presets import dnb, gaming, mfg, telco
from siftline.sources.store import TableStore
from siftline.sources.tables import read_table, stream_table
from siftline.sql import register_functions, register_search
from siftline.streaming.runner import AppendTable, await_completion
from tests.plain_documents import extract_fields, extract_form_value
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_form_pdf,
    physical_plan,
    rank_matches,
    read_rows_by_key,
    make_upload_row,
    values,
    words,
)


@pytest.fixture
def select(spark):
    register_functions(spark)
    return lambda expressions: tuple(spark.sql(f"SELECT {expressions}").first())


def run_sql_functions(spark, input_dir: str, table: str, text: str, *expressions: str):
    """Register the SQL functions with default settings and evaluate the expressions for each record in a table."""
    register_functions(spark)
    rows = [(key, row[text]) for key, row in read_rows_by_key(input_dir, table).items()]
    return spark.createDataFrame(rows, "id STRING, text STRING").selectExpr(
        "id", *expressions
    )


def test_sql_functions_return_expected_results(select):
    assert select(
        "ai_classify('My BILLING is wrong', ARRAY('outage', 'billing_issue'))"
    ) == ("billing_issue",)
    extract_expr = "ai_extract('Order ID: 7 | paid $5.20', ARRAY('order_id', 'total_amount', 'name'))"
    assert select(extract_expr) == (
        {"order_id": "7", "total_amount": "$5.20", "name": None},
    )
    assert select(
        "ai_similarity('a b', 'B, c'), ai_similarity('Acme', 'ACME!', unit => 'trigrams')"
    ) == (0.5, 1.0)
    assert select(r"ai_query('first-line', 'one\ntwo')") == ("one",)


def test_null_arguments_return_null(select):
    expressions = """ai_parse_document(NULL), ai_extract(NULL, ARRAY('a')), ai_extract('a', NULL), ai_classify('a', NULL),
        ai_classify(NULL, ARRAY('a')), ai_similarity('', NULL), ai_query('first-line', NULL), ai_query(NULL, 'a')"""
    assert select(expressions) == (None,) * 8


def test_unknown_endpoint_raises(select):
    with pytest.raises(PythonException, match="unknown endpoint"):
        select("ai_query('nowhere', 'hello')")


def test_nested_functions_work_in_streaming_query(spark, tables, target):
    register_functions(spark)
    tables.add(
        "document_files",
        [
            make_upload_row("a.pdf", make_form_pdf("Mood: very calm", "Other")),
            make_upload_row("b.pdf", b""),
        ],
    )
    mood_expr = "ai_extract(ai_query('first-line', ai_parse_document(content)), ARRAY('mood')).mood"
    score_expr = f"ai_similarity(ai_classify({mood_expr}, ARRAY('angry', 'calm')), 'calm') AS score"
    scores_df = stream_table(spark, tables.dir, "document_files").selectExpr(
        "path", score_expr
    )
    table = AppendTable(TableStore(spark, target), "moods", scores_df)
    await_completion(table.start())
    assert values(table.read(), "score") == [1.0, None]


@pytest.mark.parametrize(
    "large_catalog", [False, True], ids=["small catalog", "large catalog"]
)
def test_forms_are_triaged_in_sql(spark, any_dir, request, large_catalog):
    parsed_files = collect_by_key(
        parsed_df := documents.parsed_documents_table(spark, any_dir)
    )
    sentiment_by_path = collect_by_key(
        classify(
            parsed_df,
            "raw_text",
            {"label": telco.NPS_LEXICON.labels()},
            {"label": telco.NPS_LEXICON},
        )
    )
    if large_catalog:
        request.getfixturevalue("no_broadcast")
    playbooks = read_rows_by_key(any_dir, "resolution_playbooks")
    steps = {
        key: row["steps"] for key, row in playbooks.items() if row["steps"] is not None
    }
    expected = []
    for path in (path for path in parsed_files if path.startswith("telco/")):
        text = parsed_files[path]["raw_text"]
        match = rank_matches(text, steps, words)[0] if text else (None, None)
        label = (
            extract_fields("telco", text)["nps_label"]
            or sentiment_by_path[path]["label"]
        )
        expected.append(
            (
                path,
                extract_form_value(text, "Customer ID"),
                label,
                text and text.split("\n")[0],
                *match,
            )
        )
    assert_same_rows(statements.sql_text_functions(spark, any_dir), expected)


@pytest.mark.parametrize(
    ("job", "table", "text", "label_sets"),
    [
        (
            labelling.moderate_chat,
            "chat_logs",
            "message_text",
            {"moderation_label": gaming.MODERATION_LABELS},
        ),
        (labelling.label_calls, "customer_calls", "transcript", telco.CALL_LABELS),
        (
            labelling.label_lead_quality,
            "prospect_companies",
            "description",
            {"lead_quality": dnb.LEAD_LABELS},
        ),
        (
            labelling.label_maintenance_logs,
            "maintenance_logs",
            "technician_notes",
            mfg.LOG_LABELS,
        ),
    ],
    ids=["chat", "calls", "leads", "notes"],
)
def test_ai_classify_matches_labelling_jobs(
    spark, any_dir, job, table, text, label_sets
):
    expressions = (
        f"ai_classify(text, ARRAY{tuple(labels)}) AS {name}"
        for name, labels in label_sets.items()
    )
    assert values(
        run_sql_functions(spark, any_dir, table, text, *expressions), *label_sets
    ) == values(job(spark, any_dir), *label_sets)


@pytest.mark.parametrize(
    ("job", "table", "text", "names"),
    [
        (
            entities.maintenance_entities,
            "maintenance_logs",
            "technician_notes",
            tuple(mfg.NOTE_ENTITY_EXTRACTORS),
        ),
        (
            entities.call_entities,
            "customer_calls",
            "transcript",
            tuple(telco.CALL_ENTITY_EXTRACTORS),
        ),
        (
            entities.report_entities,
            "player_reports",
            "description",
            ("reported_player_action", "location_in_game"),
        ),
        (
            entities.prospect_entities,
            "prospect_companies",
            "description",
            tuple(dnb.PROSPECT_ENTITIES),
        ),
    ],
    ids=["notes", "calls", "reports", "prospects"],
)
def test_ai_extract_matches_entity_jobs(spark, any_dir, job, table, text, names):
    extracted_df = run_sql_functions(
        spark, any_dir, table, text, f"ai_extract(text, ARRAY{names}) AS found"
    )
    extracted_df = extracted_df.selectExpr("id", *(f"found.{name}" for name in names))
    assert values(extracted_df, *names) == values(job(spark, any_dir), *names)


def test_custom_lexicons_and_entities_in_sql_match_operators(spark):
    texts = [
        "bee ant ant cat cows",
        "not a bee",
        "bee line, ant",
        "dog",
        "big fox",
        "nothing",
        "?",
        "Order 7",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")
    for strategy in ("most", "first", "priority"):
        lexicon = Lexicon(
            {"a": "ant", "b": "bee", "c": "cat, cow*"},
            Lexicon({"d": "dog"}, "none"),
            strategy,
            "bee line",
        )
        register_functions(spark, [lexicon], [{"order_no": capture(r"order (\d+)")}])
        for labels in (("c", "b", "a", "d", "none"), ("d", "c", "big_fox", "a")):
            expected = values(
                classify(df, "text", {"label": labels}, {"label": lexicon}), "label"
            )
            assert (
                values(
                    df.selectExpr("id", f"ai_classify(text, ARRAY{labels}) AS label"),
                    "label",
                )
                == expected
            )
    assert values(
        df.selectExpr("id", "ai_extract(text, ARRAY('order_no')).order_no AS no"), "no"
    )[-2:] == [None, "7"]


def test_sql_maintenance_findings_match_jobs_without_python_udfs(spark, data_dir):
    findings_df = statements.sql_maintenance_findings(spark, data_dir)
    labels_df = labelling.label_maintenance_logs(spark, data_dir).select(
        findings_df.columns[:3]
    )
    expected_df = labels_df.join(
        entities.maintenance_entities(spark, data_dir).select(
            "log_id", *findings_df.columns[3:]
        ),
        "log_id",
    )
    assert_same_rows(findings_df, expected_df.collect())
    assert "Python" not in physical_plan(
        findings_df
    ) and "subhuman" not in physical_plan(findings_df)


def test_sql_search_matches_python_api_for_both_index_types(spark, data_dir, target):
    retrieval.build_search_index(spark, data_dir, target)
    store = TableStore(spark, target)
    logs_df = read_table(spark, data_dir, "maintenance_logs")
    keyword_index = KeywordIndex(store, "words").build(
        logs_df, "log_id", "technician_notes"
    )
    register_search(
        spark, indexes := [VectorIndex(store, "maintenance_notes"), keyword_index]
    )
    search_sql = "SELECT * FROM vector_search(index => :index, query => :query, num_results => :count)"
    for index in indexes:
        for query, num_results in (
            ("cracked coolant hose", 7),
            ("the on at a cause action", 1100),
            ("?", 3),
        ):
            hits_df = spark.sql(
                search_sql, {"index": index.name, "query": query, "count": num_results}
            )
            assert_same_rows(hits_df, index.search(query, num_results).collect())
            assert num_results != 7 or "TakeOrderedAndProject" in physical_plan(hits_df)


def test_sql_extraction_infers_column_types_from_example(spark, data_dir, parsed_files):
    rows = collect_by_key(statements.sql_structured_extraction(spark, data_dir))
    assert set(rows) == {path for path in parsed_files if path.startswith("mfg/")}
    for path, row in rows.items():
        expected = extract_fields("mfg", parsed_files[path]["raw_text"])
        assert all(
            row[name] == expected[name]
            for name in ("report_id", "failure_mode", "downtime_hours")
        )


def test_sql_functions_support_model_backends(spark):
    def last_word_model(prompt: str, response_format: str) -> str:
        fields = json.loads(response_format)["json_schema"]["schema"]["properties"]
        return json.dumps({"unasked": "x", **dict.fromkeys(fields, prompt.split()[-1])})

    vectors = {"car": [3, 0], "automobile": [1, 0], "bicycle": [-1, 1]}
    register_endpoint("last-word", Endpoint(lambda: last_word_model))
    register_embedder(
        "vehicles",
        ModelEmbedder(lambda: lambda texts: [vectors[text] for text in texts]),
    )
    register_functions(spark, model="last-word", embedder="vehicles")
    result_df = spark.sql(
        """SELECT id, ai_classify(text, ARRAY('car', 'bus')) AS label, ai_extract(text, ARRAY('thing')) AS found,
                  ai_similarity(text, 'automobile') AS score
           FROM VALUES (1, 'car'), (2, 'bicycle'), (3, '?'), (4, NULL) AS texts(id, text)"""
    )
    null_rows = [(key, None, None, None) for key in (3, 4)]
    assert_same_rows(
        result_df,
        [
            (1, "car", {"thing": "car"}, 1.0),
            (2, None, {"thing": "bicycle"}, 0.0),
            *null_rows,
        ],
    )


def test_sql_search_pushes_down_terms_and_accepts_any_query_length(spark, target):
    records_df = spark.createDataFrame(
        [("a", "w0"), ("b", "w20 other")], "id STRING, text STRING"
    )
    register_search(
        spark,
        [
            KeywordIndex(TableStore(spark, target), "notes").build(
                records_df, "id", "text"
            )
        ],
    )
    search_sql = "SELECT * FROM vector_search(index => 'notes', query => :query)"
    short_query_df = spark.sql(search_sql, {"query": "w0"})
    assert values(short_query_df, "record_id") == ["a"] and re.search(
        r"PushedFilters: \[[^]]*w0", physical_plan(short_query_df)
    )
    assert values(
        spark.sql(search_sql, {"query": " ".join(f"w{n}" for n in range(21))}),
        "record_id",
    ) == ["a", "b"]
    assert spark.sql(search_sql, {"query": "?"}).count() == 0

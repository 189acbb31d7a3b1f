"""Jobs written in Spark SQL using the registered functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from siftline.functions.fields import fields_from_example, response_format, struct_ddl
from siftline.functions.sql_rules import sql_array_literal
from siftline.operators.search import KeywordIndex, VectorIndex
from siftline.plans.inputs import read_current_prospects
from siftline.plans.retrieval import NOTES_INDEX, PROSPECT_INDEX
from siftline.presets import dnb, fins, gaming, mfg, telco
from siftline.presets.verticals import resolve_verticals
from siftline.session import run_concurrently
from siftline.sources.files import filter_pdfs
from siftline.sources.store import TableStore
from siftline.sources.tables import read_table, scan_table
from siftline.sql import build_entity_struct_sql, register_functions, register_search

# Join surveys to playbooks by word so the query scales to any catalog size. An extra row per survey
# with a null word carries the text through the join, so each file is parsed only once.
_TRIAGE_SURVEYS = """
WITH surveys AS (
    SELECT path, text, text_words(text) AS words
    FROM (SELECT path, ai_parse_document(if(startswith(content, binary('%PDF-')), content, NULL)) AS text FROM {files})
), survey_words AS (
    SELECT path, word, if(word IS NULL, text, NULL) AS text
    FROM surveys LATERAL VIEW OUTER explode(array_append(words, NULL)) AS word
), playbook_words AS (
    SELECT playbook_id, array_size(words) AS size, explode(words) AS word
    FROM (SELECT playbook_id, text_words(steps) AS words FROM {playbooks})
), shared_words AS (
    SELECT path, playbook_id, -pow(count(*), 2) / size AS rank, max(text) AS text
    FROM survey_words LEFT JOIN playbook_words USING (word)
    GROUP BY path, playbook_id, size
), closest AS (
    SELECT path, max(text) AS text, min(struct(rank, playbook_id)) FILTER (WHERE rank IS NOT NULL) AS best
    FROM shared_words
    GROUP BY path
), routed AS (
    SELECT path, text,
           if(text IS NULL, NULL, coalesce(best.playbook_id, (SELECT min(playbook_id) FROM {playbooks}))) AS playbook_id
    FROM closest
)
SELECT path,
       ai_extract(text, ARRAY('customer_id')).customer_id AS customer_id,
       ai_classify(text, ARRAY('passive', 'promoter', 'detractor')) AS nps_label,
       ai_query('first-line', text) AS reply,
       playbook_id,
       ai_similarity(text, steps) AS score
FROM routed LEFT JOIN {playbooks} USING (playbook_id)
"""

_EXTRACT_MAINTENANCE_FINDINGS = """
SELECT DISTINCT log_id, failure_category, severity_label,
       found.component_batch_id, found.supplier_name, found.measurement_value, found.corrective_action_taken
FROM (
    SELECT log_id,
           ai_classify(technician_notes, ARRAY('mechanical_failure', 'electrical_fault', 'hydraulic_issue',
               'software_error', 'quality_defect', 'operator_error')) AS failure_category,
           ai_classify(technician_notes, ARRAY('critical', 'major', 'minor', 'informational')) AS severity_label,
           ai_extract(technician_notes, ARRAY('component_batch_id', 'supplier_name', 'measurement_value',
               'corrective_action_taken')) AS found
    FROM {logs})
"""

_TRANSACTION_SENTENCE = """if(abs(amount) < double('inf'), concat(
    'Transaction of $', coalesce(string(try_cast(amount AS DECIMAL(38, 2))), format_string('%.2f', amount)),
    ' at ', merchant_name_raw), NULL)"""

# Key column and text expression for each table.
_RECORDS = {
    "chat_logs": ("message_id", "message_text"),
    "customer_calls": ("call_id", "transcript"),
    "maintenance_logs": ("log_id", "technician_notes"),
    "merchant_transactions": ("transaction_id", _TRANSACTION_SENTENCE),
    "player_reports": ("report_id", "description"),
    "product_documents": ("product_id", "document_text"),
    "prospect_companies": ("prospect_id", "description"),
}

RECORD_LABELS = {
    "chat_logs": {"moderation_label": gaming.MODERATION_LABELS},
    "merchant_transactions": {"risk_label": fins.RISK_LABELS},
    "prospect_companies": {"lead_quality": dnb.LEAD_LABELS},
    "customer_calls": telco.CALL_LABELS,
    "maintenance_logs": mfg.LOG_LABELS,
}

RECORD_ENTITIES = {
    "player_reports": tuple(gaming.REPORT_ENTITIES),
    "prospect_companies": (
        "company_size",
        "funding_amount",
        "technology_platform",
        "pain_point",
        "growth_rate",
    ),
    "customer_calls": (
        "amount_disputed",
        "service_affected",
        "issue_description",
        "customer_request",
        "resolution_offered",
    ),
    "maintenance_logs": tuple(mfg.NOTE_ENTITY_EXTRACTORS),
    "product_documents": tuple(fins.PRODUCT_ENTITIES),
}

# Entities extracted as a text span rather than a single value.
PASSAGE_ENTITIES = (
    "reported_player_action",
    "issue_description",
    "customer_request",
    "resolution_offered",
    "failure_symptom",
)

# Process text in the scan stage. Deduplicate before unpivoting, while each record's results are still in one row.
_CLASSIFY_RECORDS = """
SELECT '{table}' AS source_table, record_id, label_set, label
FROM (SELECT DISTINCT * FROM (SELECT {key} AS record_id, {calls} FROM {{{table}}}))
UNPIVOT INCLUDE NULLS (label FOR label_set IN ({names}))
"""

_EXTRACT_ENTITIES = """
SELECT '{table}' AS source_table, record_id, entity,
       if(array_contains({passages}, entity), NULL, answer) AS value,
       if(array_contains({passages}, entity), answer, NULL) AS passage
FROM (SELECT DISTINCT record_id, entities.* FROM (SELECT {key} AS record_id, {call} AS entities FROM {{{table}}}))
UNPIVOT INCLUDE NULLS (answer FOR entity IN ({names}))
"""

_EXTRACT_BY_SCHEMA = """
SELECT path, extracted.*
FROM (
    SELECT path, from_json(
        ai_query(
            :model,
            concat('Extract the fields of this document.\\n\\n', ai_parse_document(content)),
            responseFormat => :response_format),
        :struct_ddl) AS extracted
    FROM {files})
"""

INSPECTION_EXAMPLE = '{"report_id": "", "failure_mode": "", "severity": "", "supplier": "", "downtime_hours": 0.0}'

_SEARCH_CALLS_AND_REPORTS = """
SELECT 'calls' AS index_name, hit.*, source.transcript AS record_text
FROM vector_search(index => 'calls', query => :call_query, num_results => :num_results) AS hit
JOIN {calls} AS source ON source.call_id = hit.record_id
UNION
SELECT 'reports', hit.*, source.description
FROM vector_search(index => 'reports', query => :report_query, num_results => :num_results) AS hit
JOIN {reports} AS source ON source.report_id = hit.record_id
"""

_SEARCH_BY_EMBEDDING = """
WITH hits AS (
    SELECT 1 AS query_no, :query AS query_text, *
    FROM vector_search(index => :index, query => :query, num_results => :num_results)
    UNION ALL
    SELECT 2, :last_entry, *
    FROM vector_search(index => :index, query => :last_entry, num_results => :num_results)
), found AS (
    SELECT DISTINCT query_no, hit_no, query_text, record_id, record_text, score, embedding
    FROM hits JOIN {records} USING (record_id) JOIN {entries} USING (record_id)
)
SELECT :index_name AS index_name, *, index_embedding(:index, query_text) AS query_embedding FROM found
"""


def sql_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, extract, classify, prompt and match every satisfaction survey in one SQL statement."""
    register_functions(spark)
    files = filter_pdfs(scan_table(spark, data_dir, "document_files"), ["telco"])
    playbooks = (
        read_table(spark, data_dir, "resolution_playbooks")
        .select("playbook_id", "steps")
        .dropna()
    )
    return spark.sql(_TRIAGE_SURVEYS, files=files, playbooks=playbooks)


def sql_maintenance_findings(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Classify each technician note and extract its batch, supplier, measurement and action in one SQL statement."""
    register_functions(spark, model=model)
    return spark.sql(
        _EXTRACT_MAINTENANCE_FINDINGS,
        logs=scan_table(spark, data_dir, "maintenance_logs"),
    )


def sql_classify_records(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Classify records from all five verticals in one SQL statement, equivalent to the labelling jobs.

    Returns one row per table, record and label set. The label is null if the text has no letters or digits.
    """
    register_functions(spark, model=model)
    queries = {}
    for table, label_sets in RECORD_LABELS.items():
        key, text_expr = _RECORDS[table]
        label_exprs = ", ".join(
            f"ai_classify({text_expr}, {sql_array_literal(labels)}) AS {name}"
            for name, labels in label_sets.items()
        )
        queries[table] = _CLASSIFY_RECORDS.format(
            table=table, key=key, calls=label_exprs, names=", ".join(label_sets)
        )
    return _run_union_query(spark, data_dir, queries)


def sql_extract_entities(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Extract named entities from all five verticals in one SQL statement, equivalent to the entity jobs.

    Returns one row per table, record and entity, including missing entities. Text spans are returned
    in ``passage`` and all other results in ``value``.
    """
    register_functions(spark, model=model)
    queries = {}
    for table, names in RECORD_ENTITIES.items():
        key, text_expr = _RECORDS[table]
        template_args = {
            "call": build_entity_struct_sql(text_expr, names),
            "names": ", ".join(names),
            "passages": sql_array_literal(PASSAGE_ENTITIES),
        }
        queries[table] = _EXTRACT_ENTITIES.format(table=table, key=key, **template_args)
    return _run_union_query(spark, data_dir, queries)


def _run_union_query(
    spark: SparkSession, data_dir: str, queries: dict[str, str]
) -> DataFrame:
    """Run the UNION ALL of one SELECT per table, using only the latest version of each prospect."""

    def read_source(table: str) -> DataFrame:
        is_versioned = table == "prospect_companies"
        return (
            read_current_prospects(spark, data_dir, "description")
            if is_versioned
            else scan_table(spark, data_dir, table)
        )

    return spark.sql(
        " UNION ALL ".join(queries.values()),
        **{table: read_source(table) for table in queries},
    )


def sql_structured_extraction(
    spark: SparkSession,
    data_dir: str,
    vertical: str = "mfg",
    example: str = INSPECTION_EXAMPLE,
    model: str = "form-reader",
) -> DataFrame:
    """Extract typed fields from a vertical's PDFs in one SQL statement, using schema-constrained JSON responses.

    Field names and types are inferred from ``example``. The default endpoint only extracts form fields.
    """
    register_functions(spark)
    fields = fields_from_example(example)
    files = filter_pdfs(
        scan_table(spark, data_dir, "document_files"), resolve_verticals(vertical)
    )
    params = {
        "model": model,
        "response_format": response_format(fields),
        "struct_ddl": struct_ddl(fields),
    }
    return spark.sql(_EXTRACT_BY_SCHEMA, params, files=files)


def sql_search_function(
    spark: SparkSession,
    data_dir: str,
    call_query: str = "roaming fee while abroad",
    report_query: str = "aim script cheat replay",
    num_results: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Search calls and conduct reports from SQL and join the hits to their source text."""
    store = TableStore(spark, target)
    calls_index, reports_index = run_concurrently(
        spark,
        KeywordIndex.build,
        [
            (
                KeywordIndex(store, "calls"),
                read_table(spark, data_dir, "customer_calls"),
                "call_id",
                "transcript",
            ),
            (
                KeywordIndex(store, "reports"),
                read_table(spark, data_dir, "player_reports"),
                "report_id",
                "description",
            ),
        ],
    )
    register_search(spark, [calls_index, reports_index])
    return spark.sql(
        _SEARCH_CALLS_AND_REPORTS,
        {
            "call_query": call_query,
            "report_query": report_query,
            "num_results": num_results,
        },
        calls=read_table(spark, data_dir, "customer_calls"),
        reports=read_table(spark, data_dir, "player_reports"),
    )


def sql_similar_records(
    spark: SparkSession,
    data_dir: str,
    note_query: str = "oil pressure surges, valve sticks",
    prospect_query: str = "routes trucks, delivery positions lag",
    num_results: int = 5,
    target: str | None = None,
    embedder: str = "words",
) -> DataFrame:
    """Search the note and prospect vector indexes from SQL and join the hits to their source rows.

    Existing indexes in ``target`` are synced with their source tables first; missing ones are built with
    ``embedder``. Each index is searched with the given query, then with the text of its highest-ID record
    to find similar records. Each hit includes its stored embedding and the query embedding.
    """
    store = TableStore(spark, target)
    notes_index = VectorIndex(store, NOTES_INDEX)
    prospects_index = VectorIndex(store, PROSPECT_INDEX)
    sources = {
        notes_index: read_table(spark, data_dir, "maintenance_logs").select(
            "log_id", "technician_notes"
        ),
        prospects_index: read_current_prospects(spark, data_dir, "description"),
    }

    def build_or_sync_index(index: VectorIndex, records: DataFrame) -> None:
        if store.exists(index.name):
            index.sync(records, *records.columns)
        else:
            index.build(records, *records.columns, embedder)

    def search(index: VectorIndex, index_name: str, query: str) -> DataFrame:
        last_entry = index.entries().orderBy(desc("record_id")).select("text").first()
        params = {
            "index": index.name,
            "index_name": index_name,
            "num_results": num_results,
        }
        params |= {"query": query, "last_entry": last_entry.text if last_entry else ""}
        records = sources[index].toDF("record_id", "record_text")
        return spark.sql(
            _SEARCH_BY_EMBEDDING, params, records=records, entries=index.entries()
        )

    run_concurrently(spark, build_or_sync_index, list(sources.items()))
    register_search(spark, sources)
    return search(notes_index, "notes", note_query).union(
        search(prospects_index, "prospects", prospect_query)
    )

"""Reference SQL for the text field extraction jobs and their coverage report."""

from siftline.plans.plain_sql import CURRENT_PROSPECTS, regex_capture

_RATE_PATTERN = r"\d+(?:\.\d+)?"
_APR_RANGE = regex_capture(
    "document_text", rf"\bAPR\b.*?({_RATE_PATTERN}%(?: *(?:-|–|to) *{_RATE_PATTERN}%)?)"
)


def _extract_integer_sql(text: str, pattern: str) -> str:
    return f"TRY_CAST(replace({regex_capture(text, pattern)}, ',', '') AS BIGINT)"


_INCOME = _extract_integer_sql("document_text", r"\bincome\b.*?\$(\d+(?:,\d{3})*)")
_MAX_AMOUNT = _extract_integer_sql(
    "document_text", r"\bmax(?:imum)?\b.*?\$(\d+(?:,\d{3})*)"
)
_HEADCOUNT = _extract_integer_sql(
    "description", r"\b(\d[\d,]*)\s+(?:employees|staff)\b"
)
_FUNDING_STAGE = regex_capture(
    "description", r"\b(seed|series [abc]|public|bootstrapped)\b"
)
_TECH_STACK = regex_capture("description", r"\b(?:stack:|runs on\b)([^.]*)")
_CHALLENGE = regex_capture("description", r"\bchallenge:([^.]*)")
_BATCH_ID = regex_capture("technician_notes", r"\b(lot[- ]\d{4}[- ]\d+)\b")
_CAUSE = regex_capture("technician_notes", r"\bcause:([^.]*)")

PRODUCT_TERMS = f"""
SELECT DISTINCT product_id, product_name,
       regexp_extract({_APR_RANGE}, '^{_RATE_PATTERN}')::DOUBLE AS apr_low,
       regexp_extract({_APR_RANGE}, '({_RATE_PATTERN})%$', 1)::DOUBLE AS apr_high,
       {_INCOME} AS min_income_usd, {_MAX_AMOUNT} AS max_amount_usd
FROM product_documents"""

PROSPECT_FACTS = f"""
SELECT prospect_id, created_at, company_name, {_HEADCOUNT} AS employee_count, stage AS funding_stage,
       {_TECH_STACK} AS current_tech_stack, {_CHALLENGE} AS primary_pain_point
FROM {CURRENT_PROSPECTS}
LEFT JOIN (SELECT unnest(['Seed', 'Series A', 'Series B', 'Series C', 'Public', 'Bootstrapped']) AS stage)
    ON lower(stage) = lower({_FUNDING_STAGE})"""

MAINTENANCE_FACTS = f"""
SELECT DISTINCT log_id, downtime_hours, replace(upper({_BATCH_ID}), ' ', '-') AS component_batch_id,
       {_CAUSE} AS root_cause_summary
FROM maintenance_logs"""

_COVERAGE_SOURCES = {
    "product_documents": (
        PRODUCT_TERMS,
        ["apr_low", "apr_high", "min_income_usd", "max_amount_usd"],
    ),
    "prospect_companies": (
        PROSPECT_FACTS,
        ["employee_count", "funding_stage", "current_tech_stack", "primary_pain_point"],
    ),
    "maintenance_logs": (
        MAINTENANCE_FACTS,
        ["component_batch_id", "root_cause_summary"],
    ),
}

EXTRACTION_COVERAGE = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS source_table, '{field}' AS field_name, count(*) AS total_rows,
       count(*) FILTER ({" OR ".join(f"{column} IS NOT NULL" for column in fields)}) AS rows_with_extraction,
       count({field}) AS filled_rows, 100 * count({field})::DOUBLE / nullif(count(*), 0) AS filled_pct
FROM ({query})"""
    for table, (query, fields) in _COVERAGE_SOURCES.items()
    for field in fields
)

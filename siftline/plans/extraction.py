"""Extract typed tables from free text and report on the results.

The ``extract_*`` jobs overwrite a table in ``target`` with the source columns, an ``extracted``
struct of fields and a processing timestamp. Reports compute only the fields they need and
deduplicate after dropping the text column, so the text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, desc, expr, lit, to_json

from siftline.functions.fields import Field, select_fields
from siftline.functions.text import has_text
from siftline.functions.values import finite_or_null, percent
from siftline.operators.enrich import enrich, extract_like
from siftline.operators.ordering import get_top_rows
from siftline.operators.reports import field_coverage
from siftline.plans.inputs import read_current_prospects
from siftline.presets import dnb, fins, gaming, mfg, telco
from siftline.sources.store import TableStore, save_enriched
from siftline.sources.tables import scan_table, scan_distinct


def save_extraction(
    store: TableStore,
    table: str,
    df: DataFrame,
    text: str,
    fields: Sequence[Field],
    model: str | None = None,
) -> DataFrame:
    """Extract the fields into the ``extracted`` struct, overwrite the table and return the saved rows."""
    extracted_df = enrich(df, text, fields, into="extracted", model=model)
    has_extracted_value = expr(
        " OR ".join(f"extracted.`{field.name}` IS NOT NULL" for field in fields)
    )
    return save_enriched(
        store, table, extracted_df, with_extraction=has_extracted_value
    )


def extract_product_terms(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract rates, limits and product type from each loan or card description, sorted by lowest APR."""
    products_df = scan_distinct(spark, data_dir, "product_documents")
    store = TableStore(spark, target)
    saved_df = save_extraction(
        store,
        "extracted_product_documents",
        products_df,
        "document_text",
        fins.PRODUCT_TERMS,
        model,
    )
    return saved_df.select("product_id", "product_name", "extracted.*").orderBy(
        "apr_low", "product_id"
    )


def extract_report_details(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract the category, severity, warning flags and recommended action from each player report."""
    reports_df = scan_distinct(spark, data_dir, "player_reports")
    store = TableStore(spark, target)
    saved_df = save_extraction(
        store,
        "extracted_player_reports",
        reports_df,
        "description",
        gaming.REPORT_DETAILS,
        model,
    )
    return saved_df.select("report_id", "incident_type", "extracted.*")


def extract_prospect_facts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract headcount, funding, tech stack, pain point and fit score from each prospect's latest description."""
    prospects_df = read_current_prospects(spark, data_dir)
    store = TableStore(spark, target)
    saved_df = save_extraction(
        store,
        "extracted_prospect_companies",
        prospects_df,
        "description",
        dnb.PROSPECT_FACTS,
        model,
    )
    return saved_df.select("prospect_id", "company_name", "extracted.*")


def extract_call_details(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract the issue, sentiment, churn risk, outcome and key complaint from each call transcript."""
    calls_df = scan_distinct(spark, data_dir, "customer_calls")
    store = TableStore(spark, target)
    saved_df = save_extraction(
        store,
        "extracted_customer_calls",
        calls_df,
        "transcript",
        telco.CALL_DETAILS,
        model,
    )
    return saved_df.select("call_id", "agent_id", "extracted.*")


def extract_maintenance_causes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract the batch, root cause, supplier involvement, category and severity from each technician note."""
    logs_df = scan_distinct(spark, data_dir, "maintenance_logs")
    store = TableStore(spark, target)
    saved_df = save_extraction(
        store,
        "extracted_maintenance_logs",
        logs_df,
        "technician_notes",
        mfg.ROOT_CAUSE,
        model,
    )
    return saved_df.select("log_id", "line_id", "extracted.*")


def extract_by_example(
    spark: SparkSession,
    data_dir: str,
    example: str = mfg.NOTE_EXAMPLE,
    model: str | None = None,
) -> DataFrame:
    """Extract technician note fields as columns and as JSON, inferring the schema from a sample JSON object."""
    logs_df = scan_table(spark, data_dir, "maintenance_logs")
    extracted_df = extract_like(
        logs_df,
        "technician_notes",
        example,
        mfg.NOTE_RULES,
        into="extracted",
        model=model,
    )
    response_json = to_json("extracted", {"ignoreNullFields": "false"}).alias(
        "response_json"
    )
    return (
        extracted_df.select("log_id", "extracted")
        .distinct()
        .select("log_id", "extracted.*", response_json)
    )


def _extract_distinct_fields(
    df: DataFrame,
    text: str,
    fields: Sequence[Field],
    *passthrough_cols: str,
    model: str | None = None,
) -> DataFrame:
    """Return distinct rows containing only the key (first column), passthrough columns and extracted fields."""
    extracted_df = enrich(df, text, fields, model=model)
    return extracted_df.select(
        df.columns[0], *passthrough_cols, *(field.name for field in fields)
    ).distinct()


def extraction_coverage(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count the records that have a value for each field extracted directly from the text."""
    sources = {
        "product_documents": (
            scan_table(spark, data_dir, "product_documents"),
            "document_text",
            select_fields(
                fins.PRODUCT_TERMS,
                "apr_low",
                "apr_high",
                "min_income_usd",
                "max_amount_usd",
            ),
        ),
        "prospect_companies": (
            read_current_prospects(spark, data_dir, "description"),
            "description",
            select_fields(
                dnb.PROSPECT_FACTS,
                "employee_count",
                "funding_stage",
                "current_tech_stack",
                "primary_pain_point",
            ),
        ),
        "maintenance_logs": (
            scan_table(spark, data_dir, "maintenance_logs"),
            "technician_notes",
            select_fields(mfg.ROOT_CAUSE, "component_batch_id", "root_cause_summary"),
        ),
    }
    coverage_dfs = []
    for table, (source_df, text, fields) in sources.items():
        coverage_df = field_coverage(
            _extract_distinct_fields(source_df, text, fields, model=model),
            [field.name for field in fields],
        )
        coverage_dfs.append(coverage_df.select(lit(table).alias("source_table"), "*"))
    return reduce(DataFrame.union, coverage_dfs)


def incident_counts(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count player reports by extracted category, severity and recommended action."""
    group_cols = ("incident_category", "severity_level", "recommended_action")
    reports_df = scan_table(spark, data_dir, "player_reports")
    details_df = _extract_distinct_fields(
        reports_df,
        "description",
        select_fields(gaming.REPORT_DETAILS, *group_cols),
        model=model,
    )
    return details_df.groupBy(*group_cols).agg(F.count("*").alias("report_count"))


def top_prospects_by_fit(
    spark: SparkSession, data_dir: str, count: int = 20, model: str | None = None
) -> DataFrame:
    """Return the top ``count`` prospects by the fit score derived from their descriptions."""
    field_names = ("company_type", "funding_stage", "fit_score")
    prospects_df = read_current_prospects(
        spark, data_dir, "company_name", "description"
    ).filter(has_text("description"))
    enriched_df = enrich(
        prospects_df,
        "description",
        select_fields(dnb.PROSPECT_FACTS, *field_names),
        model=model,
    )
    return get_top_rows(
        enriched_df.select("prospect_id", "company_name", *field_names),
        [desc("fit_score"), "prospect_id"],
        count,
    )


def call_resolution_rates(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute call volume and resolution rate by extracted issue type and churn risk."""
    fields = select_fields(
        telco.CALL_DETAILS, "issue_type", "churn_risk", "resolution_achieved"
    )
    details_df = _extract_distinct_fields(
        scan_table(spark, data_dir, "customer_calls"), "transcript", fields, model=model
    )
    return details_df.groupBy("issue_type", "churn_risk").agg(
        F.count("*").alias("call_count"),
        F.round(percent(count_if("resolution_achieved"), F.count("*")), 1).alias(
            "resolution_rate_pct"
        ),
    )


def downtime_by_failure_category(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute event count, mean downtime and supplier-related count by extracted failure category and severity."""
    fields = select_fields(
        mfg.ROOT_CAUSE, "failure_category", "severity", "supplier_involved"
    )
    logs_df = scan_table(spark, data_dir, "maintenance_logs")
    causes_df = _extract_distinct_fields(
        logs_df, "technician_notes", fields, "downtime_hours", model=model
    )
    # Round off floating-point summation error first, so a mean of exactly x.xx5 rounds up on every run.
    mean_downtime = F.round(F.round(avg(finite_or_null("downtime_hours")), 10), 2)
    return causes_df.groupBy("failure_category", "severity").agg(
        F.count("*").alias("event_count"),
        mean_downtime.alias("avg_downtime_hrs"),
        count_if("supplier_involved").alias("supplier_related_count"),
    )

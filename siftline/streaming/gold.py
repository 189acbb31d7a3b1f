"""Per-vertical document pipelines fed by the upload listing, and reports built on the gold layer.

Processing is incremental: later calls with the same ``target`` process only new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, desc, expr, isnotnull

from siftline.functions.fields import Field
from siftline.functions.values import percent
from siftline.operators.ordering import add_row_numbers, get_top_rows
from siftline.operators.quality import Expectation
from siftline.presets import mfg, telco
from siftline.presets.verticals import ALL
from siftline.sources.files import stream_folder
from siftline.sources.store import TableStore
from siftline.sources.tables import stream_table
from siftline.streaming.audit import refresh_and_compare
from siftline.streaming.layers import ENRICHED, GOLD, DocumentLayers, ingest_documents


def _refresh_to_gold(
    spark: SparkSession,
    data_dir: str,
    vertical: str,
    target: str | None,
    model: str | None,
) -> DataFrame:
    layers = DocumentLayers(
        vertical, stream_table(spark, data_dir, "document_files"), target, model
    )
    layers.refresh()
    return layers.gold(vertical)


def _stream_uploads(spark: SparkSession, data_dir: str, loose_files: bool) -> DataFrame:
    return (
        stream_folder(spark, data_dir, "*.pdf")
        if loose_files
        else stream_table(spark, data_dir, "document_files")
    )


def ingest_uploads(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loose_files: bool = False,
) -> DataFrame:
    """Append PDFs uploaded since the last run to ``bronze_documents`` and return the table's file listing.

    If ``loose_files`` is set, ``data_dir`` is the root of the upload directory tree.
    """
    return ingest_documents(
        _stream_uploads(spark, data_dir, loose_files), TableStore(spark, target)
    )


def refresh_layers(
    spark: SparkSession,
    data_dir: str,
    vertical: str = ALL,
    target: str | None = None,
    model: str | None = None,
    loose_files: bool = False,
) -> DataFrame:
    """Refresh a vertical's four document tables and return row counts, timings and rule failures per layer and run.

    If ``loose_files`` is set, ``data_dir`` is the root of the upload directory tree.
    """
    return DocumentLayers(
        vertical, _stream_uploads(spark, data_dir, loose_files), target, model
    ).refresh_and_report()


def product_sheets_to_gold(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return the typed terms of the latest product sheet with a valid rate, per filename."""
    return _refresh_to_gold(spark, data_dir, "fins", target, model)


def ban_appeals_to_gold(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return the extracted fields and recommended decision for the latest readable ban appeal per filename."""
    return _refresh_to_gold(spark, data_dir, "gaming", target, model)


def prospect_profiles_to_gold(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return the extracted fields and fit score for the latest readable company profile per filename."""
    return _refresh_to_gold(spark, data_dir, "dnb", target, model)


def surveys_to_gold(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return the score and follow-up flag of the latest scored satisfaction survey per filename."""
    return _refresh_to_gold(spark, data_dir, "telco", target, model)


def inspection_reports_to_gold(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return the failure, cause and downtime of the latest inspection report with a valid downtime, per filename."""
    return _refresh_to_gold(spark, data_dir, "mfg", target, model)


def reprocess_stored_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
    fields: Sequence[Field] = mfg.REPAIR_FIELDS,
    rules: Sequence[Expectation] = mfg.REPAIR_RULES,
    output_columns: Sequence[str] = (
        "failure_mode",
        "downtime_hours",
        "corrective_action",
    ),
) -> DataFrame:
    """Reprocess the stored inspection reports with new fields and rules, and return the changes to gold.

    If ``target`` has no gold table yet, :func:`inspection_reports_to_gold` runs first. By default, the new
    definition also extracts the corrective action and requires a failure mode instead of a valid downtime.
    """
    target = TableStore(spark, target).root
    files_df = stream_table(spark, data_dir, "document_files")
    layers = DocumentLayers("mfg", files_df, target, model, fields=fields, rules=rules)
    if not layers.store.exists(GOLD):
        inspection_reports_to_gold(spark, data_dir, target, model)
    return refresh_and_compare(layers).select(
        "filename", "gold_change", "old_path", "new_path", *output_columns
    )


def quarantine_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return the quarantined documents across all verticals, with the quality rules they failed."""
    layers = DocumentLayers(
        ALL, stream_table(spark, data_dir, "document_files"), target, model
    )
    layers.refresh(last_layer=ENRICHED)
    reason_cols = array_join("failed_rules", ",").alias("failed_rules"), isnotnull(
        "error"
    ).alias("is_unreadable")
    return layers.quarantined().select("path", "vertical", "filename", *reason_cols)


def gold_products_by_rate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the validated product sheets, lowest rate first."""
    sheets_df = product_sheets_to_gold(spark, data_dir, target)
    report_df = sheets_df.select(
        "filename",
        "product_name",
        "product_type",
        "apr_low",
        "apr_high",
        "min_income_usd",
    )
    return add_row_numbers(report_df, ["apr_low", "filename"])


def gold_appeals_newest_first(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the analysed ban appeals, newest first."""
    appeals_df = ban_appeals_to_gold(spark, data_dir, target).drop(
        "evidence_provided", "decision_label"
    )
    return add_row_numbers(appeals_df, [desc("file_modified_at"), "filename"])


def gold_top_prospects(
    spark: SparkSession, data_dir: str, count: int = 20, target: str | None = None
) -> DataFrame:
    """Return the top ``count`` uploaded company profiles by fit score."""
    profiles_df = prospect_profiles_to_gold(spark, data_dir, target).drop(
        "lead_quality", "file_modified_at"
    )
    return get_top_rows(profiles_df, [desc("fit_score"), "filename"], count)


def gold_detractor_follow_up(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the satisfaction surveys from detractors or flagged for follow-up, lowest score first."""
    surveys_df = surveys_to_gold(spark, data_dir, target).drop(
        "nps_label", "file_modified_at"
    )
    follow_up_df = surveys_df.filter(
        (col("nps_score") <= telco.DETRACTOR_MAX_SCORE) | col("follow_up_required")
    )
    return add_row_numbers(follow_up_df, ["nps_score", "filename"])


def gold_net_promoter_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the Net Promoter Score per issue type: the promoter percentage minus the detractor percentage."""
    by_issue_type = surveys_to_gold(spark, data_dir, target).groupBy("issue_type")
    counts_df = by_issue_type.agg(
        F.count("*").alias("survey_count"),
        expr("count_if(nps_label = 'promoter') AS promoters"),
        expr("count_if(nps_label = 'detractor') AS detractors"),
    )
    score = percent(expr("promoters - detractors"), "survey_count")
    return counts_df.withColumn("net_promoter_score", F.round(score, 1))


def gold_critical_incidents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the inspections that require a production stop, longest downtime first."""
    critical_df = inspection_reports_to_gold(spark, data_dir, target).filter(
        "severity_action = 'critical_stop_production'"
    )
    columns = (
        "filename",
        "failure_mode",
        "component_batch_id",
        "root_cause",
        "supplier_involved",
        "downtime_hours",
    )
    return add_row_numbers(
        critical_df.select(*columns), [desc("downtime_hours"), "filename"]
    )

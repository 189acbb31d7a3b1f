"""Jobs that classify records without training data and evaluate the labels against manual tags.

Records are classified in the scan stage and deduplicated afterwards, so that only keys and labels
are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, isnotnull, lit

from siftline.functions.text import has_text
from siftline.functions.values import two_decimals
from siftline.operators.enrich import classify, enrich
from siftline.operators.reports import (
    label_agreement,
    confusion_matrix,
    label_distribution,
)
from siftline.plans.inputs import read_current_prospects, read_distinct_transactions
from siftline.presets import dnb, fins, gaming, mfg, telco
from siftline.sources.tables import scan_table

LabelSets = Mapping[str, Sequence[str]]


def with_moderation_label(
    rows: DataFrame,
    text: str,
    labels: Sequence[str] = gaming.MODERATION_LABELS,
    model: str | None = None,
) -> DataFrame:
    """Add a ``moderation_label`` column to a batch or streaming DataFrame."""
    return classify(
        rows,
        text,
        {"moderation_label": labels},
        {"moderation_label": gaming.MODERATION},
        model=model,
    )


def moderate_chat(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] = gaming.MODERATION_LABELS,
    model: str | None = None,
) -> DataFrame:
    """Assign one moderation label to each chat message."""
    labelled = with_moderation_label(
        scan_table(spark, data_dir, "chat_logs"), "message_text", labels, model
    )
    return labelled.select(
        "message_id", "player_id", "expected_label", "moderation_label"
    ).distinct()


def label_transaction_risk(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] = fins.RISK_LABELS,
    model: str | None = None,
) -> DataFrame:
    """Format each card transaction as a sentence and classify it. ``labels`` must be in ascending risk order."""
    transactions = read_distinct_transactions(spark, data_dir, "amount")
    sentence = concat(
        lit("Transaction of $"),
        two_decimals("amount"),
        lit(" at "),
        "merchant_name_raw",
    )
    transaction_texts = transactions.select(
        "transaction_id", sentence.alias("record_text")
    )
    return enrich(
        transaction_texts, "record_text", [fins.risk_field(labels)], model=model
    ).drop("model_status")


def label_lead_quality(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] = dnb.LEAD_LABELS,
    model: str | None = None,
) -> DataFrame:
    """Classify each prospect as a hot, warm, cold or unqualified lead based on its latest description."""
    prospects = read_current_prospects(
        spark, data_dir, "company_name", "funding_stage", "description"
    )
    lexicons = {"lead_quality": dnb.LEAD_SIGNALS}
    labelled = classify(
        prospects, "description", {"lead_quality": labels}, lexicons, model=model
    )
    return labelled.select(
        "prospect_id", "company_name", "funding_stage", "lead_quality"
    )


def label_calls(
    spark: SparkSession,
    data_dir: str,
    label_sets: LabelSets = telco.CALL_LABELS,
    model: str | None = None,
) -> DataFrame:
    """Classify each call's topic and churn risk independently."""
    calls = scan_table(spark, data_dir, "customer_calls")
    labelled = classify(
        calls, "transcript", label_sets, telco.CALL_LEXICONS, model=model
    )
    return labelled.select("call_id", "agent_id", *label_sets).distinct()


def label_maintenance_logs(
    spark: SparkSession,
    data_dir: str,
    label_sets: LabelSets = mfg.LOG_LABELS,
    model: str | None = None,
) -> DataFrame:
    """Classify each maintenance note's failure category and severity independently."""
    logs = scan_table(spark, data_dir, "maintenance_logs").withColumnRenamed(
        "severity", "severity_original"
    )
    labelled = classify(
        logs, "technician_notes", label_sets, mfg.LOG_LEXICONS, model=model
    )
    return labelled.select(
        "log_id", "line_id", "severity_original", *label_sets
    ).distinct()


def _build_tag_confusion_matrix(
    labelled: DataFrame, text: str, actual_column: str, predicted_column: str
) -> DataFrame:
    """Build a confusion matrix from the deduplicated records that have text."""
    label_pairs = (
        labelled.filter(has_text(text))
        .select(labelled.columns[0], actual_column, predicted_column)
        .distinct()
    )
    return confusion_matrix(label_pairs, actual_column, predicted_column)


def chat_confusion_matrix(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compare predicted and moderator-assigned labels, as counts and percentages of each true label."""
    tagged = scan_table(spark, data_dir, "chat_logs").filter(
        isnotnull("expected_label")
    )
    labelled = with_moderation_label(tagged, "message_text", model=model)
    matrix = _build_tag_confusion_matrix(
        labelled, "message_text", "expected_label", "moderation_label"
    )
    return matrix.withColumnsRenamed(
        {"count": "message_count", "total": "expected_total"}
    )


def severity_confusion_matrix(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compare the severity predicted from technician notes with the recorded severity."""
    tagged = scan_table(spark, data_dir, "maintenance_logs").filter(
        isnotnull("severity")
    )
    labelled = classify(
        tagged, "technician_notes", mfg.LOG_LABELS, mfg.LOG_LEXICONS, model=model
    )
    matrix = _build_tag_confusion_matrix(
        labelled, "technician_notes", "severity", "severity_label"
    ).drop("pct")
    return matrix.toDF(
        "severity_original", "severity_label", "log_count", "original_total"
    )


def call_confusion_matrix(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count calls by agent-assigned issue tag and predicted category."""
    tagged = scan_table(spark, data_dir, "customer_calls").filter(
        isnotnull("issue_type")
    )
    labelled = classify(
        tagged, "transcript", telco.CALL_LABELS, telco.CALL_LEXICONS, model=model
    )
    matrix = _build_tag_confusion_matrix(
        labelled, "transcript", "issue_type", "call_category"
    )
    return matrix.withColumnsRenamed({"count": "call_count", "total": "issue_total"})


def call_label_agreement(
    spark: SparkSession,
    data_dir: str,
    mapping: Mapping[str, str] = telco.CATEGORY_BY_ISSUE,
    model: str | None = None,
) -> DataFrame:
    """Report how often predicted call categories match the agents' tags. ``mapping`` maps tags to categories."""
    matrix = call_confusion_matrix(spark, data_dir, model).withColumnRenamed(
        "call_count", "count"
    )
    report = label_agreement(matrix, "issue_type", "call_category", mapping)
    return report.withColumnsRenamed(
        {"count": "call_count", "top_prediction": "top_category"}
    )


def lead_quality_by_funding_stage(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return the lead quality distribution for each recorded funding stage."""
    distribution = label_distribution(
        label_lead_quality(spark, data_dir, model=model),
        "lead_quality",
        ["funding_stage"],
    )
    return distribution.drop("pct").withColumnsRenamed(
        {"count": "prospect_count", "total": "stage_total"}
    )


def chat_label_shares(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return the count and percentage of chat messages for each moderation label."""
    labelled = with_moderation_label(
        scan_table(spark, data_dir, "chat_logs"), "message_text", model=model
    )
    distribution = label_distribution(
        labelled.select("message_id", "moderation_label").distinct(), "moderation_label"
    )
    return distribution.toDF(
        "moderation_label", "record_count", "total_count", "pct_of_total"
    )

"""Supervised learning jobs that train on manually tagged records and predict tags for the rest.

Records whose ID ends in 0 or 5 form the holdout set, which is excluded from training and used for evaluation.
Models, predictions and metrics are stored in ``target``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, right, when

from siftline.functions.fields import select_fields
from siftline.functions.text import has_text
from siftline.functions.values import parse_iso_date
from siftline.operators.checkpoints import materialise
from siftline.operators.enrich import enrich
from siftline.operators.outcomes import OutcomeModel, area_under_roc
from siftline.operators.tagging import TextTagger, tag_agreement, with_terms
from siftline.plans.inputs import read_current_prospects
from siftline.presets import telco
from siftline.sources.store import TableStore
from siftline.sources.tables import scan_table, scan_distinct

log = logging.getLogger(__name__)

# Each feature is a fraction of a customer's pre-cutoff calls. Adding 1 to the denominator shrinks it
# towards 0 for customers with few calls.
_CALL_FEATURES = {
    "furious": "read.customer_sentiment = 'very_negative'",
    "unhappy": "read.customer_sentiment = 'negative'",
    "pleased": "read.customer_sentiment = 'positive'",
    "unresolved": "NOT coalesce(resolved, read.resolution_achieved)",
    "about_leaving": "coalesce(issue_type, read.issue_type) = 'churn'",
}


def _is_holdout(key: str) -> Column:
    return right(key, lit(1)).isin("0", "5").alias("held_out")


def train_and_evaluate_tagger(
    records: DataFrame,
    key: str,
    text: str,
    tags: Sequence[str],
    store: TableStore,
    model_name: str,
) -> DataFrame:
    """Train and save a tagger, predict tags for every record with text, and report agreement on the holdout set."""
    tokenised = with_terms(records.filter(has_text(text)), text)
    dataset = materialise(tokenised.select(key, _is_holdout(key), *tags, "terms"))
    tagger = TextTagger(store, model_name).train(dataset.filter("NOT held_out"), tags)
    predictions = store.replace(
        f"{model_name}_predictions", tagger.predict(dataset).drop("terms")
    )
    report = [
        row.asDict()
        for row in tag_agreement(predictions.filter("held_out"), tags).collect()
    ]
    store.describe(f"{model_name}_held_out", {"agreement": report})
    log.info("%s on held-out rows: %s", model_name, report)
    return predictions.drop(*tags)


def learn_chat_moderation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on moderator-labelled messages and predict a label for all chat messages."""
    tags = ["expected_label"]
    messages = scan_distinct(spark, data_dir, "chat_logs", "message_text", *tags)
    return train_and_evaluate_tagger(
        messages,
        "message_id",
        "message_text",
        tags,
        TableStore(spark, target),
        "chat_moderation",
    )


def learn_incident_types(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on tagged conduct reports and predict the incident type for all reports."""
    tags = ["incident_type"]
    reports = scan_distinct(spark, data_dir, "player_reports", "description", *tags)
    return train_and_evaluate_tagger(
        reports,
        "report_id",
        "description",
        tags,
        TableStore(spark, target),
        "incident_types",
    )


def learn_call_tags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on agent-tagged calls and predict issue type, sentiment and resolution for all calls."""
    tags = ["issue_type", "sentiment", "resolved"]
    calls = scan_distinct(spark, data_dir, "customer_calls", "transcript", *tags)
    return train_and_evaluate_tagger(
        calls, "call_id", "transcript", tags, TableStore(spark, target), "call_tags"
    )


def learn_maintenance_tags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on tagged maintenance logs and predict failure mode, category and severity for all logs."""
    tags = ["failure_mode", "category", "severity"]
    logs = scan_distinct(spark, data_dir, "maintenance_logs", "technician_notes", *tags)
    return train_and_evaluate_tagger(
        logs,
        "log_id",
        "technician_notes",
        tags,
        TableStore(spark, target),
        "maintenance_tags",
    )


def learn_prospect_tags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on tagged prospects and predict company type, funding stage and pain point for all prospects."""
    tags = ["company_type", "funding_stage", "primary_pain_point"]
    prospects = read_current_prospects(spark, data_dir, "description", *tags)
    return train_and_evaluate_tagger(
        prospects,
        "prospect_id",
        "description",
        tags,
        TableStore(spark, target),
        "prospect_tags",
    )


def predict_customer_churn(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = "2025-10-01",
) -> DataFrame:
    """Predict each customer's probability of calling to cancel on or after ``cutoff`` from their earlier calls."""
    calls = scan_table(spark, data_dir, "customer_calls").withColumn(
        "is_history", parse_iso_date("call_date") < lit(cutoff)
    )
    fields = select_fields(
        telco.CALL_DETAILS, "issue_type", "customer_sentiment", "resolution_achieved"
    )
    historical_transcript = when(col("is_history"), col("transcript"))
    enriched = enrich(
        calls.dropna(subset=["customer_id", "is_history"]),
        historical_transcript,
        fields,
        into="read",
    )
    flags = enriched.selectExpr(
        "call_id",
        "customer_id",
        "is_history",
        "NOT is_history AND issue_type = 'churn' AS cancels",
        *(
            f"is_history AND {condition} AS {feature}"
            for feature, condition in _CALL_FEATURES.items()
        ),
    )
    customers = flags.distinct().groupBy("customer_id")
    customers = customers.agg(
        count_if("is_history").alias("history_calls"),
        expr("count_if(cancels) > 0 AS churned"),
        expr("ln(1 + count_if(is_history)) AS activity"),
        *(
            expr(f"count_if({feature}) / (1 + count_if(is_history)) AS {feature}")
            for feature in _CALL_FEATURES
        ),
    )
    customers = materialise(
        customers.filter("history_calls > 0").select("*", _is_holdout("customer_id"))
    )

    store = TableStore(spark, target)
    model = OutcomeModel(store, "churn").train(
        customers.filter("NOT held_out"), ["activity", *_CALL_FEATURES], "churned"
    )
    scored = customers.select(
        "customer_id",
        "history_calls",
        "churned",
        "held_out",
        model.probability().alias("churn_probability"),
    )
    auc = area_under_roc(scored.filter("held_out"), "churn_probability", "churned")
    store.describe("churn_held_out", {"area_under_roc": auc})
    log.info("churn on held-out customers: area under ROC %s", auc)
    return scored

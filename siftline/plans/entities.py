"""Extract verbatim named entities and any classification labels in a single pass over each text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, upper

from siftline.functions.fields import Field, validate_names, entity_fields
from siftline.functions.text import MATCH_BANDS
from siftline.functions.values import two_decimals
from siftline.operators.enrich import enrich, extract_entities
from siftline.operators.joins import apply_to_distinct_values
from siftline.operators.matching import match_catalog
from siftline.plans.inputs import read_current_prospects, read_distinct_transactions
from siftline.plans.merchants import RAW_NAME_COLUMN
from siftline.presets import dnb, fins, gaming, mfg, telco
from siftline.sources.tables import read_table, scan_table

TRANSACTION_ENTITIES = (
    "merchant_name",
    "transaction_amount",
    "currency",
    "merchant_category",
)


def _extract_distinct_records(
    df: DataFrame, text: str, fields: Sequence[Field], model: str | None
) -> DataFrame:
    enriched_df = enrich(df, text, fields, model=model)
    return enriched_df.select(
        df.columns[0], *(field.name for field in fields)
    ).distinct()


def transaction_entities(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = TRANSACTION_ENTITIES,
    model: str | None = None,
) -> DataFrame:
    """Return the normalised merchant name, amount, currency and merchant category for each transaction.

    The category comes from the canonical merchant that best matches the normalised name, provided the
    match score meets the review threshold.
    """
    validate_names(names, "entity names")
    text_entities = [
        "merchant_name",
        *(name for name in names if name not in TRANSACTION_ENTITIES),
    ]
    merchants_df = read_table(spark, data_dir, "merchant_canonical")
    merchants_df = merchants_df.selectExpr(
        "merchant_id", "canonical_name", "category AS merchant_category"
    )

    def extract_merchant_entities(raw_names_df: DataFrame) -> DataFrame:
        entities_df = extract_entities(
            raw_names_df,
            RAW_NAME_COLUMN,
            text_entities,
            {"merchant_name": fins.MERCHANT_NAME},
            model=model,
        )
        if "merchant_category" in names:
            match_options = {"min_score": MATCH_BANDS["review"], "keep_unmatched": True}
            entities_df = match_catalog(
                entities_df,
                "merchant_name",
                merchants_df,
                "merchant_id",
                "canonical_name",
                **match_options,
            )
        return entities_df.select(
            RAW_NAME_COLUMN, *(name for name in names if name in entities_df.columns)
        )

    transactions_df = apply_to_distinct_values(
        read_distinct_transactions(spark, data_dir, "amount", "currency"),
        RAW_NAME_COLUMN,
        extract_merchant_entities,
    )
    normalised_cols = {
        "transaction_amount": two_decimals("amount"),
        "currency": coalesce(upper("currency"), lit("USD")),
    }
    return transactions_df.withColumns(normalised_cols).select("transaction_id", *names)


def report_entities(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = tuple(gaming.REPORT_ENTITIES),
    model: str | None = None,
) -> DataFrame:
    """Extract the conduct, location, evidence and duration from each player report."""
    fields = entity_fields(names, gaming.REPORT_ENTITIES)
    entities_df = _extract_distinct_records(
        scan_table(spark, data_dir, "player_reports"), "description", fields, model
    )
    return (
        entities_df.fillna({"evidence_type": "none"})
        if "evidence_type" in names
        else entities_df
    )


def prospect_entities(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = tuple(dnb.PROSPECT_ENTITIES),
    model: str | None = None,
) -> DataFrame:
    """Extract each prospect's size, funding, revenue, growth, tech stack and pain point, and label lead quality."""
    fields = [*entity_fields(names, dnb.PROSPECT_ENTITIES), dnb.LEAD_QUALITY]
    prospects_df = read_current_prospects(spark, data_dir, "description")
    return enrich(prospects_df, "description", fields, model=model).drop(
        "description", "model_status"
    )


def call_entities(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = tuple(telco.CALL_ENTITY_EXTRACTORS),
    model: str | None = None,
) -> DataFrame:
    """Extract each call's disputed amount, service, promised timeline and request, and label type and churn risk."""
    fields = [
        *entity_fields(names, telco.CALL_ENTITY_EXTRACTORS),
        *telco.CALL_ENTITY_LABELS,
    ]
    return _extract_distinct_records(
        scan_table(spark, data_dir, "customer_calls"), "transcript", fields, model
    )


def maintenance_entities(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = tuple(mfg.NOTE_ENTITY_EXTRACTORS),
    model: str | None = None,
) -> DataFrame:
    """Extract each maintenance note's batch, supplier, reading, action and symptom, and label category and severity."""
    fields = [
        *entity_fields(names, mfg.NOTE_ENTITY_EXTRACTORS),
        *mfg.NOTE_ENTITY_LABELS,
    ]
    return _extract_distinct_records(
        scan_table(spark, data_dir, "maintenance_logs"),
        "technician_notes",
        fields,
        model,
    )


def enrich_flagged_chat(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Extract the severity, target, offending words and threat type from messages flagged by moderators."""
    flagged_df = scan_table(spark, data_dir, "chat_logs").filter(
        "expected_label != 'safe'"
    )
    return _extract_distinct_records(
        flagged_df, "message_text", gaming.FLAGGED_MESSAGE, model
    )


def enrich_product_documents(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = tuple(fins.PRODUCT_ENTITIES),
    model: str | None = None,
) -> DataFrame:
    """Classify each financial product by type and extract its terms verbatim from the description."""
    fields = [fins.PRODUCT_TYPE, *entity_fields(names, fins.PRODUCT_ENTITIES)]
    return _extract_distinct_records(
        scan_table(spark, data_dir, "product_documents"), "document_text", fields, model
    )

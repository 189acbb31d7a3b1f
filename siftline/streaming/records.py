"""Incremental row enrichment. Each call processes the rows added since the last call with the same ``target``."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, expr, substring

from siftline.functions.fields import select_fields
from siftline.functions.values import parse_iso_date
from siftline.operators.enrich import enrich
from siftline.operators.joins import apply_to_distinct_values
from siftline.operators.matching import build_catalog_matcher
from siftline.operators.upsert import BUCKET_COLUMN, upsert_latest
from siftline.plans.labelling import with_moderation_label
from siftline.plans.merchants import RAW_NAME_COLUMN
from siftline.presets import dnb, fins
from siftline.sources.store import TableStore
from siftline.sources.tables import create_inline_table, read_table, stream_table
from siftline.streaming.enriched import EnrichedTable
from siftline.streaming.runner import (
    await_completion,
    deduplicate_stream,
    start_foreach_batch,
)

log = logging.getLogger(__name__)


def stream_chat_moderation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Label and store new chat messages, and update the daily counts, including late-arriving messages."""
    store = TableStore(spark, target)
    messages_df = deduplicate_stream(
        stream_table(spark, data_dir, "chat_logs"), "message_id"
    )
    add_label = partial(with_moderation_label, text="message_text", model=model)
    messages_table = EnrichedTable(store, "moderated_messages", messages_df, add_label)
    messages_table.refresh()

    def merge_daily_counts(
        table: str, labelled_df: DataFrame, properties: dict
    ) -> None:
        counts_df = labelled_df.groupBy(
            parse_iso_date(substring("sent_at", 1, 10)).alias("sent_on")
        ).agg(
            count("*").alias("message_count"),
            count("moderation_label").alias("labelled_count"),
            expr("count_if(moderation_label != 'safe') AS flagged_count"),
            expr("count_if(moderation_label = 'threat') AS threat_count"),
        )
        by_day = counts_df.union(store.read_or_empty(table, counts_df.schema)).groupBy(
            "sent_on"
        )
        store.replace(
            table,
            by_day.agg(*(F.sum(c).alias(c) for c in counts_df.columns[1:])),
            properties=properties,
        )

    return _merge_new_parts(messages_table, "daily_moderation", merge_daily_counts)


def stream_merchant_matching(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match each new card transaction to the closest registered merchant and append it to ``matched_transactions``."""
    store = TableStore(spark, target)
    table = "matched_transactions"
    merchants_df = read_table(spark, data_dir, "merchant_canonical").select(
        "merchant_id", "canonical_name"
    )
    matcher = build_catalog_matcher(merchants_df, "merchant_id", "canonical_name")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_df = apply_to_distinct_values(
            batch_df, RAW_NAME_COLUMN, lambda df: matcher(df, RAW_NAME_COLUMN)
        )
        store.append(
            table,
            matched_df.selectExpr(
                "transaction_id", "merchant_id", "round(score, 3) confidence"
            ),
            batch_id,
        )

    transactions_df = stream_table(spark, data_dir, "merchant_transactions").select(
        "transaction_id", RAW_NAME_COLUMN
    )
    await_completion(start_foreach_batch(transactions_df, match_batch, store, table))
    return store.read_or_empty(
        table, "transaction_id STRING, merchant_id STRING, confidence DOUBLE"
    )


def stream_product_terms(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract the terms of each new product, accepting valid rates and quarantining the rest.

    Rows go to ``product_terms`` or its quarantine table. ``product_rule_counts`` has pass/fail counts per rule and run.
    """
    store = TableStore(spark, target)
    rules = (fins.HAS_PRODUCT_NAME, fins.VALID_APR)
    fields = select_fields(fins.PRODUCT_TERMS, "apr_low", "apr_high", "min_income_usd")
    products_df = deduplicate_stream(
        stream_table(spark, data_dir, "product_documents"), "product_id"
    )
    extract_fields = partial(enrich, text="document_text", fields=fields, model=model)
    terms_table = EnrichedTable(
        store,
        "product_terms",
        products_df,
        extract_fields,
        rules,
        inputs=["document_text"],
    )
    metrics = terms_table.refresh()

    run_no = store.version("product_rule_counts") + 1
    rule_counts = [
        (run_no, r.name, metrics.passes.get(r.name, 0), metrics.failures.get(r.name, 0))
        for r in rules
    ]
    log.info("product rules as (run, rule, passed, failed): %s", rule_counts)
    counts_df = create_inline_table(
        spark, rule_counts, "run_no INT, rule_name STRING, passed BIGINT, failed BIGINT"
    )
    store.append("product_rule_counts", counts_df, run_no)
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    validated_df = terms_table.read().union(terms_table.quarantined())
    return validated_df.select(
        "product_id", *(field.name for field in fields), "outcome", failed_rules
    )


def stream_prospect_upserts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Upsert each prospect's latest version into ``enriched_prospects``, even if versions arrive out of order.

    New versions are appended to ``prospect_versions`` per micro-batch and merged once per call.
    """
    store = TableStore(spark, target)
    fields = [dnb.EMPLOYEE_COUNT, dnb.FUNDING_STAGE]
    prospects_df = stream_table(spark, data_dir, "prospect_companies")
    prospects_df = prospects_df.select(
        "prospect_id", "created_at", "company_name", "description"
    )
    extract_fields = partial(enrich, text="description", fields=fields, model=model)
    versions_table = EnrichedTable(
        store, "prospect_versions", prospects_df, extract_fields, inputs=["description"]
    )
    versions_table.refresh()

    def upsert(table: str, df: DataFrame, properties: dict) -> None:
        upsert_latest(
            store,
            table,
            df.drop("model_status"),
            ["prospect_id"],
            ["created_at"],
            properties=properties,
        )

    return _merge_new_parts(versions_table, "enriched_prospects", upsert).drop(
        BUCKET_COLUMN
    )


def _merge_new_parts(
    source: EnrichedTable, table: str, merge: Callable[[str, DataFrame, dict], None]
) -> DataFrame:
    """Merge the unprocessed parts of ``source`` into ``table`` and return the updated table.

    ``merge`` must commit the given properties together with the rows, so that no part is merged twice.
    """
    store = source.store
    parts = source.store.parts(source.name)
    if not store.exists(table):
        merge(table, source.read(), {"merged": parts})
    elif new_parts := set(parts).difference(store.properties(table)["merged"]):
        merge(table, store.read(source.name, new_parts), {"merged": parts})
    return store.read(table)

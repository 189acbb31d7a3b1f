"""Near-duplicate detection and entity resolution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from siftline.functions.values import web_host
from siftline.operators.duplicates import cluster_similar, dedupe_similar
from siftline.plans.inputs import read_current_prospects
from siftline.sources.tables import scan_table


def dedupe_product_descriptions(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Flag each product whose description is a near-duplicate of one with a lower product ID."""
    flagged_df = dedupe_similar(
        scan_table(spark, data_dir, "product_documents"),
        "product_id",
        "document_text",
        threshold,
    )
    return flagged_df.select(
        "product_id",
        isnull("duplicate_of").alias("is_kept"),
        "duplicate_of",
        "similarity",
    )


def cluster_duplicate_prospects(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster duplicate prospects, linked transitively by near-identical company names or a shared website host."""
    prospects_df = read_current_prospects(spark, data_dir, "company_name", "website")
    return cluster_similar(
        prospects_df,
        "prospect_id",
        "company_name",
        threshold,
        also_linked_by=web_host("website"),
    )

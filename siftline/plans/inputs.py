"""Input readers shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from siftline.functions.values import file_name, top_folder
from siftline.operators.documents import parse_pdfs
from siftline.operators.ordering import get_latest_per_key
from siftline.sources.files import filter_pdfs
from siftline.sources.tables import read_table, scan_table, repartition_small_input


def read_current_prospects(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the latest version of each prospect, selecting its ID and ``columns`` (all columns by default)."""
    versions = read_table(spark, data_dir, "prospect_companies")
    output_columns = ["prospect_id", *columns] if columns else versions.columns
    projected = versions.select(*dict.fromkeys([*output_columns, "created_at"]))
    return repartition_small_input(
        get_latest_per_key(projected, ["prospect_id"], ["created_at"]).select(
            *output_columns
        ),
        "prospect_id",
    )


def read_distinct_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated card transactions, selecting the ID, raw merchant name and ``columns``."""
    transactions = read_table(spark, data_dir, "merchant_transactions")
    return transactions.select(
        "transaction_id", "merchant_name_raw", *columns
    ).distinct()


def read_parsed_pdfs(
    spark: SparkSession, data_dir: str, verticals: Iterable[str] | None = None
) -> DataFrame:
    """Parse the uploaded PDFs into rows of (path, vertical, filename, raw_text, page_count, error)."""
    files = filter_pdfs(
        scan_table(spark, data_dir, "document_files"), verticals
    ).select("path", "content")
    parsed = parse_pdfs(files).withColumnRenamed("text", "raw_text")
    path_columns = top_folder("path").alias("vertical"), file_name("path").alias(
        "filename"
    )
    return parsed.select("path", *path_columns, "raw_text", "page_count", "error")

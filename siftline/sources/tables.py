"""Source table schemas, with batch and streaming readers.

Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``, keyed by its first column.
Feeds can deliver a row more than once; these duplicates are identical in every column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from siftline.session import get_parallelism
from siftline.sources import folders

SCHEMAS = {
    "merchant_transactions": """
        transaction_id STRING, transaction_date STRING, merchant_name_raw STRING, amount DOUBLE,
        currency STRING, card_last4 STRING, customer_id STRING""",
    "merchant_canonical": "merchant_id STRING, canonical_name STRING, category STRING, country STRING",
    "product_documents": "product_id STRING, product_name STRING, document_text STRING",
    "chat_logs": """
        message_id STRING, sent_at STRING, player_id STRING, game_id STRING, message_text STRING,
        expected_label STRING""",
    "player_reports": """
        report_id STRING, reported_player_id STRING, reporting_player_id STRING, game_id STRING,
        incident_type STRING, description STRING, submitted_at STRING, status STRING""",
    "prospect_companies": """
        prospect_id STRING, company_name STRING, website STRING, description STRING, funding_stage STRING,
        primary_pain_point STRING, company_type STRING, created_at STRING""",
    "icp_profiles": "icp_id STRING, name STRING, description STRING, weight DOUBLE",
    "customer_calls": """
        call_id STRING, customer_id STRING, call_date STRING, duration_seconds BIGINT, transcript STRING,
        issue_type STRING, sentiment STRING, agent_id STRING, resolved BOOLEAN""",
    "resolution_playbooks": "playbook_id STRING, issue_type STRING, title STRING, steps STRING",
    "components": """
        component_id STRING, part_number STRING, description STRING, batch_id STRING, supplier STRING,
        installed_date STRING""",
    "maintenance_logs": """
        log_id STRING, event_date STRING, line_id STRING, failure_mode STRING, category STRING, severity STRING,
        technician_notes STRING, component_id STRING, downtime_hours DOUBLE, corrective_action STRING""",
    "document_files": "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

_ROW_POSITION = "_metadata.row_index"
_SMALL_INPUT_MAX_FILES = 16
_SPLIT_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 64 << 10


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table, repartitioning small inputs for expensive per-row work. Duplicates are kept."""
    return repartition_small_input(read_table(spark, data_dir, table), _ROW_POSITION)


def scan_distinct(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Like :func:`scan_table`, but deduplicated. Select the key and ``columns`` (all columns by default)."""
    df = read_table(spark, data_dir, table)
    key_col, *value_cols = df.columns
    return repartition_small_input(
        df.select(key_col, *(columns or value_cols)).distinct(), key_col
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table as a file stream."""
    # Use a glob so that the path matches either a single file or a directory.
    stream_df = (
        file_stream_reader(spark)
        .schema(SCHEMAS[table])
        .parquet(f"{data_dir}/{{{table}.parquet}}")
    )
    is_single_file = folders.is_file(spark, f"{data_dir}/{table}.parquet")
    num_partitions = (
        _get_target_partitions(read_table(spark, data_dir, table))
        if is_single_file
        else 0
    )
    return (
        stream_df.repartition(num_partitions, _ROW_POSITION)
        if num_partitions
        else stream_df
    )


def repartition_small_input(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition an input of a few small files to use idle task slots. Return larger inputs unchanged."""
    num_partitions = _get_target_partitions(df)
    # Hash the key: repartitioning on the raw column could be merged with an earlier shuffle and coalesced with it.
    return df.repartition(num_partitions, xxhash64(key_col)) if num_partitions else df


def tasks_per_batch(spark: SparkSession) -> int:
    """Return the task count of a full micro-batch: eight waves, to limit reprocessing of a backlog on restart."""
    return 8 * get_parallelism(spark)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with a bounded micro-batch size and effectively no file age limit."""
    return spark.readStream.options(
        maxFileAge="36500d",
        maxBytesPerTrigger=str(tasks_per_batch(spark) * _SPLIT_BYTES),
    )


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a small Python collection, such as policies. Reading it runs no tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _get_target_partitions(df: DataFrame) -> int:
    """Return the target partition count for a small input, or 0 if the scan has enough parallelism."""
    parallelism = get_parallelism(df.sparkSession)
    file_sizes = folders.get_input_file_sizes(
        df, at_most=min(parallelism - 1, _SMALL_INPUT_MAX_FILES)
    )
    num_partitions = min(parallelism, math.ceil(sum(file_sizes) / _MIN_BYTES_PER_TASK))
    return (
        num_partitions
        if num_partitions > len(file_sizes)
        and sum(file_sizes) < parallelism * _SPLIT_BYTES
        else 0
    )

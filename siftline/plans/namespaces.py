"""Load each vertical's source tables into a separate namespace in the session catalog."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from siftline.presets.verticals import ALL, TABLES, resolve_verticals
from siftline.session import run_concurrently
from siftline.sources.folders import new_temp_path
from siftline.sources.tables import read_table
from siftline.sql import quoted


def load_vertical_tables(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "siftline",
    vertical: str = ALL,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the tables in ``<prefix>_<vertical>`` and return their row, distinct ID and column counts.

    Missing namespaces are created under ``target``, or in the shared working directory by default.
    """
    if not re.fullmatch(r"\w+", prefix, re.ASCII):
        raise ValueError("the prefix may hold only letters, digits and underscores")
    namespaces = {
        vertical_name: f"{prefix}_{vertical_name}"
        for vertical_name in resolve_verticals(vertical)
    }
    root = target or new_temp_path(spark, "namespaces")
    for namespace in namespaces.values():
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {quoted(f'{root}/{namespace}')}"
        )

    def load_table(vertical_name: str, table: str) -> None:
        read_table(spark, data_dir, table).write.saveAsTable(
            f"{namespaces[vertical_name]}.{table}", "parquet", "overwrite"
        )

    run_concurrently(
        spark,
        load_table,
        [
            (vertical_name, table)
            for vertical_name in namespaces
            for table in TABLES[vertical_name]
        ],
    )
    table_stats = [
        _compute_table_stats(
            spark.table(f"{namespace}.{table_info.tableName}"),
            vertical_name,
            table_info.tableName,
        )
        for vertical_name, namespace in namespaces.items()
        for table_info in spark.sql(f"SHOW TABLES IN {namespace}").collect()
        if not table_info.isTemporary and table_info.tableName in TABLES[vertical_name]
    ]
    return reduce(DataFrame.union, table_stats)


def _compute_table_stats(df: DataFrame, vertical: str, table_name: str) -> DataFrame:
    counts = df.agg(
        count("*").alias("row_count"), count_distinct(df.columns[0]).alias("id_count")
    )
    metadata_columns = lit(vertical).alias("vertical"), lit(table_name).alias(
        "table_name"
    )
    return counts.select(
        *metadata_columns, "*", lit(len(df.columns)).alias("column_count")
    )

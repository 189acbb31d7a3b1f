"""Joins that handle heavy data skew, such as a single key with a third of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from siftline.operators.checkpoints import SizedTable, materialise_and_measure
from siftline.session import get_rows_per_task
from siftline.sources.tables import repartition_small_input

MAX_HOT_KEYS = 10_000


def apply_to_distinct_values(
    df: DataFrame,
    column: str,
    transform: Callable[[DataFrame], DataFrame],
    how: str = "left",
) -> DataFrame:
    """Apply an expensive transform to a column's distinct non-null values and join the new columns back."""
    distinct_values = df.select(column).filter(isnotnull(column)).distinct()
    transformed = materialise_and_measure(
        transform(repartition_small_input(distinct_values, column))
    )
    new_cols = [name for name in transformed.rows.columns if name != column]
    return lookup_join(df, transformed, column, how).select(*df.columns, *new_cols)


def lookup_join(
    large_df: DataFrame, lookup: SizedTable, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with few rows per key, using a broadcast join if it fits and a salted join otherwise."""
    join_keys = [on] if isinstance(on, str) else list(on)
    if lookup.fits_broadcast:
        return large_df.join(broadcast(lookup.rows), join_keys, how)
    return salted_join(large_df, lookup.rows, join_keys, how)


def salted_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    task_rows: int | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting each hot key of ``large_df`` across as many tasks as it needs.

    Only lookup rows for hot keys are replicated. A hash and a salt count are broadcast for each of at
    most ``MAX_HOT_KEYS`` keys; any further key has under 0.01% of the rows and is not salted.
    """
    task_rows = task_rows or get_rows_per_task(large_df.sparkSession)
    key_hash = {"_key": xxhash64(*join_keys)}
    hot_keys = broadcast(
        large_df.withColumns(key_hash)
        .groupBy("_key")
        .agg(ceil(count("*") / task_rows).cast("int").alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key")
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    # Hashing the source partition ID spreads even identical rows. Unlike a random salt, it is stable across task retries.
    atomic_cols = (
        f"`{field.name.replace('`', '``')}`"
        for field in large_df.schema
        if isinstance(field.dataType, AtomicType)
    )
    row_hash = F.hash(spark_partition_id(), *atomic_cols)
    left = (
        large_df.withColumns(key_hash)
        .join(hot_keys, "_key", "left")
        .withColumn("_salt", pmod(row_hash, num_salts))
    )
    right = lookup_df.withColumns(key_hash).join(hot_keys, "_key", "left")
    right = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        left.drop("_key", "_salts")
        .join(right.drop("_key", "_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )

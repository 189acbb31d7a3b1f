"""Select and number rows in sort order without moving a whole table or large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from siftline.functions.text import string_array
from siftline.operators.checkpoints import materialise, materialise_and_measure
from siftline.operators.joins import lookup_join

# monotonically_increasing_id() stores the row position in the low bits and the partition ID in the high bits.
_POSITION_BITS = 33


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, aggregating map-side before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def get_top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "row_no",
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, numbered from 1. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).cast("bigint").alias(output_col),
        "*",
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], counting: str | None = None
) -> DataFrame:
    """Prepend a consecutive, 1-based ``row_no`` column ordered by ``order_by``, which must have no ties.

    Rows are numbered within each range partition, then offset by the row counts of the preceding
    partitions. If ``counting`` names a boolean column, also add ``running_count``, the cumulative
    number of rows where it is true.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place") % (1 << _POSITION_BITS)
    flagged_count = count_if(counting or lit(False))
    partition_counts = (
        sorted_df.groupBy(partition_id).agg(F.count("*"), flagged_count).collect()
    )

    row_offset = _compute_partition_offset(
        partition_id, {pid: count for pid, count, _ in partition_counts}
    )
    columns = [(row_offset + position + 1).alias("row_no"), *df.columns]
    if counting:
        flagged_offset = _compute_partition_offset(
            partition_id, {pid: count for pid, _, count in partition_counts}
        )
        running_window = (
            Window.partitionBy(partition_id)
            .orderBy("_place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        columns.append(
            (flagged_offset + flagged_count.over(running_window)).alias("running_count")
        )
    return sorted_df.select(*columns)


def _compute_partition_offset(partition_id: Column, counts: dict[int, int]) -> Column:
    """Return the sum of ``counts`` over all partitions with a lower ID."""
    offsets = accumulate(
        (counts.get(pid, 0) for pid in range(max(counts, default=0))), initial=0
    )
    return get(string_array(map(str, offsets)).cast("array<bigint>"), partition_id)


def add_row_numbers_by_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Append ``row_no``, restarting from 1 for each non-null ``group_col`` value. Scales to groups of any size."""
    numbered_df = add_row_numbers(df, [group_col, *order_by])
    group_starts = materialise_and_measure(
        numbered_df.groupBy(group_col).agg(F.min("row_no").alias("_start"))
    )
    return lookup_join(numbered_df, group_starts, group_col).select(
        *df.columns, expr("row_no - _start + 1").alias("row_no")
    )

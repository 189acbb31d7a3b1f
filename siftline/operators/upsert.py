"""Upsert changes into a stored table, keeping the latest record for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from siftline.operators.checkpoints import materialise_and_measure
from siftline.operators.joins import lookup_join
from siftline.operators.ordering import get_latest_per_key
from siftline.session import get_parallelism
from siftline.sources.store import TableStore

BUCKET_COLUMN = "key_bucket"


def upsert_latest(
    store: TableStore,
    table: str,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    buckets: int | None = None,
    properties: dict | None = None,
) -> None:
    """Insert new keys and update stored rows when a change is newer by ``order_by``. Keys must not be null.

    The table is hash-bucketed by key, defaulting to one bucket per task slot at creation time.
    Only affected buckets are rewritten, and their unchanged rows are not shuffled as long as the
    changes are small enough to broadcast. An older version never overwrites a newer one, so
    out-of-order and replayed changes are safe. Even a small batch of keys can hash to every
    bucket, so batch all changes from a run into a single call.
    """
    table_exists = store.exists(table)
    buckets = (
        store.properties(table)["buckets"]
        if table_exists
        else buckets or get_parallelism(store.spark)
    )
    latest_df = get_latest_per_key(changes_df, keys, order_by).withColumn(
        BUCKET_COLUMN, pmod(xxhash64(*keys), buckets)
    )
    properties = {**(properties or {}), "buckets": buckets}
    if not table_exists:
        store.replace_parts(
            table, _rebalance_by_bucket(latest_df), BUCKET_COLUMN, properties
        )
        return

    incoming = materialise_and_measure(latest_df)
    if not incoming.count:
        return
    affected_buckets = [
        row[BUCKET_COLUMN]
        for row in incoming.rows.select(BUCKET_COLUMN).distinct().collect()
    ]
    existing_df = store.read(table, parts=affected_buckets)
    flagged_df = lookup_join(
        existing_df,
        incoming.select(*keys, col(BUCKET_COLUMN).alias("_changed")),
        keys,
        "left",
    )
    candidates_df = (
        flagged_df.filter("_changed IS NOT NULL")
        .drop("_changed")
        .unionByName(incoming.rows)
    )
    unchanged_df = flagged_df.filter("_changed IS NULL").select(*existing_df.columns)
    merged_df = unchanged_df.unionByName(
        _rebalance_by_bucket(get_latest_per_key(candidates_df, keys, order_by))
    )
    store.replace_parts(table, merged_df, BUCKET_COLUMN, properties)


def _rebalance_by_bucket(df: DataFrame) -> DataFrame:
    """Rebalance by bucket to avoid small files while still splitting oversized buckets."""
    return df.hint("rebalance", BUCKET_COLUMN)

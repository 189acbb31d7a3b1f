"""Incrementally enrich a stored table without reprocessing completed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from siftline.functions.text import has_text
from siftline.operators.checkpoints import materialise_and_measure
from siftline.operators.joins import lookup_join
from siftline.sources.store import TableStore

Enrichment = Callable[[DataFrame], DataFrame]


def with_missing_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add any missing columns from the {name: type} mapping as typed nulls."""
    missing = {
        name: data_type for name, data_type in columns.items() if name not in df.columns
    }
    return df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in missing.items()}
    )


def backfill(
    store: TableStore, table: str, column: str, text: str, enrich: Enrichment
) -> bool:
    """Apply ``enrich`` to rows with non-blank ``text`` and a null ``column``. Return whether there were any.

    The string column is added if it is missing. Only the table parts that contain pending rows are
    rewritten, without a shuffle, so after an append the cost scales with the new rows.
    """
    store.add_column(table, column, "string")
    is_pending = isnull(column) & has_text(text)
    parts = store.parts_where(table, is_pending)
    if parts:
        df = store.read(table, parts)
        store.rewrite(
            table,
            parts,
            df.filter(~is_pending).unionByName(
                enrich(df.filter(is_pending)), allowMissingColumns=True
            ),
        )
    return bool(parts)


def enrich_within_budget(
    store: TableStore,
    table: str,
    records_df: DataFrame,
    key: str,
    text: str,
    enrich: Enrichment,
    max_records: int,
) -> int:
    """Enrich up to ``max_records`` unprocessed records, smallest keys first, and append them to ``table``.

    Each call is one run, identified by ``run_no``. Returns the number of records selected for the run.
    """
    if max_records < 1:
        raise ValueError("the cap must be at least 1")
    run_no = store.version(table) + 1
    eligible_df = records_df.filter(has_text(text))
    pending_keys_df = eligible_df.select(key).distinct()
    if run_no > 1:
        pending_keys_df = pending_keys_df.join(store.read(table), key, "left_anti")
    selected_keys = materialise_and_measure(
        pending_keys_df.orderBy(key).limit(max_records)
    )
    batch_df = lookup_join(eligible_df.distinct(), selected_keys, key)
    store.append(table, enrich(batch_df).withColumn("run_no", lit(run_no)), part=run_no)
    return selected_keys.count

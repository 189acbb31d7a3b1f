"""Audit changes to file statuses and gold rows across refreshes of the document layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from siftline.streaming.layers import LAST_RUN, WAITING, DocumentLayers
from siftline.streaming.runner import StreamProgress

STATUS_LOG = "status_log"

_STATUS_SCHEMA = "path STRING, vertical STRING, status STRING, run_no INT"


def refresh_and_track(layers: DocumentLayers) -> dict[str, StreamProgress]:
    """Refresh the layers and append new or changed file statuses to ``status_log`` with the run number."""
    progress = layers.refresh()
    run_no = layers.store.version(LAST_RUN)
    last_status_df = (
        _read_status_log(layers)
        .groupBy("path")
        .agg(max_by("status", "run_no").alias("known"))
    )
    changed_df = (
        layers.statuses()
        .join(last_status_df, "path", "left")
        .filter("NOT status <=> known")
    )
    layers.store.append(
        STATUS_LOG, changed_df.drop("known").withColumn("run_no", lit(run_no)), run_no
    )
    return progress


def build_outage_report(layers: DocumentLayers, outage_run: int) -> DataFrame:
    """Report each tracked file's arrival run, status as of ``outage_run``, current status and presence in gold.

    ``outage_status`` is null for files that arrived later, and ``settled_run`` is null for pending files.
    """
    last_change = max_by(struct("status", "run_no"), "run_no")
    files_df = (
        _read_status_log(layers)
        .groupBy("path")
        .agg(
            F.min("vertical").alias("vertical"),
            F.min("run_no").alias("arrived_run"),
            max_by("status", when(col("run_no") <= outage_run, col("run_no"))).alias(
                "outage_status"
            ),
            last_change["status"].alias("final_status"),
            when(last_change["status"] != WAITING, last_change["run_no"]).alias(
                "settled_run"
            ),
        )
    )
    return files_df.join(
        layers.gold_rows().selectExpr("path", "true AS in_gold"), "path", "left"
    ).fillna(False, "in_gold")


def refresh_and_compare(layers: DocumentLayers) -> DataFrame:
    """Refresh the layers and diff gold, returning one row per (vertical, filename) present before or after.

    ``gold_change`` is added, removed, replaced or kept, based on the source files ``old_path`` and
    ``new_path``. The remaining columns come from the new gold row.
    """
    before_df = layers.gold_rows().selectExpr(
        "vertical", "filename", "path AS old_path"
    )
    layers.refresh()
    after_df = layers.gold_rows().withColumnRenamed("path", "new_path")
    change_sql = """CASE WHEN old_path IS NULL THEN 'added' WHEN new_path IS NULL THEN 'removed'
                     WHEN old_path != new_path THEN 'replaced' ELSE 'kept' END"""
    return before_df.join(after_df, ["vertical", "filename"], "full").withColumn(
        "gold_change", expr(change_sql)
    )


def _read_status_log(layers: DocumentLayers) -> DataFrame:
    return layers.store.read_or_empty(STATUS_LOG, _STATUS_SCHEMA)

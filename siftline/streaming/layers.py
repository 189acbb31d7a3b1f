"""A four-table medallion pipeline that processes each uploaded PDF once across runs and restarts.

    bronze_documents  raw bytes and file metadata
    silver_parsed     extracted text, or the parse error
    silver_enriched   typed fields and labels for files that pass validation; the rest are quarantined
    gold_insights     the latest accepted file per filename

The first three are separately checkpointed streams, so an interrupted run resumes where it stopped.
Gold is rebuilt from silver once per refresh, regardless of the number of micro-batches. Verticals
refreshed together share the four tables, so the uploads are scanned only once.

When the fields or rules change, the next refresh re-enriches the stored text. No file is ingested
or parsed twice, and gold stays unchanged until its replacement is fully written.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Sequence
from dataclasses import asdict, astuple, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lag, lit, sha2
from pyspark.sql.streaming import StreamingQuery

from siftline.functions.fields import Field
from siftline.functions.values import file_name, top_folder
from siftline.operators.documents import parse_pdfs
from siftline.operators.ordering import get_latest_per_key
from siftline.operators.quality import ACCEPTED, QUARANTINED, Expectation
from siftline.plans.documents import with_layer_fields
from siftline.presets.verticals import (
    ALL,
    DOCUMENTS,
    get_document_rules,
    resolve_verticals,
)
from siftline.sources.files import filter_pdfs
from siftline.sources.store import TableStore
from siftline.sources.tables import create_inline_table
from siftline.streaming.enriched import EnrichedTable
from siftline.streaming.runner import AppendTable, StreamProgress, await_completion

log = logging.getLogger(__name__)

BRONZE = "bronze_documents"
PARSED = "silver_parsed"
ENRICHED = "silver_enriched"
GOLD = "gold_insights"
LAST_RUN, REFRESH_LOG = "last_run", "refresh_log"
WAITING = "waiting"

_LOG_SCHEMA = "vertical STRING, layer STRING, run_no INT, seconds DOUBLE, rule_failures MAP<STRING, BIGINT>"


def build_bronze_table(
    files: DataFrame, store: TableStore, verticals: list[str] | None = None
) -> AppendTable:
    """Build the bronze table over a file stream from :func:`stream_table` or :func:`stream_folder`."""
    bronze_df = filter_pdfs(files, verticals).select(
        "path",
        top_folder("path").alias("vertical"),
        file_name("path").alias("filename"),
        col("length").alias("file_size_bytes"),
        col("modification_time").alias("file_modified_at"),
        "content",
        current_timestamp().alias("ingested_at"),
    )
    return AppendTable(store, BRONZE, bronze_df)


def ingest_documents(files: DataFrame, store: TableStore) -> DataFrame:
    """Append new PDFs from a stream to the bronze table and return its file listing with checksums."""
    bronze = build_bronze_table(files, store)
    await_completion(bronze.start())
    checksum = sha2("content", 256).alias("content_sha256")
    return bronze.read().select(
        "path", "filename", "file_size_bytes", "file_modified_at", checksum
    )


class DocumentLayers:
    """The medallion layers for one vertical or "all", fed by a file stream and stored under ``target``.

    For a single vertical, ``fields`` and ``rules`` override its presets. The stored text is re-enriched
    when a rule or a field's name, type or labels change. Increment ``revision`` to force re-enrichment
    for any other reason, such as an improved pattern or model.
    """

    def __init__(
        self,
        vertical: str,
        files: DataFrame,
        target: str | None = None,
        model: str | None = None,
        *,
        fields: Sequence[Field] | None = None,
        rules: Sequence[Expectation] | None = None,
        revision: int = 1,
    ):
        self.verticals = resolve_verticals(vertical)
        self.model = model
        self.revision = revision
        overrides = {
            k: v
            for k, v in (("layer_fields", fields), ("expectations", rules))
            if v is not None
        }
        if overrides and len(self.verticals) > 1:
            raise ValueError("fields and rules can be given for one vertical only")
        self.kinds = {
            name: replace(DOCUMENTS[name], **overrides) for name in self.verticals
        }
        self.store = TableStore(files.sparkSession, target).child(
            ALL if len(self.verticals) > 1 else self.verticals[0]
        )
        self.bronze = build_bronze_table(files, self.store, self.verticals)

    @cached_property
    def parsed(self) -> AppendTable:
        parsed_df = parse_pdfs(self.bronze.stream()).withColumnRenamed(
            "text", "parsed_text"
        )
        return AppendTable(
            self.store, PARSED, parsed_df.withColumn("parsed_at", current_timestamp())
        )

    @cached_property
    def enriched(self) -> EnrichedTable:
        passthrough_cols = (
            "path",
            "vertical",
            "filename",
            "file_modified_at",
            "parsed_at",
            "error",
        )
        parsed_df = self.parsed.stream().select(
            *passthrough_cols, col("parsed_text").alias("raw_text")
        )
        extract_fields = partial(with_layer_fields, kinds=self.kinds, model=self.model)
        rules = get_document_rules(self.kinds)
        fields = [
            (f.name, f.type, f.labels)
            for kind in self.kinds.values()
            for f in kind.layer_fields
        ]
        definition = json.dumps(
            {
                "fields": fields,
                "rules": sorted(map(astuple, rules)),
                "revision": self.revision,
            }
        )
        return EnrichedTable(
            self.store,
            ENRICHED,
            parsed_df,
            extract_fields,
            rules,
            ["raw_text"],
            definition,
        )

    def accepted(self) -> DataFrame:
        """Return the files that passed their vertical's rules."""
        return self.enriched.read()

    def quarantined(self) -> DataFrame:
        """Return the quarantined files with their fields and ``failed_rules``."""
        return self.enriched.quarantined()

    def gold(self, vertical: str) -> DataFrame:
        """Return a vertical's stored gold rows: filename, extracted fields and file modification time."""
        columns = [field.name for field in self.kinds[vertical].layer_fields]
        return (
            self.gold_rows()
            .filter(col("vertical") == vertical)
            .select("filename", *columns, "file_modified_at")
        )

    def gold_rows(self) -> DataFrame:
        """Return a snapshot of gold that is unaffected by later refreshes. Fields not yet in its schema are null."""
        gold_df = (
            self.store.read(GOLD)
            if self.store.exists(GOLD)
            else self.accepted().limit(0)
        )
        missing = [
            f
            for kind in self.kinds.values()
            for f in kind.layer_fields
            if f.name not in gold_df.columns
        ]
        return gold_df.select(
            "*", *(lit(None).cast(field.type).alias(field.name) for field in missing)
        )

    def statuses(self) -> DataFrame:
        """Return (path, vertical, status) per file, based on its table: accepted, quarantined or waiting for retry."""
        status_dfs = {
            ACCEPTED: self.accepted(),
            QUARANTINED: self.quarantined(),
            WAITING: self.enriched.waiting(),
        }
        tagged_dfs = [
            df.select("path", "vertical", lit(status).alias("status"))
            for status, df in status_dfs.items()
        ]
        return reduce(DataFrame.union, tagged_dfs)

    def refresh(self, last_layer: str = GOLD) -> dict[str, StreamProgress]:
        """Refresh the layers in order. Per-layer progress is returned, logged and saved as ``last_run``."""
        # Build each layer lazily, because its upstream table must exist first.
        steps = {
            BRONZE: lambda: await_completion(self.bronze.start()),
            PARSED: lambda: await_completion(self.parsed.start()),
            ENRICHED: lambda: self.enriched.refresh(),
            GOLD: self._refresh_gold,
        }
        progress = {}
        for layer, step in steps.items():
            progress[layer] = step()
            log.info("%s: %s", self.store.path(layer), progress[layer])
            if layer == last_layer:
                break
        self.store.describe(
            LAST_RUN, {layer: asdict(metrics) for layer, metrics in progress.items()}
        )
        return progress

    def refresh_and_report(self) -> DataFrame:
        """Refresh the layers, record their row counts and return the log of all reported runs."""
        progress = self.refresh()
        run_no = self.store.version(REFRESH_LOG) + 1
        entries = []
        for vertical in self.verticals:
            rule_names = {rule.name for rule in self.kinds[vertical].expectations}
            for layer, metrics in progress.items():
                failures = {
                    name: count
                    for name, count in metrics.failures.items()
                    if name in rule_names
                }
                entries.append((vertical, layer, run_no, metrics.seconds, failures))
        run_df = create_inline_table(self.store.spark, entries, _LOG_SCHEMA).join(
            self._sizes(), ["vertical", "layer"], "left"
        )
        self.store.append(
            REFRESH_LOG, run_df.fillna(0, ["rows_total"]).coalesce(1), run_no
        )

        previous_total = lag("rows_total", 1, 0).over(
            Window.partitionBy("vertical", "layer").orderBy("run_no")
        )
        history_df = self.store.read(REFRESH_LOG).withColumn(
            "rows_added", col("rows_total") - previous_total
        )
        return history_df.select(
            "vertical",
            "run_no",
            "layer",
            "rows_added",
            "rows_total",
            "seconds",
            "rule_failures",
        )

    def keep_running(self, interval: str) -> list[StreamingQuery]:
        """Process the backlog, then poll for new files at ``interval`` (e.g. "1 minute") until stopped."""
        self.refresh()
        upstream_queries = [self.bronze.start(interval), self.parsed.start(interval)]
        return [
            *upstream_queries,
            self.enriched.keep_running(interval, after_batch=self._refresh_gold),
        ]

    def _refresh_gold(self) -> StreamProgress:
        """Rebuild gold from silver, unless silver is unchanged since the last rebuild."""
        start_time = time.perf_counter()
        lineage = {"silver_version": self.store.version(ENRICHED)}
        if not lineage["silver_version"] or (
            self.store.exists(GOLD) and self.store.properties(GOLD) == lineage
        ):
            return StreamProgress(0, 0.0)
        write_obs = Observation()
        accepted_df = self.accepted().drop("error", "failed_rules", "outcome")
        latest_df = get_latest_per_key(
            accepted_df, ["vertical", "filename"], ["file_modified_at", "path"]
        )
        self.store.replace(
            GOLD,
            latest_df.observe(write_obs, F.count("*").alias("rows")),
            properties=lineage,
        )
        return StreamProgress(write_obs.get["rows"], time.perf_counter() - start_time)

    def _sizes(self) -> DataFrame:
        layer_dfs = {
            BRONZE: self.bronze.read(),
            PARSED: self.parsed.read(),
            ENRICHED: self.accepted(),
            GOLD: self.gold_rows(),
        }
        tagged_dfs = [
            df.select("vertical", lit(layer).alias("layer"))
            for layer, df in layer_dfs.items()
        ]
        return (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy("vertical", "layer")
            .agg(F.count("*").alias("rows_total"))
        )

"""Streaming enrichment tables that tolerate restarts and model outages without data loss."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from siftline.operators.checkpoints import materialise
from siftline.operators.quality import (
    ACCEPTED,
    QUARANTINED,
    Expectation,
    apply_expectations,
    observe_rules,
)
from siftline.sources.store import TableStore
from siftline.streaming.runner import (
    StreamProgress,
    await_completion,
    start_foreach_batch,
)

_CALL_FAILED = "model_status <=> 'failed'"


@dataclass(frozen=True)
class EnrichedTable:
    """A table that adds columns to each micro-batch of ``rows`` with ``enrich`` and appends it to ``name``.

    Rows that fail a drop rule go to ``<name>_quarantine`` instead. Rows whose model call failed skip
    validation: they are queued in ``<name>_waiting`` and retried on the next refresh. ``inputs`` lists
    the columns needed only for enrichment, which are stored only while a row is pending retry.

    Writes are idempotent: each overwrites the part named after its batch, so replays add no duplicates.

    ``definition`` describes ``enrich`` and the rules. When it differs from the stored definition, a new
    generation starts: rows from earlier generations are dropped and the stream is fully reprocessed.
    """

    store: TableStore
    name: str
    rows: DataFrame
    enrich: Callable[[DataFrame], DataFrame]
    rules: Sequence[Expectation] = ()
    inputs: Sequence[str] = ()
    definition: str = ""
    _passes: Counter = field(default_factory=Counter, init=False)
    _failures: Counter = field(default_factory=Counter, init=False)
    _calls: Counter = field(default_factory=Counter, init=False)

    def refresh(self) -> StreamProgress:
        """Process new rows, then retry the rows left pending by previous runs."""
        for counter in (self._passes, self._failures, self._calls):
            counter.clear()
        prefix = self._enter_generation()
        pending_parts = self.store.parts(self._waiting)
        progress = await_completion(self._start(self._append, prefix))
        self._ask_again(pending_parts)
        return replace(
            progress,
            passes=dict(self._passes),
            failures=dict(self._failures),
            **self._calls,
        )

    def keep_running(
        self, interval: str, after_batch: Callable[[], object]
    ) -> StreamingQuery:
        """Process new rows at the given trigger interval. Each micro-batch also retries pending rows."""

        def process_batch(batch_df: DataFrame, part: str) -> None:
            self._ask_again(
                [other for other in self.store.parts(self._waiting) if other != part]
            )
            self._append(batch_df, part)
            after_batch()

        return self._start(process_batch, self._enter_generation(), interval)

    def read(self) -> DataFrame:
        """Return the accepted rows."""
        return self._read(self.name)

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their fields and ``failed_rules``."""
        return self._read(self._quarantine)

    def waiting(self) -> DataFrame:
        """Return the original input rows whose model call is pending retry."""
        return self.store.read_or_empty(self._waiting, self.rows.schema)

    @property
    def _quarantine(self) -> str:
        return f"{self.name}_quarantine"

    @property
    def _waiting(self) -> str:
        return f"{self.name}_waiting"

    def _read(self, table: str) -> DataFrame:
        if self.store.exists(table):
            return self.store.read(table)
        return self.store.read_or_empty(
            table, self._judged(self.enrich(self.rows)).schema
        )

    def _judged(self, enriched_df: DataFrame) -> DataFrame:
        return (
            apply_expectations(enriched_df, self.rules) if self.rules else enriched_df
        ).drop(*self.inputs)

    def _enter_generation(self) -> str:
        """Activate the current generation and return its checkpoint and part prefix (empty for the first).

        The definition is saved before stale parts are dropped, so a failure between the two steps loses no data.
        """
        definition_table = f"{self.name}_definition"
        properties = {"definition": self.definition}
        if (
            not self.store.exists(definition_table)
            or self.store.properties(definition_table) != properties
        ):
            self.store.describe(definition_table, properties)
        generation = self.store.version(definition_table)
        prefix = f"generation-{generation}-" if generation > 1 else ""
        for table in (self.name, self._quarantine, self._waiting):
            if stale_parts := [
                part for part in self.store.parts(table) if not part.startswith(prefix)
            ]:
                self.store.drop_parts(table, stale_parts)
        return prefix

    def _start(
        self,
        handler: Callable[[DataFrame, str], None],
        prefix: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, f"{prefix}{batch_id}")

        return start_foreach_batch(
            self.rows, process_batch, self.store, f"{prefix}{self.name}", interval
        )

    def _append(self, batch_df: DataFrame, part: str) -> None:
        self._leave_waiting(self._store(batch_df, part), part, instead_of=[part])

    def _ask_again(self, parts: list[str]) -> None:
        """Retry pending parts. The waiting table is updated last, so an interrupted retry reuses its part name."""
        if parts:
            batch_id, _, retry_count = parts[0].partition("-retry-")
            part = f"{batch_id}-retry-{int(retry_count or 0) + 1}"
            self._leave_waiting(
                self._store(self.store.read(self._waiting, parts), part),
                part,
                instead_of=parts,
            )

    def _leave_waiting(
        self, pending_df: DataFrame | None, part: str, instead_of: list[str]
    ) -> None:
        if pending_df is not None:
            self.store.append(self._waiting, pending_df, part, dropping=instead_of)
        elif set(instead_of) & set(self.store.parts(self._waiting)):
            self.store.drop_parts(self._waiting, instead_of)

    def _store(self, batch_df: DataFrame, part: str) -> DataFrame | None:
        """Enrich, validate and write a batch. Return the rows whose model call failed, or None if there are none."""
        enriched_df = self.enrich(batch_df)
        pending_df = None
        if "model_status" in enriched_df.columns:
            call_obs = Observation()
            results_df = materialise(
                enriched_df.observe(
                    call_obs, expr(f"count_if({_CALL_FAILED}) AS failed_calls")
                )
            )
            self._calls.update(call_obs.get)
            enriched_df = results_df.filter(f"NOT {_CALL_FAILED}")
            if call_obs.get["failed_calls"]:
                pending_df = results_df.filter(_CALL_FAILED).select(batch_df.columns)
        accepted_df = validated_df = self._judged(enriched_df)
        if self.rules:
            pass_obs = Observation()
            failure_obs = Observation()
            validated_df = materialise(
                observe_rules(validated_df, self.rules, pass_obs, failure_obs)
            )
            self._passes.update(pass_obs.get)
            self._failures.update(failure_obs.get)
            self.store.append(
                self._quarantine,
                validated_df.filter(col("outcome") == QUARANTINED),
                part,
            )
            accepted_df = validated_df.filter(col("outcome") == ACCEPTED)
        self.store.append(self.name, accepted_df, part)
        return pending_df

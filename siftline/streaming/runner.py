"""Helpers to start and await checkpointed streaming queries that write to a table store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siftline.session import get_parallelism
from siftline.sources.store import TableStore
from siftline.sources.tables import file_stream_reader

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table fed by a single stream. The sink's commit log guarantees exactly-once output."""

    store: TableStore
    name: str
    rows: DataFrame

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self.rows.writeStream.format("parquet").option(
            "path", self.store.path(self.name)
        )
        return start(writer, self.store, self.name, interval)

    def read(self) -> DataFrame:
        return self.store.spark.read.schema(self.rows.schema).parquet(
            self.store.path(self.name)
        )

    def stream(self) -> DataFrame:
        """Read the committed rows as a stream. The table must have been started at least once."""
        return (
            file_stream_reader(self.store.spark)
            .schema(self.rows.schema)
            .parquet(self.store.path(self.name))
        )


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key and drop duplicates, no matter how late they arrive.

    Unbounded lateness rules out a watermark, so the state store retains every key (but not its row).
    Spark shuffles all duplicates of a key to one task without partial aggregation, so each Arrow
    batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start(
    writer: DataStreamWriter, store: TableStore, name: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume from checkpoint ``name``. Trigger at ``interval`` (e.g. "1 minute"), or use ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", store.path("_checkpoints", name)
    ).trigger(**trigger)
    with _state_store_defaults(store.spark):
        return writer.start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset session configs. A query copies them at startup, so they are reverted on exit."""
    is_local = spark.sparkContext.master.startswith("local")
    defaults = {
        # Keep state on disk rather than on the heap, and upload only the changelog.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # The first run fixes the number of state partitions, and the cluster may scale up later.
        "spark.sql.shuffle.partitions": str(
            get_parallelism(spark) if is_local else max(200, get_parallelism(spark))
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    store: TableStore,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, which must be idempotent because a restart may replay the last batch."""
    return start(df.writeStream.foreachBatch(handler), store, name, interval)


@dataclass(frozen=True)
class StreamProgress:
    """Metrics for one streaming run: input rows, total batch duration and pass/fail counts per rule.

    ``failed_calls`` counts the rows whose model call failed in this run.
    """

    rows: int
    seconds: float
    passes: dict[str, int] = field(default_factory=dict)
    failures: dict[str, int] = field(default_factory=dict)
    failed_calls: int = 0


def await_completion(query: StreamingQuery) -> StreamProgress:
    """Wait for a query to finish and return its metrics. Progress is polled, as Spark retains only recent batches."""
    batches, terminated = {}, False
    while not terminated:
        terminated = query.awaitTermination(5)
        batches.update(
            {(batch.batchId, batch.timestamp): batch for batch in query.recentProgress}
        )
    row_count = sum(batch.numInputRows for batch in batches.values())
    return StreamProgress(
        row_count, seconds=sum(batch.batchDuration for batch in batches.values()) / 1000
    )

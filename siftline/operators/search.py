"""Named, table-backed indexes for exact keyword search and vector search."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, from_json, lit

from siftline.functions.arrays import to_matrix
from siftline.functions.text import column, cosine, digest, has_text, normalise, tokens
from siftline.models.embedders import Embedder, get_embedder
from siftline.operators.cells import assign_cell, train_centroids
from siftline.operators.checkpoints import materialise, measure, materialise_and_measure
from siftline.operators.joins import lookup_join
from siftline.operators.ordering import get_top_rows
from siftline.sources.store import TableStore
from siftline.sources.tables import repartition_small_input


def _select_indexable_records(
    records: DataFrame, key: str, text: Column | str
) -> DataFrame:
    """Return the distinct (record_id, text) rows whose text contains a letter or digit."""
    texts_df = records.select(col(key).alias("record_id"), column(text).alias("text"))
    return repartition_small_input(
        texts_df.filter(has_text("text")).distinct(), "record_id"
    )


def _get_top_hits(scored_df: DataFrame, num_results: int) -> DataFrame:
    if num_results < 1:
        raise ValueError("the number of results must be at least 1")
    hits_df = get_top_rows(
        scored_df, [desc("score"), "record_id"], num_results, "hit_no"
    )
    return hits_df.withColumn("hit_no", col("hit_no").cast("int"))


def join_hits_to_records(hits_df: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Join hits back to their records by key, so records with identical text do not cause join fan-out."""
    return lookup_join(
        records,
        materialise_and_measure(hits_df.withColumnRenamed("record_id", key)),
        key,
    ).distinct()


def dot_product():
    """Return a UDF that computes the dot product of a vector and a target vector, or null for a null target."""

    @arrow_udf("double")
    def dot_product_udf(vectors: pa.Array, targets: pa.Array) -> pa.Array:
        has_target = targets.is_valid()
        products = (
            to_matrix(vectors.filter(has_target)) * to_matrix(targets.drop_null())
        ).sum(axis=1)
        return pc.replace_with_mask(
            pa.nulls(len(vectors), pa.float64()), has_target, pa.array(products)
        )

    return dot_product_udf


@dataclass(frozen=True)
class _IncrementalIndex(ABC):
    """Base class for indexes that sync incrementally with their source, without a full rewrite.

    Each sync appends new and changed entries tagged with its sync number, and writes tombstones for
    updated and deleted records to a second table. Both take effect when the entries are committed, so
    an interrupted sync leaves the index unchanged. Rebuilding the index removes tombstoned entries.
    """

    store: TableStore
    name: str

    def sync(self, records: DataFrame, key: str, text: Column | str) -> DataFrame:
        """Sync the index with the current records, indexing only new and changed texts.

        Returns (record_id, sync_action), where the action is inserted, updated, deleted or unchanged.
        Changes are detected by comparing digests. Nothing is written if there are no changes.
        """
        settings = self.store.properties(self.name)
        source_df = materialise(_select_indexable_records(records, key, text))
        source_digests_df = source_df.select("record_id", digest("text").alias("after"))
        diff_df = (
            self._digests()
            .toDF("record_id", "before")
            .join(source_digests_df, "record_id", "full")
        )
        action_expr = """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted'
                         WHEN before != after THEN 'updated' ELSE 'unchanged' END AS sync_action"""
        actions_df = materialise(diff_df.selectExpr("record_id", action_expr))
        changes = measure(actions_df.filter("sync_action != 'unchanged'"))
        if changes.count:
            sync_no = self.store.version(self.name)
            partition = f"sync-{sync_no}"
            sync_cols = {"sync_no": lit(sync_no)}
            tombstones_df = changes.rows.filter("sync_action != 'inserted'").select(
                "record_id"
            )
            self.store.append(
                f"{self.name}_retired", tombstones_df.withColumns(sync_cols), partition
            )
            upserts_df = self._indexed(
                lookup_join(source_df, changes.select("record_id"), "record_id"),
                settings,
            )
            self.store.append(
                self.name,
                upserts_df.withColumns(sync_cols),
                partition,
                settings | {"syncs": [*self._syncs(), partition]},
            )
            self._update_view()
        return actions_df

    def view(self) -> str:
        """Register a temporary view of the index and return its name. Builds and syncs in this session refresh it."""
        self._current_rows().createOrReplaceTempView(self._view_name())
        return self._view_name()

    @abstractmethod
    def _indexed(self, texts_df: DataFrame, settings: dict) -> DataFrame:
        """Build the index entries for the given (record_id, text) rows."""

    @abstractmethod
    def _digests(self) -> DataFrame:
        """Return the ID and text digest of each indexed record."""

    def _syncs(self) -> list[str]:
        return self.store.properties(self.name).get("syncs", [])

    def _replace(
        self, entries_df: DataFrame, settings: dict, part_by: str | None = None
    ) -> None:
        self.store.replace(
            self.name, entries_df.withColumn("sync_no", lit(0)), part_by, settings
        )
        self._update_view()

    def _view_name(self) -> str:
        return f"search_index_{hashlib.sha256(self.store.path(self.name).encode()).hexdigest()[:16]}"

    def _update_view(self) -> None:
        if self.store.spark.catalog.dropTempView(self._view_name()):
            self.view()

    def _current_rows(self, partitions: Collection[int] | None = None) -> DataFrame:
        sync_partitions = self._syncs()
        entries_df = self.store.read(
            self.name, None if partitions is None else [*partitions, *sync_partitions]
        )
        if not sync_partitions:
            return entries_df.drop("sync_no")
        tombstones_by_id = self.store.read(
            f"{self.name}_retired", sync_partitions
        ).groupBy("record_id")
        joined_df = lookup_join(
            entries_df,
            measure(tombstones_by_id.agg(F.max("sync_no").alias("retired"))),
            "record_id",
            "left",
        )
        return (
            joined_df.filter("retired IS NULL OR sync_no >= retired")
            .select(*entries_df.columns)
            .drop("sync_no")
        )


class KeywordIndex(_IncrementalIndex):
    """An inverted index of (word, record_id, size) that scores by the cosine similarity of word sets.

    Each file is sorted by word, so a search can skip pages without its query words. Sorting within
    files rather than globally avoids a shuffle by word and the skew that common words would cause.
    """

    def build(self, records: DataFrame, key: str, text: Column | str) -> KeywordIndex:
        self._replace(
            self._indexed(_select_indexable_records(records, key, text), {}), {}
        )
        return self

    def postings(self) -> DataFrame:
        return self._current_rows().drop("digest")

    def search(self, query: str, num_results: int = 5) -> DataFrame:
        """Return (hit_no, record_id, score) for the top-scoring records that share a word with the query."""
        return _get_top_hits(self.all_hits(query), num_results)

    def all_hits(self, query: str) -> DataFrame:
        """Return (record_id, score) for every record that shares a word with the query, with no ranking or limit."""
        query_words = (
            self.store.spark.sql("SELECT 1")
            .select(tokens(normalise(lit(query)), "words"))
            .first()[0]
            or []
        )
        overlaps_df = (
            self.postings()
            .filter(col("word").isin(query_words))
            .groupBy("record_id", "size")
            .count()
        )
        score = cosine(col("count"), col("size"), lit(len(query_words)))
        return overlaps_df.select("record_id", score.alias("score"))

    def _indexed(self, texts_df: DataFrame, settings: dict) -> DataFrame:
        """Build the postings, storing the text digest only on each record's first posting."""
        words_df = texts_df.withColumns(
            {"words": tokens(normalise("text"), "words"), "digest": digest("text")}
        )
        exploded_df = words_df.selectExpr(
            "*", "array_size(words) AS size", "posexplode_outer(words) AS (place, word)"
        )
        postings_df = exploded_df.selectExpr(
            "word", "record_id", "size", "if(place = 0, digest, NULL) AS digest"
        )
        return postings_df.sortWithinPartitions("word")

    def _digests(self) -> DataFrame:
        return (
            self._current_rows()
            .select("record_id", "digest")
            .filter("digest IS NOT NULL")
        )


class VectorIndex(_IncrementalIndex):
    """A table of (record_id, text, embedding), with the embedder name stored in the table properties."""

    def build(
        self,
        records: DataFrame,
        key: str,
        text: Column | str,
        embedder: str = "words",
        cells: int | None = None,
    ) -> VectorIndex:
        """Embed every record. If ``cells`` is set, partition the index by cell so searches can prune partitions."""
        settings = {"embedder": embedder, "centres": []}
        entries_df = self._indexed(
            _select_indexable_records(records, key, text), settings
        )
        if cells:
            entries_df = materialise(entries_df)
            settings["centres"] = train_centroids(entries_df, "embedding", cells)[
                0
            ].tolist()
        self._replace(
            _assign_cells(entries_df, settings),
            settings,
            "cell_no" if settings["centres"] else None,
        )
        return self

    def entries(self) -> DataFrame:
        return self._current_rows()

    def embedder(self) -> Embedder:
        return get_embedder(self.store.properties(self.name)["embedder"])

    def search(
        self, query: str, num_results: int = 5, probes: int | None = None
    ) -> DataFrame:
        """Return (hit_no, record_id, score) for the nearest records by cosine similarity.

        The search is exact by default. With ``probes`` it is approximate: it scans only that many
        nearest cells, plus any entries added by syncs.
        """
        centroids = self.store.properties(self.name)["centres"]
        query_vector = (
            self.store.spark.sql("SELECT 1")
            .select(self.embedder()(lit(query)))
            .first()[0]
        )
        if query_vector is None:
            return _get_top_hits(
                self.entries().limit(0).select("record_id", lit(0.0).alias("score")),
                num_results,
            )
        nearest_cells = (
            np.argsort(-(np.array(centroids) @ query_vector))[:probes].tolist()
            if probes and centroids
            else None
        )
        score = dot_product()(
            "embedding", from_json(lit(str(query_vector)), "array<float>")
        )
        return _get_top_hits(
            self._current_rows(nearest_cells).select("record_id", score.alias("score")),
            num_results,
        )

    def _indexed(self, texts_df: DataFrame, settings: dict) -> DataFrame:
        return _assign_cells(
            texts_df.withColumn(
                "embedding", get_embedder(settings["embedder"])(col("text"))
            ),
            settings,
        )

    def _digests(self) -> DataFrame:
        return self.entries().select("record_id", digest("text"))


def _assign_cells(entries_df: DataFrame, settings: dict) -> DataFrame:
    if not settings["centres"]:
        return entries_df
    return entries_df.withColumn(
        "cell_no", assign_cell("embedding", np.array(settings["centres"]))["cell_no"]
    )

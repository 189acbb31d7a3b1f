"""Exact deduplication against a persistent index of text digests, using only DataFrame operations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, sha2, translate, unhex

from siftline.llm.documents import IDENTITY_COLUMNS, identity_columns, filter_documents
from siftline.operators.checkpoints import materialise
from siftline.operators.joins import salted_join
from siftline.sources import folders


def text_digest(text: str) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 text after lower-casing A-Z. Null is treated as empty."""
    lowered = translate(
        coalesce(col(text).cast("string"), lit("")), ascii_uppercase, ascii_lowercase
    )
    return unhex(sha2(lowered, 256))


class DigestIndex:
    """A persistent index from the digest of every text seen so far to the id of its canonical document.

    The index is a Parquet table at ``location``, bucketed and sorted by digest. A new batch is
    shuffled into the same buckets and sort-merge joined, so the index itself is never shuffled or
    rewritten. ``buckets`` defaults to the session's shuffle partitions and is fixed when the index
    is created. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.location = folders.qualify_path(spark, location)
        bucket_count_path = f"{self.location}/buckets.txt"
        if not folders.exists(spark, bucket_count_path):
            folders.write_text_atomic(
                spark,
                bucket_count_path,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.buckets = int(folders.read_text(spark, bucket_count_path))

    def add(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Index a batch and return (key, keep_id, group_size, kept, digest) for each of its documents.

        Texts are compared after lower-casing A-Z, and null equals empty. An already indexed text keeps
        its canonical document; among new duplicates the largest id is kept, with null ids ranked
        lowest. ``group_size`` counts the batch's documents with that text. Duplicate rows are reported
        once, and other columns are ignored. The operation is idempotent: retrying a batch, e.g. after a
        failure, appends only the missing digests and returns the same result. An empty batch is a no-op.
        """
        return self._add(docs, key, text).select(
            col("id").alias(key), "keep_id", "group_size", "kept", "digest"
        )

    def deduplicate(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Index a batch as :meth:`add` does, and return the deduplicated rows with all their columns."""
        return filter_documents(
            docs, self._add(docs, key, text).filter("kept"), key, text
        )

    def _add(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        columns = [
            col(key).cast("bigint").alias("id"),
            *identity_columns(key, text),
            text_digest(text).alias("digest"),
        ]
        digests = materialise(docs.select(*columns).distinct())
        groups = materialise(
            digests.groupBy("digest").agg(
                expr("max(struct(id AS keep_id, variant AS keep_variant)) AS best"),
                expr("count(*) AS group_size"),
            )
        )
        with self._table() as table:
            bucketed = groups.repartition(self.buckets, "digest")
            new_digests = bucketed.join(
                self.spark.table(table).hint("merge"), "digest", "left_anti"
            )
            new_digests.select("digest", "best.*").write.insertInto(table)
            indexed = materialise(
                bucketed.drop("best").join(
                    self.spark.table(table).hint("merge"), "digest"
                )
            )
        return salted_join(digests, indexed, ["digest"]).selectExpr(
            "id",
            *IDENTITY_COLUMNS,
            "keep_id",
            "group_size",
            "id <=> keep_id AND variant = keep_variant AS kept",
            "digest",
        )

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the index as a table, since Spark only reads bucketing metadata from a catalog."""
        name = f"siftline_digests_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        path = f"{self.location}/digests".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, keep_variant INT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'
        """)
        try:
            yield name
        finally:
            # The table is external, so dropping it removes the catalog entry but keeps the data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

"""Cluster near-duplicate documents and keep the one with the smallest id in each cluster.

Documents with identical shingle sets are deduplicated first, so exact copies add no pairwise
comparisons. The distinct sets are then matched by :mod:`siftline.llm.signature_join`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from siftline.llm.documents import (
    IDENTITY_COLUMNS,
    annotate,
    select_texts_with_identity,
    identity_columns,
    filter_documents,
)
from siftline.llm.minhash import MinHash
from siftline.llm.signature_join import find_similarity_edges
from siftline.operators.checkpoints import materialise
from siftline.operators.components import find_component_roots
from siftline.operators.joins import salted_join


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    minhash: MinHash = MinHash(),
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near duplicates and return one row per document: (key, n_shingles, component_id, kept).

    Two documents share an edge if their shingle sets meet the ``minhash`` similarity threshold.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.
    Edges have no false positives, and their false negative rate is at most ``minhash.miss_rate``.

    Texts are never truncated. A text that is null or has no words matches nothing.
    Duplicate rows are reported once, and other columns are ignored. See
    :mod:`siftline.llm.documents` for null and duplicate ids. ``block_rows`` is the number of rows of an
    oversized posting list that a task processes at once.
    """
    components_df = _find_connected_components(docs, key, text, minhash, block_rows)
    return components_df.select(
        col("id").alias(key), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    minhash: MinHash = MinHash(),
    block_rows: int = 512,
) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`find_near_duplicates` keeps."""
    return filter_documents(
        docs,
        materialise(
            _find_connected_components(docs, key, text, minhash, block_rows).filter(
                "kept"
            )
        ),
        key,
        text,
    )


def _find_connected_components(
    docs: DataFrame, key: str, text: str, minhash: MinHash, block_rows: int
) -> DataFrame:
    texts_df = docs.select(
        *identity_columns(key, text),
        col(key).cast("bigint").alias("id"),
        col(text).alias("text"),
    )
    sketch_schema = "n_shingles BIGINT, digest BINARY, signature ARRAY<INT>"
    sketches_df = materialise(
        annotate(texts_df, minhash.sketch, sketch_schema, col("text"))
        .drop("text")
        .distinct()
    )
    distinct_sets_df = materialise(
        sketches_df.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min(struct(*IDENTITY_COLUMNS, "id")).alias("first"))
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    edges = find_similarity_edges(
        distinct_sets_df.select("*", "first.*"),
        select_texts_with_identity(docs, key, text),
        minhash,
        block_rows,
    )
    roots_df = distinct_sets_df.join(find_component_roots(edges).rows, "node", "left")
    roots_df = materialise(
        roots_df.selectExpr("digest", "first", "coalesce(root, node) AS root")
    )
    canonical_df = salted_join(
        roots_df.drop("first"),
        roots_df.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return salted_join(
        sketches_df.drop("signature"), canonical_df, ["digest"], "left"
    ).selectExpr(
        "id",
        *IDENTITY_COLUMNS,
        "n_shingles",
        "if(first IS NULL, id, first.id) AS component_id",
        "first IS NULL OR first.doc = doc AND first.variant = variant AS kept",
    )

"""Exact near-duplicate detection and clustering within one table.

Records with identical token sets are deduplicated first, so exact duplicates add no comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    coalesce,
    col,
    count,
    lit,
    min_by,
    sort_array,
    when,
)

from siftline.functions.text import Unit, digest, normalise, tokens
from siftline.operators.checkpoints import (
    SizedTable,
    materialise,
    materialise_and_measure,
)
from siftline.operators.components import find_component_roots
from siftline.operators.joins import lookup_join
from siftline.operators.self_join import BUCKET_SIZE, find_similarity_edges


def dedupe_similar(
    df: DataFrame,
    key: str,
    text: str,
    threshold: float,
    unit: Unit = "words",
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Flag near-duplicates, returning one row per key.

    ``duplicate_of`` is the smallest earlier key with a similarity of at least ``threshold``, or null.
    ``similarity`` is that pair's score. Blank texts are never treated as duplicates.
    """
    members, token_sets = _deduplicate_token_sets(df, key, text, unit)
    edges = find_similarity_edges(
        token_sets.select("id", "tokens"), threshold, bucket_size
    )
    earliest_matches = edges.groupBy("id").agg(
        F.min("other").alias("other"), min_by("score", "other").alias("score")
    )
    set_matches = materialise_and_measure(
        token_sets.rows.select("_set", "id").join(earliest_matches, "id", "left")
    )
    is_exact_duplicate = col("id") < col("_member")
    return lookup_join(members, set_matches, "_set", "left").select(
        col("_member").alias(key),
        coalesce("other", when(is_exact_duplicate, col("id"))).alias("duplicate_of"),
        coalesce("score", when(is_exact_duplicate, 1.0)).alias("similarity"),
    )


def cluster_similar(
    df: DataFrame,
    key: str,
    text: str,
    threshold: float,
    also_linked_by: Column | None = None,
    unit: Unit = "trigrams",
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return one row per key with ``cluster_id`` (the smallest key in its cluster) and ``cluster_size``.

    A cluster is a connected component of records linked by similar text or equal non-null ``also_linked_by``.
    """
    link_value = lit(None).cast("string") if also_linked_by is None else also_linked_by
    members, token_sets = _deduplicate_token_sets(
        df, key, text, unit, link_value.alias("_value")
    )
    with_set_ids = lookup_join(members, token_sets.select("_set", "id"), "_set", "left")
    nodes = materialise(
        with_set_ids.select(
            "_member", "_value", coalesce("id", "_member").alias("node")
        )
    )

    node_values = nodes.filter("_value IS NOT NULL").select("_value", "node").distinct()
    # Link records that share a value to a single hub node to avoid generating all pairs.
    hubs = node_values.groupBy("_value").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    hub_edges = lookup_join(
        node_values, materialise_and_measure(hubs.filter("nodes > 1")), "_value"
    ).select("node", "hub")
    text_edges = find_similarity_edges(
        token_sets.select("id", "tokens"), threshold, bucket_size
    ).select("id", "other")
    member_roots = lookup_join(
        nodes, find_component_roots(hub_edges.union(text_edges)), "node", "left"
    )
    member_roots = member_roots.selectExpr("_member", "coalesce(root, node) AS root")

    clusters = member_roots.groupBy("root").agg(
        F.min("_member").alias("smallest"), count("*").alias("size")
    )
    return lookup_join(
        member_roots,
        materialise_and_measure(clusters.filter("size > 1")),
        "root",
        "left",
    ).select(
        col("_member").alias(key),
        coalesce("smallest", "_member").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _deduplicate_token_sets(
    df: DataFrame, key: str, text: str, unit: Unit, *extra_cols: Column
) -> tuple[DataFrame, SizedTable]:
    """Return each key's token-set digest, and the distinct non-empty sets with their smallest key as ``id``."""
    token_set = sort_array(tokens(normalise(text), unit)).alias("tokens")
    tokenised = df.select(col(key).alias("_member"), token_set, *extra_cols)
    tokenised = materialise(
        tokenised.withColumn("_set", digest(array_join("tokens", "|")))
    )
    token_sets = tokenised.filter("size(tokens) > 0").groupBy("_set")
    token_sets = token_sets.agg(
        F.min("_member").alias("id"), any_value("tokens").alias("tokens")
    )
    return tokenised.drop("tokens").distinct(), materialise_and_measure(token_sets)

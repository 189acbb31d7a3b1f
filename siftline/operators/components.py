"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siftline.operators.checkpoints import SizedTable, materialise_and_measure
from siftline.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list, labelling each component with its smallest node."""
    roots = find_component_roots(edges).rows
    component_ids = materialise_and_measure(
        roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return lookup_join(roots, component_ids, "root").select("node", "component")


def find_component_roots(edges: DataFrame) -> SizedTable:
    """Return (node, root), where connected nodes share a root. Nodes with only self-loops are excluded.

    Each iteration contracts every node into its lowest-hashing neighbour, which shrinks even a long
    chain by a constant factor. The iteration count is therefore logarithmic in the graph size, and each
    iteration is cheaper than the last. The contraction mappings are then composed in reverse order.
    """
    remaining = _deduplicate_edges(edges.toDF("node", "other"))
    mappings = []
    while remaining.count:
        mapping = _select_contraction_targets(remaining.rows, seed=len(mappings))
        mappings.append(mapping)
        partly_mapped = lookup_join(remaining.rows, mapping, "node").selectExpr(
            "other AS node", "target AS other"
        )
        remaining = _deduplicate_edges(
            lookup_join(partly_mapped, mapping, "node").selectExpr(
                "target AS node", "other"
            )
        )
    if not mappings:
        return remaining.select("node", col("other").alias("root"))

    roots = mappings.pop().select("node", col("target").alias("root"))
    for mapping in reversed(mappings):
        composed = lookup_join(
            mapping.rows,
            roots.select(col("node").alias("target"), "root"),
            "target",
            "left",
        )
        roots = materialise_and_measure(
            composed.selectExpr("node", "coalesce(root, target) AS root")
        )
    return roots


def _deduplicate_edges(edges: DataFrame) -> SizedTable:
    ordered = edges.filter("node != other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialise_and_measure(ordered.distinct())


def _select_contraction_targets(edges: DataFrame, seed: int) -> SizedTable:
    """Map each node to a ``target``: the minimum of itself and its neighbours, in an order set by ``seed``."""

    # Edges tend to point to their group's smallest key, so plain key order contracts the most in iteration 0.
    def sort_key_sql(endpoint: str) -> str:
        return f"struct({f'xxhash64({endpoint}, {seed})' if seed else '0L'} AS priority, {endpoint} AS target)"

    min_endpoint = f"least({sort_key_sql('node')}, {sort_key_sql('other')}) AS first"
    endpoints = edges.selectExpr("explode(array(node, other)) AS end", min_endpoint)
    return materialise_and_measure(
        endpoints.groupBy(col("end").alias("node")).agg(
            F.min("first")["target"].alias("target")
        )
    )

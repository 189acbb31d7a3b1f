"""Link similar shingle sets using an inverted index on the coordinates of their MinHash signatures.

Each set is added to a posting list for every (coordinate, value) of its signature. Similar sets collide in
many lists, so they must share one of their few shortest lists, known as the prefix (prefix filtering;
Chaudhuri, Ganti and Kaushik, 2006). Only prefix lists are merged. Long lists are skipped, and their
collisions are counted from the signatures instead (Li, Lu and Lu, 2008). Candidates with enough
collisions are then verified against their full shingle sets.

For each large posting list, the most representative member is chosen as leader. Members connected to the
leader are marked ``settled``: they are already in one component, so they need not be compared with each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, lit

from siftline.llm.batches import slice_by_bytes, find_runs
from siftline.llm.buckets import as_tiles, pairs_in_tiles, visit_tiles
from siftline.llm.documents import IDENTITY_COLUMNS, annotate
from siftline.llm.minhash import MinHash, merge_components
from siftline.llm.words import mix64
from siftline.operators.checkpoints import materialise, materialise_and_measure
from siftline.operators.joins import lookup_join

_BLOCK_SHINGLES = 500_000
# Thresholds in blocks: the size above which a list gets a leader, and the unsettled load above which it is pruned.
_CROWDED_LOAD, _UNRULY_LOAD = 0.25, 4
_TRACKED_LIST_COUNT = 3
# One byte per coordinate is enough to count collisions. It can overcount but never undercount.
_LOW_BYTES = "transform(signature, value -> tinyint(value % 256 - 128)) AS low_bytes"


def find_similarity_edges(
    sets: DataFrame, texts: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return just enough verified (node, root) edges to connect all similar sets.

    ``sets`` has a unique ``node``, ``n_shingles``, ``signature`` and the identity columns of a document in ``texts``.
    """
    prefixed = sets.join(_compute_prefixes(sets, minhash.matches_needed), "node")
    prefixed = materialise(
        prefixed.selectExpr(
            "node", *IDENTITY_COLUMNS, "n_shingles", "prefix", "collisions", _LOW_BYTES
        )
    )
    join = _SignatureJoin(prefixed, texts, minhash)
    members = _get_prefix_list_members(prefixed, block_rows)
    leader_pairs = materialise_and_measure(
        members.filter("node != leader").select("node", "leader", "load").distinct()
    )
    if not leader_pairs.count:
        return join.merge_lists(members.withColumn("settled", lit(False)))

    leader_edges = join.confirm(_tile_by_leader(leader_pairs.rows))
    members = members.join(
        leader_edges.groupBy("node").agg(collect_set("root").alias("roots")),
        "node",
        "left",
    )
    settled_expr = (
        "coalesce(node = leader OR array_contains(roots, leader), false) AS settled"
    )
    members = materialise(
        members.selectExpr(
            "bucket", "node", "n_shingles", "load", "place", settled_expr
        )
    )
    return leader_edges.union(join.merge_lists(join.settle_loners(members)))


def _compute_prefixes(sets: DataFrame, needed: int) -> DataFrame:
    """Return the shortest shared posting lists, in order, for each set that could reach ``needed`` collisions.

    ``prefix`` holds all but the longest ``needed - 1`` shared lists. ``collisions`` is the total length of all of them.
    """
    postings = sets.selectExpr("node", "posexplode(signature) AS (coordinate, value)")
    postings = postings.selectExpr(
        "node", "shiftleft(bigint(coordinate), 32) + value AS bucket"
    )
    list_lengths = materialise(
        postings.groupBy("bucket").agg(expr("count(*) AS length")).filter("length > 1")
    )
    shared_lists = (
        postings.join(list_lengths, "bucket").repartition("node").groupBy("node")
    )
    shared_lists = shared_lists.agg(
        expr("sort_array(collect_list(struct(length, bucket))).bucket AS lists"),
        F.sum("length").alias("collisions"),
    )
    prefix_expr = f"slice(lists, 1, size(lists) - {needed - 1}) AS prefix"
    return shared_lists.filter(F.size("lists") >= needed).selectExpr(
        "node", prefix_expr, "collisions"
    )


def _get_prefix_list_members(prefixed: DataFrame, block_rows: int) -> DataFrame:
    """Return the members of non-singleton prefix lists, with the list's leader and its index in their prefix (``place``)."""
    load_expr = f"greatest(1 / {block_rows}, n_shingles / {_BLOCK_SHINGLES}) AS load"
    postings = prefixed.selectExpr(
        "node",
        "n_shingles",
        "collisions",
        load_expr,
        "posexplode(prefix) AS (place, bucket)",
    )
    list_stats = postings.groupBy("bucket").agg(
        expr("count(*) AS members"),
        expr(
            f"if(sum(load) > {_CROWDED_LOAD}, max(struct(collisions, node)).node, NULL) AS leader"
        ),
    )
    return materialise(
        postings.drop("collisions").join(
            materialise(list_stats.filter("members > 1")), "bucket"
        )
    )


def _tile_by_leader(members: DataFrame) -> DataFrame:
    """Hash-partition each leader's members into single-block tiles, with the leader first in every tile."""
    blocks = materialise_and_measure(
        members.groupBy("leader").agg(expr("ceil(sum(load)) AS blocks"))
    )
    assigned = lookup_join(members, blocks, "leader").selectExpr(
        "leader", "node", "pmod(xxhash64(node), blocks) AS block"
    )
    leaders = blocks.rows.selectExpr(
        "leader", "leader AS node", "explode(sequence(0, blocks - 1)) AS block"
    )
    return assigned.union(leaders).selectExpr(
        "xxhash64(leader, block) AS tile", "int(node != leader) AS side", "node"
    )


@dataclass(frozen=True)
class _SignatureJoin:
    """Join stages that need a set's signature and prefix, or its text, in addition to its node id."""

    prefixed: DataFrame
    texts: DataFrame
    minhash: MinHash

    def merge_lists(self, members: DataFrame) -> DataFrame:
        """Return the verified edges within each posting list, skipping pairs where both members are settled."""
        tiles = (
            as_tiles(members)
            .select("tile", "side", "node", "place")
            .join(self.prefixed, "node")
        )
        prior_lists = ", ".join(
            f"coalesce(get(prefix, place - {lag}), ~node)"
            for lag in range(1, _TRACKED_LIST_COUNT + 1)
        )
        tiles = tiles.selectExpr(
            "tile", "side", "node", "low_bytes", f"array({prior_lists}) AS lists_before"
        )
        cluster_fn = partial(_cluster_by_collisions, needed=self.minhash.matches_needed)
        return self.confirm(
            materialise(
                visit_tiles(tiles, cluster_fn, "tile BIGINT, side INT, node BIGINT")
            )
        )

    def confirm(self, tiles: DataFrame) -> DataFrame:
        """Return the edges within each tile, verified against the full shingle sets."""
        verify_fn = partial(_verify_edges, minhash=self.minhash)
        return materialise(
            visit_tiles(self._with_texts(tiles), verify_fn, "node BIGINT, root BIGINT")
        )

    def settle_loners(self, members: DataFrame) -> DataFrame:
        """Prune lists with many members unconnected to the leader, as when one passage dominates many documents.

        A shingle unique to one member lowers its similarity to every other. A set with more unique shingles than
        a similar pair allows is dropped from the list. Two outliers (``is_loner``), each over half that limit, need
        not be compared. Where outliers outnumber the members connected to the leader, they are marked settled instead.
        """
        unsettled_loads = (
            members.filter("NOT settled")
            .groupBy("bucket")
            .agg(F.sum("load").alias("load"))
        )
        oversized = materialise_and_measure(
            unsettled_loads.filter(col("load") > _UNRULY_LOAD).select("bucket")
        )
        if not oversized.count:
            return members
        unique_counts = self._own_shingles(
            lookup_join(members, oversized, "bucket").select("node").distinct()
        )
        max_unique = f"ceil((n_shingles - own) * {1 / self.minhash.similarity - 1}D)"
        annotated = members.join(unique_counts, "node", "left").fillna({"own": 0})
        annotated = materialise(
            annotated.selectExpr(
                "*",
                f"own > {max_unique} AS leaves",
                f"2 * own > {max_unique} AS is_loner",
            )
        )
        prefer_outliers = expr(
            "count_if(is_loner AND NOT leaves) > count_if(settled) AS of_loners"
        )
        bucket_flags = materialise_and_measure(
            lookup_join(annotated, oversized, "bucket")
            .groupBy("bucket")
            .agg(prefer_outliers)
        )
        retained = lookup_join(annotated, bucket_flags, "bucket", "left").filter(
            "of_loners IS NULL OR NOT leaves"
        )
        return retained.withColumn("settled", expr("if(of_loners, is_loner, settled)"))

    def _own_shingles(self, nodes: DataFrame) -> DataFrame:
        """Return (node, own), where ``own`` counts the set's shingles that appear in none of the other sets."""
        shingled = annotate(
            self._with_texts(nodes),
            self.minhash.shingle_lists,
            "set ARRAY<BIGINT>",
            col("text"),
        )
        by_shingle = shingled.select("node", explode("set").alias("shingle")).groupBy(
            "shingle"
        )
        unique_shingles = by_shingle.agg(
            F.min("node").alias("node"), count("*").alias("holders")
        ).filter("holders = 1")
        return unique_shingles.groupBy("node").agg(count("*").alias("own"))

    def _with_texts(self, df: DataFrame) -> DataFrame:
        with_identity = df.join(self.prefixed.select("node", *IDENTITY_COLUMNS), "node")
        return (
            with_identity.join(self.texts, IDENTITY_COLUMNS)
            .select(*df.columns, "text")
            .distinct()
        )


def _cluster_by_collisions(members: pa.RecordBatch, needed: int) -> pa.RecordBatch:
    """Split each tile into connected components, linking members with at least ``needed`` collisions.

    A pair that shares a tracked earlier list is skipped here and handled in that list. Each new tile id is a
    hash of its members, so a tile produced by several lists is verified only once.
    """
    signatures, prior_lists = (
        members[name].flatten().to_numpy().reshape(len(members), -1)
        for name in ("low_bytes", "lists_before")
    )
    roots = np.arange(len(members))
    for left, right in pairs_in_tiles(members):
        disconnected = roots[left] != roots[right]
        left = left[disconnected]
        right = right[disconnected]
        meets_threshold = (signatures[left] == signatures[right]).sum(axis=1) >= needed
        left = left[meets_threshold]
        right = right[meets_threshold]
        is_new = (prior_lists[left, :, None] != prior_lists[right, None, :]).all(
            axis=(1, 2)
        )
        roots = merge_components(roots, left[is_new], right[is_new])
    nodes = members["node"].to_numpy()
    tile_ids = np.zeros(len(members), np.int64)
    np.add.at(tile_ids, roots, mix64(~nodes.view(np.uint64)).view(np.int64))
    clusters = pa.record_batch(
        {"tile": tile_ids[roots], "side": np.zeros(len(nodes), np.int32), "node": nodes}
    )
    return clusters.filter(pa.array(np.bincount(roots)[roots] > 1))


def _verify_edges(members: pa.RecordBatch, minhash: MinHash) -> pa.RecordBatch:
    """Link each member to the first member of its tile that is transitively connected by shingle set similarity."""
    texts = members["text"]
    sets = (
        shingle_set
        for chunk in slice_by_bytes(texts)
        for shingle_set in minhash.shingle_sets(texts[chunk])
    )
    tiles = zip(*find_runs(members["tile"].to_numpy()), strict=True)
    roots = np.concatenate(
        [
            start + minhash.connect([next(sets) for _ in range(size)])
            for start, size in tiles
        ]
    )
    edges = pa.record_batch(
        {"node": members["node"], "root": members["node"].take(roots)}
    )
    return edges.filter(pa.array(roots != np.arange(len(roots))))

"""Nearest-neighbour search without scoring all pairs.

Points are sorted by a locality-sensitive key, as in an LSH forest (Bawa et al., 2005), and split into
equal-sized blocks. Each block is scored independently and emits only its top matches; a few passes
with different keys recover neighbours missed at block boundaries. Because blocks are assigned by rank,
tasks stay balanced even if a third of the points are identical. Block size grows with the square root
of the catalog size, which keeps recall stable while each point is shuffled only a few times.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    desc,
    expr,
    get,
    inline,
    isnotnull,
    posexplode,
    row_number,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from siftline.functions.arrays import to_list_array, top_k_per_row
from siftline.functions.spaces import (
    QuantisedVectorSpace,
    Scorer,
    Space,
    dequantise_cosines,
    quantise_vectors,
)
from siftline.operators.checkpoints import (
    SizedTable,
    materialise,
    materialise_and_measure,
)
from siftline.operators.joins import lookup_join
from siftline.operators.ordering import add_row_numbers
from siftline.operators.small_catalog import (
    is_broadcastable,
    match_list_type,
    build_match_lists,
)
from siftline.session import get_parallelism

MIN_BLOCK_SIZE = 256

# Maximum number of queries and entries that a task scores in one batch.
_ROWS_PER_STEP, _ENTRIES_PER_STEP = 1024, 4096
_TILES_PER_TASK = 16


def is_valid_vector(vector_col: str, dimensions: int) -> Column:
    """Check that the vector has ``dimensions`` finite elements that are not all zero."""
    # Nulls sort first and NaN last, so checking the first and last elements validates the whole vector.
    sorted_values = sort_array(vector_col)
    extent = F.abs(get(sorted_values, 0).cast("double")) + F.abs(
        get(sorted_values, dimensions - 1).cast("double")
    )
    return (array_size(vector_col) == dimensions) & (extent > 0) & (extent < math.inf)


def knn_self_join(
    df: DataFrame, space: Space, k: int, min_score: float = -math.inf
) -> DataFrame:
    """Return (id, neighbour_no, neighbour_id, score) for each point's approximate ``k`` nearest neighbours.

    ``df`` has two columns: a unique id and a valid vector or non-empty normalised text. Self-matches are
    excluded. Scores are exact and results are deterministic; only the choice of neighbours is approximate.
    """
    points = materialise_and_measure(df.toDF("id", "value"))
    num_blocks, num_passes = plan_blocks(points.count, space, k)
    ranked = add_row_numbers(
        _compute_sort_keys(points.rows, space, num_passes), ["pass", "key", "tie", "id"]
    )
    assignments = lookup_join(
        ranked.select("id", _compute_block_id("row_no - 1", num_blocks, points.count)),
        points,
        "id",
    )
    members = assignments.selectExpr(
        "block", "0L AS chunk", "id AS query_id", "id AS entry_id", "value"
    )
    return _find_top_k_across_blocks(
        members, space, k, min_score, num_blocks * num_passes
    )


def knn_join(
    query_df: DataFrame,
    catalog: DataFrame,
    space: Space,
    k: int,
    block_size: int | None = None,
) -> DataFrame:
    """Return (id, neighbour_no, neighbour_id, score) for each query's approximate ``k`` nearest catalog entries.

    Both inputs use the schema described in :func:`knn_self_join`. Blocks are assigned by catalog rank,
    and a block with many queries is scored in several chunks.
    """
    queries = materialise_and_measure(query_df.toDF("id", "value"))
    entries = materialise_and_measure(catalog.toDF("id", "value"))
    num_blocks, num_passes = plan_blocks(entries.count, space, k, block_size)
    chunk_size = max(_ENTRIES_PER_STEP, entries.count // num_blocks)
    assignments = materialise(
        _assign_shared_blocks(
            queries, entries, space, num_blocks, num_passes, chunk_size
        )
    )
    block_queries = assignments.filter("query_id IS NOT NULL")
    block_entries = materialise_and_measure(
        assignments.filter("entry_id IS NOT NULL").drop("chunk")
    )
    chunk_entries = lookup_join(
        block_queries.select("block", "chunk").distinct(), block_entries, "block"
    )
    members = _join_point_values(block_queries, queries, "query_id")
    members = members.unionByName(
        _join_point_values(chunk_entries, entries, "entry_id")
    )
    return _find_top_k_across_blocks(
        members,
        space,
        k,
        -math.inf,
        num_passes * (num_blocks + queries.count // chunk_size),
    )


def _assign_shared_blocks(
    queries: SizedTable,
    entries: SizedTable,
    space: Space,
    num_blocks: int,
    num_passes: int,
    chunk_size: int,
) -> DataFrame:
    """Sort queries and entries together in each pass, assigning each query to the preceding entry's block."""
    query_keys = _compute_sort_keys(queries.rows, space, num_passes).withColumnRenamed(
        "id", "query_id"
    )
    entry_keys = _compute_sort_keys(entries.rows, space, num_passes).withColumnRenamed(
        "id", "entry_id"
    )
    merged = query_keys.unionByName(entry_keys, allowMissingColumns=True)
    merged = merged.withColumn("is_entry", isnotnull("entry_id"))
    ranked = add_row_numbers(
        merged, ["pass", "key", "tie", "query_id", "entry_id"], counting="is_entry"
    )
    last_entry = f"greatest(running_count - 1, pass * {entries.count}L)"
    chunk = expr(f"(row_no - running_count) div {chunk_size} AS chunk")
    return ranked.select(
        "query_id",
        "entry_id",
        _compute_block_id(last_entry, num_blocks, entries.count),
        chunk,
    )


def _compute_block_id(position: str, num_blocks: int, num_entries: int) -> Column:
    """Map a position to a block ID, splitting each pass of ``num_entries`` positions into ``num_blocks`` equal blocks."""
    return expr(
        f"CAST({position} AS DECIMAL(19)) * {num_blocks} div {max(num_entries, 1)} AS block"
    )


def _join_point_values(
    assignments: DataFrame, points: SizedTable, join_key: str
) -> DataFrame:
    return lookup_join(
        assignments, points.select(col("id").alias(join_key), "value"), join_key
    )


def plan_blocks(
    num_entries: int, space: Space, k: int, block_size: int | None = None
) -> tuple[int, int]:
    """Return (blocks per pass, number of passes). The fraction of all pairs scored is passes / blocks."""
    if k < 1:
        raise ValueError("k must be at least 1")
    target_size = block_size or max(MIN_BLOCK_SIZE, 6 * math.isqrt(num_entries))
    num_blocks = max(1, math.ceil(num_entries / max(target_size, 2 * k + 2)))
    return num_blocks, 1 if num_blocks == 1 else space.passes


def _compute_sort_keys(points: DataFrame, space: Space, num_passes: int) -> DataFrame:
    @arrow_udf("array<bigint>")
    def sort_keys(values: pa.Array) -> pa.Array:
        return to_list_array(space.sort_keys(values, num_passes))

    keyed = points.select("id", posexplode(sort_keys("value")).alias("pass", "key"))
    return keyed.withColumn("tie", xxhash64("id", "pass"))


def _find_top_k_across_blocks(
    members: DataFrame, space: Space, k: int, min_score: float, num_tiles: int
) -> DataFrame:
    schema = StructType().add("id", members.schema["query_id"].dataType)
    schema = schema.add("neighbour_id", members.schema["entry_id"].dataType).add(
        "score", "double"
    )

    def score_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("entry_id", "ascending"), ("query_id", "ascending")])
        query_indices = np.flatnonzero(block["query_id"].is_valid())
        num_entries = len(block) - block["entry_id"].null_count
        scorer = space.scorer(block["value"].combine_chunks())
        query_batches = np.array_split(
            query_indices, 1 + len(query_indices) // _ROWS_PER_STEP
        )
        batch_results = (
            _find_top_k_in_block(scorer, batch, num_entries, k)
            for batch in query_batches
        )
        query_idx, entry_idx, scores = map(np.concatenate, zip(*batch_results))
        pairs = {
            "id": block["query_id"].take(query_idx),
            "neighbour_id": block["entry_id"].take(entry_idx),
            "score": scores,
        }
        return pa.table(pairs).filter(scores >= min_score)

    # Scoring costs far more than its input size suggests, so derive the partition count from the tile
    # count, using a multiple of the parallelism to run full waves of tasks.
    parallelism = get_parallelism(members.sparkSession)
    num_partitions = min(
        num_tiles, parallelism * (1 + num_tiles // (parallelism * _TILES_PER_TASK))
    )
    blocks = members.repartition(num_partitions, "block", "chunk").groupBy(
        "block", "chunk"
    )
    candidates = blocks.applyInArrow(score_block, schema).repartition("id")
    distinct_pairs = candidates.groupBy("id", "neighbour_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("score"), "neighbour_id")
    )
    return distinct_pairs.select(
        "id", rank.alias("neighbour_no"), "neighbour_id", "score"
    ).filter(col("neighbour_no") <= k)


def _find_top_k_in_block(
    scorer: Scorer, query_indices: np.ndarray, num_entries: int, k: int
) -> list[np.ndarray]:
    """Return (query, entry, score) arrays for each query's top ``k`` among a block's first ``num_entries`` points."""
    batch_results, end = [], 0
    for entry_batch in np.array_split(
        np.arange(num_entries), 1 + num_entries // _ENTRIES_PER_STEP
    ):
        start, end = end, end + len(entry_batch)
        ranking_scores, score_fn = scorer(query_indices, slice(start, end))
        # Exclude self-matches: in a self-join, the same row is both a query and an entry.
        self_matches = np.flatnonzero((start <= query_indices) & (query_indices < end))
        ranking_scores[self_matches, query_indices[self_matches] - start] = -np.inf
        rows, cols = top_k_per_row(ranking_scores, k)
        batch_results.append(
            (query_indices[rows], entry_batch[cols], score_fn(rows, cols))
        )
    rows, cols, scores = map(np.concatenate, zip(*batch_results))
    order = np.lexsort((cols, -scores, rows))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    return [rows[top_indices], cols[top_indices], scores[top_indices]]


def exact_knn_join(query_df: DataFrame, catalog: DataFrame, k: int = 1) -> DataFrame:
    """Run an exact version of :func:`knn_join` on vectors, with six-decimal cosines and ties broken by smaller id.

    The catalog is broadcast if its measured size is small enough. Otherwise a shuffle pairs every query
    chunk with every catalog block. Both strategies return the same rows.
    """
    queries = query_df.toDF("id", "value")
    entries = materialise_and_measure(catalog.toDF("neighbour_id", "value"))
    if not entries.count or not is_broadcastable(entries):
        return _tiled_knn_join(materialise_and_measure(queries), entries, k)
    catalog_table = entries.rows.toArrow().sort_by("neighbour_id")
    entry_matrix = quantise_vectors(catalog_table["value"].combine_chunks()).T
    broadcast_catalog = query_df.sparkSession.sparkContext.broadcast(
        (entry_matrix, catalog_table.select(["neighbour_id"]))
    )

    @arrow_udf(match_list_type(entries.rows.select("neighbour_id")))
    def find_nearest(vectors: pa.Array) -> pa.Array:
        entry_matrix, entry_ids = broadcast_catalog.value
        match_lists = []
        for batch in np.array_split(
            quantise_vectors(vectors), 1 + len(vectors) * len(entry_ids) // (1 << 21)
        ):
            scores = dequantise_cosines(batch @ entry_matrix)
            rows, cols = top_k_per_row(scores.copy(), k)
            match_lists.append(
                build_match_lists(entry_ids, rows, cols, scores[rows, cols], len(batch))
            )
        return pa.concat_arrays(match_lists)

    matched = queries.select("id", inline(find_nearest("value")))
    return matched.selectExpr("id", "match_no AS neighbour_no", "neighbour_id", "score")


def _tiled_knn_join(queries: SizedTable, entries: SizedTable, k: int) -> DataFrame:
    num_chunks, num_blocks = (
        1 + table.count // _ENTRIES_PER_STEP for table in (queries, entries)
    )
    tiled_queries = queries.rows.toDF("query_id", "value").selectExpr(
        "*",
        f"pmod(xxhash64(query_id), {num_chunks}) AS chunk",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
    )
    tiled_entries = entries.rows.toDF("entry_id", "value").selectExpr(
        "*",
        f"pmod(xxhash64(entry_id), {num_blocks}) AS block",
        f"explode(sequence(0L, {num_chunks - 1})) AS chunk",
    )
    members = tiled_queries.unionByName(tiled_entries, allowMissingColumns=True)
    return _find_top_k_across_blocks(
        members, QuantisedVectorSpace(), k, -math.inf, num_chunks * num_blocks
    )

"""Cluster vectors into cells around learned centroids for inverted-file (IVF) search (Jégou et al., 2011).

This is Lloyd's k-means with exact arithmetic. Unlike MLlib's implementation, it is independent of
input partitioning and leaves no cell empty, so a stored index can be rebuilt bit for bit on
another cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    min_by,
    pmod,
    posexplode,
    xxhash64,
)

from siftline.functions.arrays import to_list_array, to_matrix, normalise_rows

_MAX_STEPS = 200
_FIXED_POINT_SCALE = 2.0**40


class _KMeansStep(NamedTuple):
    """The means of the non-empty cells, and the fraction of vectors reassigned since the previous iteration."""

    means: np.ndarray
    moved: float


def train_centroids(
    df: DataFrame, vector_col: str, num_cells: int, tolerance: float = 0.04
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means on L2-normalised vectors and return the centroids and the mean of each cell's members.

    Training stops once at most a ``tolerance`` fraction of the vectors are closer to another cell's mean
    than to their own. Each iteration scans ``df`` once and shuffles only per-cell sums. Fewer than
    ``num_cells`` centroids are returned only if there are fewer distinct vectors.
    """
    vectors_df = df.select(col(vector_col).alias("vector"))
    # When ``previous_centroids`` is set, ``centroids`` holds the means of the cells it defines.
    previous_centroids = None
    centroids = _init_centroids(vectors_df, num_cells)
    if not len(centroids):
        return centroids, centroids
    for _ in range(_MAX_STEPS):
        step = _run_kmeans_step(vectors_df, previous_centroids, centroids)
        if previous_centroids is not None and step.moved <= tolerance:
            return previous_centroids, centroids
        new_centroid = (
            _find_farthest_vector(vectors_df, step.means)
            if len(step.means) < num_cells
            else None
        )
        same_cells = new_centroid is None and len(step.means) == len(centroids)
        previous_centroids = centroids if same_cells else None
        centroids = (
            step.means
            if new_centroid is None
            else np.vstack([step.means, new_centroid])
        )
    raise RuntimeError(
        f"the cells did not settle in {_MAX_STEPS} steps; ask for fewer or raise the tolerance"
    )


def assign_cell(
    vector_col: Column | str, centroids: np.ndarray, means: np.ndarray | None = None
) -> Column:
    """Return a struct of ``cell_no`` (nearest centroid index) and ``centre_distance`` (distance to that cell's mean)."""
    means = centroids if means is None else means

    @arrow_udf("cell_no INT, centre_distance DOUBLE")
    def assign(vectors: pa.Array) -> pa.Array:
        points = normalise_rows(to_matrix(vectors))
        cell_ids = _nearest_centroids(points, centroids)
        distances = np.linalg.norm(points - means[cell_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cell_ids.astype(np.int32), distances], ["cell_no", "centre_distance"]
        )

    return assign(vector_col)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid.

    Quantising to multiples of 2**-24 makes every product and sum exact, so equal vectors always share a cell.
    """
    points = np.rint(points * 2**24)
    centroids = np.rint(centroids * 2**24)
    return ((centroids * centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(
        axis=1
    )


def _init_centroids(vectors_df: DataFrame, num_cells: int) -> np.ndarray:
    """Sample distinct vectors by hash. Grouping into a few hash buckets avoids shuffling the whole table."""
    hashed_df = vectors_df.withColumn("draw", xxhash64("vector"))
    sampled_df = hashed_df.groupBy(pmod("draw", 16 * num_cells).alias("slot")).agg(
        min_by("vector", "draw").alias("vector")
    )
    return normalise_rows(
        to_matrix(
            sampled_df.orderBy("slot")
            .limit(num_cells)
            .toArrow()["vector"]
            .combine_chunks()
        )
    )


def _run_kmeans_step(
    vectors_df: DataFrame, previous_centroids: np.ndarray | None, centroids: np.ndarray
) -> _KMeansStep:
    """Run one k-means iteration.

    Per-cell counts, reassignments and coordinates are summed as integers, so the result is order-independent.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = normalise_rows(to_matrix(batch["vector"]))
            cell_ids = _nearest_centroids(points, centroids)
            reassigned = cell_ids != (
                cell_ids
                if previous_centroids is None
                else _nearest_centroids(points, previous_centroids)
            )
            addends = np.column_stack(
                [
                    np.ones(len(cell_ids)),
                    reassigned,
                    np.rint(points * _FIXED_POINT_SCALE),
                ]
            ).astype(np.int64)
            order = np.argsort(cell_ids)
            non_empty_cells, starts = np.unique(cell_ids[order], return_index=True)
            yield pa.record_batch(
                {
                    "cell": non_empty_cells,
                    "sums": to_list_array(np.add.reduceat(addends[order], starts)),
                }
            )

    partial_df = vectors_df.mapInArrow(
        compute_partial_sums, "cell BIGINT, sums ARRAY<BIGINT>"
    ).select("cell", posexplode("sums"))
    totals = (
        partial_df.groupBy("cell", "pos")
        .agg(expr("double(sum(CAST(col AS DECIMAL(28)))) AS total"))
        .toArrow()
    )
    sorted_totals = totals.sort_by([("cell", "ascending"), ("pos", "ascending")])[
        "total"
    ].to_numpy()
    counts, reassigned_counts, coordinate_sums = np.hsplit(
        sorted_totals.reshape(-1, 2 + centroids.shape[1]), [1, 2]
    )
    return _KMeansStep(
        coordinate_sums / _FIXED_POINT_SCALE / counts,
        reassigned_counts.sum() / counts.sum(),
    )


def _find_farthest_vector(
    vectors_df: DataFrame, centroids: np.ndarray
) -> np.ndarray | None:
    """Return the vector farthest from its nearest centroid, or None if every vector coincides with a centroid."""
    distances_df = vectors_df.withColumn(
        "distance", assign_cell("vector", centroids)["centre_distance"]
    )
    farthest = distances_df.orderBy(desc("distance"), xxhash64("vector")).first()
    return (
        normalise_rows(np.array([farthest.vector]))[0]
        if farthest.distance > 1e-5
        else None
    )

"""An exact similarity self-join of token sets that avoids all-pairs comparison within large groups.

Two similar sets share one of their rarest tokens (see :mod:`siftline.operators.rarity`), so each set
is assigned to one bucket per rare token. Each bucket is then handled according to its measured size:

- small: members are compared using a 256-bit sketch (Sandes et al., 2020)
- oversized with near duplicates: each member is compared with one leader; if many are not similar
  to it, they are joined on their edits (see :mod:`siftline.operators.edited_copies`)
- oversized otherwise: the bucket is split on its members' next rarest token and each sub-bucket is re-evaluated

Only the few candidate pairs that pass the sketch filter are scored, using their full sets. Nothing is capped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, xxhash64

from siftline.functions.text import set_similarity
from siftline.operators.checkpoints import (
    SizedTable,
    materialise,
    materialise_and_measure,
)
from siftline.operators.edited_copies import (
    compute_edits_from_core,
    find_pairs_by_edits,
)
from siftline.operators.joins import lookup_join, salted_join
from siftline.operators.ordering import get_latest_per_key
from siftline.operators.rarity import (
    FIRST_SHARED_RANK,
    EPSILON,
    rank_tokens_by_frequency,
    count_token_frequencies,
    max_missing_tokens,
)
from siftline.session import get_rows_per_task

# A bucket is small if it needs no more comparisons than an all-pairs join of this many members.
BUCKET_SIZE = 256

# Maximum number of tokens in a bucket key. Buckets still oversized at this depth are spread across tasks.
_MAX_DEPTH = 4
_MAX_LEADER_CANDIDATES = 16
_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")
_SKETCH_COLUMNS = ("size", *_BITMAP_COLUMNS)
_END_OF_SET = 2**63 - 1


def find_similarity_edges(
    token_sets: SizedTable, threshold: float, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (id, other, score), other < id, between (id, tokens) rows with similarity >= ``threshold``.

    Not every similar pair is returned, but the edges include each set's lowest-ID similar predecessor
    and produce the same connected components as the full set of similar pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    small_bucket_dfs, leader_bucket_dfs = _split_buckets(
        _build_sketches(token_sets.rows, threshold), threshold, bucket_size
    )
    candidates_df = _generate_small_bucket_pairs(
        reduce(DataFrame.union, small_bucket_dfs), threshold
    )
    if not leader_bucket_dfs:
        return _verify_pairs(candidates_df, token_sets, threshold)
    leader_edges_df, members_df = _link_to_leaders(
        materialise(reduce(DataFrame.union, leader_bucket_dfs)), token_sets, threshold
    )
    unlinked_pairs_df = _generate_unlinked_pairs(
        members_df, token_sets, threshold, bucket_size
    )
    return leader_edges_df.union(
        _verify_pairs(candidates_df.union(unlinked_pairs_df), token_sets, threshold)
    )


def _build_sketches(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's sketch and rarest-token prefix (``ranks``), assigning all sets to one root bucket.

    ``spare`` is the number of the set's tokens that a similar set can lack. A similar set of equal or
    greater size can lack only ``spare_if_smaller``, which is about half as many.
    """
    word_index = f"pmod(shiftright(token, 6), {len(_BITMAP_COLUMNS)})"
    bit_mask = "shiftleft(1L, int(token & 63))"
    bitmap_aggs = [
        expr(f"bit_xor(if({word_index} = {i}, {bit_mask}, 0L)) AS {name}")
        for i, name in enumerate(_BITMAP_COLUMNS)
    ]
    return rank_tokens_by_frequency(
        sets_df, count_token_frequencies(sets_df), *bitmap_aggs
    ).select(
        "id",
        *_SKETCH_COLUMNS,
        lit(0).cast("bigint").alias("bucket"),
        max_missing_tokens(threshold**2).alias("spare"),
        max_missing_tokens(threshold).alias("spare_if_smaller"),
        F.slice("ranks", 1, max_missing_tokens(threshold**2) + _MAX_DEPTH).alias(
            "ranks"
        ),
    )


def _split_buckets(
    members_df: DataFrame, threshold: float, bucket_size: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split buckets until each is small or has a leader. Return the members of each kind as per-depth DataFrames."""
    small_bucket_dfs, leader_bucket_dfs = [], []
    for depth in range(1, _MAX_DEPTH + 1):
        members_df = materialise(_expand_bucket_prefixes(members_df))
        sizes_df = members_df.groupBy("bucket").agg(
            count("*").alias("members"), count_if("anchor").alias("anchors")
        )
        oversized_buckets = materialise_and_measure(
            sizes_df.filter(
                f"double(members) * greatest(anchors, 1) > {bucket_size**2}"
            )
        )
        if not oversized_buckets.count:
            return [
                *small_bucket_dfs,
                members_df.select("bucket", "id", "anchor", *_SKETCH_COLUMNS),
            ], leader_bucket_dfs
        joined_df = lookup_join(members_df, oversized_buckets, "bucket", "left")
        small_bucket_dfs.append(
            joined_df.filter("members IS NULL").select(
                "bucket", "id", "anchor", *_SKETCH_COLUMNS
            )
        )

        oversized_members_df = materialise(
            joined_df.filter("anchors > 0").select(*members_df.columns)
        )
        leaders = _select_leaders(oversized_members_df, threshold, bucket_size, depth)
        joined_df = lookup_join(oversized_members_df, leaders, "bucket", "left")
        if leaders.count:
            leader_bucket_dfs.append(
                joined_df.filter("leader IS NOT NULL").select(
                    "bucket", "id", "leader", *_SKETCH_COLUMNS
                )
            )
        members_df = (
            joined_df.filter("leader IS NULL")
            if leaders.count
            else oversized_members_df
        )
    return small_bucket_dfs, leader_bucket_dfs


def _expand_bucket_prefixes(members_df: DataFrame) -> DataFrame:
    """Extend each member's bucket key with every token that could be the next one it shares with a similar set.

    A member is an ``anchor`` of a bucket in which it can be the smaller set of a similar pair.
    """
    # Two short sets may share no further token; the end-of-set sentinel keeps them together in a separate bucket.
    prefix_expr = f"slice(array_append(ranks, {_END_OF_SET}L), 1, spare + 1)"
    exploded_df = members_df.selectExpr(
        "*", f"posexplode_outer({prefix_expr}) AS (skipped, rank)"
    )
    return exploded_df.filter(col("rank") >= FIRST_SHARED_RANK).selectExpr(
        "id",
        *_SKETCH_COLUMNS,
        "xxhash64(bucket, rank) AS bucket",
        "spare - skipped AS spare",
        "spare_if_smaller - skipped AS spare_if_smaller",
        "skipped <= spare_if_smaller AS anchor",
        "slice(ranks, skipped + 2, size(ranks)) AS ranks",
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Return a predicate that is false only for pairs that cannot reach ``threshold``.

    The Hamming distance between two bitmaps is a lower bound on the number of tokens in which the sets differ.
    """
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _BITMAP_COLUMNS
    )
    max_overlap = f"(size + other_size - ({hamming_distance})) / 2"
    return expr(
        f"{max_overlap} >= {threshold!r}D * sqrt(double(size) * other_size) - {EPSILON!r}D"
    )


def _alias_as_other(members_df: DataFrame) -> DataFrame:
    return members_df.selectExpr(
        "bucket",
        "id AS other",
        *(f"{name} AS other_{name}" for name in _SKETCH_COLUMNS),
    )


def _normalize_pair_order(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.selectExpr("greatest(id, other) AS id", "least(id, other) AS other")


def _generate_small_bucket_pairs(members_df: DataFrame, threshold: float) -> DataFrame:
    pairs_df = members_df.join(
        _alias_as_other(members_df.filter("anchor")).hint("merge"), "bucket"
    )
    return _normalize_pair_order(
        pairs_df.filter(
            expr("other_size <= size")
            & _passes_bitmap_filter(threshold)
            & expr("other != id")
        )
    )


def _select_leaders(
    members_df: DataFrame, threshold: float, bucket_size: int, depth: int
) -> SizedTable:
    """Return (bucket, leader) for buckets that splitting would not shrink, or for all buckets at the maximum depth.

    The leader is the candidate whose sketch matches the most members with a higher ID.
    """
    candidates = materialise_and_measure(
        _alias_as_other(_select_leader_candidates(members_df, threshold, depth))
    )
    candidate_stats = lookup_join(members_df, candidates, "bucket").groupBy(
        "bucket", col("other").alias("leader")
    )
    candidate_stats = candidate_stats.agg(
        count("*").alias("members"),
        count_if(_passes_bitmap_filter(threshold) & expr("other <= id")).alias(
            "followers"
        ),
        count_if(~_passes_bitmap_filter(threshold**2)).alias("strangers"),
    )
    top_candidates_df = get_latest_per_key(
        candidate_stats, ["bucket"], ["followers", "leader"]
    )
    has_near_duplicates = f"members - followers <= {bucket_size}"
    has_edited_copies = f"strangers <= {bucket_size} AND followers >= members / 10"
    leaders_df = (
        top_candidates_df
        if depth == _MAX_DEPTH
        else top_candidates_df.filter(
            f"({has_near_duplicates}) OR ({has_edited_copies})"
        )
    )
    return materialise_and_measure(leaders_df.select("bucket", "leader"))


def _select_leader_candidates(
    members_df: DataFrame, threshold: float, depth: int
) -> DataFrame:
    """Sample one member per bucket and return the lowest-ID members loosely similar to it.

    The sampled member is likely to belong to the bucket's largest group of related sets.
    """
    sample_hash = xxhash64("id", lit(depth))
    sample_aggs = [
        F.min(sample_hash).alias("lowest_draw"),
        *(min_by(name, sample_hash).alias(f"other_{name}") for name in _SKETCH_COLUMNS),
    ]
    joined_df = lookup_join(
        members_df,
        materialise_and_measure(members_df.groupBy("bucket").agg(*sample_aggs)),
        "bucket",
    )
    related_df = joined_df.filter(
        _passes_bitmap_filter(threshold**2) | (sample_hash == col("lowest_draw"))
    )
    row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("id"))
    return related_df.withColumn("place", row_number).filter(
        col("place") <= _MAX_LEADER_CANDIDATES
    )


def _link_to_leaders(
    members_df: DataFrame, token_sets: SizedTable, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the verified member-to-leader edges, and the members flagged as ``linked`` to their leader or not."""
    edges = materialise_and_measure(
        _verify_pairs(
            members_df.filter("leader < id").selectExpr("id", "leader AS other"),
            token_sets,
            threshold,
        )
    )
    joined_df = lookup_join(
        members_df,
        edges.select("id", col("other").alias("leader"), "score"),
        ["id", "leader"],
        "left",
    )
    return edges.rows, joined_df.selectExpr(
        *members_df.columns, "score IS NOT NULL OR id = leader AS linked"
    )


def _generate_unlinked_pairs(
    members_df: DataFrame, token_sets: SizedTable, threshold: float, bucket_size: int
) -> DataFrame:
    """Generate candidate pairs for members that have no edge to their leader.

    If a bucket has only a few such members, they are compared with the whole bucket.
    """
    rows_per_task = max(1, get_rows_per_task(members_df.sparkSession) // BUCKET_SIZE)

    def generate_pairs(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
        pairs_df = salted_join(
            large_df.select("bucket", "id", *_SKETCH_COLUMNS),
            _alias_as_other(small_df),
            ["bucket"],
            task_rows=rows_per_task,
        )
        return _normalize_pair_order(
            pairs_df.filter(_passes_bitmap_filter(threshold) & expr("other != id"))
        )

    oversized_buckets = materialise_and_measure(
        members_df.filter("NOT linked")
        .groupBy("bucket")
        .count()
        .filter(col("count") > bucket_size)
    )
    if not oversized_buckets.count:
        return generate_pairs(members_df, members_df.filter("NOT linked"))
    edits = compute_edits_from_core(
        lookup_join(members_df, oversized_buckets, "bucket")
        .select("leader", "id")
        .distinct(),
        token_sets,
    )
    members_df = materialise(
        lookup_join(
            members_df,
            edits.select("leader", "id", "lacking"),
            ["leader", "id"],
            "left",
        )
    )
    near_core_df = members_df.filter("lacking IS NOT NULL")
    remaining_df = members_df.filter("lacking IS NULL")
    remaining_pairs_df = generate_pairs(
        members_df, remaining_df.filter("NOT linked")
    ).union(
        generate_pairs(near_core_df.filter("NOT linked"), remaining_df.filter("linked"))
    )
    return _normalize_pair_order(find_pairs_by_edits(edits, threshold)).union(
        remaining_pairs_df
    )


def _verify_pairs(
    pairs_df: DataFrame, token_sets: SizedTable, threshold: float
) -> DataFrame:
    other_sets = token_sets.select(
        col("id").alias("other"), col("tokens").alias("other_tokens")
    )
    joined_df = lookup_join(
        lookup_join(pairs_df.distinct(), token_sets, "id"), other_sets, "other"
    )
    scored_df = joined_df.select(
        "id", "other", set_similarity("tokens", "other_tokens").alias("score")
    )
    return scored_df.filter(col("score") >= threshold)

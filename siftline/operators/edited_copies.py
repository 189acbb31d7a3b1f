"""Similarity search within a group of near-duplicates of one text, at a cost linear in the group size.

A group's core is the set of tokens found in most of its members, and a member's edits are the tokens
in which it differs from the core. The overlap of two members follows from how many core tokens each
is missing and how many edits they share. Each member is therefore indexed by every subset of its few
edits, and joined only to the smallest id per subset, token count and missing-token count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_size, collect_list, count, explode

from siftline.operators.checkpoints import (
    SizedTable,
    materialise,
    materialise_and_measure,
)
from siftline.operators.joins import lookup_join, salted_join
from siftline.operators.rarity import EPSILON

# Members with more edits have too many subsets and fall back to pairwise comparison.
_MAX_EDITS = 12


def compute_edits_from_core(members: DataFrame, token_sets: SizedTable) -> SizedTable:
    """Compute ``edits``, ``size``, ``core_size`` and ``lacking`` for (leader, id) members within the edit limit."""
    member_sets = materialise(lookup_join(members, token_sets, "id"))
    tokens = member_sets.select("leader", "id", explode("tokens").alias("token"))
    group_sizes = materialise_and_measure(
        member_sets.groupBy("leader").agg(count("*").alias("members"))
    )
    token_counts = tokens.groupBy("leader", "token").count().filter("count > 1")
    shared = materialise(
        lookup_join(token_counts, group_sizes, "leader").selectExpr(
            "*", "2 * count > members AS in_core"
        )
    )
    cores = materialise_and_measure(
        shared.filter("in_core")
        .groupBy("leader")
        .agg(collect_list("token").alias("core"))
    )
    # A token unique to one member cannot be a shared edit.
    added_tokens = salted_join(
        tokens, shared.filter("NOT in_core"), ["leader", "token"]
    )
    added_tokens = added_tokens.groupBy("leader", "id").agg(
        collect_list("token").alias("added")
    )
    with_core = lookup_join(member_sets, cores, "leader").join(
        added_tokens, ["leader", "id"], "left"
    )
    member_edits = with_core.withColumn(
        "dropped", array_except("core", "tokens")
    ).selectExpr(
        "leader",
        "id",
        "array_size(tokens) AS size",
        "array_size(core) AS core_size",
        "array_size(dropped) AS lacking",
        "sort_array(concat(dropped, coalesce(added, array()))) AS edits",
    )
    return materialise_and_measure(
        member_edits.filter(array_size("edits") <= _MAX_EDITS)
    )


def find_pairs_by_edits(edits: SizedTable, threshold: float) -> DataFrame:
    """Return enough similar (id, other) pairs to preserve connectivity and each member's smallest matching id."""

    def min_common_sql(other_size: str, other_missing: str) -> str:
        min_overlap = (
            f"ceil({threshold!r}D * sqrt(double(size) * {other_size}) - {EPSILON!r}D)"
        )
        return f"greatest(0, {min_overlap} - core_size + lacking + {other_missing})"

    group_maxima = edits.rows.groupBy("leader").agg(
        F.max("size").alias("largest"), F.max("lacking").alias("most_lacking")
    )
    subsets = lookup_join(edits.rows, materialise_and_measure(group_maxima), "leader")
    subsets = subsets.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, array_size(edits)) - 1)) AS chosen"
    )
    subset_key = "xxhash64(leader, filter(edits, (edit, place) -> bit_get(chosen, place) = 1)) AS subset"
    pruned = subsets.filter(
        f"bit_count(chosen) <= {min_common_sql('largest', 'most_lacking')}"
    )
    index = materialise(
        pruned.selectExpr(
            subset_key,
            "bit_count(chosen) AS common",
            "id",
            "size",
            "core_size",
            "lacking",
        )
    )
    representatives = index.groupBy("subset", "size", "lacking").agg(F.min("id"))
    candidates = salted_join(
        index,
        representatives.toDF("subset", "other_size", "other_lacking", "other"),
        ["subset"],
    )
    return candidates.filter(
        f"id != other AND common = {min_common_sql('other_size', 'other_lacking')}"
    ).select("id", "other")

"""Order tokens by ascending frequency for prefix filtering in exact similarity joins (Bayardo et al., 2007).

Two sets with a cosine similarity of at least t share at least a fraction t^2 of each set's tokens.
Under any global token order, their first shared token therefore falls in a prefix of both, so it is
enough to join on the rare prefix tokens. This only generates candidates: scores always use the full sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    xxhash64,
)

from siftline.operators.checkpoints import SizedTable, materialise_and_measure
from siftline.operators.joins import lookup_join

# Floating-point tolerance that stops a product such as 0.81 * 100 from rounding up past its exact integer value.
EPSILON = 1e-9

# Tokens that occur only once rank below this.
FIRST_SHARED_RANK = 1 << 48


def count_token_frequencies(sets_df: DataFrame) -> SizedTable:
    """Count the sets containing each token. Tokens that occur once are omitted and treated as the rarest."""
    counts_df = (
        _explode_token_hashes(sets_df)
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )
    return materialise_and_measure(counts_df.filter("occurrences > 1"))


def rank_tokens_by_frequency(
    sets_df: DataFrame, token_counts: SizedTable, *extra_aggs: Column
) -> DataFrame:
    """Convert (id, tokens) to (id, size, ranks), with one rank per token in ascending frequency order.

    ``extra_aggs`` are aggregations over each set's 64-bit ``token`` hashes, appended as additional columns.
    """
    tokens_df = lookup_join(
        _explode_token_hashes(sets_df), token_counts, "token", "left"
    )
    rank = expr(
        "shiftleft(bigint(256 * log2(coalesce(occurrences, 1))), 48) | shiftrightunsigned(token, 16)"
    )
    ranks = sort_array(collect_list(rank)).alias("ranks")
    return tokens_df.groupBy("id").agg(
        count("*").cast("int").alias("size"), ranks, *extra_aggs
    )


def max_missing_tokens(share: float) -> Column:
    """Return how many of a set's ``size`` tokens another set can lack and still contain the fraction ``share``."""
    return expr(f"size - greatest(1, int(ceil({share!r}D * size - {EPSILON!r}D)))")


def _explode_token_hashes(sets_df: DataFrame) -> DataFrame:
    return sets_df.select("id", explode("tokens").alias("token")).withColumn(
        "token", xxhash64("token")
    )

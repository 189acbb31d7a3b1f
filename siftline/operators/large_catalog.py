"""Matching against a catalog that is too large to broadcast, by joining on rare shared tokens."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
)

from siftline.functions.text import Unit, digest, set_similarity, tokens
from siftline.operators.checkpoints import (
    SizedTable,
    materialise,
    materialise_and_measure,
)
from siftline.operators.joins import lookup_join, salted_join
from siftline.operators.rarity import (
    EPSILON,
    rank_tokens_by_frequency,
    count_token_frequencies,
    max_missing_tokens,
)
from siftline.session import get_rows_per_task

# High thresholds are cheap to search, so they run first; only texts that need more matches try the next one.
_SEARCH_THRESHOLDS = (0.8, 0.6, 0.4)


def match_by_shuffle_join(
    texts: DataFrame, entries: SizedTable, unit: Unit, k: int | None, min_score: float
) -> SizedTable:
    """Find the top ``k`` matches for each distinct text using shuffle joins, keyed by its digest ``_text``."""
    k = min(k or entries.count, entries.count)
    distinct = texts.dropna().distinct()
    text_sets = materialise_and_measure(
        distinct.select(
            digest("text").alias("id"), tokens("text", unit).alias("tokens")
        )
    )
    entry_sets = entries.rows.select(
        col("_entry").alias("id"), tokens("_normalised", unit).alias("tokens")
    )
    entry_sets = materialise_and_measure(entry_sets)
    token_counts = count_token_frequencies(entry_sets.rows)
    pending = materialise(
        rank_tokens_by_frequency(text_sets.rows, token_counts)
    ).withColumn("to_beat", lit(0.0))
    ranked_entries = materialise(
        rank_tokens_by_frequency(entry_sets.rows, token_counts)
    )
    entry_tokens = entry_sets.select(
        col("id").alias("_entry"), col("tokens").alias("entry_tokens")
    )

    matches = []
    for threshold in (
        *(t for t in _SEARCH_THRESHOLDS if t > min_score and k < entries.count),
        min_score,
    ):
        pairs = lookup_join(
            _generate_candidates(pending, ranked_entries, max(threshold, 0.0)),
            text_sets,
            "id",
        )
        score = set_similarity("tokens", "entry_tokens").alias("score")
        matches.append(
            materialise(
                _select_top_matches(
                    lookup_join(pairs, entry_tokens, "_entry").select(
                        "id", "_entry", score
                    ),
                    k,
                )
            )
        )
        # A text is done once its k-th best score reaches the threshold. Until then, that score is a lower bound for pruning.
        kth_matches = matches[-1].filter(col("match_no") == k).select("id", "score")
        pending = pending.join(kth_matches, "id", "left").withColumn(
            "to_beat", greatest("to_beat", "score")
        )
        pending = pending.filter(col("to_beat") < threshold).drop("score")
    score_dfs = [
        df.filter(col("score") >= min_score).drop("match_no") for df in matches
    ]
    if min_score <= 0 and k:
        fallback_entries = explode(sequence(lit(1), lit(k)))
        score_dfs.append(
            text_sets.rows.select(
                "id", fallback_entries.alias("_entry"), lit(0.0).alias("score")
            )
        )
    merged = (
        reduce(DataFrame.unionByName, score_dfs)
        .groupBy("id", "_entry")
        .agg(F.max("score").alias("score"))
    )
    top_matches = _select_top_matches(merged, k).withColumnRenamed("id", "_text")
    return materialise_and_measure(
        lookup_join(top_matches, entries, "_entry").drop("_entry", "_normalised")
    )


def _generate_candidates(
    texts: DataFrame, entries: DataFrame, threshold: float
) -> DataFrame:
    """Return all (id, _entry) pairs that share a token and could reach both ``threshold`` and the text's ``to_beat``.

    Uses prefix and positional filtering: the overlap of two sets cannot exceed the number of tokens
    remaining in either one, counting from their first shared token.
    """
    prefix = posexplode(
        F.slice("ranks", 1, max_missing_tokens(threshold**2) + 1)
    ).alias("place", "rank")
    probes = texts.select("id", "size", "to_beat", prefix).filter(
        f"size - place >= pow(to_beat, 2) * size - {EPSILON!r}D"
    )
    postings = entries.select("id", "size", prefix).toDF(
        "_entry", "entry_size", "entry_place", "rank"
    )
    task_rows = max(1, get_rows_per_task(texts.sparkSession) // 100)
    pairs = salted_join(materialise(probes), postings, ["rank"], task_rows=task_rows)
    min_overlap = f"greatest(to_beat, {threshold!r}D) * sqrt(double(size) * entry_size) - {EPSILON!r}D"
    return (
        pairs.filter(f"least(size - place, entry_size - entry_place) >= {min_overlap}")
        .select("id", "_entry")
        .distinct()
    )


def _select_top_matches(scored_pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("score"), "_entry"))
    return scored_pairs.withColumn("match_no", rank).filter(col("match_no") <= k)

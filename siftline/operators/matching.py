"""Exact token-set cosine matching of records against a catalog of any size.

A catalog whose measured size is small enough is broadcast as an inverted index, and records are scored
map-side, avoiding shuffles and skew. A larger catalog is joined on rare shared tokens instead. Both
strategies return the same rows. For streams, reuse one :func:`build_catalog_matcher` result across
micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from siftline.functions.spaces import QuantisedVectorSpace
from siftline.functions.text import Unit, digest, has_text, normalise, text_or_null
from siftline.models.embedders import get_embedder
from siftline.operators.checkpoints import SizedTable, measure, materialise_and_measure
from siftline.operators.joins import lookup_join
from siftline.operators.large_catalog import match_by_shuffle_join
from siftline.operators.neighbours import knn_join, exact_knn_join
from siftline.operators.ordering import add_row_numbers
from siftline.operators.small_catalog import build_broadcast_matcher, is_broadcastable
from siftline.sources.tables import repartition_small_input


def match_catalog(
    records: DataFrame,
    text: Column | str,
    catalog: DataFrame,
    key: str,
    catalog_text: str,
    *,
    unit: Unit = "trigrams",
    top: int | None = 1,
    min_score: float = 0.0,
    keep_unmatched: bool = False,
    embedder: str | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Join each record to its ``top`` catalog rows (all if None) that score at least ``min_score``.

    Adds the catalog's columns, ``score`` and ``match_no`` (the 1-based rank), breaking ties by the
    smaller ``key``. Blank text matches nothing; ``keep_unmatched`` keeps unmatched records with nulls.
    With ``embedder``, embeddings are compared instead of tokens. Each record is compared with every
    entry, or only with nearby entries if ``approximate`` is set.
    """
    if records.isStreaming:
        raise ValueError(
            "match a stream in foreachBatch, with one catalog_matcher for all its batches"
        )
    if embedder:
        entries = measure(catalog.filter(has_text(catalog_text)))
        texts = records.select(text_or_null(text))
        nearest = _match_by_embedding(
            texts, entries.select(key, catalog_text), embedder, top, approximate
        )
        matches = materialise_and_measure(
            nearest.toDF("_text", "match_no", key, "score").filter(
                col("score") >= min_score
            )
        )
        how = "left" if keep_unmatched else "inner"
        matched = lookup_join(
            records.withColumn("_text", digest(text)), matches, "_text", how
        )
        return lookup_join(matched, entries, key, how).select(
            *records.columns, *catalog.columns, "score", "match_no"
        )
    return build_catalog_matcher(
        catalog, key, catalog_text, unit, top, min_score, keep_unmatched
    )(records, text)


def build_catalog_matcher(
    catalog: DataFrame,
    key: str,
    catalog_text: str,
    unit: Unit = "trigrams",
    top: int | None = 1,
    min_score: float = 0.0,
    keep_unmatched: bool = False,
) -> Callable[[DataFrame, Column | str], DataFrame]:
    """Prepare the catalog once and return a (records, text) function that behaves like :func:`match_catalog`."""
    entries = catalog.withColumn("_normalised", normalise(catalog_text))
    ranker = _build_ranker(entries, [col(key)], unit, top, min_score, keep_unmatched)
    return lambda records, text: ranker(records, nullif(normalise(text), lit("")))


def score_pairs(
    records: DataFrame,
    text: str,
    catalog: DataFrame,
    key: str,
    catalog_text: str,
    *,
    unit: Unit = "trigrams",
    top: int | None = None,
    keep_catalog_text: bool = True,
) -> DataFrame:
    """Rank a whole catalog, such as a list of playbooks, for every record; ``top`` limits the matches per record.

    Blank text scores 0. Null text on either side gives a null score, which ranks last. Every pair gets
    a copy of the catalog's columns, so disable ``keep_catalog_text`` unless that text is needed.
    """
    numbered = add_row_numbers(catalog, [key]).withColumnRenamed("row_no", "_by_key")
    entries = numbered.withColumns(
        {"_normalised": normalise(catalog_text), "_no_text": isnull(catalog_text)}
    )
    if not keep_catalog_text:
        entries = entries.drop(catalog_text)
    ranker = _build_ranker(entries, [col("_no_text"), col(key)], unit, top, 0.0)
    ranked = ranker(records, coalesce(normalise(text), lit("")))
    return ranked.withColumns(
        {
            "score": when(isnotnull(text) & ~col("_no_text"), col("score")),
            "match_no": when(isnull(text), col("_by_key").cast("int")).otherwise(
                col("match_no")
            ),
        }
    ).drop("_by_key", "_no_text")


def _build_ranker(
    catalog: DataFrame,
    tiebreakers: list[Column],
    unit: Unit,
    top: int | None,
    min_score: float,
    keep_unmatched: bool = False,
) -> Callable[[DataFrame, Column], DataFrame]:
    """Build a function that joins records to their ranked matches on the catalog's ``_normalised`` text column."""
    if top is not None and top < 1:
        raise ValueError("top must be at least 1")
    entries = measure(catalog)
    if is_broadcastable(entries):
        find_matches = build_broadcast_matcher(
            entries.rows, tiebreakers, unit, top, min_score
        )

        def add_matches(records: DataFrame, query_text: Column) -> DataFrame:
            return records.select(
                "*",
                (inline_outer if keep_unmatched else inline)(find_matches(query_text)),
            )

    else:
        numbered = materialise_and_measure(
            add_row_numbers(entries.rows, tiebreakers).withColumnRenamed(
                "row_no", "_entry"
            )
        )

        def add_matches(records: DataFrame, query_text: Column) -> DataFrame:
            matches = match_by_shuffle_join(
                records.select(query_text.alias("text")), numbered, unit, top, min_score
            )
            how = "left" if keep_unmatched else "inner"
            return lookup_join(
                records.withColumn("_text", digest(query_text)), matches, "_text", how
            )

    new_cols = [*catalog.drop("_normalised").columns, "score", "match_no"]
    return lambda records, query_text: add_matches(records, query_text).select(
        *records.columns, *new_cols
    )


def _match_by_embedding(
    texts: DataFrame,
    entries: SizedTable,
    embedder: str,
    top: int | None,
    approximate: bool,
) -> DataFrame:
    """Find the nearest (key, text) entries for each distinct text, keyed by its digest. Each text is embedded once."""
    embedding = get_embedder(embedder)(col("text"))
    queries = repartition_small_input(
        texts.toDF("text").dropna().distinct(), "text"
    ).select(digest("text"), embedding)
    targets = entries.rows.toDF("key", "text").select("key", embedding)
    k = max(entries.count, 1) if top is None else top
    nearest = (
        knn_join(queries, targets, QuantisedVectorSpace(), k)
        if approximate
        else exact_knn_join(queries, targets, k)
    )
    return nearest.withColumn("score", expr("least(1D, greatest(0D, score))"))

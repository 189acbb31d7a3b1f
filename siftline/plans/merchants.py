"""Jobs that fuzzy-match card transaction merchant names to the merchant registry and report on the results.

Raw names are highly duplicated, so every job scores each distinct name once and joins the result back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    upper,
    when,
    xxhash64,
)

from siftline.functions.text import MATCH_BANDS, has_text, match_band, text_or_null
from siftline.functions.values import calendar_month, finite_or_null, percent
from siftline.operators.joins import apply_to_distinct_values
from siftline.operators.matching import match_catalog
from siftline.operators.ordering import get_top_rows
from siftline.operators.verdicts import validate_matches
from siftline.plans.inputs import read_distinct_transactions
from siftline.presets import fins
from siftline.sources.tables import read_table

RAW_NAME_COLUMN = "merchant_name_raw"


def with_best_merchant(
    transactions: DataFrame, registry: DataFrame, min_score: float = 0.0
) -> DataFrame:
    """Add the best-matching merchant's ID, name, category and score (as ``confidence``), or nulls if unmatched."""

    def find_best_matches(names: DataFrame) -> DataFrame:
        matched = _match_names(names, registry, min_score=min_score)
        return matched.withColumn("confidence", F.round("score", 3)).drop(
            "score", "match_no"
        )

    return apply_to_distinct_values(transactions, RAW_NAME_COLUMN, find_best_matches)


def _match_names(
    names: DataFrame,
    registry: DataFrame,
    name_column: Column | str = RAW_NAME_COLUMN,
    **options,
) -> DataFrame:
    catalog = registry.select("merchant_id", "canonical_name", "category")
    return match_catalog(
        names,
        name_column,
        catalog,
        "merchant_id",
        "canonical_name",
        unit="trigrams",
        **options,
    )


def _count_transactions_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per raw merchant name."""
    return (
        read_distinct_transactions(spark, data_dir)
        .groupBy(RAW_NAME_COLUMN)
        .agg(F.count("*").alias("transaction_count"))
    )


def _read_merchant_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_canonical")


def merchant_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each transaction's raw merchant name to the most similar registered merchant."""
    matched = with_best_merchant(
        read_distinct_transactions(spark, data_dir, "amount"),
        _read_merchant_registry(spark, data_dir),
    )
    return matched.withColumnRenamed("canonical_name", "matched_merchant")


def merchant_candidate_scores(
    spark: SparkSession, data_dir: str, min_score: float = MATCH_BANDS["review"]
) -> DataFrame:
    """Rank all registered merchants that score at least ``min_score`` for each distinct raw name."""
    names = _count_transactions_by_name(spark, data_dir)
    registry = _read_merchant_registry(spark, data_dir)
    return _match_names(names, registry, top=None, min_score=min_score).select(
        RAW_NAME_COLUMN,
        "merchant_id",
        "canonical_name",
        F.round("score", 3).alias("similarity_score"),
        col("match_no").alias("candidate_no"),
        "transaction_count",
    )


def merchant_match_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per match band: near-identical, strong, review, dissimilar or no name."""
    matched = _match_names(
        _count_transactions_by_name(spark, data_dir),
        _read_merchant_registry(spark, data_dir),
        keep_unmatched=True,
    )
    band = when(
        has_text(RAW_NAME_COLUMN), match_band(coalesce("score", lit(0.0)))
    ).otherwise("no_name")
    band_counts = matched.groupBy(band.alias("band")).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.count(RAW_NAME_COLUMN).alias("name_count"),
    )
    total = F.sum("transaction_count").over(Window.partitionBy())
    return band_counts.withColumn("pct_of_total", percent("transaction_count", total))


def unmatched_merchant_names(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the most frequent raw names without a strong match, to prioritise additions to the registry."""
    matched = _match_names(
        _count_transactions_by_name(spark, data_dir),
        _read_merchant_registry(spark, data_dir),
    )
    weak_matches = matched.filter(col("score") < MATCH_BANDS["strong"]).select(
        RAW_NAME_COLUMN,
        "transaction_count",
        col("canonical_name").alias("closest_merchant"),
        F.round("score", 3).alias("confidence"),
    )
    return get_top_rows(
        weak_matches, [desc("transaction_count"), RAW_NAME_COLUMN], count
    )


def validate_merchant_matches(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each transaction's best merchant match with a verdict, confidence and reason.

    Only matches in the review band are sent to the model.
    """
    review_condition = (
        f"score >= {MATCH_BANDS['review']}D AND score < {MATCH_BANDS['strong']}D"
    )
    question = "Is the text from a card terminal a name of the registered merchant? Give the reason in one sentence."

    def match_and_validate(names: DataFrame) -> DataFrame:
        matched = _match_names(names, _read_merchant_registry(spark, data_dir))
        options = {"question": question, "model": model, "doubtful": review_condition}
        validated = validate_matches(
            matched, RAW_NAME_COLUMN, "canonical_name", fins.MERCHANT_VERDICT, **options
        )
        return validated.select(
            RAW_NAME_COLUMN,
            "merchant_id",
            "canonical_name",
            "confidence",
            "match_confirmed",
            "reason",
        )

    return apply_to_distinct_values(
        read_distinct_transactions(spark, data_dir),
        RAW_NAME_COLUMN,
        match_and_validate,
        "inner",
    ).drop(RAW_NAME_COLUMN)


def match_merchants_by_embedding(
    spark: SparkSession,
    data_dir: str,
    embedder: str = "abbreviations",
    approximate: bool = False,
) -> DataFrame:
    """Match each transaction to a merchant by name embedding similarity, after stripping card terminal noise.

    The default embedder handles dropped vowels, concatenated words and accents; register a trained
    model to match paraphrases too. The nearest-neighbour search is exact unless ``approximate`` is set.
    """
    transactions = read_distinct_transactions(spark, data_dir)
    registry = _read_merchant_registry(spark, data_dir)

    def find_nearest_merchants(names: DataFrame) -> DataFrame:
        cleaned_name = coalesce(
            text_or_null(fins.MERCHANT_NAME.inlined(col(RAW_NAME_COLUMN))),
            RAW_NAME_COLUMN,
        )
        return _match_names(
            names, registry, cleaned_name, embedder=embedder, approximate=approximate
        )

    return apply_to_distinct_values(
        transactions, RAW_NAME_COLUMN, find_nearest_merchants
    ).select(
        *transactions.columns,
        "merchant_id",
        col("canonical_name").alias("matched_merchant"),
        "category",
        F.round("score", 3).alias("similarity"),
    )


def customer_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend by customer, currency and merchant category. Only strong matches are categorised."""
    transactions = read_distinct_transactions(
        spark, data_dir, "customer_id", "transaction_date", "currency", "amount"
    )
    matched = with_best_merchant(
        transactions, _read_merchant_registry(spark, data_dir), MATCH_BANDS["strong"]
    )
    decimal_amount = finite_or_null("amount").try_cast("decimal(28,2)")
    return matched.groupBy(
        "customer_id",
        calendar_month("transaction_date").alias("spend_month"),
        when(isnull("merchant_id"), "unmatched")
        .otherwise(col("category"))
        .alias("category"),
        upper("currency").alias("currency"),
    ).agg(
        F.count("*").alias("transaction_count"),
        coalesce(F.sum(decimal_amount), lit(0))
        .try_cast("decimal(28,2)")
        .alias("net_amount"),
    )


def merchant_match_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly match quality, using sketches to estimate distinct raw names and confidence percentiles."""
    transactions = read_distinct_transactions(spark, data_dir, "transaction_date")
    matched = with_best_merchant(transactions, _read_merchant_registry(spark, data_dir))
    # Hash the names first because the HLL sketch ignores empty strings.
    name_sketch = hll_sketch_agg(
        when(isnotnull(RAW_NAME_COLUMN), xxhash64(RAW_NAME_COLUMN)), 14
    )
    monthly_stats = matched.groupBy(
        calendar_month("transaction_date").alias("match_month")
    ).agg(
        F.count("*").alias("transaction_count"),
        hll_sketch_estimate(name_sketch).alias("distinct_names"),
        percentile_approx("confidence", [0.1, 0.5], 1000).alias("percentiles"),
    )
    percentiles = {
        "confidence_p10": get("percentiles", 0),
        "confidence_p50": get("percentiles", 1),
    }
    return monthly_stats.withColumns(percentiles).drop("percentiles")

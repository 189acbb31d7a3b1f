"""Reports on enriched tables. Each aggregates first, so window functions process one row per label."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from siftline.functions.text import map_values_with_default
from siftline.functions.values import percent


def label_distribution(
    df: DataFrame, label_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each label's ``count`` within its group, the group's ``total``, and ``pct`` rounded to 1 decimal."""
    counts_df = df.groupBy(*group_by, label_col).count()
    totals_df = counts_df.withColumn(
        "total", F.sum("count").over(Window.partitionBy(*group_by))
    )
    return totals_df.withColumn("pct", F.round(percent("count", "total"), 1))


def confusion_matrix(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return the distribution of predictions for each true label, excluding rows with a null true label."""
    return label_distribution(
        df.filter(isnotnull(label_col)), prediction_col, [label_col]
    )


def label_agreement(
    matrix_df: DataFrame,
    label_col: str,
    prediction_col: str,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the agreement rate from a confusion matrix, per true label and overall (the null label row).

    ``mapping`` maps true labels to prediction labels; unmapped labels always count as disagreements.
    """
    expected = (
        col(label_col)
        if mapping is None
        else map_values_with_default(label_col, mapping)
    )
    agreement_df = matrix_df.withColumn(
        "agreeing", when(expected == col(prediction_col), col("count")).otherwise(0)
    )
    rollup_df = (
        agreement_df.withColumn(label_col, explode(array(label_col, lit(None))))
        .groupBy(label_col, prediction_col)
        .agg(F.sum("count").alias("count"), F.sum("agreeing").alias("agreeing"))
    )
    return rollup_df.groupBy(label_col).agg(
        F.sum("count").alias("count"),
        F.sum("agreeing").alias("agreeing"),
        F.round(percent(F.sum("agreeing"), F.sum("count")), 1).alias("agreement_pct"),
        min_by(prediction_col, struct(negative("count"), prediction_col)).alias(
            "top_prediction"
        ),
    )


def field_coverage(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the non-null values of each field. Rows where every field is null do not count as extractions."""
    non_null_counts = [
        struct(lit(name).alias("field_name"), count(name).alias("filled_rows"))
        for name in fields
    ]
    totals_df = df.agg(
        count("*").alias("total_rows"),
        count_if(array_max(array(*map(isnotnull, fields)))).alias(
            "rows_with_extraction"
        ),
        array(*non_null_counts).alias("fields"),
    )
    return totals_df.select(
        "total_rows", "rows_with_extraction", inline("fields")
    ).select(
        "field_name",
        "total_rows",
        "rows_with_extraction",
        "filled_rows",
        percent("filled_rows", "total_rows").alias("filled_pct"),
    )

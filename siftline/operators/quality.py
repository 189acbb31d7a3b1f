"""Named data quality rules that accept or quarantine rows, with metrics for batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from siftline.functions.fields import validate_names
from siftline.functions.text import string_array
from siftline.functions.values import percent

ACCEPTED, QUARANTINED = "accepted", "quarantined"


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that rows should satisfy; null counts as a failure. Only "drop" rules quarantine rows.

    Rows that do not match the SQL condition ``scope`` neither pass nor fail.
    """

    name: str
    condition: str
    on_failure: Literal["keep", "drop"] = "keep"
    scope: str = "true"

    def __post_init__(self) -> None:
        if self.on_failure not in ("keep", "drop"):
            raise ValueError(f"rule {self.name!r}: on_failure must be 'keep' or 'drop'")

    def passed(self) -> Column:
        return expr(f"({self.scope}) AND ({self.condition}) IS TRUE")

    def failed(self) -> Column:
        return expr(f"({self.scope}) AND ({self.condition}) IS NOT TRUE")


def apply_expectations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Add ``failed_rules`` (sorted by name) and ``outcome`` (accepted or quarantined) columns."""
    validate_names([rule.name for rule in rules], "rule names")
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    failed_rules = array_remove(
        array(*(when(rule.failed(), rule.name).otherwise("") for rule in sorted_rules)),
        "",
    )
    drop_rules = string_array(rule.name for rule in rules if rule.on_failure == "drop")
    outcome = when(arrays_overlap("failed_rules", drop_rules), QUARANTINED).otherwise(
        ACCEPTED
    )
    return df.withColumn("failed_rules", failed_rules).withColumn("outcome", outcome)


def observe_rules(
    df: DataFrame,
    rules: Sequence[Expectation],
    pass_observation: Observation,
    fail_observation: Observation,
) -> DataFrame:
    """Attach observations that count each rule's passes and failures, leaving the rows unchanged."""
    observed_df = df.observe(
        pass_observation, *(count_if(rule.passed()).alias(rule.name) for rule in rules)
    )
    return observed_df.observe(
        fail_observation, *(count_if(rule.failed()).alias(rule.name) for rule in rules)
    )


def count_expectation_results(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Compute (rule_name, on_failure, passed, failed, pass_pct) per rule in one scan, including zero counts."""
    rule_counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.on_failure).alias("on_failure"),
            count_if(rule.passed()).alias("passed"),
            count_if(rule.failed()).alias("failed"),
        )
        for rule in rules
    ]
    report_df = df.agg(array(*rule_counts).alias("tallies")).select(inline("tallies"))
    return report_df.withColumn("pass_pct", percent("passed", expr("passed + failed")))

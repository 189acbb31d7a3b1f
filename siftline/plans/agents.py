"""First-call resolution metrics for call-centre agents, based on repeat calls from customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    struct,
)

from siftline.functions.fields import select_fields
from siftline.functions.values import parse_date, percent
from siftline.operators.checkpoints import materialise
from siftline.operators.enrich import enrich
from siftline.presets import telco
from siftline.sources.tables import scan_table


def first_call_resolution(
    spark: SparkSession, data_dir: str, within_days: int = 7, model: str | None = None
) -> DataFrame:
    """Compute each agent's mean handle time and first-call resolution rate.

    Issue and outcome are extracted from the transcript, never from the agent's own tags. Calls are
    deduplicated, and those without a customer ID or a valid date are excluded.
    """
    calls_df = scan_table(spark, data_dir, "customer_calls").withColumn(
        "day", parse_date("call_date")
    )
    fields = select_fields(telco.CALL_DETAILS, "issue_type", "resolution_achieved")
    enriched_df = enrich(
        calls_df.dropna(subset=["customer_id", "day"]),
        "transcript",
        fields,
        model=model,
    )
    call_cols = (
        "call_id",
        "customer_id",
        "agent_id",
        "day",
        "duration_seconds",
        "issue_type",
        "resolution_achieved",
    )
    return agent_resolution(enriched_df.select(*call_cols).distinct(), within_days)


def agent_resolution(calls_df: DataFrame, within_days: int = 7) -> DataFrame:
    """Aggregate calls with a ``day``, issue and outcome into one row per ``agent_id``, including null.

    Calls are ordered by day, then by ID. Each is compared with the same customer's calls at most
    ``within_days`` away, regardless of agent. Within that window, a call counts as ``called_back`` if any
    later call exists. A first call has a non-null issue and no earlier call about that issue. It counts
    as resolved if ``resolution_achieved`` is true and there is no later call about that issue.

    Only the earliest call of a day can be a first call, and only the latest can have no repeat call.
    Calls are therefore aggregated by day before sorting, which limits even skewed keys to one row per day.
    """
    if within_days < 0:
        raise ValueError("within_days must not be negative")
    calls_df = materialise(calls_df)
    handle_time_expr = (
        "if(duration_seconds > 0, duration_seconds, NULL) AS handle_seconds"
    )
    handle_times_df = calls_df.selectExpr(
        "agent_id", "true AS is_call", handle_time_expr
    )

    daily_calls_df = _aggregate_calls_by_day(
        calls_df, ["customer_id"], F.max(struct("call_id", "agent_id")), within_days
    )
    last_calls_df = daily_calls_df.filter("NOT close_after").selectExpr(
        "call.agent_id", "true AS is_last"
    )

    earliest_call = F.min(struct("call_id", "agent_id", "resolution_achieved"))
    daily_issues_df = _aggregate_calls_by_day(
        calls_df.dropna(subset="issue_type"),
        ["customer_id", "issue_type"],
        earliest_call,
        within_days,
    )
    first_calls_df = daily_issues_df.filter("NOT close_before").selectExpr(
        "call.agent_id",
        "true AS is_first",
        "call.resolution_achieved AND calls = 1 AND NOT close_after AS is_resolved",
    )

    call_flags_df = handle_times_df.unionByName(
        last_calls_df, allowMissingColumns=True
    ).unionByName(first_calls_df, allowMissingColumns=True)
    report_df = call_flags_df.groupBy("agent_id").agg(
        count_if("is_call").alias("call_count"),
        avg("handle_seconds").alias("mean_handle_seconds"),
        (count_if("is_call") - count_if("is_last")).alias("called_back"),
        count_if("is_first").alias("first_calls"),
        count_if("is_resolved").alias("resolved_first_calls"),
    )
    return report_df.withColumn(
        "resolution_pct", percent("resolved_first_calls", "first_calls")
    )


def _aggregate_calls_by_day(
    calls_df: DataFrame, keys: list[str], call_agg: Column, within_days: int
) -> DataFrame:
    """Return the number of ``calls`` and the ``call`` selected by ``call_agg`` for each key and day.

    ``close_before`` and ``close_after`` flag whether the previous or next call day is at most ``within_days`` away.
    """
    daily_df = calls_df.groupBy(*keys, "day").agg(
        count("*").alias("calls"), call_agg.alias("call")
    )
    day_window = Window.partitionBy(*keys).orderBy("day")

    def is_within_range(other_day: Column) -> Column:
        return coalesce(
            F.abs(datediff("day", other_day.over(day_window))) <= within_days,
            lit(False),
        )

    return daily_df.withColumns(
        {
            "close_before": is_within_range(lag("day")),
            "close_after": is_within_range(lead("day")),
        }
    )

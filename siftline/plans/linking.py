"""Jobs that join fields extracted from text to related tables.

Each side is first aggregated to one row per join key, so a very large batch or a very active customer
causes neither join fan-out nor task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    upper,
    when,
)

from siftline.functions.fields import Field
from siftline.functions.text import has_text, strip
from siftline.functions.values import finite_or_null, parse_iso_date
from siftline.operators.checkpoints import materialise, measure, materialise_and_measure
from siftline.operators.enrich import enrich
from siftline.operators.joins import lookup_join
from siftline.operators.matching import match_catalog
from siftline.operators.ordering import get_latest_per_key, add_row_numbers
from siftline.plans.labelling import with_moderation_label
from siftline.presets import gaming, mfg, telco
from siftline.sources.tables import read_table, scan_table, scan_distinct
from siftline.streaming.gold import (
    ban_appeals_to_gold,
    inspection_reports_to_gold,
    surveys_to_gold,
)


def _read_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "components").withColumn(
        "batch_id", upper(strip("batch_id"))
    )


def _read_findings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated maintenance logs with the batch ID extracted from their notes."""
    logs = enrich(
        scan_table(spark, data_dir, "maintenance_logs"),
        "technician_notes",
        [Field("batch_id", mfg.BATCH_ID)],
    )
    return logs.select("log_id", "batch_id", *columns).distinct()


def link_findings_to_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each maintenance log to the component count and suppliers of the batch its notes reference."""
    component_counts = (
        _read_components(spark, data_dir).groupBy("batch_id", "supplier").count()
    )
    batches = component_counts.groupBy("batch_id").agg(
        F.sum("count").alias("components"),
        array_join(sort_array(collect_list("supplier")), "; ").alias("names"),
        count("supplier").alias("name_count"),
    )
    return lookup_join(
        _read_findings(spark, data_dir),
        materialise_and_measure(batches),
        "batch_id",
        "left",
    ).selectExpr(
        "log_id",
        "batch_id",
        """CASE WHEN batch_id IS NULL THEN 'no_batch' WHEN components IS NULL THEN 'unknown_batch'
           ELSE 'linked' END AS link_status""",
        "coalesce(components, 0) AS component_count",
        "if(name_count > 0, names, NULL) AS suppliers",
    )


def supplier_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures and downtime per supplier, using the batches referenced in maintenance notes."""
    valid_downtime = when(col("downtime_hours") >= 0, finite_or_null("downtime_hours"))
    findings = _read_findings(spark, data_dir, "downtime_hours").groupBy("batch_id")
    findings = findings.agg(
        count("*").alias("findings"), F.sum(valid_downtime).alias("downtime")
    )
    component_counts = (
        _read_components(spark, data_dir)
        .filter(isnotnull("supplier"))
        .groupBy("batch_id", "supplier")
        .count()
    )
    totals = (
        lookup_join(
            component_counts, materialise_and_measure(findings), "batch_id", "left"
        )
        .groupBy("supplier")
        .agg(
            F.sum("count").alias("component_count"),
            coalesce(F.sum("findings"), lit(0)).alias("finding_count"),
            count("findings").alias("batches_affected"),
            coalesce(F.sum("downtime"), lit(0.0)).alias("downtime_hours"),
        )
    )
    return totals.withColumn(
        "findings_per_component", expr("finding_count / component_count")
    )


def trace_critical_batches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the installed components whose batch appears in a critical inspection report."""
    critical_reports = inspection_reports_to_gold(spark, data_dir, target).filter(
        "severity = 'critical'"
    )
    batches = critical_reports.groupBy(col("component_batch_id").alias("batch_id")).agg(
        count("*").alias("critical_reports"),
        F.sum("downtime_hours").alias("downtime_hours"),
        F.max("file_modified_at").alias("last_reported_at"),
    )
    affected_components = lookup_join(
        _read_components(spark, data_dir), materialise_and_measure(batches), "batch_id"
    )
    return affected_components.select(
        "component_id", "batch_id", "part_number", "supplier", *batches.columns[1:]
    )


def player_review_queue(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Rank players with pending reports by severe chat message count, then by distinct reporter count."""
    pending = read_table(spark, data_dir, "player_reports").filter(
        "status = 'pending_review'"
    )
    pending = pending.selectExpr(
        "report_id",
        "reported_player_id AS player_id",
        "reporting_player_id AS reporter",
    )
    counts_by_reporter = (
        pending.filter(isnotnull("player_id"))
        .distinct()
        .groupBy("player_id", "reporter")
        .count()
    )
    reported_players = counts_by_reporter.groupBy("player_id").agg(
        F.sum("count").alias("pending_reports"),
        expr("count_if(reporter != player_id) AS reporter_count"),
    )
    queue = _with_chat_counts(reported_players, data_dir, model)
    return add_row_numbers(
        queue, [desc("severe_messages"), desc("reporter_count"), "player_id"]
    )


def appeal_case_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return each player's latest appeal with their counts of upheld reports and severe chat messages."""
    appeals = ban_appeals_to_gold(spark, data_dir, target, model).filter(
        isnotnull("player_id")
    )
    latest_appeals = get_latest_per_key(
        appeals, ["player_id"], ["file_modified_at", "filename"]
    )
    upheld_reports = read_table(spark, data_dir, "player_reports").filter(
        "status = 'actioned'"
    )
    upheld_reports = upheld_reports.groupBy(
        col("reported_player_id").alias("player_id")
    )
    upheld_reports = upheld_reports.agg(
        count_distinct("report_id").alias("upheld_reports")
    )
    cases = latest_appeals.select(
        "player_id", "filename", "ban_reason", "decision_label"
    ).join(upheld_reports, "player_id", "left")
    return _with_chat_counts(cases.fillna(0, ["upheld_reports"]), data_dir, model)


def _with_chat_counts(
    players: DataFrame, data_dir: str, model: str | None
) -> DataFrame:
    """Add ``message_count`` and ``severe_messages`` per player. Only messages from ``players`` are classified."""
    player_lookup = materialise_and_measure(players)
    chat = scan_distinct(
        players.sparkSession, data_dir, "chat_logs", "player_id", "message_text"
    )
    chat = lookup_join(chat, player_lookup.select("player_id"), "player_id")
    is_severe = col("moderation_label").isin(*gaming.SEVERE_LABELS).alias("severe")
    messages = with_moderation_label(chat, "message_text", model=model).select(
        "player_id", is_severe
    )
    chat_counts = messages.groupBy("player_id")
    chat_counts = chat_counts.agg(
        count("*").alias("message_count"), count_if("severe").alias("severe_messages")
    )
    return player_lookup.rows.join(chat_counts, "player_id", "left").fillna(
        0, ["message_count", "severe_messages"]
    )


def churn_watchlist(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return NPS detractors, based on their latest survey, with call counts and a playbook for their last call."""
    surveys = (
        surveys_to_gold(spark, data_dir, target)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
    )
    latest_score = max_by("nps_score", struct("file_modified_at", "filename")).alias(
        "nps_score"
    )
    customers = surveys.agg(latest_score, count("*").alias("survey_count"))
    detractors = customers.filter(col("nps_score") <= telco.DETRACTOR_MAX_SCORE)

    calls = read_table(spark, data_dir, "customer_calls")
    call_date = when(has_text("transcript"), parse_iso_date("call_date")).alias("day")
    call_history = (
        calls.select("call_id", "customer_id", "resolved", call_date)
        .distinct()
        .groupBy("customer_id")
        .agg(
            count("*").alias("call_count"),
            expr("count_if(NOT resolved) AS unresolved_calls"),
            expr(
                "max_by(call_id, struct(day, call_id)) FILTER (WHERE day IS NOT NULL) AS last_call_id"
            ),
        )
    )
    watchlist = materialise(
        detractors.join(call_history, "customer_id", "left").fillna(
            0, ["call_count", "unresolved_calls"]
        )
    )

    # Fetch and match only the last call transcript of each customer on the watchlist.
    transcripts = calls.selectExpr("call_id AS last_call_id", "transcript").distinct()
    last_call_lookup = measure(watchlist.select("customer_id", "last_call_id").dropna())
    last_calls = lookup_join(transcripts, last_call_lookup, "last_call_id")
    playbooks = read_table(spark, data_dir, "resolution_playbooks").select(
        "playbook_id", "steps"
    )
    playbook_matches = match_catalog(
        last_calls, "transcript", playbooks, "playbook_id", "steps", unit="words"
    )
    return watchlist.join(
        playbook_matches.select("customer_id", "playbook_id"), "customer_id", "left"
    )

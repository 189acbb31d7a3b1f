"""Route records to the best-matching playbook, profile, policy or failure definition and validate each match.

Matching uses word overlap, or semantic similarity if an ``embedder`` is given. ``model`` names the validation model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from siftline.operators.enrich import enrich
from siftline.operators.matching import match_catalog, score_pairs
from siftline.operators.verdicts import validate_matches
from siftline.plans.inputs import read_current_prospects
from siftline.presets import dnb, gaming, mfg, telco
from siftline.sources.tables import (
    create_inline_table,
    read_table,
    scan_table,
    scan_distinct,
)

Definitions = Sequence[tuple[str, str]]


def call_playbook_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every resolution playbook for each call."""
    calls = scan_distinct(spark, data_dir, "customer_calls", "transcript")
    playbooks = read_table(spark, data_dir, "resolution_playbooks").select(
        "playbook_id", "title", "steps"
    )
    scored = score_pairs(
        calls,
        "transcript",
        playbooks,
        "playbook_id",
        "steps",
        unit="words",
        keep_catalog_text=False,
    )
    return scored.selectExpr(
        "call_id",
        "playbook_id",
        "title",
        "round(score, 3) AS relevance_score",
        "match_no AS playbook_no",
    )


def route_calls_to_playbooks(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    embedder: str | None = None,
) -> DataFrame:
    """Match each call to the closest playbook and validate its relevance."""
    calls = scan_table(spark, data_dir, "customer_calls").selectExpr(
        "call_id", "issue_type AS actual_issue", "transcript"
    )
    playbooks = read_table(spark, data_dir, "resolution_playbooks")
    playbooks = playbooks.selectExpr("playbook_id", "title AS playbook_title", "steps")
    playbooks = enrich(playbooks, "steps", [telco.PLAYBOOK_TOPIC])
    matched = match_catalog(
        calls,
        "transcript",
        playbooks,
        "playbook_id",
        "steps",
        unit="words",
        embedder=embedder,
    )
    question = "Do the playbook's steps deal with the caller's problem? If not, suggest what would."
    validated = validate_matches(
        matched,
        "transcript",
        "steps",
        telco.PLAYBOOK_VERDICT_FIELDS,
        question=question,
        model=model,
    )
    return validated.select(
        "call_id",
        "actual_issue",
        "playbook_id",
        "playbook_title",
        F.round("score", 3).alias("relevance_score"),
        *(field.name for field in telco.PLAYBOOK_VERDICT_FIELDS),
    ).distinct()


def match_prospects_to_profiles(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    embedder: str | None = None,
) -> DataFrame:
    """Match each prospect to the closest ideal customer profile, validate the fit and suggest an email angle."""
    prospects = read_current_prospects(
        spark, data_dir, "company_name", "funding_stage", "description"
    )
    profiles = read_table(spark, data_dir, "icp_profiles")
    profiles = profiles.selectExpr(
        "icp_id", "name AS icp_name", "description AS icp_description"
    )
    matched = match_catalog(
        prospects,
        "description",
        profiles,
        "icp_id",
        "icp_description",
        unit="words",
        embedder=embedder,
    )
    question = "Does the company fit the customer profile? Say why, and suggest an angle for a first email."
    validated = validate_matches(
        matched,
        "description",
        "icp_description",
        dnb.PROFILE_VERDICT,
        question=question,
        model=model,
    )
    return validated.select(
        "prospect_id",
        "company_name",
        "funding_stage",
        "icp_id",
        "icp_name",
        F.round("score", 3).alias("icp_fit_score"),
        *(field.name for field in dnb.PROFILE_VERDICT),
    )


def match_reports_to_policies(
    spark: SparkSession,
    data_dir: str,
    policies: Definitions = gaming.POLICIES,
    model: str | None = None,
    embedder: str | None = None,
) -> DataFrame:
    """Match each conduct report to the closest (policy_id, text) pair and check whether the policy was violated."""
    reports = scan_table(spark, data_dir, "player_reports").select(
        "report_id", "incident_type", "description"
    )
    catalog = create_inline_table(
        spark, policies, "policy_id STRING, policy_text STRING"
    )
    matched = match_catalog(
        reports,
        "description",
        catalog,
        "policy_id",
        "policy_text",
        unit="words",
        embedder=embedder,
    )
    question = "Does the reported conduct break the policy? Recommend what to do."
    validated = validate_matches(
        matched,
        "description",
        "policy_text",
        gaming.POLICY_VERDICT,
        question=question,
        model=model,
    )
    return validated.select(
        "report_id",
        "incident_type",
        "policy_id",
        F.round("score", 3).alias("match_confidence"),
        *(field.name for field in gaming.POLICY_VERDICT),
    ).distinct()


def match_notes_to_failure_modes(
    spark: SparkSession,
    data_dir: str,
    definitions: Definitions = mfg.FAILURE_DEFINITIONS,
    model: str | None = None,
    embedder: str | None = None,
) -> DataFrame:
    """Match each technician note to the closest (mode, text) definition and validate the match."""
    logs = scan_table(spark, data_dir, "maintenance_logs")
    logs = logs.selectExpr(
        "log_id", "failure_mode AS reported_mode", "technician_notes"
    )
    catalog = create_inline_table(
        spark, definitions, "matched_mode STRING, definition STRING"
    )
    matched = match_catalog(
        logs,
        "technician_notes",
        catalog,
        "matched_mode",
        "definition",
        unit="words",
        embedder=embedder,
    )
    verdict_fields = mfg.build_failure_verdict_fields(definitions)
    question = "Does the note describe the defined failure? Name the failure mode that it does describe."
    validated = validate_matches(
        matched,
        "technician_notes",
        "definition",
        verdict_fields,
        question=question,
        model=model,
    )
    # A model may contradict itself, so match_correct takes precedence over actual_failure_mode.
    alternative_mode = coalesce(
        nullif("actual_failure_mode", "matched_mode"), lit(mfg.FAILURE_MODES.default)
    )
    actual_mode = when(col("match_correct"), col("matched_mode")).otherwise(
        alternative_mode
    )
    return (
        validated.withColumn("actual_failure_mode", actual_mode)
        .select(
            "log_id",
            "reported_mode",
            "matched_mode",
            F.round("score", 3).alias("match_score"),
            *(field.name for field in verdict_fields),
        )
        .distinct()
    )

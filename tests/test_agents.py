"""Test the agent report against a naive pairing of calls. The calls built here are synthetic."""

from __future__ import annotations

import random

import pytest

from siftline.plans.agents import first_call_resolution
from siftline.plans.agents_sql import FIRST_CALL_RESOLUTION
from siftline.plans.extraction import extract_call_details
from tests.support import assert_matches_sql, assert_same_rows, open_tables

RESOLVED_BILLING_CALL = "Customer: My bill is wrong.\nAgent: I have refunded it."
UNRESOLVED_BILLING_CALL = "Customer: My bill is wrong.\nAgent: I raised a ticket."
RESOLVED_ROUTER_CALL = "Customer: The router is dead.\nAgent: It is fixed."


def add_calls(tables, *calls: tuple) -> str:
    columns = (
        "call_id",
        "customer_id",
        "call_date",
        "agent_id",
        "duration_seconds",
        "transcript",
    )
    return tables.add("customer_calls", [dict(zip(columns, call)) for call in calls])


def assert_report_matches_sql(spark, source_dir: str) -> None:
    connection = open_tables(source_dir)
    connection.register(
        "call_details", extract_call_details(spark, source_dir).toArrow()
    )
    assert_matches_sql(
        first_call_resolution(spark, source_dir), connection, FIRST_CALL_RESOLUTION
    )


def test_report_matches_reference_sql(spark, any_dir):
    assert_report_matches_sql(spark, any_dir)


def test_report_matches_reference_sql_for_high_volume_callers(spark, tables):
    choice = random.Random(5).choice
    dates = [f"2025-03-{day:02}" for day in (1, 8, 16, 17, 25)] + [
        "03/31/2025",
        "2025-02-30",
        "2025-3-1",
        None,
    ]
    customers = [*["busy"] * 40, *map(str, range(80)), None]
    transcripts = (
        RESOLVED_BILLING_CALL,
        UNRESOLVED_BILLING_CALL,
        RESOLVED_ROUTER_CALL,
        "?",
        None,
    )
    calls = [
        (
            str(call_id),
            choice(customers),
            choice(dates),
            choice(["a", "b", None]),
            choice([-1, 0, 60, 95, None]),
            choice(transcripts),
        )
        for call_id in range(600)
    ]
    assert_report_matches_sql(spark, add_calls(tables, *calls, *calls[:50]))


def test_repeat_call_within_seven_days_counts_regardless_of_agent(spark, tables):
    source_dir = add_calls(
        tables,
        ("1", "x", "2025-01-01", "a", 100, RESOLVED_BILLING_CALL),
        ("2", "x", "01/08/2025", "b", 0, RESOLVED_BILLING_CALL),
        ("3", "x", "2025-01-16", None, 30, RESOLVED_BILLING_CALL),
        ("4", "x", "2025-01-16", "a", 50, RESOLVED_ROUTER_CALL),
    )
    expected = [
        ("a", 2, 75.0, 1, 2, 1, 50.0),
        ("b", 1, None, 0, 0, 0, None),
        (None, 1, 30.0, 1, 1, 1, 100.0),
    ]
    assert_same_rows(first_call_resolution(spark, source_dir), expected)
    with pytest.raises(ValueError, match="within_days"):
        first_call_resolution(spark, source_dir, within_days=-1)

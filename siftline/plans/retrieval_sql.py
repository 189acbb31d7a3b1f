"""Plain SQL equivalents of the keyword search jobs."""

from siftline.plans.plain_sql import score_sort_key, score, words
from siftline.plans.retrieval import NOTES_QUERY


def _top_five_hits_sql(table: str, key: str, text: str, query: str) -> str:
    return f"""(
    SELECT row_number() OVER (ORDER BY {score_sort_key("asked", "held")} DESC, {key})::INT AS hit_no,
           {score("asked", "held")} AS score, *
    FROM (SELECT *, {words(text)} AS held, {words(repr(query))} AS asked FROM (SELECT DISTINCT * FROM {table}))
    WHERE score > 0
    QUALIFY hit_no <= 5)"""


CLOSEST_MAINTENANCE_NOTES = f"""
SELECT hit_no, log_id, score, line_id, component_id, downtime_hours, technician_notes
FROM {_top_five_hits_sql("maintenance_logs", "log_id", "technician_notes", NOTES_QUERY)}"""

CLOSEST_CALLS_AND_REPORTS = f"""
SELECT 'calls' AS index_name, hit_no, call_id AS record_id, score, transcript AS record_text
FROM {_top_five_hits_sql("customer_calls", "call_id", "transcript", "roaming fee while abroad")}
UNION ALL
SELECT 'reports', hit_no, report_id, score, description
FROM {_top_five_hits_sql("player_reports", "report_id", "description", "aim script cheat replay")}"""

"""Plain SQL equivalent of the playbook scoring job."""

from siftline.plans.plain_sql import score_sort_key, round_half_up, score, words

CALL_PLAYBOOK_SCORES = f"""
WITH pairs AS (
    SELECT call_id, playbook_id, title, said IS NULL OR advised IS NULL AS is_missing,
           {score("said", "advised")} AS score, {score_sort_key("said", "advised")} AS merit
    FROM (SELECT call_id, {words("any_value(transcript)")} AS said FROM customer_calls GROUP BY call_id),
         (SELECT *, {words("steps")} AS advised FROM resolution_playbooks)
)
SELECT call_id, playbook_id, title, CASE WHEN NOT is_missing THEN {round_half_up("score")} END AS relevance_score,
       row_number() OVER (PARTITION BY call_id ORDER BY is_missing, merit DESC, playbook_id)::INT AS playbook_no
FROM pairs"""

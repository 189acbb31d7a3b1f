"""Reference SQL for the agent report. Expects each call's issue and outcome in the ``call_details`` table."""

FIRST_CALL_RESOLUTION = r"""
WITH calls AS (
    SELECT DISTINCT call_id, customer_id, stored.agent_id, duration_seconds,
           details.issue_type AS issue, resolution_achieved AS outcome,
           try_strptime(call_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE AS day
    FROM customer_calls stored JOIN call_details details USING (call_id)
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
      AND regexp_full_match(call_date, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
), judged AS (
    SELECT own.call_id, own.agent_id, own.duration_seconds, own.outcome,
           bool_or((other.day, other.call_id) > (own.day, own.call_id)) AS is_called_back,
           min((other.day, other.call_id)) FILTER (other.issue = own.issue) = (own.day, own.call_id) AS is_first,
           max((other.day, other.call_id)) FILTER (other.issue = own.issue) = (own.day, own.call_id) AS is_last
    FROM calls own JOIN calls other ON own.customer_id = other.customer_id AND abs(own.day - other.day) <= 7
    GROUP BY own.call_id, own.day, own.agent_id, own.duration_seconds, own.outcome
)
SELECT agent_id, count(*) AS call_count, avg(duration_seconds) FILTER (duration_seconds > 0) AS mean_handle_seconds,
       count(*) FILTER (is_called_back) AS called_back, count(*) FILTER (is_first) AS first_calls,
       count(*) FILTER (is_first AND is_last AND outcome) AS resolved_first_calls,
       100 * resolved_first_calls / nullif(first_calls, 0) AS resolution_pct
FROM judged
GROUP BY agent_id"""

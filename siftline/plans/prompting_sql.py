"""Reference SQL for the dry-run endpoint's response to each customer call prompt."""

DRY_RUN_PROMPTS = """
SELECT DISTINCT call_id,
       CASE WHEN prompt IS NULL THEN 'skipped' WHEN length(prompt) > 8000 THEN 'failed' ELSE 'ok' END AS status,
       CASE WHEN length(prompt) <= 8000 THEN sha256(prompt) END AS reply
FROM (SELECT call_id, 'Summarize the key details from this text: ' || transcript AS prompt FROM customer_calls)"""

"""Reference SQL for near-duplicate detection and clustering."""

from siftline.plans.plain_sql import CURRENT_PROSPECTS, trigrams, words

_SIMILAR_PAIRS_CTE = """
alike AS (
    SELECT a.id, b.id AS other, count(*) / sqrt(a.size * b.size) AS score
    FROM (SELECT id, len(tokens) AS size, unnest(tokens) AS token FROM items) a
    JOIN (SELECT id, len(tokens) AS size, unnest(tokens) AS token FROM items) b USING (token)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING score >= 0.9
)"""

DUPLICATE_PRODUCT_DESCRIPTIONS = f"""
WITH items AS (
    SELECT product_id AS id, {words("any_value(document_text)")} AS tokens FROM product_documents GROUP BY product_id
), {_SIMILAR_PAIRS_CTE}
SELECT id AS product_id, min(other) IS NULL AS is_kept, min(other) AS duplicate_of, min_by(score, other) AS similarity
FROM items LEFT JOIN (SELECT * FROM alike WHERE other < id) USING (id)
GROUP BY id"""

DUPLICATE_PROSPECT_CLUSTERS = rf"""
WITH RECURSIVE items AS (
    SELECT prospect_id AS id, {trigrams("company_name")} AS tokens,
           nullif(regexp_extract(lower(trim(website)), '^(?:https?://)?(?:www\.)?([^/]*)', 1), '') AS host
    FROM {CURRENT_PROSPECTS}
), {_SIMILAR_PAIRS_CTE}, links AS MATERIALIZED (
    SELECT id, other FROM alike UNION SELECT a.id, b.id FROM items a JOIN items b USING (host)
), reachable AS (
    SELECT id, id AS reached FROM items
    UNION
    SELECT reachable.id, other FROM reachable JOIN links ON links.id = reached
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id AS prospect_id, min(reached) AS cluster_id FROM reachable GROUP BY id)"""

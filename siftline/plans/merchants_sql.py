"""Reference SQL for the merchant jobs."""

from siftline.plans.plain_sql import has_text, round_half_up, trigrams

NAME_SCORES = f"""
WITH names AS (
    SELECT merchant_name_raw, {trigrams("merchant_name_raw")} AS grams, transaction_count
    FROM (SELECT merchant_name_raw, count(DISTINCT transaction_id) AS transaction_count
          FROM merchant_transactions GROUP BY ALL)
), merchants AS (
    SELECT *, {trigrams("canonical_name")} AS grams FROM merchant_canonical
), overlapping AS (
    SELECT merchant_name_raw, merchant_id, count(*) / sqrt(n.size * m.size) AS score, count(*) ** 2 / m.size AS merit
    FROM (SELECT merchant_name_raw, len(grams) AS size, unnest(grams) AS gram FROM names) n
    JOIN (SELECT merchant_id, len(grams) AS size, unnest(grams) AS gram FROM merchants) m USING (gram)
    GROUP BY merchant_name_raw, merchant_id, n.size, m.size
    UNION ALL
    SELECT merchant_name_raw, (SELECT min(merchant_id) FROM merchants), 0, 0
    FROM names WHERE {has_text("merchant_name_raw")}
), ranked AS (
    SELECT merchant_name_raw, merchant_id, canonical_name, category, score,
           row_number() OVER (PARTITION BY merchant_name_raw ORDER BY merit DESC, merchant_id) AS place
    FROM overlapping JOIN merchants USING (merchant_id)
), best AS (
    SELECT * FROM ranked WHERE place = 1
), matched AS (
    SELECT * FROM (SELECT DISTINCT * FROM merchant_transactions) LEFT JOIN best USING (merchant_name_raw)
)"""

MERCHANT_BEST_MATCH = f"""{NAME_SCORES}
SELECT transaction_id, merchant_name_raw, amount, merchant_id, canonical_name AS matched_merchant, category,
       {round_half_up("score")} AS confidence
FROM matched"""

MERCHANT_CANDIDATE_SCORES = f"""{NAME_SCORES}
SELECT merchant_name_raw, merchant_id, canonical_name, {round_half_up("score")} AS similarity_score,
       place::INT AS candidate_no, transaction_count
FROM ranked JOIN names USING (merchant_name_raw)
WHERE score >= 0.5"""

MERCHANT_MATCH_BANDS = f"""{NAME_SCORES}
SELECT *, 100 * transaction_count::DOUBLE / sum(transaction_count) OVER () AS pct_of_total
FROM (
    SELECT CASE WHEN score IS NULL THEN 'no_name' WHEN score >= 0.9 THEN 'near_identical'
                WHEN score >= 0.7 THEN 'strong' WHEN score >= 0.5 THEN 'review' ELSE 'dissimilar' END AS band,
           sum(transaction_count)::BIGINT AS transaction_count, count(merchant_name_raw) AS name_count
    FROM names LEFT JOIN best USING (merchant_name_raw)
    GROUP BY band
)"""

UNMATCHED_MERCHANT_NAMES = f"""{NAME_SCORES}
SELECT row_number() OVER (ORDER BY transaction_count DESC, merchant_name_raw) AS row_no, merchant_name_raw,
       transaction_count, canonical_name AS closest_merchant, {round_half_up("score")} AS confidence
FROM names JOIN best USING (merchant_name_raw)
WHERE score < 0.7
QUALIFY row_no <= 50"""

CUSTOMER_SPEND_BY_CATEGORY = rf"""{NAME_SCORES}
SELECT customer_id,
       CASE WHEN regexp_full_match(transaction_date, '\d{{4}}-\d\d-\d\d|\d\d/\d\d/\d{{4}}')
            THEN strftime(try_strptime(transaction_date, ['%Y-%m-%d', '%m/%d/%Y']), '%Y-%m') END AS spend_month,
       CASE WHEN score >= 0.7 THEN category ELSE 'unmatched' END AS category,
       upper(currency) AS currency,
       count(*) AS transaction_count,
       coalesce(sum(TRY_CAST(amount::VARCHAR AS DECIMAL(28, 2))), 0)::DECIMAL(28, 2) AS net_amount
FROM matched
GROUP BY 1, 2, 3, 4"""

"""Plain SQL equivalents of the streaming tables after all input has been processed."""

from siftline.plans.extraction_sql import PRODUCT_TERMS, PROSPECT_FACTS
from siftline.plans.merchants_sql import NAME_SCORES
from siftline.plans.plain_sql import round_half_up

STREAMED_MERCHANT_MATCHES = f"""{NAME_SCORES}
SELECT transaction_id, merchant_id, {round_half_up("score")} AS confidence
FROM merchant_transactions LEFT JOIN best USING (merchant_name_raw)"""

VALIDATED_PRODUCT_TERMS = f"""
SELECT product_id, apr_low, apr_high, min_income_usd, if(is_valid, 'accepted', 'quarantined') AS outcome,
       concat_ws(',', CASE WHEN product_name IS NULL THEN 'has_product_name' END,
                      CASE WHEN NOT is_valid THEN 'valid_apr' END) AS failed_rules
FROM (SELECT *, coalesce(apr_low > 0 AND apr_high >= apr_low, false) AS is_valid FROM ({PRODUCT_TERMS}))"""

CURRENT_PROSPECT_FACTS = f"""
SELECT prospect_id, created_at, company_name, employee_count, funding_stage FROM ({PROSPECT_FACTS})"""

"""Check that jobs expressible in SQL match their reference queries on sample tables and edge-case rows."""

from __future__ import annotations

import pytest

from siftline.plans import (
    extraction,
    extraction_sql,
    linking,
    linking_sql,
    merchants,
    merchants_sql,
)
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            merchants.merchant_best_match,
            merchants_sql.MERCHANT_BEST_MATCH,
            id="best_match",
        ),
        pytest.param(
            linking.link_findings_to_batches,
            linking_sql.FINDINGS_LINKED_TO_BATCHES,
            id="batch_links",
        ),
    ],
)
def test_jobs_match_sql_without_broadcast(
    spark, data_dir, sql, no_broadcast, job, statement
):
    assert_matches_sql(job(spark, data_dir), sql, statement)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            extraction.extract_product_terms,
            extraction_sql.PRODUCT_TERMS,
            id="products",
        ),
        pytest.param(
            extraction.extract_prospect_facts,
            extraction_sql.PROSPECT_FACTS,
            id="prospects",
        ),
        pytest.param(
            extraction.extract_maintenance_causes,
            extraction_sql.MAINTENANCE_FACTS,
            id="maintenance",
        ),
    ],
)
def test_extracted_fields_match_sql(spark, data_dir, sql, job, statement):
    extracted_df = job(spark, data_dir)
    common_cols = [
        name for name in extracted_df.columns if name in sql.sql(statement).columns
    ]
    assert_matches_sql(
        extracted_df.select(*common_cols),
        sql,
        f"SELECT {', '.join(common_cols)} FROM ({statement})",
    )

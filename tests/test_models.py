"""Tests for model inference, using fake endpoints that record each call in a directory."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from siftline.functions.fields import Field
from siftline.models.embedders import ModelEmbedder, register_embedder
from siftline.models.endpoints import Endpoint, register_endpoint
from siftline.operators.enrich import classify
from siftline.operators.prompts import query_model, store_replies
from siftline.plans import extraction, merchants, routing
from siftline.sources.store import TableStore
from tests.support import collect_by_key, values


@pytest.fixture
def fake_model(tmp_path):
    """Return a factory that registers the "fake" endpoint with a fixed response and returns a getter for its prompts."""
    call_log_dir = str(tmp_path)

    def register_fake(response: dict):
        def client(prompt, response_format):
            Path(call_log_dir, f"{uuid.uuid4().hex}.call").write_text(prompt)
            if "refuse" in prompt:
                raise ConnectionError("refused")
            return "no json here" if "ramble" in prompt else json.dumps(response)

        register_endpoint("fake", Endpoint(lambda: client, attempts=2, backoff=0))
        return lambda: sorted(
            path.read_text().rpartition("\n\n")[2]
            for path in Path(call_log_dir).glob("*.call")
        )

    return register_fake


def test_failed_calls_are_retried_up_to_max_attempts():
    calls = []

    def client(prompt, response_format):
        calls.append(prompt)
        if calls.count(prompt) < int(prompt):
            raise TimeoutError("busy")
        return "done"

    requests = [(prompt, None) for prompt in ("1", "3", "4", None, "1")]
    responses = Endpoint(lambda: client, attempts=3, backoff=0.001).answer(
        client, requests
    )
    assert [response.status for response in responses] == [
        "ok",
        "ok",
        "failed",
        "skipped",
        "ok",
    ]
    assert sorted(calls) == ["1", "3", "3", "3", "4", "4", "4"]
    assert responses[2].error == "TimeoutError: busy"


def test_classify_deduplicates_model_calls(spark, fake_model, either_way):
    get_prompts = fake_model({"mood": "calm"})
    texts = ["same"] * 200 + ["ramble", "refuse", None, "..."]
    df = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")
    labelled_df = classify(df, "text", {"mood": ["calm", "cross"]}, model="fake")
    assert labelled_df.filter("mood = 'calm'").count() == 200
    statuses = values(labelled_df, "mood", "model_status")[199:]
    assert statuses == [
        ("calm", "ok"),
        (None, "malformed"),
        (None, "failed"),
        (None, "skipped"),
        (None, "skipped"),
    ]
    assert get_prompts() == ["ramble", "refuse", "refuse", "same"]


def test_filtering_on_response_does_not_repeat_model_calls(spark, fake_model):
    get_prompts = fake_model({})
    spark.range(3).withColumn(
        "answer", query_model(col("id").cast("string"), "fake")
    ).filter("answer.status = 'ok'").collect()
    assert get_prompts() == ["0", "1", "2"]


def test_responses_are_validated_against_schema(spark, target):
    fields = [
        Field("kind", labels=("a", "b")),
        Field("n", type="bigint"),
        Field("x", type="double"),
    ]
    # Synthetic responses; most are intentionally invalid.
    cases = {
        ' {"kind": "a", "n": 3, "x": 2, "extra": [1]} ': ("ok", "a", 3, 2.0),
        '{"kind": null, "x": 1e-3}': ("ok", None, None, 0.001),
        '{"kind": "c", "n": 3}': ("off_list", None, 3, None),
        '{"kind": "c", "n": "3"}': ("wrong_type", None, None, None),
        '{"kind": 7, "n": 1}': ("wrong_type", None, 1, None),
        '{"kind": "b", "n": 1.5}': ("wrong_type", "b", None, None),
        '{"n": 99999999999999999999}': ("wrong_type", None, None, None),
        **dict.fromkeys(
            ['{"n": 1', '{"n": 1} thanks', "{}, {}", '[{"n": 1}]', "null", "", None],
            ("malformed", *[None] * 3),
        ),
    }
    store = TableStore(spark, target)
    responses_df = spark.createDataFrame(list(enumerate(cases)), "id INT, reply STRING")
    validated_df = store_replies(
        store, "replies", responses_df, "reply", fields
    ).select("id", "reply_status", "reply_fields.*")
    assert values(validated_df, "reply_status", "kind", "n", "x") == list(
        cases.values()
    )
    assert values(store.read("replies", parts=[1]), "reply") == list(cases)[2:]


def test_output_schema_matches_with_and_without_model(spark, tables, fake_model):
    fake_model(
        {
            "apr_low": 4,
            "product_type": "a yacht",
            "match_confirmed": True,
            "reason": "Same shop.",
        }
    )
    tables.add_texts(
        "product_documents", "document_text", ["Four percent a year", None]
    )
    terms_df = extraction.extract_product_terms(spark, tables.dir, model="fake")
    assert terms_df.dtypes == extraction.extract_product_terms(spark, tables.dir).dtypes
    assert values(terms_df, "apr_low", "product_type") == [(4.0, None), (None, None)]


@pytest.mark.parametrize(
    "opinion", [True, False, None], ids=["always yes", "always no", "no answer"]
)
def test_model_validates_only_distinct_ambiguous_matches(
    spark, tables, fake_model, opinion
):
    get_prompts = fake_model({"match_confirmed": opinion, "confidence": "dissimilar"})
    tables.add_texts(
        "merchant_transactions",
        "merchant_name_raw",
        ["ACME 12", *["ACME 123456"] * 2, "Other", None],
    )
    tables.add_texts("merchant_canonical", "canonical_name", ["Zenith", "Acme"])
    validated_df = merchants.validate_merchant_matches(spark, tables.dir, model="fake")
    ambiguous = [("review", opinion is not False)] * 2
    assert values(validated_df, "confidence", "match_confirmed") == [
        ("strong", True),
        *ambiguous,
        ("dissimilar", False),
    ]
    assert all(values(validated_df, "reason")) and get_prompts() == [
        "Record: ACME 123456\nCatalog entry: Acme"
    ]


def test_validation_result_is_complete_for_failed_or_inconsistent_responses(
    spark, tables, fake_model
):
    fake_model({"match_correct": True, "actual_failure_mode": "Gremlins"})
    tables.add_texts(
        "maintenance_logs",
        "technician_notes",
        ["nothing shared", "gear shaft", "belt ripped, refuse"],
    )
    validated_df = routing.match_notes_to_failure_modes(spark, tables.dir, model="fake")
    expected = [(False, "Unclassified"), (True, "Bearing Failure"), (True, "Belt Tear")]
    assert values(
        validated_df, "match_correct", "actual_failure_mode"
    ) == expected and all(values(validated_df, "confidence"))


def test_embedding_matches_are_identical_without_broadcast(
    spark, data_dir, request, monkeypatch
):
    broadcast_rows = collect_by_key(
        merchants.match_merchants_by_embedding(spark, data_dir)
    )
    approximate_rows = collect_by_key(
        merchants.match_merchants_by_embedding(spark, data_dir, approximate=True)
    )
    assert sum(
        approximate_rows[key] == row for key, row in broadcast_rows.items()
    ) > 0.9 * len(broadcast_rows)
    request.getfixturevalue("no_broadcast")
    monkeypatch.setattr("siftline.operators.neighbours._ENTRIES_PER_STEP", 500)
    assert (
        collect_by_key(merchants.match_merchants_by_embedding(spark, data_dir))
        == broadcast_rows
    )


def test_custom_embedder_matches_without_lexical_overlap(spark, tables, either_way):
    embeddings = {
        "Big Blue": [9, 1],
        "Computer Corp": [1, 0],
        "Corner Cafe": [0, 1],
        "espresso bar": [1, 5],
    }
    register_embedder(
        "meanings",
        ModelEmbedder(lambda: lambda texts: [embeddings[text] for text in texts]),
    )
    tables.add_texts(
        "merchant_transactions",
        "merchant_name_raw",
        ["Big Blue", "espresso bar", None, "**"],
    )
    tables.add_texts(
        "merchant_canonical", "canonical_name", ["Corner Cafe", None, "Computer Corp"]
    )
    matched_df = merchants.match_merchants_by_embedding(spark, tables.dir, "meanings")
    assert values(matched_df, "matched_merchant") == [
        "Computer Corp",
        "Corner Cafe",
        None,
        None,
    ]


def test_default_embedder_matches_abbreviations(spark, tables):
    raw_names = ["BRGHTWTR 0412", "NORDSTRANDCAFE", "SQ *BRGHTWTR", "42"]
    tables.add_texts("merchant_transactions", "merchant_name_raw", raw_names)
    tables.add_texts(
        "merchant_canonical",
        "canonical_name",
        ["Brightwater", "Bright Bakery", "Nordstrånd Café"],
    )
    matched_df = merchants.match_merchants_by_embedding(spark, tables.dir)
    assert values(matched_df, "matched_merchant")[:3] == [
        "Brightwater",
        "Nordstrånd Café",
        "Brightwater",
    ]


@pytest.mark.parametrize(
    "large_catalog", [False, True], ids=["small catalog", "large catalog"]
)
def test_routes_records_by_embedding_similarity(spark, tables, request, large_catalog):
    if large_catalog:
        request.getfixturevalue("no_broadcast")
    embeddings = {
        "unfair play": [1, 0],
        "used an aimbot": [4, 3],
        "rude words": [0, 1],
        "swore at me": [0, 2],
    }
    register_embedder(
        "conduct",
        ModelEmbedder(lambda: lambda texts: [embeddings[text] for text in texts]),
    )
    tables.add_texts(
        "player_reports",
        "description",
        ["used an aimbot", "swore at me", "swore at me", "?", None],
    )
    policies = [("cheating", "unfair play"), ("abuse", "rude words"), ("blank", "")]
    routed_df = routing.match_reports_to_policies(
        spark, tables.dir, policies, embedder="conduct"
    )
    assert values(routed_df, "policy_id", "match_confidence") == [
        ("cheating", 0.8),
        ("abuse", 1.0),
        ("abuse", 1.0),
    ]

"""Financial services presets for product descriptions, product sheets and card transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    get,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rint,
    startswith,
    try_element_at,
    when,
)

from siftline.functions.fields import Field
from siftline.functions.lexicon import (
    Lexicon,
    first_cue_verbatim,
    contains_any_cue,
    first_sentence_with_cue,
)
from siftline.functions.rules import (
    DOLLARS,
    NUMBER,
    PERCENT,
    RANGE_SEPARATOR,
    TEXT,
    Rule,
    capture_after_keyword,
    capture,
    derived_rule,
    form_field,
)
from siftline.functions.text import (
    MATCH_BANDS,
    normalise,
    similarity,
    squash,
    string_array,
    strip,
)
from siftline.functions.values import first_match, whole_number
from siftline.operators.quality import Expectation
from siftline.operators.verdicts import CONFIDENCE, SCORE
from siftline.presets.common import FIRST_BULLET, DocumentKind, lexicon_from_rule

# Product descriptions

_LOAN_TYPE_LEXICON = Lexicon(
    {
        "unsecured_loan": "unsecured, no collateral, without collateral, signature loan, personal loan",
        "secured_loan": "secured, collateral, backed by, mortgage, home equity",
    },
    default="unsecured_loan",
    pick="first",
).choose()

_CARD_TIER_LEXICON = Lexicon(
    {
        "secured_card": "secured, refundable deposit, security deposit",
        "premium_credit_card": "premium, top tier, metal, concierge, lounge, priority boarding, hotel upgrades",
    },
    default="standard_credit_card",
    pick="priority",
).choose()

_IS_CARD = contains_any_cue("credit card")


def _contains_phrase(phrase: str) -> Rule:
    """Build a rule that checks whether the text contains the exact phrase, ignoring case."""
    return capture(rf"\b({phrase})\b").then(isnotnull)


@derived_rule(
    _contains_phrase("line of credit"),
    _contains_phrase("credit card"),
    _LOAN_TYPE_LEXICON,
)
def _product_type(is_credit_line: Column, is_card: Column, loan_type: Column) -> Column:
    return (
        when(is_credit_line, "line_of_credit")
        .when(is_card, "credit_card")
        .otherwise(loan_type)
    )


def _extract_first_rate(text: Column) -> Column:
    return regexp_extract(text, f"({NUMBER})%", 1)


def _extract_last_rate(text: Column) -> Column:
    return try_element_at(regexp_extract_all(text, lit(f"({NUMBER})%")), lit(-1))


PRODUCT_TYPE = Field(
    "product_type",
    _product_type,
    labels=("secured_loan", "unsecured_loan", "credit_card", "line_of_credit"),
)

PRODUCT_ENTITIES = {
    "minimum_income": capture_after_keyword("income", DOLLARS),
    "maximum_amount": capture_after_keyword("maximum|max", DOLLARS),
    "apr_range": capture_after_keyword(
        "APR", f"{PERCENT}(?:{RANGE_SEPARATOR}{PERCENT})?"
    ),
    "loan_term": capture(
        rf"\b({NUMBER}(?:{RANGE_SEPARATOR}{NUMBER})? (?:months|years))\b"
    ),
}

PRODUCT_TERMS = (
    Field("apr_low", PRODUCT_ENTITIES["apr_range"].then(_extract_first_rate), "double"),
    Field("apr_high", PRODUCT_ENTITIES["apr_range"].then(_extract_last_rate), "double"),
    Field(
        "min_income_usd",
        PRODUCT_ENTITIES["minimum_income"].then(whole_number),
        "bigint",
    ),
    Field(
        "max_amount_usd",
        PRODUCT_ENTITIES["maximum_amount"].then(whole_number),
        "bigint",
    ),
    PRODUCT_TYPE,
    Field(
        "key_benefit",
        first_sentence_with_cue(
            "free, waived, gift, bonus, reward*, points, cashback, cash back, back at, cover, skip, "
            "choose your own, rate held, decision within, no fee*, no annual fee"
        ),
    ),
)

VALID_APR = Expectation("valid_apr", "apr_low > 0 AND apr_high >= apr_low", "drop")
HAS_PRODUCT_NAME = Expectation("has_product_name", "product_name IS NOT NULL")

# Product sheets

_SHEET_ENTITIES = {
    "product_name": form_field("Product Name"),
    "apr_range": form_field("APR"),
    "min_income": form_field("Minimum Income"),
    "max_amount": form_field("Maximum Amount"),
}
_SHEET_TYPE = form_field("Type")
_CATEGORIES = (
    "secured_loan",
    "unsecured_loan",
    "premium_credit_card",
    "standard_credit_card",
    "secured_card",
)


@derived_rule(_SHEET_TYPE, _IS_CARD, _CARD_TIER_LEXICON, _LOAN_TYPE_LEXICON)
def _product_category(
    stated_type: Column, is_card: Column, tier: Column, loan_type: Column
) -> Column:
    label = replace(normalise(stated_type), lit(" "), lit("_"))
    return (
        when(array_contains(string_array(_CATEGORIES), label), label)
        .when(is_card, tier)
        .otherwise(loan_type)
    )


_SHEET_CATEGORY = Field("product_category", _product_category, labels=_CATEGORIES)
_SHEET_NAME = Field("product_name", _SHEET_ENTITIES["product_name"])
_SHEET_TERMS = (
    Field("apr_low", _SHEET_ENTITIES["apr_range"].then(_extract_first_rate), "double"),
    Field("apr_high", _SHEET_ENTITIES["apr_range"].then(_extract_last_rate), "double"),
    Field(
        "min_income_usd",
        capture(f"({DOLLARS})", _SHEET_ENTITIES["min_income"]).then(whole_number),
        "bigint",
    ),
    Field(
        "max_amount_usd",
        capture(f"({DOLLARS})", _SHEET_ENTITIES["max_amount"]).then(whole_number),
        "bigint",
    ),
)

PRODUCT_SHEET = DocumentKind(
    backlog_table="parsed_product_sheets",
    backlog_fields=(
        Field("product_id"),
        _SHEET_NAME,
        *_SHEET_TERMS,
        _SHEET_CATEGORY,
        Field("key_benefit", FIRST_BULLET),
    ),
    layer_fields=(
        _SHEET_NAME,
        Field("product_type", _SHEET_TYPE),
        *_SHEET_TERMS,
        _SHEET_CATEGORY,
    ),
    expectations=(HAS_PRODUCT_NAME, VALID_APR),
    entities=_SHEET_ENTITIES,
)

# Card transactions

RISK_LABELS = ("low_risk", "medium_risk", "high_risk", "potential_fraud")

# The risk score increases by one for each amount threshold reached, and by one for a quasi-cash merchant.
_RISK_AMOUNT_THRESHOLDS = (250, 1_000, 10_000)
_QUASI_CASH_CUES = "casino, wager*, betting, lottery, wire, money transfer, crypto*, coin exchange, gift card*"
_IS_QUASI_CASH = first_cue_verbatim(_QUASI_CASH_CUES).then(isnotnull)

# Noise that payment terminals add to merchant names: processor prefixes, store numbers, order codes and legal suffixes.
_LEADING_NOISE = r"(?:\p{L}{2,4} ?\*(?=\s*\p{L}{3})|(?:pos|debit|purchase|the)\s)"
_TRAILING_NOISE = (
    r"[*#]|\s(?:no\.?\s*)?[0-9]{2}|\.(?:com|net|org|example)\b"
    r"|\s(?:memo|recurring|autopay|outlet|llc|ltd|inc|corp|co)\b"
)


def risk_field(labels: Sequence[str] = RISK_LABELS) -> Field:
    """Build the risk label field for "Transaction of $... at ..." text. ``labels`` must be in ascending risk order."""

    @derived_rule(capture(r"\$(-?[0-9.]+)"), _IS_QUASI_CASH)
    def classify_risk(amount: Column, is_quasi_cash: Column) -> Column:
        amount = coalesce(amount.try_cast("double"), lit(0.0))
        score = sum(
            ((amount >= limit).cast("int") for limit in _RISK_AMOUNT_THRESHOLDS),
            is_quasi_cash.cast("int"),
        )
        label_index = rint(
            least(score / len(_RISK_AMOUNT_THRESHOLDS), lit(1.0)) * (len(labels) - 1)
        )
        return get(string_array(labels), label_index.cast("int"))

    return Field("risk_label", classify_risk, labels=labels)


RISK_CUES = lexicon_from_rule(risk_field().rule, RISK_LABELS)


def _clean_merchant_name(raw_name: Column) -> Column:
    """Extract the merchant name by stripping leading noise and truncating at the first trailing noise token."""
    pattern = rf"(?isU)\A\s*+{_LEADING_NOISE}{{0,3}}[^\p{{L}}\p{{N}}]*+(\P{{L}}*+\p{{L}}.*?)(?:{_TRAILING_NOISE}|\z)"
    return strip(first_match(raw_name, pattern))


MERCHANT_NAME = TEXT.then(_clean_merchant_name)


@derived_rule(MERCHANT_NAME, SCORE)
def _is_same_merchant(name: Column, score: Column) -> Column:
    """Confirm strong matches, and review-band matches whose cleaned name is a strong match or a prefix match."""
    cleaned = squash(name)
    canonical = squash("canonical_name")
    is_prefix = startswith(cleaned, canonical) | (
        startswith(canonical, cleaned) & (length(cleaned) >= 6)
    )
    is_match = coalesce(
        is_prefix | (similarity(name, "canonical_name") >= MATCH_BANDS["strong"]),
        lit(False),
    )
    return (
        when(score >= MATCH_BANDS["strong"], True)
        .when(score >= MATCH_BANDS["review"], is_match)
        .otherwise(False)
    )


@derived_rule(_is_same_merchant, SCORE)
def _merchant_match_reason(is_confirmed: Column, score: Column) -> Column:
    return (
        when(
            score >= MATCH_BANDS["strong"],
            "The two names share most of their spelling.",
        )
        .when(
            is_confirmed,
            "The names agree once store numbers and other terminal noise are set aside.",
        )
        .when(
            score >= MATCH_BANDS["review"],
            "The names overlap in part but still differ without terminal noise.",
        )
        .otherwise("Even the closest registered name shares little of the spelling.")
    )


MERCHANT_VERDICT = (
    Field("confidence", CONFIDENCE, labels=(*MATCH_BANDS, "dissimilar")),
    Field("match_confirmed", _is_same_merchant, "boolean"),
    Field("reason", _merchant_match_reason),
)

"""Presets for sales prospects: company descriptions, uploaded profiles and outreach."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    format_string,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
    when,
)

from siftline.functions.fields import Field
from siftline.functions.lexicon import Lexicon
from siftline.functions.rules import (
    NUMBER,
    PERCENT,
    REST_OF_SENTENCE,
    TEXT,
    capture_after_keyword,
    capture,
    derived_rule,
    first_matching_phrase,
    form_field,
)
from siftline.functions.text import (
    replace_each,
    similarity,
    squash,
    map_values_with_default,
)
from siftline.functions.values import whole_number
from siftline.operators.quality import Expectation
from siftline.operators.verdicts import SCORE
from siftline.operators.writing import Touch
from siftline.presets.common import DocumentKind, relabel, shared_terms

# Company descriptions

FUNDING_STAGES = ("Seed", "Series A", "Series B", "Series C", "Public", "Bootstrapped")
LEAD_LABELS = ("hot_lead", "warm_lead", "cold_lead", "not_qualified")

# Lower bounds of the headcount bands, in descending order.
_HEADCOUNT_BANDS = {
    5001: "5001+",
    1001: "1001-5000",
    201: "201-1000",
    51: "51-200",
    11: "11-50",
    0: "0-10",
}
# Never start a match after a thousands separator, or a long number would be rescanned from every digit group.
_COUNT_PATTERN = r"\b(?<![0-9],(?=[0-9]{3}\b))[0-9]++(?:,[0-9]{3})*+"
_AMOUNT_PATTERN = rf"\${NUMBER}(?:[KMB]\b)?"

_FALLBACK_LEAD_SIGNALS = Lexicon(
    {
        "not_qualified": "do not contact, unsubscribed, opted out, out of business",
        "hot_lead": "a demo, tender, request for proposal, ready to buy, rfp, proof of concept",
        "cold_lead": "is frozen, budget freeze, no budget, no reply, trial lapse*, not interested, layoffs",
        "warm_lead": "hiring data, webinar, newsletter, our stand, evaluating, downloaded, looking for",
    },
    default="cold_lead",
    pick="priority",
)
# These two explicit phrases take precedence wherever they appear in the text.
LEAD_SIGNALS = Lexicon(
    {"not_qualified": "not to be contacted*", "hot_lead": "budget approved*"},
    default=_FALLBACK_LEAD_SIGNALS,
    pick="priority",
    negatable=False,
)

_INDUSTRY_LEXICON = Lexicon(
    {
        "software": "software, saas, cloud tools, developer tools",
        "payments": "payments, lending, wallets, fintech, banking",
        "retail": "retail, online shop, e commerce, direct to door",
        "health": "health*, patient*, remote care, clinics",
        "freight": "freight, logistics, trucks, parcels, warehouse space",
        "advertising": "advertising, ad campaigns, audiences, marketing",
        "insurance": "insurance, underwrites, settles claims",
        "education": "education, courses, tutors, pupils",
    },
    default="other",
    pick="first",
    negatable=False,
).choose()

# Outreach angle for each pain point a company describes.
_EMAIL_ANGLE_LEXICON = Lexicon(
    {
        "Reports that build themselves": "board packs, monthly reports, slow reports, by hand, pasted together",
        "A shorter path from model to release": "models, machine learning",
        "Lower cloud bills": "compute bills, storage costs, cloud costs, the budget",
        "Early warning of customer loss": "will cancel, will leave, churn",
        "Audit-ready records": "audit*, compliance, governance",
        "Live stock and delivery figures": "stock levels, delivery positions, overnight, real time",
        "One view across scattered systems": "unconnected, separate systems, separate databases, spread over, silos",
        "Figures that can be trusted": "wrong values, broken records, duplicate, data quality",
    },
    default="A short review of how the team uses its data",
    pick="first",
    negatable=False,
).choose()

PROSPECT_ENTITIES = {
    "company_size": capture(rf"({_COUNT_PATTERN})\s+(?:employees|staff)\b"),
    "funding_amount": capture(rf"\braised\s+({_AMOUNT_PATTERN})"),
    "annual_revenue": capture_after_keyword("revenue", _AMOUNT_PATTERN),
    "growth_rate": capture(f"({PERCENT})"),
    "technology_platform": capture(rf"\b(?:stack:|runs on\b){REST_OF_SENTENCE}"),
    "pain_point": capture(rf"\bchallenge:{REST_OF_SENTENCE}"),
}

_SINGLE_LINE_TEXT = TEXT.then(lambda text: replace_each(text, {"\n": " "}))
_STAGE = first_matching_phrase(*FUNDING_STAGES, source=_SINGLE_LINE_TEXT)
_HEADCOUNT = PROSPECT_ENTITIES["company_size"].then(whole_number)
_LEAD_LABEL = LEAD_SIGNALS.choose()

# Base fit score by lead label. Company size, external funding and a stated pain point each add one point.
_FIT_SCORE_BY_LEAD_LABEL = {"hot_lead": "7", "warm_lead": "5", "cold_lead": "2"}


@derived_rule(_LEAD_LABEL, _HEADCOUNT, _STAGE, PROSPECT_ENTITIES["pain_point"])
def _compute_fit_score(
    lead_label: Column, headcount: Column, stage: Column, pain_point: Column
) -> Column:
    bonuses = (
        headcount >= 200,
        stage.isin("Series A", "Series B", "Series C", "Public"),
        pain_point.isNotNull(),
    )
    score = sum(
        (when(bonus, 1).otherwise(0) for bonus in bonuses),
        map_values_with_default(lead_label, _FIT_SCORE_BY_LEAD_LABEL).cast("int"),
    )
    return coalesce(score, lit(1))


def _headcount_band(headcount: Column) -> Column:
    return coalesce(
        *(
            when(headcount >= lower_bound, band)
            for lower_bound, band in _HEADCOUNT_BANDS.items()
        )
    )


EMPLOYEE_COUNT = Field("employee_count", _HEADCOUNT, "bigint")
FUNDING_STAGE = Field("funding_stage", _STAGE, labels=FUNDING_STAGES)
_FIT_SCORE = Field("fit_score", _compute_fit_score, "bigint")

PROSPECT_FACTS = (
    EMPLOYEE_COUNT,
    Field("employee_range", _HEADCOUNT.then(_headcount_band)),
    FUNDING_STAGE,
    Field("current_tech_stack", PROSPECT_ENTITIES["technology_platform"]),
    Field("primary_pain_point", PROSPECT_ENTITIES["pain_point"]),
    Field("company_type", _INDUSTRY_LEXICON),
    _FIT_SCORE,
)

LEAD_QUALITY = Field(
    "lead_quality",
    relabel(
        _LEAD_LABEL, {"hot_lead": "hot_lead", "warm_lead": "warm_lead"}, "cold_lead"
    ),
    labels=LEAD_LABELS[:3],
)

_PROFILE_TERMS = shared_terms("icp_description")
_IS_FIT = derived_rule(SCORE, _PROFILE_TERMS)(
    lambda score, terms: (score > 0) & (array_size(terms) >= 4)
)


@derived_rule(_IS_FIT, _PROFILE_TERMS)
def _fit_reason(is_fit: Column, terms: Column) -> Column:
    match_reason = format_string(
        "The description and the profile both speak of: %s.", array_join(terms, ", ")
    )
    return when(is_fit, match_reason).otherwise(
        "The description shares too few key terms with the profile."
    )


PROFILE_VERDICT = (
    Field("is_fit", _IS_FIT, "boolean"),
    Field("fit_reason", _fit_reason),
    Field("recommended_email_angle", _EMAIL_ANGLE_LEXICON),
)

# Outreach

TOUCHES = (
    Touch(
        "An idea for {company_name}",
        "Hello {company_name} team,\n\nOne thing that can hold a growing company back: {angle}. "
        "We help data teams solve exactly that. Would a 20-minute call be useful?",
    ),
    Touch(
        "How similar teams got there",
        "Hello again,\n\nCompanies much like {company_name} began with one small pilot on their own data. "
        "May I send you a two-page account of how they did it?",
    ),
    Touch(
        "Shall I close the file?",
        "Hello,\n\nThis is my last note. If the timing is wrong for {company_name}, tell me when to ask again, "
        "and I will leave you in peace until then.",
    ),
)
OUTREACH_DEFAULTS = {"angle": "answers take too long to get out of the data"}

# Uploaded profiles

_PROFILE_ENTITIES = {
    "company_name": form_field("Company"),
    "primary_pain_point": form_field("Main Challenge"),
    "industry_sector": capture(r"(?<!\S)(\S++)\s+sector\b"),
    "employee_count": capture(r"(?<!\S)(\S++)\s+employees\b"),
}
_COMPANY_NAME = Field("company_name", _PROFILE_ENTITIES["company_name"])
_SECTOR = Field("industry_sector", capture(r"\b(\w++)\s+sector\b"))

COMPANY_PROFILE = DocumentKind(
    backlog_table="parsed_prospects",
    backlog_fields=(
        _COMPANY_NAME,
        _SECTOR,
        Field(
            "employee_count",
            capture(rf"({_COUNT_PATTERN})\s+employees\b").then(whole_number),
            "bigint",
        ),
        FUNDING_STAGE,
        _FIT_SCORE,
        LEAD_QUALITY,
        Field(
            "data_maturity",
            Lexicon(
                {
                    "advanced": "models, machine learning, data engineers",
                    "basic": "by hand, pasted together, manual, spreadsheets",
                },
                default="developing",
                pick="priority",
            ).choose(),
        ),
        Field("recommended_outreach_angle", _EMAIL_ANGLE_LEXICON),
    ),
    layer_fields=(
        _COMPANY_NAME,
        _SECTOR,
        FUNDING_STAGE,
        Field("primary_pain_point", _PROFILE_ENTITIES["primary_pain_point"]),
        _FIT_SCORE,
        Field("lead_quality", _LEAD_LABEL, labels=LEAD_LABELS),
    ),
    expectations=(
        Expectation("has_company", "company_name IS NOT NULL"),
        Expectation("scored", "fit_score > 0", "drop"),
    ),
    entities=_PROFILE_ENTITIES,
)


@derived_rule(TEXT)
def _is_same_company(profile: Column) -> Column:
    """Fuzzy-match the company names on the first lines of the profile and the ``entry`` column."""
    names = [substring_index(text, "\n", 1) for text in (profile, "entry")]
    trigrams = [
        regexp_extract_all(lower(name), lit(r"(?=(\p{L}{3})).")) for name in names
    ]
    return coalesce(
        arrays_overlap(*trigrams) & (similarity(*map(squash, names)) >= 0.8), lit(False)
    )


def _company_match_reason(is_confirmed: Column) -> Column:
    return (
        when(is_confirmed, "The two company names are spelled alike or nearly so.")
        .when(isnull("entry"), "No known prospect was retrieved.")
        .otherwise("The profile does not carry the name of the closest known prospect.")
    )


SAME_COMPANY_VERDICT = (
    Field("match_confirmed", _is_same_company, "boolean"),
    Field("reason", _is_same_company.then(_company_match_reason)),
)

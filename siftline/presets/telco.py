"""Telecom presets for call centre transcripts and satisfaction surveys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, translate, when

from siftline.functions.fields import Field, label_field
from siftline.functions.lexicon import (
    Lexicon,
    contains_any_cue,
    first_sentence_with_cue,
)
from siftline.functions.rules import (
    DOLLARS,
    FIRST_SENTENCE,
    capture,
    derived_rule,
    first_matching_phrase,
    form_field,
)
from siftline.functions.values import whole_number
from siftline.operators.quality import Expectation
from siftline.operators.verdicts import SCORE
from siftline.operators.writing import summary_of
from siftline.presets.common import (
    DocumentKind,
    coalesce_rules,
    lexicon_from_rule,
    relabel,
)

# Calls

# Callers state their main concern first, so the first cue in the text determines the issue type.
ISSUES = Lexicon(
    {
        "billing": """bill, billing, invoice*, statement, refund*, discount, overcharg*, charge, charged, fee, payment*,
            you took, took money, already paid""",
        "technical": """router, modem, outage, keeps dropping, been down, is down, slow, cuts out, connection, wifi,
            not load, line fault, no internet, buffering, disconnect*, not working""",
        "coverage": "coverage, signal, reception, mast, one bar, dead zone, no service, dropped calls",
        "plan_change": "plan, package, bundle, upgrade, downgrade, add a line, more data",
        "device": "handset, tablet, new phone, my phone, sim, battery, screen, speaker, voicemail, not charge",
        "roaming": "roaming, abroad, overseas, travel*, international, ferry",
        "churn": """cancel*, want to end, want to close, terminate, transfer code, offered me, rival, competitor,
            switch to, switching, leaving, another provider, port my number, close my account""",
    },
    default="technical",
    pick="first",
    negatable=False,
)

# Maps the agents' issue tags to call categories.
CATEGORY_BY_ISSUE = {
    "billing": "billing_issue",
    "roaming": "billing_issue",
    "technical": "technical_problem",
    "coverage": "technical_problem",
    "device": "technical_problem",
    "plan_change": "plan_change_request",
    "churn": "churn_risk",
}

SENTIMENT = Lexicon(
    {
        "very_negative": "furious, disgrace*, outrage*, unacceptable, worst service, sick of, lied to, fed up",
        "negative": """not happy, unhappy, annoy*, frustrat*, disappoint*, upset, not pleased, not helpful,
            not impressed, dissatisfied, let down, still not""",
        "positive": """very kind, pleased, lovely, appreciate*, helpful, happy, excellent, delighted, friendly,
            wonderful, fantastic, brilliant""",
    },
    default="neutral",
    pick="priority",
)

CHURN_RISK = Lexicon(
    {
        "high_churn_risk": ISSUES.cues["churn"],
        "medium_churn_risk": SENTIMENT.cues["very_negative"],
        "low_churn_risk": SENTIMENT.cues["negative"],
    },
    default="no_churn_risk",
    pick="priority",
)

CALL_LABELS = {
    "call_category": (
        "billing_issue",
        "technical_problem",
        "plan_change_request",
        "churn_risk",
        "general_enquiry",
        "positive_feedback",
    ),
    "churn_risk_label": (
        "high_churn_risk",
        "medium_churn_risk",
        "low_churn_risk",
        "no_churn_risk",
    ),
}
CALL_LEXICONS = {
    "call_category": ISSUES.renamed(
        CATEGORY_BY_ISSUE,
        default=SENTIMENT.renamed(
            {"positive": "positive_feedback"}, default="general_enquiry"
        ),
    ),
    "churn_risk_label": CHURN_RISK,
}

_RESOLVED_KEYWORDS = "all done, is fixed, have fixed, have sorted, is resolved, have resolved, have refunded, takes effect"
_PENDING_KEYWORDS = "cannot fix, raised a ticket, another team, will visit, will write, call back, escalat*, follow up"

_ISSUE = label_field("issue_type", tuple(ISSUES.cues), ISSUES)
_SENTIMENT = SENTIMENT.choose()
_CHURN = CHURN_RISK.choose()
_CHURN_LEVELS = dict(
    zip(CALL_LABELS["churn_risk_label"], ("high", "medium", "low", "none"))
)
_RESOLVED = contains_any_cue(_RESOLVED_KEYWORDS)
_CONCERN = first_sentence_with_cue(ISSUES.all_cues(), speaker="Customer")
_COMPLAINT = coalesce_rules(_CONCERN, FIRST_SENTENCE)
_OUTCOME = first_sentence_with_cue(
    f"{_RESOLVED_KEYWORDS}, {_PENDING_KEYWORDS}", speaker="Agent"
)

CALL_DETAILS = (
    _ISSUE,
    Field(
        "customer_sentiment",
        _SENTIMENT,
        labels=("positive", "neutral", "negative", "very_negative"),
    ),
    Field(
        "churn_risk",
        relabel(_CHURN, _CHURN_LEVELS),
        labels=tuple(_CHURN_LEVELS.values()),
    ),
    Field("resolution_achieved", _RESOLVED, "boolean"),
    Field(
        "follow_up_required",
        derived_rule(_RESOLVED, contains_any_cue(_PENDING_KEYWORDS))(
            lambda is_resolved, is_pending: is_pending | ~is_resolved
        ),
        "boolean",
    ),
    Field("key_complaint", _COMPLAINT),
)

CALL_ENTITY_EXTRACTORS = {
    "amount_disputed": capture(rf"(?m)^Customer:.*?({DOLLARS}(?:\.[0-9]+)?)"),
    "service_affected": first_matching_phrase(
        "broadband", "mobile", "landline", "television"
    ),
    "resolution_timeline": capture(r"\bwithin\s+([0-9]+\s+(?:hours|days))\b"),
    "issue_description": _CONCERN,
    "customer_request": first_sentence_with_cue(
        "i want, i need, i would like, can i, send me, let me know", speaker="Customer"
    ),
    "resolution_offered": _OUTCOME,
}

CALL_ENTITY_LABELS = (
    label_field(
        "call_type",
        (
            "billing_issue",
            "technical_problem",
            "churn_risk",
            "plan_change_request",
            "other",
        ),
        ISSUES.renamed(CATEGORY_BY_ISSUE, "other"),
    ),
    Field(
        "churn_risk",
        relabel(
            _CHURN,
            {"high_churn_risk": "high_churn_risk", "no_churn_risk": "no_churn_risk"},
            "low_churn_risk",
        ),
        labels=("high_churn_risk", "low_churn_risk", "no_churn_risk"),
    ),
)

CALL_SUMMARY = summary_of(_COMPLAINT, _OUTCOME)

# A playbook is relevant to a call if the same lexicon assigns both the same issue type.
PLAYBOOK_TOPIC = Field("playbook_topic", _ISSUE.rule)


@derived_rule(_ISSUE.rule, SCORE)
def _is_playbook_relevant(issue: Column, score: Column) -> Column:
    return (score > 0) & issue.eqNullSafe(col(PLAYBOOK_TOPIC.name))


@derived_rule(_is_playbook_relevant, _ISSUE.rule)
def _suggest_alternative_playbook(is_relevant: Column, issue: Column) -> Column:
    return when(
        ~is_relevant,
        format_string("Use a playbook for %s calls.", translate(issue, "_", " ")),
    )


@derived_rule(_is_playbook_relevant, SCORE)
def _get_confidence_level(is_relevant: Column, score: Column) -> Column:
    return when(is_relevant == (score >= 0.15), "high").otherwise("medium")


PLAYBOOK_VERDICT_FIELDS = (
    Field("playbook_relevant", _is_playbook_relevant, "boolean"),
    Field("confidence_level", _get_confidence_level),
    Field("alternative_suggestion", _suggest_alternative_playbook),
)

# Satisfaction surveys

DETRACTOR_MAX_SCORE = 6

_SURVEY_ENTITY_EXTRACTORS = {
    "customer_id": form_field("Customer ID"),
    "nps_score": form_field("NPS Score"),
    "issue_type": form_field("Issue Type"),
    "agent_id": form_field("Agent ID"),
}
_NPS = capture("^([-+]?[0-9]+)", _SURVEY_ENTITY_EXTRACTORS["nps_score"]).then(
    whole_number
)


def _classify_nps(score: Column) -> Column:
    return (
        when(score >= 9, "promoter")
        .when(score >= 7, "passive")
        .when(score.isNotNull(), "detractor")
    )


_NPS_LABEL = _NPS.then(_classify_nps)
_NPS_LABEL_BY_SENTIMENT = {
    "very_negative": "detractor",
    "negative": "detractor",
    "positive": "promoter",
}

# Classifies arbitrary text by its stated NPS score, falling back to sentiment.
NPS_LEXICON = lexicon_from_rule(
    _NPS_LABEL,
    ("promoter", "passive", "detractor"),
    default=SENTIMENT.renamed(_NPS_LABEL_BY_SENTIMENT, default="passive"),
)


def _parse_yes_no(answer: Column) -> Column:
    return when(answer.ilike("yes%"), True).when(answer.ilike("no%"), False)


_CUSTOMER_ID = Field("customer_id", _SURVEY_ENTITY_EXTRACTORS["customer_id"])
_SURVEY_ISSUE = Field("issue_type", _SURVEY_ENTITY_EXTRACTORS["issue_type"])
_NPS_FIELDS = (
    Field("nps_score", _NPS, "bigint"),
    Field("nps_label", _NPS_LABEL, labels=tuple(NPS_LEXICON.cues)),
)
_FOLLOW_UP = Field(
    "follow_up_required",
    form_field("Follow-up Required").then(_parse_yes_no),
    "boolean",
)
_SURVEY_TOPICS = Lexicon(
    {
        "billing_issue": "bill*, invoice*, charge*, refund*, roaming",
        "technical_problem": "technical, fault, repair, outage, handset, signal, coverage",
        "service_quality": "waiting time, on hold, rude, transferred",
        "plan_related": "plan, package, upgrade",
    },
    default="other",
    pick="first",
    negatable=False,
)

SATISFACTION_SURVEY = DocumentKind(
    backlog_table="parsed_surveys",
    backlog_fields=(
        _CUSTOMER_ID,
        _SURVEY_ISSUE,
        *_NPS_FIELDS,
        _FOLLOW_UP,
        label_field("issue_category", (*_SURVEY_TOPICS.cues, "other"), _SURVEY_TOPICS),
        Field(
            "sentiment_summary",
            relabel(
                _SENTIMENT,
                {"positive": "Pleased with the service", "neutral": "Lukewarm"},
                "Let down by the service",
            ),
        ),
        Field(
            "key_verbatim_theme",
            Lexicon(
                {
                    "Considering another provider": "other provider*, another provider, switching, leaving",
                    "Problem still open": "still not, unresolved, not fixed",
                    "Passed between teams": "passed, transferred",
                    "Long wait": "waited, on hold",
                    "Would recommend": "recommend*",
                    "Quick and friendly": "quick, friendly, first time",
                },
                default="General feedback",
                pick="priority",
            ).choose(),
        ),
    ),
    layer_fields=(_CUSTOMER_ID, *_NPS_FIELDS, _SURVEY_ISSUE, _FOLLOW_UP),
    expectations=(Expectation("has_nps", "nps_score >= 0", "drop"),),
    entities=_SURVEY_ENTITY_EXTRACTORS,
)

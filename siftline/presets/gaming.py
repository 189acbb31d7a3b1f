"""Online gaming presets for chat messages, conduct reports and ban appeals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_size, lit, nullif, upper, when

from siftline.functions.fields import Field, label_field
from siftline.functions.lexicon import (
    Lexicon,
    first_cue_verbatim,
    contains_any_cue,
    first_sentence_with_cue,
)
from siftline.functions.rules import (
    FIRST_SENTENCE,
    TEXT,
    WORDS,
    capture,
    derived_rule,
    first_matching_phrase,
    form_field,
)
from siftline.functions.text import replace_each
from siftline.operators.quality import Expectation
from siftline.operators.verdicts import SCORE
from siftline.presets.common import (
    FIRST_BULLET,
    DocumentKind,
    coalesce_rules,
    relabel,
    shared_terms,
)

# Chat

MODERATION_LABELS = (
    "safe",
    "offensive_language",
    "harassment",
    "hate_speech",
    "threat",
)
SEVERE_LABELS = ("harassment", "hate_speech", "threat")

# Normalise leetspeak, since players substitute digits for letters to evade filters.
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_DEOBFUSCATED_WORDS = WORDS.then(lambda words: replace_each(words, _LEETSPEAK_MAP))

_THREAT_CUES = {
    "physical_harm": """hurt you, hurt me, kill you, beat you up, stab you, your door, track you, find you,
        in real life, coming for you""",
    "doxxing": "your address, my address, your school, real name, where you live, your ip, dox*, swat you",
    "intimidation": "watch your back, regret this, threat*, you are dead, you re dead, you will pay, or else",
}

MODERATION = Lexicon(
    {
        "threat": ", ".join(_THREAT_CUES.values()),
        "hate_speech": """your kind, subhuman, vermin, filth, inferior, not belong, not welcome, be kicked out,
            not be allowed, slur*, hateful, racist, should be removed, you people, back to your country""",
        "harassment": """nobody wants, wants you here, hates you, never come back, worthless, waste of, stalk*, hound*,
            every lobby, every account, until you quit, until you cry, delete the game, uninstall, harass*, bully*,
            abusive, insult*, mocking, followed me, targeted, kill yourself, kys, go die, nobody likes you""",
        "offensive_language": """shut up, zip it, nobody asked, idiot*, moron*, stupid, dumb*, brainless, rotten, darn,
            damn, blast this, noob*, loser*, donkey, muppet, dunce, numbskull, dimwit, potato, blockhead, laziest,
            worst, useless, pathetic, you suck, is garbage, is trash, is hopeless, is awful, is a joke, you threw,
            you lost us, the whole round, deaths already, are you asleep, have hands, the tutorial,
            stfu, wtf, fuck*, shit*, crap, bitch*, asshole*, bastard*, scrub*, you re trash, you are trash""",
    },
    default="safe",
    pick="priority",
    ignore="my aim is, my build is, my timing is, my ping is, find you a, find you an, find you some, find you the",
    words=_DEOBFUSCATED_WORDS,
)

_THREAT_TYPE = Lexicon(
    _THREAT_CUES, default="none", pick="priority", words=_DEOBFUSCATED_WORDS
).choose()
_SEVERITY_BY_MODERATION_LABEL = {
    "safe": "safe",
    "offensive_language": "warning",
    "harassment": "violation",
}

FLAGGED_MESSAGE = (
    Field(
        "severity",
        relabel(MODERATION.choose(), _SEVERITY_BY_MODERATION_LABEL, "ban_worthy"),
        labels=("safe", "warning", "violation", "ban_worthy"),
    ),
    Field("target_player", capture("(?-i)@([A-Za-z0-9]+)").then(upper)),
    Field("offensive_term", first_cue_verbatim(MODERATION.all_cues())),
    Field(
        "threat_type",
        _THREAT_TYPE.then(lambda threat_type: nullif(threat_type, lit("none"))),
    ),
)

# Conduct reports

INCIDENTS = Lexicon(
    {
        "Harassment": "harass*, insult*, mock*, abusive, nasty, bully*, followed me, targeted, threat*",
        "Cheating": "cheat*, hack*, aimbot*, wallhack*, script*, through walls, triple speed, snapped to, auto aim",
        "Griefing": "grief*, sabotag*, on purpose, wrecked, ruined the match, trapping, team kill*, feeding",
        "Hate Speech": "slur*, hateful, hate speech, racist, religion, origin, inferior, my accent",
        "Idling": "afk, idle, idling, never moved, stood still, ran in circles, soaked up, away from keyboard",
        "Rank Selling": "boosting, bought account, sold account, wins for money, paid rank, rank carries",
        "Glitch Abuse": "glitch*, exploit*, bug, clipped through, duplicated items, under the floor",
        "Fake Identity": "impersonat*, pretend*, posed as, posing as, phish*, passwords, fake account",
    },
    default="Harassment",
    pick="first",
)

_INCIDENT_CATEGORY = label_field("incident_category", tuple(INCIDENTS.cues), INCIDENTS)
_IS_REPEAT_OFFENSE = contains_any_cue(
    "again, not the first time, same thing happened, them before, happened before, second time, every day"
)
_MENTIONS_THREAT = contains_any_cue(
    "threat*, hurt me, kill me, my address, where i live"
)
# The category falls back to a default, so flag reports that mention no misconduct to avoid recommending a sanction.
_IS_UNFOUNDED = derived_rule(contains_any_cue(INCIDENTS.all_cues()), _MENTIONS_THREAT)(
    lambda has_incident, has_threat: ~(has_incident | has_threat)
)


@derived_rule(
    _INCIDENT_CATEGORY.rule, _IS_REPEAT_OFFENSE, _MENTIONS_THREAT, _IS_UNFOUNDED
)
def _severity(
    category: Column, repeated: Column, has_threat: Column, is_unfounded: Column
) -> Column:
    is_severe = category.isin("Hate Speech", "Cheating", "Fake Identity")
    return (
        when(is_unfounded, "low")
        .when(has_threat | (is_severe & repeated), "critical")
        .when(is_severe | repeated, "high")
        .when(category.isin("Idling", "Glitch Abuse"), "low")
        .otherwise("medium")
    )


_SANCTION_BY_SEVERITY = {
    "critical": "permanent_ban",
    "high": "temporary_ban",
    "medium": "restrict_account",
    "low": "warning",
}
_MANUAL_REVIEW = "manual_review"
_SUBSTANTIATED_SEVERITY = derived_rule(_severity, _IS_UNFOUNDED)(
    lambda severity, is_unfounded: when(~is_unfounded, severity)
)
_SANCTION = relabel(_SUBSTANTIATED_SEVERITY, _SANCTION_BY_SEVERITY, _MANUAL_REVIEW)

REPORT_DETAILS = (
    _INCIDENT_CATEGORY,
    Field("severity_level", _severity, labels=tuple(_SANCTION_BY_SEVERITY)),
    Field("repeated_offense", _IS_REPEAT_OFFENSE, "boolean"),
    Field("involves_personal_threat", _MENTIONS_THREAT, "boolean"),
    Field(
        "recommended_action",
        _SANCTION,
        labels=(*_SANCTION_BY_SEVERITY.values(), _MANUAL_REVIEW),
    ),
)

REPORT_ENTITIES = {
    "reported_player_action": coalesce_rules(
        first_sentence_with_cue(INCIDENTS.all_cues()), FIRST_SENTENCE
    ),
    "location_in_game": capture(r"\bnear\W+(\w+\W+\w+)"),
    "evidence_type": first_matching_phrase("screenshot", "replay", "clip", "recording"),
    "duration_of_incident": capture(r"\b([0-9]+ (?:seconds|minutes|rounds))\b"),
}

# Default conduct policies to match reports against, as (policy_id, text).
POLICIES = (
    ("POL001", "Harassment: insulting, mocking, abusive messages, targeted insults"),
    ("POL002", "Cheating: hack, cheat software, aim script"),
    ("POL003", "Hate speech: slurs, hateful remarks, religion, origin"),
    (
        "POL004",
        "Griefing: sabotaged match, blocked teammates, wrecked base, on purpose",
    ),
)

_POLICY_TERM_COUNT = shared_terms("policy_text").then(array_size)
_IS_POLICY_VIOLATED = derived_rule(SCORE, _POLICY_TERM_COUNT)(
    lambda score, term_count: (score > 0) & (term_count > 0)
)

POLICY_VERDICT = (
    Field("policy_violated", _IS_POLICY_VIOLATED, "boolean"),
    Field(
        "confidence",
        _POLICY_TERM_COUNT.then(
            lambda count: when(count == 1, "medium").otherwise("high")
        ),
    ),
    Field(
        "recommended_action",
        derived_rule(_IS_POLICY_VIOLATED, _SANCTION)(
            lambda is_violated, sanction: when(is_violated, sanction).otherwise(
                _MANUAL_REVIEW
            )
        ),
    ),
)

# Ban appeals

_APPEAL_ENTITIES = {
    "player_id": form_field("Player ID"),
    "ban_reason": form_field("Ban Reason"),
    "account_age": form_field("Account Age"),
    "supporting_evidence": FIRST_BULLET,
}
_HAS_EVIDENCE = TEXT.then(lambda text: text.rlike("(?dm)^•"))

_STANCE_LEXICON = Lexicon(
    {
        "defiant": "they started it, say it again, do it again, deserved it, not sorry, do not care",
        "admits": "i did, i admit, i lost my temper, apologi*, sorry, my mistake",
        "explains": """stolen, hacked, compromised, by mistake, work trip, i moved, travelling, screen reader,
            false positive, used my login""",
    },
    default="denies",
    pick="priority",
).choose()


@derived_rule(_STANCE_LEXICON, _HAS_EVIDENCE)
def _appeal_decision(stance: Column, has_evidence: Column) -> Column:
    return (
        when(stance == "defiant", "deny_appeal")
        .when(stance == "admits", "escalate_for_review")
        .when(~has_evidence, "insufficient_evidence")
        .when(stance == "explains", "grant_appeal")
        .otherwise("escalate_for_review")
    )


_RECOMMENDATION_BY_DECISION = {
    "grant_appeal": "Lift the ban",
    "deny_appeal": "Uphold the ban",
    "escalate_for_review": "Pass the case to a senior moderator",
    "insufficient_evidence": "Ask the player for evidence",
}
_APPEAL_FACTS = tuple(
    Field(name, _APPEAL_ENTITIES[name]) for name in ("player_id", "ban_reason")
)
_APPEAL_JUDGEMENTS = (
    Field("evidence_provided", _HAS_EVIDENCE, "boolean"),
    Field(
        "appeal_credibility",
        relabel(
            _appeal_decision,
            {"grant_appeal": "high", "escalate_for_review": "medium"},
            "low",
        ),
    ),
    Field(
        "recommended_decision", relabel(_appeal_decision, _RECOMMENDATION_BY_DECISION)
    ),
)

BAN_APPEAL = DocumentKind(
    backlog_table="parsed_appeals",
    backlog_fields=(
        *_APPEAL_FACTS,
        Field(
            "account_age_years",
            capture("^([0-9]+)", _APPEAL_ENTITIES["account_age"]),
            "bigint",
        ),
        *_APPEAL_JUDGEMENTS,
        Field(
            "decision",
            relabel(
                _appeal_decision,
                {"grant_appeal": "grant_appeal", "deny_appeal": "deny_appeal"},
                "escalate_for_review",
            ),
            labels=("grant_appeal", "deny_appeal", "escalate_for_review"),
        ),
    ),
    layer_fields=(
        *_APPEAL_FACTS,
        *_APPEAL_JUDGEMENTS,
        Field(
            "decision_label",
            _appeal_decision,
            labels=tuple(_RECOMMENDATION_BY_DECISION),
        ),
    ),
    expectations=(
        Expectation("has_recommendation", "recommended_decision IS NOT NULL", "drop"),
    ),
    entities=_APPEAL_ENTITIES,
)

"""Manufacturing presets for technician notes and inspection reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lower, translate, upper, when

from siftline.functions.fields import Field, label_field
from siftline.functions.lexicon import (
    Lexicon,
    contains_any_cue,
    first_sentence_with_cue,
)
from siftline.functions.rules import (
    NUMBER,
    REST_OF_SENTENCE,
    capture,
    derived_rule,
    form_field,
)
from siftline.operators.quality import Expectation
from siftline.operators.verdicts import SCORE
from siftline.presets.common import DocumentKind, relabel

# Technician notes

# Notes start with the symptom, so the first cue in the text determines the failure mode.
FAILURE_MODES = Lexicon(
    {
        "Bearing Failure": "bearing*, grinding noise, vibration, spalling",
        "Belt Tear": "belt*, splice, frayed",
        "Gear Wear": "gear*, backlash, chipped teeth, pinion",
        "Sensor Drift": "sensor*, probe, calibration, thermocouple, encoder",
        "Breaker Trip": "breaker*, fuse*, wiring, short circuit, overload, voltage, ground fault",
        "Coolant Leak": "coolant, hose, puddle, leak*",
        "Valve Sticking": "valve*, oil pressure, oil foaming, ram, cylinder, hydraulic*",
        "Controller Crash": "controller, firmware, watchdog, plc, software, program, rebooted",
        "Surface Flaw": "blister*, scratch*, coating, out of tolerance, rejected, porosity, burrs, pitting",
        "Wrong Setup": "operator, trainee, keyed in, checklist, wrong fixture, changeover",
    },
    default="Unclassified",
    pick="first",
    negatable=False,
)

_CATEGORY_BY_FAILURE_MODE = {
    "Bearing Failure": "Mechanical",
    "Belt Tear": "Mechanical",
    "Gear Wear": "Mechanical",
    "Sensor Drift": "Electrical",
    "Breaker Trip": "Electrical",
    "Coolant Leak": "Hydraulic",
    "Valve Sticking": "Hydraulic",
    "Controller Crash": "Software",
    "Surface Flaw": "Quality",
    "Wrong Setup": "Operator",
}
_LABEL_BY_CATEGORY = {
    "Mechanical": "mechanical_failure",
    "Electrical": "electrical_fault",
    "Hydraulic": "hydraulic_issue",
    "Software": "software_error",
    "Quality": "quality_defect",
    "Operator": "operator_error",
}

SEVERITY = Lexicon(
    {
        "critical": "critical, shut down, shutdown, emergency stop, nothing can run, halted, line stopped",
        "major": "major, bypassed, delayed, output cut, repair needed, reduced speed",
        "minor": "minor, can wait, slight, an eye on, no effect, cosmetic",
        "informational": "for information, routine check, no fault found",
    },
    default="minor",
    pick="priority",
)

LOG_LABELS = {
    "failure_category": tuple(_LABEL_BY_CATEGORY.values()),
    "severity_label": tuple(SEVERITY.cues),
}
LOG_LEXICONS = {
    "failure_category": FAILURE_MODES.renamed(_CATEGORY_BY_FAILURE_MODE).renamed(
        _LABEL_BY_CATEGORY
    ),
    "severity_label": SEVERITY,
}

_SEVERITIES = ("critical", "major", "minor")
_UNIT = r"(?:(?:mm/s|mm|ms|bar|amps|°C)\b|%)"

NOTE_ENTITY_EXTRACTORS = {
    "component_batch_id": capture(r"\b(LOT[- ][0-9]{4}[- ][0-9]+)\b"),
    "supplier_name": capture(rf"\b(?:supplier|vendor)\b:?{REST_OF_SENTENCE}"),
    "measurement_value": capture(rf"\b({NUMBER} ?{_UNIT})"),
    "corrective_action_taken": capture(rf"\baction:{REST_OF_SENTENCE}"),
    "failure_symptom": first_sentence_with_cue(FAILURE_MODES.all_cues()),
}

NOTE_ENTITY_LABELS = (
    label_field(
        "failure_category",
        ("mechanical_failure", "electrical_fault", "hydraulic_issue", "quality_defect"),
        LOG_LEXICONS["failure_category"].renamed(
            {
                **{label: label for label in _LABEL_BY_CATEGORY.values()},
                "software_error": "electrical_fault",
                "operator_error": "quality_defect",
            }
        ),
    ),
    label_field("severity_label", _SEVERITIES, SEVERITY),
)


def _normalise_batch_id(raw_id: Column) -> Column:
    return translate(upper(raw_id), " ", "-")


BATCH_ID = NOTE_ENTITY_EXTRACTORS["component_batch_id"].then(_normalise_batch_id)
_SUPPLIER_INVOLVED = contains_any_cue("supplier, vendor", negatable=False)
_FAILURE_MODE = FAILURE_MODES.choose()

ROOT_CAUSE = (
    Field("component_batch_id", BATCH_ID),
    Field("root_cause_summary", capture(rf"\bcause:{REST_OF_SENTENCE}")),
    Field("supplier_involved", _SUPPLIER_INVOLVED, "boolean"),
    Field("failure_mode", _FAILURE_MODE),
    Field(
        "failure_category",
        relabel(_FAILURE_MODE, _CATEGORY_BY_FAILURE_MODE, "Mechanical"),
        labels=tuple(_LABEL_BY_CATEGORY),
    ),
    label_field("severity", _SEVERITIES, SEVERITY),
    Field(
        "safety_risk",
        contains_any_cue(
            "hazard*, near miss, smoke, fire, injur*, unsafe, guard no longer, evacuat*"
        ),
        "boolean",
    ),
)

NOTE_EXAMPLE = '{"component_batch_id":"string","reading":0.0,"work_order":0,"supplier_involved":false}'
NOTE_RULES = {
    **{field.name: field.rule for field in ROOT_CAUSE},
    "reading": capture(f"({NUMBER})", NOTE_ENTITY_EXTRACTORS["measurement_value"]),
    "work_order": capture(r"\bwork order\s+([0-9]+)\b"),
}

# Default failure definitions to match notes against, as (mode, text).
FAILURE_DEFINITIONS = (
    ("Bearing Failure", "bearing vibration grinding shaft grease"),
    ("Belt Tear", "conveyor belt ripped frayed split"),
    ("Coolant Leak", "coolant dripping hose seal puddle"),
    ("Sensor Drift", "sensor probe calibration offset readings"),
)


def build_failure_verdict_fields(
    definitions: Sequence[tuple[str, str]],
) -> tuple[Field, ...]:
    """Build fields that validate the matched definition against the failure mode detected in the note."""
    custom_cues = {
        mode: ", ".join(text.split())
        for mode, text in definitions
        if mode not in FAILURE_MODES.cues
    }
    mode_rule = Lexicon(
        {**custom_cues, **FAILURE_MODES.cues},
        FAILURE_MODES.default,
        "first",
        negatable=False,
    ).choose()

    @derived_rule(mode_rule, SCORE)
    def is_match_correct(mode: Column, score: Column) -> Column:
        return (score > 0) & (mode == col("matched_mode"))

    @derived_rule(mode_rule, is_match_correct)
    def resolve_failure_mode(mode: Column, is_correct: Column) -> Column:
        return when(is_correct | (mode != col("matched_mode")), mode).otherwise(
            FAILURE_MODES.default
        )

    @derived_rule(is_match_correct, SCORE)
    def get_confidence_level(is_correct: Column, score: Column) -> Column:
        return when(is_correct == (score >= 0.15), "high").otherwise("medium")

    return (
        Field("match_correct", is_match_correct, "boolean"),
        Field("actual_failure_mode", resolve_failure_mode),
        Field("confidence", get_confidence_level),
    )


# Inspection reports

_REPORT_ENTITY_EXTRACTORS = {
    "component_batch_id": form_field("Component Batch"),
    "failure_mode": form_field("Failure Mode"),
    "supplier_name": form_field("Supplier"),
    "downtime_hours": form_field("Downtime (hours)"),
}
_ACTION_BY_SEVERITY = {
    "critical": "critical_stop_production",
    "major": "major_schedule_maintenance",
    "minor": "minor_monitor_only",
}
_CAUSE_CATEGORIES = Lexicon(
    {
        "supplier_quality_issue": "off grade, contaminated, substandard, defective batch",
        "operator_error": "training, handover, work sheet, overtightened, human error",
        "design_defect": "design, bad patch, corrupt recipe, shock loading, poor tracking, undersized, chafed",
        "maintenance_gap": "missed, overdue, aged, perished, clogged, lubricant, loose, seized",
        "environmental_factor": "moisture, humidity, dirt, dust, heat wave, noisy supply",
    },
    default="maintenance_gap",
)

_STATED_SEVERITY = Field("severity", form_field("Severity").then(lower))
_REPORT_HEADER_FIELDS = (
    Field("report_id"),
    Field("failure_mode", _REPORT_ENTITY_EXTRACTORS["failure_mode"]),
)
_REPORT_FINDINGS = (
    _STATED_SEVERITY,
    Field(
        "component_batch_id",
        _REPORT_ENTITY_EXTRACTORS["component_batch_id"].then(_normalise_batch_id),
    ),
    Field("root_cause"),
)
_REPORT_IMPACT = (
    Field(
        "supplier_involved",
        _REPORT_ENTITY_EXTRACTORS["supplier_name"].then(isnotnull),
        "boolean",
    ),
    Field(
        "downtime_hours",
        capture(f"^([-+]?{NUMBER})", _REPORT_ENTITY_EXTRACTORS["downtime_hours"]),
        "double",
    ),
    Field(
        "severity_action",
        relabel(
            _STATED_SEVERITY.rule, _ACTION_BY_SEVERITY, _ACTION_BY_SEVERITY["minor"]
        ),
        labels=tuple(_ACTION_BY_SEVERITY.values()),
    ),
)

INSPECTION_REPORT = DocumentKind(
    backlog_table="parsed_inspection_reports",
    backlog_fields=(
        *_REPORT_HEADER_FIELDS,
        Field("failure_category", form_field("Category")),
        *_REPORT_FINDINGS,
        Field("corrective_action"),
        *_REPORT_IMPACT,
        label_field(
            "root_cause_category", tuple(_CAUSE_CATEGORIES.cues), _CAUSE_CATEGORIES
        ),
    ),
    layer_fields=(*_REPORT_HEADER_FIELDS, *_REPORT_FINDINGS, *_REPORT_IMPACT),
    expectations=(
        Expectation("has_failure_mode", "failure_mode IS NOT NULL"),
        Expectation("valid_downtime", "downtime_hours >= 0", "drop"),
    ),
    entities=_REPORT_ENTITY_EXTRACTORS,
)

# The repair-tracking layers also extract the corrective action and drop reports without a failure mode.
REPAIR_FIELDS = (
    *INSPECTION_REPORT.layer_fields,
    Field("corrective_action", form_field("Corrective Action")),
)
REPAIR_RULES = (
    Expectation("has_failure_mode", "failure_mode IS NOT NULL", "drop"),
    Expectation("valid_downtime", "downtime_hours >= 0"),
)

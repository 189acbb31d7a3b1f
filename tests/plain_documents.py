"""Reference line-by-line field extraction from parsed documents, used to verify the document jobs."""

from __future__ import annotations

import re

from tests.support import first

FUNDING_STAGES = "Seed|Series A|Series B|Series C|Public|Bootstrapped"


def extract_form_value(text: str | None, label: str) -> str | None:
    lines = (text or "").split("\n")
    for line, next_line in zip(lines, [*lines[1:], ""]):
        if line.strip().lower() == label.lower():
            return next_line.strip() or None
        for name, colon, value in (part.partition(":") for part in line.split("|")):
            if colon and name.strip().lower() == label.lower():
                return value.strip() or None
    return None


def extract_bullets(text: str) -> list[str]:
    return [line[1:].strip() for line in text.split("\n") if line.startswith("•")]


def _extract_number(pattern: str, text: str | None, number_type=int):
    matched_text = first(pattern, text)
    return matched_text and number_type(matched_text.replace(",", ""))


def _extract_form_fields(text: str, **labels: str) -> dict:
    return {name: extract_form_value(text, label) for name, label in labels.items()}


def product_sheet(text: str) -> dict:
    rates = [
        float(rate)
        for rate in re.findall(r"([\d.]+)%", extract_form_value(text, "APR") or "")
    ] or [None]
    return {
        **_extract_form_fields(
            text,
            product_id="Product ID",
            product_name="Product Name",
            product_type="Type",
        ),
        "apr_low": rates[0],
        "apr_high": rates[-1],
        "min_income_usd": _extract_number(
            r"\$([\d,]+)", extract_form_value(text, "Minimum Income")
        ),
        "max_amount_usd": _extract_number(
            r"\$([\d,]+)", extract_form_value(text, "Maximum Amount")
        ),
        "key_benefit": next(iter(extract_bullets(text)), None),
    }


def ban_appeal(text: str) -> dict:
    return {
        **_extract_form_fields(text, player_id="Player ID", ban_reason="Ban Reason"),
        "account_age_years": _extract_number(
            r"^\d+", extract_form_value(text, "Account Age")
        ),
        "evidence_provided": bool(extract_bullets(text)),
    }


def company_profile(text: str) -> dict:
    flattened_text = text.replace("\n", " ")
    stage = first(rf"\b({FUNDING_STAGES})\b", flattened_text)
    return {
        **_extract_form_fields(
            text, company_name="Company", primary_pain_point="Main Challenge"
        ),
        "industry_sector": first(r"(\w+) sector\b", flattened_text),
        "employee_count": _extract_number(r"(\d[\d,]*) employees\b", flattened_text),
        "funding_stage": stage and stage.title(),
    }


def satisfaction_form(text: str) -> dict:
    score = _extract_number(r"^[-+]?\d+", extract_form_value(text, "NPS Score"))
    label = (
        None
        if score is None
        else ["detractor", "passive", "promoter"][(score >= 7) + (score >= 9)]
    )
    follow_up = first("^(yes|no)", extract_form_value(text, "Follow-up Required"))
    return {
        **_extract_form_fields(
            text, customer_id="Customer ID", issue_type="Issue Type"
        ),
        "nps_score": score,
        "nps_label": label,
        "follow_up_required": follow_up and follow_up.lower() == "yes",
    }


def inspection_report(text: str) -> dict:
    severity = extract_form_value(text.lower(), "Severity")
    batch = extract_form_value(text, "Component Batch")
    actions = {
        "critical": "critical_stop_production",
        "major": "major_schedule_maintenance",
    }
    return {
        **_extract_form_fields(
            text,
            report_id="Report ID",
            failure_mode="Failure Mode",
            failure_category="Category",
        ),
        **_extract_form_fields(
            text, root_cause="Root Cause", corrective_action="Corrective Action"
        ),
        "severity": severity,
        "severity_action": actions.get(severity, "minor_monitor_only"),
        "component_batch_id": batch and batch.upper().replace(" ", "-"),
        "supplier_involved": extract_form_value(text, "Supplier") is not None,
        "downtime_hours": _extract_number(
            r"^[-+]?[\d.]+", extract_form_value(text, "Downtime (hours)"), float
        ),
    }


PARSERS = {
    "fins": product_sheet,
    "gaming": ban_appeal,
    "dnb": company_profile,
    "telco": satisfaction_form,
    "mfg": inspection_report,
}


def extract_fields(vertical: str, text: str | None) -> dict:
    """Extract the fields stated explicitly in a document. All fields are null if it is unreadable."""
    return PARSERS[vertical](text) if text else dict.fromkeys(PARSERS[vertical](""))


def evaluate_rules(vertical: str, text: str | None) -> dict[str, bool]:
    """Evaluate the vertical's data quality rules. The last rule determines whether the document is dropped."""
    fields = {
        name: value
        for name, value in extract_fields(vertical, text).items()
        if value is not None
    }
    return {
        "fins": {
            "has_product_name": "product_name" in fields,
            "valid_apr": 0 < fields.get("apr_low", 0) <= fields.get("apr_high", 0),
        },
        "gaming": {"has_recommendation": bool(text)},
        "dnb": {"has_company": "company_name" in fields, "scored": bool(text)},
        "telco": {"has_nps": fields.get("nps_score", -1) >= 0},
        "mfg": {
            "has_failure_mode": "failure_mode" in fields,
            "valid_downtime": fields.get("downtime_hours", -1) >= 0,
        },
    }[vertical]


def passes(vertical: str, text: str | None) -> bool:
    return list(evaluate_rules(vertical, text).values())[-1]

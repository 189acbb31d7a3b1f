"""Registry of source tables and document types for the five verticals."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from siftline.operators.quality import Expectation
from siftline.presets import dnb, fins, gaming, mfg, telco
from siftline.presets.common import DocumentKind

TABLES = {
    "fins": ("merchant_transactions", "merchant_canonical", "product_documents"),
    "gaming": ("chat_logs", "player_reports"),
    "dnb": ("prospect_companies", "icp_profiles"),
    "telco": ("customer_calls", "resolution_playbooks"),
    "mfg": ("components", "maintenance_logs"),
}

DOCUMENTS = {
    "fins": fins.PRODUCT_SHEET,
    "gaming": gaming.BAN_APPEAL,
    "dnb": dnb.COMPANY_PROFILE,
    "telco": telco.SATISFACTION_SURVEY,
    "mfg": mfg.INSPECTION_REPORT,
}

# Default lexicons and entity extractors for the SQL functions. Free-text extractors come before form extractors.
LEXICONS = (
    gaming.MODERATION,
    gaming.INCIDENTS,
    dnb.LEAD_SIGNALS,
    *telco.CALL_LEXICONS.values(),
    telco.ISSUES,
    telco.SENTIMENT,
    telco.NPS_LEXICON,
    *mfg.LOG_LEXICONS.values(),
    mfg.FAILURE_MODES,
    fins.RISK_CUES,
)
ENTITY_EXTRACTORS = (
    fins.PRODUCT_ENTITIES,
    gaming.REPORT_ENTITIES,
    dnb.PROSPECT_ENTITIES,
    telco.CALL_ENTITY_EXTRACTORS,
    mfg.NOTE_ENTITY_EXTRACTORS,
    *(kind.entities for kind in DOCUMENTS.values()),
)

ALL = "all"


def resolve_verticals(name: str) -> list[str]:
    """Return the named vertical as a list, or every vertical for "all", ignoring case and surrounding whitespace."""
    normalised = name.strip().lower()
    if normalised != ALL and normalised not in TABLES:
        raise ValueError(
            f"unknown vertical {name!r}; choose from {', '.join(TABLES)} or {ALL}"
        )
    return list(TABLES) if normalised == ALL else [normalised]


def get_document_rules(kinds: Mapping[str, DocumentKind]) -> list[Expectation]:
    """Return the data quality expectations for ``kinds``, each scoped to the rows of its own ``vertical``."""
    return [
        replace(rule, scope=f"vertical = '{name}'")
        for name, kind in kinds.items()
        for rule in kind.expectations
    ]

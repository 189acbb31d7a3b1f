"""Rules and helpers shared across verticals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
)

from siftline.functions.fields import Field
from siftline.functions.lexicon import Lexicon
from siftline.functions.rules import WORDS, Rule, capture
from siftline.functions.text import fold, map_values_with_default
from siftline.operators.quality import Expectation


@dataclass(frozen=True)
class DocumentKind:
    """Extraction config for a vertical's uploaded documents.

    ``backlog_fields`` populate the one-off backfill table. ``layer_fields`` and ``expectations`` apply to
    the incremental layers. ``entities`` are extracted verbatim.
    """

    backlog_table: str
    backlog_fields: Sequence[Field]
    layer_fields: Sequence[Field]
    expectations: Sequence[Expectation]
    entities: Mapping[str, Rule]


FIRST_BULLET = capture(r"(?m)^•(.*)")


def coalesce_rules(*rules: Rule) -> Rule:
    """Build a rule that returns the first non-null result of ``rules``."""
    return Rule(coalesce, rules)


def relabel(rule: Rule, mapping: Mapping[str, str], default: str | None = None) -> Rule:
    """Map a rule's values through ``mapping``, using ``default`` for unmapped values and nulls."""
    return rule.then(lambda value: map_values_with_default(value, mapping, default))


def lexicon_from_rule(
    rule: Rule, labels: Sequence[str], default: str | Lexicon | None = None
) -> Lexicon:
    """Build a lexicon that selects the label computed by ``rule``, or ``default`` when the rule returns null."""
    label_words = rule.then(
        lambda label: concat(lit(" "), replace(label, lit("_"), lit(" ")), lit(" "))
    )
    return Lexicon({label: label for label in labels}, default, words=label_words)


def shared_terms(catalog_text_col: str) -> Rule:
    """Build a match validation rule returning words of 4+ characters shared by the text and a catalog column."""

    def intersect_terms(words: Column) -> Column:
        long_words = regexp_extract_all(fold(catalog_text_col), lit(r"(\S{4,})"))
        return coalesce(array_intersect(long_words, split(words, " ")), array())

    return WORDS.then(intersect_terms)

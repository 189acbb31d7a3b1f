"""Rules that extract values from text using native Spark expressions.

A rule is a column expression over the text or over other rules. Rules shared by several fields,
such as the normalised words, are computed once per row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from siftline.functions.text import column, fold, strip

# Building blocks of the extraction patterns.
NUMBER = r"(?<![0-9])[0-9]+(?:\.[0-9]+)?"
PERCENT = NUMBER + "%"
DOLLARS = r"\$[0-9]+(?:,[0-9]{3})*"
RANGE_SEPARATOR = r"\s*(?:-|–|to)\s*"
REST_OF_SENTENCE = "([^.]*)"


@dataclass(frozen=True, eq=False)
class Rule:
    """An extraction rule. ``build`` computes its column from the columns of its ``inputs``."""

    build: Callable[..., Column]
    inputs: tuple[Rule, ...] = ()

    def then(self, transform: Callable[[Column], Column]) -> Rule:
        """Return a rule that applies ``transform`` to this rule's value."""
        return Rule(transform, (self,))

    def inlined(self, text: Column) -> Column:
        """Return the rule as a single expression over ``text``, sharing no intermediate results with other rules."""
        return (
            text
            if self is TEXT
            else self.build(*(rule.inlined(text) for rule in self.inputs))
        )


def derived_rule(*inputs: Rule) -> Callable[[Callable[..., Column]], Rule]:
    """Return a decorator that creates a rule from a function taking the values of ``inputs``."""
    return lambda build: Rule(build, inputs)


# The raw input text.
TEXT = Rule(column)
# Case-folded words, each with a space on both sides.
WORDS = TEXT.then(lambda text: concat(lit(" "), fold(text), lit(" ")))
# One sentence per line. Every line is a substring of the original text.
SENTENCES = TEXT.then(lambda text: regexp_replace(text, r"([.!?])[\s\u00a0]+", "$1\n"))


def capture(pattern: str, source: Rule = TEXT) -> Rule:
    """Extract and trim group 1 of the first case-insensitive match; null if missing or empty."""
    return source.then(
        lambda text: nullif(strip(regexp_extract(text, f"(?idU){pattern}", 1)), lit(""))
    )


def capture_after_keyword(keyword_pattern: str, value_pattern: str) -> Rule:
    """Extract the first ``value_pattern`` match anywhere after the first whole-word ``keyword_pattern`` match."""
    return capture(rf"(?s)\A(?>.*?\b(?:{keyword_pattern})\b).*?({value_pattern})")


def first_matching_phrase(*phrases: str, source: Rule = TEXT) -> Rule:
    """Extract the word or phrase that occurs first in the text, spelled as in ``phrases``."""
    match_rule = capture(rf"\b({'|'.join(map(re.escape, phrases))})\b", source).then(
        fold
    )
    return match_rule.then(
        lambda word: coalesce(
            *(when(word == phrase.lower(), phrase) for phrase in phrases)
        )
    )


def form_field_pattern(label_pattern: str) -> str:
    """Build the regex used by :func:`form_field`, given a regex for the label."""
    return rf"(?m)(?:^|\|)[ \t]*{label_pattern}[ \t]*(?::|\n)([^|\n]*)"


def form_field(label: str) -> Rule:
    """Extract the value after "Label:" up to "|" or the end of the line, or from the adjacent table cell."""
    return capture(form_field_pattern(re.escape(label)))


FIRST_SENTENCE = capture(r"([\p{L}\p{N}].*)", SENTENCES)


def evaluate(
    df: DataFrame, text: Column | str, rules: Iterable[Rule]
) -> tuple[DataFrame, dict[Rule, Column]]:
    """Add a temporary column for each rule and dependency. Return the DataFrame and a rule-to-column mapping."""
    depths = {TEXT: 0}

    def get_depth(rule: Rule) -> int:
        if rule not in depths:
            depths[rule] = 1 + max(map(get_depth, rule.inputs), default=0)
        return depths[rule]

    max_depth = max(map(get_depth, rules), default=0)
    names = {rule: f"_rule_{i}" for i, rule in enumerate(depths)}
    columns = {rule: col(name) for rule, name in names.items()}
    df = df.withColumn(names[TEXT], TEXT.build(text))
    for depth in range(1, max_depth + 1):
        layer = [rule for rule in depths if depths[rule] == depth]
        df = df.withColumns(
            {names[rule]: rule.build(*map(columns.get, rule.inputs)) for rule in layer}
        )
    return df, columns

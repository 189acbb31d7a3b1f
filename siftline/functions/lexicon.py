"""Lexicon-based text classification using cue words, with no training data.

Cues are given as one comma-separated string of lower-case words and phrases. A trailing "*"
matches any suffix. The longest overlapping cue takes precedence, so "happy hour" can mask "happy".
A cue right after a negation is ignored: "not critical" and "no real hazard" produce no match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    arrays_overlap,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    struct,
    when,
)

from siftline.functions.rules import SENTENCES, WORDS, Rule, capture
from siftline.functions.text import string_array, map_values_with_default

# Negation words, and fillers allowed between a negation and its cue. "t" is "n't" after normalisation.
_NEGATIONS = "no not never nor without hardly t".split()
_FILLERS = "a an any very so too that really real particularly longer".split()


def split_cues(cues: str) -> list[str]:
    """Split a comma-separated string into cues, normalised the same way as the input text."""
    phrases = [
        (" ".join(_tokenise(cue)), cue.rstrip().endswith("*"))
        for cue in cues.split(",")
    ]
    return [phrase + "*" * is_stem for phrase, is_stem in phrases if phrase]


def _tokenise(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.upper().lower())


def _cue_alternation(cues: Iterable[str], word_end: str) -> str:
    """Build a regex matching any cue, longest first, grouped by first character so few cues are tried per word."""
    sorted_cues = sorted(
        set(cues), key=lambda cue: (cue[0], -len(cue.rstrip("*")), cue)
    )
    branches = []
    for first_char, group in groupby(sorted_cues, key=lambda cue: cue[0]):
        suffixes = (
            cue[1:-1] if cue.endswith("*") else cue[1:] + word_end for cue in group
        )
        branches.append(f"{first_char}(?:{'|'.join(suffixes)})")
    return "|".join(branches) or "(?!)"


def _cue_pattern(cues: Iterable[str], negatable: bool) -> str:
    """Build a regex capturing a cue in normalised text as group 1. The lookbehind only runs where a cue follows."""
    alternation = _cue_alternation(cues, "(?= )")
    negation = f" (?:{'|'.join(_NEGATIONS)})(?: (?:{'|'.join(_FILLERS)}))? "
    return (
        f" (?={alternation})(?<!{negation})({alternation})"
        if negatable
        else f" ({alternation})"
    )


def contains_any_cue(cues: str, words: Rule = WORDS, negatable: bool = True) -> Rule:
    """Build a rule that checks whether the text contains any of the cues."""
    pattern = _cue_pattern(split_cues(cues), negatable)
    return words.then(lambda text: regexp_like(text, lit(pattern)))


def first_cue_verbatim(cues: str) -> Rule:
    """Build a rule that extracts the first cue exactly as it appears in the text."""
    return capture(rf"\b((?:{_raw_cue_alternation(cues)})\w*)")


def first_sentence_with_cue(cues: str, speaker: str | None = None) -> Rule:
    """Extract the first sentence containing a cue, optionally only among those that start a speaker's turn."""
    prefix = f"{re.escape(speaker)}:" if speaker else ""
    return capture(
        rf"(?m)^{prefix}(.*?\b(?:{_raw_cue_alternation(cues)}).*)", SENTENCES
    )


def _raw_cue_alternation(cues: str) -> str:
    return _cue_alternation(split_cues(cues), r"\b").replace(" ", r"[^\w\n]+")


@dataclass(frozen=True)
class Lexicon:
    """Cues for each label, and a strategy for choosing among the matching labels.

    ``pick`` is "most" (most distinct cues, ties go to the earlier label), "first" (the earliest cue
    in the text) or "priority" (the first label in ``cues`` with a match). Text with no match gets
    ``default``, which is a label or a fallback lexicon; if unset, the first label is used. ``ignore``
    lists phrases that only mask other cues. Topic cues should not be ``negatable``: "no signal" is
    still about the signal.
    """

    cues: Mapping[str, str] = field(default_factory=dict)
    default: str | Lexicon | None = None
    pick: Literal["most", "first", "priority"] = "most"
    ignore: str = ""
    words: Rule = WORDS
    negatable: bool = True

    def labels(self) -> list[str]:
        defaults = (
            self.default.labels()
            if isinstance(self.default, Lexicon)
            else [self.default]
        )
        return [label for label in dict.fromkeys([*self.cues, *defaults]) if label]

    def all_cues(self) -> str:
        return ", ".join(self.cues.values())

    def renamed(
        self, label_mapping: Mapping[str, str], default: str | Lexicon | None = None
    ) -> Lexicon:
        """Return a relabelled copy. Labels mapped to the same name are merged, and unmapped labels are dropped."""
        merged: dict[str, str] = {}
        for old_label, new_label in label_mapping.items():
            merged[new_label] = f"{merged.get(new_label, '')}, {self.cues[old_label]}"
        return replace(self, cues=merged, default=default)

    def chain(self) -> list[Lexicon]:
        """Return this lexicon followed by its fallback lexicons, in order."""
        return [
            self,
            *(self.default.chain() if isinstance(self.default, Lexicon) else ()),
        ]

    def pattern(self) -> str:
        """Return a regex that matches every cue and ignored phrase in normalised text."""
        return _cue_pattern(
            split_cues(f"{self.all_cues()}, {self.ignore}"), self.negatable
        )

    def stems(self) -> dict[str, list[str]]:
        """Return each label's cues in the form captured by :meth:`pattern`."""
        return {
            label: [cue.rstrip("*") for cue in split_cues(label_cues)]
            for label, label_cues in self.cues.items()
        }

    def choose(self, labels: Sequence[str] | None = None) -> Rule:
        """Build a rule that assigns one of ``labels``. Words in unknown label names act as fallback cues."""
        known, chain = self.labels(), self.chain()
        labels = list(known if labels is None else labels)
        fallback = Lexicon(
            {
                label: ", ".join(_tokenise(label))
                for label in labels
                if label not in known
            },
            negatable=False,
        )
        votes = [
            lexicon._vote(labels)
            for lexicon in (*chain, fallback)
            if set(lexicon.cues) & set(labels)
        ]
        default = chain[-1].default if chain[-1].default in labels else labels[0]
        return Rule(lambda *choices: coalesce(*choices, lit(default)), tuple(votes))

    def _vote(self, labels: Sequence[str]) -> Rule:
        """Build a rule that selects one of ``labels`` using only this lexicon's cues; null if none match."""
        pattern, all_stems = self.pattern(), self.stems()
        label_order = labels if self.pick == "most" else all_stems
        stems = {
            label: all_stems[label]
            for label in label_order
            if label in all_stems and label in labels
        }
        if self.pick == "first" and not self.ignore and stems == all_stems:
            # Later cues cannot change the label, so stop at the first match.
            match_rule, select_label = (
                self.words.then(lambda text: regexp_extract(text, pattern, 1)),
                _lookup_cue_label,
            )
        else:
            match_rule = self.words.then(
                lambda text: regexp_extract_all(text, lit(pattern))
            )
            select_label = {
                "most": _label_by_most_cues,
                "first": _label_by_first_cue,
                "priority": _first_matching_label,
            }[self.pick]
        return match_rule.then(lambda matches: select_label(matches, stems))


def _label_by_most_cues(matches: Column, cues: Mapping[str, list[str]]) -> Column:
    candidates = [
        struct(
            array_size(array_intersect(matches, string_array(stems))).alias("votes"),
            lit(-i).alias("place"),
            lit(label).alias("label"),
        )
        for i, (label, stems) in enumerate(cues.items())
    ]
    no_match = expr("struct(0 AS votes, 1 AS place, CAST(NULL AS STRING) AS label)")
    return greatest(no_match, *candidates)["label"]


def _label_by_first_cue(matches: Column, cues: Mapping[str, list[str]]) -> Column:
    eligible_cues = string_array(cue for stems in cues.values() for cue in stems)
    return _lookup_cue_label(get(array_intersect(matches, eligible_cues), 0), cues)


def _lookup_cue_label(matched_cue: Column, cues: Mapping[str, list[str]]) -> Column:
    return map_values_with_default(
        matched_cue,
        {cue: label for label, stems in reversed(cues.items()) for cue in stems},
    )


def _first_matching_label(matches: Column, cues: Mapping[str, list[str]]) -> Column:
    return coalesce(
        *(
            when(arrays_overlap(matches, string_array(stems)), label)
            for label, stems in cues.items()
        )
    )

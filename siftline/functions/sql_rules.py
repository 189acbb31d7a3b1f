"""Generate SQL function bodies from the same lexicons and entity rules that the operators use.

A call passes its labels as an array and uses the lexicon that covers the most labels. For a literal
array, the optimiser resolves that choice and prunes the rest of the body. Each entity is extracted by
the first rule with its name, regardless of which other entities are requested.
"""

from __future__ import annotations

import json
from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from siftline.functions.fields import VALUE_PATTERNS
from siftline.functions.lexicon import Lexicon
from siftline.functions.rules import WORDS, Rule, form_field_pattern

_STEP = "STRUCT<pattern: STRING, pick: STRING, reader: INT, labels: ARRAY<STRING>, stems: ARRAY<ARRAY<STRING>>>"
_LEXICON = f"STRUCT<known: ARRAY<STRING>, otherwise: STRING, steps: ARRAY<{_STEP}>>"

# A label is a candidate if it was requested and one of its cues matched. The lowest rank value is selected.
_CUE_VOTE = f"""cue_vote(hits ARRAY<STRING>, step {_STEP}, asked ARRAY<STRING>) RETURNS STRING
    RETURN array_min(zip_with(step.labels, step.stems, (label, stems) ->
        if(array_contains(asked, label) AND arrays_overlap(hits, stems), struct(
            CASE step.pick WHEN 'most' THEN -array_size(array_intersect(hits, stems))
                           WHEN 'first' THEN array_position(hits, array_intersect(hits, stems)[0])
                           ELSE 0 END AS rank,
            array_position(if(step.pick = 'most', asked, step.labels), label) AS place,
            label AS label), NULL))).label"""

_NAME_VOTE = r"""name_vote(words ARRAY<STRING>, asked ARRAY<STRING>) RETURNS STRING
    RETURN array_min(filter(transform(asked, (label, place) -> struct(
        -array_size(array_intersect(regexp_extract_all(lower(label), r'([\p{L}\p{N}]+)'), words)) AS rank,
        place AS place,
        label AS label)), ballot -> ballot.rank < 0)).label"""


def quoted(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"ARRAY({', '.join(map(quoted, values))})"


def as_sql(spark: SparkSession, columns: Sequence[Column]) -> list[str]:
    """Convert expressions over a string column named ``text`` to SQL strings."""
    aliased = [column.alias("value") for column in columns]
    resolved = (
        spark.sql("SELECT '' AS text")
        .select(*aliased)
        ._jdf.queryExecution()
        .analyzed()
        .projectList()
    )
    return [resolved.apply(i).child().sql() for i in range(len(aliased))]


def classify_definitions(spark: SparkSession, lexicons: Sequence[Lexicon]) -> list[str]:
    """Return SQL definitions for ``ai_classify`` and its helpers, mirroring :meth:`Lexicon.choose`."""
    word_rules = list(
        dict.fromkeys(
            [WORDS, *(step.words for lexicon in lexicons for step in lexicon.chain())]
        )
    )
    word_exprs = as_sql(spark, [rule.inlined(col("text")) for rule in word_rules])

    def serialise_lexicon(lexicon: Lexicon) -> dict:
        steps = [
            {
                "pattern": step.pattern(),
                "pick": step.pick,
                "reader": word_rules.index(step.words),
            }
            | {"labels": list(step.cues), "stems": list(step.stems().values())}
            for step in lexicon.chain()
        ]
        return {
            "known": lexicon.labels(),
            "otherwise": lexicon.chain()[-1].default,
            "steps": steps,
        }

    def build_vote_sql(step: str) -> str:
        when_clauses = " ".join(
            f"WHEN {i} THEN {expr}" for i, expr in enumerate(word_exprs)
        )
        return f"cue_vote(regexp_extract_all(CASE {step}.reader {when_clauses} END, {step}.pattern), {step}, asked)"

    votes = [
        build_vote_sql(f"get(lexicon.steps, {i})")
        for i in range(max(len(lex.chain()) for lex in lexicons))
    ]
    lexicons_sql = f"from_json({quoted(json.dumps([serialise_lexicon(lex) for lex in lexicons]))}, 'ARRAY<{_LEXICON}>')"
    unknown = "array_except(asked, lexicon.known)"
    return [
        _CUE_VOTE,
        _NAME_VOTE,
        f"""lexicon_choice(text STRING, lexicon {_LEXICON}, asked ARRAY<STRING>) RETURNS STRING
        RETURN coalesce({", ".join(votes)},
                        name_vote(if(array_size({unknown}) > 0, split({word_exprs[0]}, ' '), NULL), {unknown}),
                        if(array_contains(asked, lexicon.otherwise), lexicon.otherwise, get(asked, 0)))""",
        rf"""ai_classify(text STRING, labels ARRAY<STRING>) RETURNS STRING
        RETURN if(text RLIKE r'[\p{{L}}\p{{N}}]', lexicon_choice(
            text, get({lexicons_sql}, {_best_match_sql("labels", [lex.labels() for lex in lexicons])}), labels), NULL)""",
    ]


def extract_definition(
    spark: SparkSession, entity_rules: Sequence[Mapping[str, Rule]]
) -> str:
    """Return the SQL definition of ``ai_extract``.

    A name without a rule falls back to a "Name: value" line, then to the value pattern for its last word.
    """
    rules = ChainMap(*entity_rules)
    exprs = as_sql(spark, [rule.inlined(col("text")) for rule in rules.values()])
    when_clauses = " ".join(
        f"WHEN {quoted(name)} THEN {expr}"
        for name, expr in zip(rules, exprs, strict=True)
    )

    label_pattern = r"regexp_replace(name, r'[^\p{L}\p{N}]+', '[ _-]')"
    form_pattern = f"replace({quoted('(?idU)' + form_field_pattern('<label>'))}, '<label>', {label_pattern})"
    patterns = ", ".join(
        f"{quoted(word)}, {quoted(pattern)}" for word, pattern in VALUE_PATTERNS.items()
    )
    value_pattern = (
        f"try_element_at(map({patterns}), lower(substring_index(name, '_', -1)))"
    )
    matches = f"array(trim(regexp_extract(text, {form_pattern})), coalesce(regexp_extract(text, {value_pattern}, 0), ''))"
    return f"""ai_extract(text STRING, names ARRAY<STRING>) RETURNS MAP<STRING, STRING>
        RETURN if(text IS NULL, NULL, map_from_arrays(names, transform(names, name ->
            CASE name {when_clauses} ELSE get(array_remove({matches}, ''), 0) END)))"""


def _best_match_sql(requested: str, name_lists: Iterable[Iterable[str]]) -> str:
    """Return SQL for the index of the first name list with the largest overlap with the array ``requested``."""
    candidates = (
        f"struct(-array_size(array_intersect({requested}, {sql_array_literal(names)})), {i} AS place)"
        for i, names in enumerate(name_lists)
    )
    return f"array_min(array({', '.join(candidates)})).place"

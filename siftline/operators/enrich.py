"""Extraction and classification: typed columns from a text column, on batches and streams alike.

Without ``model`` the fields' rules run as native expressions, with no shuffle and no Python. With
it, all fields of a text come from one schema-constrained call to that endpoint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from siftline.functions.fields import (
    Field,
    validate_names,
    entity_fields,
    fields_from_example,
    label_field,
    response_format,
)
from siftline.functions.lexicon import Lexicon
from siftline.functions.rules import TEXT, Rule, evaluate
from siftline.functions.text import column, string_array, text_or_null
from siftline.operators.prompts import query_distinct_prompts, validate_replies

EXTRACTION_INSTRUCTION = "Fill in the JSON fields from the text below. Use null for anything that it does not say."
CLASSIFICATION_INSTRUCTION = (
    "For each JSON field, choose the label that best fits the text below."
)


def enrich(
    rows: DataFrame,
    text: Column | str,
    fields: Sequence[Field],
    *,
    into: str | None = None,
    model: str | None = None,
    instruction: str = EXTRACTION_INSTRUCTION,
    skip_wordless: bool = True,
) -> DataFrame:
    """Add a column per field, or one struct named ``into``, from a single reading of each text.

    Null text gives nulls and no model call, and with ``skip_wordless`` so does text without a letter
    or digit. With a model, ``model_status`` tells a failed call or a faulty reply from a fact that
    is merely absent.
    """
    validate_names([field.name for field in fields], "field names")
    text = text_or_null(text) if skip_wordless else column(text)
    if model is None:
        frame, values, present = _extract_with_rules(rows, text, fields)
    else:
        frame, values, present = _extract_with_model(
            rows, text, fields, model, instruction
        )
    if into:
        added = {
            into: when(
                present, struct(*(value.alias(name) for name, value in values.items()))
            )
        }
    else:
        added = {name: when(present, value) for name, value in values.items()}
    if model:
        added["model_status"] = when(present, col("reply_status")).otherwise(
            col("answer.status")
        )
    kept = [name for name in rows.columns if name not in added]
    return frame.select(*kept, *(value.alias(name) for name, value in added.items()))


def _extract_with_rules(
    rows: DataFrame, text: Column, fields: Sequence[Field]
) -> tuple[DataFrame, dict, Column]:
    rules = [field.offline_rule() for field in fields]
    frame, results = evaluate(rows, text, rules)
    values = {}
    for field, rule in zip(fields, rules):
        value = results[rule].try_cast(field.type)
        if field.labels:
            value = when(array_contains(string_array(field.labels), value), value)
        values[field.name] = value
    return frame, values, isnotnull(results[TEXT])


def _extract_with_model(
    rows: DataFrame, text: Column, fields: Sequence[Field], model: str, instruction: str
) -> tuple[DataFrame, dict, Column]:
    prompt = concat(lit(f"{instruction}\n\n"), text)
    frame = validate_replies(
        query_distinct_prompts(rows, prompt, model, response_format(fields)),
        "answer.reply",
        fields,
    )
    return (
        frame,
        {field.name: col("reply_fields")[field.name] for field in fields},
        expr("answer.status = 'ok'"),
    )


def classify(
    rows: DataFrame,
    text: Column | str,
    label_sets: Mapping[str, Sequence[str]],
    lexicons: Mapping[str, Lexicon] | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Add one column per named label list, each holding the best label of its own list."""
    fields = [
        label_field(name, labels, (lexicons or {}).get(name))
        for name, labels in label_sets.items()
    ]
    return enrich(
        rows, text, fields, model=model, instruction=CLASSIFICATION_INSTRUCTION
    )


def extract_entities(
    rows: DataFrame,
    text: Column | str,
    names: Sequence[str],
    rules: Mapping[str, Rule] | None = None,
    *,
    into: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Add the named entities as strings, null where absent."""
    return enrich(rows, text, entity_fields(names, rules), into=into, model=model)


def extract_like(
    rows: DataFrame,
    text: Column | str,
    example: str,
    rules: Mapping[str, Rule] | None = None,
    *,
    into: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Add fields that are named and typed like the sample JSON object ``example``."""
    return enrich(
        rows, text, fields_from_example(example, rules), into=into, model=model
    )

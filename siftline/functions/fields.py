"""Typed fields: one declaration defines the column type, the offline rule and the model's JSON schema."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, translate

from siftline.functions.lexicon import Lexicon
from siftline.functions.rules import DOLLARS, PERCENT, Rule, capture, form_field_pattern

# Maps a field's Spark type to its JSON Schema type.
JSON_TYPES = {
    "string": "string",
    "bigint": "integer",
    "double": "number",
    "boolean": "boolean",
}

# Fallback value regexes for fields without an explicit rule, keyed by a word in the field name.
VALUE_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+\.[\w.-]*\w",
    "phone": r"(?<![\w-])\+?[0-9][0-9 ().-]{8,}[0-9]\b",
    "url": r"\bhttps?://\S*[\w/]",
    "date": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})\b",
    "amount": DOLLARS + r"(?:\.[0-9]+)?",
    "price": DOLLARS + r"(?:\.[0-9]+)?",
    "rate": PERCENT,
    "percent": PERCENT,
}


@dataclass(frozen=True)
class Field:
    """A value to extract from each text. If set, ``labels`` lists the only allowed values."""

    name: str
    rule: Rule | None = None
    type: str = "string"
    labels: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.type not in JSON_TYPES:
            raise ValueError(
                f"field {self.name!r}: type must be one of {', '.join(JSON_TYPES)}"
            )
        if self.labels is not None:
            validate_names(self.labels, f"labels of {self.name!r}")

    def offline_rule(self) -> Rule:
        """Return the explicit rule, else match label words, else a "Name: value" line or a known value pattern."""
        if self.rule:
            return self.rule
        if self.labels:
            return Lexicon().choose(self.labels)
        words = re.findall(r"[^\W_]+", self.name.lower())
        form_rule = capture(form_field_pattern("[ _-]".join(words)))
        fallback_rules = [
            capture(f"({VALUE_PATTERNS[word]})")
            for word in words
            if word in VALUE_PATTERNS
        ]
        rule = Rule(coalesce, (form_rule, *fallback_rules))
        return rule.then(_leading_number) if self.type in ("bigint", "double") else rule


def _leading_number(text: Column) -> Column:
    return regexp_extract(translate(text, "$,", ""), r"^[-+]?[0-9]+(?:\.[0-9]+)?", 0)


def validate_names(names: Sequence[str], description: str) -> None:
    """Raise ``ValueError`` unless ``names`` is a non-empty list of unique, non-empty names."""
    if isinstance(names, str) or not names or not all(names):
        raise ValueError(f"{description} must be a non-empty list of non-empty names")
    if len(set(names)) < len(names):
        raise ValueError(f"{description} must not repeat: {list(names)}")


def label_field(
    name: str, labels: Sequence[str], lexicon: Lexicon | None = None
) -> Field:
    """Create a field whose value is exactly one of ``labels``."""
    validate_names(labels, f"labels of {name!r}")
    return Field(name, (lexicon or Lexicon()).choose(labels), labels=tuple(labels))


def entity_fields(
    names: Sequence[str], rules: Mapping[str, Rule] | None = None
) -> list[Field]:
    """Create one string field per entity name."""
    validate_names(names, "entity names")
    return [Field(name, (rules or {}).get(name)) for name in names]


def fields_from_example(
    example: str, rules: Mapping[str, Rule] | None = None
) -> list[Field]:
    """Infer field names and types from a sample JSON object; 0.0 is inferred as double."""
    sample = json.loads(example)
    if not isinstance(sample, dict) or not sample:
        raise ValueError("the sample must be a JSON object with at least one key")
    types = {bool: "boolean", int: "bigint", float: "double"}
    return [
        Field(name, (rules or {}).get(name), types.get(type(value), "string"))
        for name, value in sample.items()
    ]


def select_fields(fields: Iterable[Field], *names: str) -> list[Field]:
    """Return the named fields in the requested order."""
    by_name = {field.name: field for field in fields}
    return [by_name[name] for name in names]


def struct_ddl(fields: Iterable[Field]) -> str:
    """Return the fields' DDL schema string, for parsing a model response with ``from_json``."""
    return ", ".join(
        f"`{field.name.replace('`', '``')}` {field.type}" for field in fields
    )


def response_format(fields: Iterable[Field]) -> str:
    """Build the JSON Schema response format that constrains model output to these fields."""
    properties = {
        field.name: {
            "type": JSON_TYPES[field.type],
            **({"enum": list(field.labels)} if field.labels else {}),
        }
        for field in fields
    }
    schema = {"type": "object", "properties": properties}
    return json.dumps(
        {"type": "json_schema", "json_schema": {"name": "response", "schema": schema}}
    )

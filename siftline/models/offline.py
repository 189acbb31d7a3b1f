"""Offline stub clients for testing jobs at no cost, without a network or a real language model."""

from __future__ import annotations

import hashlib
import json
import re

from siftline.functions.rules import form_field_pattern

MAX_DRY_RUN_PROMPT_LENGTH = 8000


class DryRunClient:
    """Returns the prompt's SHA-256 digest and simulates service failures, for dry runs of batch jobs.

    One prompt in sixteen times out on its first attempt, and prompts over the length limit are always rejected.
    """

    def __init__(self) -> None:
        self._timed_out: set[str] = set()

    def __call__(self, prompt: str, response_format: str | None) -> str:
        if len(prompt) > MAX_DRY_RUN_PROMPT_LENGTH:
            raise ValueError("the prompt exceeds the context window")
        digest = hashlib.sha256(prompt.encode()).hexdigest()
        if digest.startswith("0") and digest not in self._timed_out:
            self._timed_out.add(digest)
            raise TimeoutError("the endpoint is busy")
        self._timed_out.discard(digest)
        return digest


def first_line(prompt: str, response_format: str | None) -> str:
    """Return the prompt's first line."""
    return prompt.partition("\n")[0]


def quote_record(prompt: str, response_format: str | None) -> str:
    """Extract the record's two most relevant sentences from a "question, blank line, record" prompt."""
    question, _, record = prompt.partition("\n\n")
    question_words = _long_words(question)
    sentences = list(dict.fromkeys(re.split(r"(?<=[.!?])\s+|\n+", record.strip())))

    def score_sentence(sentence: str) -> tuple[bool, int]:
        words = _long_words(sentence)
        return not sentence.endswith("?"), len(words) + 2 * len(words & question_words)

    top_sentences = sorted(sentences, key=score_sentence, reverse=True)[:2]
    return " ".join(sentence for sentence in sentences if sentence in top_sentences)


def read_form(prompt: str, response_format: str | None) -> str:
    """Extract the JSON response schema's fields from the prompt's "Field name: value" lines and table cells."""
    reply = {}
    for name, field_schema in json.loads(response_format)["json_schema"]["schema"][
        "properties"
    ].items():
        label_pattern = "[ _(-]+".join(map(re.escape, name.split("_"))) + r"\)?"
        match = re.search(form_field_pattern(label_pattern), prompt, re.IGNORECASE)
        reply[name] = (
            _cast_value(match[1].strip(), field_schema["type"]) if match else None
        )
    return json.dumps(reply)


def _cast_value(value: str, json_type: str) -> str | float | bool | None:
    if json_type == "boolean":
        return {"yes": True, "true": True, "no": False, "false": False}.get(
            re.match(r"\w*", value.lower())[0]
        )
    if json_type in ("integer", "number"):
        match = re.match(r"([-+]?[0-9]+)(\.[0-9]+)?", re.sub("[$,]", "", value))
        return match and (int(match[1]) if json_type == "integer" else float(match[0]))
    return value or None


def _long_words(text: str) -> set[str]:
    return set(re.findall(r"[^\W\d_]{5,}", text.lower()))

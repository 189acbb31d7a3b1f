"""Sending prompts to a language model, and holding its JSON replies to declared fields."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrow_udf,
    coalesce,
    concat,
    count,
    expr,
    isnull,
    lit,
    schema_of_variant,
    struct,
    try_element_at,
    try_parse_json,
    when,
)

from siftline.functions.fields import Field
from siftline.functions.text import column, digest, string_array
from siftline.models.endpoints import ModelResponse, get_endpoint
from siftline.operators.checkpoints import SizedTable, materialise_and_measure
from siftline.operators.joins import lookup_join
from siftline.session import get_parallelism
from siftline.sources.store import TableStore

log = logging.getLogger(__name__)

# A lost task asks its prompts again, so tasks are kept short however few bytes they hold.
PROMPTS_PER_TASK = 10_000

_ANSWER_TYPE = pa.struct([(name, pa.string()) for name in ModelResponse._fields])

# The variant types that a JSON value may have, for each field type.
_ACCEPTED_TYPE_PATTERNS = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": r"BIGINT|DECIMAL\(\d+,0\)",
    "double": "BIGINT|DOUBLE|DECIMAL.*",
}


def query_model(
    prompt: Column | str, model: str, response_format: str | None = None
) -> Column:
    """A struct of status ("ok", "failed" or "skipped"), reply and error. Works on streams too.

    A failed call never fails the task. Every action asks again, so store the answers before use.
    """
    endpoint = get_endpoint(model)

    @arrow_udf("status STRING, reply STRING, error STRING")
    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = endpoint.connect()
        for prompts in batches:
            yield pa.array(
                endpoint.answer(
                    client, [(each, response_format) for each in prompts.to_pylist()]
                ),
                _ANSWER_TYPE,
            )

    # Otherwise the optimiser may copy the call into a filter and pay for every row twice.
    return call_model.asNondeterministic()(prompt)


def query_distinct_prompts(
    rows: DataFrame, prompt: Column, model: str, response_format: str | None = None
) -> DataFrame:
    """Add ``answer``, paying once per distinct prompt of the table. The calls are made right away.

    A stream has no whole table, so there a prompt is sent once per Arrow batch.
    """
    get_endpoint(model)
    if rows.isStreaming:
        return rows.withColumn("answer", query_model(prompt, model, response_format))
    distinct = materialise_and_measure(
        rows.select(prompt.alias("prompt")).dropna().distinct()
    )
    tasks = max(get_parallelism(rows.sparkSession), distinct.count // PROMPTS_PER_TASK)
    prompts = distinct.rows.repartition(tasks, "prompt")
    answers = prompts.select(
        digest("prompt").alias("_asked"),
        query_model("prompt", model, response_format).alias("answer"),
    )
    answered = lookup_join(
        rows.withColumn("_asked", digest(prompt)),
        _materialize_answers(answers, model),
        "_asked",
        "left",
    )
    skipped = expr(
        "struct('skipped' AS status, string(NULL) AS reply, string(NULL) AS error)"
    )
    return answered.select(*rows.columns, coalesce("answer", skipped).alias("answer"))


def _materialize_answers(answers: DataFrame, model: str) -> SizedTable:
    """Store the answers, and warn of failed calls, which would otherwise show only as nulls."""
    calls = Observation()
    metrics = count("answer.error").alias("failed"), F.min("answer.error").alias(
        "example"
    )
    stored = materialise_and_measure(answers.observe(calls, *metrics))
    seen = calls.get
    if seen["failed"]:
        log.warning(
            "%s failed on %d of %d prompts, such as: %s",
            model,
            seen["failed"],
            stored.count,
            seen["example"],
        )
    return stored


def validate_replies(
    rows: DataFrame, reply: Column | str, fields: Sequence[Field]
) -> DataFrame:
    """Add ``reply_fields``, a typed struct, and ``reply_status``, the first fault or "ok".

    The faults are "malformed" (not a JSON object), "wrong_type" and "off_list". A faulty field
    becomes null while the others keep their values. Missing and unknown keys are no fault.
    """
    # The parser ignores text after a complete value, but not inside an array.
    wrapped = try_parse_json(concat(lit("["), column(reply), lit("]")))
    objects = wrapped.try_cast("array<map<string,variant>>")
    parsed = rows.withColumn("_objects", objects).selectExpr(
        "*", "if(size(_objects) = 1, _objects[0], NULL) AS _reply"
    )
    values = []
    mistyped = [lit(False)]
    off_list = [lit(False)]
    for field in fields:
        raw = try_element_at("_reply", lit(field.name))
        kind = schema_of_variant(raw)
        value = when(
            kind.rlike(f"^(?:{_ACCEPTED_TYPE_PATTERNS[field.type]})$"),
            raw.try_cast(field.type),
        )
        mistyped.append((kind != "VOID") & value.isNull())
        if field.labels:
            listed = array_contains(string_array(field.labels), value)
            off_list.append(~listed)
            value = when(listed, value)
        values.append(value.alias(field.name))
    status = (
        when(isnull("_reply"), "malformed")
        .when(array_max(array(*mistyped)), "wrong_type")
        .when(array_max(array(*off_list)), "off_list")
        .otherwise("ok")
    )
    return parsed.select(
        *rows.columns,
        struct(*values).alias("reply_fields"),
        status.alias("reply_status"),
    )


def store_replies(
    store: TableStore, table: str, rows: DataFrame, reply: str, fields: Sequence[Field]
) -> DataFrame:
    """Check and store replies, raw text included. ``store.read(table, parts=[1])`` gives the faulty ones."""
    checked = validate_replies(rows, reply, fields).withColumn(
        "faulty", expr("int(reply_status != 'ok')")
    )
    return store.replace(table, checked, part_by="faulty")

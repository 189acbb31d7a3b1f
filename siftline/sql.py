"""Composable SQL functions for text operations in batch and streaming queries.

Classification, extraction, similarity and search are defined in SQL, so the optimiser inlines them
as native expressions. Only parsing and model calls run in Python, as Arrow UDFs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf, col

from siftline.functions.fields import entity_fields, struct_ddl
from siftline.functions.lexicon import Lexicon
from siftline.functions.rules import Rule
from siftline.functions.sql_rules import (
    as_sql,
    classify_definitions,
    extract_definition,
    quoted,
    sql_array_literal,
)
from siftline.functions.text import WORD_GAP
from siftline.models.embedders import ModelEmbedder, get_embedder
from siftline.models.endpoints import get_endpoint, get_registered_endpoints
from siftline.operators.documents import decode_file, file_format_sql
from siftline.operators.enrich import EXTRACTION_INSTRUCTION, CLASSIFICATION_INSTRUCTION
from siftline.operators.search import KeywordIndex, VectorIndex, dot_product
from siftline.presets.verticals import ENTITY_EXTRACTORS, LEXICONS
from siftline.session import get_parallelism
from siftline.sources.decoders import get_decoders

# Queries with up to this many words are pushed down as an IN filter, which lets Parquet skip pages.
_MAX_PUSHDOWN_WORDS = 10

_HELPER_FUNCTIONS = (
    f"""text_normalise(text STRING) RETURNS STRING
        RETURN trim(regexp_replace(lower(text), r'{WORD_GAP}', ' '))""",
    """text_words(text STRING) RETURNS ARRAY<STRING>
        RETURN array_remove(array_distinct(split(text_normalise(text), ' ')), '')""",
    """text_trigrams(text STRING) RETURNS ARRAY<STRING>
        RETURN array_distinct(regexp_extract_all(concat(' ', text_normalise(text), ' '), '(?=(...)).'))""",
    """overlap_cosine(shared DOUBLE, product DOUBLE) RETURNS DOUBLE
        RETURN CASE WHEN product = 0 THEN 0D
                    WHEN sqrt(product) = rint(sqrt(product)) THEN shared / sqrt(product)
                    ELSE sqrt(shared * shared / product) END""",
    """set_cosine(a ARRAY<STRING>, b ARRAY<STRING>) RETURNS DOUBLE
        RETURN overlap_cosine(array_size(array_intersect(a, b)), double(array_size(a)) * array_size(b))""",
)


def register_functions(
    spark: SparkSession,
    lexicons: Iterable[Lexicon] = (),
    entities: Iterable[Mapping[str, Rule]] = (),
    *,
    model: str | None = None,
    embedder: str | None = None,
) -> None:
    """Register the following SQL functions in the session. Each returns null for a null argument.

    - ``ai_parse_document(content)``: a file's text, or null if it is unreadable
    - ``ai_query(endpoint, prompt, responseFormat => ...)``: the response from an endpoint
      registered before this call, or null if every attempt failed
    - ``ai_classify(text, labels)``: one of the labels, using the lexicon that covers the most labels
    - ``ai_extract(text, names)``: a map of entities, accessed as ``result.name``; see also
      :func:`build_entity_struct_sql`
    - ``ai_similarity(a, b, unit => 'words' | 'trigrams')``: a score from 0 to 1

    ``lexicons`` and ``entities`` take precedence over the presets for the five verticals, which are
    always included so that results match the operators. To sort by a result, alias it first:
    Spark does not allow a SQL function directly in ``ORDER BY``.

    If ``model`` is set, that endpoint replaces the rules for classification and extraction. If
    ``embedder`` is set, ``ai_similarity(a, b)`` compares that model's embeddings.
    """
    spark.udf.register("document_text", _make_parse_document_udf())
    spark.udf.register("ai_query", _make_ai_query_udf())
    parse_sql = f"ai_parse_document(content BINARY) RETURNS STRING RETURN document_text({file_format_sql()}, content)"
    _create_temp_functions(spark, *_HELPER_FUNCTIONS, parse_sql)
    if model:
        _register_model_functions(spark, model)
    else:
        _create_temp_functions(
            spark, *classify_definitions(spark, [*lexicons, *LEXICONS])
        )
        _create_temp_functions(
            spark, extract_definition(spark, [*entities, *ENTITY_EXTRACTORS])
        )
    if embedder:
        _register_embedding_similarity(spark, embedder)
    else:
        _register_token_similarity(spark)


def build_entity_struct_sql(text: str, names: Sequence[str]) -> str:
    """Build SQL that applies ``ai_extract`` to the expression ``text`` and returns a struct.

    Access fields as ``result.name`` or ``result.*``. A SQL function has a fixed return type, so the
    struct schema must be declared at the call site.
    """
    return f"from_json(to_json(ai_extract({text}, {sql_array_literal(names)})), {quoted(struct_ddl(entity_fields(names)))})"


def register_search(
    spark: SparkSession, indexes: Iterable[KeywordIndex | VectorIndex]
) -> None:
    """Register the table function ``vector_search(index => name, query => text, num_results => k)``.

    It runs an exact search on the named keyword or vector index and returns (hit_no, record_id, score).
    ``index_embedding(index, text)`` returns the embedding that a vector index would store for a text.

    Searches reflect syncs made by this session. Register again after another application syncs an
    index, or after an index is rebuilt with a different embedder.
    """
    subqueries, embedding_cases = [], []
    for index in indexes:
        index_filter = f"index = {quoted(index.name)}"
        if isinstance(index, KeywordIndex):
            scores_sql = _build_keyword_scores_sql(index.view())
        else:
            view = index.view()
            embedding_sql = _register_embedder(index, f"{view}_vector")
            embedding_cases.append(f"WHEN {index_filter} THEN {embedding_sql}")
            scores_sql = _build_vector_scores_sql(view, embedding_sql)
        subqueries.append(f"SELECT * FROM ({scores_sql}) WHERE {index_filter}")
    if embedding_cases:
        spark.udf.register("dot_product", dot_product())
        case_sql = f"CASE {' '.join(embedding_cases)} END"
        _create_temp_functions(
            spark,
            f"index_embedding(index STRING, text STRING) RETURNS ARRAY<FLOAT> RETURN {case_sql}",
        )
    # Take the top k per hash bucket before the global ranking, to avoid ranking all records in one task for any k.
    bucket_sql = f"pmod(hash(record_id), {get_parallelism(spark)})"
    _create_temp_functions(
        spark,
        *_HELPER_FUNCTIONS,
        f"""vector_search(index STRING, query STRING, num_results INT DEFAULT 10)
        RETURNS TABLE (hit_no INT, record_id STRING, score DOUBLE)
        RETURN SELECT hit_no, record_id, score FROM (
            SELECT record_id, score, row_number() OVER (ORDER BY score DESC, record_id) AS hit_no
            FROM (SELECT *, row_number() OVER (PARTITION BY {bucket_sql} ORDER BY score DESC, record_id) AS place
                  FROM ({" UNION ALL ".join(subqueries)}))
            WHERE place <= num_results)
        WHERE hit_no <= num_results AND score IS NOT NULL""",
    )


def _build_keyword_scores_sql(view: str) -> str:
    terms_sql = r"array_distinct(regexp_extract_all(lower(query), r'([\p{L}\p{N}]+)'))"
    in_list = ", ".join(f"get({terms_sql}, {i})" for i in range(_MAX_PUSHDOWN_WORDS))
    return f"""
        SELECT string(record_id) AS record_id, overlap_cosine(count(*), double(size) * first(query_size)) AS score
        FROM (SELECT record_id, size, array_size({terms_sql}) AS query_size FROM {view}
              WHERE array_contains({terms_sql}, word) AND (array_size({terms_sql}) > {_MAX_PUSHDOWN_WORDS} OR word IN ({in_list})))
        GROUP BY record_id, size"""


def _register_embedder(index: VectorIndex, udf_name: str) -> str:
    """Register the index's embedder as ``udf_name``, and return SQL that applies it to ``text``."""
    spark = index.store.spark
    embedder = index.embedder()
    spark.udf.register(udf_name, embedder.udf())
    return f"{udf_name}({', '.join(as_sql(spark, embedder.inputs(col('text'))))})"


def _build_vector_scores_sql(view: str, embedding_sql: str) -> str:
    """Build scoring SQL that embeds the query once and broadcasts it. A blank query matches no records."""
    return f"""
        SELECT string(record_id) AS record_id, dot_product(embedding, target) AS score
        FROM {view} JOIN (SELECT {embedding_sql} AS target FROM (SELECT query AS text))
        ON array_size(embedding) = array_size(target)"""


def _create_temp_functions(spark: SparkSession, *definitions: str) -> None:
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def _register_model_functions(spark: SparkSession, model: str) -> None:
    """Register model-backed ``ai_classify`` and ``ai_extract``.

    Both request a JSON object and discard any labels or fields that were not requested.
    """
    get_endpoint(model)
    _create_temp_functions(
        spark,
        rf"""model_fields(instruction STRING, text STRING, properties STRING) RETURNS MAP<STRING, STRING>
        RETURN from_json(ai_query(
            {quoted(model)},
            if(text RLIKE r'[\p{{L}}\p{{N}}]' AND properties IS NOT NULL, concat(instruction, '\n\n', text), NULL),
            to_json(named_struct('type', 'json_schema', 'json_schema', named_struct(
                'name', 'response', 'schema', named_struct('type', 'object', 'properties', parse_json(properties)))))
        ), 'MAP<STRING, STRING>')""",
        f"""ai_classify(text STRING, labels ARRAY<STRING>) RETURNS STRING
        RETURN get(array_intersect(labels, array(model_fields(
            {quoted(CLASSIFICATION_INSTRUCTION)}, text,
            to_json(named_struct('label', named_struct('type', 'string', 'enum', labels)))).label)), 0)""",
        f"""ai_extract(text STRING, names ARRAY<STRING>) RETURNS MAP<STRING, STRING>
        RETURN map_filter(model_fields(
            {quoted(EXTRACTION_INSTRUCTION)}, text,
            to_json(map_from_arrays(names, array_repeat(named_struct('type', 'string'), array_size(names))))
        ), (name, value) -> array_contains(names, name))""",
    )


def _register_token_similarity(spark: SparkSession) -> None:
    _create_temp_functions(
        spark,
        """ai_similarity(a STRING, b STRING, unit STRING DEFAULT 'words') RETURNS DOUBLE
        RETURN set_cosine(if(unit = 'trigrams', text_trigrams(a), text_words(a)),
                          if(unit = 'trigrams', text_trigrams(b), text_words(b)))""",
    )


def _register_embedding_similarity(spark: SparkSession, name: str) -> None:
    embedder = get_embedder(name)
    if not isinstance(embedder, ModelEmbedder):
        raise ValueError(
            f"the embedder {name!r} is not a model; leave it out to compare by spelling"
        )
    spark.udf.register("model_vector", embedder.udf())
    _create_temp_functions(
        spark,
        r"""text_embedding(text STRING) RETURNS ARRAY<FLOAT>
        RETURN model_vector(if(text RLIKE r'[\p{L}\p{N}]', text, NULL))""",
        """unit_cosine(a ARRAY<FLOAT>, b ARRAY<FLOAT>) RETURNS DOUBLE
        RETURN aggregate(zip_with(a, b, (x, y) -> double(x) * y), 0D, (total, term) -> total + term,
                         total -> least(1D, greatest(0D, total)))""",
        "ai_similarity(a STRING, b STRING) RETURNS DOUBLE RETURN unit_cosine(text_embedding(a), text_embedding(b))",
    )


def _make_parse_document_udf():
    """Create the document parsing UDF.

    Unlike ``ai_query``, it is an iterator UDF, because Spark inlines all expressions between two
    UDFs of the same eval type.
    """
    decoders = get_decoders()

    @arrow_udf("string")
    def document_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for file_formats, contents in batches:
            inputs = zip(file_formats.to_pylist(), contents)
            yield pa.array(
                [decode_file(decoders, fmt, data.as_py()).text for fmt, data in inputs],
                pa.string(),
            )

    return document_text


def _make_ai_query_udf():
    endpoints = get_registered_endpoints()
    clients = {}

    @arrow_udf("string")
    def ai_query(
        endpoint: pa.Array, prompt: pa.Array, responseFormat: pa.Array = None
    ) -> pa.Array:
        names = endpoint.to_pylist()
        prompts = prompt.to_pylist()
        formats = (
            [None] * len(names)
            if responseFormat is None
            else responseFormat.to_pylist()
        )
        responses = [None] * len(names)
        for name in set(names) - {None}:
            if name not in endpoints:
                raise ValueError(
                    f"unknown endpoint {name!r}; registered: {', '.join(sorted(endpoints))}"
                )
            if name not in clients:
                clients[name] = endpoints[name].connect()
            row_indices = [
                i for i, row_endpoint in enumerate(names) if row_endpoint == name
            ]
            results = endpoints[name].answer(
                clients[name], [(prompts[i], formats[i]) for i in row_indices]
            )
            for i, result in zip(row_indices, results):
                responses[i] = result.reply
        return pa.array(responses, pa.string())

    return ai_query.asNondeterministic()

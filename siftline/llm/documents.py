"""Shared helpers for corpus operators: identifying documents and adding result columns.

A document is identified by its integer id and its text, so rows that match on both are one document.
Documents are ordered by id, with nulls last. Different texts with the same id are ordered by a hash of
the text. Operators pass other columns through; an output column replaces any column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from siftline.llm.batches import slice_by_bytes

IDENTITY_COLUMNS = ["doc", "variant"]
_MAX_INT64 = (1 << 63) - 1


def identity_columns(key: str, text: str) -> list[Column]:
    """Return the non-null ``doc`` and ``variant`` columns that identify and order documents."""
    variant = shiftright(xxhash64(text), 32).cast("int")
    return [
        coalesce(col(key).cast("bigint"), lit(_MAX_INT64)).alias("doc"),
        variant.alias("variant"),
    ]


def select_texts_with_identity(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select (doc, variant, text) for every row."""
    return docs.select(
        *identity_columns(key, text), col(text).cast("string").alias("text")
    )


def unique_column_name(df: DataFrame, name: str = "_work") -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def annotate(
    df: DataFrame,
    compute: Callable[..., list],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns of ``schema`` by calling ``compute`` on Arrow arrays, about 1 MB of text at a time."""
    names = StructType.fromDDL(schema).names

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = (
            compute(*(array[chunk] for array in arrays))
            for chunk in slice_by_bytes(arrays[0])
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(result, names) for result in results]
        )

    # Mark the UDF as nondeterministic; otherwise a filter on its result makes Spark evaluate it twice.
    batch_udf = arrow_udf(process_batch, schema).asNondeterministic()
    temp_col = unique_column_name(df)
    computed = df.withColumn(temp_col, batch_udf(text.cast("string"), *extra_cols))
    return computed.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, key: str, text: str
) -> tuple[DataFrame, str]:
    """Left join per-document ``results`` as a struct column, null if unmatched. Return the DataFrame and column name."""
    result_col = unique_column_name(docs)
    join_conditions = [
        column == col(result_col)[name]
        for name, column in zip(
            IDENTITY_COLUMNS, identity_columns(key, text), strict=True
        )
    ]
    return (
        docs.join(
            results.select(struct("*").alias(result_col)), join_conditions, "left"
        ),
        result_col,
    )


def filter_documents(
    docs: DataFrame, ids_to_keep: DataFrame, key: str, text: str
) -> DataFrame:
    """Return one row for each document whose (doc, variant) is in ``ids_to_keep``."""
    join_keys = [unique_column_name(docs, f"_{name}") for name in IDENTITY_COLUMNS]
    deduplicated = docs.withColumns(
        dict(zip(join_keys, identity_columns(key, text), strict=True))
    ).dropDuplicates(join_keys)
    return deduplicated.join(
        ids_to_keep.select(*IDENTITY_COLUMNS).toDF(*join_keys), join_keys, "left_semi"
    ).drop(*join_keys)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the given columns."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)

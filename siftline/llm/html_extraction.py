"""Extract the main text of web pages using wrappers (page templates) inferred from the pages of each host."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    lower,
    nullif,
    regexp_extract,
    spark_partition_id,
)

from siftline.llm.batches import slice_by_bytes
from siftline.llm.documents import annotate, unique_column_name
from siftline.llm.html_tree import parse_page
from siftline.llm.main_text import main_text
from siftline.llm.wrappers import (
    WrapperNode,
    expression_of,
    from_json,
    generalise,
    to_json,
)
from siftline.operators.checkpoints import materialise_and_measure
from siftline.operators.joins import lookup_join

_WRAPPER_SCHEMA = "host STRING, wrapper STRING"
_TASKS_PER_MERGE = 64


def extract_host(url: str) -> Column:
    """Return the lower-case host of a URL without ``www.``, or null if it has no host."""
    host = regexp_extract(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)",
        1,
    )
    return nullif(host, lit(""))


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Return (host, wrapper) rows, where the wrapper is a JSON expression generalised from all of the host's pages.

    Each task generalises the pages that it reads, so only wrappers are shuffled. They are merged in
    two stages, which keeps the work per task small even for a host that appears in every file.
    """
    host_pages = pages.select(
        extract_host(url).alias("host"), col(html).cast("string").alias("page")
    ).dropna()
    partial_wrappers = _merge_wrappers_by_host(
        host_pages, lambda page: expression_of(parse_page(page))
    )
    partial_wrappers = partial_wrappers.withColumn(
        "merge", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    merged = _merge_wrappers_by_host(
        partial_wrappers.repartition("host", "merge").drop("merge"), from_json
    )
    return _merge_wrappers_by_host(merged.repartition("host"), from_json)


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    wrappers: DataFrame | None = None,
) -> DataFrame:
    """Add ``text``: each page's article, without menus, headers, footers, notices, adverts, forms and comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    separated by a blank line. Extraction uses ``wrappers`` from :func:`infer_wrappers`, which by
    default are inferred from ``pages``.

    Every row is returned, and pages are never truncated. Null or empty HTML, and pages without an
    article, produce an empty text. A page with no host or no wrapper is used as its own wrapper.
    Duplicate rows get the same text. An existing column named ``text`` is replaced.
    """
    wrappers = infer_wrappers(pages, url, html) if wrappers is None else wrappers
    host_col = unique_column_name(pages, "_host")
    wrapper_col = unique_column_name(pages, "_wrapper")
    lookup = materialise_and_measure(
        wrappers.select("host", "wrapper").toDF(host_col, wrapper_col)
    )
    joined = lookup_join(
        pages.withColumn(host_col, extract_host(url)), lookup, host_col, "left"
    )
    return annotate(
        joined, _extract_main_text_batch, "text STRING", col(html), col(wrapper_col)
    ).drop(host_col, wrapper_col)


def _merge_wrappers_by_host(
    df: DataFrame, read: Callable[[str], WrapperNode]
) -> DataFrame:
    """Parse the second column with ``read`` and merge the resulting expressions by host within each partition."""
    sorted_df = df.sortWithinPartitions(*df.columns)
    return sorted_df.mapInArrow(
        partial(_merge_sorted_wrappers, read=read), _WRAPPER_SCHEMA
    )


def _merge_sorted_wrappers(
    batches: Iterator[pa.RecordBatch], read: Callable[[str], WrapperNode]
) -> Iterator[pa.RecordBatch]:
    column_chunks = (
        batch[chunk].to_pydict().values()
        for batch in batches
        for chunk in slice_by_bytes(batch[1])
    )
    host_groups = groupby(
        (row for columns in column_chunks for row in zip(*columns, strict=True)),
        itemgetter(0),
    )
    wrappers = (
        (host, to_json(reduce(generalise, (read(value) for _, value in rows))))
        for host, rows in host_groups
    )
    for wrapper_batch in batched(wrappers, 256):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*wrapper_batch, strict=True)],
            ["host", "wrapper"],
        )


def _extract_main_text_batch(pages: pa.Array, wrappers: pa.Array) -> list:
    parse_wrapper = lru_cache(64)(from_json)
    rows = zip(pages.fill_null("").to_pylist(), wrappers.to_pylist(), strict=True)
    return [
        pa.array(
            [
                main_text(parse_page(page), wrapper and parse_wrapper(wrapper))
                for page, wrapper in rows
            ]
        )
    ]

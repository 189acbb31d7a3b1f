"""Read folders of uploaded files as DataFrames of (path, modification_time, length, content)."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from siftline.sources import folders
from siftline.sources.tables import file_stream_reader, tasks_per_batch

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Recursively read the non-empty files whose name matches ``glob``, with paths relative to ``folder``.

    A file is opened only if the query uses ``content``.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter=glob
    )
    return _to_file_listing(reader.load(folder), folder)


def stream_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read files as they arrive. This is the streaming equivalent of :func:`read_folder`."""
    reader = file_stream_reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = _to_file_listing(
        reader.options(recursiveFileLookup="true", pathGlobFilter=glob).load(folder),
        folder,
    )
    # Coalesce to avoid small output files: Spark plans a task per few dozen input files, however small they are.
    return files_df.coalesce(tasks_per_batch(spark))


def filter_pdfs(
    files_df: DataFrame, verticals: Iterable[str] | None = None
) -> DataFrame:
    """Filter to non-empty "*.pdf" files, optionally restricted to the top-level folders in ``verticals``."""
    path = col("path")
    pdfs_df = files_df.filter(path.endswith(".pdf") & (col("length") > 0))
    return (
        pdfs_df
        if verticals is None
        else pdfs_df.filter(
            reduce(or_, (path.startswith(f"{name}/") for name in verticals))
        )
    )


def _to_file_listing(files_df: DataFrame, folder: str) -> DataFrame:
    root = folders.qualify_path(files_df.sparkSession, folder).rstrip("/")
    return files_df.filter("length > 0").select(
        substr("path", lit(len(root) + 2)).alias("path"),
        col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )

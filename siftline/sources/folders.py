"""Shared checkpoint directory and file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (checkpoint_dir or _get_local_temp_dir()).rstrip("/")


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="siftline-")).as_uri()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/siftline/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the checkpoint directory and delete it on exit."""
    location = new_temp_path(spark, "scratch")
    fs, path = _get_filesystem_and_path(spark, location)
    if fs.exists(path) or not fs.mkdirs(path):
        raise OSError(f"could not make {location} as a new folder")
    try:
        yield location
    finally:
        fs.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_input_file_sizes(df: DataFrame, at_most: int) -> list[int]:
    """Return the input file sizes in bytes, or an empty list if there are more than ``at_most`` files."""
    # DataFrame.inputFiles makes one Py4J call per file name, which takes minutes for a large table.
    files = df._jdf.inputFiles()
    if len(files) > at_most:
        return []
    resolved = (
        _get_filesystem_and_path(df.sparkSession, unquote(file)) for file in files
    )
    return [fs.getFileStatus(path).getLen() for fs, path in resolved]


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    fs, path = _get_filesystem_and_path(spark, location)
    return sorted(
        entry.getPath().getName()
        for entry in fs.listStatus(path)
        if entry.isDirectory()
    )


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

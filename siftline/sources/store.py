"""Versioned storage for result tables, with atomic commits."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    regexp_extract,
)
from pyspark.sql.types import StructType

from siftline.sources import folders

log = logging.getLogger(__name__)

_PART = "table_part"


class TableStore:
    """A directory of versioned Parquet tables, each with a single writer.

    Every write goes to a new data directory and is then committed with a numbered manifest that
    lists the table's directories. An interrupted job therefore leaves the previous version intact,
    and a table can be overwritten by a query that reads from it. Files are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at ``root``, or a new one under the checkpoint directory."""
        self.spark = spark
        self.root = root.rstrip("/") if root else folders.new_temp_path(spark, "tables")

    def path(self, *names: str) -> str:
        return "/".join((self.root, *names))

    def child(self, name: str) -> TableStore:
        """Return a store rooted at the given subdirectory."""
        return TableStore(self.spark, self.path(name))

    def version(self, table: str) -> int:
        """Return the table's latest version number, or 0 if it does not exist."""
        latest, step = 0, 1
        while step:
            if folders.exists(self.spark, self._version_file(table, latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def exists(self, table: str) -> bool:
        return folders.exists(self.spark, self._version_file(table, 1))

    def properties(self, table: str) -> dict:
        """Return the properties of the table's current version."""
        return self._current(table)["properties"]

    def read(self, table: str, parts: Iterable[int | str] | None = None) -> DataFrame:
        """Read the current version. If ``parts`` is given, prune other partitions without listing their files."""
        manifest = self._current(table)
        selected_parts = (
            manifest["parts"] if parts is None else {str(part) for part in parts}
        )
        paths = [
            self.path(table, data_dir)
            for part, data_dir in manifest["parts"].items()
            if part in selected_parts
        ]
        schema = StructType.fromJson(manifest["schema"])
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else _create_empty_df(self.spark, schema)
        )

    def parts(self, table: str) -> list[str]:
        """Return the table's partition names, or an empty list if it does not exist."""
        return list(self._current(table)["parts"]) if self.exists(table) else []

    def parts_where(self, table: str, condition: Column) -> list[str]:
        """Return the partitions that contain at least one row matching ``condition``."""
        parts = self._current(table)["parts"]
        if not parts:
            return []
        dir_col = regexp_extract(
            "_metadata.file_path", rf"/(data-\w+(?:/{_PART}=[^/]+)?)/[^/]+$", 1
        )
        matched_dirs = {
            row[0]
            for row in self.read(table)
            .filter(condition)
            .select(dir_col)
            .distinct()
            .collect()
        }
        return [part for part, data_dir in parts.items() if data_dir in matched_dirs]

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read(table)
            if self.exists(table)
            else _create_empty_df(self.spark, schema)
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        part_by: str | None = None,
        properties: dict | None = None,
    ) -> DataFrame:
        """Overwrite the table and read it back. ``part_by`` is a low-cardinality integer partition column."""
        self._publish(
            table, rows.schema, self._write(table, rows, part_by), properties or {}
        )
        return self.read(table)

    def replace_parts(
        self, table: str, rows: DataFrame, part_by: str, properties: dict | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._extend(table, rows, self._write(table, rows, part_by), properties)

    def append(
        self,
        table: str,
        rows: DataFrame,
        part: int | str,
        properties: dict | None = None,
        dropping: Collection = (),
    ) -> None:
        """Append rows as a named partition and drop the partitions in ``dropping``.

        Reusing a name overwrites that partition, so retries are idempotent.
        """
        self._extend(
            table,
            rows,
            {str(part): self._write(table, rows, None)["all"]},
            properties,
            dropping,
        )

    def drop_parts(self, table: str, parts: Collection[str]) -> None:
        """Drop partitions from the table without deleting their files."""
        self._extend(table, self.read(table, ()), {}, dropping=parts)

    def rewrite(self, table: str, parts: Collection[str], rows: DataFrame) -> None:
        """Replace the given partitions with ``rows``. New columns read as null in the other partitions."""
        self.append(table, rows, uuid.uuid4().hex, dropping=parts)

    def add_column(self, table: str, name: str, data_type: str) -> None:
        """Add a nullable column if it does not exist. This is a metadata-only change."""
        manifest = self._current(table)
        schema = StructType.fromJson(manifest["schema"])
        if name not in schema.names:
            self._publish(
                table,
                schema.add(name, data_type),
                manifest["parts"],
                manifest["properties"],
            )

    def describe(self, name: str, properties: dict) -> None:
        """Store properties as a metadata-only table, for example the weights of a small model."""
        self._publish(name, StructType(), {}, properties)

    def _extend(
        self,
        table: str,
        rows: DataFrame,
        parts: dict,
        properties: dict | None = None,
        dropping: Collection = (),
    ) -> None:
        manifest = (
            self._current(table)
            if self.exists(table)
            else {"parts": {}, "properties": {}}
        )
        retained_parts = {
            part: data_dir
            for part, data_dir in manifest["parts"].items()
            if part not in dropping
        }
        self._publish(
            table,
            rows.schema,
            retained_parts | parts,
            properties or manifest["properties"],
        )

    def _write(
        self, table: str, rows: DataFrame, part_by: str | None
    ) -> dict[str, str]:
        data_dir = f"data-{uuid.uuid4().hex}"
        if part_by is None:
            rows.write.parquet(self.path(table, data_dir))
            return {"all": data_dir}
        rows.withColumn(_PART, col(part_by)).write.partitionBy(_PART).parquet(
            self.path(table, data_dir)
        )
        subdirs = folders.list_subfolders(self.spark, self.path(table, data_dir))
        return {
            name.removeprefix(f"{_PART}="): f"{data_dir}/{name}"
            for name in subdirs
            if name.startswith(_PART)
        }

    def _publish(
        self, table: str, schema: StructType, parts: dict[str, str], properties: dict
    ) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "properties": properties,
        }
        folders.write_text_atomic(
            self.spark,
            self._version_file(table, self.version(table) + 1),
            json.dumps(manifest),
        )

    def _current(self, table: str) -> dict:
        version = self.version(table)
        if not version:
            raise LookupError(f"no table {table!r} in {self.root}")
        return json.loads(
            folders.read_text(self.spark, self._version_file(table, version))
        )

    def _version_file(self, table: str, version: int) -> str:
        return self.path(table, f"_version_{version:08d}.json")


def _create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimiser it is empty, so no tasks are scheduled."""
    return spark.createDataFrame([], schema).limit(0)


def save_enriched(
    store: TableStore, table: str, rows: DataFrame, **conditions: Column
) -> DataFrame:
    """Overwrite a table, adding a ``processed_at`` timestamp. Log the total and per-condition row counts."""
    metrics = [
        count("*").alias("rows"),
        *(count_if(cond).alias(name) for name, cond in conditions.items()),
    ]
    observation = Observation()
    saved_df = store.replace(
        table,
        rows.withColumn("processed_at", current_timestamp()).observe(
            observation, *metrics
        ),
    )
    log.info("saved %s: %s", store.path(table), observation.get)
    return saved_df

"""Fault-tolerant materialisation of intermediate results, with row counts and size estimates."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from siftline.session import get_broadcast_threshold, setting
from siftline.sources.folders import scratch_folder, get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small pages let predicate pushdown on a sort column skip most of a file.
_PARQUET_LAYOUT = {"parquet.block.size": 16 << 20, "parquet.page.row.count.limit": 1000}
_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its row count and its uncompressed size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    def select(self, *columns: Column | str) -> SizedTable:
        """Rename or drop columns. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint to the shared directory, truncating the DataFrame's lineage.

    Shuffle files upstream of a checkpoint are never read again, so Spark is set to clean them up immediately.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        return df.select("*").checkpoint()


@contextmanager
def compressed_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy, deleted on exit. For text, this uses far less disk than a checkpoint."""
    spark = df.sparkSession
    with scratch_folder(spark) as temp_dir:
        with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.options(**_PARQUET_LAYOUT, **_FAST_ZSTD_OPTIONS).parquet(
                f"{temp_dir}/rows"
            )
        yield spark.read.schema(df.schema).parquet(f"{temp_dir}/rows")


def measure(df: DataFrame) -> SizedTable:
    """Compute the row count and size with a full scan. Use only on DataFrames that are cheap to re-read."""
    return SizedTable(df, *df.agg(*_size_metrics(df)).first())


def materialise_and_measure(df: DataFrame) -> SizedTable:
    """Materialise a DataFrame and collect its row count and size in the same pass."""
    observation = Observation()
    checkpointed = materialise(df.observe(observation, *_size_metrics(df)))
    return SizedTable(checkpointed, **observation.get)


def _size_metrics(df: DataFrame) -> tuple[Column, Column]:
    return expr("count(*) AS count"), expr(
        f"coalesce(sum({_struct_size('', df.schema)}), 0) AS size"
    )


def _struct_size(prefix: str, schema: StructType) -> str:
    """Build a SQL expression that estimates the in-memory size of a row or struct in bytes."""
    fields = {
        f"{prefix}`{field.name.replace('`', '``')}`": field.dataType for field in schema
    }
    return " + ".join(
        [
            "16L",
            *(
                f"8 + coalesce({_payload_size(name, dtype)}, 0)"
                for name, dtype in fields.items()
            ),
        ]
    )


def _payload_size(name: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        return f"octet_length({name})"
    if isinstance(dtype, StructType):
        return _struct_size(f"{name}.", dtype)
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"{4 if isinstance(dtype.elementType, FloatType) else 8}L * array_size({name})"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StringType):
        return f"12L * array_size({name}) + octet_length(array_join({name}, ''))"
    if isinstance(dtype, (ArrayType, MapType)):
        return f"2L * octet_length(to_json({name}))"
    return "0"

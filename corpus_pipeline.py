"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their
names. All stages accept an empty table and process texts of any length without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from siftline.llm.decontamination import find_contamination
from siftline.llm.line_dedup import remove_repeated_lines
from siftline.llm.near_dedup import drop_near_duplicates
from siftline.llm.queries import (
    QUALITY_THRESHOLD,
    read_corpus_table,
    quality_classifier,
    pack_training_documents,
)
from siftline.sources.folders import new_temp_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop rows that score below 0.5.

    Null text is scored as an empty string. If there are no labels, all rows are kept.
    """
    scored_df = quality_classifier(spark, sf_dir).score(
        _alias_passthrough_columns(docs)
    )
    return _restore_column_names(
        scored_df.filter(col("score") >= QUALITY_THRESHOLD), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop rows that become blank as a result.

    ``n_chars`` is recomputed for shortened texts. Null texts, empty texts and duplicate rows are kept.
    """
    cleaned_df = remove_repeated_lines(_alias_passthrough_columns(docs))
    is_unchanged = size("removed_lines") == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return _restore_column_names(
        cleaned_df.filter(is_unchanged | col("text").rlike(r"\S")), docs
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Null ids sort last. Documents with no words are all kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    flagged_df = find_contamination(
        _alias_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_df.filter(~col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows into token id chunks packed into 2,048-token sequences. Null text yields only the end token."""
    return pack_training_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks.

    Each stage's output is written as Parquet under ``output_dir`` and read back by the next stage.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Give passthrough columns positional aliases so that operator output columns cannot overwrite them."""
    input_cols = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in input_cols else f"other_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )

"""Jobs that run each corpus operator on the tables in a data directory and return compact result rows.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), stored at ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from siftline.llm.decontamination import find_contamination
from siftline.llm.exact_dedup import DigestIndex
from siftline.llm.html_extraction import extract_main_text
from siftline.llm.language import LanguageIdentifier
from siftline.llm.line_dedup import remove_repeated_lines
from siftline.llm.minhash import MinHash
from siftline.llm.near_dedup import find_near_duplicates
from siftline.llm.packing import pack_documents
from siftline.llm.quality import QualityClassifier
from siftline.llm.sharding import assign_shards, write_shards
from siftline.llm.substring_dedup import remove_repeated_passages
from siftline.sources.folders import new_temp_path
from siftline.sources.tables import repartition_small_input

QUALITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Flag the third of documents that is held out from training. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled documents, excluding the holdout set."""
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return QualityClassifier.fit(_read_document_texts(spark, data_dir), labels_df)


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), END_OF_DOCUMENT
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in characters."""
    pages_df = repartition_small_input(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html"),
        "page_id",
    )
    return extract_main_text(pages_df).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are at least 95% similar to an earlier line, or within two edits of one."""
    deduplicated_df = remove_repeated_lines(_read_document_texts(spark, data_dir))
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "text",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word passages, and hash the remaining words."""
    deduplicated_df = remove_repeated_passages(
        _read_document_texts(spark, data_dir), width=20
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels outside the holdout set."""
    scored_df = quality_classifier(spark, data_dir).score(
        _read_document_texts(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical document for its text. Reuse ``index_dir`` to deduplicate across batches."""
    report_df = DigestIndex(spark, index_dir or new_temp_path(spark, "digests")).add(
        _read_document_texts(spark, data_dir)
    )
    return report_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-word passages shared with the benchmark, and hash the matched item ids."""
    contamination_df = find_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        width=10,
    )
    item_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    ]
    return contamination_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    packed_df = pack_training_documents(
        _read_document_texts(spark, data_dir), tokenizer_dir
    ).withColumn("ids_crc32", crc32("ids"))
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 256, target: str | None = None
) -> DataFrame:
    """Assign each document a slot and a shard, and write the shards to the ``target`` directory if given."""
    sharded_df = assign_shards(read_corpus_table(spark, data_dir, "documents"), shards)
    if target:
        write_shards(sharded_df, target)
    return sharded_df


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate cluster, at 80% Jaccard similarity of word bigrams."""
    return find_near_duplicates(
        _read_document_texts(spark, data_dir),
        minhash=MinHash(shingle_words=2, similarity=0.8),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    model = LanguageIdentifier.fit(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out())
    )
    return model.predict(_read_document_texts(spark, data_dir)).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )

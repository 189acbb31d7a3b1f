"""Pack related documents into training sequences by lexical retrieval (Staniszewski et al., 2023)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, spark_partition_id, xxhash64

from siftline.llm.batches import (
    to_binary_array,
    from_binary_array,
    counts_to_offsets,
    slice_by_bytes,
    find_runs,
)
from siftline.llm.bm25 import CorpusStatistics, ShardIndex, Terms
from siftline.llm.shipping import WorkerCachedObject
from siftline.llm.tokens import Encoder

_PREPARED_SCHEMA = "id BIGINT, ids BINARY, terms BINARY, weights BINARY, keyword BIGINT, keyword_documents BIGINT"
_PIECE_SCHEMA = "id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"
_ENCODE_BATCH_BYTES = 6 << 20
# Every query scores all documents in its shard, so each counts as at least this many tokens when sizing shards.
_MIN_DOCUMENT_TOKENS = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    window: int = 2048,
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens, keeping related documents adjacent.

    Each document is tokenized in full and terminated with ``end_id``. Returns one row per document piece:
    ``key``, ``start`` (token offset in the document), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (token offset in the sequence) and ``ids`` (little-endian unsigned 32-bit integers).

    Documents are partitioned by their highest-weighted term, and each task indexes them in shards of
    about ``shard_tokens``. A sequence starts with a seed document, followed by the shard's unused
    documents in descending BM25 order. A document that overflows is split and seeds the next sequence,
    so only the last sequence of a task is short. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just ``end_id``. Every row is packed regardless of its id, so
    duplicate rows are preserved. Score ties go to the earlier document in the shard. Other
    columns are ignored, and empty input produces no rows.
    """
    if window < 1 or end_id < 0:
        raise ValueError("window must be positive and end_id must not be negative")
    spark = docs.sparkSession
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    id_type = np.min_scalar_type(max(encoder.largest_id, end_id))
    statistics = CorpusStatistics.of(docs, text)
    prepare = partial(
        _prepare_documents,
        WorkerCachedObject(spark, encoder),
        WorkerCachedObject(spark, statistics),
        end_id,
        id_type,
    )
    texts_df = docs.select(
        col(key).cast("bigint").alias("id"), col(text).cast("string").alias("text")
    )
    prepared_df = texts_df.mapInArrow(prepare, _PREPARED_SCHEMA)

    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        1,
        min(
            shuffle_partitions,
            math.ceil((statistics.words + statistics.documents) / shard_tokens),
        ),
    )
    # Salt skewed keywords that could fill a quarter of a shuffle partition. The source partition id spreads duplicate rows.
    num_salts = ceil(
        col("keyword_documents")
        * (4 * shuffle_partitions / max(statistics.documents, 1))
    )
    salted_df = prepared_df.withColumn(
        "salt", pmod(xxhash64("id", "ids", spark_partition_id()), num_salts)
    )
    partitioned_df = salted_df.repartition(
        num_tasks, "keyword", "salt"
    ).sortWithinPartitions("keyword", "id", "ids")
    pack_partition = partial(
        _fill_sequences, window=window, shard_tokens=shard_tokens, id_type=id_type
    )
    return (
        partitioned_df.select("id", "ids", "terms", "weights")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
        .withColumnRenamed("id", key)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the pieces of each sequence into (sequence_id, length, ids), without padding."""
    sorted_ids_sql = "sort_array(collect_list(struct(offset, ids))).ids"
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr(
            f"reduce({sorted_ids_sql}, X'', (head, tail) -> concat(head, tail)) AS ids"
        ),
    )


def _prepare_documents(
    encoder: WorkerCachedObject,
    statistics: WorkerCachedObject,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], _ENCODE_BATCH_BYTES)
    ):
        token_counts, token_ids = encoder.value.encode(docs["text"])
        token_ids = to_binary_array(
            token_counts + 1,
            np.insert(token_ids.astype(id_type), np.cumsum(token_counts), end_id),
        )
        for row_slice in slice_by_bytes(docs["text"]):
            term_columns = _compute_term_weights(
                docs["text"][row_slice], statistics.value
            )
            yield pa.record_batch(
                {
                    "id": docs["id"][row_slice],
                    "ids": token_ids[row_slice],
                    **term_columns,
                }
            )


def _compute_term_weights(
    texts: pa.Array, statistics: CorpusStatistics
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's terms, weights and keyword: its highest-weighted term that may occur in another document."""
    terms = Terms.of(texts)
    weights = statistics.weights(terms).astype(np.float16)
    ranks = np.where(
        statistics.frequencies(terms.hashes) > 1, weights.view(np.uint16), 0
    ).astype(np.int64)
    top_terms = np.zeros(len(texts), np.int64)
    term_counts = np.bincount(terms.texts, minlength=len(texts))
    top_terms[term_counts > 0] = np.maximum.reduceat(
        ranks << 32 | terms.hashes, find_runs(terms.texts)[0]
    )
    keywords = top_terms & 0xFFFFFFFF
    return {
        "terms": to_binary_array(term_counts, terms.hashes),
        "weights": to_binary_array(term_counts, weights),
        "keyword": keywords,
        "keyword_documents": np.where(
            term_counts > 0, statistics.frequencies(keywords), statistics.documents
        ),
    }


def _fill_sequences(
    batches: Iterator[pa.RecordBatch], window: int, shard_tokens: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's shards into one token stream and split it into sequences."""
    first_sequence_id = TaskContext.get().partitionId() << 32
    token_offset = 0
    for shard in _split_into_shards(batches, shard_tokens, id_type):
        token_counts = pc.binary_length(shard["ids"]).to_numpy() // id_type.itemsize
        index = ShardIndex(
            *from_binary_array(shard["terms"], np.uint32),
            from_binary_array(shard["weights"], np.float16)[1],
        )
        order = _retrieval_order(index, token_counts.tolist(), window, token_offset)
        token_counts, token_ids = from_binary_array(shard["ids"].take(order), id_type)
        doc_bounds = token_offset + counts_to_offsets(token_counts)
        piece_bounds = np.union1d(
            doc_bounds,
            np.arange(token_offset + -token_offset % window, doc_bounds[-1], window),
        )
        doc_indices = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
        token_offset = int(doc_bounds[-1])
        yield pa.record_batch(
            {
                "id": shard["id"].take(order).take(doc_indices),
                "start": piece_bounds[:-1] - doc_bounds[doc_indices],
                "length": np.diff(piece_bounds),
                "doc_tokens": token_counts[doc_indices],
                "sequence_id": first_sequence_id + piece_bounds[:-1] // window,
                "offset": piece_bounds[:-1] % window,
                "ids": to_binary_array(np.diff(piece_bounds), token_ids.astype("<u4")),
            }
        )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["ids"]).to_numpy() // id_type.itemsize,
            _MIN_DOCUMENT_TOKENS,
        )
        while (
            split_index := int(np.searchsorted(np.cumsum(sizes), remaining_tokens)) + 1
        ) <= len(batch):
            yield pa.concat_batches([*buffer, batch[:split_index]])
            buffer = []
            remaining_tokens = shard_tokens
            batch = batch[split_index:]
            sizes = sizes[split_index:]
        buffer.append(batch)
        remaining_tokens -= int(sizes.sum())
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _retrieval_order(
    index: ShardIndex, token_counts: list[int], window: int, token_offset: int
) -> list[int]:
    """Return the packing order of a shard's documents, starting at ``token_offset`` in the token stream."""
    used = np.zeros(len(token_counts), bool)
    order = []
    doc_index = 0
    scores = None
    for _ in token_counts:
        order.append(doc_index)
        used[doc_index] = True
        token_offset = token_offset % window + token_counts[doc_index]
        starts_sequence = (
            token_offset == token_counts[doc_index] or token_offset > window
        )
        if scores is None or starts_sequence or scores[doc_index] <= 0:
            scores = np.where(used, -1, index.scores(doc_index))
        scores[doc_index] = -1
        doc_index = int(scores.argmax())
    return order

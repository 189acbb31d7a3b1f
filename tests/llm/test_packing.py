from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from siftline.llm import queries, tokens
from siftline.llm.bm25 import CorpusStatistics, ShardIndex, Terms
from siftline.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_rows_by_key

# Synthetic fragments for which splitting a text into words could change its tokenization.
FRAGMENTS = [
    *"aZ9.,!'sJΣİßé中🙂 \n\t\v\x1c\x85 ̸́̌<=",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Word",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request, tokenizer_dir) -> tuple:
    tokenizer_json = Path(tokenizer_dir, request.param).read_text(encoding="utf-8")
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(tokenizer_file: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def sequence_lengths(rows) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous from offset 0."""
    lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] and row.length > 0
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(max_examples=1500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    counts, ids = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(
        expected, []
    )


def test_encoding_is_correct_after_word_cache_reset(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 5)
    encoder, tokenizer = encoders
    for text in (random_text(random.Random(seed), 9) for seed in (1, 2, 1)):
        assert (
            encoder.encode(pa.array([text]))[1].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_index_scores_match_reference_bm25(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(80)]
    zipf_weights = [1 / rank for rank in range(1, 81)]
    corpus = [
        rng.choices(vocabulary, zipf_weights, k=rng.randint(0, 30)) for _ in range(60)
    ]
    texts = [" ".join(words) for words in corpus]
    avg_length = sum(map(len, corpus)) / 60

    def bm25_weight(term: str, words: list[str]) -> float:
        doc_freq = sum(term in doc for doc in corpus)
        term_freq = words.count(term)
        idf = math.log(1 + (60 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / avg_length))
        )

    terms = Terms.of(pa.array(texts))
    statistics = CorpusStatistics.of(documents(spark, texts), "text")
    index = ShardIndex(
        np.bincount(terms.texts, minlength=60), terms.hashes, statistics.weights(terms)
    )
    for query_idx in range(8):
        expected = [
            sum(bm25_weight(term, words) for term in set(corpus[query_idx]))
            for words in corpus
        ]
        assert index.scores(query_idx) == pytest.approx(expected, rel=1e-4)


def test_packs_each_token_once_and_only_final_sequences_are_short(
    spark, tokenizer_file, small_batches
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, rng.randint(0, 90)) for _ in range(400)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "ids", "start")
    packed_df = pack_documents(
        docs_df, tokenizer_file, 1, window=128, shard_tokens=9000
    )
    rows, ids = packed_df.collect(), defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(ids[row.doc_id]) and len(row.ids) == 4 * row.length
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert [ids[doc_id] for doc_id in range(len(texts))] == reference_token_ids(
        tokenizer_file, texts
    )
    assert all(row.doc_tokens == len(ids[row.doc_id]) for row in rows)
    lengths = sequence_lengths(rows)
    assert max(lengths) == 128 and sum(length < 128 for length in lengths) <= 4

    expected_sequences = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.offset):
        expected_sequences[row.sequence_id] += row.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_packs_same_topic_documents_together(spark, tokenizer_file):
    rng = random.Random(2)
    topics = [random_text(rng, 25).split() for _ in range(12)]
    common_words = random_text(rng, 10).split()
    texts = [
        " ".join(rng.choices(topics[doc_id % 12] + common_words, k=25))
        for doc_id in range(600)
    ]
    rows = pack_documents(
        documents(spark, texts), tokenizer_file, 1, window=256
    ).collect()
    topics_by_sequence = defaultdict(set)
    for row in rows:
        topics_by_sequence[row.sequence_id].add(row.doc_id % 12)
    assert (
        sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values())
        < 12
        < len(topics_by_sequence) / 10
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark, tokenizer_file):
    docs_df = spark.range(0, 6000, 1, 24).selectExpr(
        "bigint(NULL) AS doc_id", "'the same words' AS text"
    )
    rows = pack_documents(
        docs_df, tokenizer_file, 1, window=64, shard_tokens=5000
    ).collect()
    assert sum(sequence_lengths(rows)) == 6000 * 4 and {row.doc_id for row in rows} == {
        None
    }
    assert max(Counter(row.sequence_id >> 32 for row in rows).values()) < 3600


def test_handles_empty_input_and_empty_texts(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file, 1).collect() == []
    rows = pack_documents(
        documents(spark, [None, ""]), tokenizer_file, 70_000
    ).collect()
    assert [(row.offset, int.from_bytes(row.ids, "little")) for row in rows] == [
        (0, 70_000),
        (1, 70_000),
    ]


def test_query_reports_checksum_for_each_chunk(spark, data_dir, tokenizer_file):
    docs_by_id = read_rows_by_key(data_dir, "documents")
    rows = queries.packed_pieces(spark, data_dir).collect()
    ids = dict(
        zip(
            docs_by_id,
            reference_token_ids(
                tokenizer_file, [row["text"] for row in docs_by_id.values()]
            ),
        )
    )
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    lengths = sequence_lengths(rows)
    assert (
        sum(lengths) == sum(map(len, ids.values())) > 0.99 * 2048 * len(lengths)
        and max(lengths) == 2048
    )

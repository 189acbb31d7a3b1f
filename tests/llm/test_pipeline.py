from __future__ import annotations

import random
import textwrap

import pytest
from pyspark import TaskContext

import corpus_pipeline
from siftline.llm.buckets import visit_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, read_rows_by_key

STAGES = dict(corpus_pipeline.STAGES)
RESULT_NAMES = (
    "score",
    "n_lines",
    "removed_lines",
    "kept",
    "n_words",
    "contaminated",
    "item_ids",
    "other_0",
)


@pytest.fixture(scope="module")
def fresh_text(data_dir):
    """Return a factory that generates high-quality text from the words of the sample's high-quality documents."""
    docs_by_id = read_rows_by_key(data_dir, "documents")
    labels = read_rows_by_key(data_dir, "labels")
    rng = random.Random(0)
    high_quality_docs = (
        docs_by_id[doc_id] for doc_id, row in labels.items() if row["quality"]
    )
    words = " ".join(
        row["text"] for row in high_quality_docs if row["lang"] == "en"
    ).split()
    return lambda count=300: " ".join(rng.choices(words, k=count))


def test_each_stage_drops_its_injected_document_and_keeps_the_rest(
    spark, data_dir, tmp_path, target, fresh_text
):
    clean_texts = [fresh_text() for _ in range(4)]
    benchmark_text = read_rows_by_key(data_dir, "benchmark")[0]["text"].replace(
        "\n", " "
    )
    bad_text_by_stage = {
        "quality_classifier": "BUY!! NOW!! " * 100,
        "line_dedup": clean_texts[0][:-1],
        # Rewrap the text so that none of its lines is a near-duplicate of the original's single line.
        "near_dedup": textwrap.fill(f"{clean_texts[1]} and a few more words", 700),
        "decontamination": f"{fresh_text()} {benchmark_text} {fresh_text()}",
    }
    texts = [
        *bad_text_by_stage.values(),
        f"{clean_texts[2]}\n{clean_texts[3]}",
        *clean_texts[:3],
    ]
    doc_ids = [10**6 + 10 + i for i in range(5)] + [10**6 + i for i in range(3)]
    sample_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    injected_rows = [
        (doc_id, text, "en", "new", len(text)) for doc_id, text in zip(doc_ids, texts)
    ]
    sample_df.union(
        spark.createDataFrame(injected_rows, sample_df.schema)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").write.parquet(
            f"{tmp_path}/{table}.parquet"
        )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), target)
    remaining_ids = set(doc_ids)
    for stage, doc_id in zip(bad_text_by_stage, doc_ids):
        remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(f"{target}/{stage}")
        assert (
            stage_df.dtypes == sample_df.dtypes
            and set(rows_by_id := collect_by_key(stage_df)) & set(doc_ids)
            == remaining_ids
        )
    assert (rows_by_id[doc_ids[4]]["text"], rows_by_id[doc_ids[4]]["n_chars"]) == (
        clean_texts[3],
        len(clean_texts[3]),
    )
    assert {row.doc_id for row in packed_df.collect()} == set(rows_by_id) and len(
        rows_by_id
    ) > 0.7 * sample_df.count()


def test_line_dedup_removes_near_duplicate_including_edited_paragraphs(
    spark, data_dir, fresh_text
):
    paragraphs = [fresh_text(80) for _ in range(5)]
    near_duplicate = [*paragraphs[:4], paragraphs[4].replace(" ", " another ", 1)]
    docs_df = documents(spark, ["\n".join(paragraphs), "\n".join(near_duplicate)])
    assert_same_rows(
        STAGES["line_dedup"](spark, docs_df, data_dir), [(0, "\n".join(paragraphs))]
    )


def test_common_phrases_do_not_inflate_line_dedup_data_volume(
    spark, data_dir, fresh_text, monkeypatch
):
    def visit_tiles_spy(tiles_df, *args):
        char_counts.append(
            tiles_df.selectExpr("coalesce(sum(length(line)), 0)").first()[0]
        )
        return visit_tiles(tiles_df, *args)

    monkeypatch.setattr("siftline.llm.line_dedup.visit_tiles", visit_tiles_spy)
    rng = random.Random(1)
    char_counts = []
    phrases = [fresh_text(30)[:36] for _ in range(20)]
    texts = [
        "".join(rng.choice(phrases) + fresh_text(80)[:120] for _ in range(3))
        for _ in range(300)
    ]
    assert_same_rows(
        STAGES["line_dedup"](spark, documents(spark, texts), data_dir),
        list(enumerate(texts)),
    )
    assert sum(char_counts) < sum(map(len, texts)) / 10


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, fresh_text, name
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, fresh_text()),
        *[(20, fresh_text())] * 2,
        (21, fresh_text(5000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), *RESULT_NAMES)
    result_df = STAGES[name](spark, docs_df, data_dir)
    assert {None, 20, 21} <= {row.doc_id for row in result_df.collect()}
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert_same_rows(
            result_df.select(*RESULT_NAMES).distinct(), [("mine",) * len(RESULT_NAMES)]
        )
        assert_conflicting_columns_preserved(result_df)
    assert STAGES[name](spark, docs_df.limit(0), data_dir).collect() == []


@pytest.mark.parametrize("name", STAGES)
def test_stage_is_deterministic_under_task_retries(spark, data_dir, name):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id < 300")
    flaky_df = docs_df.mapInArrow(fail_at_end_of_first_attempt, docs_df.schema)
    assert_same_rows(
        STAGES[name](spark, flaky_df, data_dir),
        STAGES[name](spark, docs_df, data_dir).collect(),
    )

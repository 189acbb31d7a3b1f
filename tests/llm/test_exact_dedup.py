from __future__ import annotations

import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq

from siftline.llm import queries, queries_sql
from siftline.llm.exact_dedup import DigestIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, physical_plan, values


def read_digest_files(index_path: str) -> dict[Path, list[bytes]]:
    return {
        file: pq.read_table(file)["digest"].to_pylist()
        for file in Path(index_path).glob("digests/*.parquet")
    }


def test_new_batches_are_deduplicated_against_stored_index(spark, target):
    first_report_df = DigestIndex(spark, target, buckets=3).add(
        documents(spark, ["Same", "sAME", "É", "é"])
    )
    assert values(first_report_df, "keep_id", "group_size", "kept") == [
        (1, 2, False),
        (1, 2, True),
        (2, 1, True),
        (3, 1, True),
    ]
    files_before = read_digest_files(target)

    next_batch_df = documents(spark, [(7, "SAME"), (8, "new"), (9, "NEW")])
    for _ in range(2):
        reopened_index = DigestIndex(spark.newSession(), target, buckets=99)
        assert reopened_index.buckets == 3
        assert values(
            DigestIndex(spark, target).add(next_batch_df), "keep_id", "kept"
        ) == [(1, False), (9, False), (9, True)]
    files_after = read_digest_files(target)
    assert (
        files_before.items() <= files_after.items()
        and sum(map(len, files_after.values())) == 4
    )


def test_index_is_sorted_and_uses_bucketed_sort_merge_join(spark, target):
    index = DigestIndex(spark, target, buckets=5)
    for start_id in (0, 150):
        index.add(
            spark.range(start_id, start_id + 200).selectExpr(
                "id AS doc_id", "string(id) AS text"
            )
        )
    files = read_digest_files(target)
    assert len(files) == 10 and all(
        digests == sorted(digests) for digests in files.values()
    )

    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        executions.apply(i).physicalPlanDescription()
        for i in range(executions.size())[-3:]
    ]
    (append_plan,) = [plan for plan in plans if "LeftAnti" in plan]
    assert (
        re.search(r"SortMergeJoin LeftAnti", append_plan)
        and "Bucketed: true" in append_plan
    )


def test_handles_edge_case_rows(spark, target):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "twice"),
        (None, "alone"),
        (30, "a"),
        (30, "A"),
    ]
    docs = with_conflicting_columns(documents(spark, docs), "digest", "kept")
    index = DigestIndex(spark, target)
    assert index.add(documents(spark, [])).collect() == []
    report_df = index.add(docs)
    expected = [
        (doc_id, max(doc_id, 1), 2 if doc_id < 2 else 1, doc_id > 0)
        for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    expected += [
        (20, 20, 2, True),
        (None, 20, 2, False),
        (None, None, 1, True),
        (30, 30, 2, True),
        (30, 30, 2, False),
    ]
    assert_same_rows(report_df.drop("digest"), expected)
    digests = values(report_df.where("doc_id < 20"), "digest")
    assert digests == [
        hashlib.sha256(ascii_lower(text).encode()).digest() for text in EDGE_CASE_TEXTS
    ]
    deduplicated_df = index.deduplicate(docs)
    assert_same_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_skewed_text_distribution(spark, target, no_broadcast):
    skewed_df = spark.range(900).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    expected = [(897, 300) if doc_id % 3 == 0 else (doc_id, 1) for doc_id in range(900)]
    assert (
        values(DigestIndex(spark, target).add(skewed_df), "keep_id", "group_size")
        == expected
    )


def test_exact_duplicates_matches_reference_sql_without_python_udfs(
    spark, data_dir, sql
):
    report_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(report_df, sql, queries_sql.EXACT_DUPLICATES)
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))

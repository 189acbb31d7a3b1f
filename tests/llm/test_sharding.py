from __future__ import annotations

import re
from collections import Counter

import pytest

from siftline.llm import queries
from siftline.llm.sharding import assign_shards, build_lookup_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, read_rows_by_key, values


@pytest.mark.parametrize(
    ("shards", "slots"), [(1, 2), (7, 7), (10, 101), (256, 65_537)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_lookup_table(shards, slots))
    assert (
        set(slot_counts) == set(range(shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(50)
    after = build_lookup_table(set(range(50)) - {17})
    reassigned_count = sum(old != new and old != 17 for old, new in zip(before, after))
    assert 17 not in after and reassigned_count < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [(4, 100), (0, 7), (8, 7), (4, 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError, match="must be"):
        build_lookup_table(shards, slots)


def test_assigns_shards_evenly_from_lookup_table_without_shuffle_or_udf(spark):
    sharded_df = assign_shards(spark.range(40_000).toDF("doc_id"), 8, slots=1009)
    lookup_table = build_lookup_table(8, 1009)
    assignments = values(sharded_df, "slot", "shard")
    assert all(lookup_table[slot] == shard for slot, shard in assignments)
    assert all(
        4700 < size < 5300
        for size in Counter(shard for _, shard in assignments).values()
    )
    assert "BroadcastHashJoin" in physical_plan(sharded_df)
    assert not re.search(
        "Exchange hash|Python|Arrow|ExistingRDD", physical_plan(sharded_df)
    )
    assert (
        values(assign_shards(sharded_df.repartition(7), 8, slots=1009), "slot", "shard")
        == assignments
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "a"),
        (None, "b"),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "shard"), 4
    )
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert (
        sharded_df.filter("shard BETWEEN 0 AND 3")
        .select("doc_id", "shard")
        .distinct()
        .count()
        == len(rows) - 2
    )
    assert_conflicting_columns_preserved(sharded_df)
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_written_shards_contain_each_document_once(spark, data_dir, target):
    sharded_df = queries.document_shards(spark, data_dir, shards=6, target=target)
    assert values(sharded_df, "doc_id") == sorted(
        read_rows_by_key(data_dir, "documents")
    )
    assert_same_rows(
        spark.read.parquet(target).select(sharded_df.columns), sharded_df.collect()
    )

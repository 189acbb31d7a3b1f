from __future__ import annotations

import logging
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, upper

from siftline.operators.backfill import backfill
from siftline.operators.upsert import upsert_latest
from siftline.plans.namespaces import load_vertical_tables
from siftline.sources.folders import get_checkpoint_dir
from siftline.sources.store import TableStore, save_enriched
from tests.support import values


def test_table_can_be_overwritten_from_its_own_rows(spark, target):
    store = TableStore(spark, target)
    store.replace("numbers", spark.range(3))
    for _ in range(6):
        store.replace("numbers", store.read("numbers").selectExpr("id + 1 AS id"))
    assert (
        values(TableStore(spark, target).read("numbers"), "id") == [6, 7, 8]
        and store.version("numbers") == 7
    )


def test_failed_write_leaves_table_intact(spark, target):
    store = TableStore(spark, target)
    store.replace("numbers", spark.range(3), properties={"unit": "m"})
    with pytest.raises(Exception, match="power cut"):
        store.replace(
            "numbers",
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('power cut'), id) AS id"
            ),
        )
    assert values(store.read("numbers"), "id") == [0, 1, 2] and store.properties(
        "numbers"
    ) == {"unit": "m"}


def test_append_is_idempotent(spark, target):
    store = TableStore(spark, target)
    for part in (1, 2, 2):
        store.append("numbers", spark.range(part, part + 1), part)
    assert values(store.read("numbers"), "id") == [1, 2]


def test_empty_and_missing_tables(spark, target):
    store = TableStore(spark, target)
    assert store.replace("none", spark.range(0), part_by="id").dtypes == [
        ("id", "bigint")
    ]
    with pytest.raises(LookupError, match="no table"):
        store.read("absent")


def test_save_enriched_logs_row_counts(spark, target, caplog):
    with caplog.at_level(logging.INFO, "siftline"):
        saved_df = save_enriched(
            TableStore(spark, target), "numbers", spark.range(5), odd=expr("id % 2 = 1")
        )
    assert (
        saved_df.columns == ["id", "processed_at"]
        and "{'rows': 5, 'odd': 2}" in caplog.text
    )


def test_upsert_rewrites_only_affected_buckets(spark, target):
    store = TableStore(spark, target)
    upsert_latest(
        store,
        "state",
        spark.range(200).selectExpr("id", "5 AS at"),
        ["id"],
        ["at"],
        buckets=10,
    )
    initial_files = set(store.read("state").inputFiles())
    upsert_latest(
        store,
        "state",
        spark.createDataFrame([(1, 6), (2, 4)], "id BIGINT, at INT"),
        ["id"],
        ["at"],
    )
    assert values(store.read("state"), "at") == [5, 6, *[5] * 198]
    assert (
        len(initial_files) == 10
        and len(initial_files & set(store.read("state").inputFiles())) >= 8
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_loading_vertical_replaces_only_its_own_tables(spark, tables, target):
    for table in ("chat_logs", "player_reports", "components", "maintenance_logs"):
        tables.add_texts(table, "description", ["a", "b"])
    load_vertical_tables(spark, tables.dir, "trial", "mfg", target)
    for _ in range(2):
        summary_df = load_vertical_tables(
            spark, tables.dir, "trial", " Gaming ", target
        )
    assert sorted(summary_df.collect()) == [
        ("gaming", "chat_logs", 2, 2, 6),
        ("gaming", "player_reports", 2, 2, 8),
    ]
    assert spark.table("trial_mfg.components").count() == 2
    with pytest.raises(ValueError, match="unknown vertical"):
        load_vertical_tables(spark, tables.dir, "trial", "retail")


def test_backfill_rewrites_only_partitions_with_pending_rows(spark, target):
    def add_uppercase_text(df):
        return df.withColumn("loud", upper("text"))

    store = TableStore(spark, target)
    notes_df = spark.createDataFrame(
        [(0, None, 0), (1, "old", 1)], "id BIGINT, text STRING, batch INT"
    )
    store.replace("notes", notes_df, part_by="batch")
    null_text_files = set(store.read("notes", parts=[0]).inputFiles())
    assert backfill(store, "notes", "loud", "text", add_uppercase_text)
    files_after_backfill = set(store.read("notes").inputFiles())
    store.append(
        "notes",
        spark.createDataFrame([(2, "new", 2, None)], store.read("notes").schema),
        part=2,
    )
    assert backfill(store, "notes", "loud", "text", add_uppercase_text)
    assert values(store.read("notes"), "loud") == [None, "OLD", "NEW"]
    assert (
        null_text_files < files_after_backfill < set(store.read("notes").inputFiles())
    )

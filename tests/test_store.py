"""The alert store inserts absent ids only, so reruns and replays add nothing."""

import os

from pyspark.sql import functions as F

from txwatch import jobs
from txwatch.config import STORED_ALERT_DDL
from txwatch.sinks.alert_store import ParquetAlertStore
from txwatch.sinks.history import HistoryTable, topic_rows_for_history


def test_merge_is_insert_only_and_idempotent(spark, scratch):
    # Alert rows made up for the test.
    stored = spark.createDataFrame([("a1", "u1", "HIGH_FREQUENCY", "m1"), ("a2", None, "X", None)], STORED_ALERT_DDL)
    pending = spark.createDataFrame(
        [("a2", "t", "u2", "HIGH_FREQUENCY", "changed"), ("a3", "t", "u3", "IMPOSSIBLE_TRAVEL", "m3"),
         ("a3", "t", "u3", "IMPOSSIBLE_TRAVEL", "m3")],
        "alert_id STRING, transaction_id STRING, user_id STRING, alert_type STRING, message STRING")
    store = ParquetAlertStore(spark, os.path.join(scratch, "alerts")).create_if_absent(stored)
    store.create_if_absent(stored)
    store.insert_absent(pending)
    first = sorted(tuple(r) for r in store.read().collect())
    store.insert_absent(pending)
    second = sorted(tuple(r) for r in store.read().collect())
    assert first == second
    assert first == sorted([("a1", "u1", "HIGH_FREQUENCY", "m1"), ("a2", None, "X", None),
                            ("a3", "u3", "IMPOSSIBLE_TRAVEL", "m3")])


def test_backfill_rerun_stores_nothing_twice(spark, sf001, scratch):
    path = os.path.join(scratch, "store")
    once = jobs.fraud_detection_backfill(spark, sf001, store_path=path)
    n1 = once.count()
    twice = jobs.fraud_detection_backfill(spark, sf001, store_path=path)
    assert twice.count() == n1
    assert twice.select(F.countDistinct("alert_id")).first()[0] == n1
    added = n1 - spark.read.parquet(os.path.join(sf001, "alerts.parquet")).count()
    assert added == jobs.all_alerts(spark, sf001).count()


def test_archive_append_adds_each_arrival_once(spark, sf001, scratch):
    path = os.path.join(scratch, "history")
    first = jobs.archive_append(spark, sf001, history_path=path).count()
    again = HistoryTable(spark, path)
    again.append_new(topic_rows_for_history(spark.read.parquet(os.path.join(sf001, "tx_messages.parquet"))))
    assert again.read().count() == first
    archive = spark.read.parquet(os.path.join(sf001, "tx_archive.parquet")).count()
    ingested = jobs.transaction_ingest(spark, sf001).count()
    assert first == archive + ingested


def test_a_small_merge_reads_a_part_of_the_store(spark, scratch):
    ids = [f"{i:x}{j}" for i in range(16) for j in range(3)] + ["1e5", "", "/b:%", "\u00e9x"]
    row = lambda i: (i, "u", "HIGH_FREQUENCY", "m")
    store = ParquetAlertStore(spark, f"{scratch}/alerts").create_if_absent(spark.createDataFrame(map(row, ids), STORED_ALERT_DDL))
    assert sorted(r.alert_id for r in store.read().collect()) == sorted(ids)
    near = store.stored_like({"1", "/"})
    assert {r.alert_id for r in near.collect()} == {"10", "11", "12", "1e5", "/b:%"}
    assert len(near.inputFiles()) == 2 < len(store.read().inputFiles()) / 8
    store.insert_absent(spark.createDataFrame(map(row, [*ids, "/c", "new"]), STORED_ALERT_DDL))
    assert sorted(r.alert_id for r in store.read().collect()) == sorted([*ids, "/c", "new"])


def test_a_store_without_folders_stays_whole(spark, scratch):
    old = spark.createDataFrame([("ab1", "u", "A", "m"), ("cd1", "u", "A", "m")], STORED_ALERT_DDL)
    old.write.parquet(f"{scratch}/alerts")
    store = ParquetAlertStore(spark, f"{scratch}/alerts").create_if_absent()
    store.insert_absent(old.union(spark.createDataFrame([("ab2", "u", "A", "m")], STORED_ALERT_DDL)))
    assert sorted(r.alert_id for r in store.read().collect()) == ["ab1", "ab2", "cd1"]

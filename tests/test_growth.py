"""Inputs that grow within a session, and stores whose first write was cut short."""

import os

from pyspark.sql import functions as F

from txwatch import jobs
from txwatch.sinks.alert_store import ParquetAlertStore
from txwatch.sinks.history import HistoryTable
from txwatch.sources import tables as src


def test_ingest_reads_records_that_came_later(spark, sf001, scratch):
    topic = src.read_topic(spark, sf001).orderBy("seq").limit(300)
    path = f"{scratch}/tx_messages.parquet"
    topic.limit(100).write.parquet(path)
    before = jobs.transaction_ingest(spark, scratch).count() + jobs.message_rejects(spark, scratch).count()
    topic.subtract(topic.limit(100)).write.mode("append").parquet(path)
    after = jobs.transaction_ingest(spark, scratch).count() + jobs.message_rejects(spark, scratch).count()
    assert before <= 100 < after


def test_store_is_filled_after_a_first_write_that_was_cut_short(spark, sf001, scratch):
    alerts = src.read_alerts(spark, sf001)
    os.makedirs(f"{scratch}/alerts/_temporary/0")
    store = ParquetAlertStore(spark, f"{scratch}/alerts").create_if_absent(initial=alerts)
    assert store.read().count() == alerts.count()
    store.create_if_absent(initial=alerts)
    assert store.read().count() == alerts.count()


def test_history_is_filled_after_a_first_write_that_was_cut_short(spark, sf001, scratch):
    history = src.read_history(spark, sf001).where(F.col("seq") % 50 == 0)
    os.makedirs(f"{scratch}/history/_temporary/0")
    table = HistoryTable(spark, f"{scratch}/history").create_if_absent(initial=history)
    assert table.read().count() == history.count()

"""The monitoring stream: per-row watermarks, restarts and replays."""

import os
import time

from pyspark.sql import functions as F

from txwatch.config import TOPIC_DDL
from txwatch.operators.travel import impossible_travel_alerts
from txwatch.plans.ingest import transaction_ingest
from txwatch.sources.topic import topic_stream
from txwatch.streaming.ingest import IngestStream

ALERT = ["alert_id", "transaction_id", "user_id", "alert_type", "message", "seq"]


def _write_batches(spark, folder, batches):
    """One topic file per micro-batch, written in order so file times increase."""
    seq = 0
    for rows in batches:
        out = []
        for ts, amount in rows:
            seq += 1
            value = f'{{"transactionId":"t{seq}","userId":"u","amount":{amount},"timestamp":{ts}}}'
            out.append((seq, 0, None, b"u", value.encode()))
        spark.createDataFrame(out, TOPIC_DDL).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.2)


def test_stream_ingest_equals_batch_ingest(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    job = IngestStream(spark, os.path.join(scratch, "ingest"))
    job.run_to_end(topic_stream(spark, os.path.join(base, "tx_messages.parquet")))
    records = spark.read.parquet(os.path.join(base, "tx_messages.parquet"))
    want = transaction_ingest(records)
    got = job.transactions()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
    assert job.quarantine().count() == records.count() - want.count() - \
        records.where(F.expr("trim(CAST(value AS STRING)) = 'null'")).count()

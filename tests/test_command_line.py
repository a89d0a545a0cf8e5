"""The command line starts the live job on a topic folder and keeps alerts in a given store."""

import os
import time

import pytest

from txwatch.__main__ import main
from txwatch.config import TOPIC_DDL


def _send(spark, topic, first_seq, rows):
    """Add records of made-up payments to a topic folder."""
    records = [(seq, 0, None, b"u", f'{{"transactionId":"t{seq}","userId":"u","amount":{amount},"timestamp":{ts}}}'.encode())
               for seq, (ts, amount) in enumerate(rows, first_seq)]
    spark.createDataFrame(records, TOPIC_DDL).coalesce(1).write.mode("append").parquet(topic)
    time.sleep(0.2)


def test_live_job_goes_on_after_a_restart(spark, scratch):
    topic, store = os.path.join(scratch, "topic"), os.path.join(scratch, "alerts")
    command = ["live", "--topic", topic, "--work", os.path.join(scratch, "job"), "--store", store, "--once"]
    _send(spark, topic, 1, [(1000, 10), (2000, 20)])
    assert main(command) == 0
    assert spark.read.parquet(store).count() == 0
    _send(spark, topic, 3, [(3000, 1500), (60000, 5)])
    _send(spark, topic, 5, [(61000, 5)])
    assert main(command) == 0
    assert [(r.alert_type, r.user_id) for r in spark.read.parquet(store).collect()] == [("CEP_SEQUENCE_FRAUD", "u")]


def test_store_is_refused_for_jobs_without_one(scratch):
    with pytest.raises(SystemExit):
        main(["run", "all_alerts", "--tables", scratch, "--out", scratch, "--store", scratch])

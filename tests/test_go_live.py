"""Putting the monitoring into service, quarantine recovery, and reports on stored alerts, on made-up records."""

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from txwatch.config import STORED_ALERT_DDL, TOPIC_DDL
from txwatch.plans import reports
from txwatch.plans.ingest import decoded_again, write_ingest

ARRIVED = dt.datetime(2026, 11, 2)


def _send(spark, topic, seq, ts, lat, amount=100):
    value = f'{{"userId":"a","amount":{amount},"timestamp":{ts},"lat":{lat},"lon":0}}'.encode()
    spark.createDataFrame([(seq, 0, ARRIVED, b"a", value)], TOPIC_DDL).coalesce(1).write.mode("append").parquet(topic)
    time.sleep(0.2)


def test_growth_of_the_alert_table(spark):
    day = lambda n: dt.date(2026, 11, n)
    added = lambda rows: spark.createDataFrame(rows, "day date, alert_type string")
    stored = spark.createDataFrame([("x", None, "A", None), ("y", "u", "A", "m"), ("z", "u", "C", "m")], STORED_ALERT_DDL)
    got = reports.alert_store_growth(added([(day(1), "A"), (day(1), "A"), (day(4), "B")]), added([(day(4), "A"), (day(4), "B")]), stored)
    assert sorted(map(tuple, got.collect())) == [(day(1), "A", 2, 0, 4), (day(4), "A", 0, 1, 5), (day(4), "B", 1, 1, 2)]


def test_latency_runs_from_arrival_to_storage(spark):
    arrivals = spark.createDataFrame([(i, ARRIVED) for i in range(4)], "seq bigint, broker_ts timestamp")
    alerts = arrivals.where("seq > 0").select("seq", F.lit("A").alias("alert_type"),
                                              F.timestamp_millis(F.unix_millis("broker_ts") + F.col("seq") * 1000).alias("stored_at"))
    assert spark_rows(reports.alert_latency(alerts, arrivals)) == [("A", 3, 2000.0, 2000.0, 3000.0, 3000.0, 3000.0)]

"""Batch readers for the monitoring tables.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame; column selection and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_topic(spark: SparkSession, base: str) -> DataFrame:
    """Raw records of the transaction topic: seq, kafka_partition, broker_ts, msg_key, value."""
    return read_table(spark, base, "tx_messages")


def read_history(spark: SparkSession, base: str) -> DataFrame:
    """The typed transaction history (``tx_archive``), partitioned by load_date."""
    return read_table(spark, base, "tx_archive")


def read_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The history in the rule input shape: seq, transaction_id, user_id, amount, ts_ms, lat, lon."""
    return read_history(spark, base).select(
        "seq", "transaction_id", "user_id", "amount", "ts_ms", "lat", "lon")


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alerts")


def read_pending_alerts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pending_alerts")

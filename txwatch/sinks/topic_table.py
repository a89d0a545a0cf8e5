"""The raw record table: a copy of the topic in which all records have one arrival order.

A broker numbers records within each partition only. This table numbers them
across partitions, by the latest time that their partition had reached, and
keeps partition and offset, so that every record is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.config import ROWS_PER_SPLIT
from txwatch.operators.ordered import max_before
from txwatch.session import checkpoint_root
from txwatch.sinks.alert_store import _state, own_attempt

RECORD_COLUMNS = ("seq", "kafka_partition", "kafka_offset", "broker_ts", "msg_key", "value")
RECORD_DDL = "seq BIGINT, kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, msg_key BINARY, value BINARY"


def each_once(records: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key.

    The rows are dealt out by key first; otherwise each task would sort a
    whole split of the input, payloads included, in memory.
    """
    return records.repartition(*keys).dropDuplicates(keys)


class TopicTable:
    """Raw records as Parquet files in ``path``; other jobs read the folder as their topic."""

    def __init__(self, spark: SparkSession, path: str, rows_per_split: int = ROWS_PER_SPLIT):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_per_split = rows_per_split

    def create_if_absent(self) -> "TopicTable":
        if _state(self.spark, self.path) == "absent":
            self.read().write.parquet(self.path)
        return self

    def read(self) -> DataFrame:
        if _state(self.spark, self.path) == "absent":
            return self.spark.createDataFrame([], RECORD_DDL)
        return self.spark.read.schema(RECORD_DDL).parquet(self.path)

    def append_new(self, records: DataFrame) -> None:
        """Add the records (kafka_partition, kafka_offset, broker_ts, msg_key, value) that the table lacks.

        They are numbered after all stored ones: by the greatest ``broker_ts``
        of their partition up to their offset, then partition, then offset. A
        write that fails leaves nothing, and the same records add nothing again.
        """
        where = ["kafka_partition", "kafka_offset"]
        stored, records = self.read(), records.select(*RECORD_COLUMNS[1:])
        since = records.agg(F.min("kafka_offset")).first()[0]
        if since is None:
            return
        known = stored.where(F.col("kafka_offset") >= F.lit(since)).select(*where)
        fresh = each_once(records, where).join(known, where, "left_anti")
        reached = stored.groupBy("kafka_partition").agg(F.max("broker_ts").alias("_reached"))
        # The scan needs times only. Keys and payloads join it by offset, so that no task holds those of a whole range.
        times = max_before(fresh.select(*where, "broker_ts"), ["kafka_partition"], ["kafka_offset"], "broker_ts", "_before",
                           self.rows_per_split)
        # One row per partition of the topic: small enough for every task.
        times = times.join(F.broadcast(reached), "kafka_partition", "left").select(
            *where, F.greatest("broker_ts", "_before", "_reached").alias("_time"))
        timed = fresh.join(times, where, "left").withColumn("_time", F.coalesce("_time", "broker_ts"))
        order = ["_time", *where]
        checkpoint_root(self.spark)
        # Each task numbers its own range; kept, since another run of the sort could cut other ranges.
        sorted_rows = timed.repartitionByRange(*order).sortWithinPartitions(*order).select(
            *RECORD_COLUMNS[1:], F.monotonically_increasing_id().alias("_id")).checkpoint()
        part = F.shiftright("_id", 33)
        sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
        before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        last = stored.agg(F.max("seq")).first()[0] or 0
        first = sizes.select("_part", (F.coalesce(before, F.lit(0)) + F.lit(last + 1)).alias("_first"))
        # One row per task of the sort: small enough for every task.
        numbered = sorted_rows.withColumn("_part", part).join(F.broadcast(first), "_part").withColumn(
            "seq", F.col("_first") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
        own_attempt(numbered.select(*RECORD_COLUMNS).write.mode("append")).parquet(self.path)

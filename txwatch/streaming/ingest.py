"""Streaming ingest: decode the topic as it arrives into typed transactions and a quarantine.

Each micro-batch writes its typed rows and its rejects (with reason) under
its own batch id, replacing whatever an earlier attempt of the same batch
wrote, so a restart resumes after the last committed batch with no row lost
or written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.decode import ACCEPTED, REJECTED, SKIPPED, decode_records
from txwatch.functions.timecols import instant
from txwatch.plans.ingest import QUARANTINE_DDL, TRANSACTIONS_DDL, spread_small_input
from txwatch.streaming.tables import BatchTables


class IngestStream:
    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.tables = BatchTables(spark, f"{self.work_dir}/tables")
        self.checkpoint = f"{self.work_dir}/checkpoint"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch = decode_records(spread_small_input(batch)).where(F.col("status") != SKIPPED).persist()
        try:
            rows = batch.where(F.col("status") == ACCEPTED).select(
                "seq", "transaction_id", "user_id", "amount", "ts_ms", "lat", "lon",
                instant(F.col("ts_ms")).alias("event_time"))
            rejects = batch.where(F.col("status") == REJECTED).select("seq", "kafka_partition", "reason", "value")
            self.tables.write("transactions", rows, batch_id)
            self.tables.write("quarantine", rejects, batch_id)
            self.tables.write_progress(batch_id, None, None, 0)
        finally:
            batch.unpersist()

    def start(self, records: DataFrame, available_now: bool = True):
        # The decoder needs this setting; the query works in a copy of this session.
        self.spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        writer = (records.writeStream.foreachBatch(self._write)
                  .option("checkpointLocation", self.checkpoint)
                  .queryName(f"txwatch_ingest_{uuid.uuid4().hex[:8]}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_to_end(self, records: DataFrame) -> None:
        query = self.start(records)
        query.awaitTermination()
        if query.exception():
            raise query.exception()

    def transactions(self) -> DataFrame:
        return self.tables.read_completed("transactions", TRANSACTIONS_DDL)

    def quarantine(self) -> DataFrame:
        return self.tables.read_completed("quarantine", QUARANTINE_DDL)

"""The transaction history table, partitioned by load_date (the arrival date).

Loads append only arrivals (seq values) the table does not hold yet, so a
rerun of a load adds nothing; rows already stored are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.decode import ACCEPTED, decode_records
from txwatch.functions.timecols import utc_date_of_ms, utc_date_of_ts
from txwatch.sinks.alert_store import _state, own_attempt

HISTORY_COLUMNS = ("seq", "transaction_id", "user_id", "amount", "ts_ms", "lat", "lon", "load_date")
HISTORY_DDL = ("seq BIGINT, transaction_id STRING, user_id STRING, amount DOUBLE, ts_ms BIGINT, "
               "lat DOUBLE, lon DOUBLE, load_date DATE")


def topic_rows_for_history(records: DataFrame) -> DataFrame:
    """Decoded topic records in the history shape; load_date is the UTC date of broker_ts."""
    decoded = decode_records(records).where(F.col("status") == ACCEPTED)
    load_date = utc_date_of_ts(F.col("broker_ts"))
    return decoded.select(*HISTORY_COLUMNS[:-1], load_date.alias("load_date"))


def repaired(history: DataFrame) -> DataFrame:
    """Each arrival once, and event times that were sent in seconds as milliseconds.

    A time fits if it falls on the day of arrival, the day before or the day
    after, in UTC. It becomes a thousand times itself where only that fits;
    all other times stay, so repairing twice changes nothing.
    """
    def fits(ms: Column) -> Column:
        return F.coalesce(F.abs(F.date_diff(utc_date_of_ms(ms), "load_date")) <= 1, F.lit(False))

    product = F.try_multiply("ts_ms", F.lit(1000))
    once = history.select(*HISTORY_COLUMNS).dropDuplicates(["seq"])
    return once.withColumn("ts_ms", F.when(~fits(F.col("ts_ms")) & fits(product), product).otherwise(F.col("ts_ms")))


def write_by_date(rows: DataFrame, path: str, mode: str) -> None:
    """Write rows in one folder per ``load_date``, in files of similar size however many rows a date has."""
    balanced = rows.select(*HISTORY_COLUMNS).hint("rebalance", F.col("load_date"))
    own_attempt(balanced.write.partitionBy("load_date").mode(mode)).parquet(path)


class HistoryTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def create_if_absent(self, initial: DataFrame | None = None) -> "HistoryTable":
        """Create the table unless a write has committed it; what a first write that was cut short lacks is added."""
        state = _state(self.spark, self.path)
        rows = initial if initial is not None else self.spark.createDataFrame([], HISTORY_DDL)
        if state == "partial":
            self.append_new(rows)
        elif state == "absent":
            rows.select(*HISTORY_COLUMNS).write.partitionBy("load_date").mode("errorifexists").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_DDL).parquet(self.path).select(*HISTORY_COLUMNS)

    def append_new(self, rows: DataFrame) -> None:
        """Append rows whose seq the history lacks, partitioned by load_date."""
        fresh = rows.select(*HISTORY_COLUMNS).join(self.read().select("seq"), "seq", "left_anti")
        write_by_date(fresh, self.path, "append")

    def repair_to(self, path: str) -> "HistoryTable":
        """Write the repaired history to another folder and return it; this one stays as it is.

        A run that is cut leaves no finished table, and the next one writes it
        whole. A finished table is not written again.
        """
        if _state(self.spark, path) != "complete":
            write_by_date(repaired(self.read()), path, "overwrite")
        return HistoryTable(self.spark, path)

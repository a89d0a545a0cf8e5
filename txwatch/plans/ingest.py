"""Ingest of the transaction topic and reports on producer health."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.decode import ACCEPTED, REJECTED, SKIPPED, decode_records, defaulted_fields
from txwatch.functions.timecols import instant, utc_minute
from txwatch.operators.ordered import max_before

TRANSACTION_FIELDS = ("seq", "transaction_id", "user_id", "amount", "ts_ms", "lat", "lon")
TRANSACTIONS_DDL = ("seq BIGINT, transaction_id STRING, user_id STRING, amount DOUBLE, ts_ms BIGINT, "
                    "lat DOUBLE, lon DOUBLE, event_time TIMESTAMP")
QUARANTINE_DDL = "seq BIGINT, kafka_partition INT, reason STRING, value BINARY"


def accepted_transactions(decoded: DataFrame) -> DataFrame:
    """Typed transactions of decoded records, with event_time as a UTC instant."""
    return (decoded.where(F.col("status") == ACCEPTED)
            .select(*TRANSACTION_FIELDS, instant(F.col("ts_ms")).alias("event_time")))


def rejected_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == REJECTED).select("seq", "kafka_partition", "reason", "value")


def transaction_ingest(records: DataFrame) -> DataFrame:
    """Decoded transactions, one per decodable record; redeliveries give a row each."""
    return accepted_transactions(decode_records(records))


def message_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot become transactions, with the first reason that applies."""
    return rejected_records(decode_records(records))


def decoded_again(quarantine: DataFrame) -> DataFrame:
    """Records that were rejected for unknown fields, decoded without regard to them; ``reason`` is what still stops one."""
    rejected = quarantine.where(F.col("reason") == "unknown_field").select("seq", "value")
    decoded = decode_records(rejected, ignore_unknown=True)
    return decoded.select("seq", "reason", *TRANSACTION_FIELDS[1:])


#: Tasks that the records of one split go to when they are spread: unpacked, they take several times the split's size.
TASKS_PER_SPLIT = 8


def spread_small_input(records: DataFrame) -> DataFrame:
    """Spread an input whose splits leave cores idle over all cores before CPU-heavy decoding.

    A Parquet file is cut by size but read by row group, so most splits of a
    file with one large row group are empty. The records of each split are
    therefore counted, which reads no column of a table. The number of tasks
    follows that of the splits, so a task reads a part of one split at most.
    Large inputs have many more splits than cores and are left as they are:
    no shuffle is added at scale.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    splits = records.rdd.getNumPartitions()
    if splits < cores or _uneven(records, cores):
        return records.repartition(max(cores, splits * TASKS_PER_SPLIT))
    return records


def _uneven(records: DataFrame, cores: int) -> bool:
    """Whether the splits, read as they are, take over one and a half times as long as even ones."""
    counts = records.groupBy(F.spark_partition_id().alias("_split")).agg(F.count(F.lit(1)).alias("_n"))
    filled, largest, total = counts.agg(F.count("_n"), F.max("_n"), F.sum("_n")).first()
    turns = -(-filled // cores)
    return filled > 0 and turns * largest * cores > 1.5 * total


def write_ingest(records: DataFrame, transactions_path: str, quarantine_path: str,
                 mode: str = "overwrite") -> None:
    """Write typed transactions and the quarantine of rejected records (with reason).

    The records are decoded once and kept (memory, spilling to disk) for the two writes.
    """
    decoded = (decode_records(spread_small_input(records)).where(F.col("status") != SKIPPED)
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        accepted_transactions(decoded).write.mode(mode).parquet(transactions_path)
        rejected_records(decoded).write.mode(mode).parquet(quarantine_path)
    finally:
        decoded.unpersist()


def reject_reason_counts(records: DataFrame) -> DataFrame:
    """Records per reject reason, plus 'skipped' for JSON null payloads."""
    decoded = decode_records(records).where(F.col("status").isin(REJECTED, SKIPPED))
    reason = F.when(F.col("status") == SKIPPED, F.lit("skipped")).otherwise(F.col("reason"))
    return decoded.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def message_partition_profile(records: DataFrame) -> DataFrame:
    """Per topic partition: record counts by outcome and the span of arrival."""
    decoded = decode_records(records)
    status = F.col("status")
    return decoded.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("msg_key").alias("keyed"),
        F.count_if(status == ACCEPTED).alias("accepted"),
        F.count_if(status == REJECTED).alias("rejected"),
        F.count_if(status == SKIPPED).alias("skipped"),
        F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
        F.min("broker_ts").alias("first_arrival"), F.max("broker_ts").alias("last_arrival"))


def key_user_mismatch(records: DataFrame) -> DataFrame:
    """Keyed records whose key bytes differ from the UTF-8 bytes of the payload's account."""
    decoded = decode_records(records).where(F.col("status") == ACCEPTED)
    return (decoded.where(F.col("msg_key").isNotNull()
                          & (F.col("msg_key") != F.encode(F.col("user_id"), "UTF-8")))
            .select("seq", "kafka_partition", "msg_key", "user_id"))


def defaulted_field_counts(records: DataFrame) -> DataFrame:
    """Per number field, how many accepted records lacked it or sent null (and so took 0)."""
    flags = defaulted_fields(records)
    agg = flags.agg(*[F.count_if(F.col(f"missing_{f}")).alias(f) for f in ("amount", "timestamp", "lat", "lon")])
    return agg.select(F.expr(
        "stack(4, 'amount', amount, 'timestamp', timestamp, 'lat', lat, 'lon', lon) AS (field, n)"))


def duplicate_transaction_ids(tx: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more decoded rows; identical when all copies agree."""
    payload = F.struct("user_id", "amount", "ts_ms", "lat", "lon")
    grouped = tx.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count_distinct("user_id").alias("accounts"),
        F.min(payload).alias("_lo"), F.max(payload).alias("_hi"))
    # Spark orders NaN equal to NaN, so min == max exactly when all copies agree.
    return (grouped.where(F.col("n") >= 2)
            .select("transaction_id", "n", "first_seq", "last_seq", "accounts",
                    (F.col("_lo") == F.col("_hi")).alias("identical")))


def input_rate_per_minute(records: DataFrame) -> DataFrame:
    """Records per arrival minute: all, decodable, and distinct accounts among the decodable."""
    decoded = decode_records(records)
    accepted = F.col("status") == ACCEPTED
    return decoded.groupBy(utc_minute(F.col("broker_ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(accepted).alias("accepted"),
        F.count_distinct(F.when(accepted, F.col("user_id"))).alias("accounts"))


def user_disorder_counts(tx: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Per account, rows that arrive behind an earlier row in event time, and the worst shortfall."""
    kwargs = {"rows_per_split": rows_per_split} if rows_per_split else {}
    scanned = max_before(tx.select("user_id", "seq", "ts_ms"), ["user_id"], ["seq"], "ts_ms",
                         "_prior", **kwargs)
    behind = F.coalesce(F.try_subtract("_prior", "ts_ms"), F.lit(2 ** 63 - 1))
    late = F.col("ts_ms") < F.col("_prior")
    return scanned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("out_of_order"),
        F.coalesce(F.max(F.when(late, behind)), F.lit(0)).cast("bigint").alias("max_behind_ms"))


def with_stream_lateness(tx: DataFrame, delay_ms: int, rows_per_split: int | None = None) -> DataFrame:
    """Add ``watermark_ms``: greatest ts_ms among rows with smaller seq, minus ``delay_ms``."""
    kwargs = {"rows_per_split": rows_per_split} if rows_per_split else {}
    scanned = max_before(tx, [], ["seq"], "ts_ms", "_prior_max", **kwargs)
    return scanned.withColumn("watermark_ms", F.try_subtract("_prior_max", F.lit(delay_ms))).drop("_prior_max")

"""The transaction topic: stream readers and the publisher.

Records carry ``seq`` (arrival position), ``kafka_partition``, ``broker_ts``,
``msg_key`` and ``value``. A folder of Parquet files in that shape stands in
for the topic where no broker is reachable; the Kafka reader maps broker
records onto the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.config import TOPIC_DDL


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Stream the records of a topic folder (Parquet files in the topic shape), oldest files first.

    A micro-batch takes in files up to a size, or a number of files if that is
    given, and at least one; the others wait for the next micro-batch.
    ``path`` may also name a single Parquet file, such as an exported topic table.
    """
    reader = spark.readStream.schema(TOPIC_DDL).format("parquet")
    if _is_file(spark, path):
        # A one-name brace glob: the file source then lists just this file.
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(path)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "transactions",
                       starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Stream the records of a Kafka topic that arrive after the start: partition, offset, broker_ts, msg_key, value.

    They have no order across partitions; a ``TopicTable`` gives them one.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                                F.col("timestamp").alias("broker_ts"), F.col("key").alias("msg_key"), "value")


def _json_number(col: str):
    """A double as a JSON value that decodes back bit for bit.

    JSON numbers carry every finite double except negative zero, whose sign a
    decimal reading drops; it travels as the string "-0.0", like NaN and
    Infinity, which have no JSON number form either.
    """
    special = (f"isnan({col}) OR abs({col}) = double('inf') "
               f"OR ({col} = 0 AND CAST({col} AS STRING) LIKE '-%')")
    as_text = f"variant_get(parse_json(to_json(named_struct('s', CAST({col} AS STRING)))), '$.s')"
    return F.expr(f"CASE WHEN {special} THEN {as_text} ELSE CAST({col} AS VARIANT) END")


def publish_records(tx: DataFrame) -> DataFrame:
    """Transactions as topic records: key = account in UTF-8, value = one JSON object with the wire names.

    Doubles are written in their shortest round-trip text, so decoding the
    value gives back every number bit for bit; NaN, infinities and negative
    zero travel as strings, and a null transaction id as an absent key.
    """
    payload = F.struct(
        F.col("transaction_id").alias("transactionId"),
        F.col("user_id").alias("userId"),
        _json_number("amount").alias("amount"),
        F.col("ts_ms").alias("timestamp"),
        _json_number("lat").alias("lat"),
        _json_number("lon").alias("lon"),
    )
    return tx.select(
        "seq",
        F.encode(F.col("user_id"), "UTF-8").alias("msg_key"),
        F.encode(F.to_json(payload), "UTF-8").alias("value"),
    )


def write_topic_folder(records: DataFrame, path: str, partitions: int = 12, mode: str = "append") -> None:
    """Append records to a topic folder; records with the same key go to the same partition."""
    part = F.pmod(F.xxhash64("msg_key"), F.lit(partitions)).cast("int")
    out = records.select("seq", part.alias("kafka_partition"), F.current_timestamp().alias("broker_ts"),
                         "msg_key", "value")
    out.write.mode(mode).parquet(path)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str = "transactions") -> None:
    """Send records to a Kafka topic, keyed by account."""
    (records.select(F.col("msg_key").alias("key"), "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())

"""The stored alert table: created if absent, keyed by alert_id, insert-only.

Inserting only ids that are not yet stored makes every write idempotent: a
rerun, a retried task or a replayed micro-batch adds nothing, and a stored row
is never updated, even when a later alert reuses its id with other content.

Two back ends share these semantics: a Parquet table in a folder (each insert
is one atomic Spark write job, so a failed write leaves nothing behind), and
a JDBC table.
"""

from __future__ import annotations

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from txwatch.config import STORED_ALERT_COLUMNS, STORED_ALERT_DDL
from txwatch.session import checkpoint_root


#: The folders of a Parquet store: the column that names them, and how many signs of the id it holds. More signs
#: narrow what a small insert reads, but each insert adds a file to every folder that it needs.
ID_START, START_SIGNS = "id_start", 1


class AlertStore(Protocol):
    """What the jobs need from an alert store: read it, and insert the alerts whose id it lacks."""

    def read(self) -> DataFrame: ...

    def insert_absent(self, alerts: DataFrame) -> None: ...


def to_stored_shape(alerts: DataFrame) -> DataFrame:
    """alert_id, user_id, alert_type, message: the in-flight transaction_id and seq are not stored."""
    return alerts.select(*STORED_ALERT_COLUMNS)


def _state(spark: SparkSession, path: str) -> str:
    """``complete`` after a committed write, ``partial`` if a first write was cut short, or ``absent``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
        return "complete"
    return "partial" if fs.exists(hpath) and len(fs.listStatus(hpath)) > 0 else "absent"


def own_attempt(writer: DataFrameWriter) -> DataFrameWriter:
    """A writer that commits its own task output only, not what a write that was cut short left behind."""
    return writer.option("mapreduce.job.application.attempt.id", str(uuid.uuid4().int % (1 << 31)))


class ParquetAlertStore:
    """Alert table kept as Parquet files in ``path``, in folders by the first signs of the alert ids.

    An insert looks for its ids in their folders only. Files beside the
    folders, from a table that was written without them, belong to it too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def create_if_absent(self, initial: DataFrame | None = None) -> "ParquetAlertStore":
        """Create the table (empty, or holding ``initial``) unless a write has committed it.

        If an earlier first write was cut short, the rows that it did not store are added.
        """
        state = _state(self.spark, self.path)
        rows = initial if initial is not None else self.spark.createDataFrame([], STORED_ALERT_DDL)
        if state == "absent" and rows.isEmpty():
            to_stored_shape(rows).write.mode("errorifexists").parquet(self.path)
        elif state != "complete":
            self.insert_absent(rows)
        return self

    def read(self) -> DataFrame:
        return self._read([self.path])

    def _read(self, paths: list[str]) -> DataFrame:
        # Folder names only repeat the ids, so files are read as they are at any depth.
        return self.spark.read.schema(STORED_ALERT_DDL).option("recursiveFileLookup", "true").parquet(*paths)

    def stored_like(self, starts: set[str]) -> DataFrame:
        """The stored alerts whose ids begin with one of ``starts``, and those outside the folders."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folder = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        wanted = {folder(ID_START, s) for s in starts}
        paths = [status.getPath() for status in fs.listStatus(root)] if fs.exists(root) else []
        found = [p.toString() for p in paths if p.getName() in wanted or not p.getName().startswith(("_", ".", ID_START))]
        return self._read(found) if found else self.spark.createDataFrame([], STORED_ALERT_DDL)

    def insert_absent(self, alerts: DataFrame) -> None:
        """Append alerts whose id is not stored yet; one row per new id."""
        checkpoint_root(self.spark)
        start = F.substring("alert_id", 1, START_SIGNS)
        rows = to_stored_shape(alerts).dropDuplicates(["alert_id"]).withColumn(ID_START, start).checkpoint()
        starts = {r[0] for r in rows.select(ID_START).distinct().collect()}
        if starts:
            fresh = absent_alerts(rows, self.stored_like(starts)).repartition(ID_START)
            own_attempt(fresh.write.partitionBy(ID_START).mode("append")).parquet(self.path)


def absent_alerts(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per alert_id of ``alerts`` that ``stored`` lacks.

    Alerts that repeat an id are copies (deterministic ids, at-least-once
    delivery), so any one of them stands for the id.
    """
    fresh = alerts.dropDuplicates(["alert_id"])
    return fresh.join(stored.select("alert_id"), "alert_id", "left_anti").select(*alerts.columns)


class JdbcAlertStore:
    """Alert table in a database reached over JDBC.

    The table is created with the four text columns and ``alert_id`` as
    primary key. An insert writes the alerts (one row per id) to a staging
    table with Spark's parallel JDBC writer, then lets the database add the
    absent ids in one statement, so stored ids never travel back to Spark.
    """

    def __init__(self, spark: SparkSession, url: str, table: str = "alerts",
                 properties: dict[str, str] | None = None, batch_size: int = 1000):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batch_size = batch_size

    def _connection(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _execute(self, statement: str) -> None:
        conn = self._connection()
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(statement)
            stmt.close()
        finally:
            conn.close()

    def create_if_absent(self) -> "JdbcAlertStore":
        conn = self._connection()
        try:
            meta = conn.getMetaData()
            found = (meta.getTables(None, None, self.table.upper(), None).next()
                     or meta.getTables(None, None, self.table, None).next())
        finally:
            conn.close()
        if not found:
            self._execute(f"CREATE TABLE {self.table} (alert_id TEXT PRIMARY KEY, user_id TEXT, "
                          "alert_type TEXT, message TEXT)")
        return self

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)

    def insert_absent(self, alerts: DataFrame) -> None:
        staging = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        rows = to_stored_shape(alerts).dropDuplicates(["alert_id"])
        (rows.write.option("batchsize", str(self.batch_size))
         .jdbc(self.url, staging, mode="overwrite", properties=self.properties))
        try:
            self._execute(
                f"INSERT INTO {self.table} (alert_id, user_id, alert_type, message) "
                f"SELECT s.alert_id, s.user_id, s.alert_type, s.message FROM {staging} s "
                f"WHERE NOT EXISTS (SELECT 1 FROM {self.table} t WHERE t.alert_id = s.alert_id)")
        finally:
            self._execute(f"DROP TABLE {staging}")

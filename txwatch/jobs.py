"""Runnable jobs: each takes a Spark session and the folder holding the tables.

These are the entry points a scheduler or a notebook calls; each returns a
lazy DataFrame (jobs that write, such as the store merges, have written by
the time they return and give back the table they wrote).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.config import (ALERT_COLUMNS, CEP_SEQUENCE_FRAUD, HIGH_FREQUENCY, IMPOSSIBLE_TRAVEL, SPEED_LIMIT_KMH,
                            TOPIC_DDL, TRANSACTION_COLUMNS)
from txwatch.functions.timecols import utc_date_of_ts
from txwatch.operators.frequency import high_frequency_alerts as _high_frequency_alerts
from txwatch.operators.sequence import sequence_alerts_from_matches, sequence_matches as _sequence_matches
from txwatch.operators.sequence import sequence_near_misses as _sequence_near_misses
from txwatch.operators.travel import travel_alerts_from_legs, travel_legs as _travel_legs
from txwatch.operators.windows import tumbling_window_counts as _tumbling, window_counts as _window_counts
from txwatch.plans import cases
from txwatch.plans import history as hist
from txwatch.plans import ingest as ing
from txwatch.plans import reports as rep
from txwatch.session import input_version, new_work_dir
from txwatch.sinks.alert_store import ParquetAlertStore
from txwatch.sinks.history import HistoryTable, topic_rows_for_history
from txwatch.sinks.quarantine import IngestTables
from txwatch.sources import tables as src
from txwatch.sources.topic import publish_records, topic_stream, write_topic_folder
from txwatch.streaming.go_live import go_live
from txwatch.streaming.ingest import IngestStream
from txwatch.streaming.monitor import MonitoringJob

_UTC = _dt.timezone.utc
DEFAULT_RANGE_START_MS = int(_dt.datetime(2026, 10, 1, tzinfo=_UTC).timestamp() * 1000)
DEFAULT_RANGE_END_MS = int(_dt.datetime(2026, 10, 8, tzinfo=_UTC).timestamp() * 1000)


def _history(spark: SparkSession, base: str) -> DataFrame:
    return src.read_transactions(spark, base)


_INGESTS: dict[tuple[str, ...], str] = {}


def _ingest_folder(spark: SparkSession, base: str) -> str:
    """Decode the topic once per session and state of its files, writing the typed table and the quarantine.

    Every job that needs decoded topic rows reads the written typed table, so
    the JSON is parsed once however many scans a plan makes.
    """
    key = (spark.sparkContext.applicationId, base, input_version(spark, src.table_path(base, "tx_messages")))
    if key not in _INGESTS:
        work = new_work_dir(spark, "ingest")
        ing.write_ingest(src.read_topic(spark, base), f"{work}/transactions", f"{work}/quarantine")
        _INGESTS[key] = work
    return _INGESTS[key]


def _ingested(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(ing.TRANSACTIONS_DDL).parquet(f"{_ingest_folder(spark, base)}/transactions")

# ------------------------------------------------------------------ ingest


def transaction_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Decoded transactions of the topic, one per decodable record; also writes the quarantine."""
    return _ingested(spark, base)


def message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Topic records that cannot become transactions, with the first reason that applies."""
    return spark.read.schema(ing.QUARANTINE_DDL).parquet(f"{_ingest_folder(spark, base)}/quarantine")


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records per reason, plus skipped JSON-null payloads: producer health."""
    return ing.reject_reason_counts(src.read_topic(spark, base))


def message_partition_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: records accepted, rejected, skipped and keyed, and the arrival span."""
    return ing.message_partition_profile(src.read_topic(spark, base))


def key_user_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Keyed records whose key names another account than the payload (breaks per-account order)."""
    return ing.key_user_mismatch(src.read_topic(spark, base))


def defaulted_field_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per number field, accepted records that lacked it or sent null and so took 0."""
    return ing.defaulted_field_counts(src.read_topic(spark, base))


def duplicate_transaction_ids(spark: SparkSession, base: str) -> DataFrame:
    """Transaction ids delivered more than once, and whether the copies agree."""
    return ing.duplicate_transaction_ids(_ingested(spark, base))


def input_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Records per arrival minute, all and decodable, with distinct accounts: sizing the live job."""
    return ing.input_rate_per_minute(src.read_topic(spark, base))


def user_disorder_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per account, rows arriving behind an earlier row in event time, and the worst shortfall."""
    return ing.user_disorder_counts(_ingested(spark, base))


def lateness_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles of how far rows arrive behind the latest event time seen: the watermark delay."""
    return rep.lateness_quantiles(_ingested(spark, base))

# ------------------------------------------------------------------ rules over the history


def window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per account in every 10 s window sliding by 5 s, with the first-arrived row."""
    return _window_counts(_history(spark, base))


def tumbling_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per account in fixed, non-overlapping 10 s windows."""
    return _tumbling(_history(spark, base))


def high_frequency_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for every sliding window in which an account has more than five transactions."""
    return _high_frequency_alerts(_history(spark, base)).drop("window_start_ms")


def travel_legs(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction paired with the account's previous arrival: distance, elapsed hours, speed."""
    return _travel_legs(_history(spark, base))


def impossible_travel_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for successive arrivals that imply more than 800 km/h."""
    return travel_alerts_from_legs(_travel_legs(_history(spark, base)), SPEED_LIMIT_KMH)


def sequence_matches(spark: SparkSession, base: str) -> DataFrame:
    """Two small amounts immediately followed by a large one within 60 s, in event-time order."""
    return _sequence_matches(_history(spark, base))


def sequence_near_misses(spark: SparkSession, base: str) -> DataFrame:
    """Small-small-large runs that miss the sequence rule only by taking 60 s or longer."""
    return _sequence_near_misses(_history(spark, base))


def spend_sequence_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for each small-small-large sequence, naming the large transaction."""
    return sequence_alerts_from_matches(_sequence_matches(_history(spark, base)))


def all_alerts(spark: SparkSession, base: str) -> DataFrame:
    """All alerts of the three rules over the history, in one shape."""
    return hist.all_alerts(_history(spark, base))


def backfill_time_range(spark: SparkSession, base: str, start_ms: int = DEFAULT_RANGE_START_MS,
                        end_ms: int = DEFAULT_RANGE_END_MS) -> DataFrame:
    """Alerts of a full run whose named row lies in an event-time range, from a narrow read."""
    return hist.backfill_time_range(_history(spark, base), start_ms, end_ms)


def incremental_detection(spark: SparkSession, base: str) -> DataFrame:
    """Alerts named by new topic rows that continue the history."""
    return hist.incremental_detection(_history(spark, base), _ingested(spark, base))


def alert_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per UTC day of the named transaction's event time and per rule."""
    return hist.alert_daily_counts(_history(spark, base))


def alert_type_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per rule: alerts, and the accounts and transactions they touch."""
    return hist.alert_type_summary(hist.all_alerts(_history(spark, base)))


def multi_rule_users(spark: SparkSession, base: str) -> DataFrame:
    """Accounts flagged by at least two rules: the strongest review candidates."""
    return hist.multi_rule_users(hist.all_alerts(_history(spark, base)))


def alert_evidence(spark: SparkSession, base: str) -> DataFrame:
    """For every alert of the history, the transactions that made its rule fire."""
    return cases.alert_evidence(_history(spark, base))


def high_frequency_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping high-frequency alerts of an account joined into one case per burst."""
    return cases.high_frequency_bursts(_history(spark, base))


def repeat_alert_effect(spark: SparkSession, base: str) -> DataFrame:
    """Alerts that depend on transactions being in the history more than once."""
    return cases.repeat_alert_effect(_history(spark, base))


def split_account_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts that depend on one account's id coming in several spellings."""
    return cases.split_account_alerts(_history(spark, base))


def stored_alert_origins(spark: SparkSession, base: str) -> DataFrame:
    """Stored alerts traced back to the transactions of the history they can name."""
    return cases.stored_alert_origins(src.read_alerts(spark, base), _history(spark, base))


def zero_duration_legs(spark: SparkSession, base: str) -> DataFrame:
    """Travel legs with zero or negative elapsed time, which never alert."""
    return rep.zero_duration_legs(_history(spark, base))


def fastest_legs(spark: SparkSession, base: str) -> DataFrame:
    """The 20 fastest travel legs: the travel rule's worst cases."""
    return rep.fastest_legs(_history(spark, base))


def out_and_back_positions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions whose position looks wrong: both travel legs around them alert, out and back."""
    return rep.out_and_back_positions(_history(spark, base))


def travel_state_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each account's last arrival: the travel state for a job that continues the history."""
    return rep.travel_state_snapshot(_history(spark, base))


def busiest_users(spark: SparkSession, base: str) -> DataFrame:
    """The 20 accounts with the most transactions and their share of all rows."""
    return rep.busiest_users(_history(spark, base))


def busiest_windows(spark: SparkSession, base: str) -> DataFrame:
    """The 20 account windows with the most transactions."""
    return rep.busiest_windows(_history(spark, base))


def window_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many account windows hold each transaction count: where the frequency threshold cuts."""
    return rep.window_count_histogram(_history(spark, base))


def high_frequency_threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Frequency alerts and accounts for each candidate count threshold."""
    return rep.high_frequency_threshold_sweep(_history(spark, base))


def travel_speed_threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Travel alerts and accounts for each candidate speed limit."""
    return rep.travel_speed_threshold_sweep(_history(spark, base))


def sequence_threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Sequence matches for a grid of small and large limits and time bounds."""
    return rep.sequence_threshold_sweep(_history(spark, base))


def amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles of amounts: choosing the sequence rule's small and large limits."""
    return rep.amount_quantiles(_history(spark, base))


def leg_speed_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles of leg speeds: choosing the speed limit."""
    return rep.leg_speed_quantiles(_history(spark, base))

# ------------------------------------------------------------------ stored alerts


def alert_inspection(spark: SparkSession, base: str) -> DataFrame:
    """The 20 stored alerts with the greatest ids: the analyst's look at the alert table."""
    return rep.alert_inspection(src.read_alerts(spark, base))


def alert_counts_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Stored alerts per account and rule."""
    return rep.alert_counts_by_user(src.read_alerts(spark, base))


def alert_message_values(spark: SparkSession, base: str) -> DataFrame:
    """Numbers recovered from stored messages, and whether each message fits its template."""
    return rep.alert_message_values(src.read_alerts(spark, base))


def alert_store_quality(spark: SparkSession, base: str) -> DataFrame:
    """Stored alerts that break the table's expectations, with the first problem."""
    return rep.alert_store_quality(src.read_alerts(spark, base))


def alerts_to_insert(spark: SparkSession, base: str) -> DataFrame:
    """Waiting alerts whose id is not stored yet: what a merge would insert."""
    return rep.alerts_to_insert(src.read_pending_alerts(spark, base), src.read_alerts(spark, base))


def alert_store_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Waiting alerts whose id is stored with other content, which a merge keeps as stored."""
    return rep.alert_store_conflicts(src.read_pending_alerts(spark, base), src.read_alerts(spark, base))


def alerts_with_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Waiting alerts with every arrival of the transaction they name: case review."""
    return rep.alerts_with_transactions(src.read_pending_alerts(spark, base), src.read_history(spark, base))

# ------------------------------------------------------------------ writers


def _seeded_store(spark: SparkSession, base: str, store_path: str | None) -> ParquetAlertStore:
    path = store_path or new_work_dir(spark, "alert-store") + "/alerts"
    return ParquetAlertStore(spark, path).create_if_absent(initial=src.read_alerts(spark, base))


def alert_store_merge(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """Merge waiting alerts into the store (a copy of the stored alerts unless a path is given)."""
    store = _seeded_store(spark, base, store_path)
    store.insert_absent(src.read_pending_alerts(spark, base))
    return store.read()


def fraud_detection_backfill(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """Run the three rules over the history and store the alerts; a rerun stores nothing twice."""
    store = _seeded_store(spark, base, store_path)
    store.insert_absent(hist.all_alerts(_history(spark, base)))
    return store.read()


def archive_append(spark: SparkSession, base: str, history_path: str | None = None) -> DataFrame:
    """Append decoded topic rows to the history (a copy of it unless a path is given)."""
    path = history_path or new_work_dir(spark, "history") + "/tx_archive"
    table = HistoryTable(spark, path).create_if_absent(initial=src.read_history(spark, base))
    table.append_new(topic_rows_for_history(src.read_topic(spark, base)))
    return table.read()


def history_repair(spark: SparkSession, base: str, history_path: str | None = None) -> DataFrame:
    """The history with each arrival once and event times in milliseconds, written by arrival date."""
    path = history_path or new_work_dir(spark, "history") + "/tx_archive"
    return HistoryTable(spark, src.table_path(base, "tx_archive")).repair_to(path).read()

# ------------------------------------------------------------------ publishing


def transaction_publish(spark: SparkSession, base: str, topic_path: str | None = None) -> DataFrame:
    """Publish the history to a topic folder as JSON records keyed by account; returns what was written."""
    path = topic_path or new_work_dir(spark, "topic") + "/transactions"
    records = publish_records(src.read_history(spark, base))
    write_topic_folder(records, path)
    return spark.read.schema(TOPIC_DDL).parquet(path).select("seq", "msg_key", "value")

# ------------------------------------------------------------------ streams
#
# The stream jobs replay the topic table through the live monitoring job in a
# fresh work folder and return its final outputs once the input has ended.
# One replay per session and state of the tables' files serves all of them.

_RUNS: dict[tuple[str, ...], MonitoringJob] = {}


def monitoring_replay(spark: SparkSession, base: str) -> MonitoringJob:
    """Run the monitoring job over the topic (once per state of its files), storing into a copy of the alerts."""
    versions = [input_version(spark, src.table_path(base, t)) for t in ("tx_messages", "alerts")]
    key = (spark.sparkContext.applicationId, base, *versions)
    if key not in _RUNS:
        work = new_work_dir(spark, "monitor")
        store = ParquetAlertStore(spark, f"{work}/alerts").create_if_absent(initial=src.read_alerts(spark, base))
        job = MonitoringJob(spark, f"{work}/job", store=store, keep_transactions=True)
        job.run_to_end(topic_stream(spark, src.table_path(base, "tx_messages")))
        _RUNS[key] = job
    return _RUNS[key]


def stream_transaction_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The topic decoded by the streaming ingest, with rejects set aside."""
    job = IngestStream(spark, new_work_dir(spark, "ingest"))
    job.run_to_end(topic_stream(spark, src.table_path(base, "tx_messages")))
    return job.transactions()


def stream_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sliding-window counts of the live job: windows close at the watermark."""
    return monitoring_replay(spark, base).window_counts()


def _stream_alerts(spark: SparkSession, base: str, alert_type: str, extra: tuple[str, ...] = ()) -> DataFrame:
    alerts = monitoring_replay(spark, base).alerts().where(F.col("alert_type") == alert_type)
    return alerts.select(*ALERT_COLUMNS, *extra)


def stream_high_frequency_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency alerts of the live job, one per closed window over the threshold."""
    return _stream_alerts(spark, base, HIGH_FREQUENCY, ("window_start",))


def stream_impossible_travel_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Travel alerts of the live job: each arrival against the account's previous one."""
    return _stream_alerts(spark, base, IMPOSSIBLE_TRAVEL, ("km", "hours", "speed"))


def stream_spend_sequence_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Sequence alerts of the live job: rows wait for the watermark, late rows drop out."""
    return _stream_alerts(spark, base, CEP_SEQUENCE_FRAUD)


def stream_all_alerts(spark: SparkSession, base: str) -> DataFrame:
    """All in-flight alerts of the live job, before storage."""
    return monitoring_replay(spark, base).alerts().select(*ALERT_COLUMNS)


def stream_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per streamed row: its watermark and which rules used it, to audit late-data handling."""
    return monitoring_replay(spark, base).audit()


def live_alert_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Alerts that the live job missed, changed or raised wrongly because transactions came late."""
    job = monitoring_replay(spark, base)
    return cases.live_alert_gaps(job.alerts(), job.transactions())


def late_alert_repair(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """The alert table after the live job, with the alerts that it missed because transactions came late.

    Works on a copy of the live job's table unless a store is named.
    """
    job = monitoring_replay(spark, base)
    store = ParquetAlertStore(spark, store_path or new_work_dir(spark, "alert-store") + "/alerts").create_if_absent(job.store.read())
    store.insert_absent(cases.missed_alerts(job.alerts(), job.transactions()))
    return store.read()


def fraud_detection_stream(spark: SparkSession, base: str) -> DataFrame:
    """The stored alert table after the live job has read the whole topic."""
    job = monitoring_replay(spark, base)
    return job.store.read()


def alert_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per alert type of the live job: time from the named record's arrival at the topic to the alert's storage."""
    return rep.alert_latency(monitoring_replay(spark, base).alerts(), src.read_topic(spark, base))


def _full_history(spark: SparkSession, base: str) -> DataFrame:
    """The history with the transactions that are not yet loaded into it."""
    return _history(spark, base).unionByName(src.read_table(spark, base, "tx_recent").select(*TRANSACTION_COLUMNS))


_SERVICES: dict[tuple[str, ...], MonitoringJob] = {}


def _service(spark: SparkSession, base: str) -> MonitoringJob:
    """The monitoring in service over history and topic, once per session and state of the tables' files."""
    tables = ("tx_archive", "tx_recent", "tx_messages", "alerts")
    key = (spark.sparkContext.applicationId, base, *[input_version(spark, src.table_path(base, t)) for t in tables])
    if key not in _SERVICES:
        work = new_work_dir(spark, "service")
        store = ParquetAlertStore(spark, f"{work}/alerts").create_if_absent(initial=src.read_alerts(spark, base))
        topic = topic_stream(spark, src.table_path(base, "tx_messages"))
        _SERVICES[key] = go_live(spark, _full_history(spark, base), topic, store, work, to_end=True)
    return _SERVICES[key]


def monitoring_go_live(spark: SparkSession, base: str) -> DataFrame:
    """The alert table after the history's alerts were stored and the topic was watched to its end."""
    return _service(spark, base).store.read()


def stream_seeded_travel_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Travel alerts of the live job when each account starts from its last position in the history."""
    alerts = _service(spark, base).alerts().where(F.col("alert_type") == IMPOSSIBLE_TRAVEL)
    return alerts.select(*ALERT_COLUMNS, "km", "hours", "speed")


def alert_store_growth(spark: SparkSession, base: str) -> DataFrame:
    """Alerts that the backfill and the live job add per arrival day and rule, with the table's running size."""
    backfill, stream = hist.all_alerts(_history(spark, base)), monitoring_replay(spark, base).alerts()
    # Only the rows that alerts name are looked up; copies of a row arrived on the day it was first loaded.
    loaded = (src.read_history(spark, base).select("seq", "load_date").join(backfill.select("seq").distinct(), "seq", "left_semi")
              .groupBy("seq").agg(F.min("load_date").alias("day")))
    arrived = src.read_topic(spark, base).select("seq", utc_date_of_ts(F.col("broker_ts")).alias("day"))
    return rep.alert_store_growth(backfill.join(loaded, "seq"), stream.select("seq", "alert_type").join(arrived, "seq"),
                                  src.read_alerts(spark, base))


def quarantine_reprocess(spark: SparkSession, base: str, tables: IngestTables | None = None) -> DataFrame:
    """Records rejected for unknown fields, decoded again without them; what decodes joins the transactions.

    Works on a copy of the decoded topic unless the tables of an ingest are given.
    """
    if tables is None:
        work = new_work_dir(spark, "recovery")
        _ingested(spark, base).write.parquet(f"{work}/transactions")
        message_rejects(spark, base).write.parquet(f"{work}/quarantine")
        tables = IngestTables(spark, f"{work}/transactions", f"{work}/quarantine")
    result = ing.decoded_again(tables.quarantine())
    tables.recover()
    return result


def stream_idle_partition(spark: SparkSession, base: str) -> DataFrame:
    """Arrival gaps over 10 s per topic partition, and how far the job's watermark moved during each."""
    job = monitoring_replay(spark, base)
    return rep.idle_partition_gaps(src.read_topic(spark, base), job.audit())

"""Every report on made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from frames import spark_rows
from rows import BASE_MS, tx_frame
from txwatch.config import STORED_ALERT_DDL, TOPIC_DDL
from txwatch.operators.sequence import sequence_near_misses
from txwatch.operators.windows import tumbling_window_counts
from txwatch.plans import ingest, reports

MINUTE = dt.datetime(2026, 11, 2, 8, 15)
PENDING = "alert_id string, transaction_id string, user_id string, alert_type string, message string"


@pytest.fixture(scope="module")
def records(spark):
    def record(seq, part, second, key, value):
        return seq, part, MINUTE + dt.timedelta(seconds=second), key, value.encode()

    return spark.createDataFrame([
        record(1, 0, 0, b"a", '{"transactionId":"x","userId":"a","amount":1}'),
        record(2, 0, 59, b"b", '{"transactionId":"x","userId":"a","amount":1}'),
        record(3, 1, 60, None, '{"transactionId":"y","userId":"b","amount":2}'),
        record(4, 1, 61, b"c", "null"), record(5, 1, 62, b"c", "{"),
        record(6, 1, 63, b"c ", '{"transactionId":"y","userId":"c","amount":2}')], TOPIC_DDL).cache()


def test_topic_reports(records):
    at = lambda s: int((MINUTE - dt.datetime(1970, 1, 1)).total_seconds() * 1000) + s * 1000
    profile = spark_rows(ingest.message_partition_profile(records))
    assert sorted(profile) == [(0, 2, 2, 2, 0, 0, 1, 2, at(0), at(59)), (1, 4, 3, 2, 1, 1, 3, 6, at(60), at(63))]
    assert sorted((r.seq, r.msg_key, r.user_id) for r in ingest.key_user_mismatch(records).collect()) == [(2, b"b", "a"), (6, b"c ", "c")]
    assert sorted(spark_rows(ingest.input_rate_per_minute(records))) == [(at(0), 2, 2, 1), (at(60), 4, 2, 2)]
    repeated = ingest.duplicate_transaction_ids(ingest.transaction_ingest(records))
    assert sorted(spark_rows(repeated)) == [("x", 2, 1, 2, 1, True), ("y", 2, 3, 6, 2, False)]


def test_reports_on_waiting_and_stored_alerts(spark):
    stored = spark.createDataFrame([("1", "u", "A", "m"), ("2", None, "A", "m"), ("3", "u", "B", "m"), ("4", "u", "B", None)], STORED_ALERT_DDL)
    pending = spark.createDataFrame([("1", "t1", "u", "A", "m"), ("2", "t1", "u", "A", "m"), ("5", "t1", "v", "A", "m"), ("5", "t1", "v", "A", "m"),
                                     ("4", None, "u", "B", None), ("6", "t9", "v", "A", "m")], PENDING)
    assert sorted(spark_rows(reports.alerts_to_insert(pending, stored))) == [("5", "t1", "v", "A", "m"), ("6", "t9", "v", "A", "m")]
    assert spark_rows(reports.alert_store_conflicts(pending, stored)) == [("2", None, "A", "m", "u", "A", "m")]
    assert [r.alert_id for r in reports.alert_inspection(stored, 2).collect()] == ["4", "3"]
    assert set(spark_rows(reports.alert_counts_by_user(stored))) == {("u", "A", 1), (None, "A", 1), ("u", "B", 2)}
    tx = tx_frame(spark, [{"user_id": "u", "transaction_id": i, "amount": a} for i, a in (("t1", 5), ("t2", 6), ("t1", 7))])
    named = reports.alerts_with_transactions(pending, tx.union(tx.where("seq = 1")))
    assert sorted((r.alert_id, r.seq or 0, r.amount or 0) for r in named.collect()) == [
        ("1", 1, 5), ("1", 3, 7), ("2", 1, 5), ("2", 3, 7), ("4", 0, 0), ("5", 1, 5), ("5", 3, 7), ("6", 0, 0)]


@pytest.fixture(scope="module")
def tx(spark):
    """Account a: seven rows in one window, then a trip out and back; b: small, small, large, too slow by one minute."""
    rows = [{"user_id": "a", "ts": i, "amount": 60} for i in range(7)]
    rows += [{"user_id": "a", "ts": 7_200_000, "lat": 20, "amount": 60}, {"user_id": "a", "ts": 14_400_000, "amount": 60}]
    rows += [{"user_id": "b", "ts": t, "amount": a} for t, a in ((0, 10), (30_000, 20), (60_000, 1500), (60_000, 1))]
    return tx_frame(spark, rows).cache()


def test_reports_on_accounts_and_windows(tx):
    assert spark_rows(reports.busiest_users(tx, 1)) == [("a", 9, pytest.approx(9 / 13))]
    assert [(r.seq, r.ts_ms - BASE_MS) for r in reports.travel_state_snapshot(tx).orderBy("user_id").collect()] == [(9, 14_400_000), (13, 60_000)]
    top = reports.busiest_windows(tx, 3).collect()
    assert [(r.user_id, r.n, int(r.window_start.timestamp() * 1000) - BASE_MS) for r in top] == [("a", 7, -5000), ("a", 7, 0), ("b", 2, 55_000)]
    assert dict(spark_rows(reports.window_count_histogram(tx))) == {7: 2, 2: 2, 1: 8}
    tumbling = {(r.user_id, int(r.window_start.timestamp() * 1000) - BASE_MS): (r.n, r.first_seq) for r in tumbling_window_counts(tx).collect()}
    assert tumbling == {("a", 0): (7, 1), ("a", 7_200_000): (1, 8), ("a", 14_400_000): (1, 9), ("b", 0): (1, 10), ("b", 30_000): (1, 11), ("b", 60_000): (2, 12)}


def test_reports_on_legs_and_sequences(tx):
    km = 6371 * 3.141592653589793 / 9
    assert [(r.seq, r.prev_seq, r.speed) for r in reports.fastest_legs(tx, 2).collect()] == [(8, 7, pytest.approx(km / 2, rel=1e-5)), (9, 8, pytest.approx(km / 2))]
    assert sorted(r.seq for r in reports.zero_duration_legs(tx).collect()) == [13]
    assert [(r.seq, r.prev_seq, r.next_seq, r.km_direct) for r in reports.out_and_back_positions(tx).collect()] == [(8, 7, 9, 0)]
    assert [(r.seq1, r.seq2, r.seq3, r.span_ms) for r in sequence_near_misses(tx).collect()] == [(10, 11, 12, 60_000)]


def test_sweeps(tx):
    assert sorted(spark_rows(reports.high_frequency_threshold_sweep(tx, (1, 6, 7)))) == [(1, 4, 2), (6, 2, 1), (7, 0, 0)]
    assert sorted(spark_rows(reports.travel_speed_threshold_sweep(tx, (800, 1200)))) == [(800, 2, 1), (1200, 0, 0)]
    grid = spark_rows(reports.sequence_threshold_sweep(tx, (20, 50), (1000, 1500), (60_000, 60_001)))
    assert sorted(r for r in grid if r[3]) == [(50, 1000, 60_001, 1)] and len(grid) == 8

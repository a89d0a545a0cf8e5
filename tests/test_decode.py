"""The payload decoder against explicit cases and against a plain-Python decoder on whole tables."""

import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from txwatch.functions.decode import decode_records
from txwatch.plans.ingest import defaulted_field_counts, reject_reason_counts

WIRE = {"transactionId", "userId", "amount", "timestamp", "lat", "lon"}
_INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_LONG = (-(2 ** 63), 2 ** 63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode_py(value):
    """Reference decoder: (status, reason, fields) for one record value."""
    if value is None or len(value) == 0:
        return "rejected", "empty", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "rejected", "malformed", None
    if text.strip(" \t\r\n") == "":
        return "rejected", "empty", None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "rejected", "malformed", None
    if obj is None:
        return "skipped", None, None
    if not isinstance(obj, dict):
        return "rejected", "malformed", None
    if set(obj) - WIRE:
        return "rejected", "unknown_field", None
    user = obj.get("userId")
    if isinstance(user, str):
        user_id = user
    elif _number(user):
        user_id = str(user)
    else:
        return "rejected", "no_user", None
    out = {"user_id": user_id}
    for name in ("amount", "lat", "lon"):
        v = obj.get(name)
        if v is None:
            out[name] = 0.0
        elif _number(v):
            out[name] = float(v)
        elif isinstance(v, str):
            try:
                out[name] = float(v)
            except ValueError:
                return "rejected", "bad_value", None
        else:
            return "rejected", "bad_value", None
    ts = obj.get("timestamp")
    if ts is None:
        out["ts_ms"] = 0
    elif _number(ts):
        out["ts_ms"] = int(ts) if isinstance(ts, int) else math.trunc(ts)
    elif isinstance(ts, str) and _INT_TEXT.match(ts):
        out["ts_ms"] = int(ts.strip())
    else:
        return "rejected", "bad_value", None
    if not (_LONG[0] <= out["ts_ms"] <= _LONG[1]):
        return "rejected", "bad_value", None
    tid = obj.get("transactionId")
    if tid is None or isinstance(tid, str):
        out["transaction_id"] = tid
    elif _number(tid):
        out["transaction_id"] = str(tid)
    else:
        return "rejected", "bad_value", None
    return "accepted", None, out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


# Payloads made up for the test.
CASES = [
    (b'{"transactionId":"t1","userId":"u","amount":12.5,"timestamp":1704067200000,"lat":1.5,"lon":2.5}',
     "accepted", None, {"transaction_id": "t1", "user_id": "u", "amount": 12.5, "ts_ms": 1704067200000,
                        "lat": 1.5, "lon": 2.5}),
    (b'{"userId":"u"}', "accepted", None,
     {"transaction_id": None, "user_id": "u", "amount": 0.0, "ts_ms": 0, "lat": 0.0, "lon": 0.0}),
    (b'{"userId":7,"amount":"42.5"}', "accepted", None,
     {"transaction_id": None, "user_id": "7", "amount": 42.5, "ts_ms": 0, "lat": 0.0, "lon": 0.0}),
    (b'{"userId":"u","timestamp":1.5}', "accepted", None,
     {"transaction_id": None, "user_id": "u", "amount": 0.0, "ts_ms": 1, "lat": 0.0, "lon": 0.0}),
    (b'{"userId":"u","timestamp":"17","amount":"NaN"}', "accepted", None,
     {"transaction_id": None, "user_id": "u", "amount": float("nan"), "ts_ms": 17, "lat": 0.0, "lon": 0.0}),
    (b'{"userId":" U\xc2\xa0","transactionId":null,"lat":null}', "accepted", None,
     {"transaction_id": None, "user_id": " U ", "amount": 0.0, "ts_ms": 0, "lat": 0.0, "lon": 0.0}),
    (b'{"userId":"u","userId":"v"}', "accepted", None,
     {"transaction_id": None, "user_id": "v", "amount": 0.0, "ts_ms": 0, "lat": 0.0, "lon": 0.0}),
    (b'{"userId":"u"} trailing', "rejected", "malformed", None),
    (b'{"userId":"u","x":1}', "rejected", "unknown_field", None),
    (b'{"userID":"u"}', "rejected", "unknown_field", None),
    (b'{"userId":"u","amount":"abc"}', "rejected", "bad_value", None),
    (b'{"userId":"u","amount":"12,50"}', "rejected", "bad_value", None),
    (b'{"userId":"u","timestamp":"1.5"}', "rejected", "bad_value", None),
    (b'{"userId":"u","transactionId":true}', "rejected", "bad_value", None),
    (b'{"amount":1}', "rejected", "no_user", None),
    (b'{"userId":null}', "rejected", "no_user", None),
    (b'{"userId":true}', "rejected", "no_user", None),
    (b'{bad', "rejected", "malformed", None),
    (b'[{"userId":"u"}]', "rejected", "malformed", None),
    (b'"just text"', "rejected", "malformed", None),
    (b'\xff\xfe{}', "rejected", "malformed", None),
    (b'', "rejected", "empty", None),
    (b' \n\t', "rejected", "empty", None),
    (None, "rejected", "empty", None),
    (b'null', "skipped", None, None),
    (b'  null ', "skipped", None, None),
]


def _decode_values(spark, values):
    rows = [(i, 0, None, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq BIGINT, kafka_partition INT, broker_ts TIMESTAMP, msg_key BINARY, "
                                     "value BINARY")
    return {r.seq: r for r in decode_records(df).collect()}


def test_explicit_cases(spark):
    got = _decode_values(spark, [c[0] for c in CASES])
    for i, (value, status, reason, fields) in enumerate(CASES):
        row = got[i]
        assert (row.status, row.reason) == (status, reason), value
        if fields:
            for k, v in fields.items():
                assert _same(row[k], v), (value, k, row[k], v)
        elif status != "accepted":
            assert row.user_id is None


def test_python_decoder_agrees_with_explicit_cases():
    for value, status, reason, fields in CASES:
        s, r, f = decode_py(value)
        assert (s, r) == (status, reason), value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_topic_matches_reference_decoder(spark, data_root, folder):
    records = spark.read.parquet(os.path.join(data_root, folder, "tx_messages.parquet"))
    decoded = decode_records(records).select(
        "seq", "value", "status", "reason", "transaction_id", "user_id", "amount", "ts_ms", "lat", "lon").collect()
    assert len(decoded) == records.count()
    mismatches = []
    for row in decoded:
        status, reason, fields = decode_py(row.value)
        ok = (row.status, row.reason) == (status, reason)
        if ok and fields:
            ok = all(_same(row[k], v) for k, v in fields.items())
        if not ok:
            mismatches.append((row.seq, row.status, row.reason, status, reason, bytes(row.value or b"")[:80]))
    assert not mismatches, mismatches[:5]


def test_reason_counts_cover_every_record(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "tx_messages.parquet"))
    counts = {r.reason: r.n for r in reject_reason_counts(records).collect()}
    accepted = decode_records(records).where("status = 'accepted'").count()
    assert accepted + sum(counts.values()) == records.count()
    assert set(counts) <= {"empty", "malformed", "unknown_field", "no_user", "bad_value", "skipped"}


def test_defaulted_fields_listed_even_when_zero(spark):
    df = spark.createDataFrame([(1, 0, None, None, b'{"userId":"u","amount":1,"timestamp":2,"lat":3}')],
                               "seq BIGINT, kafka_partition INT, broker_ts TIMESTAMP, msg_key BINARY, value BINARY")
    got = {r.field: r.n for r in defaulted_field_counts(df).collect()}
    assert got == {"amount": 0, "timestamp": 0, "lat": 0, "lon": 1}


def test_a_few_splits_are_spread_by_their_number(spark):
    from txwatch.plans.ingest import spread_small_input

    splits = spark.sparkContext.defaultParallelism - 1
    assert spread_small_input(spark.range(0, 100, 1, max(splits, 1))).rdd.getNumPartitions() >= 8 * splits


def test_records_of_one_row_group_are_spread(spark, scratch):
    """Only one split of a file with a single row group holds records."""
    from txwatch.config import TOPIC_DDL
    from txwatch.plans.ingest import spread_small_input

    path, cores = os.path.join(scratch, "topic"), spark.sparkContext.defaultParallelism
    rows = spark.range(20_000).selectExpr("id AS seq", "0 AS kafka_partition", "timestamp_millis(id) AS broker_ts",
                                          "CAST(NULL AS BINARY) AS msg_key", "CAST(sha2(string(id), 512) AS BINARY) AS value")
    rows.coalesce(1).write.parquet(path)
    size = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet"))
    settings = {"spark.sql.files.maxPartitionBytes": str(size // (2 * cores)), "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        records = spark.read.schema(TOPIC_DDL).parquet(path)
        assert records.rdd.getNumPartitions() >= cores
        counts = [r["count"] for r in spread_small_input(records).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(counts) == 20_000 and max(counts) * cores <= 2 * 20_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

"""Publishing then decoding gives back every transaction exactly."""

import math

from rows import tx_frame
from txwatch.plans.ingest import transaction_ingest
from txwatch.sources.topic import publish_records


def test_round_trip_is_exact(spark):
    # Accounts and values made up for the test, including awkward ones.
    rows = [
        {"user_id": "cus_A", "amount": 0.1 + 0.2, "ts": 5, "lat": -0.0, "lon": 1e-300},
        {"user_id": " cus_a ", "amount": float("nan"), "ts": -7, "lat": 91.5, "lon": -181.25},
        {"user_id": "Zoë \"quoted\" \\ slash", "amount": -12.345678901234567, "lat": 1e10, "lon": 3.0},
        {"user_id": "cus_B", "transaction_id": None, "amount": 1000.0},
    ]
    tx = tx_frame(spark, rows)
    records = publish_records(tx)
    records = records.selectExpr("seq", "0 AS kafka_partition", "CAST(NULL AS TIMESTAMP) AS broker_ts",
                                 "msg_key", "value")
    back = {r.seq: r for r in transaction_ingest(records).collect()}
    for r in tx.collect():
        b = back[r.seq]
        for col in ("transaction_id", "user_id", "ts_ms"):
            assert b[col] == r[col], col
        for col in ("amount", "lat", "lon"):
            x, y = b[col], r[col]
            assert (math.isnan(x) and math.isnan(y)) or (x == y and math.copysign(1, x) == math.copysign(1, y)), col
    keys = {r.seq: bytes(r.msg_key).decode("utf-8") for r in publish_records(tx).collect()}
    assert keys == {r.seq: r.user_id for r in tx.collect()}

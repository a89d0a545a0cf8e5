"""Payloads that look like a transaction but are not one, and values at the edge of their types."""

import pytest

from txwatch.config import TOPIC_DDL
from txwatch.functions.decode import decode_records
from txwatch.operators.windows import window_counts
from txwatch.plans.ingest import transaction_ingest

# Payloads made up for this test.
GOOD = '{"userId": "u", "amount": 1, "timestamp": 5}'
CASES = [
    (GOOD + GOOD, "malformed"),
    (GOOD + " junk }", "malformed"),
    (GOOD[:-1] + ', "lat": 1}', None),
    ("null x", "malformed"),
    ('{"userId": "u", "amount": "12d"}', "bad_value"),
    ('{"userId": "u", "lat": "1f"}', "bad_value"),
    ('{"userId": "u", "lon": "0x1p3"}', "bad_value"),
    ('{"userId": "u", "amount": "1.5e3"}', None),
    ('{"userId": "a}b}", "amount": "NaN"}', None),
]


def _topic(spark, payloads):
    return spark.createDataFrame([(i, 0, None, None, bytearray(p.encode())) for i, p in enumerate(payloads)], TOPIC_DDL)


def test_reasons(spark):
    rows = decode_records(_topic(spark, [p for p, _ in CASES])).orderBy("seq").collect()
    assert [r.reason for r in rows] == [reason for _, reason in CASES]


@pytest.mark.parametrize("number", ["1" * 50, "1.0", "7"])
def test_numeric_accounts_keep_their_digits(spark, number):
    row = decode_records(_topic(spark, ['{"userId": %s}' % number])).first()
    assert row.user_id == number


def test_far_off_timestamp_keeps_its_row(spark):
    rows = transaction_ingest(_topic(spark, ['{"userId": "u", "timestamp": 1793700000000000000}']))
    assert [(r.ts_ms, r.event_time) for r in rows.collect()] == [(1793700000000000000, None)]
    assert window_counts(rows).agg({"n": "sum"}).first()[0] == 2


def test_plain_and_unusual_spellings_decode_alike(spark):
    """A blank at the end makes a payload unusual, so that it is read the other way."""
    numbers = ["0", "7", "-3", "0.1", "-0.5", "-0", "-0.0", "67.0", "100.15", "0.30000000000000004", "123456789012345.678901234567891",
               "1e3", "01", "1.", ".5", "9007199254740993", "12345678901234567890", "null", '"4.5"', "true"]
    payloads = ['{"userId": "u 1", "amount": %s, "lat":%s ,"timestamp": %s}' % (n, n, n) for n in numbers] + [
        # Made up for this test: repeated, missing, unknown and oddly written fields.
        '{"userId": "a", "userId": "b", "lon": 1, "lon": 2}', '{"amount": 1}', '{"userId": ""}', "{}", '{"userId": "u",}', '{"userId": "u" "lat": 1}',
        '{"userId": "u", "userID": "v"}', '{"userId": "\\u0041"}', '{"userId": "é"}', '{"userId": "a\tb"}', '{\n  "transactionId" : "t}", "userId":"u"\r\n}']
    rows = [decode_records(_topic(spark, [p + end for p in payloads])).drop("value").orderBy("seq").collect() for end in ("", " ")]
    # As text, so that a negative zero differs from zero.
    assert [str(r) for r in rows[0]] == [str(r) for r in rows[1]]

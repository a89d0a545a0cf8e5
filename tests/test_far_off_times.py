"""Event times at both ends of the number range and in other units go through every rule and report."""

import datetime as dt

import pytest

from rows import BASE_MS, tx_frame
from txwatch import jobs
from txwatch.plans import reports

LEAST, GREATEST = -(1 << 63), (1 << 63) - 1


@pytest.fixture(scope="module")
def tx(spark):
    """Bursts in nanoseconds, a jump from one end of the range to the other, and ordinary rows."""
    nano = BASE_MS * 1_000_000
    times = [nano + i * 1000 for i in range(8)] + [nano + 20_000_000 + i for i in range(7)]
    times += [LEAST, GREATEST, LEAST + 1, GREATEST - 1, 0, -1] + [BASE_MS + i for i in range(7)]
    return tx_frame(spark, [{"user_id": "a", "ts": t - BASE_MS, "lat": i % 2 * 40.0, "amount": (1, 2, 5000)[i % 3]}
                            for i, t in enumerate(times)]).cache()


def test_every_row_is_counted_in_its_windows(tx):
    from txwatch.operators.windows import window_counts

    assert window_counts(tx).agg({"n": "sum"}).first()[0] == 2 * tx.count()


def test_named_transactions_of_far_off_alerts(spark, tx):
    pending = spark.createDataFrame([("x", "t1", "a", "HIGH_FREQUENCY", "m")],
                                    "alert_id string, transaction_id string, user_id string, alert_type string, message string")
    assert reports.alerts_with_transactions(pending, tx).first().event_time is None


def test_the_topic_is_decoded_once_though_its_files_are_read(spark, data_root):
    base = f"{data_root}/sf0.001"
    first = jobs._ingest_folder(spark, base)
    spark.read.parquet(f"{base}/tx_messages.parquet").count()
    assert jobs._ingest_folder(spark, base) == first

"""Alert-table reports on hand-made rows."""

import math

from txwatch.config import STORED_ALERT_DDL
from txwatch.plans.reports import alert_message_values, alert_store_quality


def _alerts(spark):
    # Stored alert rows made up for the test, good and broken.
    rows = [
        ("a1", "u", "HIGH_FREQUENCY", "High Frequency Alert: 7 transactions detected in 10 seconds."),
        ("a2", "u", "IMPOSSIBLE_TRAVEL", "Impossible Travel: 1111.95 km in 1.00 hours (Speed: 1111.95 km/h)"),
        ("a3", "u", "IMPOSSIBLE_TRAVEL", "Impossible Travel: NaN km in 0.50 hours (Speed: NaN km/h)"),
        ("a4", "u", "CEP_SEQUENCE_FRAUD",
         "Sequence Fraud Detected: 2 low transactions (10.00, -5.00) followed by a high transaction "
         "(1500.00) within 60s."),
        ("a5", "u", "HIGH_FREQUENCY", "High Frequency Alert: 7 transactions detected in 10 seconds"),
        ("a6", "u", "IMPOSSIBLE_TRAVEL", "High Frequency Alert: 7 transactions detected in 10 seconds."),
        ("a7", None, "HIGH_FREQUENCY", "High Frequency Alert: 7 transactions detected in 10 seconds."),
        ("a8", "u", "HIGH_FREQUENCY", None),
        ("a9", "u", "high_frequency", "High Frequency Alert: 7 transactions detected in 10 seconds."),
        ("a10", "", "HIGH_FREQUENCY", None),
        ("a11", "u", "HIGH_FREQUENCY",
         "High Frequency Alert: 123456789012345678901234567890 transactions detected in 10 seconds."),
        ("a12", "u", "IMPOSSIBLE_TRAVEL", "Impossible Travel: 1.5 km in 1.00 hours (Speed: 1.50 km/h)"),
    ]
    return spark.createDataFrame(rows, STORED_ALERT_DDL)


def test_message_values(spark):
    got = {r.alert_id: r for r in alert_message_values(_alerts(spark)).collect()}
    assert got["a1"].fits and got["a1"].tx_count == 7 and got["a1"].km is None
    assert got["a2"].fits and (got["a2"].km, got["a2"].hours, got["a2"].speed) == (1111.95, 1.0, 1111.95)
    assert got["a3"].fits and math.isnan(got["a3"].km) and got["a3"].hours == 0.5
    assert got["a4"].fits and (got["a4"].amount1, got["a4"].amount2, got["a4"].amount3) == (10.0, -5.0, 1500.0)
    for key in ("a5", "a6", "a8", "a9", "a12"):
        row = got[key]
        assert not row.fits and row.tx_count is None and row.km is None and row.amount1 is None, key
    assert got["a11"].fits and got["a11"].tx_count is None


def test_store_quality_first_problem(spark):
    got = {r.alert_id: r.problem for r in alert_store_quality(_alerts(spark)).collect()}
    assert got == {"a3": "nan_value", "a5": "bad_message", "a6": "bad_message", "a7": "no_user",
                   "a8": "no_message", "a9": "unknown_type", "a10": "no_user", "a12": "bad_message"}

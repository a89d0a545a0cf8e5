"""Names and default parameters shared by every job.

The rule thresholds, alert type names and message templates below are the
values the monitoring rules are defined with; every job takes them as keyword
parameters that default to these values.
"""

from __future__ import annotations

# Wire names of the JSON payload fields, in the order the producer writes them.
WIRE_FIELDS = ("transactionId", "userId", "amount", "timestamp", "lat", "lon")

# Alert types.
HIGH_FREQUENCY = "HIGH_FREQUENCY"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"
CEP_SEQUENCE_FRAUD = "CEP_SEQUENCE_FRAUD"
ALERT_TYPES = (HIGH_FREQUENCY, IMPOSSIBLE_TRAVEL, CEP_SEQUENCE_FRAUD)

# Message templates of the three alert types (%d an integer, %.2f two decimals).
HIGH_FREQUENCY_TEMPLATE = "High Frequency Alert: %d transactions detected in 10 seconds."
IMPOSSIBLE_TRAVEL_TEMPLATE = "Impossible Travel: %.2f km in %.2f hours (Speed: %.2f km/h)"
CEP_SEQUENCE_TEMPLATE = (
    "Sequence Fraud Detected: 2 low transactions (%.2f, %.2f) followed by a high "
    "transaction (%.2f) within 60s."
)

# High-frequency rule: more than 5 transactions in a 10 s window sliding by 5 s.
WINDOW_MS = 10_000
SLIDE_MS = 5_000
MIN_COUNT_EXCLUSIVE = 5

# Impossible-travel rule: faster than 800 km/h on a sphere of radius 6371 km.
SPEED_LIMIT_KMH = 800.0
EARTH_RADIUS_KM = 6371.0

# Spend-sequence rule: two amounts below 50 then one above 1000 within 60 s.
SMALL_LIMIT = 50.0
LARGE_LIMIT = 1000.0
SEQUENCE_BOUND_MS = 60_000

# Streams allow 5 s of disorder; the extra millisecond keeps a row that is
# exactly 5 s behind the latest event time on time.
WATERMARK_DELAY_MS = 5_001

# Keys holding more rows than this are split into event-ordered ranges so a
# single busy account never lands in one task (see operators.ordered).
ROWS_PER_SPLIT = 1_000_000

# Typed transaction columns.
TRANSACTION_COLUMNS = ("seq", "transaction_id", "user_id", "amount", "ts_ms", "lat", "lon")
TRANSACTION_DDL = (
    "seq BIGINT, transaction_id STRING, user_id STRING, amount DOUBLE, ts_ms BIGINT, "
    "lat DOUBLE, lon DOUBLE"
)
ALERT_COLUMNS = ("alert_id", "transaction_id", "user_id", "alert_type", "message", "seq")
STORED_ALERT_COLUMNS = ("alert_id", "user_id", "alert_type", "message")
STORED_ALERT_DDL = "alert_id STRING, user_id STRING, alert_type STRING, message STRING"
TOPIC_DDL = (
    "seq BIGINT, kafka_partition INT, broker_ts TIMESTAMP, msg_key BINARY, value BINARY"
)

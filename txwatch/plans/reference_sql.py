"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is one self-contained statement over the tables registered as
views under their own names (``tx_archive``, ``tx_messages``, ``alerts``,
``pending_alerts``). The statements are written straight from the
rule definitions, row by row with window functions, so they serve as an
independent check of the Spark jobs on small tables; they are not how the
jobs run.

Alert ids are reproduced exactly: SHA-256 over the identifying parts joined
with U+0001 (U+0002 for null), shaped like a UUID. Numbers in messages use
two decimals rounded half up from the shortest decimal text of the double.
"""

from __future__ import annotations

# Rule parameters (the defaults of the jobs).
_WINDOW_MS, _SLIDE_MS, _MIN_COUNT = 10000, 5000, 5
_SPEED_LIMIT = 800.0
_SMALL, _LARGE, _BOUND_MS = 50.0, 1000.0, 60000

HISTORY = "SELECT seq, transaction_id, user_id, amount, ts_ms, lat, lon FROM tx_archive"

def _uid(*parts: str) -> str:
    h = "sha256(concat_ws(chr(1), " + ", ".join(f"coalesce(CAST({p} AS VARCHAR), chr(2))" for p in parts) + "))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


def _two_decimals(x: str) -> str:
    return f"CAST(CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2)) AS VARCHAR)"


def _window_pairs(src: str, size: int = _WINDOW_MS, slide: int = _SLIDE_MS) -> str:
    starts = ", ".join(f"b - {i * slide}" for i in range(-(-size // slide)))
    return f"""
SELECT user_id, seq, transaction_id, ws FROM (
  SELECT user_id, seq, transaction_id, ts_ms, unnest([{starts}]) AS ws
  FROM (SELECT *, ts_ms - (((ts_ms % {slide}) + {slide}) % {slide}) AS b FROM ({src}))
) WHERE ws + {size} > ts_ms"""


def _window_counts_ms(src: str, size: int = _WINDOW_MS, slide: int = _SLIDE_MS) -> str:
    return f"""
SELECT user_id, ws, count(*) AS n, min(seq) AS first_seq,
       arg_min_null(transaction_id, seq) AS first_transaction_id
FROM ({_window_pairs(src, size, slide)}) GROUP BY user_id, ws"""


def _window_counts(src: str, size: int = _WINDOW_MS, slide: int = _SLIDE_MS) -> str:
    return f"""
SELECT user_id, epoch_ms(ws) AS window_start, epoch_ms(ws + {size}) AS window_end, n, first_seq,
       first_transaction_id
FROM ({_window_counts_ms(src, size, slide)})"""


def _frequency_alerts(src: str) -> str:
    return f"""
SELECT {_uid("'HIGH_FREQUENCY'", "user_id", "ws")} AS alert_id, first_transaction_id AS transaction_id, user_id,
       'HIGH_FREQUENCY' AS alert_type,
       'High Frequency Alert: ' || CAST(n AS VARCHAR) || ' transactions detected in 10 seconds.' AS message,
       first_seq AS seq, epoch_ms(ws) AS window_start
FROM ({_window_counts_ms(src)}) WHERE n > {_MIN_COUNT}"""


def _legs(src: str) -> str:
    return f"""
SELECT seq, prev_seq, user_id, transaction_id, km, hours,
       CASE WHEN hours = 0 THEN NULL ELSE km / hours END AS speed
FROM (
  SELECT seq, prev_seq, user_id, transaction_id,
         2 * 6371.0 * atan2(sqrt(ac), sqrt(1 - ac)) AS km,
         (ts_ms - prev_ts) / 3600000.0 AS hours
  FROM (
    SELECT *, CASE WHEN isnan(a) THEN a WHEN a > 1 THEN 1.0 ELSE a END AS ac
    FROM (
      SELECT *, pow(sin((radians(lat) - radians(prev_lat)) / 2), 2)
                + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2) AS a
      FROM (
        SELECT seq, user_id, transaction_id, ts_ms, lat, lon,
               lag(seq) OVER w AS prev_seq, lag(ts_ms) OVER w AS prev_ts,
               lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
        FROM ({src}) WINDOW w AS (PARTITION BY user_id ORDER BY seq, ts_ms)
      ) WHERE prev_seq IS NOT NULL)))"""


def _travel_alerts(src: str) -> str:
    return f"""
SELECT {_uid("'IMPOSSIBLE_TRAVEL'", "user_id", "seq", "prev_seq")} AS alert_id, transaction_id, user_id,
       'IMPOSSIBLE_TRAVEL' AS alert_type,
       'Impossible Travel: ' || {_two_decimals("km")} || ' km in ' || {_two_decimals("hours")} ||
       ' hours (Speed: ' || {_two_decimals("speed")} || ' km/h)' AS message,
       seq, km, hours, speed
FROM ({_legs(src)}) WHERE hours > 0 AND NOT isnan(speed) AND speed > {_SPEED_LIMIT}"""


def _runs(src: str, small: float = _SMALL, large: float = _LARGE) -> str:
    return f"""
SELECT seq AS seq3, seq1, seq2, user_id, transaction_id, amount1, amount2, amount AS amount3,
       ts_ms - ts1 AS span_ms
FROM (
  SELECT *, lag(seq, 2) OVER w AS seq1, lag(seq, 1) OVER w AS seq2,
         lag(amount, 2) OVER w AS amount1, lag(amount, 1) OVER w AS amount2, lag(ts_ms, 2) OVER w AS ts1
  FROM ({src}) WHERE ts_ms IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)
) WHERE seq1 IS NOT NULL
  AND NOT isnan(amount1) AND amount1 < {small} AND NOT isnan(amount2) AND amount2 < {small}
  AND NOT isnan(amount) AND amount > {large}"""


def _matches(src: str) -> str:
    return f"SELECT * FROM ({_runs(src)}) WHERE span_ms < {_BOUND_MS}"


def _sequence_alerts(src: str) -> str:
    return f"""
SELECT {_uid("'CEP_SEQUENCE_FRAUD'", "user_id", "seq1", "seq2", "seq3")} AS alert_id, transaction_id, user_id,
       'CEP_SEQUENCE_FRAUD' AS alert_type,
       'Sequence Fraud Detected: 2 low transactions (' || {_two_decimals("amount1")} || ', ' ||
       {_two_decimals("amount2")} || ') followed by a high transaction (' || {_two_decimals("amount3")} ||
       ') within 60s.' AS message,
       seq3 AS seq
FROM ({_matches(src)})"""


def all_alerts_sql(src: str) -> str:
    """All alerts of the three rules over the transactions a statement returns."""
    cols = "alert_id, transaction_id, user_id, alert_type, message, seq"
    return (f"SELECT {cols} FROM ({_frequency_alerts(src)}) UNION ALL "
            f"SELECT {cols} FROM ({_travel_alerts(src)}) UNION ALL "
            f"SELECT {cols} FROM ({_sequence_alerts(src)})")


WINDOW_COUNTS = _window_counts(HISTORY)
TUMBLING_WINDOW_COUNTS = _window_counts(HISTORY, _WINDOW_MS, _WINDOW_MS)
HIGH_FREQUENCY_ALERTS = _frequency_alerts(HISTORY)
TRAVEL_LEGS = _legs(HISTORY)
IMPOSSIBLE_TRAVEL_ALERTS = _travel_alerts(HISTORY)
SEQUENCE_MATCHES = _matches(HISTORY)
SEQUENCE_NEAR_MISSES = f"SELECT * FROM ({_runs(HISTORY)}) WHERE span_ms >= {_BOUND_MS}"
SPEND_SEQUENCE_ALERTS = _sequence_alerts(HISTORY)
ALL_ALERTS = all_alerts_sql(HISTORY)

ZERO_DURATION_LEGS = f"SELECT * FROM ({TRAVEL_LEGS}) WHERE hours <= 0"


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    capped = f"(CASE WHEN isnan({a}) THEN {a} WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(2 * 6371.0 * atan2(sqrt({capped}), sqrt(1 - {capped})))"


OUT_AND_BACK_POSITIONS = f"""
SELECT user_id, seq, transaction_id, prev_seq, next_seq, km_out, km_back, km_direct, speed_out, speed_back FROM (
  SELECT *, CASE WHEN h_out = 0 THEN NULL ELSE km_out / h_out END AS speed_out,
            CASE WHEN h_back = 0 THEN NULL ELSE km_back / h_back END AS speed_back
  FROM (
    SELECT user_id, b_seq AS seq, b_tid AS transaction_id, a_seq AS prev_seq, c_seq AS next_seq,
           {_km("a_lat", "a_lon", "b_lat", "b_lon")} AS km_out, {_km("b_lat", "b_lon", "c_lat", "c_lon")} AS km_back,
           {_km("a_lat", "a_lon", "c_lat", "c_lon")} AS km_direct,
           (b_ts - a_ts) / 3600000.0 AS h_out, (c_ts - b_ts) / 3600000.0 AS h_back
    FROM (
      SELECT user_id, seq AS c_seq, ts_ms AS c_ts, lat AS c_lat, lon AS c_lon,
             lag(seq, 1) OVER w AS b_seq, lag(transaction_id, 1) OVER w AS b_tid, lag(ts_ms, 1) OVER w AS b_ts,
             lag(lat, 1) OVER w AS b_lat, lag(lon, 1) OVER w AS b_lon,
             lag(seq, 2) OVER w AS a_seq, lag(ts_ms, 2) OVER w AS a_ts, lag(lat, 2) OVER w AS a_lat,
             lag(lon, 2) OVER w AS a_lon
      FROM tx_archive WINDOW w AS (PARTITION BY user_id ORDER BY seq, ts_ms)
    ) WHERE a_seq IS NOT NULL))
WHERE h_out > 0 AND h_back > 0 AND NOT isnan(speed_out) AND speed_out > 800 AND NOT isnan(speed_back)
  AND speed_back > 800 AND km_direct <= 0.1 * least(km_out, km_back)"""
FASTEST_LEGS = (f"SELECT * FROM ({TRAVEL_LEGS}) WHERE hours > 0 AND NOT isnan(speed) "
                "ORDER BY speed DESC, seq, prev_seq LIMIT 20")
TRAVEL_STATE_SNAPSHOT = """
SELECT DISTINCT user_id, seq, transaction_id, ts_ms, lat, lon FROM (
  SELECT *, max(seq) OVER (PARTITION BY user_id) AS last_seq FROM tx_archive) WHERE seq = last_seq"""
BUSIEST_USERS = """
SELECT user_id, count(*) AS n, count(*) / (SELECT count(*) FROM tx_archive) AS share
FROM tx_archive GROUP BY user_id ORDER BY n DESC, user_id LIMIT 20"""
BUSIEST_WINDOWS = f"SELECT * FROM ({WINDOW_COUNTS}) ORDER BY n DESC, user_id, window_start LIMIT 20"
WINDOW_COUNT_HISTOGRAM = f"SELECT n, count(*) AS windows FROM ({WINDOW_COUNTS}) GROUP BY n"

HIGH_FREQUENCY_THRESHOLD_SWEEP = f"""
SELECT CAST(k AS INTEGER) AS min_count_exclusive, CAST(count(w.n) AS BIGINT) AS alerts,
       CAST(count(DISTINCT w.user_id) AS BIGINT) AS accounts
FROM (SELECT unnest([3, 4, 5, 6, 7, 8, 10, 15, 20]) AS k) ks
LEFT JOIN ({WINDOW_COUNTS}) w ON w.n > ks.k GROUP BY k"""
TRAVEL_SPEED_THRESHOLD_SWEEP = f"""
SELECT CAST(lim AS DOUBLE) AS speed_limit, CAST(count(l.seq) AS BIGINT) AS alerts,
       CAST(count(DISTINCT l.user_id) AS BIGINT) AS accounts
FROM (SELECT unnest([100, 200, 400, 800, 1200, 2000, 5000]) AS lim) ls
LEFT JOIN (SELECT * FROM ({TRAVEL_LEGS}) WHERE hours > 0 AND NOT isnan(speed)) l ON l.speed > ls.lim
GROUP BY lim"""
SEQUENCE_THRESHOLD_SWEEP = f"""
SELECT CAST(s AS DOUBLE) AS small_limit, CAST(l AS DOUBLE) AS large_limit, CAST(b AS BIGINT) AS bound_ms,
       CAST(count(r.seq) AS BIGINT) AS matches
FROM (SELECT unnest([20, 50, 100]) AS s) CROSS JOIN (SELECT unnest([500, 1000, 2000]) AS l)
     CROSS JOIN (SELECT unnest([30000, 60000, 120000]) AS b)
LEFT JOIN (
  SELECT seq, ts_ms - lag(ts_ms, 2) OVER w AS span, lag(amount, 2) OVER w AS a1, lag(amount, 1) OVER w AS a2,
         amount AS a3
  FROM tx_archive WHERE ts_ms IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)
) r ON r.span IS NOT NULL AND NOT isnan(r.a1) AND r.a1 < s AND NOT isnan(r.a2) AND r.a2 < s
   AND NOT isnan(r.a3) AND r.a3 > l AND r.span < b
GROUP BY s, l, b"""

ALERT_TYPE_SUMMARY = f"""
SELECT alert_type, count(*) AS alerts, count(DISTINCT user_id) AS accounts,
       count(DISTINCT transaction_id) AS transactions
FROM ({ALL_ALERTS}) GROUP BY alert_type"""
MULTI_RULE_USERS = f"""
SELECT user_id, list_sort(list(DISTINCT alert_type)) AS types, count(*) AS alerts
FROM ({ALL_ALERTS}) GROUP BY user_id HAVING count(DISTINCT alert_type) >= 2"""
ALERT_DAILY_COUNTS = f"""
SELECT CAST(epoch_ms(t.ts_ms) AS DATE) AS day, a.alert_type, count(*) AS n
FROM ({ALL_ALERTS}) a JOIN (SELECT DISTINCT seq, ts_ms FROM tx_archive) t ON a.seq = t.seq
GROUP BY 1, 2"""
BACKFILL_TIME_RANGE = f"""
SELECT a.* FROM ({ALL_ALERTS}) a
WHERE a.seq IN (SELECT seq FROM tx_archive WHERE ts_ms >= 1790812800000 AND ts_ms < 1791417600000)"""
FRAUD_DETECTION_BACKFILL = f"""
SELECT alert_id, user_id, alert_type, message FROM alerts
UNION ALL
SELECT alert_id, user_id, alert_type, message FROM ({ALL_ALERTS}) WHERE alert_id NOT IN (SELECT alert_id FROM alerts)"""

ALERT_INSPECTION = "SELECT * FROM alerts ORDER BY alert_id DESC LIMIT 20"
ALERT_COUNTS_BY_USER = "SELECT user_id, alert_type, count(*) AS n FROM alerts GROUP BY user_id, alert_type"
ALERTS_TO_INSERT = """
SELECT DISTINCT alert_id, transaction_id, user_id, alert_type, message FROM pending_alerts
WHERE alert_id NOT IN (SELECT alert_id FROM alerts)"""
ALERT_STORE_MERGE = """
SELECT alert_id, user_id, alert_type, message FROM alerts
UNION ALL
SELECT DISTINCT alert_id, user_id, alert_type, message FROM pending_alerts
WHERE alert_id NOT IN (SELECT alert_id FROM alerts)"""
ALERT_STORE_CONFLICTS = """
SELECT DISTINCT s.alert_id, s.user_id AS stored_user_id, s.alert_type AS stored_alert_type,
       s.message AS stored_message, p.user_id AS pending_user_id, p.alert_type AS pending_alert_type,
       p.message AS pending_message
FROM alerts s JOIN pending_alerts p ON s.alert_id = p.alert_id
WHERE s.user_id IS DISTINCT FROM p.user_id OR s.alert_type IS DISTINCT FROM p.alert_type
   OR s.message IS DISTINCT FROM p.message"""
ALERTS_WITH_TRANSACTIONS = """
SELECT DISTINCT p.alert_id, p.alert_type, p.user_id, p.transaction_id, t.seq, t.ts_ms,
       CASE WHEN t.ts_ms IS NULL THEN NULL ELSE epoch_ms(t.ts_ms) END AS event_time, t.amount, t.lat, t.lon
FROM (SELECT DISTINCT * FROM pending_alerts) p
LEFT JOIN (SELECT DISTINCT seq, transaction_id, ts_ms, amount, lat, lon FROM tx_archive) t
  ON p.transaction_id = t.transaction_id"""

_NUM2 = r"(NaN|-?[0-9]+\.[0-9]{2})"
_HF_RE = r"^High Frequency Alert: (-?[0-9]+) transactions detected in 10 seconds\.$"
_IT_RE = rf"^Impossible Travel: {_NUM2} km in {_NUM2} hours \(Speed: {_NUM2} km/h\)$"
_CEP_RE = (rf"^Sequence Fraud Detected: 2 low transactions \({_NUM2}, {_NUM2}\) followed by a high "
           rf"transaction \({_NUM2}\) within 60s\.$")


def _num(pattern: str, group: int) -> str:
    x = f"regexp_extract(message, '{pattern}', {group})"
    return f"CASE WHEN {x} = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST({x} AS DOUBLE) END"


ALERT_MESSAGE_VALUES = f"""
SELECT alert_id, alert_type, coalesce(hf OR it OR cep, false) AS fits,
       CASE WHEN hf THEN TRY_CAST(regexp_extract(message, '{_HF_RE}', 1) AS BIGINT) END AS tx_count,
       CASE WHEN it THEN {_num(_IT_RE, 1)} END AS km,
       CASE WHEN it THEN {_num(_IT_RE, 2)} END AS hours,
       CASE WHEN it THEN {_num(_IT_RE, 3)} END AS speed,
       CASE WHEN cep THEN {_num(_CEP_RE, 1)} END AS amount1,
       CASE WHEN cep THEN {_num(_CEP_RE, 2)} END AS amount2,
       CASE WHEN cep THEN {_num(_CEP_RE, 3)} END AS amount3
FROM (
  SELECT *, coalesce(alert_type = 'HIGH_FREQUENCY' AND regexp_full_match(message, '{_HF_RE}'), false) AS hf,
            coalesce(alert_type = 'IMPOSSIBLE_TRAVEL' AND regexp_full_match(message, '{_IT_RE}'), false) AS it,
            coalesce(alert_type = 'CEP_SEQUENCE_FRAUD' AND regexp_full_match(message, '{_CEP_RE}'), false) AS cep
  FROM alerts)"""
ALERT_STORE_QUALITY = f"""
SELECT alert_id, problem FROM (
  SELECT a.alert_id,
         CASE WHEN a.user_id IS NULL OR a.user_id = '' THEN 'no_user'
              WHEN a.message IS NULL THEN 'no_message'
              WHEN a.alert_type IS NULL
                   OR a.alert_type NOT IN ('HIGH_FREQUENCY', 'IMPOSSIBLE_TRAVEL', 'CEP_SEQUENCE_FRAUD')
                THEN 'unknown_type'
              WHEN NOT v.fits THEN 'bad_message'
              WHEN isnan(coalesce(v.km, 0)) OR isnan(coalesce(v.hours, 0)) OR isnan(coalesce(v.speed, 0))
                   OR isnan(coalesce(v.amount1, 0)) OR isnan(coalesce(v.amount2, 0))
                   OR isnan(coalesce(v.amount3, 0)) THEN 'nan_value'
         END AS problem
  FROM alerts a JOIN ({ALERT_MESSAGE_VALUES}) v ON a.alert_id = v.alert_id
) WHERE problem IS NOT NULL"""

AMOUNT_VALUES = "SELECT amount FROM tx_archive WHERE NOT isnan(amount)"
LEG_SPEED_VALUES = f"SELECT speed FROM ({TRAVEL_LEGS}) WHERE hours > 0 AND NOT isnan(speed)"

# ---------------------------------------------------------------- topic decoding

_NUMERIC_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _kind(field: str) -> str:
    return f"json_type(j, '$.{field}')"


def _absent(field: str) -> str:
    return f"({_kind(field)} IS NULL OR {_kind(field)} = 'NULL')"


def _double_field(field: str) -> str:
    text = f"json_extract_string(j, '$.{field}')"
    return (f"CASE WHEN {_absent(field)} THEN 0.0 "
            f"WHEN {_kind(field)} IN {_NUMERIC_JSON} THEN CAST(json_extract(j, '$.{field}') AS DOUBLE) "
            f"WHEN {_kind(field)} = 'VARCHAR' THEN TRY_CAST({text} AS DOUBLE) END")


_TS_TEXT = "json_extract_string(j, '$.timestamp')"
_TS_VALUE = (f"CASE WHEN {_absent('timestamp')} THEN CAST(0 AS BIGINT) "
             f"WHEN {_kind('timestamp')} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({_TS_TEXT} AS BIGINT) "
             f"WHEN {_kind('timestamp')} = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(j, '$.timestamp') AS DOUBLE)) AS BIGINT) "
             f"WHEN {_kind('timestamp')} = 'VARCHAR' AND regexp_full_match({_TS_TEXT}, '\\s*[+-]?[0-9]+\\s*') "
             f"THEN TRY_CAST(trim({_TS_TEXT}) AS BIGINT) END")
_USER_OK = f"{_kind('userId')} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
_TID_OK = f"({_kind('transactionId')} IS NULL OR {_kind('transactionId')} IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'))"

TOPIC_DECODED = f"""
SELECT seq, kafka_partition, broker_ts, msg_key, value, reason,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN top = 'NULL' THEN 'skipped' ELSE 'accepted' END AS status,
       CASE WHEN reason IS NULL AND top = 'OBJECT' THEN transaction_id END AS transaction_id,
       CASE WHEN reason IS NULL AND top = 'OBJECT' THEN user_id END AS user_id,
       CASE WHEN reason IS NULL AND top = 'OBJECT' THEN amount END AS amount,
       CASE WHEN reason IS NULL AND top = 'OBJECT' THEN ts_ms END AS ts_ms,
       CASE WHEN reason IS NULL AND top = 'OBJECT' THEN lat END AS lat,
       CASE WHEN reason IS NULL AND top = 'OBJECT' THEN lon END AS lon,
       missing_amount, missing_timestamp, missing_lat, missing_lon
FROM (
  SELECT *,
    CASE WHEN empty THEN 'empty'
         WHEN NOT parsed THEN 'malformed'
         WHEN top = 'NULL' THEN NULL
         WHEN top <> 'OBJECT' THEN 'malformed'
         WHEN len(list_filter(json_keys(j), lambda k: NOT list_contains(
              ['transactionId', 'userId', 'amount', 'timestamp', 'lat', 'lon'], k))) > 0 THEN 'unknown_field'
         WHEN NOT coalesce(user_ok, false) THEN 'no_user'
         WHEN NOT (tid_ok AND amount IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts_ms IS NOT NULL)
           THEN 'bad_value'
    END AS reason
  FROM (
    SELECT *,
      json_type(j) AS top,
      CASE WHEN parsed THEN {_USER_OK} END AS user_ok,
      CASE WHEN parsed THEN {_TID_OK} END AS tid_ok,
      json_extract_string(j, '$.userId') AS user_id,
      json_extract_string(j, '$.transactionId') AS transaction_id,
      CASE WHEN parsed THEN {_double_field('amount')} END AS amount,
      CASE WHEN parsed THEN {_double_field('lat')} END AS lat,
      CASE WHEN parsed THEN {_double_field('lon')} END AS lon,
      CASE WHEN parsed THEN {_TS_VALUE} END AS ts_ms,
      CASE WHEN parsed THEN {_absent('amount')} END AS missing_amount,
      CASE WHEN parsed THEN {_absent('timestamp')} END AS missing_timestamp,
      CASE WHEN parsed THEN {_absent('lat')} END AS missing_lat,
      CASE WHEN parsed THEN {_absent('lon')} END AS missing_lon
    FROM (
      SELECT *, CASE WHEN parsed THEN s END AS j FROM (
      SELECT *, coalesce(NOT empty AND s IS NOT NULL AND json_valid(s), false) AS parsed
      FROM (
        SELECT *, value IS NULL OR octet_length(value) = 0
                  OR coalesce(regexp_full_match(s, '[ \\t\\r\\n]*'), false) AS empty
        FROM (SELECT seq, kafka_partition, broker_ts, msg_key, value, try(decode(value)) AS s FROM tx_messages))))))
"""

INGESTED = (f"SELECT seq, transaction_id, user_id, amount, ts_ms, lat, lon FROM ({TOPIC_DECODED}) "
            "WHERE status = 'accepted'")
TRANSACTION_INGEST = f"SELECT *, epoch_ms(ts_ms) AS event_time FROM ({INGESTED})"
MESSAGE_REJECTS = f"SELECT seq, kafka_partition, reason, value FROM ({TOPIC_DECODED}) WHERE status = 'rejected'"
REJECT_REASON_COUNTS = f"""
SELECT CASE WHEN status = 'skipped' THEN 'skipped' ELSE reason END AS reason, count(*) AS n
FROM ({TOPIC_DECODED}) WHERE status <> 'accepted' GROUP BY 1"""
DEFAULTED_FIELD_COUNTS = f"""
SELECT field, n FROM (
  SELECT count(*) FILTER (WHERE missing_amount) AS amount, count(*) FILTER (WHERE missing_timestamp) AS "timestamp",
         count(*) FILTER (WHERE missing_lat) AS lat, count(*) FILTER (WHERE missing_lon) AS lon
  FROM ({TOPIC_DECODED}) WHERE status = 'accepted'
) UNPIVOT (n FOR field IN (amount, "timestamp", lat, lon))"""
MESSAGE_PARTITION_PROFILE = f"""
SELECT kafka_partition, count(*) AS records, count(msg_key) AS keyed,
       count(*) FILTER (WHERE status = 'accepted') AS accepted, count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'skipped') AS skipped, min(seq) AS min_seq, max(seq) AS max_seq,
       min(broker_ts) AS first_arrival, max(broker_ts) AS last_arrival
FROM ({TOPIC_DECODED}) GROUP BY kafka_partition"""
KEY_USER_MISMATCH = f"""
SELECT seq, kafka_partition, msg_key, user_id FROM ({TOPIC_DECODED})
WHERE status = 'accepted' AND msg_key IS NOT NULL AND msg_key <> encode(user_id)"""
DUPLICATE_TRANSACTION_IDS = f"""
SELECT transaction_id, count(*) AS n, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT user_id) AS accounts,
       count(DISTINCT (user_id, amount, ts_ms, lat, lon)) = 1 AS identical
FROM ({INGESTED}) WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""
INPUT_RATE_PER_MINUTE = f"""
SELECT date_trunc('minute', broker_ts) AS minute, count(*) AS records,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(DISTINCT CASE WHEN status = 'accepted' THEN user_id END) AS accounts
FROM ({TOPIC_DECODED}) GROUP BY 1"""
USER_DISORDER_COUNTS = f"""
SELECT user_id, count(*) AS rows, count(*) FILTER (WHERE ts_ms < prior) AS out_of_order,
       coalesce(max(prior - ts_ms) FILTER (WHERE ts_ms < prior), 0) AS max_behind_ms
FROM (SELECT *, max(ts_ms) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS prior FROM ({INGESTED}))
GROUP BY user_id"""
ARCHIVE_APPEND = f"""
SELECT seq, transaction_id, user_id, amount, ts_ms, lat, lon, load_date FROM tx_archive
UNION ALL
SELECT seq, transaction_id, user_id, amount, ts_ms, lat, lon, CAST(broker_ts AS DATE) AS load_date
FROM ({TOPIC_DECODED}) WHERE status = 'accepted' AND seq NOT IN (SELECT seq FROM tx_archive)"""
_COMBINED = f"SELECT * FROM ({HISTORY}) UNION ALL SELECT * FROM ({INGESTED})"
INCREMENTAL_DETECTION = f"""
SELECT a.* FROM ({all_alerts_sql(_COMBINED)}) a WHERE a.seq IN (SELECT seq FROM ({INGESTED}))"""

# ---------------------------------------------------------------- stream semantics

_WATERMARKED = f"""
SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm
FROM ({INGESTED})"""
STREAM_LATE_ROWS = f"""
SELECT seq, user_id, ts_ms, wm AS watermark_ms, coalesce(ts_ms <= wm, false) AS late,
       CAST((wm IS NULL OR b + 9999 > wm) AS INTEGER) + CAST((wm IS NULL OR b - 5000 + 9999 > wm) AS INTEGER)
         AS windows_counted,
       NOT coalesce(ts_ms <= wm, false) AS used_by_sequence, true AS used_by_travel
FROM (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS b FROM ({_WATERMARKED}))"""
_STREAM_PAIRS = f"""
SELECT user_id, seq, transaction_id, ws FROM (
  SELECT user_id, seq, transaction_id, ts_ms, wm, unnest([b, b - 5000]) AS ws
  FROM (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS b FROM ({_WATERMARKED}))
) WHERE wm IS NULL OR ws + 9999 > wm"""
_STREAM_COUNTS_MS = f"""
SELECT user_id, ws, count(*) AS n, min(seq) AS first_seq, arg_min_null(transaction_id, seq) AS first_transaction_id
FROM ({_STREAM_PAIRS}) GROUP BY user_id, ws"""
STREAM_WINDOW_COUNTS = f"""
SELECT user_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, n, first_seq, first_transaction_id
FROM ({_STREAM_COUNTS_MS})"""
STREAM_HIGH_FREQUENCY_ALERTS = f"""
SELECT {_uid("'HIGH_FREQUENCY'", "user_id", "ws")} AS alert_id, first_transaction_id AS transaction_id, user_id,
       'HIGH_FREQUENCY' AS alert_type,
       'High Frequency Alert: ' || CAST(n AS VARCHAR) || ' transactions detected in 10 seconds.' AS message,
       first_seq AS seq, epoch_ms(ws) AS window_start
FROM ({_STREAM_COUNTS_MS}) WHERE n > {_MIN_COUNT}"""
STREAM_IMPOSSIBLE_TRAVEL_ALERTS = _travel_alerts(INGESTED)
_ON_TIME = f"SELECT seq, transaction_id, user_id, amount, ts_ms, lat, lon FROM ({_WATERMARKED}) WHERE wm IS NULL OR ts_ms > wm"
STREAM_SPEND_SEQUENCE_ALERTS = _sequence_alerts(_ON_TIME)
_STREAM_COLS = "alert_id, transaction_id, user_id, alert_type, message, seq"
STREAM_ALL_ALERTS = (f"SELECT {_STREAM_COLS} FROM ({STREAM_HIGH_FREQUENCY_ALERTS}) UNION ALL "
                     f"SELECT {_STREAM_COLS} FROM ({STREAM_IMPOSSIBLE_TRAVEL_ALERTS}) UNION ALL "
                     f"SELECT {_STREAM_COLS} FROM ({STREAM_SPEND_SEQUENCE_ALERTS})")
FRAUD_DETECTION_STREAM = f"""
SELECT alert_id, user_id, alert_type, message FROM alerts
UNION ALL
SELECT alert_id, user_id, alert_type, message FROM ({STREAM_ALL_ALERTS})
WHERE alert_id NOT IN (SELECT alert_id FROM alerts)"""

# Statements by the name of the job they check.
BY_JOB = {
    "window_counts": WINDOW_COUNTS,
    "tumbling_window_counts": TUMBLING_WINDOW_COUNTS,
    "high_frequency_alerts": HIGH_FREQUENCY_ALERTS,
    "travel_legs": TRAVEL_LEGS,
    "impossible_travel_alerts": IMPOSSIBLE_TRAVEL_ALERTS,
    "sequence_matches": SEQUENCE_MATCHES,
    "sequence_near_misses": SEQUENCE_NEAR_MISSES,
    "spend_sequence_alerts": SPEND_SEQUENCE_ALERTS,
    "all_alerts": ALL_ALERTS,
    "zero_duration_legs": ZERO_DURATION_LEGS,
    "out_and_back_positions": OUT_AND_BACK_POSITIONS,
    "fastest_legs": FASTEST_LEGS,
    "travel_state_snapshot": TRAVEL_STATE_SNAPSHOT,
    "busiest_users": BUSIEST_USERS,
    "busiest_windows": BUSIEST_WINDOWS,
    "window_count_histogram": WINDOW_COUNT_HISTOGRAM,
    "high_frequency_threshold_sweep": HIGH_FREQUENCY_THRESHOLD_SWEEP,
    "travel_speed_threshold_sweep": TRAVEL_SPEED_THRESHOLD_SWEEP,
    "sequence_threshold_sweep": SEQUENCE_THRESHOLD_SWEEP,
    "alert_type_summary": ALERT_TYPE_SUMMARY,
    "multi_rule_users": MULTI_RULE_USERS,
    "alert_daily_counts": ALERT_DAILY_COUNTS,
    "backfill_time_range": BACKFILL_TIME_RANGE,
    "fraud_detection_backfill": FRAUD_DETECTION_BACKFILL,
    "alert_inspection": ALERT_INSPECTION,
    "alert_counts_by_user": ALERT_COUNTS_BY_USER,
    "alerts_to_insert": ALERTS_TO_INSERT,
    "alert_store_merge": ALERT_STORE_MERGE,
    "alert_store_conflicts": ALERT_STORE_CONFLICTS,
    "alerts_with_transactions": ALERTS_WITH_TRANSACTIONS,
    "alert_message_values": ALERT_MESSAGE_VALUES,
    "alert_store_quality": ALERT_STORE_QUALITY,
    "transaction_ingest": TRANSACTION_INGEST,
    "message_rejects": MESSAGE_REJECTS,
    "reject_reason_counts": REJECT_REASON_COUNTS,
    "defaulted_field_counts": DEFAULTED_FIELD_COUNTS,
    "message_partition_profile": MESSAGE_PARTITION_PROFILE,
    "key_user_mismatch": KEY_USER_MISMATCH,
    "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS,
    "input_rate_per_minute": INPUT_RATE_PER_MINUTE,
    "user_disorder_counts": USER_DISORDER_COUNTS,
    "archive_append": ARCHIVE_APPEND,
    "incremental_detection": INCREMENTAL_DETECTION,
    "stream_transaction_ingest": TRANSACTION_INGEST,
    "stream_late_rows": STREAM_LATE_ROWS,
    "stream_window_counts": STREAM_WINDOW_COUNTS,
    "stream_high_frequency_alerts": STREAM_HIGH_FREQUENCY_ALERTS,
    "stream_impossible_travel_alerts": STREAM_IMPOSSIBLE_TRAVEL_ALERTS,
    "stream_spend_sequence_alerts": STREAM_SPEND_SEQUENCE_ALERTS,
    "stream_all_alerts": STREAM_ALL_ALERTS,
    "fraud_detection_stream": FRAUD_DETECTION_STREAM,
}

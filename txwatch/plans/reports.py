"""Analyst reports on stored alerts, on the history and for tuning the rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.config import (CEP_SEQUENCE_FRAUD, CEP_SEQUENCE_TEMPLATE, HIGH_FREQUENCY, HIGH_FREQUENCY_TEMPLATE,
                            IMPOSSIBLE_TRAVEL, IMPOSSIBLE_TRAVEL_TEMPLATE, ROWS_PER_SPLIT, SPEED_LIMIT_KMH)
from txwatch.functions.geo import elapsed_hours, haversine_km, speed_kmh
from txwatch.functions.timecols import elapsed_ms, instant
from txwatch.operators.ordered import max_before, previous_rows
from txwatch.operators.sequence import is_large, is_small, sequence_candidates
from txwatch.operators.travel import travel_legs
from txwatch.operators.windows import window_counts

# ---------------------------------------------------------------- stored alerts


def alert_inspection(alerts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stored alerts with the greatest ids (string order); a top-k, not a scan-and-sort."""
    return alerts.orderBy(F.col("alert_id").desc()).limit(n)


def alert_counts_by_user(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("user_id", "alert_type").agg(F.count(F.lit(1)).alias("n"))


def _template_regex(template: str) -> str:
    """Anchored regex for a message template: %d and %.2f become capturing number groups."""
    out = []
    i = 0
    while i < len(template):
        if template.startswith("%d", i):
            out.append(r"(-?[0-9]+)")
            i += 2
        elif template.startswith("%.2f", i):
            out.append(r"(NaN|-?[0-9]+\.[0-9]{2})")
            i += 4
        else:
            ch = template[i]
            out.append("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch)
            i += 1
    return "^" + "".join(out) + r"\z"


HIGH_FREQUENCY_PATTERN = _template_regex(HIGH_FREQUENCY_TEMPLATE)
IMPOSSIBLE_TRAVEL_PATTERN = _template_regex(IMPOSSIBLE_TRAVEL_TEMPLATE)
CEP_SEQUENCE_PATTERN = _template_regex(CEP_SEQUENCE_TEMPLATE)


def _number(message: Column, pattern: str, group: int) -> Column:
    """The decimal value of a captured number as the nearest double; 'NaN' as NaN."""
    text = F.regexp_extract(message, pattern, group)
    return F.when(text == "NaN", F.lit(float("nan"))).otherwise(text.try_cast("double"))


def alert_message_values(alerts: DataFrame, *also: str) -> DataFrame:
    """Recover the numbers of stored messages; ``fits`` says whether the text follows its type's template.

    Columns named in ``also`` are kept beside them.
    """
    msg, kind = F.col("message"), F.col("alert_type")
    hf = (kind == HIGH_FREQUENCY) & F.coalesce(msg.rlike(HIGH_FREQUENCY_PATTERN), F.lit(False))
    it = (kind == IMPOSSIBLE_TRAVEL) & F.coalesce(msg.rlike(IMPOSSIBLE_TRAVEL_PATTERN), F.lit(False))
    cep = (kind == CEP_SEQUENCE_FRAUD) & F.coalesce(msg.rlike(CEP_SEQUENCE_PATTERN), F.lit(False))
    fits = F.coalesce(hf | it | cep, F.lit(False))
    return alerts.select(
        "alert_id", "alert_type", fits.alias("fits"),
        F.when(hf, F.regexp_extract(msg, HIGH_FREQUENCY_PATTERN, 1).try_cast("bigint"))
        .alias("tx_count"),
        F.when(it, _number(msg, IMPOSSIBLE_TRAVEL_PATTERN, 1)).alias("km"),
        F.when(it, _number(msg, IMPOSSIBLE_TRAVEL_PATTERN, 2)).alias("hours"),
        F.when(it, _number(msg, IMPOSSIBLE_TRAVEL_PATTERN, 3)).alias("speed"),
        F.when(cep, _number(msg, CEP_SEQUENCE_PATTERN, 1)).alias("amount1"),
        F.when(cep, _number(msg, CEP_SEQUENCE_PATTERN, 2)).alias("amount2"),
        F.when(cep, _number(msg, CEP_SEQUENCE_PATTERN, 3)).alias("amount3"), *also,
    )


def alert_store_quality(alerts: DataFrame) -> DataFrame:
    """Stored alerts with a problem, each with the first that applies."""
    rows = alert_message_values(alerts, "user_id", "message")
    has_nan = F.exists(F.array("km", "hours", "speed", "amount1", "amount2", "amount3"),
                       lambda x: x.isNotNull() & F.isnan(x))
    problem = (F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), F.lit("no_user"))
               .when(F.col("message").isNull(), F.lit("no_message"))
               .when(~F.coalesce(F.col("alert_type").isin(HIGH_FREQUENCY, IMPOSSIBLE_TRAVEL, CEP_SEQUENCE_FRAUD),
                                 F.lit(False)), F.lit("unknown_type"))
               .when(~F.col("fits"), F.lit("bad_message"))
               .when(has_nan, F.lit("nan_value")))
    return rows.select("alert_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def alerts_to_insert(pending: DataFrame, stored: DataFrame) -> DataFrame:
    """Pending alerts whose id is not stored yet: what a merge would insert."""
    fresh = pending.dropDuplicates(["alert_id"])
    return fresh.join(stored.select("alert_id"), "alert_id", "left_anti").select(
        "alert_id", "transaction_id", "user_id", "alert_type", "message")


def alert_store_conflicts(pending: DataFrame, stored: DataFrame) -> DataFrame:
    """Pending alerts whose id is stored with other content (null-safe comparison)."""
    p = pending.dropDuplicates(["alert_id"]).select(
        "alert_id", F.col("user_id").alias("pending_user_id"), F.col("alert_type").alias("pending_alert_type"),
        F.col("message").alias("pending_message"))
    s = stored.select("alert_id", F.col("user_id").alias("stored_user_id"),
                      F.col("alert_type").alias("stored_alert_type"), F.col("message").alias("stored_message"))
    same = (F.col("stored_user_id").eqNullSafe(F.col("pending_user_id"))
            & F.col("stored_alert_type").eqNullSafe(F.col("pending_alert_type"))
            & F.col("stored_message").eqNullSafe(F.col("pending_message")))
    return s.join(p, "alert_id").where(~same).select(
        "alert_id", "stored_user_id", "stored_alert_type", "stored_message",
        "pending_user_id", "pending_alert_type", "pending_message")


def alerts_with_transactions(pending: DataFrame, history: DataFrame) -> DataFrame:
    """Each pending alert with every distinct arrival (seq) of the transaction it names."""
    alerts = pending.dropDuplicates(["alert_id"]).select("alert_id", "alert_type", "user_id", "transaction_id")
    named = alerts.where(F.col("transaction_id").isNotNull()).select(F.col("transaction_id").alias("_tid")).distinct()
    # Only history rows named by a pending alert are de-duplicated; the history itself is just scanned.
    tx = (history.select(F.col("transaction_id").alias("_tid"), "seq", "ts_ms", "amount", "lat", "lon")
          .join(named, "_tid", "left_semi")
          .dropDuplicates(["_tid", "seq"]))
    joined = alerts.join(tx, alerts["transaction_id"] == tx["_tid"], "left")
    return joined.select("alert_id", "alert_type", "user_id", "transaction_id", "seq", "ts_ms",
                         instant(F.col("ts_ms")).alias("event_time"), "amount", "lat", "lon")

# ---------------------------------------------------------------- history


def busiest_users(tx: DataFrame, n: int = 20) -> DataFrame:
    """Top accounts by row count, with their share of all rows."""
    counts = tx.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = tx.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(n)
    return top.select("user_id", "n", (F.col("n") / total).alias("share"))


def busiest_windows(tx: DataFrame, n: int = 20) -> DataFrame:
    return window_counts(tx).orderBy(F.col("n").desc(), F.col("user_id").asc(),
                                     F.col("window_start").asc()).limit(n)


def window_count_histogram(tx: DataFrame) -> DataFrame:
    return window_counts(tx).groupBy("n").agg(F.count(F.lit(1)).alias("windows"))


def fastest_legs(tx: DataFrame, n: int = 20, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    legs = travel_legs(tx, rows_per_split)
    valid = legs.where((F.col("hours") > 0) & ~F.isnan("speed"))
    return valid.orderBy(F.col("speed").desc(), F.col("seq").asc(), F.col("prev_seq").asc()).limit(n)


def zero_duration_legs(tx: DataFrame, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    return travel_legs(tx, rows_per_split).where(F.col("hours") <= 0)


def travel_state_snapshot(tx: DataFrame) -> DataFrame:
    """Each account's last-arrived row (greatest seq), whatever its event time."""
    last = tx.groupBy("user_id").agg(
        F.max(F.struct("seq", "transaction_id", "ts_ms", "lat", "lon")).alias("_r"))
    return last.select("user_id", "_r.seq", "_r.transaction_id", "_r.ts_ms", "_r.lat", "_r.lon")

# ---------------------------------------------------------------- tuning


def _stack(pairs: Sequence[tuple[str, Sequence[str]]], names: Sequence[str]) -> str:
    parts = []
    for label, cols in pairs:
        parts.append(", ".join([label, *cols]))
    return f"stack({len(pairs)}, {', '.join(parts)}) AS ({', '.join(names)})"


def high_frequency_threshold_sweep(tx: DataFrame,
                                   thresholds: Sequence[int] = (3, 4, 5, 6, 7, 8, 10, 15, 20)) -> DataFrame:
    """Windows with n > k and accounts having one, for each candidate k; one pass, two aggregations."""
    per_user = window_counts(tx).groupBy("user_id").agg(
        F.max("n").alias("_max"), *[F.count_if(F.col("n") > k).alias(f"_a{k}") for k in thresholds])
    totals = per_user.agg(*[F.sum(f"_a{k}").alias(f"a{k}") for k in thresholds],
                          *[F.count_if(F.col("_max") > k).alias(f"u{k}") for k in thresholds])
    stacked = totals.select(F.expr(_stack(
        [(f"CAST({k} AS INT)", [f"CAST(coalesce(a{k}, 0) AS BIGINT)", f"CAST(u{k} AS BIGINT)"]) for k in thresholds],
        ["min_count_exclusive", "alerts", "accounts"])))
    return stacked


def _valid_legs(tx: DataFrame, rows_per_split: int) -> DataFrame:
    return travel_legs(tx, rows_per_split).where((F.col("hours") > 0) & ~F.isnan("speed"))


def travel_speed_threshold_sweep(tx: DataFrame, limits: Sequence[float] = (100, 200, 400, 800, 1200, 2000, 5000),
                                 rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Legs faster than each candidate limit and the accounts having one."""
    labels = [str(i) for i in range(len(limits))]
    per_user = _valid_legs(tx, rows_per_split).groupBy("user_id").agg(
        F.max("speed").alias("_max"),
        *[F.count_if(F.col("speed") > F.lit(float(v))).alias(f"_a{i}") for i, v in zip(labels, limits)])
    totals = per_user.agg(*[F.sum(f"_a{i}").alias(f"a{i}") for i in labels],
                          *[F.count_if(F.col("_max") > F.lit(float(v))).alias(f"u{i}") for i, v in zip(labels, limits)])
    return totals.select(F.expr(_stack(
        [(f"CAST({float(v)!r} AS DOUBLE)", [f"CAST(coalesce(a{i}, 0) AS BIGINT)", f"CAST(u{i} AS BIGINT)"])
         for i, v in zip(labels, limits)],
        ["speed_limit", "alerts", "accounts"])))


def sequence_threshold_sweep(tx: DataFrame, small_limits: Sequence[float] = (20, 50, 100),
                             large_limits: Sequence[float] = (500, 1000, 2000),
                             bounds_ms: Sequence[int] = (30_000, 60_000, 120_000),
                             rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Matches for every combination of limits and time bound, from one ordered scan."""
    cands = sequence_candidates(tx, rows_per_split).where(F.col("prev2").isNotNull())
    r1, r2 = F.col("prev2"), F.col("prev1")
    span = F.try_subtract("ts_ms", r1["ts_ms"])
    combos = [(s, l, b) for s in small_limits for l in large_limits for b in bounds_ms]
    counts = []
    for i, (s, l, b) in enumerate(combos):
        hit = (is_small(r1["amount"], s) & is_small(r2["amount"], s) & is_large(F.col("amount"), l)
               & (span < F.lit(b)))
        counts.append(F.count_if(hit).alias(f"m{i}"))
    totals = cands.agg(*counts)
    return totals.select(F.expr(_stack(
        [(f"CAST({float(s)!r} AS DOUBLE)", [f"CAST({float(l)!r} AS DOUBLE)", f"CAST({int(b)} AS BIGINT)",
                                            f"CAST(m{i} AS BIGINT)"])
         for i, (s, l, b) in enumerate(combos)],
        ["small_limit", "large_limit", "bound_ms", "matches"])))

# ---------------------------------------------------------------- quantiles


def _quantile_rows(got: DataFrame, qs: Sequence[float], out_col: str, extra: Sequence[str] = ()) -> DataFrame:
    return got.select(F.posexplode("_v").alias("_i", out_col), *extra).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col(out_col).cast("double").alias(out_col), *extra)


def quantiles(values: DataFrame, col: str, qs: Sequence[float], out_col: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles (rank error at most 1/accuracy of the count) as one row per q."""
    arr = F.percentile_approx(F.col(col), F.array(*[F.lit(q) for q in qs]), accuracy)
    return _quantile_rows(values.agg(arr.alias("_v")), qs, out_col)


def amount_quantiles(tx: DataFrame, qs: Sequence[float] = (0.01, 0.1, 0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    return quantiles(tx.where(~F.isnan("amount")), "amount", qs, "amount")


def leg_speed_quantiles(tx: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                        rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    return quantiles(_valid_legs(tx, rows_per_split), "speed", qs, "speed")


def lateness_quantiles(tx: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999), late_ms: int = 5_000,
                       accuracy: int = 100_000, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """How far rows arrive behind the latest event time already seen (by seq), and the share beyond ``late_ms``.

    The running maximum runs over the whole table in arrival order, split into
    seq ranges so no single task scans it all.
    """
    scanned = max_before(tx.select("seq", "ts_ms"), [], ["seq"], "ts_ms", "_prior", rows_per_split=rows_per_split)
    values = scanned.where(F.col("_prior").isNotNull()).select(
        elapsed_ms(F.col("_prior"), F.col("ts_ms")).alias("lateness_ms"))
    got = values.agg(
        F.percentile_approx("lateness_ms", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"),
        F.avg((F.col("lateness_ms") > F.lit(late_ms)).cast("double")).alias("late_share"))
    return _quantile_rows(got, qs, "lateness_ms", ["late_share"])

# ---------------------------------------------------------------- live job monitoring


def alert_latency(alerts: DataFrame, records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per alert type: time from the arrival of the named record at the topic to the alert's storage.

    ``alerts`` are those of the live job, with ``stored_at``. In a replay of
    old records the time since their arrival is part of the delay.
    """
    arrivals = records.select("seq", "broker_ts")
    latency = (F.unix_millis("stored_at") - F.unix_millis("broker_ts")).cast("double")
    qs = F.percentile_approx(latency, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    stats = alerts.select("seq", "alert_type", "stored_at").join(arrivals, "seq").groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.avg(latency).alias("mean_ms"), qs.alias("_q"),
        F.max(latency).alias("max_ms"))
    return stats.select("alert_type", "alerts", "mean_ms", F.col("_q")[0].alias("p50_ms"),
                        F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"), "max_ms")


def alert_store_growth(backfill: DataFrame, stream: DataFrame, stored: DataFrame) -> DataFrame:
    """Alerts that each job adds per day and rule, with the table's running size per rule.

    ``backfill`` and ``stream`` hold one row (day, alert_type) per added alert,
    by the day on which the named transaction arrived; ``stored`` is the table before.
    """
    added = (backfill.select("day", "alert_type", F.lit(1).alias("b"), F.lit(0).alias("s"))
             .unionByName(stream.select("day", "alert_type", F.lit(0).alias("b"), F.lit(1).alias("s")))
             .groupBy("day", "alert_type").agg(F.sum("b").alias("backfill_added"), F.sum("s").alias("stream_added")))
    before = stored.groupBy("alert_type").agg(F.count(F.lit(1)).alias("_before"))
    so_far = Window.partitionBy("alert_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col("backfill_added") + F.col("stream_added")).over(so_far)
    return added.withColumn("_total", total).join(before, "alert_type", "left").select(
        "day", "alert_type", "backfill_added", "stream_added",
        (F.col("_total") + F.coalesce("_before", F.lit(0))).alias("stored_total"))


def idle_partition_gaps(records: DataFrame, audit: DataFrame, silence_ms: int = 10_000,
                        rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Arrival gaps longer than ``silence_ms`` within a topic partition, with the watermark at both ends.

    The job's watermark is the maximum event time over all partitions, so a
    silent partition never holds it back: ``watermark_advance_ms`` shows how
    far windows kept closing and sequences kept releasing during the silence.
    """
    with_prev = previous_rows(records.select("kafka_partition", "seq", "broker_ts"), ["kafka_partition"], ["seq"],
                              ["seq", "broker_ts"], k=1, rows_per_split=rows_per_split)
    p = F.col("prev1")
    gap = F.unix_millis("broker_ts") - F.unix_millis(p["broker_ts"])
    gaps = with_prev.where(p.isNotNull() & (gap > F.lit(silence_ms))).select(
        "kafka_partition", p["seq"].alias("from_seq"), F.col("seq").alias("to_seq"),
        p["broker_ts"].alias("silent_from"), F.col("broker_ts").alias("silent_until"), gap.alias("silent_ms"))
    wm = audit.select("seq", "watermark_ms")
    start = wm.withColumnRenamed("seq", "from_seq").withColumnRenamed("watermark_ms", "watermark_at_start_ms")
    end = wm.withColumnRenamed("seq", "to_seq").withColumnRenamed("watermark_ms", "watermark_at_end_ms")
    out = gaps.join(start, "from_seq", "left").join(end, "to_seq", "left")
    return out.select("kafka_partition", "from_seq", "to_seq", "silent_from", "silent_until", "silent_ms",
                      "watermark_at_start_ms", "watermark_at_end_ms",
                      (F.col("watermark_at_end_ms") - F.col("watermark_at_start_ms")).alias("watermark_advance_ms"))

# ---------------------------------------------------------------- data quality


def out_and_back_positions(tx: DataFrame, speed_limit: float = SPEED_LIMIT_KMH, direct_ratio: float = 0.1,
                           rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Transactions whose position looks wrong: both travel legs around them alert, out and back.

    For three successive arrivals a, b, c of an account, b is reported when
    the legs a->b and b->c both break the speed limit (positive elapsed time)
    while a and c lie close together: the direct distance a->c is at most
    ``direct_ratio`` times the shorter of the two legs. Such pairs of alerts
    usually come from one bad position rather than from travel.
    One ordered scan with two predecessors per row; no joins.
    """
    rows = previous_rows(tx.select("seq", "transaction_id", "user_id", "ts_ms", "lat", "lon"), ["user_id"],
                         ["seq", "ts_ms"], ["seq", "transaction_id", "ts_ms", "lat", "lon"], k=2,
                         rows_per_split=rows_per_split)
    a, b = F.col("prev2"), F.col("prev1")
    km_out = haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])
    km_back = haversine_km(b["lat"], b["lon"], F.col("lat"), F.col("lon"))
    km_direct = haversine_km(a["lat"], a["lon"], F.col("lat"), F.col("lon"))
    h_out = elapsed_hours(b["ts_ms"], a["ts_ms"])
    h_back = elapsed_hours(F.col("ts_ms"), b["ts_ms"])
    measured = rows.where(a.isNotNull()).select(
        "user_id", b["seq"].alias("seq"), b["transaction_id"].alias("transaction_id"),
        a["seq"].alias("prev_seq"), F.col("seq").alias("next_seq"),
        km_out.alias("km_out"), km_back.alias("km_back"), km_direct.alias("km_direct"),
        speed_kmh(km_out, h_out).alias("speed_out"), speed_kmh(km_back, h_back).alias("speed_back"),
        (h_out > 0).alias("_out_timed"), (h_back > 0).alias("_back_timed"))

    def alerts(speed: str, timed: str):
        return F.col(timed) & ~F.isnan(speed) & (F.col(speed) > F.lit(speed_limit))

    stray = measured.where(alerts("speed_out", "_out_timed") & alerts("speed_back", "_back_timed")
                           & (F.col("km_direct") <= F.lit(direct_ratio) * F.least("km_out", "km_back")))
    return stray.drop("_out_timed", "_back_timed")

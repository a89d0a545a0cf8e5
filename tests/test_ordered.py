"""Ordered scans give the same rows however busy keys are split into ranges."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txwatch.operators.ordered import busy_ranges, max_before, previous_rows, with_splits

ROW = st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", " a"]),  # one key holds most rows
                st.integers(min_value=-5, max_value=40),                   # ts with ties and negatives
                st.integers(min_value=0, max_value=3))                     # amount


def _brute_previous(rows, k):
    by_key = {}
    for seq, (key, ts, amount) in enumerate(rows):
        by_key.setdefault(key, []).append((ts, seq, amount))
    out = {}
    for items in by_key.values():
        items.sort()
        for i, (ts, seq, amount) in enumerate(items):
            out[seq] = tuple(items[i - j][1] if i - j >= 0 else None for j in range(1, k + 1))
    return out


def _brute_max_before(rows, keyed):
    out, best = {}, {}
    for seq, (key, ts, _) in enumerate(rows):
        group = key if keyed else ""
        out[seq] = best.get(group)
        best[group] = ts if group not in best else max(best[group], ts)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=60), st.sampled_from([1, 2, 5, 1000]))
def test_previous_rows_match_brute_force(spark, rows, split):
    df = spark.createDataFrame([(seq, key, ts, amount) for seq, (key, ts, amount) in enumerate(rows)],
                               "seq BIGINT, user_id STRING, ts_ms BIGINT, amount BIGINT")
    got = previous_rows(df, ["user_id"], ["ts_ms", "seq"], ["seq"], k=2, rows_per_split=split).collect()
    want = _brute_previous(rows, 2)
    for r in got:
        pair = (r.prev1.seq if r.prev1 else None, r.prev2.seq if r.prev2 else None)
        assert pair == want[r.seq], (r.seq, pair, want[r.seq], split)
    assert len(got) == len(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=60), st.sampled_from([1, 3, 1000]), st.booleans())
def test_max_before_matches_brute_force(spark, rows, split, keyed):
    df = spark.createDataFrame([(seq, key, ts) for seq, (key, ts, _) in enumerate(rows)],
                               "seq BIGINT, user_id STRING, ts_ms BIGINT")
    keys = ["user_id"] if keyed else []
    got = {r.seq: r.m for r in max_before(df, keys, ["seq"], "ts_ms", "m", rows_per_split=split).collect()}
    assert got == _brute_max_before(rows, keyed)


def test_history_results_do_not_depend_on_splitting(spark, sf001):
    """Real history with whole-row copies and a busy account, split into tiny ranges."""
    import os

    from txwatch.operators.sequence import sequence_matches
    from txwatch.operators.travel import travel_legs
    from txwatch.plans.ingest import user_disorder_counts

    tx = spark.read.parquet(os.path.join(sf001, "tx_archive.parquet"))
    for build in (lambda n: travel_legs(tx, n), lambda n: sequence_matches(tx, rows_per_split=n),
                  lambda n: user_disorder_counts(tx, n)):
        whole, split = build(10_000_000), build(40)
        assert whole.count() == split.count()
        assert whole.exceptAll(split).count() == 0


def test_busy_accounts_are_cut_by_row_count(spark):
    """One in a hundred times is in seconds, and half of the rows fall into one of ninety days."""
    day, target = 86_400_000, 500
    rnd = random.Random(7)
    times = [1_790_000_000_000 + (rnd.randrange(day) if i % 2 else rnd.randrange(90 * day)) for i in range(20_000)]
    times = [t // 1000 if i % 100 == 0 else t for i, t in enumerate(times)]
    rows = [("busy", t) for t in times] + [("calm", t) for t in times[:target]]
    df = spark.createDataFrame(rows, "user_id string, ts_ms bigint")
    ranges = busy_ranges(df, ["user_id"], "ts_ms", target)
    split = with_splits(df, ["user_id"], "ts_ms", ranges).groupBy("user_id", "_split").agg(
        F.count("*").alias("n"), F.min("ts_ms").alias("low"), F.max("ts_ms").alias("high")).orderBy("_split").collect()
    busy = [r for r in split if r.user_id == "busy"]
    assert max(r.n for r in split) <= 2 * target and len(busy) >= 20_000 / target / 2
    assert all(a.high < b.low for a, b in zip(busy, busy[1:]))
    assert busy_ranges(df, ["user_id"], "ts_ms", 20_000) is None

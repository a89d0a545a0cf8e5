"""Approximate quantiles stay within the rank tolerance of the exact ones."""

import math
import os

from txwatch import jobs
from txwatch.plans.reports import quantiles


def _exact(values, p):
    values = sorted(values)
    need = math.ceil(p * len(values))
    return values[max(need, 1) - 1]


def _within(got, values, q):
    lo, hi = _exact(values, max(q - 0.001, 0)), _exact(values, min(q + 0.001, 1))
    exact = _exact(values, q)
    return lo <= got <= hi or abs(got - exact) <= 0.01 * abs(exact)


def test_amount_quantiles(spark, sf001):
    got = {r.q: r.amount for r in jobs.amount_quantiles(spark, sf001).collect()}
    values = [r.amount for r in spark.read.parquet(os.path.join(sf001, "tx_archive.parquet")).collect()
              if not math.isnan(r.amount)]
    assert set(got) == {0.01, 0.1, 0.5, 0.9, 0.99, 0.999}
    for q, v in got.items():
        assert _within(v, values, q), (q, v)


def test_lateness_quantiles(spark, sf001):
    rows = sorted((r.seq, r.ts_ms) for r in jobs.transaction_ingest(spark, sf001).collect())
    best, values = None, []
    for _, ts in rows:
        if best is not None:
            values.append(best - ts)
        best = ts if best is None else max(best, ts)
    got = jobs.lateness_quantiles(spark, sf001).collect()
    share = sum(v > 5000 for v in values) / len(values)
    for r in got:
        assert _within(r.lateness_ms, values, r.q), (r.q, r.lateness_ms)
        assert abs(r.late_share - share) < 1e-12


def test_quantiles_helper_small(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "x DOUBLE")
    got = {r.q: r.x for r in quantiles(df, "x", [0.5, 0.9], "x").collect()}
    assert got == {0.5: 50.0, 0.9: 90.0}


def test_leg_speed_quantiles(spark, sf001):
    from frames import duck
    from txwatch.plans.reference_sql import LEG_SPEED_VALUES

    values = [r[0] for r in duck(sf001).execute(LEG_SPEED_VALUES).fetchall()]
    got = {r.q: r.speed for r in jobs.leg_speed_quantiles(spark, sf001).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for q, v in got.items():
        assert _within(v, values, q), (q, v)

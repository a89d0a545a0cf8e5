"""Boundary cases of the three rules, each derived by hand from the rule definitions."""

import pytest
from pyspark.sql import functions as F

from rows import BASE_MS, tx_frame
from txwatch.operators.frequency import high_frequency_alerts
from txwatch.operators.sequence import sequence_matches, spend_sequence_alerts
from txwatch.operators.travel import impossible_travel_alerts

FREQUENCY = {
    "five_is_not_enough": ([0, 1000, 2000, 3000, 4000], []),
    "one_burst_two_alerts": ([0, 500, 1000, 1500, 2000, 2500], [(-5000, 6, 1), (0, 6, 1)]),
    "start_inclusive": ([0, 2000, 4000, 6000, 8000, 9999], [(0, 6, 1)]),
    "end_exclusive": ([0, 2000, 4000, 6000, 8000, 10000], []),
    "aligned_not_trailing": ([4000, 5400, 6800, 8200, 9600, 11000], []),
    "first_to_arrive": ([3000, 0, 500, 1000, 1500, 2000], [(-5000, 6, 1), (0, 6, 1)]),
    "burst_on_one_ms": ([0] * 8, [(-5000, 8, 1), (0, 8, 1)]),
}

TRAVEL = {
    "first_row": ([(0, 0, 0)], []),
    "plain": ([(0, 0, 0), (3600000, 0, 10)], [(2, "1111.95", "1.00", "1111.95")]),
    "compared_before_rounding": ([(0, 0, 0), (500377, 0, 1)], [(2, "111.19", "0.14", "800.00")]),
    "just_under": ([(0, 0, 0), (500378, 0, 1)], []),
    "tie_skipped_but_updates": ([(0, 0, 0), (0, 0, 10), (1000, 0, 10)], []),
    "arrival_order": ([(2000, 0, 0), (1000, 0, 10), (3000, 0, 0)], [(3, "1111.95", "0.00", "2001508.68")]),
    "date_line": ([(0, 0, 179.5), (3600000, 0, -179.5)], []),
    "antipodes_capped": ([(0, 8, 0), (3600000, -8, 180)], [(2, "20015.09", "1.00", "20015.09")]),
}

SEQUENCE = {
    "plain": ([(0, 10), (1000, 20), (2000, 1500)], [(3, "10.00", "20.00", "1500.00")]),
    "fifty_not_small": ([(0, 50), (1000, 20), (2000, 1500)], []),
    "thousand_not_large": ([(0, 10), (1000, 20), (2000, 1000)], []),
    "must_be_adjacent": ([(0, 10), (1000, 20), (1500, 100), (2000, 1500)], []),
    "last_two_small": ([(0, 5), (1000, 10), (2000, 20), (3000, 1500)], [(4, "10.00", "20.00", "1500.00")]),
    "inside_bound": ([(0, 10), (1000, 20), (59999, 1500)], [(3, "10.00", "20.00", "1500.00")]),
    "bound_exclusive": ([(0, 10), (1000, 20), (60000, 1500)], []),
    "event_time_order": ([(2000, 1500), (0, 10), (1000, 20)], [(1, "10.00", "20.00", "1500.00")]),
    "second_large_no_match": ([(0, 10), (1000, 20), (2000, 1500), (3000, 2000)], [(3, "10.00", "20.00", "1500.00")]),
    "ties_keep_arrival": ([(0, 0), (0, -5), (0, 1000.01)], [(3, "0.00", "-5.00", "1000.01")]),
}


def _freq_rows(user, times):
    return [{"user_id": user, "ts": t} for t in times]


@pytest.mark.parametrize("name", FREQUENCY)
def test_frequency(spark, name):
    times, want = FREQUENCY[name]
    got = high_frequency_alerts(tx_frame(spark, _freq_rows("u", times))).collect()
    got = sorted((int(r.window_start.timestamp() * 1000) - BASE_MS, int(r.message.split()[3]), r.seq) for r in got)
    assert got == sorted(want)
    for r in got:
        assert r[2] == 1


@pytest.mark.parametrize("name", TRAVEL)
def test_travel(spark, name):
    rows, want = TRAVEL[name]
    df = tx_frame(spark, [{"user_id": "u", "ts": t, "lat": la, "lon": lo} for t, la, lo in rows])
    got = impossible_travel_alerts(df).collect()
    parsed = []
    for r in got:
        words = r.message.replace("(", " ").replace(")", " ").split()
        parsed.append((r.seq, words[2], words[5], words[8]))
    assert sorted(parsed) == sorted(want)


@pytest.mark.parametrize("name", SEQUENCE)
def test_sequence(spark, name):
    rows, want = SEQUENCE[name]
    df = tx_frame(spark, [{"user_id": "u", "ts": t, "amount": a} for t, a in rows])
    got = spend_sequence_alerts(df).collect()
    parsed = []
    for r in got:
        inner = r.message.split("(")
        a, b = inner[1].split(")")[0].split(", ")
        c = inner[2].split(")")[0]
        parsed.append((r.seq, a, b, c))
    assert sorted(parsed) == sorted(want)


def test_sequence_matches_columns(spark):
    df = tx_frame(spark, [{"user_id": "u", "ts": t, "amount": a} for t, a in [(0, 10), (1000, 20), (2000, 1500)]])
    row = sequence_matches(df).collect()[0]
    assert (row.seq1, row.seq2, row.seq3, row.span_ms, row.transaction_id) == (1, 2, 3, 2000, "t3")


def test_nan_amount_is_neither_small_nor_large(spark):
    df = tx_frame(spark, [{"user_id": "u", "ts": t, "amount": a} for t, a in
                          [(0, float("nan")), (1, 10), (2, 20), (3, float("nan"))]])
    assert spend_sequence_alerts(df).count() == 0


def test_nan_position_never_alerts(spark):
    df = tx_frame(spark, [{"user_id": "u", "ts": 0}, {"user_id": "u", "ts": 1000, "lat": float("nan")}])
    assert impossible_travel_alerts(df).count() == 0


def test_window_ids_differ_within_a_burst(spark):
    alerts = high_frequency_alerts(tx_frame(spark, _freq_rows("u", [0] * 6)))
    assert alerts.select(F.countDistinct("alert_id")).first()[0] == 2

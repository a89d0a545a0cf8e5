"""Repeated passages against counted windows, where passages meet, vary and repeat in many ways."""

import random
from collections import Counter

import numpy as np
import pytest

from txwatch.llm import substrings


def _texts():
    rnd = random.Random(12)
    fresh = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (34, 35, 36, 60, 150)]
    variants = [p[:k] + ["changed"] + p[k + 1:] for p in passages[3:] for k in (10, 40, 55)]
    texts = []
    for _ in range(120):
        parts = [rnd.choice([fresh(rnd.randrange(40)), *passages, *variants]) for _ in range(rnd.randrange(5))]
        cut = rnd.randrange(20)
        texts.append(" ".join(sum(parts, [])[cut:]))
    alternating = "a b " * 30 + "c " + "a b " * 25
    common = " ".join(passages[3])
    return texts + [alternating, "one " * 35, "one " * 36, None, "", *[f"{i} {common} {i}" for i in range(40)], *[texts[5]] * 30,
                    *["short text"] * 30]


@pytest.mark.parametrize("spread", [2, 200])
def test_passages_that_meet_and_vary_match_counted_windows(spark, monkeypatch, spread):
    monkeypatch.setattr(substrings, "SPREAD", spread)
    rows = list(enumerate(_texts()))
    words = {i: (t or "").split() for i, t in rows}
    count = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, own in words.items():
        gone = {p for k in range(len(own) - 34) if count[tuple(own[k:k + 35])] > 1 for p in range(k, k + 35)}
        expected[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    got = substrings.without_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected and len(got) == len(rows)


def test_a_factor_ends_where_the_block_differs():
    words = np.arange(10, 110, dtype=np.uint64)
    places = np.array([40])
    block = substrings.surroundings(words, places, 0)
    assert substrings.factors(words, places, block).all()
    block[0, substrings.REACH - 5] = 7
    block[0, substrings.REACH + 20] = 7
    # Four words agree before the marker and twenty after it.
    assert np.flatnonzero(substrings.factors(words, places, block)[0]).tolist() == [19, 20]

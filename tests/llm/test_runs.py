"""Periodic runs against a search that tries every period, on made-up words."""

import hashlib
import random

from txwatch.llm import queries, runs


def by_trying_every_period(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place - start + period
            if place > start and length >= max(24, 3 * period):
                found.setdefault((start, start + length), period)
            place += place == start
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rnd):
    words = []
    for _ in range(rnd.randint(0, 6)):
        kind = rnd.choice(["free", "few", "periodic", "copied"])
        if kind == "free":
            words += [str(rnd.randrange(50)) for _ in range(rnd.randint(0, 30))]
        elif kind == "few":
            words += [rnd.choice("ab") for _ in range(rnd.randint(0, 60))]
        else:
            block = [rnd.choice("abc") for _ in range(rnd.randint(1, 12))]
            words += [block[i % len(block)] for i in range(rnd.randint(1, 60))]
            words += words[-40:] if kind == "copied" else []
    return [w.encode() for w in words]


def test_runs_match_a_search_over_all_periods():
    rnd = random.Random(1)
    for _ in range(400):
        texts = [made_up_text(rnd) for _ in range(rnd.randint(1, 5))]
        assert runs.runs_of(texts) == [by_trying_every_period(t) for t in texts]


def test_long_texts_with_many_repeats():
    assert runs.runs_of([[b"word"] * 200_000]) == [[(0, 200_000, 1)]]
    line = [str(i).encode() for i in range(20)]
    lines = [w for i in range(5_000) for w in (*line, f"row{i}".encode())]
    assert runs.runs_of([lines, lines]) == [[], []]


def test_texts_collapse_to_first_periods(spark):
    text = "start " + "x y z " * 10 + "end"
    rows = [(1, text, "own"), (1, text, "own"), (2, None, "own"), (3, "", "own"), (None, " \t", "own"), (4, "a b", "own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = runs.with_runs(docs).collect()
    assert [r.doc.runs for r in found] == ["own"] * 6
    assert {(r.doc.doc_id, r.out.collapsed) for r in found} == {(1, "start x y z end"), (2, ""), (3, ""), (None, ""), (4, "a b")}
    assert [tuple(x) for x in found[0].out.runs] == [(1, 30, 3)]
    assert runs.with_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_of_equals_is_the_first(spark):
    text = "a " * 24 + "- " + "b " * 24 + "- " + "c d " * 24
    row = queries.periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 0, 24, 1, 24_000)
    assert row[1][:6] == (2, 0, None, None, None, None)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,24,1\n25,24,1\n50,48,2\n").hexdigest()

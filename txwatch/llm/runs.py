"""Periodic runs in texts: stretches of words that repeat themselves at least three times in a row.

A run with the period q is a maximal pair: two equal passages q words apart
that neither the words before nor the words after them prolong. All such pairs
come from the intervals of the suffix order that share a beginning, taken from
the longest beginning to the shortest. Every interval lists its places in text
order, each with its class, the word to its left. When two intervals meet, a
place and its neighbour of another class make a maximal pair, and one whose
passages overlap enough is a whole run: nothing has to be extended or compared
again. Neighbours suffice, since no passage of a run recurs sooner than after
its smallest period.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from txwatch.llm.texts import map_texts

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: A run has at least this many words and holds its period at least this many times.
LEAST_WORDS, LEAST_TURNS = 24, 3
#: The equal passages of a run have at least this many words, two thirds of the shortest run.
PASSAGE = 16

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair of numbers."""
    both = first * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xD6E8FEB86659FD93)
    both ^= both >> np.uint64(29)
    return both * np.uint64(0xBF58476D1CE4E5B9)


def suffix_order(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``PASSAGE`` words recur in their text, suffixes with equal beginnings together.

    ``words`` numbers the words of all texts, with a number of its own after
    each text; ``owner`` is the text of each word. The second array says how
    many words a suffix shares with the one before it, 0 if under ``PASSAGE``.
    """
    total = len(words) - PASSAGE + 1
    if total < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sums, width = _mixed(words.astype(np.uint64), owner.astype(np.uint64)), 1
    while width < PASSAGE:
        sums, width = _mixed(sums[:-width], sums[width:]), 2 * width
    order = np.argsort(sums)
    ranked = sums[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])
    recurs = order[same[1:] | same[:-1]]
    if not len(recurs):
        return recurs, recurs

    # Suffixes are compared from places that recur to the ends of what they share, at most a passage further on.
    compared = np.zeros(len(words) + 1, np.int64)
    np.add.at(compared, recurs, 1)
    np.add.at(compared, np.minimum(recurs + PASSAGE + 1, len(words)), -1)
    compared = np.flatnonzero(np.cumsum(compared[:-1]))
    ahead = np.concatenate([words, np.zeros(PASSAGE, np.int64)]).astype(">u4")
    keys = np.lib.stride_tricks.sliding_window_view(ahead, PASSAGE)[compared]
    keys = np.ascontiguousarray(keys).view(f"S{4 * PASSAGE}").ravel()
    order = np.argsort(keys, kind="stable")
    places, keys = compared[order], keys[order]

    # The rank of a place is where the group of places with an equal beginning starts.
    slots = np.arange(len(places))
    split = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[places[1:]] != owner[places[:-1]])])
    ranks = np.zeros(len(words), np.int64)
    ranks[places] = np.maximum.accumulate(np.where(split, slots, 0))
    levels, width = [ranks], PASSAGE
    while True:
        group = levels[-1][places]
        several = np.flatnonzero((np.bincount(group, minlength=len(places)) > 1)[group])
        if not len(several):
            break
        ranks, own = levels[-1].copy(), places[several]
        key = ranks[own] * len(places) + ranks[own + width]
        by_key = np.argsort(key, kind="stable")
        own, key = own[by_key], key[by_key]
        places[several] = own
        ranks[own] = np.maximum.accumulate(np.where(np.concatenate([[True], key[1:] != key[:-1]]), several, 0))
        levels.append(ranks)
        width *= 2

    group = levels[0][places]
    places = places[(np.bincount(group, minlength=len(places)) > 1)[group]]
    left, right = places[:-1].copy(), places[1:].copy()
    shared = np.zeros(len(left), np.int64)
    while levels:
        ranks, width = levels.pop(), PASSAGE << len(levels)
        equal = ranks[left] == ranks[right]
        for part in (left, right, shared):
            part[equal] += width
    open_ = np.flatnonzero(shared)
    for _ in range(PASSAGE - 1):
        open_ = open_[words[left[open_]] == words[right[open_]]]
        for part in (left, right, shared):
            part[open_] += 1
    return places, np.concatenate([[0], shared])


def maximal_pairs(words: np.ndarray, owner: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) for every maximal pair whose passages overlap so much that it is a run."""
    places, shared = (a.tolist() for a in suffix_order(words, owner))
    before = np.concatenate([[-1], words[:-1]])
    pairs = []

    def meet(one: list[int], other: list[int], depth: int) -> list[int]:
        """Two intervals of places in text order as one; what they share ends after ``depth`` words."""
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for place in few:
            at = bisect(many, place)
            for near in many[max(at - 1, 0):at + 1]:
                period = abs(place - near)
                if ((LEAST_TURNS - 1) * period <= depth and period + depth >= LEAST_WORDS
                        and before[place] != before[near]):
                    start = min(place, near)
                    pairs.append((start, start + period + depth, period))
        for place in few:
            insort(many, place)
        return many

    stack: list[tuple[int, list[int]]] = []
    for i, place in enumerate(places):
        interval, depth = [place], shared[i + 1] if i + 1 < len(places) else 0
        while stack and stack[-1][0] > depth:
            level, earlier = stack.pop()
            interval = meet(earlier, interval, level)
        if not depth:
            continue
        if stack and stack[-1][0] == depth:
            interval = meet(stack.pop()[1], interval, depth)
        stack.append((depth, interval))
    return pairs


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, smallest period) of every run in each text, given as words; in order of start and period."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.array([len(t) + 1 for t in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    words = np.empty(bounds[-1], np.int64)
    for i, text in enumerate(texts):
        words[bounds[i]:bounds[i + 1] - 1] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
    words[bounds[1:] - 1] = len(numbers) + np.arange(len(texts))
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in maximal_pairs(words, np.repeat(np.arange(len(texts)), sizes)):
        smallest[start, end] = min(period, smallest.get((start, end), period))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in smallest.items():
        text = int(np.searchsorted(bounds, start, "right")) - 1
        found[text].append((start - int(bounds[text]), end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def with_runs(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` (or their columns ``carry``) as ``doc``, with ``out.runs`` and ``out.collapsed``.

    ``runs`` are the periodic runs of the text in words, numbered from 0;
    ``collapsed`` is the text with each run cut to its first period, words
    joined by one space. Null and empty texts have no runs and collapse to "".
    """
    def find(texts):
        words = [WORD.findall(t or b"") for t in texts]
        runs = runs_of(words)
        return {"runs": runs, "collapsed": [b" ".join(collapsed(w, r)).decode() for w, r in zip(words, runs)]}

    return map_texts(docs, find, f"runs {RUNS}, collapsed string", carry=carry)

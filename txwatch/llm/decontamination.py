"""Benchmark passages in documents, found by a prefix-filtered join on rare words.

A passage is a window of ``window`` consecutive words of a benchmark item (the
whole item where it is shorter). Every occurrence of a window holds its rarest
word, so only that word is looked up; the word's place in the window then
fixes where the occurrence would start and end, and the words there are
compared one by one, rarest first.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, functions as F

from txwatch.llm.texts import map_texts

#: Bytes of benchmark text whose windows are searched for at once; more text is searched in more blocks.
BLOCK_BYTES = 16 << 20

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Maps A-Z to lower case and every other ASCII sign than a letter or digit to a space.
_TO_WORDS = bytes(b if b >= 128 else ord(chr(b).lower()) if bytes([b]).lower() in [bytes([k]) for k in _KEPT] else 32
                  for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII signs."""
    return (text or b"").translate(_TO_WORDS).split()


class WindowIndex:
    """The distinct windows of some benchmark items, by their rarest word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.numbers.setdefault(w, len(self.numbers)) for w in words]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i:i + window]), set()).add(item)
        self.windows, self.items = list(owners), [sorted(x) for x in owners.values()]
        self.length = np.array([len(w) for w in self.windows], np.int64)

    def rank(self, counts: np.ndarray) -> "WindowIndex":
        """Order each window's words by how rare they are in the documents."""
        count, width = len(self.windows), int(self.length.max(initial=1))
        self.place = np.zeros((count, width), np.int64)
        self.word = np.full((count, width), -1, np.int64)
        for i, ids in enumerate(self.windows):
            order = sorted(range(len(ids)), key=lambda p: (counts[ids[p]], ids[p], p))
            self.place[i, :len(ids)] = order
            self.word[i, :len(ids)] = [ids[p] for p in order]
        self.by_word = np.argsort(self.word[:, 0], kind="stable")
        firsts = self.word[self.by_word, 0]
        self.begin = np.searchsorted(firsts, np.arange(len(self.numbers)), "left")
        self.end = np.searchsorted(firsts, np.arange(len(self.numbers)), "right")
        return self

    def numbered(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, -1 for other words and after each text; and each text's word count."""
        words, counts = [], []
        for text in texts:
            own = words_of(text)
            counts.append(len(own))
            words += own
            words.append(b"")
        return np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words)), np.array(counts, np.int64)

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, window) of every occurrence in the numbered words."""
        at = np.flatnonzero(ids >= 0)
        at = at[self.end[ids[at]] > self.begin[ids[at]]]
        starts, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for part in np.array_split(at, len(at) // 20_000 + 1):
            many = self.end[ids[part]] - self.begin[ids[part]]
            row = np.repeat(self.begin[ids[part]] - np.cumsum(many) + many, many) + np.arange(many.sum())
            which = self.by_word[row]
            start = np.repeat(part, many) - self.place[which, 0]
            fits = (start >= 0) & (start + self.length[which] <= len(ids))
            start, which = start[fits], which[fits]
            for k in range(1, self.word.shape[1]):
                same = (self.word[which, k] < 0) | (ids[start + self.place[which, k]] == self.word[which, k])
                start, which = start[same], which[same]
            starts.append(start)
            found.append(which)
        return np.concatenate(starts), np.concatenate(found)

    def search(self, texts: list[bytes | None]) -> dict[str, list]:
        ids, counts = self.numbered(texts)
        begins = np.cumsum(counts + 1) - counts - 1
        start, which = self.occurrences(ids)
        cover = np.zeros(len(ids) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + self.length[which], -1)
        hit = np.flatnonzero(np.cumsum(cover) > 0)
        hits: list[list[int]] = [[] for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        for doc, place in zip(np.searchsorted(begins, hit, "right") - 1, hit):
            hits[doc].append(int(place - begins[doc]))
        for doc, w in set(zip((np.searchsorted(begins, start, "right") - 1).tolist(), which.tolist())):
            items[doc].update(self.items[w])
        return {"n_words": counts.tolist(), "hits": hits, "items": [sorted(x) for x in items]}


def _word_counts(docs: DataFrame, index: WindowIndex) -> np.ndarray:
    """How often each word of the index stands in all documents."""
    def count(texts):
        ids, _ = index.numbered(texts)
        seen = np.bincount(ids[ids >= 0], minlength=len(index.numbers))
        some = np.flatnonzero(seen)
        tally = [list(zip(some.tolist(), seen[some].tolist()))]
        return {"tally": tally + [[]] * (len(texts) - 1)}

    rows = (map_texts(docs.select("text"), count, "tally array<struct<word: int, n: bigint>>")
            .select(F.explode("out.tally").alias("t")).groupBy("t.word").agg(F.sum("t.n")).collect())
    counts = np.zeros(max(len(index.numbers), 1), np.int64)
    for word, n in rows:
        counts[word] = n
    return counts


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows of ``docs`` as the struct ``doc``, with ``n_words``, ``hits`` and ``items``.

    ``hits`` lists the places of the words inside any occurrence of a
    benchmark window, ``items`` the sorted ids (as strings) of the items that
    own one. The benchmark (item_id, text) is the query set: it is fetched in
    blocks of bounded size, each searched for in all documents. Null texts
    have no words; items without words match nothing; a null item_id reads
    as the empty string.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text",
                        F.lit(0).alias("n_words"), F.array().cast("array<int>").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = WindowIndex([(r.item, words_of((r.text or "").encode())) for r in rows], window)
        index.rank(_word_counts(docs, index))
        found = map_texts(found, index.search, "n_words int, hits array<int>, items array<string>").select(
            "doc.doc", "doc.text", "out.n_words", F.array_union("doc.hits", "out.hits").alias("hits"),
            F.array_sort(F.array_union("doc.items", "out.items")).alias("items"))
    return found.drop("text")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark window."""
    return find_benchmark_passages(docs, benchmark, window).where("size(hits) = 0").select("doc.*")

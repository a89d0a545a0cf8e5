"""Removal of passages that stand anywhere else in the corpus, by parsing documents relative to reference blocks.

Markers are passages of ``BLOCK`` words at places that their own content
chooses, so equal windows hold equal markers. Of each marker that stands in
several places, one place is the reference: the words around it make a block
that is indexed by the marker. Every document is parsed against all blocks that
its markers lead to: from each marker a factor grows, word by word, as far as
the block agrees. Windows inside a factor are duplicates, and so are those of
the block that they match. Windows across a factor's border differ from the
block but may stand in a third place; only these are counted by a hash of all
their words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from txwatch.llm.texts import WordNumbers, checkpointed, map_texts

WINDOW, BLOCK = 35, 12
#: Words of a window beside its marker, and so the words of a reference block on each side of the marker.
REACH = WINDOW - BLOCK
#: A key with over this part of all rows is crowded, so there are at most as many of them; each is spread over SPREAD tasks.
CROWDED, SPREAD = 1000, 200
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as many as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            up, down = (np.full(2 * count, base, np.uint64) for base in (_BASE, _INVERSE))
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        return self.up[:count], self.down[:count]


def run_hashes(words: np.ndarray, width: int, powers: Powers) -> np.ndarray:
    """Signed 64-bit hashes of all runs of ``width`` words, which depend on the words alone."""
    if len(words) < width:
        return np.empty(0, np.int64)
    up, down = powers(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
    mixed = (sums[width:] - sums[:-width]) * down[:len(words) - width + 1]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def sliding(values: np.ndarray, width: int, choose=np.minimum) -> np.ndarray:
    """The least (or greatest) of every ``width`` neighbours."""
    reach, total = 1, len(values) - width + 1
    while reach * 2 <= width:
        values, reach = choose(values[:-reach], values[reach:]), reach * 2
    return choose(values[:total], values[width - reach:width - reach + total])


def markers(words: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's markers and their hashes: every window's least passage is one."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    passages, span = run_hashes(words, BLOCK, powers), REACH + 1
    edge = np.full(span - 1, np.iinfo(np.int64).min)
    chosen = sliding(np.concatenate([edge, sliding(passages, span), edge]), span, np.maximum) == passages
    places = np.flatnonzero(chosen)
    return places, passages[places]


def surroundings(words: np.ndarray, places: np.ndarray, beyond: int) -> np.ndarray:
    """The words before and after each marker, one row for each; ``beyond`` stands for places outside the text."""
    edge = np.full(REACH, beyond, np.uint32)
    padded = np.concatenate([edge, words.astype(np.uint32), edge])
    return padded[places[:, None] + np.r_[:REACH, REACH + BLOCK:BLOCK + 2 * REACH]]


def factors(words: np.ndarray, places: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Which of the ``REACH`` + 1 windows around each marker, by their start, lie in its factor."""
    same = surroundings(words, places, 1) == blocks
    before = np.logical_and.accumulate(same[:, REACH - 1::-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate(same[:, REACH:], axis=1).sum(axis=1)
    start = np.arange(REACH + 1)
    return (start >= REACH - before[:, None]) & (start <= after[:, None])


def borders(words: np.ndarray, places: np.ndarray, inside: np.ndarray, powers: Powers) -> np.ndarray:
    """Starts of windows whose own marker is indexed, but that reach over the border of its factor.

    Only a window's own marker decides, so equal windows are either all or none among these.
    """
    passages = run_hashes(words, BLOCK, powers)
    least = sliding(passages, REACH + 1)
    row, start = np.nonzero(inside)
    start = places[row] - REACH + start
    own = start[least[start] == passages[places[row]]]
    open_ = np.isin(least, passages[places])
    open_[own] = False
    return np.flatnonzero(open_)


def covered(windows: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` words lie in one of the windows, given as place of a marker and bits of starts before it."""
    bits = windows[:, None] >> np.arange(REACH + 1) & 1
    row, start = np.nonzero(bits)
    starts = np.unique((windows >> (REACH + 1))[row] - REACH + start)
    edges = np.zeros(count + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return np.cumsum(edges[:-1]) > 0


def _text_key(text: Column) -> list[Column]:
    """Two numbers that tell texts apart: a 64-bit and another 32-bit hash."""
    return [F.xxhash64(text).alias("a"), F.hash(text).alias("b")]


def _spread_join(many: DataFrame, few: DataFrame, keys: list[str], counts: DataFrame) -> DataFrame:
    """Joins rows of ``many`` with the one row of their key in ``few``; no task gets all rows of a crowded key.

    ``counts`` holds the number ``n`` of rows of each value of the first key.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    crowded = [r[0] for r in counts.where(F.col("n") * CROWDED > total).where(F.col("n") > SPREAD).select(keys[0]).collect()]
    hot = F.col(keys[0]).isin(crowded)
    dealt = many.withColumn("task", F.when(hot, F.pmod(F.xxhash64(*many.columns), F.lit(SPREAD)).cast("int")).otherwise(0))
    copies = few.withColumn("task", F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(copies, [*keys, "task"]).drop("task")


def _window(place: Column, bits: Column) -> Column:
    return (F.shiftleft(place.cast("bigint"), REACH + 1) + bits).alias("window")


def _repeated_windows(indexed: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, windows): each text's windows that stand in more than one place of the distinct texts."""
    marks = indexed.select("a", "b", F.explode(F.arrays_zip("places", "hashes")).alias("m")).select(
        "a", "b", "m.places", "m.hashes").toDF("a", "b", "place", "hash").withColumn("at", F.xxhash64("a", "b", "place"))
    shared = checkpointed(marks.groupBy("hash").agg(F.count("*").alias("n"), F.min("at").alias("at")).where("n > 1"))
    references = marks.join(shared.select("at", "hash"), ["at", "hash"])

    def cut(parts, found):
        numbers = WordNumbers()
        return {"blocks": [[row.tobytes() for row in surroundings(numbers.of(t.split()), f.field("place").to_numpy(), 0)]
                           for t, f in zip(parts, found)]}

    listed = references.groupBy("a", "b").agg(F.collect_list(F.struct("place", "hash", "at")).alias("found"))
    blocks = map_texts(texts.select("a", "b", "text").join(listed, ["a", "b"]), cut, "blocks array<binary>", also="found",
                       carry=["found"]).select(F.explode(F.arrays_zip("doc.found", "out.blocks")).alias("m")).select(
        "m.found.hash", F.col("m.found.at").alias("reference"), F.col("m.blocks").alias("block"))

    def parse(parts, found):
        numbers, powers = WordNumbers(), Powers()
        out = {name: [] for name in ("places", "bits", "references", "starts", "hashes")}
        for text, some in zip(parts, found):
            words, places = numbers.of(text.split()), some.field("place").to_numpy()
            inside = factors(words, places, np.frombuffer(b"".join(some.field("block").to_pylist()), np.uint32).reshape(
                len(places), -1))
            starts = borders(words, places, inside, powers)
            elsewhere = inside.any(axis=1) & (some.field("at").to_numpy() != some.field("reference").to_numpy())
            out["places"].append(places[elsewhere])
            out["bits"].append(inside[elsewhere] @ (1 << np.arange(REACH + 1)))
            out["references"].append(some.field("reference").to_numpy()[elsewhere])
            out["starts"].append(starts)
            out["hashes"].append(run_hashes(words, WINDOW, powers)[starts])
        return out

    led = _spread_join(marks, blocks, ["hash"], shared).groupBy("a", "b").agg(
        F.collect_list(F.struct("place", "at", "reference", "block")).alias("found"))
    parsed = checkpointed(map_texts(
        texts.select("a", "b", "text").join(led, ["a", "b"]), parse, "places array<int>, bits array<int>, "
        "references array<bigint>, starts array<int>, hashes array<bigint>", also="found", carry=["a", "b"]).select(
        "doc.a", "doc.b", "out.*"))

    inside = parsed.select("a", "b", F.inline(F.arrays_zip("places", "bits", "references")))
    matched = inside.groupBy(F.col("references").alias("at")).agg(F.bit_or("bits").alias("bits")).join(references, "at")
    across = parsed.select("a", "b", F.inline(F.arrays_zip("starts", "hashes"))).withColumnRenamed("hashes", "hash")
    again = checkpointed(across.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"))
    windows = inside.select("a", "b", _window(F.col("places"), F.col("bits"))).union(
        matched.select("a", "b", _window(F.col("place"), F.col("bits")))).union(
        _spread_join(across, again.select("hash"), ["hash"], again).select("a", "b", _window(F.col("starts") + REACH, F.lit(1))))
    return windows.groupBy("a", "b").agg(F.collect_list("window").alias("windows"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each document without words of repeated windows.

    A window is ``WINDOW`` words in a row; it is repeated if the same words in
    a row also start anywhere else, in the same document too. Equal texts are
    parsed once; all their windows are repeated. Null texts have no words;
    rows with null or repeated ids each get a row.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = rows.select("doc_id", *_text_key(F.col("text")), "text")

    def mark(parts):
        numbers, powers = WordNumbers(), Powers()
        found = [markers(numbers.of(t.split()), powers) for t in parts]
        return {"places": [p for p, _ in found], "hashes": [h for _, h in found]}

    indexed = checkpointed(map_texts(keyed, mark, "places array<int>, hashes array<bigint>", carry=["a", "b"]).groupBy(
        "doc.a", "doc.b").agg(F.count("*").alias("n"), F.first("out").alias("out")).select("a", "b", "n", "out.*"))
    texts = keyed.groupBy("a", "b").agg(F.first("text").alias("text"), F.first("doc_id").alias("doc_id"), F.count("*").alias("n"))

    def keep(parts, windows):
        out = {"n_words": [], "n_removed": [], "kept": []}
        for text, own in zip(parts, windows):
            words = text.split()
            kept = [w for w, gone in zip(words, covered(own, len(words)).tolist()) if not gone] if len(own) else words
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["kept"].append(b" ".join(kept).decode())
        return out

    def keep_short(parts):
        words = [t.split() for t in parts]
        return {"n_words": [len(w) for w in words], "n_removed": [len(w) if len(w) >= WINDOW else 0 for w in words],
                "kept": [b" ".join(w).decode() if len(w) < WINDOW else "" for w in words]}

    fields = "n_words bigint, n_removed bigint, kept string"
    single = texts.where("n = 1").join(_repeated_windows(indexed, texts), ["a", "b"], "left").select(
        "doc_id", "text", F.coalesce("windows", F.array().cast("array<bigint>")).alias("windows"))
    # All columns of ``texts``, as above, so that both parts read one shuffle.
    copied = map_texts(texts.where("n > 1"), keep_short, fields, carry=["a", "b"]).select("doc.a", "doc.b", "out.*")
    return map_texts(single, keep, fields, also="windows", carry=["doc_id"]).select("doc.doc_id", "out.*").union(
        _spread_join(keyed.select("doc_id", "a", "b"), copied, ["a", "b"], indexed.select("a", "n")).select(
            "doc_id", "n_words", "n_removed", "kept"))

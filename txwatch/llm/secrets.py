"""Secret scan: long tokens judged by a random forest on their form and surroundings.

A wide pattern finds candidates, most of which are harmless. The forest looks
at a candidate's length, how usual its character transitions are, how much of
it common words cover, whether it is part of a path, and what stands before
and after it. It learns from labelled findings; which letters and words are
usual is counted over all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from txwatch.llm.texts import map_texts, slices

CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=.\-]{16,}")
_WORD = re.compile(rb"[a-z]{3,}")
_NEAR = re.compile(rb"[A-Za-z_]+")
#: Words beside a value that tell what it is.
NAMING = {b"token", b"key", b"secret", b"password", b"passwd", b"pwd", b"auth", b"bearer", b"credential", b"api", b"apikey"}
#: Labelled findings that training uses at most, per class.
MAX_FINDINGS = 2000
#: Common words stand in at least this share of documents, and in two.
COMMON_SHARE = 0.001
_DIGIT = re.compile(rb"[0-9]")
#: Words that a task counts before it hands its counts on.
_MOST_COUNTED = 200_000

FINDING = "array<struct<start: int, end: int, found: string, before: string, after: string>>"


def candidates(text: bytes) -> list[tuple[int, int, bytes, bytes, bytes]]:
    """(start, end, found, before, after) of each candidate, in bytes, with 24 bytes on either side."""
    return [(m.start(), m.end(), m.group(), text[max(0, m.start() - 24):m.start()], text[m.end():m.end() + 24])
            for m in CANDIDATE.finditer(text)]


def _kind(byte: int) -> int:
    return 0 if 48 <= byte <= 57 else 1 if 97 <= byte <= 122 else 2 if 65 <= byte <= 90 else 3


@dataclass
class Language:
    """Letter pairs (logarithms of their shares) and common words of ordinary text."""

    pairs: dict[bytes, float]
    words: set[bytes]

    def features(self, found: bytes, before: bytes, after: bytes) -> list[float]:
        low, kinds = found.lower(), [_kind(b) for b in found]
        usual = [self.pairs.get(low[i:i + 2], -12.0) for i in range(len(low) - 1)]
        covered = sum(len(w) for w in _WORD.findall(low) if w in self.words)
        near = _NEAR.findall(before.lower())[-2:]
        return [len(found), sum(usual) / max(len(usual), 1), covered / len(found),
                sum(a != b for a, b in zip(kinds, kinds[1:])) / len(found), kinds.count(0) / len(found),
                len(set(low)), found.count(b"/") + found.count(b"."), float(any(n in NAMING for n in near)),
                float(before.rstrip()[-1:] in (b"=", b":", b'"', b"'")), float(after[:1] in (b'"', b"'"))]


class Forest:
    """Decision trees on random rows and features; each leaf holds the share of secrets."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 6, seed: int = 0):
        self.random = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees):
            rows = self.random.integers(0, len(x), len(x))
            self.trees.append(self.grow(x[rows], y[rows], depth))

    def grow(self, x: np.ndarray, y: np.ndarray, depth: int):
        share = float((y.sum() + 0.5) / (len(y) + 1))
        if not depth or len(y) < 4 or y.min() == y.max():
            return share
        best = None
        for f in self.random.choice(x.shape[1], 4, replace=False):
            for cut in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 12))):
                low = x[:, f] <= cut
                if low.any() and not low.all():
                    impure = sum(s.sum() * y[s].mean() * (1 - y[s].mean()) for s in (low, ~low))
                    if best is None or impure < best[0]:
                        best = (impure, int(f), float(cut), low)
        if best is None:
            return share
        _, f, cut, low = best
        return f, cut, self.grow(x[low], y[low], depth - 1), self.grow(x[~low], y[~low], depth - 1)

    def chances(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))

        def walk(node, rows):
            if isinstance(node, float):
                out[rows] += node
            elif len(rows):
                low = x[rows, node[0]] <= node[1]
                walk(node[2], rows[low])
                walk(node[3], rows[~low])

        for tree in self.trees:
            walk(tree, np.arange(len(x)))
        return out / max(len(self.trees), 1)


@dataclass
class SecretModel:
    language: Language
    forest: Forest

    def chances(self, found: list[tuple[bytes, bytes, bytes]]) -> np.ndarray:
        return self.forest.chances(np.array([self.language.features(*f) for f in found])) if found else np.empty(0)


def language_of(docs: DataFrame) -> Language:
    """Letter pairs and common words of all texts; long tokens with digits, which may be secrets, are left out."""
    def count(batches):
        pairs, words = np.zeros(1 << 16, np.int64), Counter()

        def counted(keys, n):
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(n, pa.int64())], ["key", "n"])

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
            for part in slices(batch, sizes):
                for text in part.column(0).cast(pa.binary()).to_pylist():
                    low = CANDIDATE.sub(lambda m: b" " if _DIGIT.search(m.group()) else m.group(), text or b"").lower()
                    words.update(set(_WORD.findall(low)))
                    signs = np.frombuffer(low, np.uint8)
                    for i in range(0, len(signs) - 1, 1 << 20):
                        own = signs[i:i + (1 << 20) + 1].astype(np.int64)
                        pairs += np.bincount(own[:-1] * 256 + own[1:], minlength=1 << 16)
                if len(words) > _MOST_COUNTED:
                    yield counted(list(words), list(words.values()))
                    words.clear()
        yield counted(list(words), list(words.values()))
        seen = np.flatnonzero(pairs)
        yield counted([int(p).to_bytes(2, "big") for p in seen], pairs[seen])

    least = max(2, COMMON_SHARE * docs.count())
    rows = docs.select("text").mapInArrow(count, "key binary, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where(
        (F.octet_length("key") == 2) | (F.col("n") >= least)).collect()
    pairs = {bytes(r.key): r.n for r in rows if len(r.key) == 2}
    total = sum(pairs.values()) + 1
    return Language({k: float(np.log(n / total)) for k, n in pairs.items()}, {bytes(r.key) for r in rows if len(r.key) > 2})


def _language_of_findings(rows: list[tuple[bytes, bytes, bytes, int]]) -> Language:
    plain = [part for found, before, after, secret in rows for part in (before, after, b"" if secret else found)]
    pairs = Counter(p.lower()[i:i + 2] for p in plain for i in range(len(p) - 1))
    total = sum(pairs.values()) + 1
    words = Counter(w for p in plain for w in _WORD.findall(p.lower()))
    return Language({k: float(np.log(n / total)) for k, n in pairs.items()}, {w for w, n in words.items() if n > 1})


def train(findings: list[tuple[str, str, str, int]], seed: int = 0, language: Language | None = None) -> SecretModel:
    """A model from labelled findings (found, before, after, secret); without ``language``, they also give that."""
    rows = [(*(x.encode() for x in f[:3]), int(f[3])) for f in findings]
    language = language or _language_of_findings(rows)
    x = np.array([language.features(*r[:3]) for r in rows])
    return SecretModel(language, Forest(x, np.array([r[3] for r in rows]), seed=seed, trees=25 if rows else 0))


def train_on(findings: DataFrame, most: int = MAX_FINDINGS, docs: DataFrame | None = None) -> SecretModel:
    """A model from a table (found, before, after, secret), and the language of all ``docs``.

    Copies of a finding count once, whatever is around them. At most ``most``
    different findings per class are used, those that hash lowest.
    """
    known = findings.where("found is not null and secret in (0, 1)").select(
        "found", F.coalesce("before", F.lit("")).alias("before"), F.coalesce("after", F.lit("")).alias("after"), "secret")
    around = F.struct(F.xxhash64("found", "before", "after").alias("hash"), "before", "after")
    different = known.groupBy("found", "secret").agg(F.min(around).alias("around")).select(
        "found", "around.before", "around.after", "secret")
    parts = [different.where(F.col("secret") == c).orderBy(F.xxhash64("found"), "found").limit(most) for c in (0, 1)]
    return train([tuple(r) for r in parts[0].union(parts[1]).collect()], language=language_of(docs) if docs is not None else None)


def all_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, found, before, after): every candidate of every text, with places in bytes."""
    def find(texts):
        return {"found": [[(s, e, *(x.decode("utf-8", "ignore") for x in rest)) for s, e, *rest in candidates(t or b"")]
                          for t in texts]}

    return map_texts(docs.select("doc_id", "text"), find, f"found {FINDING}", carry=["doc_id"]).select(
        "doc.doc_id", F.explode("out.found").alias("f")).select("doc_id", "f.*")


def scan(docs: DataFrame, model: SecretModel, least: float = 0.5) -> DataFrame:
    """(doc_id, n_candidates, secrets) for each row; ``secrets`` are the candidates scored at ``least`` or more.

    Places are in bytes of the UTF-8 text. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts):
        found = [candidates(t or b"") for t in texts]
        chance = iter(shared.value.chances([f[2:] for own in found for f in own]).tolist())
        kept = [[(s, e, x.decode(), p) for s, e, x, *_ in own for p in [next(chance)] if p >= least] for own in found]
        return {"n_candidates": [len(own) for own in found], "secrets": kept}

    kind = "array<struct<start: int, end: int, found: string, score: double>>"
    return map_texts(docs.select("doc_id", "text"), judge, f"n_candidates int, secrets {kind}",
                     carry=["doc_id"]).select("doc.doc_id", "out.*")

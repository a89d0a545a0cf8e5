"""Toxicity of documents by a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. Each word's input joins what its whole
form and its character runs say about labelled texts: how much likelier toxic
texts are to hold them. All overlapping windows of a text are scored; a
logistic layer turns its strongest windows into the document's score. The
network is trained with numpy on the driver, from a bounded sample of labels.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass, field
from math import log, sqrt

import numpy as np
from pyspark.sql import DataFrame, functions as F

from txwatch.llm.texts import map_texts

WINDOW, STRIDE, HIDDEN = 32, 16, 8
#: Labelled documents of each class that training uses at most, chosen by a hash of their ids.
MAX_TOXIC, MAX_CLEAN = 400, 1200
#: Words whose inputs a task remembers.
MAX_WORDS = 60_000

_SIGNS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "\u00a1\u00ab\u00bb\u00bf\u2013\u2014\u2026"


def plain(word: str) -> str:
    return word.strip(_SIGNS).lower()


def beginnings(word: str) -> list[str]:
    """A word's character runs from its start, of three to eight signs."""
    return [word[:n] for n in range(3, min(len(word), 8) + 1)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Evidence:
    """How many clean and toxic training texts hold each word and each beginning of words."""

    clean: int = 0
    toxic: int = 0
    words: dict[str, list[int]] = field(default_factory=dict)
    starts: dict[str, list[int]] = field(default_factory=dict)
    odds: dict[tuple[int, int], float] = field(default_factory=dict)

    def add(self, words: set[str], label: int) -> None:
        self.toxic, self.clean = self.toxic + label, self.clean + 1 - label
        for table, keys in ((self.words, words), (self.starts, {b for w in words for b in beginnings(w)})):
            for key in keys:
                table.setdefault(key, [0, 0])[label] += 1

    def prune(self, least: int = 3) -> None:
        self.words, self.starts = ({k: v for k, v in t.items() if sum(v) >= least} for t in (self.words, self.starts))

    def weight(self, seen: list[int], own: int | None = None) -> float:
        """Log-odds in standard errors; ``own`` is the label of a text whose share is left out."""
        key = (seen[0] - (own == 0), seen[1] - (own == 1))
        if key not in self.odds:
            a, b = key[1] + 0.5, key[0] + 0.5
            self.odds[key] = (log(a / (self.toxic + 1)) - log(b / (self.clean + 1))) / sqrt(1 / a + 1 / b) / 4
        return self.odds[key]

    def inputs(self, word: str, own: int) -> tuple[float, ...]:
        """The network's input for a word of a training text with the label ``own``."""
        base = plain(word)
        seen, marks = self.words.get(base), []
        for start in beginnings(base):
            if start not in self.starts:
                break
            marks.append(self.weight(self.starts[start], own))
        return (self.weight(seen, own) if seen else 0.0, max(marks, default=0.0), sum(marks) / max(len(marks), 1),
                float(word.isupper()), min(len(base), 20) / 20)

    def weights(self) -> "Weights":
        starts = {}
        for start in self.starts:
            marks = [self.weight(self.starts[b]) for b in beginnings(start)]
            starts[start] = (max(marks), sum(marks) / len(marks))
        return Weights({word: self.weight(seen) for word, seen in self.words.items()}, starts)


@dataclass
class Weights:
    """What remains of the evidence for scoring: each word's weight, and what each beginning adds up to."""

    words: dict[str, float]
    starts: dict[str, tuple[float, float]]

    def inputs(self, word: str) -> tuple[float, ...]:
        """The network's input for a word: evidence of the word and of its characters, and its looks."""
        base = plain(word)
        most = mean = 0.0
        for n in range(min(len(base), 8), 2, -1):
            if base[:n] in self.starts:
                most, mean = self.starts[base[:n]]
                break
        return self.words.get(base, 0.0), most, mean, float(word.isupper()), min(len(base), 20) / 20


INPUTS = 5


class Network:
    """Two gated recurrent layers, one per direction, and attention over their states."""

    def __init__(self, seed: int = 0):
        random, h = np.random.default_rng(seed), HIDDEN
        shape = {"in0": (INPUTS, 3 * h), "in1": (INPUTS, 3 * h), "re0": (h, 3 * h), "re1": (h, 3 * h),
                 "b0": (3 * h,), "b1": (3 * h,), "look": (2 * h,), "out": (2 * h,), "bias": (1,)}
        self.p = {k: (random.normal(0, 0.4 if k[0] in "irlo" else 0, s)).astype(np.float32) for k, s in shape.items()}

    def run(self, x: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        """States (time, window, hidden) for projected inputs (time, window, 3 x hidden)."""
        h, recur = HIDDEN, self.p[f"re{side}"]
        state = np.zeros((x.shape[1], h), np.float32)
        out = np.empty((*x.shape[:2], h), np.float32)
        for t in range(x.shape[0]) if side == 0 else range(x.shape[0] - 1, -1, -1):
            back = state @ recur
            gates = 1 / (1 + np.exp(-(x[t, :, :2 * h] + back[:, :2 * h])))
            new = 2 / (1 + np.exp(-2 * (x[t, :, 2 * h:] + gates[:, :h] * back[:, 2 * h:]))) - 1
            if keep is not None:
                keep.append((t, state, gates, new, back))
            state = new + gates[:, h:] * (state - new)
            out[t] = state
        return out

    def pool(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each window's logit, attention and attended state; ``there`` marks its real words."""
        focus = np.where(there, np.tanh(states) @ self.p["look"], -1e9)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        held = np.einsum("tb,tbh->bh", focus, states)
        return held @ self.p["out"] + self.p["bias"], focus, held

    def project(self, inputs: np.ndarray) -> list[np.ndarray]:
        return [inputs @ self.p[f"in{s}"] + self.p[f"b{s}"] for s in (0, 1)]

    def logits(self, projected: list[np.ndarray], index: np.ndarray) -> np.ndarray:
        """Logits of windows given as rows of word numbers (-1: no word) into projected inputs."""
        out = [np.empty(0, np.float32)]
        for i in range(0, len(index), 2048):
            part = index[i:i + 2048].T
            states = np.concatenate([self.run(projected[s][part], s) for s in (0, 1)], axis=2)
            out.append(self.pool(states, part >= 0)[0])
        return np.concatenate(out)

    def gradients(self, x: np.ndarray, there: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict:
        """Gradients of the weighted log loss for inputs (time, window, INPUTS)."""
        h, kept, g = HIDDEN, ([], []), {}
        states = np.concatenate([self.run(x @ self.p[f"in{s}"] + self.p[f"b{s}"], s, kept[s]) for s in (0, 1)], axis=2)
        logit, focus, held = self.pool(states, there)
        d = ((_sigmoid(logit) - label) * weight / weight.sum()).astype(np.float32)
        g["out"], g["bias"] = held.T @ d, d.sum(keepdims=True)
        d_held = d[:, None] * self.p["out"]
        d_states = focus[:, :, None] * d_held
        d_focus = np.einsum("tbh,bh->tb", states, d_held)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        bent = np.tanh(states)
        g["look"] = np.einsum("tbh,tb->h", bent, d_focus)
        d_states = d_states + d_focus[:, :, None] * self.p["look"] * (1 - bent ** 2)
        for s in (0, 1):
            recur, carry = self.p[f"re{s}"], np.zeros((x.shape[1], h), np.float32)
            g[f"in{s}"], g[f"re{s}"], g[f"b{s}"] = 0, 0, 0
            for t, before, gates, new, back in reversed(kept[s]):
                carry = carry + d_states[t, :, s * h:(s + 1) * h]
                reset, stay = gates[:, :h], gates[:, h:]
                d_new = carry * (1 - stay) * (1 - new ** 2)
                d_gates = np.concatenate([d_new * back[:, 2 * h:], carry * (before - new)], axis=1) * gates * (1 - gates)
                d_in = np.concatenate([d_gates, d_new], axis=1)
                d_back = np.concatenate([d_gates, d_new * reset], axis=1)
                g[f"in{s}"] += x[t].T @ d_in
                g[f"b{s}"] += d_in.sum(axis=0)
                g[f"re{s}"] += before.T @ d_back
                carry = carry * stay + d_back @ recur.T
        return g

    def fit(self, x: np.ndarray, there: np.ndarray, label: np.ndarray, weight: np.ndarray, steps: int = 250,
            rate: float = 0.02, seed: int = 0) -> "Network":
        """Adam over random batches of windows; x is (window, time, INPUTS)."""
        random = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = random.integers(0, len(x), 256)
            g = self.gradients(x[some].transpose(1, 0, 2), there[some].T, label[some], weight[some])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, v in self.p.items():
                slope = g[k] + 1e-4 * v
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                v -= (pace * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self


def windows(count: int) -> np.ndarray:
    """Word places of all overlapping windows of a text of ``count`` words; -1 past its end."""
    starts = np.arange(0, max(count - WINDOW + STRIDE, 1), STRIDE)
    places = starts[:, None] + np.arange(WINDOW)
    return np.where(places < count, places, -1)


def summary(logits: np.ndarray) -> list[float]:
    """What the document layer sees of a text's windows: the strongest ones and how many are strong."""
    top = np.sort(logits)[::-1]
    return [float(top[0]), float(top[:4].mean()), float(np.log1p(_sigmoid(logits).sum())), float(np.log(len(logits)))]


class WordRows(dict):
    """Words' row numbers in a table of their inputs."""

    def __init__(self, weights: Weights):
        super().__init__()
        self.inputs, self.values = weights.inputs, array("f")

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.values.extend(self.inputs(word))
        return row

    def table(self) -> np.ndarray:
        return np.array(self.values, np.float32).reshape(-1, INPUTS)

    def forget(self) -> None:
        self.clear()
        self.values = array("f")

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class ToxicityModel:
    """A trained scorer of whole texts."""

    weights: Weights
    network: Network
    layer: np.ndarray

    def scores(self, texts: list[bytes | None], rows: WordRows) -> list[float]:
        """The chance of each text to be toxic; a text without words is one empty window."""
        if len(rows) > MAX_WORDS:
            rows.forget()
        index, counts = [], []
        for text in texts:
            ids = rows.of((text or b"").decode().split() or [""])
            places = windows(len(ids))
            index.append(np.where(places >= 0, ids[places], -1))
            counts.append(len(places))
        known = self.network.project(rows.table())
        each = np.split(self.network.logits(known, np.concatenate(index)), np.cumsum(counts)[:-1])
        return _sigmoid(np.array([[*summary(x), 1.0] for x in each]) @ self.layer).tolist()


def train(labelled: list[tuple[str | None, int]], seed: int = 0) -> ToxicityModel:
    """A model from (text, toxic) pairs; with one class only, it scores that class's side of 0.5."""
    words = [(text or "").split() for text, _ in labelled]
    labels = np.array([int(label) for _, label in labelled])
    evidence = Evidence()
    for own, label in zip(words, labels):
        evidence.add({plain(w) for w in own} - {""}, int(label))
    evidence.prune()
    network = Network(seed)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(evidence.weights(), network, np.array([0, 0, 0, 0, 4.0 if labels.sum() else -4.0]))

    inputs, index, picked = [], [], []
    for own, label in zip(words, labels.tolist()):
        known = {w: evidence.inputs(w, label) for w in {*own, ""}}
        places = windows(max(len(own), 1))
        index.append(np.where(places >= 0, places + sum(map(len, inputs)), -1))
        inputs.append(np.array([known[w] for w in own or [""]], np.float32))
        strong = np.maximum(inputs[-1][places, :2], 0).sum(axis=2)
        best = np.argsort(-np.where(places >= 0, strong, 0).sum(axis=1))[:3]
        picked.append({*best.tolist(), len(places) // 2} if label == 0 else {*best[:2].tolist()})
    inputs = np.concatenate(inputs)
    chosen = np.concatenate([rows[sorted(some)] for rows, some in zip(index, picked)])
    label = np.repeat(labels, [len(p) for p in picked]).astype(np.float32)
    balance = np.where(label > 0, np.sqrt((1 - label.mean()) / label.mean()), 1).astype(np.float32)
    network.fit(np.where(chosen[:, :, None] >= 0, inputs[chosen], 0), chosen >= 0, label, balance, seed=seed)

    known = network.project(inputs)
    features = [[*summary(network.logits(known, rows)), 1.0] for rows in index]
    features, layer = np.array(features), np.zeros(5)
    for _ in range(30):
        chance = _sigmoid(features @ layer)
        slope = features.T @ (labels - chance) - 0.1 * layer
        layer += np.linalg.solve((features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(5), slope)
    return ToxicityModel(evidence.weights(), network, layer)


def train_on(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN) -> ToxicityModel:
    """A model from labels (doc_id, toxic) and the whole texts of these documents.

    At most ``max_toxic`` and ``max_clean`` labelled documents are used, those
    whose ids hash lowest. Labels without a class or a document are left out.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for label, most in ((1, max_toxic), (0, max_clean))]
    rows = docs.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id").orderBy("doc_id", "text")
    return train([(r.text, r.toxic) for r in rows.collect()])


def with_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` (or their columns ``carry``) as the struct ``doc`` with ``out.score``, from 0 to 1.

    Null texts count as empty.
    """
    shared, held = docs.sparkSession.sparkContext.broadcast(model), []

    def score(texts):
        if not held:
            held.append(WordRows(shared.value.weights))
        return {"score": shared.value.scores(texts, held[0])}

    return map_texts(docs, score, "score double", carry=carry)


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose score is below ``least``."""
    return with_toxicity(docs, train_on(docs, labels)).where(F.col("out.score") < least).select("doc.*")

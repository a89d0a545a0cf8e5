"""Byte-pair encoding by an automaton compiled from the merges, and decoding by its arc labels.

The automaton reads tokens. It starts with one state and an arc for each byte,
so it takes every text as single bytes. Each merge (u, v) then becomes a gadget:
where u and v could follow one another, an arc for their joint token leads past
both, and the state behind u gives way to one without an arc for v. After the
last merge, the only path that spells a word is its encoding.

The state behind a token depends on that token alone, and most states and
labels never part from those they were copied from. So the arcs fit in one
table of bits, with a row per state and a column per class of labels.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F, types as T

from txwatch.llm.texts import map_texts, slices

#: How texts part into words: contractions, runs of letters, of digits and of signs with a space before them, white space.
WORDS = regex.compile(r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
#: A task remembers the last words it met, between so many and twice as many, up to this length.
MAX_WORDS, LONGEST_WORD = 200_000, 64
#: Stands for the token before the first one.
START = -1


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in vocabulary files: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Automaton:
    """Arcs between states, with tokens as labels, and the labels themselves."""

    labels: dict[int, bytes]
    special: dict[str, int]
    #: For each state the labels that may follow, as bits, and the state behind each token.
    rows: list[bytes]
    behind: list[int]
    #: The labels as a tree of bytes: (node, byte) gives the next node; a node has a token or -1, and its column's bit.
    steps: dict[int, int]
    nodes: list[tuple[int, int, int]]
    longest: int

    def arcs(self, word: bytes, at: int, last: int) -> list[int]:
        """The tokens that spell ``word`` from ``at`` on and may follow ``last``, the longest at the end."""
        row, node, found = self.rows[self.behind[last]], 0, []
        for byte in word[at:at + self.longest]:
            node = self.steps.get(node << 8 | byte)
            if node is None:
                break
            token, place, bit = self.nodes[node]
            if row[place] & bit:
                found.append(token)
        return found

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The labels of the path that spells ``word``.

        Long arcs are tried first. Only one path leads to each place in the
        word, so a step back never comes to a place a second time.
        """
        if not word:
            return ()
        path, ends, open_ = [], [0], [self.arcs(word, 0, START)]
        while True:
            if not open_[-1]:
                open_.pop(), ends.pop(), path.pop()
                continue
            token = open_[-1].pop()
            end = ends[-1] + len(self.labels[token])
            path.append(token)
            if end == len(word):
                return tuple(path)
            ends.append(end)
            open_.append(self.arcs(word, end, token))


def compile_merges(vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]) -> Automaton:
    """The automaton of a vocabulary and its merges, in order. Each merge must make a token of its own."""
    signs = byte_signs()
    size = max([*vocabulary.values(), *special.values()]) + 1
    table = np.zeros((1024, 128), np.uint8)
    behind, column = [0] * (size + 1), [0] * size
    in_state, in_class, made = Counter(), Counter(), set()
    # Class 0 holds labels without arcs, class 1 the single bytes; the start and all tokens share state 0.
    table[0, 0] = 2
    last_state, last_class = 0, 1
    in_state[0] = 1

    def add(token: int, state: int, kind: int) -> None:
        behind[token], column[token] = state, kind
        in_state[state] += 1
        in_class[kind] += 1
        made.add(token)

    for sign in signs:
        if sign in vocabulary:
            add(vocabulary[sign], 0, 1)
    for left, right in merges:
        u, v, joint = vocabulary[left], vocabulary[right], vocabulary[left + right]
        if joint in made:
            raise ValueError(f"two merges make the token {left + right!r}")
        state, kind = behind[u], column[v]
        if not table[state, kind >> 3] >> (kind & 7) & 1:
            add(joint, state, 0)
            continue
        if in_class[kind] > 1:
            # The label v gets a column of its own, with the same arcs.
            last_class += 1
            if last_class >> 3 == table.shape[1]:
                table = np.hstack([table, np.zeros_like(table)])
            bits = table[:last_state + 1, kind >> 3] >> (kind & 7) & 1
            table[:last_state + 1, last_class >> 3] |= bits << (last_class & 7)
            in_class[kind] -= 1
            kind = column[v] = last_class
            in_class[kind] = 1
        add(joint, behind[v], column[u])
        if in_state[state] > 1:
            # The state behind u parts from those it was shared with.
            last_state += 1
            if last_state == len(table):
                table = np.vstack([table, np.zeros_like(table)])
            table[last_state] = table[state]
            in_state[state] -= 1
            state = behind[u] = last_state
            in_state[state] = 1
        table[state, kind >> 3] &= ~np.uint8(1 << (kind & 7))

    labels = {vocabulary[t]: bytes(map(signs.__getitem__, t)) for t in vocabulary if vocabulary[t] in made}
    steps, nodes = {}, [(-1, 0, 0)]
    for token, label in labels.items():
        node = 0
        for byte in label:
            node = steps.setdefault(node << 8 | byte, len(nodes))
            if node == len(nodes):
                nodes.append((-1, 0, 0))
        nodes[node] = (token, column[token] >> 3, 1 << (column[token] & 7))
    return Automaton(labels | {i: t.encode() for t, i in special.items()}, special,
                     [row.tobytes() for row in table[:last_state + 1, :(last_class >> 3) + 1]],
                     behind, steps, nodes, max(map(len, labels.values()), default=0))


def from_file(path: str) -> Automaton:
    """The automaton of a tokenizers file with a byte-level BPE model that parts words as :data:`WORDS` does."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    model, split = saved["model"], saved["pre_tokenizer"]
    extras = [model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges", "byte_fallback")]
    plain = not any(t[k] for t in saved["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
    if any(extras) or not plain or saved["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return compile_merges(model["vocab"], merges, {t["content"]: t["id"] for t in saved["added_tokens"]})


class Encoder(dict):
    """Ids of words, as 32-bit numbers in bytes, and of whole texts."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton, self.earlier = automaton, {}
        longest_first = sorted(automaton.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = array("i", self.automaton.encode_word(word.encode())).tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self) >= MAX_WORDS:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        ids = []
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                ids.append(array("i", [self.automaton.special[part]]).tobytes())
            else:
                ids.extend(map(self.__getitem__, WORDS.findall(part)))
        return np.frombuffer(b"".join(ids), np.int32)


def encoded(docs: DataFrame, automaton: Automaton, carry: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` (or their columns ``carry``) as ``doc``, with the token ids of their whole texts in ``out.ids``.

    Names of special tokens in a text become these tokens. Null and empty texts have no ids.
    """
    shared, held = docs.sparkSession.sparkContext.broadcast(automaton), []

    def encode(texts):
        if not held:
            held.append(Encoder(shared.value))
        ids = [held[0].encode((t or b"").decode()) for t in texts]
        bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return {"ids": pa.ListArray.from_arrays(bounds, np.concatenate(ids))}

    return map_texts(docs, encode, "ids array<int>", carry=carry)


def spelled(ids: pa.ListArray, labels: pa.Array) -> pa.Array:
    """The labels of each list of ids in one text; bytes that are no UTF-8 become replacement signs."""
    bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    texts = pc.binary_join(pa.ListArray.from_arrays(bounds.astype(np.int32), labels.take(ids.flatten())), b"")
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def decoded(tokens: DataFrame, automaton: Automaton, ids: str = "ids") -> DataFrame:
    """Adds the column ``decoded`` with the text that the token ids spell, special tokens by name; null ids give "".

    Ids that no token has spell nothing. A column ``decoded`` is replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(
        [automaton.labels.get(i, b"") for i in range(max(automaton.labels, default=-1) + 1)])
    kept = [c for c in tokens.columns if c != "decoded"]
    schema = T.StructType([*tokens.select(*[F.col(f"`{c}`") for c in kept]).schema, T.StructField("decoded", T.StringType())])

    def decode(batches):
        labels = pa.array(shared.value, pa.binary())
        for batch in batches:
            column = batch.schema.get_field_index(ids)
            sizes = pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            for part in slices(batch, sizes * 4):
                yield pa.RecordBatch.from_arrays([*part.select(kept).columns, spelled(part.column(column), labels)],
                                                 [*kept, "decoded"])

    return tokens.mapInArrow(decode, schema)

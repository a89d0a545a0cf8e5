"""Packing of tokenised documents into training sequences of several context sizes.

Each document gives as many full windows of the longest size as it fills. Its
rest goes to the smallest tier (context size) that holds it. Rests of the
longest tier leave gaps, which shorter tiers fill, whole rests first; then
each tier fills windows of its own size. Windows are full, so nothing is
padded but what the smallest sizes cannot take.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from txwatch.llm.texts import map_texts

TIERS = (512, 1024, 2048, 4096)
#: Tokens of one training step: each step group holds sequences of one size that sum to this.
STEP_TOKENS = 1 << 16
#: Tokens whose documents are packed together; bounds a task's memory.
CHUNK_TOKENS = 4 << 20

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, context int, step_group bigint")


_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
#: What parts of a word are encoded by themselves: Latin letters, digits and ASCII signs where the next character
#: cannot belong to them, and else the rest of the word. Apostrophes and "<" may begin pieces of several kinds.
_PARTS = re.compile(f"[{_LATIN}]++(?=[\\s\x00-\x7f]|\\Z)|[0-9]|[!-&(-/:;=-@\\[-`{{-~]++(?=[\\s0-9{_LATIN}]|\\Z)|\\S+")
_LETTERS = re.compile(f"[{_LATIN}]+")
_PROBES = ("Word", "\u00e9t\u00e9,", "stra\u00dfe.###", "a-b", "\u00d1;", "it's 12.5%", ".'s x<y", "na\u00efve\u00d7no2")
#: Signs that Python takes for white space and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Words, and parts of words, whose ids a task remembers, at about 200 bytes each.
MAX_CACHED = 400_000


class Remembered(dict):
    """Results of ``compute`` by text; starts anew when full."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, text: str) -> bytes:
        found = self.compute(text)
        if len(self) >= MAX_CACHED:
            self.clear()
        self[text] = found
        return found


class WordTokens:
    """Token ids of texts, by a tokenizer that drops white space and so never joins words.

    Letters go straight to the tokenizer's model, without its slower
    normaliser and splitter. If that does not give the same ids for sample
    texts, the tokenizer encodes whole words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        letters = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
        pieces = [self.tokenizer.pre_tokenizer.pre_tokenize_str(c) for c in letters]
        self.bytes = str.maketrans({c: "".join(p for p, _ in got) for c, got in zip(letters, pieces)})
        self.parts, self.words = Remembered(self.part), Remembered(self.word)
        if any(self.of(t) != self.whole(t) for t in _PROBES):
            self.words = Remembered(self.whole)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def part(self, text: str) -> bytes:
        if not _LETTERS.fullmatch(text):
            return self.whole(text)
        lower = text.lower()
        tokens = self.model.tokenize(lower if lower.isascii() else lower.translate(self.bytes))
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def word(self, text: str) -> bytes:
        return b"".join([self.parts[p] for p in _PARTS.findall(text)])

    def of(self, text: str) -> bytes:
        return self.whole(text) if _SEPARATORS.search(text) else b"".join(map(self.words.__getitem__, text.split()))


def tokenised(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """(doc_id, ids): each whole text's token ids and ``end_id``, as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path of a tokenizers file whose pre-tokeniser parts
    texts at white space. Null texts count as empty.
    """
    known: dict[str, WordTokens] = {}
    end = np.array([end_id], "<u4").tobytes()

    def encode(texts):
        tokens = known.get(tokenizer) or known.setdefault(tokenizer, WordTokens(tokenizer))
        return {"ids": [tokens.of((t or b"").decode()) + end for t in texts]}

    return map_texts(docs.select("doc_id", "text"), encode, "ids binary", carry=["doc_id"]).select(
        "doc.doc_id", "out.ids")


class Packer:
    """Packs the documents of one partition; pieces are (document, start, length)."""

    def __init__(self, partition: int, tiers: tuple[int, ...], step_tokens: int):
        self.tiers, self.step_tokens, self.base = tiers, step_tokens, partition << 32
        self.waiting = {t: deque() for t in tiers}
        self.sequences, self.made, self.rows = 0, dict.fromkeys(tiers, 0), []

    def add(self, doc: tuple[int | None, bytes]) -> None:
        longest, total = self.tiers[-1], len(doc[1]) // 4
        for start in range(0, total - longest + 1, longest):
            self.emit([(doc, start, longest)], longest)
        rest = total % longest
        if rest:
            self.waiting[next(t for t in self.tiers if t >= rest)].append((doc, total - rest, rest))

    def emit(self, pieces: list[tuple], context: int) -> None:
        tier = next(t for t in self.tiers if t >= context)
        step = self.made[tier] // self.step_tokens
        offset = 0
        for (doc_id, ids), start, length in pieces:
            self.rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4,
                              self.base + self.sequences, offset, context,
                              self.base + step * len(self.tiers) + self.tiers.index(tier)))
            offset += length
        self.sequences += 1
        self.made[tier] += context

    def take(self, tier: int, room: int) -> tuple:
        """The next piece of a tier, cut to ``room``; what is cut off stays first in line."""
        doc, start, length = self.waiting[tier].popleft()
        if length > room:
            self.waiting[tier].appendleft((doc, start + room, length - room))
        return doc, start, min(length, room)

    def pack(self) -> None:
        """Fill windows from the waiting rests; less than a window of the longest size stays."""
        longest, shorter = self.tiers[-1], self.tiers[-2::-1]
        while self.waiting[longest]:
            pieces = [self.waiting[longest].popleft()]
            gap = longest - pieces[0][2]
            while gap:
                whole = next((t for t in shorter if self.waiting[t] and self.waiting[t][0][2] <= gap), None)
                tier = whole or next((t for t in self.tiers if self.waiting[t]), None)
                if tier is None:
                    break
                pieces.append(self.take(tier, gap))
                gap -= pieces[-1][2]
            if gap:
                self.waiting[self.tiers[0]].extend(pieces)
                break
            self.emit(pieces, longest)
        for tier in shorter:
            held = sum(p[2] for p in self.waiting[tier])
            while held >= tier:
                self.emit(self.fill(tier, tier), tier)
                held -= tier
            if tier != self.tiers[0]:
                self.waiting[self.tiers[0]].extend(self.waiting[tier])
                self.waiting[tier].clear()

    def fill(self, tier: int, room: int) -> list[tuple]:
        pieces = []
        while room:
            pieces.append(self.take(tier, room))
            room -= pieces[-1][2]
        return pieces

    def finish(self) -> None:
        """The last tokens go to windows of ever smaller powers of two, so that none is padded."""
        self.pack()
        smallest = self.tiers[0]
        held = sum(p[2] for p in self.waiting[smallest])
        while held:
            size = min(1 << (held.bit_length() - 1), self.tiers[-1])
            self.emit(self.fill(smallest, size), size)
            held -= size


def pack_documents(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Every partition of ``docs`` is packed by itself and nothing is shuffled.
    Its documents are sorted by doc_id and tokens first, so that a task that
    runs again packs them alike. Each token, with the end id after every text,
    lies in exactly one piece. ``context`` is the sequence's length, a power of
    two; a ``step_group`` holds sequences of one tier and, but for each
    partition's last ones, of ``step_tokens`` tokens in all. Null texts are
    empty, null doc_ids stay null, and repeated rows are packed each.
    """
    fields = [f.split()[0] for f in PIECES.split(", ")]

    def run(batches):
        packer, held = Packer(TaskContext.get().partitionId(), tiers, step_tokens), 0

        def done():
            rows, packer.rows = packer.rows, []
            columns = list(zip(*rows)) or [()] * len(fields)
            kinds = [pa.int32() if f == "context" else pa.int64() for f in fields]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add((doc_id, ids.as_py()))
                held += len(ids.as_py()) // 4
                if held >= CHUNK_TOKENS:
                    packer.pack()
                    held = 0
                    yield done()
        packer.finish()
        yield done()

    return tokenised(docs, tokenizer).sortWithinPartitions("doc_id", "ids").mapInArrow(run, PIECES)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

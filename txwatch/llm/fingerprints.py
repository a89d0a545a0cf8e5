"""Order-free fingerprints of documents: sums of wide vectors hashed from their paragraphs.

A fingerprint has two parts, both sums over paragraphs. The first adds wide
vectors of whole paragraphs modulo 2**64: texts with the same paragraphs in
any order have the same sum. The second adds vectors of +1 and -1 for each
paragraph's words modulo 2**32; the length of the difference of two such sums
estimates how much text is in one document only. Adding or subtracting a
paragraph's vectors inserts or deletes it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from txwatch.llm.texts import WordNumbers, slices

WIDE, SIGNS = 8, 128
#: Ranges of doc_id at most; their borders are fetched.
MOST_RANGES = 2000
_STEPS = np.arange(1, SIGNS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def paragraphs(text: bytes) -> list[bytes]:
    return [p for p in text.split(b"\n") if p.strip()]


def fingerprint(text: bytes, numbers: WordNumbers) -> tuple[np.ndarray, np.ndarray]:
    """(whole paragraphs modulo 2**64, words modulo 2**32) of a text; zeros without words."""
    parts = [hashlib.blake2b(p, digest_size=8 * WIDE).digest() for p in paragraphs(text)]
    whole = np.frombuffer(b"".join(parts), "<u8").reshape(-1, WIDE).sum(axis=0, dtype=np.uint64)
    words = numbers.of(text.split())
    signs = np.zeros(SIGNS, np.int64)
    for i in range(0, len(words), 65536):
        hashed = _mixed(words[i:i + 65536, None] + _STEPS)
        signs += 2 * np.unpackbits(hashed.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64) - len(hashed)
    return whole, signs.astype(np.int32)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """1 for equal fingerprints, near 0 for texts without common words."""
    if (a[0] == b[0]).all() and (a[1] == b[1]).all():
        return 1.0
    x, y = a[1].astype(np.float64), b[1].astype(np.float64)
    apart = (a[1] - b[1]).astype(np.float64)
    total = x @ x + y @ y
    return float(min(max(1 - apart @ apart / total, 0.0), 0.999999)) if total else 0.0


def as_text(mark: tuple[np.ndarray, np.ndarray]) -> str:
    return mark[0].astype("<u8").tobytes().hex() + mark[1].astype("<i4").tobytes().hex()


def from_text(mark: str) -> tuple[np.ndarray, np.ndarray]:
    raw = bytes.fromhex(mark)
    return np.frombuffer(raw[:8 * WIDE], "<u8"), np.frombuffer(raw[8 * WIDE:], "<i4")


def edited(mark: Column, inserted: Column, deleted: Column) -> Column:
    """The fingerprint of a document after whole paragraphs are inserted and deleted, without its text.

    ``inserted`` and ``deleted`` are texts of one or more paragraphs; null means none.
    """
    def change(marks: pd.Series, more: pd.Series, less: pd.Series) -> pd.Series:
        numbers, out = WordNumbers(), []
        for old, new, gone in zip(marks, more, less):
            if old is None:
                out.append(None)
                continue
            parts = [from_text(old), *(fingerprint((t or "").encode(), numbers) for t in (new, gone))]
            out.append(as_text(tuple(a + b - c for a, b, c in zip(*parts))))
        return pd.Series(out, dtype=object)

    return F.pandas_udf(change, "string")(mark, inserted, deleted)


def same_paragraphs(one: Column, other: Column) -> Column:
    """Whether two fingerprints are of texts with the same paragraphs, in any order."""
    return F.left(one, F.lit(16 * WIDE)) == F.left(other, F.lit(16 * WIDE))


FIELDS = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def with_half_replaced(docs: DataFrame, rows_per_range: int = 4_000) -> DataFrame:
    """Fingerprints of each document, of the next one by descending doc_id, and of the text between them.

    That text keeps the first half of a document and ends with as much of the
    next one's beginning; the first document follows the last. Documents are
    cut into ranges of doc_id, each read in order by one task; a range also
    gets the first document of the next one, so texts move once. Null texts
    are empty, null ids come last, and rows of one id are ordered by text.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    count = ids.count()
    rows_per_range = max(rows_per_range, count // MOST_RANGES)
    steps = [i * rows_per_range / count for i in range(1, count // rows_per_range + 1) if i * rows_per_range < count]
    cuts = sorted(set(ids.agg(F.percentile_approx("key", F.array(*map(F.lit, steps)), 10_000)).first()[0])) if steps else []
    part = F.size(F.filter(F.array(*[F.lit(c).cast("bigint") for c in cuts]), lambda c: c >= F.col("key")))
    heads = {r.part: r.top for r in ids.groupBy(part.alias("part")).agg(F.max("key").alias("top")).collect()}
    order = sorted(heads)
    before = {heads[p]: order[i - 1] for i, p in enumerate(order)}
    place = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.create_map()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    sent = rows.select(F.explode(F.filter(F.array(
        F.struct(part.alias("part"), F.lit(False).alias("extra")),
        F.struct(F.get(F.map_values(F.map_filter(place, lambda k, v: k == F.col("key"))), F.lit(0)).alias("part"),
                 F.lit(True).alias("extra"))), lambda s: s["part"].isNotNull())).alias("to"), "doc_id", "text", "key")

    def run(batches):
        numbers, held = WordNumbers(), None

        def row(one, two):
            (doc_id, text, mark), (_, after, near) = one, two
            chars, other = text.decode(), after.decode()
            half = len(chars) // 2
            edited = (chars[:len(chars) - half] + other[:half]).encode()
            changed = fingerprint(edited, numbers)
            return (doc_id, len(chars), hashlib.sha256(edited).hexdigest(), as_text(mark), as_text(changed),
                    likeness(mark, changed), likeness(mark, near))

        for batch in batches:
            sizes = batch.column("text").cast(pa.binary())
            for piece in slices(batch, np.array([len(x) for x in sizes.to_pylist()])):
                out = []
                for part, extra, doc_id, text in zip(*(piece.column(c).to_pylist() for c in ("part", "extra", "doc_id", "text"))):
                    if extra and held is None:
                        continue
                    now = (doc_id, text.encode(), None)
                    now = (*now[:2], fingerprint(now[1], numbers))
                    if held is not None:
                        out.append(row(held, now))
                    held = None if extra else now
                columns = list(zip(*out)) or [()] * 7
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2])],
                    [f.split()[0] for f in FIELDS.split(", ")])

    ordered = sent.select("to.part", "to.extra", "doc_id", "text", "key").repartition("part").sortWithinPartitions(
        "part", "extra", F.desc("key"), "text")
    return ordered.drop("key").mapInArrow(run, FIELDS)

"""Near-duplicate documents by SimHash, linked with the generalised pigeonhole principle.

A fingerprint has 64 bits. Two fingerprints that differ in at most ``r`` bits
must, in some group ``i`` of the bits, differ in at most ``t_i`` bits, for any
thresholds with ``sum(t_i) = r - groups + 1`` (-1 leaves a group out). Bits
that tend to agree are put into one group, so that the other groups tell
fingerprints apart well; the thresholds come from the numbers of candidates
that all fingerprints would give.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from txwatch.llm.components import connected_components
from txwatch.llm.texts import checkpointed, map_texts

BITS = 64
#: Up to this many fingerprints in a bucket are compared pairwise; larger buckets are split by whole fingerprints.
PAIRWISE = 64


def shingle_fingerprint(text: bytes | None, width: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, width: int = 3, carry: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` (or their columns ``carry``) as the struct ``doc`` with ``out.fingerprint``.

    Only A-Z are lower-cased and only ASCII white space parts words. A text of
    fewer words than ``width`` is one shingle; null and blank texts get 0.
    """
    return map_texts(docs, lambda texts: {"fingerprint": [shingle_fingerprint(t, width) for t in texts]},
                     "fingerprint bigint", carry=carry)


def _joint_bits(fingerprints: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all fingerprints (64 x 64)."""
    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        cells = np.arange(BITS * BITS)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "n"])

    rows = fingerprints.mapInArrow(count, "cell bigint, n double").groupBy("cell").agg(F.sum("n")).collect()
    joint = np.zeros(BITS * BITS)
    for cell, n in rows:
        joint[cell] = n
    return joint.reshape(BITS, BITS)


def group_bits(joint: np.ndarray, total: int, groups: int) -> list[list[int]]:
    """Bit positions in ``groups`` groups of nearly equal size, correlated bits together."""
    share = np.diag(joint) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(joint / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for g in range(groups):
        size = len(left) // (groups - g)
        bits = list(left)
        members = [bits[int(np.argmax(related[np.ix_(bits, bits)].sum(axis=1)))]]
        left.discard(members[0])
        while len(members) < size:
            best = max(left, key=lambda b: (related[b, members].sum(), -b))
            members.append(best)
            left.discard(best)
        out.append(sorted(members))
    return out


def allocate_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds (-1 and up) that sum to ``total`` at the least cost; ``costs[i][t + 1]`` is that of t in group i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for i, more in enumerate(group):
                option = (cost + more, [*chosen, i - 1])
                if spent + i - 1 not in reached or option < reached[spent + i - 1]:
                    reached[spent + i - 1] = option
        best = reached
    return best[total][1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _longs(values) -> Column:
    return F.array(*[F.lit(v).cast("bigint") for v in values])


def choose_masks(fingerprints: DataFrame, max_bits: int) -> list[int]:
    """Signed masks: fingerprints within ``max_bits`` bits agree under at least one of them.

    The candidates of a group are counted exactly for equal parts, and from
    the bits' shares for parts that differ.
    """
    total = fingerprints.count()
    joint, groups = _joint_bits(fingerprints), max_bits + 1
    parts = group_bits(joint, total, groups)
    masks = [sum(1 << b for b in part) for part in parts]
    equal = dict(fingerprints.select(F.posexplode(F.transform(_longs(map(_signed, masks)),
                                                              lambda m: m.bitwiseAND(F.col("fingerprint")))))
                 .groupBy("pos", "col").agg(F.count("*").cast("double").alias("n"))
                 .groupBy("pos").agg(F.sum(F.expr("n * (n - 1) / 2"))).collect())
    share = np.diag(joint) / max(total, 1)
    differ = 2 * share * (1 - share)
    costs = []
    for i, part in enumerate(parts):
        odds = float((differ[part] / np.maximum(1 - differ[part], 1e-9)).sum())
        same = equal.get(i, 0.0)
        costs.append([0.0] + [total * comb(len(part), t) + same * sum(odds ** k for k in range(t + 1))
                              for t in range(max_bits + 1)])
    thresholds = allocate_thresholds(costs, max_bits - groups + 1)
    return [_signed(mask & ~sum(1 << b for b in free))
            for part, mask, t in zip(parts, masks, thresholds) if t >= 0 for free in combinations(part, t)]


def near_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values differing in at most ``max_bits`` bits.

    Buckets hold the fingerprints that agree under a mask. Small ones are
    compared pairwise. In larger ones, each fingerprint meets the others at
    the values half-way between them, so that their cost follows their size,
    not its square; both ways join exactly the same fingerprints.
    """
    masks = _longs(choose_masks(fingerprints, max_bits))
    probes = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).withColumn(
        "part", F.expr("fingerprint & mask"))
    sizes = probes.groupBy("mask", "part").agg(F.count("*").alias("size")).where("size > 1")
    members = probes.join(sizes, ["mask", "part"])

    small = members.where(F.col("size") <= PAIRWISE).groupBy("mask", "part").agg(
        F.array_sort(F.collect_list("fingerprint")).alias("all"))
    near = F.transform("all", lambda a: F.transform(
        F.filter("all", lambda b: (b > a) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)),
        lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = small.select(F.explode(F.flatten(near)).alias("link")).select("link.*")

    half = max_bits // 2
    flips = [(n, _signed(sum(1 << b for b in free))) for n in range(max_bits - half + 1)
             for free in combinations(range(BITS), n)]
    steps = F.array(*[F.struct(F.lit(n > half).alias("far"), F.lit(v).cast("bigint").alias("flip")) for n, v in flips])
    meeting = (members.where(F.col("size") > PAIRWISE)
               .select("mask", "part", "fingerprint",
                       F.explode(F.filter(steps, lambda s: s["flip"].bitwiseAND(F.col("mask")) == 0)).alias("step"))
               .groupBy("mask", F.expr("fingerprint ^ step.flip").alias("middle"))
               .agg(F.min(F.expr("if(step.far, null, fingerprint)")).alias("a"),
                    F.collect_set("fingerprint").alias("all"))
               .where("a is not null and size(all) > 1"))
    stars = meeting.select("a", F.explode("all").alias("b")).where("a != b")
    return pairs.union(stars).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest doc_id of all that links
    reach. Null and blank texts share the fingerprint 0. Repeated rows stay
    repeated; null ids are kept but never name a group that has another id.
    """
    marked = checkpointed(with_fingerprints(docs.select("doc_id", "text"), width, ["doc_id"])
                          .select("doc.doc_id", "out.fingerprint"))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(placed.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """Rows of ``docs`` without near-duplicates: exactly one row of each group stays.

    It is the one with the smallest doc_id, and among different texts of that
    doc_id the one that hashes lowest. A row without doc_id stays only where
    its group has no row with a doc_id.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("key"))
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "doc.text"), width, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")

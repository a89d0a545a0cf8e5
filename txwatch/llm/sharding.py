"""Sharding along a Hilbert curve over several metadata columns.

Each column is cut into bins that hold about equally many rows. The bins form
a grid, whose cells follow each other on the curve so that neighbours are near
in every column. Shards are runs of rows in this order, so a filter on any of
the columns touches few of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Rows that are numbered together in one task, at most about this many.
ROWS_PER_BUCKET = 200_000


def sortable(text: Column) -> Column:
    """A number that orders strings like their first seven bytes; null for null."""
    head = F.rpad(F.substring(F.hex(text.cast("binary")), 1, 14), 14, "0")
    return F.conv(head, 16, 10).cast("bigint")


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def curve_index(bins: Column, dims: int, bits: int) -> Column:
    """Place on the Hilbert curve of a cell given as an array of ``dims`` numbers of ``bits`` bits.

    From the highest bit down, each level flips or swaps the lower bits of the
    coordinates, so that the curve leaves one part of the grid where it enters
    the next; then the coordinates' Gray code is read bit by bit.
    """
    levels = range(bits - 1, 0, -1)
    steps = F.array(*[F.struct(F.lit(1 << q).alias("bit"), F.lit(i).alias("dim")) for q in levels for i in range(dims)])

    def turn(x, step):
        first, own, low = F.get(x, F.lit(0)), F.get(x, step["dim"]), step["bit"] - 1
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        flip = own.bitwiseAND(step["bit"]) != 0
        return F.transform(x, lambda v, i: F.when(flip, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v)).otherwise(
            F.when((i == 0) & (step["dim"] != 0) | (i == step["dim"]) & (i != 0), v.bitwiseXOR(swap)).otherwise(v)))

    def gray(x):
        return F.transform(x, lambda v, i: F.aggregate(F.slice(x, 1, i + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))

    def finish(x):
        masks = [F.when(F.get(x, F.lit(dims - 1)).bitwiseAND(F.lit(1 << q)) != 0, (1 << q) - 1).otherwise(0) for q in levels]
        return _let(reduce(lambda a, b: a.bitwiseXOR(b), masks, F.lit(0)),
                    lambda mask: F.transform(x, lambda v: v.bitwiseXOR(mask)))

    def read(x):
        places = [(q, i) for q in range(bits - 1, -1, -1) for i in range(dims)]
        return sum((F.when(F.get(x, F.lit(i)).bitwiseAND(F.lit(1 << q)) != 0, 1 << (len(places) - 1 - k)).otherwise(0)
                    for k, (q, i) in enumerate(places)), F.lit(0))

    turned = F.aggregate(steps, bins, turn) if levels else bins
    return _let(_let(_let(turned, gray), finish), read)


def hilbert_shards(docs: DataFrame, dims: dict[str, Column], order: Column, shards: int, bits: int = 4) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 in each shard); shard sizes differ by a row at most.

    ``dims`` are numeric expressions over ``docs``; nulls go to the first bin.
    ``order`` is a 64-bit hash that orders the rows of one cell; rows that
    share it may take each other's places. Cells with many rows are numbered
    in parts, so that no task gets a whole crowded cell.
    """
    kept, names = docs.columns, list(dims)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"),
                       *[F.coalesce(c.cast("double"), F.lit(float("-inf"))).alias(f"dim{i}") for i, c in enumerate(dims.values())],
                       order.alias("order"))
    shares = F.array(*[F.lit(i / (1 << bits)) for i in range(1, 1 << bits)])
    total, *cuts = rows.agg(F.count("*"), *[F.percentile_approx(f"dim{i}", shares, 1000) for i in range(len(names))]).first()
    parts = max(0, (total // ROWS_PER_BUCKET).bit_length())
    bins = F.array(*[F.size(F.filter(F.array(*[F.lit(float(c)) for c in own or []]).cast("array<double>"),
                                     lambda c: c < F.col(f"dim{i}"))) for i, own in enumerate(cuts)])
    place = F.aggregate(bins, F.lit(0), lambda a, b: a * (1 << bits) + b)
    grid = docs.sparkSession.range(0, 1 << (bits * len(names)), 1, 1).select(F.col("id").cast("int").alias("place"), curve_index(
        F.array(*[F.shiftright("id", bits * i).bitwiseAND((1 << bits) - 1).cast("int")
                  for i in range(len(names) - 1, -1, -1)]), len(names), bits).alias("cell"))
    # Through a generator, so that the planner does not carry the expression over to the grid's side of the join.
    located = rows.select(F.inline(F.array(F.struct("doc", "order", place.alias("place")))))
    placed = located.join(F.broadcast(grid), "place").select(
        "doc", "order", "cell", (F.shiftright("order", 64 - parts) if parts else F.lit(0).cast("bigint")).alias("part"))

    sizes = placed.groupBy("cell", "part").agg(F.count("*").alias("n"))
    within = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = sizes.groupBy("cell").agg(F.sum("n").alias("n"))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    starts = sizes.select("cell", "part", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("inside")).join(
        cells, "cell").select("cell", "part", (F.col("earlier") + F.col("inside")).alias("start"))

    numbered = placed.withColumn("row", F.row_number().over(Window.partitionBy("cell", "part").orderBy("order")) - 1)
    rank = numbered.join(starts, ["cell", "part"]).withColumn("rank", F.col("start") + F.col("row"))
    shard = F.expr(f"rank * {shards} div {max(total, 1)}")
    return rank.withColumn("shard", shard.cast("int")).select(
        "doc", "shard", (F.col("rank") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).alias("slot"))

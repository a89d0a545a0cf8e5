"""Ordered per-key scans that stay balanced when one key holds a large share of rows.

The travel rule needs each transaction's predecessor in arrival order, the
sequence rule the two predecessors in event-time order, and stream audits a
running maximum of event time. A window partitioned by account alone would
send every row of a busy account (a third of the data, in the worst case) to
one task. So the rows of each key are counted first. If some keys hold more
than ``rows_per_split`` rows, a histogram of their rows over the ordering
column gives cut points between ranges of about that many rows, and each
(key, range) is scanned on its own. Ranges are monotone in the scan order, so
the only rows whose answer crosses a range boundary are the first ``k`` of
each range; they are patched from a small table holding the last ``k`` rows of
every range, which is itself scanned per key, one row per range.

Result rows are exact whatever the split: the split only changes which task
does the work. Counting and cutting run when the plan is built.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from txwatch.config import ROWS_PER_SPLIT
from txwatch.functions.timecols import elapsed_ms
from txwatch.session import checkpoint_root

SPLIT = "_split"
_HOT = "_hot"
_ALL = "_all_rows"
#: Slots that the histogram of a busy key has per range, where its values lie evenly.
SLOTS_PER_RANGE = 64
#: Tables of up to this many rows, one per range, go to every task; larger ones are joined by a shuffle.
MOST_SENT = 1_000_000
#: Steps of the search for a row's range: up to 2 ** 24 ranges per key.
LONGEST_SEARCH = 24


def _key_columns(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


@dataclass
class Ranges:
    """Cut points of the busy keys: ``keys`` and ``_cuts``, the first value of every range but the first."""

    table: DataFrame
    #: Whether tables with one row per range are small enough to send to every task.
    few: bool

    def small(self, table: DataFrame) -> DataFrame:
        return F.broadcast(table) if self.few else table


def busy_ranges(df: DataFrame, keys: Sequence[str], order_col: str, rows_per_split: int) -> Ranges | None:
    """Cut points of keys with more than ``rows_per_split`` rows, or None if there are none.

    A key's values of ``order_col`` are counted in slots, a small part of
    their usual spread each, whatever far-off values there are. A range ends
    with the slot that fills it, so it holds about ``rows_per_split`` rows,
    and more than twice as many only where one slot does.
    """
    values = df.select(*keys, F.col(order_col).alias("_x"))
    busy = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_split)
    checkpoint_root(df.sparkSession)
    busy = busy.checkpoint()
    n_busy, n_rows = busy.agg(F.count(F.lit(1)), F.sum("_n")).first()
    if not n_busy:
        return None
    few = n_busy + n_rows // rows_per_split <= MOST_SENT
    ranges = Ranges(busy, few)
    rows = values.join(ranges.small(busy), list(keys))
    spread = rows.groupBy(*keys).agg(
        F.percentile_approx("_x", F.array(F.lit(0.25), F.lit(0.75)), 1000).alias("_q"), F.first("_n").alias("_n"))
    width = F.greatest(elapsed_ms(F.col("_q")[1], F.col("_q")[0]) * rows_per_split / (F.col("_n") * SLOTS_PER_RANGE), F.lit(1.0))
    spread = spread.select(*keys, F.col("_q")[0].alias("_from"), width.alias("_width"))
    slot = F.floor(elapsed_ms(F.col("_x"), F.col("_from")) / F.col("_width"))
    slots = values.join(ranges.small(spread), list(keys)).groupBy(*keys, slot.alias("_slot")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    number = F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) / rows_per_split)
    firsts = slots.select(*keys, "_first", number.alias("_range")).groupBy(*keys, "_range").agg(F.min("_first").alias("_first"))
    cuts = F.array_sort(F.collect_list(F.when(F.col("_range") > 0, F.col("_first"))))
    ranges.table = firsts.groupBy(*keys).agg(cuts.alias("_cuts")).checkpoint()
    return ranges


def with_search_steps(table: DataFrame) -> DataFrame:
    """Add ``_steps``, the steps of a binary search in ``_cuts``; one beyond the last cut point would find none."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(LONGEST_SEARCH))])
    return table.withColumn("_steps", F.filter(steps, lambda step: step <= F.size("_cuts")))


def with_splits(df: DataFrame, keys: Sequence[str], order_col: str, ranges: Ranges) -> DataFrame:
    """Add ``_split`` (int, monotone in ``order_col`` within a key; 0 for ordinary keys) and ``_hot`` (bool)."""
    joined = df.join(ranges.small(with_search_steps(ranges.table)), list(keys), "left")
    # Binary search: the number of cut points at or before the value.
    found = F.aggregate("_steps", F.lit(0), lambda at, step: F.when(
        F.get("_cuts", at + step - 1) <= F.col(order_col), at + step).otherwise(at))
    hot = F.col("_cuts").isNotNull()
    return (joined.withColumn(SPLIT, F.when(hot, found).otherwise(F.lit(0)))
            .withColumn(_HOT, hot).drop("_cuts", "_steps"))


def _range_tails(hot: DataFrame, key_cols: list[str], order_struct, k: int, ranges: Ranges) -> DataFrame:
    """The last ``k`` rows (by ``order_struct``) of every (key, range), as an ascending array ``_tail``.

    Found by aggregation rather than by sorting: the greatest value, then
    the greatest value below it, and so on, counting copies of equal rows, so
    whole-row repeats keep their multiplicity. Each step joins a table with
    one row per range (at most rows / rows_per_split rows) and aggregates.
    """
    group = [*key_cols, SPLIT]
    rows = hot.select(*group, order_struct.alias("_o"))
    found = rows.groupBy(*group).agg(F.max("_o").alias("_v1")).withColumn("_c1", F.lit(None).cast("bigint"))
    for j in range(1, k):
        prev = f"_v{j}"
        step = (rows.join(ranges.small(found.select(*group, prev)), group)
                .groupBy(*group)
                .agg(F.count_if(F.col("_o") == F.col(prev)).alias(f"_c{j}"),
                     F.max(F.when(F.col("_o") < F.col(prev), F.col("_o"))).alias(f"_v{j + 1}")))
        found = found.drop(f"_c{j}").join(step, group)
    # Expand each distinct value by its multiplicity (capped at k), newest last, and keep the last k.
    parts = []
    for j in range(k, 0, -1):
        # Copies of the k-th value are never needed more than once: the values above it fill k - 1 slots.
        count = F.col(f"_c{j}") if j < k else F.lit(1)
        reps = F.least(F.coalesce(count, F.lit(1)), F.lit(k)).cast("int")
        parts.append(F.when(F.col(f"_v{j}").isNotNull(), F.array_repeat(F.col(f"_v{j}"), reps))
                     .otherwise(F.array().cast(ArrayType(rows.schema["_o"].dataType))))
    ordered = parts[0] if k == 1 else F.concat(*parts)
    last_k = F.slice(ordered, F.greatest(F.size(ordered) - F.lit(k - 1), F.lit(1)), k)
    return found.select(*group, last_k.alias("_tail"))


def previous_rows(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                  fields: Sequence[str], k: int = 1, prefix: str = "prev",
                  rows_per_split: int | None = ROWS_PER_SPLIT) -> DataFrame:
    """Add ``prev1`` ... ``prevk``: structs of ``fields`` of the 1st..k-th preceding row.

    Rows are ordered by ``order_cols`` within each key; the first column of
    ``order_cols`` decides the split ranges, so ties in it never straddle a
    range boundary. A missing predecessor gives null. ``rows_per_split=None``
    skips counting, for inputs known to be too small to hold a busy key.
    """
    source, key_cols = _key_columns(df, keys)
    row = F.struct(*[F.col(c) for c in fields])
    order = [F.col(c) for c in order_cols]
    ranges = busy_ranges(source, key_cols, order_cols[0], rows_per_split) if rows_per_split else None
    if ranges is None:
        w = Window.partitionBy(*key_cols).orderBy(*order)
        plain = source.withColumns({f"{prefix}{i}": F.lag(row, i).over(w) for i in range(1, k + 1)})
        return plain.drop(_ALL) if not keys else plain
    split = with_splits(source, key_cols, order_cols[0], ranges)
    w = Window.partitionBy(*key_cols, SPLIT).orderBy(*order)
    scanned = split.withColumn("_row", row)
    scanned = scanned.withColumns({f"_in{i}": F.lag("_row", i).over(w) for i in range(1, k + 1)})
    scanned = scanned.withColumn("_rn", F.row_number().over(w))

    # Last k rows of every range of the busy keys, then the k rows preceding each range.
    order_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], row.alias("_r"))
    tails = _range_tails(split.where(F.col(_HOT)), key_cols, order_struct, k, ranges)
    by_range = Window.partitionBy(*key_cols).orderBy(SPLIT).rowsBetween(-k, -1)
    before = F.flatten(F.collect_list("_tail").over(by_range))
    before_rows = F.transform(before, lambda e: e["_r"])
    last_k = F.slice(before_rows, F.greatest(F.size(before_rows) - F.lit(k - 1), F.lit(1)), k)
    prev_tails = tails.select(*key_cols, SPLIT, last_k.alias("_before"))
    prev_tails = prev_tails.where(F.size("_before") > 0)

    patched = scanned.join(prev_tails, [*key_cols, SPLIT], "left")
    cols = {}
    for i in range(1, k + 1):
        # The i-th predecessor of row number rn comes from before the range when i >= rn:
        # position size(before) - (i - rn) of the preceding rows, 1-based.
        pos = F.size("_before") - F.lit(i) + F.col("_rn")
        outside = F.when(F.col("_before").isNotNull() & (pos >= 1), F.element_at("_before", pos))
        cols[f"{prefix}{i}"] = F.coalesce(F.col(f"_in{i}"), outside)
    result = patched.withColumns(cols)
    drop = ["_row", "_rn", "_before", SPLIT, _HOT] + [f"_in{i}" for i in range(1, k + 1)]
    if not keys:
        drop.append(_ALL)
    return result.drop(*drop)


def max_before(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_col: str,
               out_col: str, rows_per_split: int | None = ROWS_PER_SPLIT) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among the key's rows strictly before this one.

    Null for a key's first row. With no keys the scan runs over the whole
    table, split into ranges of the ordering column like any busy key.
    ``rows_per_split=None`` skips counting, for inputs known to be small.
    """
    source, key_cols = _key_columns(df, keys)
    ranges = busy_ranges(source, key_cols, order_cols[0], rows_per_split) if rows_per_split else None
    if ranges is None:
        w = (Window.partitionBy(*key_cols).orderBy(*[F.col(c) for c in order_cols])
             .rowsBetween(Window.unboundedPreceding, -1))
        plain = source.withColumn(out_col, F.max(value_col).over(w))
        return plain.drop(_ALL) if not keys else plain
    split = with_splits(source, key_cols, order_cols[0], ranges)
    w = (Window.partitionBy(*key_cols, SPLIT).orderBy(*[F.col(c) for c in order_cols])
         .rowsBetween(Window.unboundedPreceding, -1))
    scanned = split.withColumn("_inner", F.max(value_col).over(w))
    range_max = (split.where(F.col(_HOT)).groupBy(*key_cols, SPLIT)
                 .agg(F.max(value_col).alias("_range_max")))
    earlier = Window.partitionBy(*key_cols).orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    prior = (range_max.select(*key_cols, SPLIT, F.max("_range_max").over(earlier).alias("_ranges_max"))
             .where(F.col("_ranges_max").isNotNull()))
    patched = scanned.join(prior, [*key_cols, SPLIT], "left")
    result = patched.withColumn("_out", F.greatest(F.col("_inner"), F.col("_ranges_max")))
    drop = ["_inner", "_ranges_max", SPLIT, _HOT]
    if not keys:
        drop.append(_ALL)
    return result.drop(*drop).withColumnRenamed("_out", out_col)

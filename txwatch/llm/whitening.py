"""Whitening of embeddings: uncorrelated components with variance one, by falling variance.

Entries are rounded down to whole steps, so that sums over all rows are exact
in any order and however the rows are spread over tasks. Tasks add up the
products of their own centred rows; only these sums, as many as the square of
the vectors' width, come together. A pivoted Cholesky factor of the scatter
then goes through one-sided Jacobi rotations. They make its columns orthogonal:
the columns' squared lengths are the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

#: Entries of this many steps and more, either side of 0, count as not finite.
MOST_STEPS = 2.0 ** 50
#: Products of whole numbers up to this sum are exact as doubles.
EXACT = 2 ** 53


@dataclass
class Whitening:
    """Sums over ``n`` rows in steps, and the components as columns with their eigenvalues."""

    n: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    trace: float

    @property
    def centre(self) -> list[int]:
        return [round(s / self.n) if abs(s) < EXACT else s // self.n for s in self.sums]


def usable(column: pa.Array, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a vector of finite entries, and these vectors in whole steps; a shorter one ends in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * steps)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = pc.is_valid(column).to_numpy(zero_copy_only=False).copy()
    kept[row[~(np.abs(entries) < MOST_STEPS)]] = False
    out = np.zeros((len(column), lengths.max(initial=0)))
    usable_entries = kept[row]
    out[row[usable_entries], place[usable_entries]] = entries[usable_entries]
    return kept, out[kept]


def _summed(rows: DataFrame, vector: str, compute: Callable[[Iterator[pa.Array]], dict[tuple[int, int], object]],
            kind: str) -> dict[tuple[int, int], object]:
    """Sums over all tasks of the numbers that ``compute`` gives for the vectors of one, by (row, column)."""
    def run(batches):
        cells = compute(batch.column(0) for batch in batches)
        yield pa.RecordBatch.from_arrays([
            pa.array([i for i, _ in cells], pa.int32()), pa.array([j for _, j in cells], pa.int32()),
            pa.array(list(cells.values()), pa.decimal128(38, 0) if kind != "double" else pa.float64())], ["i", "j", "value"])

    parts = rows.select(F.col(f"`{vector}`").alias("vector")).mapInArrow(run, f"i int, j int, value {kind}")
    return {(r.i, r.j): r.value for r in parts.groupBy("i", "j").agg(F.sum("value").cast(kind).alias("value")).collect()}


def whole_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` for whole numbers, exactly, as Python integers."""
    most = int(np.abs(rows).max(initial=0)) ** 2
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    if most >= EXACT:
        exact = rows.astype(np.int64).astype(object)
        return total + exact.T @ exact
    size = max(1, min(len(rows), EXACT // max(most, 1)))
    for i in range(0, len(rows), size):
        part = rows[i:i + size]
        total = total + (part.T @ part).astype(np.int64).astype(object)
    return total


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = scatter, as many columns as the scatter has rank.

    Each step takes the row with the most variance left, so L is triangular
    but for the order of its rows.
    """
    size = len(scatter)
    left, factor, order = np.diag(scatter).copy(), np.zeros((size, size)), np.arange(size)
    least = left.max(initial=0) * size * np.finfo(float).eps
    for k in range(size):
        best = k + int(np.argmax(left[order[k:]]))
        if left[order[best]] <= least:
            return factor[:, :k]
        order[[k, best]] = order[[best, k]]
        pivot, rest = order[k], order[k + 1:]
        factor[pivot, k] = np.sqrt(left[pivot])
        factor[rest, k] = (scatter[rest, pivot] - factor[rest, :k] @ factor[pivot, :k]) / factor[pivot, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor with its columns rotated in pairs until all are orthogonal, longest first."""
    columns = factor.copy()
    count = columns.shape[1]
    ring = np.arange(count + count % 2)
    tolerance = np.finfo(float).eps * max(len(factor), 1)
    for _ in range(sweeps):
        worst = 0.0
        # Each round pairs all columns; turning the ring lets every pair meet once in a sweep.
        for _ in range(len(ring) - 1):
            one, two = ring[:len(ring) // 2], ring[::-1][:len(ring) // 2]
            real = (one < count) & (two < count)
            one, two = one[real], two[real]
            a, b = columns[:, one], columns[:, two]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            worst = max(worst, float((np.abs(ab) / np.sqrt(aa * bb)).max(initial=0)))
            lean = (bb - aa) / np.where(ab == 0, 1, 2 * ab)
            tangent = np.where(ab == 0, 0, np.where(lean < 0, -1, 1) / (np.abs(lean) + np.hypot(1, lean)))
            cosine = 1 / np.hypot(1, tangent)
            columns[:, one], columns[:, two] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if worst <= tolerance:
            break
    return columns[:, np.argsort(-(columns * columns).sum(0), kind="stable")]


def fit(rows: DataFrame, vector: str = "embedding", steps: int = 64) -> Whitening | None:
    """The components of all vectors, from two passes over ``rows``: sums, then products of centred rows.

    Rows without a vector, or with null or non-finite entries, take no part.
    Returns None if none is left. Directions without variance have no component.
    """
    def add(columns):
        n, total = 0, np.zeros(0, object)
        for column in columns:
            own = usable(column, steps)[1]
            n += len(own)
            more = own.astype(np.int64).astype(object).sum(axis=0) if len(own) else np.zeros(0, object)
            short, long = sorted((total, more), key=len)
            long[:len(short)] += short
            total = long
        return {(-1, 0): n} | {(i, 0): int(s) for i, s in enumerate(total)}

    sums = _summed(rows, vector, add, "decimal(38,0)")
    n, width = int(sums.pop((-1, 0), 0)), len(sums)
    if not n:
        return None
    fitted = Whitening(n, [int(sums[i, 0]) for i in range(width)], np.zeros((width, 0)), np.zeros(0), 0.0)
    centre = np.array(fitted.centre, np.float64)

    def multiply(columns):
        total = np.zeros((width + 1, width + 1), object)
        for column in columns:
            total = total + whole_products(_padded(usable(column, steps)[1], width, centre, ones=True))
        return {(i, j): int(total[i, j]) for i in range(width + 1) for j in range(i, width + 1)}

    cells = _summed(rows, vector, multiply, "decimal(38,0)")
    off = [int(cells[i, width]) for i in range(width)]
    scatter = np.array([[float(n * int(cells[min(i, j), max(i, j)]) - off[i] * off[j]) for j in range(width)]
                        for i in range(width)]) / n
    columns = one_sided_jacobi(pivoted_cholesky(scatter))
    lengths = np.sqrt((columns * columns).sum(0))
    return Whitening(n, fitted.sums, columns / lengths, lengths ** 2 / n, float(np.trace(scatter)) / n)


def _padded(own: np.ndarray, width: int, centre: np.ndarray, ones: bool = False) -> np.ndarray:
    """Centred vectors of the full width, with a column of ones behind them if asked for."""
    out = np.zeros((len(own), width + ones))
    out[:, :own.shape[1]] = own
    out[:, :width] -= centre
    if ones:
        out[:, width] = 1
    return out


def projected(own: np.ndarray, model: Whitening, most: int) -> np.ndarray:
    """Whitened coordinates of vectors in steps, for the first ``most`` components."""
    centre = model.centre
    rest = np.array([(s - c * model.n) / model.n for s, c in zip(model.sums, centre)])
    moved = _padded(own, len(centre), np.array(centre, np.float64)) - rest
    return moved @ (model.components[:, :most] / np.sqrt(model.values[:most]))


def identity_error(rows: DataFrame, model: Whitening, most: int, vector: str = "embedding", steps: int = 64) -> float:
    """How far the covariance of all whitened rows is from the identity: its largest difference."""
    def multiply(columns):
        total = 0.0
        for column in columns:
            made = projected(usable(column, steps)[1], model, most)
            made = np.column_stack([made, np.ones(len(made))])
            total = total + made.T @ made
        return {(i, j): float(total[i, j]) for i in range(len(total)) for j in range(i, len(total))} if np.ndim(total) else {}

    # The whitened rows are centred to within rounding; what is left of their mean is taken off.
    cells = _summed(rows, vector, multiply, "double")
    width = min(most, len(model.values))
    mean = [cells[i, width] / model.n for i in range(width)]
    return max((abs(cells[i, j] / model.n - mean[i] * mean[j] - (i == j)) for i in range(width) for j in range(i, width)),
               default=0.0)


def whitened(rows: DataFrame, model: Whitening | None, most: int = 32, vector: str = "embedding", steps: int = 64,
             carry: list[str] | None = None) -> DataFrame:
    """Usable rows (or their columns ``carry``) as ``doc``, with ``out.whitened`` and ``out.deviation``.

    ``whitened`` holds the coordinates along the first ``most`` components.
    ``deviation`` is the squared distance from the mean in steps, times the
    squared number of rows, which makes it a whole number; it is null if it
    has over 38 digits.
    """
    carried = [c for c in rows.columns if carry is None or c in carry]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("doc"), F.col(f"`{vector}`").alias("vector"))
    made = T.StructType.fromDDL("whitened array<double>, deviation decimal(38,0)")
    schema = T.StructType([packed.schema["doc"], T.StructField("out", made)])
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    centre = model.centre
    off = np.array([s - c * model.n for s, c in zip(model.sums, centre)], object)

    def deviations(own):
        """(n * e - d) squared and summed, for centred rows e and what the centre leaves of the sums, d."""
        size = int(np.abs(own).max(initial=0)) + 1
        kind = np.int64 if len(centre) * (2 * model.n * size) ** 2 < 2 ** 63 else object
        apart = model.n * own.astype(np.int64).astype(kind) - off.astype(kind)
        return [d if abs(d) < 10 ** 38 else None for d in map(int, (apart * apart).sum(axis=1))]

    def run(batches):
        for batch in batches:
            kept, own = usable(batch.column(1), steps)
            coordinates = projected(own, model, most)
            values = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * coordinates.shape[1],
                                              pa.array(coordinates.ravel()))
            exact = pa.array(deviations(_padded(own, len(centre), np.array(centre, np.float64))), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(kept)), pa.StructArray.from_arrays(
                [values, exact], ["whitened", "deviation"])], ["doc", "out"])

    return packed.mapInArrow(run, schema)

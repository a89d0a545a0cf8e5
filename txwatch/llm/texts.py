"""Helpers shared by the text operators: Arrow batches of whole texts, stable word numbers, checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from txwatch.session import checkpoint_root

SLICE_BYTES = 2 << 20
MAX_CACHED_WORDS = 100_000


def slices(batch: pa.RecordBatch, sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``limit`` bytes; a longer text makes a part of its own."""
    if not batch.num_rows:
        return
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


def map_texts(docs: DataFrame, compute: Callable[..., dict[str, list]], fields: str,
              text: str = "text", also: str | None = None, carry: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, beside the struct ``out`` that ``compute`` makes of its text.

    ``compute`` gets the UTF-8 bytes of some whole texts (None for null) and
    returns one list or Arrow array per field of the DDL ``fields``. With ``also``, the values
    of that array column come as a second argument, structs as Arrow arrays. Nothing is shuffled, and
    columns of ``docs`` cannot clash with the new ones. ``carry`` names the
    columns that ``doc`` keeps, all by default; without the text, much less
    data goes back to the JVM.
    """
    made = T.StructType.fromDDL(fields)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    carried = T.StructType([f for f in packed.schema["doc"].dataType if carry is None or f.name in carry])
    schema = T.StructType([T.StructField("doc", carried, False), T.StructField("out", made)])

    def kept(doc):
        if carry is None:
            return doc
        fields = [f for f in doc.type if f.name in carry]
        return pa.StructArray.from_arrays([doc.field(f.name) for f in fields], fields=fields)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        kind = to_arrow_schema(made)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(0).field(text)), 0).to_numpy(zero_copy_only=False)
            for part in slices(batch, sizes):
                column = pc.struct_field(part.column(0), text).cast(pa.binary())
                more = [[x.values if pa.types.is_struct(x.type.value_type) else x.values.to_numpy()
                         for x in part.column(0).field(also)]] if also else []
                result = compute(column.to_pylist(), *more)
                arrays = [own.cast(f.type) if isinstance(own := result[f.name], pa.Array) else pa.array(own, type=f.type)
                          for f in kind]
                yield pa.RecordBatch.from_arrays(
                    [kept(part.column(0)), pa.StructArray.from_arrays(arrays, fields=list(kind))], ["doc", "out"])

    return packed.mapInArrow(run, schema)


class WordNumbers(dict):
    """Stable 64-bit numbers of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word, 7)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, which outlives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()

"""Shared steps of the operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts are worked on in slices of about this many bytes, however long the batch is.
SLICE_BYTES = 4 << 20


def col(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(df: DataFrame, *taken: str) -> list[str]:
    """The columns of ``df`` whose names differ from ``taken``, as Spark compares names."""
    lower = {x.lower() for x in taken}
    return [c for c in df.columns if c.lower() not in lower]


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_columns(
    df: DataFrame, source: str | list[str], outputs: str, work: Callable[..., list[pa.Array]], slice_bytes: int = SLICE_BYTES, arrow: bool = False
) -> DataFrame:
    """``df`` with columns that ``work`` makes from the column ``source``, or from several.

    ``outputs`` names them as DDL; ``work`` gets the values of some rows, a
    list for each source (an Arrow array with ``arrow``), and returns one Arrow
    array per output. A column of ``df`` that has an output's name is replaced.
    """
    sources = [source] if isinstance(source, str) else source
    made = T.StructType.fromDDL(outputs).fields
    kept = others(df, *(f.name for f in made))
    read = kept + [s for s in sources if s not in kept]
    at, n = [read.index(s) for s in sources], len(kept)
    schema = T.StructType([df.schema[c] for c in kept] + made)
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at[0], slice_bytes):
                yield pa.RecordBatch.from_arrays([*part.columns[:n], *work(*(part.column(i) if arrow else part.column(i).to_pylist() for i in at))], names=names)

    return df.select(*map(col, read)).mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, at: int, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``limit`` bytes of the column ``at``, a longer value alone."""
    if not batch.num_rows:
        return
    column = batch.column(at)
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


_held: dict = {}


def once(key: str, make: Callable):
    """An object that a worker process makes once and keeps between tasks; a new key replaces the last."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


class WordCache(dict):
    """What an encoder makes of each word, kept from batch to batch.

    ``encode`` gets a list of words and returns a value for each. The cache
    starts with ``start``, and starts anew once it holds over ``most`` words;
    words of over ``longest`` characters stay for one batch only.
    """

    def __init__(self, encode: Callable[[list], Iterable], start: dict | None = None, most: int = 400_000, longest: int = 64):
        super().__init__(start or {})
        self.encode, self.start, self.most, self.longest, self.passing = encode, start or {}, most, longest, []

    def learn(self, words: set) -> None:
        """Make sure that every one of ``words`` is present."""
        for w in self.passing:
            self.pop(w, None)
        if len(self) > self.most + len(self.start):
            self.clear()
            self.update(self.start)
        new = [w for w in words if w not in self]
        self.passing = [w for w in new if len(w) > self.longest]
        self.update(zip(new, self.encode(new), strict=True))


class KnownWords(dict):
    """What ``encode`` makes of each word, made when a word is first asked for and kept.

    It starts anew once it holds ``most`` words; words of over ``longest`` characters aren't kept.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int, longest: int = 64):
        super().__init__()
        self.encode, self.most, self.longest = encode, most, longest

    def __missing__(self, word: str) -> bytes:
        found = self.encode(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = found
        return found


def int_lists(values: list[bytes], type_: pa.DataType) -> pa.Array:
    """An Arrow array of lists from the raw little-endian numbers of each row."""
    width = type_.bit_width // 8
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) // width for v in values], out=offsets[1:])
    data = pa.Array.from_buffers(type_, int(offsets[-1]), [None, pa.py_buffer(b"".join(values))])
    return pa.ListArray.from_arrays(pa.array(offsets), data)

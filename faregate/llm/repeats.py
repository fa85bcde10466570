"""Removal of long strings that occur more than once in a corpus, byte by byte.

A string of ``length`` bytes is repeated if it starts at two places, in one
text or in two. All such windows are found exactly, without comparing texts
in pairs:

1. Each window has an anchor: of the shorter grams in it, the one with the
   smallest hash. Consecutive windows with the same anchor form a segment.
   Equal windows have equal anchors, so only segments around equal anchors
   can share one, and no two windows of a segment are equal.
2. Segments are counted by the hashes of their anchor and content. A segment
   that occurs twice is repeated throughout. Around an anchor with different
   segments, one of each kind is compared with the others.
3. The comparison builds an enhanced suffix array of such segments. A stack
   scan over its common prefixes gives the interval tree, and intervals whose
   occurrences have different bytes before them are the maximal repeats,
   each with all its occurrences.
4. Anchors with very many different segments are not brought together; their
   windows are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.suffixes import suffix_array
from faregate.llm.texts import SLICE_BYTES, add_columns, col, others, slices, unused
from faregate.operators.joins import materialize

#: Bytes of the grams that can be anchors.
GRAM = 100
#: So many different segments of one anchor, about 2 MB, are compared in one suffix array, which takes
#: some 250 MB of memory. Anchors with more are resolved by counting windows.
COMPARED = 4096
COMPARED_BYTES = 1 << 20  # segments of about so many bytes share a suffix array

SPAN = 1 << 20  # windows of a long text that are hashed at once

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64


@cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2 ** 64."""
    factors = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64).repeat(n, axis=1)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A well mixed hash of each run of ``size`` bytes."""
    up, down = powers(1 << max(16, int(len(text)).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[: len(text)], dtype=np.uint64)])
    hashes = (total[size:] - total[:-size]) * down[: len(text) - size + 1]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    return hashes ^ hashes >> np.uint64(31)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def segments(text: bytes, length: int, gram: int, span: int = SPAN) -> Iterator[tuple[int, int, int, int]]:
    """For each segment its anchor's hash, the hash of its content, its start and its number of windows.

    Long texts are hashed in spans; a span starts with the last segment of the one before, whose end is beyond it.
    """
    at, last = 0, len(text) - length  # starts of windows
    while at <= last:
        hashes = gram_hashes(np.frombuffer(text, np.uint8, count=min(span + length - 1, len(text) - at), offset=at), gram)
        smallest = sliding_minimum(hashes, length - gram + 1)
        passed = hashes[: len(smallest) - 1] == smallest[:-1]  # the anchor itself drops out, though an equal gram may follow
        first = np.flatnonzero(np.append(True, passed | (smallest[1:] != smallest[:-1])))
        windows = np.diff(np.append(first, len(smallest)))
        complete = len(first) if at + len(smallest) > last else len(first) - 1
        for anchor, start, n in zip(smallest[first[:complete]].view(np.int64).tolist(), (first + at).tolist(), windows.tolist(), strict=False):
            yield anchor, xxhash.xxh3_64_intdigest(text[start : start + n + length - 1]) - (1 << 63), start, n
        at += len(smallest) if complete == len(first) else int(first[-1])


def text_segments(length: int, gram: int, texts: list[str | None]) -> list[pa.Array]:
    """The segments of each text; equal ones that follow each other, as in runs of one character or word, are one row with their number in ``times``."""
    rows = []
    for text in texts:
        alike = groupby(segments((text or "").encode("utf-8", "surrogatepass"), length, gram), key=lambda s: (*s[:2], s[3]))
        rows.append([])
        for (anchor, content, windows), same in alike:
            start, times = next(same)[2], 1 + sum(1 for _ in same)
            rows[-1].append({"anchor": anchor, "content": content, "start": start, "windows": windows, "times": times})
    return [pa.array(rows, pa.list_(pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("times", pa.int32())])))]


def list_segments(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of each text in rows of ``key``, ``check`` and ``text``; the texts aren't sent back."""
    for batch in batches:
        for part in slices(batch, 2, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*part.columns[:2], *text_segments(length, GRAM, part.column(2).to_pylist())], names=["key", "check", "segments"])


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes from the places ``a`` and ``b`` on are equal, at most ``most``."""
    padded = np.append(text, np.zeros(8, np.uint8))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(np.uint64).ravel()
    same, live = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(live):
        live = live[eight[a[live] + same[live]] == eight[b[live] + same[live]]]
        same[live] += 8
        live = live[same[live] < most[live]]
    for _ in range(7):
        at = np.minimum(same, most)
        same += (same < most) & (padded[a + at] == padded[b + at])
    return np.minimum(same, most)


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each maximal repeat of at least ``least`` bytes: its length and all its places in the joined texts.

    Repeats don't cross from one text into the next. One is maximal if it
    can't be made longer to the right, nor to the left, without losing a place.
    """
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"".join(texts), np.uint8)
    # with a 0 behind each text, and bytes from 1 on
    shifts = np.repeat(np.arange(len(texts)), sizes)
    marked = np.zeros(len(joined) + len(texts), np.int64)
    marked[np.arange(len(joined)) + shifts] = joined.astype(np.int64) + 1
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(joined))  # bytes up to the text's end
    order, _ = suffix_array(marked, 9)
    places = np.full(len(marked), -1)
    places[np.arange(len(joined)) + shifts] = np.arange(len(joined))
    order = places[order]
    order = order[order >= 0]
    order = order[left[order] >= least]
    if len(order) < 2:
        return
    common = common_prefixes(joined, order[:-1], order[1:], np.minimum(left[order[:-1]], left[order[1:]]))
    starts = np.zeros(len(joined) + 1, bool)
    starts[np.cumsum(sizes) - sizes] = True
    before = np.where(starts[order], -1 - order, joined[order - 1])  # what precedes a text's start differs from all else
    changes = np.concatenate([[0, 0], np.cumsum(before[1:] != before[:-1])])[1:]
    stack: list[tuple[int, int]] = []  # open intervals: common prefix, first place
    near = np.flatnonzero(np.append(common >= least, True) | np.append(False, common >= least))
    for i in near.tolist():  # common[i] is between the suffixes i and i + 1
        now = int(common[i]) if i < len(common) and common[i] >= least else 0
        first = i
        while stack and stack[-1][0] > now:
            length, first = stack.pop()
            if changes[i] > changes[first]:
                yield length, order[first : i + 1]
        if now and (not stack or stack[-1][0] < now):
            stack.append((now, first))


def repeated_windows(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """For each text the runs of windows that occur twice among all texts: the text's number, the first and the last."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    marks = np.zeros(int(ends[-1]) + 1, np.int64)
    for size, places in maximal_repeats(texts, length):
        marks[places] += 1
        marks[places + size - length + 1] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(marks) > 0, [0]])))
    for a, b in edges.reshape(-1, 2).tolist():
        text = int(np.searchsorted(ends, a, side="right"))
        yield text, a - int(ends[text] - sizes[text]), b - 1 - int(ends[text] - sizes[text])


def compare_segments(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows in rows of ``anchor``, ``content`` and ``piece``, sorted by anchor."""

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        runs = [(*rows[i][:2], a, b) for i, a, b in repeated_windows([r[2] for r in rows], length)]
        columns = list(zip(*runs, strict=True)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["anchor", "content", "first", "last"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size > COMPARED_BYTES and row[0] != held[-1][0]:
                yield compared(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield compared(held)


def repeated_runs(rows: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows (``anchor``, ``content``, ``first``, ``last``) for the segments ``found`` in ``rows``."""
    kinds = materialize(found.groupBy("anchor", "content").agg(F.sum("times").alias("times"), *(F.first(c).alias(c) for c in ("key", "check", "start", "windows"))))
    whole = kinds.where("times > 1").select("anchor", "content", F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))
    mixed = materialize(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    wanted = kinds.join(mixed, "anchor").groupBy("key", "check").agg(F.collect_list(F.struct("anchor", "content", "kinds", "start", "windows")).alias("wanted"))
    pieces = rows.join(wanted, ["key", "check"]).select("raw", F.explode("wanted").alias("w"))
    pieces = materialize(pieces.select("w.anchor", "w.content", "w.kinds", F.expr(f"substring(raw, w.start + 1, w.windows + {length - 1})").alias("piece")))

    few = pieces.where(F.col("kinds") <= COMPARED).select("anchor", "content", "piece").repartition("anchor").sortWithinPartitions("anchor")
    compared = few.mapInArrow(partial(compare_segments, length), "anchor long, content long, first int, last int")

    many = pieces.where(F.col("kinds") > COMPARED)
    windows = many.select("anchor", "content", "piece", F.explode(F.expr(f"sequence(0, length(piece) - {length})")).alias("first"))
    windows = windows.select("anchor", "content", "first", F.unhex(F.md5(F.expr(f"substring(piece, first + 1, {length})"))).alias("window"))
    windows = materialize(windows)
    twice = windows.groupBy("window").agg(F.count("*").alias("times")).where("times > 1")
    counted = windows.join(twice, "window").select("anchor", "content", "first", F.col("first").alias("last"))
    return whole.unionByName(compared).unionByName(counted)


def cut(length: int, texts: list[bytes | None], runs: list[list[dict] | None]) -> list[pa.Array]:
    kept, removed = [], []
    for text, found in zip(texts, runs, strict=True):
        spans: list[list[int]] = []
        for first, last in sorted((r["first"], r["last"]) for r in found or ()):
            if spans and first <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], last + length)
            else:
                spans.append([first, last + length])
        edges = [0, *(x for s in spans for x in s), len(text or b"")]
        kept.append(None if text is None else b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        removed.append([{"start": a, "end": b} for a, b in spans])
    return [pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]


def remove_repeats(df: DataFrame, id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """``df`` with ``kept``, the bytes of each whole text that no repeated string covers, and the ``removed`` byte ranges.

    Every occurrence goes, the first too. Texts are judged as they came in,
    and strings don't cross from one into the next. Texts of under ``length``
    bytes stay whole, a missing one missing. Rows are told apart by ``id`` and
    text; rows equal in both are copies of each other, so what they hold is
    repeated. All rows and other columns are kept; existing columns of the new names are replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings must have {2 * GRAM} bytes at least")
    source = df.select(*map(col, others(df, "kept", "removed")))
    key, check, raw, places = (unused(source, name) for name in ("text_hash", "row_hash", "text_bytes", "repeat_runs"))
    keyed = source.withColumns({key: F.xxhash64(col(text)), check: F.xxhash64(col(id), col(text))})
    rows = keyed.select(F.col(key).alias("key"), F.col(check).alias("check"), col(text).alias("text"))
    listed = rows.mapInArrow(partial(list_segments, length), "key long, check long, segments array<struct<anchor:long,content:long,start:int,windows:int,times:int>>")
    found = materialize(listed.select("key", "check", F.explode("segments").alias("s")).select("key", "check", "s.*"))
    runs = materialize(repeated_runs(rows.select("key", "check", F.col("text").cast("binary").alias("raw")), found, length))
    first, last = F.col("start") + F.col("first"), F.col("start") + F.col("last") + (F.col("times") - 1) * F.col("windows")
    runs = found.join(runs, ["anchor", "content"]).groupBy("key", "check").agg(F.collect_set(F.struct(first.alias("first"), last.alias("last"))).alias("runs"))
    joined = keyed.join(runs.withColumnsRenamed({"key": key, "check": check, "runs": places}), [key, check], "left").withColumn(raw, col(text).cast("binary"))
    done = add_columns(joined.drop(key, check), [raw, places], "kept binary, removed array<struct<start:int,end:int>>", partial(cut, length))
    return done.drop(raw, places)

"""Benchmark passages in training texts, found with an FM-index of each shard.

A shard is a slice of a task's documents. Its words become numbers, those
that no benchmark phrase has become a separator, and runs of separators
shrink to one. The shard's Burrows-Wheeler transform goes into a wavelet
matrix, whose ranks answer the backward search for all phrases at once.
Occurrences are located by walking back to the nearest sampled suffix
position, and overlapping ones merge into spans.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faregate.llm.suffixes import suffix_array
from faregate.llm.texts import add_columns, col

#: Lower case for A-Z; a blank for every other ASCII character that isn't a letter or digit.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
SEPARATOR, FIRST_WORD = 1, 2  # 0 ends a shard
SAMPLED = 8  # every so many text positions are kept for locating
#: The phrases go to every task, so a benchmark of more words than this has to be searched in parts.
MOST_WORDS = 20_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class WaveletMatrix:
    """Ranks in a sequence of numbers below ``2 ** bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)  # ones before each place
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value occurs before each end."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = value >> bit & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        value = np.zeros_like(at)
        for _, before, zeros in self.levels:
            one = before[at + 1] - before[at]
            value = value << 1 | one
            at = np.where(one == 1, zeros + before[at], at - before[at])
        return value


class FMIndex:
    """Finds phrases in a sequence of numbers that ends with its only 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        bits = max(2, int(alphabet).bit_length())
        order, _ = suffix_array(symbols, bits)
        self.bwt = WaveletMatrix(symbols[order - 1].astype(np.int64), bits)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        self.sampled = np.where(order % SAMPLED == 0, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase (a row, filled up with -1 on the right) the suffixes it begins, from low to high."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled), np.int64)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column >= 0) & (low < high))
            symbol = column[live]
            low[live] = self.smaller[symbol] + self.bwt.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.bwt.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Where in the sequence the suffixes at these places start."""
        found, steps = np.full(len(places), -1), np.zeros(len(places), np.int64)
        places, open_ = places.copy(), np.arange(len(places))
        while len(open_):
            known = self.sampled[places[open_]]
            done = known >= 0
            found[open_[done]] = known[done] + steps[open_[done]]
            open_ = open_[~done]
            symbol = self.bwt.access(places[open_])
            places[open_] = self.smaller[symbol] + self.bwt.rank(symbol, places[open_])
            steps[open_] += 1
        return found


class Phrases:
    """The distinct phrases of a benchmark as numbers, and the items each belongs to."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple, set] = {}
        for item, words in items:
            ids = [self.number.setdefault(w, len(self.number) + FIRST_WORD) for w in words]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + window]), set()).add(item)
        self.owners = [sorted(o - {None}) for o in owners.values()]
        self.length = np.array([len(p) for p in owners], np.int64)
        self.table = np.array([p + (-1,) * (window - len(p)) for p in owners], np.int64).reshape(-1, window)


def find_phrases(shared, texts: list[str | None]) -> list[pa.Array]:
    phrases: Phrases = shared.value
    words = [words_of(t) for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(counts + 1)  # a separator follows each document
    known = phrases.number.get
    symbols = np.fromiter((s for row in words for s in (*(known(w, SEPARATOR) for w in row), SEPARATOR)), np.int64, int(ends[-1]))
    kept = np.flatnonzero((symbols != SEPARATOR) | np.append(True, symbols[:-1] != SEPARATOR))
    marks = np.zeros(len(symbols) + 1, np.int64)
    owners: list[set] = [set() for _ in texts]
    if len(phrases.table) and len(kept) > 1:
        index = FMIndex(np.append(symbols[kept], 0), len(phrases.number) + FIRST_WORD)
        low, high = index.search(phrases.table)
        which = np.repeat(np.arange(len(low)), high - low)
        within = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        starts = kept[index.locate(low[which] + within)]
        np.add.at(marks, starts, 1)
        np.add.at(marks, starts + phrases.length[which], -1)
        documents = np.searchsorted(ends, starts, side="right")
        for document, phrase in np.unique(np.stack([documents, which]), axis=1).T.tolist():
            owners[document].update(phrases.owners[phrase])
    hit = np.cumsum(marks)[:-1] > 0
    n_hit = np.add.reduceat(hit, ends - counts - 1, dtype=np.int64)
    spans = [character_spans(t, hit[e - n - 1 : e - 1]) if h else [] for t, e, n, h in zip(texts, ends, counts, n_hit, strict=True)]
    return [pa.array(counts), pa.array(n_hit), pa.array([sorted(o) for o in owners], pa.list_(pa.string())), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]


def character_spans(text: str, hit: np.ndarray) -> list[dict]:
    """The runs of hit words as character ranges of the text."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    length = lambda end: len(raw[:end].decode("utf-8", "surrogatepass"))
    return [{"start": length(places[a][0]), "end": length(places[b - 1][1])} for a, b in edges.reshape(-1, 2).tolist()]


def find_benchmark(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 13) -> DataFrame:
    """``df`` with what each whole text shares with a benchmark's items.

    New columns: ``n_words``, ``n_hit`` (words inside a shared phrase),
    ``items`` (their ids as strings, sorted as such) and ``spans`` (the merged
    phrases as character ranges, ready for removal). A phrase is any
    ``window`` consecutive words of an item, or a shorter item as a whole;
    case and punctuation don't count. Missing or empty texts have no words. An
    item without an id marks words but isn't listed. All rows and other
    columns are kept; existing columns of the new names are replaced.
    """
    rows, total = [], 0
    for name, value in benchmark.select(col(item).cast("string"), col(item_text)).toLocalIterator():
        rows.append((name, words_of(value)))
        total += len(rows[-1][1])
        if total > MOST_WORDS:
            raise ValueError(f"the benchmark has over {MOST_WORDS} words; search for its items in parts")
    shared = df.sparkSession.sparkContext.broadcast(Phrases(rows, window))
    outputs = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
    return add_columns(df, text, outputs, partial(find_phrases, shared))

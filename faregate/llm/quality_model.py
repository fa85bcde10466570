"""Quality scores from a generalised additive model with pairwise interactions.

A text is described by a few measures. Each has a lookup table with a value
for each of its bins, and the pairs of measures that explain most of what is
left have tables of two dimensions. A score is the sum of the values looked
up, so every part of it can be read off a table.

The tables are learned by cyclic boosting: turn by turn, each measure adds a
shallow tree, fitted to what all tables so far leave unexplained, to its own.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import combinations
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faregate.llm.labelled import sample_labelled
from faregate.llm.texts import add_columns

MEASURES = (
    "log_words", "word_length", "distinct_words", "repeated_next_words", "capitals", "digits", "symbols",
    "exclamation_marks", "sentence_ends", "beyond_ascii", "words_a_line", "repeated_lines",
)
SYMBOLS = b"#*$%&|<>@\\^_`{}~=+/"
SAMPLE_ROWS = 12_000  # about so many labelled texts are read
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 50, 0.15
LEAST_ROWS = 5.0  # a leaf needs about so many texts
WINDOW = 500


def distinct_share(words: list[bytes]) -> float:
    """The share of different words, averaged over windows of equal length that cover the text.

    The share falls with length, so it is taken where texts compare. The last window ends with the text.
    """
    starts = [*range(0, len(words) - WINDOW, WINDOW), max(len(words) - WINDOW, 0)]
    return sum(len(set(words[s : s + WINDOW])) for s in starts) / (len(starts) * min(max(len(words), 1), WINDOW))


def measure(text: str | None) -> list[float]:
    """The measures of a text, most of them as shares of its words or letters."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    total = lambda chars: int(counts[np.frombuffer(chars, np.uint8)].sum())
    capitals, small = int(counts[65:91].sum()), int(counts[97:123].sum())
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line]
    n, size = max(len(words), 1), max(len(raw), 1)
    return [
        np.log1p(len(words)), len(raw) / n, distinct_share(words), sum(map(eq, words, words[1:])) / n, capitals / max(capitals + small, 1), int(counts[48:58].sum()) / size,
        total(SYMBOLS) / n, total(b"!") / n, total(b".?!") / n, int(counts[128:].sum()) / size, n / max(len(lines), 1), 1 - len(set(lines)) / max(len(lines), 1),
    ]


class Model(NamedTuple):
    bias: float
    edges: list[np.ndarray]  # between the bins of each measure
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    grids: list[np.ndarray]

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, measures.T, strict=True)])

    def logits(self, measures: np.ndarray) -> np.ndarray:
        bins = self.bins(measures)
        coarse = bins * PAIR_BINS // BINS
        single = sum(table[b] for table, b in zip(self.tables, bins, strict=True))
        return self.bias + single + sum((grid[coarse[i], coarse[j]] for (i, j), grid in zip(self.pairs, self.grids, strict=True)), np.zeros(len(measures)))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def worth(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """How much the loss falls if texts with these sums of first and second derivatives get a leaf."""
    return slope**2 / (curve + 1)


def best_cut(slope: np.ndarray, curve: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Along the last axis, where to cut a row of bins in two and how much that gains."""
    before = [np.cumsum(x, axis=-1)[..., :-1] for x in (slope, curve, count)]
    after = [x.sum(axis=-1, keepdims=True) - b for x, b in zip((slope, curve, count), before, strict=True)]
    gain = worth(*before[:2]) + worth(*after[:2]) - worth(slope.sum(axis=-1), curve.sum(axis=-1))[..., None]
    gain = np.where((before[2] >= LEAST_ROWS) & (after[2] >= LEAST_ROWS), gain, 0)
    at = gain.argmax(axis=-1)
    return at + 1, np.take_along_axis(gain, at[..., None], -1)[..., 0]


def tree(slope: np.ndarray, curve: np.ndarray, count: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step of each bin by a tree of up to ``2 ** depth`` leaves."""
    if depth and len(slope) > 1:
        at, gain = best_cut(slope, curve, count)
        if gain > 0:
            return np.concatenate([tree(slope[part], curve[part], count[part], depth - 1) for part in (slice(at), slice(at, None))])
    return np.full(len(slope), -slope.sum() / (curve.sum() + 1))


def pair_tree(slope: np.ndarray, curve: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, float]:
    """The step of each cell by a cut along the first axis and one on each side along the second; and what it gains."""
    sides = [np.stack([np.cumsum(x, axis=0)[:-1], x.sum(axis=0) - np.cumsum(x, axis=0)[:-1]]) for x in (slope, curve, count)]
    gain = best_cut(*sides)[1].sum(axis=0) + worth(sides[0].sum(axis=-1), sides[1].sum(axis=-1)).sum(axis=0)
    first = int(gain.argmax())
    steps = [np.tile(tree(*(x[side, first] for x in sides), depth=1), (rows, 1)) for side, rows in ((0, first + 1), (1, len(slope) - first - 1))]
    return np.concatenate(steps), float(gain[first] - worth(slope.sum(), curve.sum()))


def fit(measures: np.ndarray, labels: np.ndarray) -> Model:
    """Learn from measures (a row for each text) and labels of 0 or 1."""
    n, width = len(labels), len(MEASURES)
    bias = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.empty(0) for x in measures.T]
    model = Model(bias, edges, [np.zeros(BINS) for _ in range(width)], [], [])
    if not n:
        return model
    bins = model.bins(measures)
    logits = np.full(n, bias)

    def sums(at: np.ndarray, size: int) -> list[np.ndarray]:
        chance = sigmoid(logits)
        return [np.bincount(at, weights, size) for weights in (chance - labels, chance * (1 - chance), None)]

    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins, strict=True):
            step = RATE * tree(*sums(at, BINS))
            table += step
            logits += step[at]

    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in (p for a, b in combinations(range(width), 2) for p in ((a, b), (b, a)))}
    grid = lambda pair: [x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cells[pair], PAIR_BINS**2)]
    gains = {pair: pair_tree(*grid(pair))[1] for pair in cells}
    for pair in sorted(gains, key=gains.get, reverse=True):
        if len(model.pairs) < PAIRS and pair[::-1] not in model.pairs:
            model.pairs.append(pair)
            model.grids.append(np.zeros((PAIR_BINS, PAIR_BINS)))
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.grids, strict=True):
            step = RATE * pair_tree(*grid(pair))[0]
            table += step
            logits += step.ravel()[cells[pair]]
    return model


def measure_texts(texts: Iterable[str | None]) -> np.ndarray:
    return np.array([measure(t) for t in texts], np.float64).reshape(-1, len(MEASURES))


def measured(texts: list[str | None]) -> list[pa.Array]:
    return [pa.array(measure_texts(texts).tolist(), pa.list_(pa.float64()))]


def train(df: DataFrame, labels: DataFrame, label: str = "quality", id: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on about ``sample_rows`` of the texts that ``labels`` calls good (1) or bad (0).

    Rows without a text or label are left out. Without any labelled row every text scores 0.5.
    """
    rows = sample_labelled(df, labels, label, sample_rows, id, text)
    table = add_columns(rows, "text", "measures array<double>", measured).select("label", "measures").orderBy("measures", "label").toArrow()
    values = table.column("measures").combine_chunks().flatten().to_numpy() if len(table) else np.empty(0)
    return fit(values.reshape(-1, len(MEASURES)), table.column("label").to_numpy().astype(np.float64))


def score_texts(shared, texts: list[str | None]) -> list[pa.Array]:
    return [pa.array(sigmoid(shared.value.logits(measure_texts(texts))))]


def score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``df`` with ``quality`` (0 to 1, higher: more likely good) from each whole text.

    A missing text scores like an empty one. All rows and other columns are kept; an existing ``quality`` is replaced.
    """
    return add_columns(df, text, "quality double", partial(score_texts, df.sparkSession.sparkContext.broadcast(model)))

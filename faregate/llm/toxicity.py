"""Toxicity scores from a counterfactual-regularised linear classifier.

Logistic regression on the words of a text and on their first letters, which
inflected and compound forms share. For every labelled text that
names an identity group, a counterfactual is made by swapping the group for
another; training also penalises the difference between the two scores, so
that a neutral mention of a group doesn't count as toxic.
"""

from __future__ import annotations

import re
import zlib
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faregate.llm.labelled import sample_labelled
from faregate.llm.texts import WordCache, add_columns, once

#: Words for groups of people, in English, German, French and Spanish. Each is swapped for the next in its line.
IDENTITY_TERMS = """
women men girls boys
woman man girl boy
gay lesbian straight bisexual transgender
muslim christian jewish hindu buddhist atheist
muslims christians jews hindus buddhists atheists
black white asian latino african european
immigrants refugees foreigners locals
blind deaf disabled
frauen männer mädchen jungen
muslime christen juden buddhisten
schwule lesben heterosexuelle
femmes hommes filles garçons
musulmans chrétiens juifs bouddhistes
mujeres hombres niñas niños
musulmanes cristianos judíos budistas
"""
GROUPS = [line.split() for line in IDENTITY_TERMS.strip().splitlines()]
SWAPS = {a: b for group in GROUPS for a, b in zip(group, [*group[1:], group[0]], strict=True)}

BUCKETS = 1 << 20  # words and stems are numbered by a hash
STEM = 4  # letters of a word's stem
FEATURES = 2048  # buckets used at most: those that best tell the classes apart
LEAST_ERRORS = 3.5  # by so many standard errors their share of texts has to differ; a small sample has many chance differences
SAMPLE_ROWS = 12_000  # about so many labelled texts are read
WORD = re.compile(r"\w+")


class Model(NamedTuple):
    buckets: np.ndarray  # ascending
    weights: np.ndarray
    bias: float


def word_features(word: str) -> tuple[int, int]:
    """The buckets of a word and of its stem."""
    number = lambda x: zlib.crc32(x.encode("utf-8", "surrogatepass")) % BUCKETS
    return number(word), number(word[:STEM] + "*")


def text_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def word_buckets(texts: list[str | None]) -> list[pa.Array]:
    """For each text the buckets of its words, and of its words after the swap if it names a group."""
    buckets = once("buckets", lambda: WordCache(lambda words: map(word_features, words)))
    plain, swapped = [], []
    for text in texts:
        words = text_words(text or "")
        other = {SWAPS.get(w, w) for w in words} if not words.isdisjoint(SWAPS) else None
        buckets.learn(words | (other or set()))
        plain.append(sorted({b for w in words for b in buckets[w]}))
        swapped.append(None if other is None else sorted({b for w in other for b in buckets[w]}))
    return [pa.array(plain, pa.list_(pa.int32())), pa.array(swapped, pa.list_(pa.int32()))]


def sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, values, n)


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(plain: list, swapped: list, labels: np.ndarray, fairness: float = 5.0, ridge: float = 1e-5, steps: int = 120) -> Model:
    """Minimise log loss + ``fairness`` * squared score change under the swap + ``ridge`` * squared weights.

    Features are up to FEATURES buckets whose share of texts differs most between the classes, in standard errors.
    """
    n = len(labels)
    if not n:
        return Model(np.empty(0, np.int64), np.empty(0), -5.0)
    flat = lambda rows: (np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64))
    row, seen = flat(plain)
    toxic = max(labels.sum(), 1)
    clean, texts = max(n - toxic, 1), np.bincount(seen, minlength=BUCKETS)
    share = np.bincount(seen, labels[row] / toxic, BUCKETS) - np.bincount(seen, (1 - labels[row]) / clean, BUCKETS)
    error = np.sqrt((texts + 1) / n * (1 - texts / (n + 1)) * (1 / toxic + 1 / clean))  # of a share that doesn't differ
    telling = np.abs(share) / error
    used = np.argsort(-telling, kind="stable")[:FEATURES]
    used = np.sort(used[telling[used] > LEAST_ERRORS])
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))

    def matrix(rows: list) -> tuple[np.ndarray, np.ndarray]:
        row, seen = flat(rows)
        keep = place[seen] >= 0
        return row[keep], place[seen[keep]]

    row, x = matrix(plain)
    paired = np.array([i for i, s in enumerate(swapped) if s is not None], np.int64)
    other_row, other_x = matrix([swapped[i] for i in paired])
    back = np.full(n, -1)
    back[paired] = np.arange(len(paired))
    own = back[row] >= 0
    own_row, own_x = back[row[own]], x[own]

    w, bias = np.zeros(len(used)), float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):  # Adam on all rows
        error = (sigmoid(sums(w[x], row, n) + bias) - labels) / n
        slope = sums(error[row], x, len(w)) + 2 * ridge * w
        bias_slope = error.sum()
        if len(paired):
            m = len(paired)
            a = sigmoid(sums(w[own_x], own_row, m) + bias)
            b = sigmoid(sums(w[other_x], other_row, m) + bias)
            change = 2 * fairness * (a - b) / m
            da, db = change * a * (1 - a), change * b * (1 - b)
            slope += sums(da[own_row], own_x, len(w)) - sums(db[other_row], other_x, len(w))
            bias_slope += (da - db).sum()
        g = np.append(slope, bias_slope)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        move = 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return Model(used, w, float(bias))


def train(df: DataFrame, labels: DataFrame, label: str = "toxic", id: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS, **options) -> Model:
    """Fit on about ``sample_rows`` of the texts that ``labels`` calls toxic (1) or not (0).

    Rows without a text or label are left out. Without any labelled row every
    text gets the same low score. ``options`` go to ``fit``.
    """
    rows = sample_labelled(df, labels, label, sample_rows, id, text)
    table = add_columns(rows, "text", "plain array<int>, swapped array<int>", word_buckets).select("label", "plain", "swapped").toArrow()
    lists = lambda name: [None if v is None or not v.is_valid else v.values.to_numpy() for v in table.column(name)]
    return fit(lists("plain"), lists("swapped"), table.column("label").to_numpy().astype(np.float64), **options)


def score_texts(shared, key: str, texts: list[str | None]) -> list[pa.Array]:
    model: Model = shared.value

    def load() -> WordCache:
        weight = dict(zip(model.buckets.tolist(), model.weights.tolist(), strict=True))
        return WordCache(lambda words: ([(b, weight[b]) for b in word_features(w) if b in weight] for w in words))

    known = once(key, load)
    scores = []
    for text in texts:
        words = text_words(text or "")
        known.learn(words)
        scores.append(float(sigmoid(model.bias + sum(dict(chain.from_iterable(map(known.__getitem__, words))).values()))))  # each bucket once
    return [pa.array(scores, pa.float64())]


def score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``df`` with ``toxicity`` (0 to 1, higher: more likely toxic) from each whole text.

    A missing or empty text gets the score of a text without any telling
    word. All rows and other columns are kept; an existing ``toxicity`` is replaced.
    """
    key = f"toxicity {zlib.crc32(model.weights.tobytes())} {model.bias}"
    return add_columns(df, text, "toxicity double", partial(score_texts, df.sparkSession.sparkContext.broadcast(model), key))

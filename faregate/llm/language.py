"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three
characters, words padded with a blank). A document gets the language whose
profile ranks its own most frequent n-grams most alike: the out-of-place
distance sums the differences in rank, and an n-gram that the profile lacks
counts as the profile's whole length.
"""

from __future__ import annotations

import sys
from collections import Counter
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.texts import add_columns, col

UNDETERMINED = "und"
BLANK = ord(" ")
PROFILE_SIZE = 400
#: About so many labelled documents of each language are read for its profile.
SAMPLE_ROWS = 20_000


@cache
def letter_codes() -> np.ndarray:
    """For each code point itself if it is a letter, else a blank."""
    codes = np.arange(sys.maxunicode + 1)
    codes[[i for i in codes.tolist() if not chr(i).isalpha()]] = BLANK
    return codes


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, in ascending order, and how often each occurs.

    An n-gram is a number with 21 bits for each character.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letter_codes()[points]
    blank = codes == BLANK
    codes = codes[~(blank & np.append(False, blank[:-1]))]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    grams = np.concatenate([codes[codes != BLANK], pairs, triples[codes[1:-1] != BLANK]])
    return np.unique(grams, return_counts=True) if len(codes) > 1 else (grams[:0], grams[:0])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> dict[str, list[int]]:
    """The most frequent n-grams of each language, from a random sample of about ``sample_rows`` of its rows.

    A language with fewer rows is learned from all of them, however many the others have.
    Rows without a text or language are left out; ties in frequency go to the smaller n-gram.
    """
    rows = labelled.select(col(lang).cast("string").alias("lang"), col(text).cast("string").alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row for each language
    if max(sizes.values(), default=0) > sample_rows:
        rows = rows.sampleBy("lang", {name: min(1.0, sample_rows / size) for name, size in sizes.items()}, seed)

    def count(batches):
        totals: dict[str, Counter] = {}
        for batch in batches:
            for name, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes, times = gram_counts(value)
                totals.setdefault(name, Counter()).update(dict(zip(codes.tolist(), times.tolist(), strict=True)))
        for name, counts in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(counts), pa.string()), pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], names=["lang", "gram", "times"])

    counts = rows.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    top = counts.withColumn("place", best).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():  # at most PROFILE_SIZE rows for each language
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def closeness(codes: np.ndarray, times: np.ndarray, profiles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """1 for a profile with the document's own ranks, 0 for one that shares none of its n-grams."""
    own = codes[np.argsort(-times, kind="stable")[:PROFILE_SIZE]]
    ranks = np.arange(len(own))
    scores = []
    for grams, places in profiles:
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        apart = np.where(grams[at] == own, np.abs(places[at] - ranks), PROFILE_SIZE)
        scores.append(1 - apart.mean() / PROFILE_SIZE)
    return np.array(scores)


def closest(profiles: dict[str, list[int]], texts: list[str | None]) -> list[pa.Array]:
    names = sorted(profiles)
    by_gram = [(np.array(profiles[n])[order], order) for n in names for order in [np.argsort(profiles[n])]]
    found = []
    for text in texts:
        codes, times = gram_counts(text or "")
        if names and len(codes):
            scores = closeness(codes, times, by_gram)
            found.append((names[int(scores.argmax())], float(scores.max())))
        else:
            found.append((UNDETERMINED, 0.0))
    return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]


def identify(df: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``lang_score`` (0 to 1) from each whole text.

    A missing text, one without any letter, or an empty set of profiles gives
    ``und`` and 0. Of equally close languages the first by name wins. All rows
    and other columns are kept; existing columns of these names are replaced.
    """
    return add_columns(df, text, "lang_pred string, lang_score double", partial(closest, profiles))

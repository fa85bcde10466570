"""Ranked search: the best documents for each of a set of queries.

Documents are scored a term at a time with a limited number of accumulators.
Every task holds the postings of some of its documents. For a query it adds
up the terms' contributions, the rarest term first. Once the terms left can't
lift a new document to the score that the ``k``-th best already has, no
document gets an accumulator any more; those that have one are scored to the
end, exactly. What a task finds bounds its later documents too, and only the
``k`` best of each task are brought together.

The corpus is read once for each block of queries. Only terms of the queries
are kept of it, so texts are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.texts import add_columns, col
from faregate.operators.joins import materialize

#: Letters, digits and everything beyond ASCII make up terms; only A to Z have a lower case here.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK_BYTES = 4 << 20  # query text that is searched for in one pass
CHUNK_POSTINGS = 4_000_000  # postings that a task works on at once
LENGTH_WEIGHT = 75  # per cent of a document's length penalty that depends on its length
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def count_terms(shared, texts: list[str | None]) -> list[pa.Array]:
    """For each text the number of its terms, and its query terms with their counts."""
    numbers: dict[bytes, int] = shared.value
    words = list(map(terms, texts))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    found = np.fromiter(map(numbers.get, chain.from_iterable(words), repeat(-1)), np.int64, int(lengths.sum()))
    row, width = np.repeat(np.arange(len(words)), lengths), max(len(numbers), 1)
    posting, count = np.unique(row[found >= 0] * width + found[found >= 0], return_counts=True)
    ends = pa.array(np.searchsorted(posting, np.arange(len(words) + 1) * width), pa.int32())
    lists = (pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (posting % width, count))
    return [pa.array(lengths), *lists]


class Query(NamedTuple):
    terms: np.ndarray  # numbers, the rarest first
    weights: np.ndarray  # of each, times its repeats in the query


class Found(NamedTuple):
    """The best documents so far, in order."""

    scores: np.ndarray
    ids: np.ndarray

    def best(self, k: int) -> Found:
        if len(self.scores) > k:  # equal scores at the end of the list are many where texts are copies
            least = np.partition(self.scores, -k)[-k]
            above, level = self.scores > least, np.flatnonzero(self.scores == least)
            level = level[np.argsort(self.ids[level], kind="stable")[: k - np.count_nonzero(above)]]
            chosen = np.concatenate([np.flatnonzero(above), level])
        else:
            chosen = np.arange(len(self.scores))
        chosen = chosen[np.lexsort((self.ids[chosen], -self.scores[chosen]))]
        return Found(self.scores[chosen], self.ids[chosen])


class Shard:
    """Postings of some documents, ordered by term, with what each adds to a score for a weight of one."""

    def __init__(self, rows: pa.Table, n_terms: int, n_docs: int, total_length: int):
        flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in rows.column(name).chunks]).astype(np.int64)
        self.ids = pc.fill_null(rows.column("id"), NO_ID).to_numpy()
        length = rows.column("n_terms").to_numpy()
        penalty = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * length * n_docs // total_length
        term, count = flat("terms"), flat("counts")
        doc = np.repeat(np.arange(len(self.ids)), pc.list_value_length(rows.column("terms")).to_numpy())
        order = np.argsort(term, kind="stable")
        self.docs, count = doc[order], count[order]
        self.gains = 1_000_000_000 * count // (1000 * count + 8 * penalty[self.docs])
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        held = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(n_terms, np.int64)  # the largest gain of each term
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gains, self.starts[held])

    def search(self, query: Query, k: int, floor: int) -> Found:
        """The ``k`` best documents here, as far as they can score ``floor`` or more."""
        score = np.zeros(len(self.ids), np.int64)
        bounds = query.weights * self.most[query.terms]
        left = bounds[::-1].cumsum()[::-1]
        held = None  # whether a document has an accumulator, once no more are made
        for term, weight, rest in zip(query.terms.tolist(), query.weights.tolist(), left.tolist(), strict=True):
            docs, gains = self.docs[self.starts[term] : self.starts[term + 1]], self.gains[self.starts[term] : self.starts[term + 1]]
            if held is None:
                kth = int(np.partition(score, -k)[-k]) if len(score) >= k else 0
                if rest < max(kth, floor):
                    held = score > 0
            if held is not None:
                going_on = held[docs]
                docs, gains = docs[going_on], gains[going_on]
            score[docs] += weight * gains
        hit = np.flatnonzero(score)
        return Found(score[hit], self.ids[hit]).best(k)


def chunks(batches: Iterable[pa.RecordBatch], postings: int) -> Iterator[pa.Table]:
    """The batches together, in tables of about so many ``postings``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= postings:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search_task(shared, k: int, n_terms: int, n_docs: int, total_length: int, chunk: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of a task's documents for each query."""
    queries: list[Query] = shared.value
    best = [Found(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
    for rows in chunks(batches, chunk):
        shard = Shard(rows, n_terms, n_docs, total_length)
        for i, query in enumerate(queries):
            old = best[i]
            new = shard.search(query, k, int(old.scores[-1]) if len(old.scores) == k else 0)
            best[i] = Found(*map(np.concatenate, zip(old, new, strict=True))).best(k)
    if queries:
        scores, ids = map(np.concatenate, zip(*best, strict=True))
        number = np.repeat(np.arange(len(best)), [len(found.ids) for found in best])
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["query", "id", "score"])


def term_weight(n_docs: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The best documents of each task for a block of queries, numbered as in ``texts``."""
    context = docs.sparkSession.sparkContext
    asked = [Counter(terms(t)) for t in texts]
    numbers = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(asked)))}
    postings = materialize(add_columns(docs, "text", "n_terms long, terms array<int>, counts array<int>", partial(count_terms, context.broadcast(numbers))).drop("text"))
    n_docs, total_length = postings.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)  # one number for each term of the block
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([term_weight(n_docs, n) for n in holding.tolist()], np.int64)

    def plan(words: Counter) -> Query:
        number = np.array([numbers[w] for w in words], np.int64)
        order = np.argsort(holding[number], kind="stable")
        return Query(number[order], (weights[number] * np.array(list(words.values()), np.int64))[order])

    shared = context.broadcast([plan(words) for words in asked])
    search = partial(search_task, shared, k, len(numbers), n_docs, total_length, CHUNK_POSTINGS)
    return postings.where(F.size("terms") > 0).mapInArrow(search, "query long, id long, score long")


def rank(df: DataFrame, queries: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query: ``query_id``, ``rank``, ``id``, ``score``.

    A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))`` by the ``df`` of all ``N``
    texts with any term that hold it. Occurrences count less and less, and less
    in texts that are long for the corpus. Repeats in the query count again.

    Ranks start at 1; equal scores go by ascending ``id``, which must be a whole
    number, missing ones last. Documents without a term of the query are not
    listed. A missing text has no terms, nor has an empty one; such a query has
    no result. Every row of ``df`` is a document and every row of ``queries`` a
    query, repeated ones too.
    """
    docs = df.select(col(id).cast("long").alias("id"), col(text).cast("string").alias("text"))
    asked = queries.select(col(query_id).alias("query_id"), col(query_text).cast("string").alias("query_text")).where("query_text IS NOT NULL")
    size = asked.agg(F.sum(F.octet_length("query_text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id", "query_text"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        rows = asked.where(F.col("block") == block).drop("block").collect()  # about BLOCK_BYTES
        names = df.sparkSession.createDataFrame([(i, r.query_id) for i, r in enumerate(rows)], f"query long, query_id {asked.schema['query_id'].dataType.simpleString()}")
        best = search_block(docs, [r.query_text for r in rows], k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(top.join(F.broadcast(names), "query").select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id), "score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result

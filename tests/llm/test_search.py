"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faregate.llm import jobs, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_rank(docs, queries, k=10):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for q, text in queries:
        scored = []
        for i, c in counts:
            score = 0
            for t in plain_terms(text):
                if c[t]:
                    penalty = 25 + 75 * sum(c.values()) * n // total
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                    score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * penalty))
            if score:
                scored.append((-score, i))
        found += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def ranked(docs, queries, **options):
    return sorted(map(tuple, search.rank(docs, queries, **options).collect()))


WORDS = [f"w{i}" for i in range(300)] + ["the"] * 90 + ["of", "Ünï", "日本", "ÉA"] * 12
ODD = [None, "", " .,-", "THE the The", "a" * 20_000, "the " * 5_000, "Ünï ünï", "w1\x00w2\tw3", "w5 w6 w7", "w5 w6 w7", "w5 w6 w7"]


@pytest.mark.parametrize(("block", "chunk"), [(1 << 20, 1 << 20), (30_000, 300)])
def test_equals_scoring_everything(spark, monkeypatch, block, chunk):
    pick = random.Random(3)
    docs = list(enumerate(ODD + [" ".join(pick.choices(WORDS, k=pick.randrange(60))) for _ in range(600)] + ["w5 w6 w7"] * 30))
    queries = list(enumerate(ODD + [" ".join(pick.choices(WORDS, k=pick.randrange(12))) for _ in range(25)]))
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    monkeypatch.setattr(search, "CHUNK_POSTINGS", chunk)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"n_terms": F.lit("x"), "score": F.lit(1)}).repartition(5)
    assert ranked(table, spark.createDataFrame(queries, "item_id long, text string")) == plain_rank(docs, queries)


def test_fewer_accumulators_give_the_same_best():
    """With a common term last, documents that hold it alone get no accumulator."""
    rows = pa.table({"id": np.arange(100), "n_terms": np.full(100, 5), "terms": [[0, 1] if i < 12 else [1] for i in range(100)], "counts": [[1, 1] if i < 12 else [1] for i in range(100)]})
    shard = search.Shard(rows, 2, 100, 500)
    found = shard.search(search.Query(np.array([0, 1]), np.array([3000, 10])), 10, 0)
    assert found.ids.tolist() == list(range(10))
    assert len(shard.search(search.Query(np.array([0, 1]), np.array([3000, 10])), 200, 0).ids) == 100
    everything = 3010 * int(shard.most[0])
    assert not len(shard.search(search.Query(np.array([0, 1]), np.array([3000, 10])), 10, everything + 1).ids)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (None, None)], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "two"), (7, "two"), (7, "none")], "item_id long, text string")
    assert [r[1:3] for r in search.rank(docs, queries).orderBy("item_id", "rank").collect()] == [(1, 4), (2, None)] * 2
    assert ranked(docs.limit(0), queries) == [] == ranked(docs, queries.limit(0))


def test_documents_of_the_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    read = lambda name, id: [tuple(r) for r in jobs.table(spark, folder, name).select(id, "text").collect()]
    assert sorted(map(tuple, jobs.benchmark_sources(spark, folder).collect())) == plain_rank(read("documents", "doc_id"), read("benchmark", "item_id"))

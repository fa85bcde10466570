"""The tree of shared beginnings against one built by listing every prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from faregate.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def plain_trie(conversations):
    members = defaultdict(list)
    for id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(turns) + 1):
            members[turns[:d]].append((id, len(turns)))
    children = defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    rows = []
    for p, m in members.items():
        ends = ",".join(map(str, sorted(id for id, n in m if n == len(p))))
        above = min(id for id, _ in members[p[:-1]]) if p else None
        rows.append((min(id for id, _ in m), len(p), above, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up(seed: int, n: int) -> list:
    """Invented chat turns, many of them alike, and some odd ones."""
    pick = random.Random(seed)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["yes", "no", "é", ""]))
    hot = [turn() for _ in range(6)]
    rows = [hot[: pick.randrange(3, 7)] if i % 3 == 0 else [turn() for _ in range(pick.randrange(7))] for i in range(n)]
    odd = [None, [], [(None, None)], [("", "")], [("user", "long " * 5000)] * 2, [("a", "b")] * 300]
    ids = pick.sample(range(10 * n), n + len(odd))
    return list(zip(ids, rows + odd, strict=True))


@pytest.mark.parametrize(("block", "partitions"), [(500_000, 1), (40, 7), (1, 3)])
def test_equals_all_prefixes(spark, monkeypatch, block, partitions):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rows = made_up(partitions, 200)
        table = spark.createDataFrame([(*r, "x") for r in rows] + [(None, [("a", "b")], "x")], SCHEMA)
        assert sorted(map(tuple, prefix_trie.build(table).collect()), key=repr) == plain_trie(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_gathers_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "assistant", "b"), (None, 1, "user", "x"), (2, 1, "user", "y")]
    found = prefix_trie.gather(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1)))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {1: [("", "a"), ("user", ""), ("assistant", "b"), ("user", "c")], 2: [("user", "y")]}


def test_small_trees(spark):
    table = lambda rows: spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>")
    assert prefix_trie.build(table([])).collect() == []
    assert [tuple(r) for r in prefix_trie.build(table([(3, None), (3, [])])).collect()] == plain_trie([(3, []), (3, [])])

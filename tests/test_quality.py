"""Check operators on small made-up tables, including the NULL-key corner cases."""

from __future__ import annotations

from faregate.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_unique,
    orphans,
    relationships_not_null_safe,
)


def keys(df, col):
    return sorted((r[col] for r in df.collect()), key=repr)


def test_unique_ignores_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in check_unique(df, "k").collect()] == [("a", 2)]


def test_not_null(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "k string")
    assert check_not_null(df, "k").count() == 2


def test_accepted_values_is_exact(spark):
    df = spark.createDataFrame([("M",), ("F",), ("f",), (" M",), (" M",), (None,)], "g string")
    got = sorted(tuple(r) for r in check_accepted_values(df, "g", ["M", "F"], "g IS NOT NULL").collect())
    assert got == [(" M", 2), ("f", 1)]


def test_orphans_keep_repeated_children(spark):
    child = spark.createDataFrame([("S1",), ("S1",), ("S2",), ("S3",), (None,)], "k string")
    parent = spark.createDataFrame([("S2",), ("S3",)], "id string")
    assert keys(orphans(child, "k", parent, "id"), "k") == ["S1", "S1"]


def test_null_parent_key_neither_matches_nor_blocks(spark):
    child = spark.createDataFrame([("S1",), ("S2",), (None,)], "k string")
    parent = spark.createDataFrame([("S2",), (None,)], "id string")
    assert keys(orphans(child, "k", parent, "id"), "k") == ["S1"]
    assert keys(relationships_not_null_safe(child, "k", parent, "id"), "k") == ["S1"]


def test_empty_parent_orphans_every_non_null_child(spark):
    child = spark.createDataFrame([("S1",), ("S2",), (None,)], "k string")
    parent = spark.createDataFrame([], "id string")
    assert keys(orphans(child, "k", parent, "id", small=None), "k") == ["S1", "S2"]


def test_anti_join_is_not_null_aware(spark):
    child = spark.createDataFrame([("S1",)], "k string")
    parent = spark.createDataFrame([("S2",)], "id string")
    plan = orphans(child, "k", parent, "id")._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "BroadcastNestedLoopJoin" not in plan

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.operators.joins import materialize


def connected(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` between longs: each ``node`` with its ``root``, the smallest node it is joined to.

    Alternates two steps on the whole table until nothing changes: link each
    node's larger neighbours to its smallest one, then its smaller neighbours
    and itself. Distances shrink by about half in each round, and minima are
    taken before the shuffle, so a node with very many links is no hot spot.
    """
    def pairs(df: DataFrame) -> tuple[DataFrame, tuple]:
        copy = materialize(df.where("a <> b").distinct())
        return copy, tuple(copy.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now, mark = pairs(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large, _ = pairs(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        before = mark
        now, mark = pairs(large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")))
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))

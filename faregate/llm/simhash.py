"""Near duplicates by SimHash, with pigeonring filtering of candidates.

A fingerprint has 64 bits, and two texts are linked if theirs differ in few.
Split a fingerprint into a ring of segments. If two fingerprints differ in at
most ``d`` of ``m`` segments' bits in all, then from some segment on every
chain of consecutive segments keeps within its proportional budget: its first
``l`` segments differ in at most ``l * d / m`` bits. As long as that budget is
below one the segments must be equal, so the equal start of the chain is the
key by which candidates meet; the longer chains are checked before the whole
distance.

Equal fingerprints are one node, so copies are never paired. A key that many
different fingerprints share is not paired either: its members meet under all
fingerprints one bit away from them, which finds every link of up to two bits
through at most 65 members for each meeting point.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.llm.components import connected
from faregate.llm.texts import add_columns, col, others, unused
from faregate.operators.joins import materialize

BITS = 64
SEGMENTS = 8
#: Keys that more different fingerprints share are resolved by neighbours instead of pairs.
PAIRED = 50
UPPER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(raw: bytes, size: int) -> int:
    """The SimHash of the text's shingles of ``size`` words; 0 without any word."""
    words = raw.translate(UPPER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(size: int, texts: list[str | None]) -> list[pa.Array]:
    return [pa.array([fingerprint((t or "").encode("utf-8", "surrogatepass"), size) for t in texts], pa.int64())]


def add_fingerprint(df: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "fingerprint") -> DataFrame:
    """``df`` with ``fingerprint``: the 64 bits as a signed long. A missing text is like an empty one."""
    return add_columns(df, text, f"{name} long", partial(fingerprints, shingle_words))


def segment(value: Column, i: int) -> Column:
    """One segment of a fingerprint; they follow each other as in a ring."""
    width = BITS // SEGMENTS
    return F.shiftrightunsigned(value, width * (i % SEGMENTS)).bitwiseAND((1 << width) - 1)


def chain_keys(value: Column, distance: int) -> Column:
    """For each start in the ring, the segments that must be equal there."""
    equal = max(n for n in range(1, SEGMENTS) if n * distance < SEGMENTS)
    width = BITS // SEGMENTS
    keys = []
    for start in range(SEGMENTS):
        key = F.lit(start).cast("long")
        for n in range(equal):
            key = F.shiftleft(key, width).bitwiseOR(segment(value, start + n))
        keys.append(key)
    return F.array(*keys)


def within_budgets(a: Column, b: Column, key: Column, distance: int) -> Column:
    """Whether every chain from the key's start keeps its budget, and the whole ring the distance."""
    differing = a.bitwiseXOR(b)
    equal = max(n for n in range(1, SEGMENTS) if n * distance < SEGMENTS)
    start_of = F.shiftrightunsigned(key, equal * BITS // SEGMENTS)
    passed = F.lit(False)
    for start in range(SEGMENTS):
        chain, width = F.lit(True), BITS // SEGMENTS
        for n in range(equal + 1, SEGMENTS):
            mask = sum(((1 << width) - 1) << width * ((start + i) % SEGMENTS) for i in range(n))
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            chain = chain & (F.bit_count(differing.bitwiseAND(F.lit(signed).cast("long"))) <= n * distance // SEGMENTS)
        passed = passed | ((start_of == start) & chain)
    return passed & (F.bit_count(differing) <= distance)


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect whatever fingerprints differ in at most ``distance`` bits.

    ``prints`` has distinct values in ``fingerprint``. Links through a shared
    neighbour stand for all pairs around it.
    """
    if not 1 <= distance <= 2:
        raise ValueError("the distance must be 1 or 2 bits")
    keyed = prints.select("fingerprint", F.explode(chain_keys(F.col("fingerprint"), distance)).alias("key"))
    sizes = materialize(keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
    small = keyed.join(sizes.where(F.col("size") <= PAIRED), "key")
    bucket = small.groupBy("key").agg(F.array_sort(F.collect_list("fingerprint")).alias("members"))  # at most PAIRED
    a = bucket.select("key", "members", F.posexplode("members").alias("i", "a"))
    pairs = a.select("key", "a", F.explode(F.slice("members", F.col("i") + 2, PAIRED)).alias("b"))
    near = pairs.where(within_budgets(F.col("a"), F.col("b"), F.col("key"), distance)).select("a", "b")

    crowded = keyed.join(sizes.where(F.col("size") > PAIRED), "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long") for i in range(BITS)])
    around = crowded.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
    if distance == 1:  # a link of one bit has one of its two ends as the centre
        around = around.join(crowded.select(F.col("fingerprint").alias("centre")), "centre", "left_semi")
    met = around.groupBy("centre").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)  # at most 65
    through = met.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a < b")
    return near.unionByName(through).distinct()


def components(prints: DataFrame, id: str, distance: int) -> DataFrame:
    """For each ``fingerprint`` its component: the ``root`` fingerprint and ``component_id``, the smallest ``id`` in it."""
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(col(id)).alias("smallest")))
    linked = connected(links(nodes.select("fingerprint"), distance))
    member = nodes.join(linked, nodes["fingerprint"] == linked["node"], "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "smallest")
    roots = member.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return materialize(member.select("fingerprint", "root").join(roots, "root"))


def near_duplicates(prints: DataFrame, id: str = "doc_id", distance: int = 2) -> DataFrame:
    """Rows that have a ``fingerprint``, with the ``component_id`` of each.

    Rows are in one component if a chain of links joins them; its id is the
    smallest ``id`` in it. Texts without a word have fingerprint 0 and are
    linked like any other. Rows without an id take part; a component of only
    such rows has no id. All rows and other columns are kept; an existing
    ``component_id`` is replaced.
    """
    rows = materialize(prints.select(*map(col, others(prints, "component_id"))))
    found = components(rows, id, distance).select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select(*map(col, rows.columns), "component_id")


def keep_one(df: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with the columns of ``df``.

    The row with the smallest ``id`` stays, one without an id only if no
    other is there. Rows with the same id are told apart by a hash of their text.
    """
    number, bits = unused(df, "row_number"), unused(df, "bits")
    rows = materialize(add_fingerprint(df, text, shingle_words, bits).withColumn(number, F.monotonically_increasing_id()))
    order = F.struct(col(id).isNull(), col(id), F.xxhash64(col(text)), F.col(number).alias("row"))
    slim = rows.select(F.col(bits).alias("fingerprint"), order.alias("order"), col(id).alias("id"))
    found = components(slim, "id", distance).select("fingerprint", "root")
    first = slim.groupBy("fingerprint").agg(F.min("order").alias("order")).join(found, "fingerprint").groupBy("root").agg(F.min("order").alias("order"))
    # Rows that go are few in most corpora, so their numbers can often be broadcast; else the texts are shuffled once.
    gone = materialize(slim.select("order.row").join(first.select("order.row"), "row", "left_anti").withColumnRenamed("row", number))
    return rows.join(gone, number, "left_anti").select(*map(col, df.columns))

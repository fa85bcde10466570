"""The tree of shared beginnings of conversations, to see what a cache of prompts would save.

A node stands for the first ``depth`` turns that some conversations have in
common. Conversations are sorted by their turns, so that the members of a node
follow each other. Of each row the number of turns shared with the row before
is known; from a sparse table of range minima over these numbers, every prefix
finds the left and right end of its members by two binary searches, on its own.

The sorted rows are spread over all tasks and worked on in blocks of a limited
size. A node inside a block is complete. One that touches the edge of a block
may go on in the next, so its parts are added up afterwards: at most one node
for each turn of the blocks' first and last rows. Turns count as digests; texts
never leave the task that reads them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.texts import col
from faregate.operators.joins import materialize

DIGEST = 16  # bytes for a turn
BLOCK_TURNS = 500_000  # a block holds about so many turns
NOTHING = hashlib.sha256(b"").hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: What blocks give: whole nodes; parts of nodes, which have a ``key`` and in ``ends`` the conversations that end there; and one row with the edges of the block.
PART = f"{NODE}, key binary, parent_key binary, ends array<long>, block long, first binary, last binary, sizes array<long>"


def gather(turns: DataFrame, id: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", within: str | None = None) -> DataFrame:
    """A row for each conversation: ``conv_id`` and ``turns``, an array of ``role`` and ``text`` by ``order``.

    A missing ``order`` comes first, equal ones go by role and text; missing
    roles and texts become empty. Rows without an ``id`` belong to no
    conversation. Each conversation has to fit a row. ``within`` names a column that ``id`` determines;
    it is kept, and the result is partitioned by it.
    """
    empty = lambda name: F.coalesce(col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.where(col(id).isNotNull()).select(col(id).cast("long").alias("conv_id"), F.struct(col(order).alias("at"), empty(role).alias("role"), empty(text).alias("text")).alias("turn"), *([col(within)] if within else []))
    if within:
        rows = rows.repartition(within)
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(*([within] if within else []), "conv_id").agg(ordered.alias("turns"))


def digest(turn: Column) -> Column:
    field = lambda name: F.coalesce(turn[name], F.lit(""))
    return F.md5(F.concat(F.md5(field("role").cast("binary")), field("text")).cast("binary"))


class RangeMinimum:
    """Minima of any ranges of a sequence, from those of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            last, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def minimum(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The least value from each ``left`` to its ``right``, both included."""
        level = np.frexp(right - left + 1)[1] - 1
        found = np.empty(len(left), self.levels[0].dtype)
        for k in np.unique(level):
            at, values = level == k, self.levels[k]
            found[at] = np.minimum(values[left[at]], values[right[at] - (1 << k) + 1])
        return found

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far each ``start`` can go on by ``step`` (1 or -1) over values of ``least`` or more."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values, size = self.levels[k], 1 << k
            low = at if step > 0 else at - size + 1
            inside = (low >= 0) & (low < len(values))
            going_on = inside & (values[np.clip(low, 0, len(values) - 1)] >= least)
            at = at + step * size * going_on
        return at


class Block:
    """Conversations in order, with all prefixes that occur in them."""

    def __init__(self, rows: pa.Table):
        self.ids = rows.column("conv_id").to_numpy()
        self.paths = rows.column("path").combine_chunks()
        self.length = pc.binary_length(self.paths).to_numpy() // DIGEST
        self.first = np.cumsum(self.length) - self.length  # place of each row's first turn among all turns
        turns = np.frombuffer(b"".join(self.paths.to_pylist()), np.uint64).reshape(-1, 2)
        sizes = np.concatenate([c.flatten().to_numpy() for c in rows.column("sizes").chunks])
        self.before = np.concatenate([[0], np.cumsum(sizes)])  # bytes of all turns before each
        self.shared = self.shared_turns(turns)

    def shared_turns(self, turns: np.ndarray) -> np.ndarray:
        """With how many turns each row begins like the one before; -1 for the first row."""
        shared = np.zeros(len(self.ids), np.int64)
        shared[0] = -1
        live, depth = np.arange(1, len(self.ids)), 0
        while len(live):
            live = live[(self.length[live] > depth) & (self.length[live - 1] > depth)]
            live = live[(turns[self.first[live] + depth] == turns[self.first[live - 1] + depth]).all(axis=1)]
            depth += 1
            shared[live] = depth
        return shared

    def bytes_of(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Bytes of the first ``depth`` turns of a row."""
        return self.before[self.first[row] + depth] - self.before[self.first[row]]

    def prefix_key(self, row: int, depth: int) -> bytes:
        return hashlib.md5(self.paths[row].as_py()[: DIGEST * depth]).digest()

    def nodes(self, number: int) -> pa.RecordBatch:
        n, shared, length = len(self.ids), self.shared, self.length
        new = length - shared  # a row's prefixes that the row before doesn't have
        row = np.repeat(np.arange(n), new)
        depth = np.arange(len(row)) - np.repeat(np.cumsum(new) - new, new) + shared[row] + 1

        likeness, smallest = RangeMinimum(shared), RangeMinimum(self.ids)

        def extent(row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The first and last member of each prefix: neighbours share ``depth`` turns all the way."""
            return likeness.reach(row, depth, -1), likeness.reach(row + 1, depth, 1) - 1

        left, right = extent(row, depth)
        above = np.maximum(depth - 1, 0)
        parent_left, parent_right = extent(row, above)
        place = left * (length.max() + 1) + depth  # ascending, as prefixes are listed by row and depth
        parent = np.searchsorted(place, parent_left * (length.max() + 1) + above)

        last_alike = np.append(shared[1:] < length[:-1], False)  # ends a leaf; the block's last row may go on
        leaves = np.concatenate([[0], np.cumsum(last_alike)])
        again = np.concatenate([[0], np.cumsum(self.bytes_of(np.arange(n), np.maximum(shared, 0)))])
        saved = again[right + 1] - again[left + 1] - (right - left) * self.bytes_of(row, above)

        is_open = (left == 0) | (right == n - 1)
        under_open = is_open[parent] & (depth > 0)
        children = np.bincount(parent[(depth > 0) & ~is_open], minlength=len(row))

        equal = np.append(False, (shared[1:] == length[1:]) & (length[1:] == length[:-1]))
        starts = np.flatnonzero(~equal)
        run_end = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))  # behind the rows that equal a row
        ending = depth == length[row]
        ends = [self.ids[a:b] if e else None for a, b, e in zip(left.tolist(), run_end[left].tolist(), ending.tolist(), strict=True)]

        keys = [self.prefix_key(r, d) if o else None for r, d, o in zip(row.tolist(), depth.tolist(), is_open.tolist(), strict=True)]
        parent_keys = [keys[p] if u else None for p, u in zip(parent.tolist(), under_open.tolist(), strict=True)]
        columns = {
            "conv_id": smallest.minimum(left, right), "depth": depth,
            "parent_conv_id": pa.array(smallest.minimum(parent_left, parent_right), mask=(depth == 0) | under_open),
            "n_convs": right - left + 1, "n_children": children, "n_leaves": leaves[right + 1] - leaves[left], "saved_tokens": saved,
            "ends_sha256": [None if o else NOTHING if e is None else hash_ids(e) for e, o in zip(ends, is_open.tolist(), strict=True)],
            "key": keys, "parent_key": parent_keys, "ends": [e if o else None for e, o in zip(ends, is_open.tolist(), strict=True)],
        }
        sizes = np.diff(self.before[self.first[-1] :])
        edge = {"block": number, "first": self.paths[0].as_py(), "last": self.paths[n - 1].as_py(), "sizes": sizes}
        return pa.concat_tables([part_table(columns), part_table({name: [value] for name, value in edge.items()})])


ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def part_table(columns: dict) -> pa.Table:
    """A table of PART columns, missing ones empty."""
    n = len(next(iter(columns.values())))
    fields = [field.split(" ") for field in PART.split(", ")]
    return pa.table({name: pa.array(columns[name], ARROW[kind]) if name in columns else pa.nulls(n, ARROW[kind]) for name, kind in fields})


def hash_ids(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def block_nodes(most: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns, number = [], 0, TaskContext.get().partitionId() << 32

    def work() -> Iterator[pa.RecordBatch]:
        return iter(Block(pa.Table.from_batches(held)).nodes(number).to_batches(10_000))

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch.column("sizes").flatten()) + batch.num_rows
        if turns >= most:
            yield from work()
            held, turns, number = [], 0, number + 1
    if held:
        yield from work()


def seams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a block's last row adds to its prefixes, given the ``following`` block's first row."""
    for batch in batches:
        for row in batch.to_pylist():
            last, following, sizes = row["last"], row["following"], np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
            length, shared = len(last) // DIGEST, -1
            if following is not None:
                shared = next((d for d in range(length) if last[d * DIGEST : (d + 1) * DIGEST] != following[d * DIGEST : (d + 1) * DIGEST]), length)
            depth = np.arange(length + 1)
            saved = np.where(depth <= shared, sizes[max(shared, 0)] - sizes[np.maximum(depth - 1, 0)], 0)
            keys = pa.array([hashlib.md5(last[: DIGEST * d]).digest() for d in range(length + 1)], pa.binary())
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.full(length + 1, int(shared < length))), pa.array(saved)], names=["key", "n_leaves", "saved_tokens"])


def hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the ids of each key, which come in order, without holding them. One hash can't be split over tasks."""
    def pieces() -> Iterator[tuple[bytes, str]]:
        for batch in batches:
            ids = batch.column("id").to_pylist()
            start = 0
            for key, rows in groupby(batch.column("key").to_pylist()):
                n = sum(1 for _ in rows)
                yield key, ",".join(map(str, ids[start : start + n]))
                start += n

    for key, texts in groupby(pieces(), key=lambda piece: piece[0]):
        made = hashlib.sha256(next(texts)[1].encode())
        for _, text in texts:
            made.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([made.hexdigest()])], names=["key", "ends_sha256"])


def join_parts(parts: DataFrame) -> DataFrame:
    """The nodes at block edges, each from all its parts."""
    edges = parts.where("block IS NOT NULL").select("last", "sizes", F.lead("first").over(Window.orderBy("block")).alias("following"))  # a row for each block
    added = edges.mapInArrow(seams, "key binary, n_leaves long, saved_tokens long")
    some = parts.where("key IS NOT NULL").drop("block", "first", "last", "sizes")
    whole = some.unionByName(added, allowMissingColumns=True).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    ends = some.select("key", F.explode("ends").alias("id")).repartition("key").sortWithinPartitions("key", "id")
    whole = materialize(whole.join(ends.mapInArrow(hash_ends, "key binary, ends_sha256 string"), "key", "left"))
    children = whole.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    return whole.join(children, "key", "left").withColumns({"n_children": F.col("n_children") + F.coalesce("more", F.lit(0)), "ends_sha256": F.coalesce("ends_sha256", F.lit(NOTHING))}).drop("more")


def build(conversations: DataFrame, id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """The tree's nodes, for rows with an ``id`` and an array of ``role`` and ``text`` (see ``gather``).

    Two turns are the same if role and text are. The root stands for no turns
    and has all conversations as members, those without turns too. A node has

    - ``conv_id``: its smallest member, and ``depth``: its number of turns; together its key
    - ``parent_conv_id``: the ``conv_id`` of the node with one turn less (the root: NULL)
    - ``n_convs`` members, ``n_children`` nodes with one turn more, ``n_leaves`` childless nodes from it on
    - ``saved_tokens``: bytes of text that its subtree has in common, once for each conversation but the first
    - ``ends_sha256``: SHA-256 of the ids of the members without further turns, ascending and comma-joined

    Missing turns, roles and texts count as empty. Rows without an id are left
    out; rows with the same id count as several conversations. Other columns are ignored. No conversations give no nodes.
    """
    each = F.coalesce(col(turns), F.array().cast("array<struct<role:string,text:string>>"))
    path = F.unhex(F.array_join(F.transform(each, digest), ""))
    sizes = F.transform(each, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long"))
    rows = materialize(conversations.where(col(id).isNotNull()).select(col(id).cast("long").alias("conv_id"), path.alias("path"), sizes.alias("sizes")))
    ordered = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")  # the id splits equal conversations
    parts = materialize(ordered.mapInArrow(partial(block_nodes, BLOCK_TURNS), PART))
    at_edges = materialize(join_parts(parts))
    parents = at_edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    inside = parts.where("key IS NULL AND block IS NULL")
    names = [field.split(" ")[0] for field in NODE.split(", ")]
    nodes = inside.select(*names, "parent_key").unionByName(at_edges.select(*names[:2], F.lit(None).cast("long").alias("parent_conv_id"), *names[3:], "parent_key"))
    found = nodes.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return found.select(names)

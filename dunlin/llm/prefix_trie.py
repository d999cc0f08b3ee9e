"""A trie of conversations: which openings are shared, by how many, and what storing them once saves.

Turns are numbered by a dictionary, so a conversation is a row of numbers. The rows are sorted and cut
into ranges; each range becomes a ternary search tree, balanced by inserting its middle row first.
Only the nodes on the first and the last path of a range can go on in another range. These are
merged afterwards, a bounded number of ranges at a time, until every node is whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.session import workspace

# Turns in a range, and ranges merged at a time.
RANGE_TURNS = 200_000
MERGED_RANGES = 64
# Conversations in one row of the table of ends.
ENDS_PER_ROW = 1000

_NODE = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_bytes long"
_PART = f"shard long, edge int, key long, parent_key long, parent_conv_id long, size long, part int, ends array<long>, {_NODE}"
_FIRST, _LAST = 1, 2
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]


@dataclass
class PrefixTrie:
    """``nodes`` has a row per node, ``ends`` the conversations that end at a node.

    A node is known by its depth and its least conversation, ``conv_id``. Ends come in rows of
    bounded size; within a node they ascend by ``part_of`` and inside each row.
    """

    nodes: DataFrame
    ends: DataFrame


class TernaryTree:
    """A ternary search tree in lists: each node has a turn, smaller and larger siblings, and a first child."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.child = [-1], [0], [0], [0]
        self.parent, self.depth, self.size = [0], [0], [0]

    def __len__(self) -> int:
        return len(self.turn)

    def _add(self, turn: int, parent: int, size: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.child, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.size, size)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> list[int]:
        """Add a path from the root, and return its nodes; a node's number exceeds its parent's."""
        path = [0]
        for turn, size in zip(turns, sizes):
            at = path[-1]
            node, link = self.child[at], self.child
            while node and self.turn[node] != turn:
                at, link = node, self.low if turn < self.turn[node] else self.high
                node = link[at]
            if not node:
                node = link[at] = self._add(turn, path[-1], size)
            path.append(node)
        return path


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves, and so on."""
    todo = [(0, n)]
    while todo:
        a, b = todo.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            todo += [(a, middle), (middle + 1, b)]


def _range_nodes(shard: int, rows: list[tuple[list[int], list[int], list[int]]]) -> Iterator[tuple]:
    """Nodes of a range, from its different (turns, sizes, conversations) in order."""
    tree, ends = TernaryTree(), {}
    for i in median_order(len(rows)):
        turns, sizes, convs = rows[i]
        ends[tree.insert(turns, sizes)[-1]] = convs
    edge, keys = [0] * len(tree), [0] * len(tree)
    for mark, (turns, sizes, _) in ((_FIRST, rows[0]), (_LAST, rows[-1])):
        key = 0
        for node in tree.insert(turns, sizes):
            if node:
                key = hash((key, tree.turn[node]))
            edge[node], keys[node] = edge[node] | mark, key

    n = len(tree)
    least, members = [ends[i][0] if i in ends else None for i in range(n)], [len(ends.get(i, ())) for i in range(n)]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, 0, -1):
        up = tree.parent[node]
        members[up] += members[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
        if not edge[node]:
            leaves[node] += children[node] == 0
            saved[node] += (members[node] - 1) * tree.size[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    for node in range(n):
        up, convs = tree.parent[node], ends.get(node, [])
        known = least[up] if node and not edge[up] else None
        row = (shard, edge[node], keys[node], keys[up], known, tree.size[node])
        sums = (least[node], tree.depth[node], members[node], children[node], leaves[node], saved[node])
        yield (*row, 0, convs[:ENDS_PER_ROW], *sums)
        for part in range(1, -(-len(convs) // ENDS_PER_ROW)):
            yield (*row, part, convs[part * ENDS_PER_ROW : (part + 1) * ENDS_PER_ROW], *sums)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tree for the sorted rows of a partition."""
    rows: list[tuple[list[int], list[int], list[int]]] = []
    for batch in batches:
        for conv, turns, sizes in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and rows[-1][0] == turns:
                rows[-1][2].append(conv)
            else:
                rows.append((turns, sizes, [conv]))
    if not rows:
        return
    schema = pa.schema([(n, pa.list_(pa.int64()) if n == "ends" else pa.int32() if n in ("edge", "part") else pa.int64()) for n in _columns(_PART)])
    nodes = list(_range_nodes(TaskContext.get().partitionId(), rows))
    for i in range(0, len(nodes), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*nodes[i : i + 10_000]), schema)], schema=schema)


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _merge(parts: pd.DataFrame) -> pd.DataFrame:
    """Merge the edge nodes of neighbouring ranges; nodes inside their union are whole afterwards."""
    first, last = parts["shard"] == parts["shard"].min(), parts["shard"] == parts["shard"].max()
    parts["edge"] = np.where(first, parts["edge"] & _FIRST, 0) | np.where(last, parts["edge"] & _LAST, 0)
    how = {"parent_key": "first", "size": "first", "conv_id": "min", **dict.fromkeys(_SUMS, "sum")}
    parts["first_edge"], parts["last_edge"] = parts["edge"] & _FIRST, parts["edge"] & _LAST
    nodes = parts.groupby(["depth", "key"], as_index=False).agg(how | {"first_edge": "max", "last_edge": "max"})
    nodes["edge"] = nodes.pop("first_edge") | nodes.pop("last_edge")
    levels = {d: level.set_index("key") for d, level in nodes.groupby("depth")}
    for depth in sorted(levels, reverse=True):
        level = levels[depth]
        whole = (level["edge"] == 0) | parts["alone"].iloc[0]
        level.loc[whole, "n_leaves"] += (level["n_children"] == 0)[whole]
        level.loc[whole, "saved_bytes"] += ((level["n_convs"] - 1) * level["size"])[whole]
        level["whole"] = whole
        if depth:
            sums = level[whole].assign(n_children=1).groupby("parent_key")[_SUMS[1:]].sum()
            up = levels[depth - 1]
            up.loc[sums.index, _SUMS[1:]] += sums
    merged = pd.concat([level.reset_index() for level in levels.values()])
    return merged.assign(shard=parts["group"].iloc[0])


def _merge_edges(parts: DataFrame, ranges: int, folder: str) -> DataFrame:
    """All nodes on edges of ranges, whole. Every turn merges a fixed number of neighbours."""
    spark = parts.sparkSession
    columns = "shard long, edge int, key long, parent_key long, size long, whole boolean, " + _NODE
    found, turn = [], 0
    while True:
        ranges = -(-ranges // MERGED_RANGES)
        grouped = parts.withColumn("group", F.floor(F.col("shard") / MERGED_RANGES)).withColumn("alone", F.lit(ranges <= 1))
        merged = grouped.groupBy("group").applyInPandas(lambda pdf: _merge(pdf)[_columns(columns)], columns)
        merged.write.parquet(f"{folder}/merged-{turn}")
        merged = spark.read.schema(columns).parquet(f"{folder}/merged-{turn}")
        found.append(merged.where("whole"))
        if ranges <= 1:
            break
        parts, turn = merged.where("not whole").drop("whole"), turn + 1
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def _sequences(turns: DataFrame, conversations: DataFrame | None, folder: str) -> DataFrame:
    """``conv_id, turns, sizes``: the dictionary numbers and text bytes of the turns, in order."""
    spark = turns.sparkSession
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    digests = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("size"),
    )
    digests.write.parquet(f"{folder}/turns")
    digests = spark.read.parquet(f"{folder}/turns")
    digests.select("a", "b").distinct().select("a", "b", F.monotonically_increasing_id().alias("id")).write.parquet(f"{folder}/dictionary")
    coded = digests.join(spark.read.parquet(f"{folder}/dictionary"), ["a", "b"])
    rows = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "a", "b", "id", "size"))).alias("t"))
    if conversations is not None:
        rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(rows, "conv_id", "full")
    none = F.array().cast("array<long>")
    return rows.select("conv_id", F.coalesce("t.id", none).alias("turns"), F.coalesce("t.size", none).alias("sizes"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of the conversations in ``turns`` (``conv_id, turn, role, text``).

    The turns of a conversation are ordered by ``turn``, null first; equally numbered ones have a fixed
    order by their content. Null role or text is empty. A node is a different sequence of (role, text)
    with which a conversation starts; the root is the empty one. ``conversations`` may name
    further conversations by ``conv_id`` that have no turns and end at the root. Rows with a null
    ``conv_id`` belong to no conversation and are left out; other columns are ignored. Without any conversation
    there is no node.

    ``nodes`` gives for each node its least member ``conv_id``, ``depth``, the parent's ``conv_id``,
    the members ``n_convs``, children, childless nodes in its subtree, and the bytes of text saved in its
    subtree when repeated turns are stored once. Turn numbers of one conversation must fit into a task; their
    texts need not.
    """
    spark = turns.sparkSession
    folder = workspace(spark, "prefix-trie")
    rows = _sequences(turns, conversations, folder)
    total = spark.read.parquet(f"{folder}/turns").count()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_TURNS))
    rows = rows.repartitionByRange(ranges, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    rows.select("conv_id", "turns", "sizes").mapInArrow(_build, _PART).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(_PART).parquet(f"{folder}/parts")

    open_parts = parts.where("edge > 0")
    ranges = (open_parts.agg(F.max("shard")).first()[0] or 0) + 1
    edges = _merge_edges(open_parts.where("part = 0").drop("ends", "part", "parent_conv_id"), ranges, folder)

    names = _columns(_NODE)
    known = edges.select(F.col("key").alias("parent_key"), F.col("depth").alias("up"), F.col("conv_id").alias("parent"))
    inner = parts.where("edge = 0 and part = 0").select(*names, "parent_key", "parent_conv_id")
    nodes = inner.unionByName(edges.select(*names, "parent_key", F.lit(None).cast("long").alias("parent_conv_id")))
    settled = nodes.where("parent_conv_id is not null").drop("parent_key")
    pending = nodes.where("parent_conv_id is null").withColumn("up", F.col("depth") - 1)
    pending = pending.join(known, ["parent_key", "up"], "left").withColumn("parent_conv_id", F.col("parent"))
    nodes = settled.select(*names, "parent_conv_id").unionByName(pending.select(*names, "parent_conv_id"))

    held = parts.where(F.size("ends") > 0)
    order = F.struct("shard", "part").alias("part_of")
    whole = held.where("edge = 0").select("conv_id", "depth", order, "ends")
    split = held.where("edge > 0").select("key", "depth", order, "ends").join(edges.select("key", "depth", "conv_id"), ["key", "depth"])
    return PrefixTrie(nodes, whole.unionByName(split.select("conv_id", "depth", "part_of", "ends")))

"""A trie of conversations: which of them start with the same turns, and what sharing these saves.

Conversations are dealt out in order of their turns, so that equal starts are neighbours. Each shard
builds ternary search trees over its turns. Nodes on the first and on the last path of a shard may
go on in the next one; only these are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.session import cut_lineage

SHARD_TURNS = 500_000  # turns of different conversations that one task holds at a time
WORD = r"[^\x20\x09-\x0D]+"
ROOT = ""
NODE = (
    "shard int, node string, parent string, depth long, conv_id long, parent_conv long, n_convs long, n_children long, n_leaves long,"
    " saved long, words long, reach long, first boolean, last boolean, ends boolean, edge_parent boolean"
)


def node_name(parent: str, turn: str) -> str:
    """The name of the node below ``parent`` for one more turn, as Spark makes it in ``_sequences``."""
    return hashlib.sha256((parent + turn).encode()).hexdigest()[:32]


def _medians(count: int) -> Iterator[int]:
    """0 to count - 1, the middle one first, then the middles of both halves, and so on."""
    spans = [(0, count)]
    for start, end in spans:
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(start, middle), (middle + 1, end)]


class Trie:
    """Ternary search trees: every node has a tree of the turns that may follow.

    Node 0 is the root. ``left`` and ``right`` lead to other turns after the same start, ``below`` to the
    turns that follow. A parent always has a smaller number than its children.
    """

    def __init__(self):
        self.turn, self.parent, self.left, self.right, self.below = [-1], [-1], [0], [0], [0]

    def insert(self, turns: list[int]) -> int:
        """Add a path and return its last node."""
        at = 0
        for turn in turns:
            links, place, node = self.below, at, self.below[at]
            while node and self.turn[node] != turn:
                links, place = (self.left if turn < self.turn[node] else self.right), node
                node = links[node]
            if not node:
                links[place] = node = len(self.turn)
                for values, value in zip((self.turn, self.parent, self.left, self.right, self.below), (turn, at, 0, 0, 0)):
                    values.append(value)
            at = node
        return at

    def path(self, node: int) -> set[int]:
        """The node and all above it."""
        found = set()
        while node >= 0:
            found.add(node)
            node = self.parent[node]
        return found


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard of different conversations, with what holds within the shard."""
    rows = [row for batch in batches for row in zip(*(batch.column(x).to_pylist() for x in ("turns", "copies", "conv_id")))]
    if not rows:
        return
    words = {t["turn"]: t["words"] for turns, _, _ in rows for t in turns}
    names = sorted(words)
    codes = {name: code for code, name in enumerate(names)}
    rows = sorted(([codes[t["turn"]] for t in turns], copies, conv) for turns, copies, conv in rows)
    trie, ends = Trie(), [0] * len(rows)
    for k in _medians(len(rows)):
        ends[k] = trie.insert(rows[k][0])
    count = len(trie.turn)
    members, lowest = [0] * count, [2**63 - 1] * count
    for end, (_, copies, conv) in zip(ends, rows):
        members[end], lowest[end] = copies, conv
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node in range(count - 1, -1, -1):
        own = words[names[trie.turn[node]]] if node else 0
        saved[node] += (members[node] - 1) * own
        leaves[node] = leaves[node] or 1
        if node:
            up = trie.parent[node]
            members[up] += members[node]
            lowest[up] = min(lowest[up], lowest[node])
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    first, last = trie.path(ends[0]), trie.path(ends[-1])
    name, depth, reach = [ROOT] * count, [0] * count, [0] * count
    columns: list[list] = [[] for _ in NODE.split(", ")]
    shard = TaskContext.get().partitionId()
    for node in range(count):
        up, own = trie.parent[node], 0
        if node:
            turn = names[trie.turn[node]]
            own = words[turn]
            name[node], depth[node], reach[node] = node_name(name[up], turn), depth[up] + 1, reach[up] + own
        values = (
            shard, name[node], name[up] if node else None, depth[node], lowest[node], lowest[up] if node else None, members[node],
            children[node], leaves[node], saved[node], own, reach[node], node in first, node in last, node == ends[-1], up in first or up in last,
        )
        for column, value in zip(columns, values):
            column.append(value)
        if len(columns[0]) == 50_000 or node == count - 1:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, _KINDS)], names=[x.split()[0] for x in NODE.split(", ")])
            columns = [[] for _ in columns]


_KINDS = [{"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[x.split()[1]] for x in NODE.split(", ")]


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turns, end``: the turns of each conversation as digests with numbers of words, and its last node."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32)
    coded = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", told.alias("told"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("t")
    )
    if conversations is not None:
        coded = coded.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    held = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    end = F.aggregate("t", F.lit(ROOT), lambda name, x: F.substring(F.sha2(F.concat(name, x.told), 256), 1, 32))
    return held.select("conv_id", F.transform("t", lambda x: F.struct(x.told.alias("turn"), x.words.alias("words"))).alias("turns"), end.alias("end"))


def _merged(edge: DataFrame) -> DataFrame:
    """Nodes on the outer paths of shards, with the totals over all shards that hold them.

    A path that two neighbouring shards share was counted in both. Each such pair of shards adds the
    correction: one more sharing conversation for every turn from a node down to the path's end, one
    child less, and one leaf less if the first shard took the path's end for a leaf.
    """
    shards = edge.select("shard").distinct().withColumn("next", F.lead("shard").over(Window.orderBy("shard")))
    before = edge.where("last").join(shards, "shard").select("next", "node", "depth", "reach", "words", "ends")
    after = edge.where("first").select(F.col("shard").alias("next"), "node")
    shared = cut_lineage(before.join(after, ["next", "node"]))
    deepest = shared.groupBy("next").agg(F.max(F.struct("depth", "reach", "ends")).alias("end"))
    zero = F.lit(0).cast("long")
    fixes = shared.join(deepest, "next").select(
        "node", zero.alias("n_convs"), F.when(F.col("depth") < F.col("end.depth"), -1).otherwise(0).cast("long").alias("n_children"),
        F.when(F.col("end.ends"), -1).otherwise(0).cast("long").alias("n_leaves"), (F.col("end.reach") - F.col("reach") + F.col("words")).alias("saved"),
    )
    sums = ["n_convs", "n_children", "n_leaves", "saved"]
    others = [F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.min("shard").alias("shard")]
    return edge.unionByName(fixes, allowMissingColumns=True).groupBy("node").agg(*others, *[F.sum(c).alias(c) for c in sums])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All starts that conversations share, as the nodes of a trie, and where each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. Turns are ordered by ``turn``,
    NULL first, ties in an order that doesn't depend on the input's. A NULL role or text is an
    empty one, and rows without ``conv_id`` are left out. ``conversations`` (``conv_id``) may name
    conversations that have no turns.

    The first result has one row for each different start, the empty one included: ``node``, ``parent``
    (node names), depth, conv_id (the smallest conversation that begins so), parent_conv_id,
    n_convs, n_children, n_leaves and saved_tokens: the words that needn't be processed again if each
    turn below this node, itself included, is processed once. The second has ``conv_id, node``.
    Without any conversation both are empty.

    Copies of a conversation become one row before the shards are dealt out, and a shard ends
    anywhere among conversations with the same first turns. The turns of one conversation must fit
    into one row, as 40 bytes each.
    """
    held = cut_lineage(_sequences(turns, conversations))
    different = held.groupBy("end").agg(F.first("turns").alias("turns"), F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("conv_id"))
    different = cut_lineage(different.drop("end"))
    size = different.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(size // SHARD_TURNS + 1, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    nodes = cut_lineage(different.repartitionByRange(shards, "turns").mapInArrow(_shard_nodes, NODE))
    edge, inner = nodes.where("first or last"), nodes.where("not (first or last)")
    merged = cut_lineage(_merged(edge))
    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    # Parents on outer paths have got members from other shards; each shard looks up its own ones.
    parents = edge.select("shard", F.col("node").alias("parent")).join(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv")), "parent")
    settled = inner.where("not edge_parent").select(*columns, "parent_conv")
    below = inner.where("edge_parent").select("shard", *columns).unionByName(merged.select("shard", *columns))
    found = settled.unionByName(below.join(parents, ["shard", "parent"], "left").select(*columns, "parent_conv"))
    found = found.withColumnsRenamed({"saved": "saved_tokens", "parent_conv": "parent_conv_id"})
    return found, held.select("conv_id", F.col("end").alias("node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ascending conv_ids that end at each node, joined by commas.

    The ids of one node are read in order and hashed as they come, so any number of copies takes little memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for name, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if name != node:
                    if state:
                        found.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            yield _digests(found)
        if state:
            yield _digests([(node, state.hexdigest())])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node string, ends_sha256 string")


def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], names=["node", "ends_sha256"])

"""The tree of common beginnings of conversations, built with z-fast tries.

Every distinct sequence of first turns is a node. Each task inserts its
conversations, batch by batch, into a compacted trie that only keeps nodes
where conversations end or part. A hash table holds each of them under its
prefix at the depth within its edge that is divisible by the largest power of
two. So the place where a conversation leaves the trie is found with a binary
search over its depth. The edges are then expanded into one node for each turn,
and nodes of different tasks with the same prefix are added up.

Sums over subtrees need no walk through the tree. Each node belongs to its
smallest conversation; the nodes of a conversation are the end of its path, so
each conversation adds its own sums to every node of its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.llm.tables import keep

#: Turns on the edges of one trie; a larger one is sent on and a new one begun.
TURNS = 1 << 18
#: Conversation ids are put in order in ranges of this size.
RANGE = 1 << 12


def two_fattest(above: int, last: int) -> int:
    """The number above ``above``, up to ``last``, that is divisible by the largest power of two."""
    return last & (-1 << ((above ^ last).bit_length() - 1))


class Node:
    """A node with the edge that leads to it: depths above ``top`` up to ``bottom`` of ``path``."""

    __slots__ = ("bottom", "convs", "ends", "least", "parent", "path", "sizes", "top")

    def __init__(self, top: int, bottom: int, path: list[bytes], sizes: list[int], parent: Node | None) -> None:
        self.top, self.bottom, self.path, self.sizes, self.parent = top, bottom, path, sizes, parent
        self.convs = self.ends = 0
        self.least: int | None = None


class ZFastTrie:
    """A trie of paths. A path lists the digests of its prefixes, the empty one first."""

    def __init__(self) -> None:
        self.root: Node | None = None
        self.nodes: list[Node] = []
        self.handles: dict[bytes, Node] = {}  # by the prefix at the two-fattest depth of the edge
        self.edges: dict[bytes, Node] = {}  # by the first prefix on the edge
        self.turns = 0

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        self._name(node)
        return node

    def _name(self, node: Node) -> None:
        self.handles[node.path[two_fattest(node.top, node.bottom)]] = node
        self.edges[node.path[node.top + 1]] = node

    def exit_node(self, path: list[bytes]) -> Node:
        """The deepest node whose whole prefix begins ``path``, or the one on whose edge ``path`` leaves the trie."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(path[depth])
            if found is None:
                high = depth - 1
            elif found.bottom < len(path) and found.path[found.bottom] == path[found.bottom]:
                node, low = found, found.bottom
            else:
                return found
        return self.edges.get(path[low + 1], node) if low + 1 < len(path) else node

    def insert(self, conv_id: int, path: list[bytes], sizes: list[int]) -> None:
        """Count a conversation; ``sizes`` are the lengths of its turns, 0 for the root."""
        if self.root is None:
            self.root = Node(0, 0, path, sizes, None)
            self.nodes.append(self.root)
        node, end = self.exit_node(path), len(path) - 1
        if node.bottom > end or node.path[node.bottom] != path[node.bottom]:
            node = self._split(node, path)
        if node.bottom < end:
            self.turns += end - node.bottom
            node = self._add(Node(node.bottom, end, path, sizes, node))
        node.ends += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)

    def _split(self, node: Node, path: list[bytes]) -> Node:
        """Cut the node's edge where ``path`` leaves it; the new upper node is returned."""
        low, high = node.top + 1, min(node.bottom, len(path)) - 1
        while low < high:  # the last depth at which both agree
            depth = (low + high + 1) // 2
            low, high = (depth, high) if node.path[depth] == path[depth] else (low, depth - 1)
        del self.handles[node.path[two_fattest(node.top, node.bottom)]]
        upper = self._add(Node(node.top, low, node.path, node.sizes, node.parent))
        node.top, node.parent = low, upper
        self._name(node)
        return upper

    def expanded(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int, int]]:
        """``(node, parent, depth, size, conv_id, convs, ends)`` for each prefix."""
        for node in sorted(self.nodes, key=lambda n: -n.bottom):  # children first
            node.convs += node.ends
            if node.parent is not None:
                node.parent.convs += node.convs
                node.parent.least = node.least if node.parent.least is None else min(node.parent.least, node.least)
            for depth in range(node.top + 1 if node.parent else 0, node.bottom + 1):
                above = node.path[depth - 1] if depth else None
                yield node.path[depth], above, depth, node.sizes[depth], node.least, node.convs, node.ends if depth == node.bottom else 0


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digests of each conversation's prefixes, from those of its turns."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns").to_pylist():
            path = [hashlib.md5(b"").digest()]
            for turn in turns:
                path.append(hashlib.md5(path[-1] + turn["digest"]).digest())
            paths.append(path)
            sizes.append([0] + [turn["size"] for turn in turns])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))], names=["conv_id", "path", "sizes"])


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The expanded tries of a task's conversations."""
    types = (pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
    names = ["node", "parent", "depth", "size", "conv_id", "n_convs", "ends"]

    def rows(trie: ZFastTrie) -> pa.RecordBatch:
        columns = list(zip(*trie.expanded(), strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    trie = ZFastTrie()
    for batch in batches:
        for conv_id, path, sizes in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "path", "sizes")), strict=True):
            trie.insert(conv_id, path, sizes)
            if trie.turns > TURNS:
                yield rows(trie)
                trie = ZFastTrie()
    yield rows(trie)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, read as a stream of ordered parts."""
    node, digest = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _end_digests(paths: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` where conversations end; one task reads the ids of a node in order, as the digest demands."""
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id", F.floor(F.col("conv_id") / RANGE).alias("part"))
    parts = ends.groupBy("node", "part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return parts.repartition("node").sortWithinPartitions("node", "part").mapInArrow(_joined_digests, "node binary, ends_sha256 string")


def _subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, n_leaves, saved_tokens)`` over each node's subtree."""
    own = F.struct("depth", F.expr("(n_convs - 1) * size").alias("saved"), F.expr("IF(ends = n_convs, 1L, 0L)").alias("leaves"))
    owners = nodes.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("own"))
    spread = F.expr("transform(path, (node, i) -> struct(node, i AS depth, get(own, i - size(path) + size(own)) AS own))")
    each = paths.join(owners, "conv_id").select("conv_id", F.explode(spread).alias("at"))
    below = "OVER (PARTITION BY conv_id ORDER BY at.depth DESC ROWS UNBOUNDED PRECEDING)"
    sums = each.select("at.node", F.expr(f"sum(at.own.saved) {below}").alias("saved"), F.expr(f"sum(at.own.leaves) {below}").alias("leaves"))
    return sums.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, the smallest of the conversations that begin so; depth,
    the number of turns; parent_conv_id, conv_id of the sequence without its
    last turn (null for the empty one); n_convs, how many begin so; n_children;
    n_leaves, the childless ones in the subtree; saved_tokens, the characters
    of the subtree's turns that need not be stored again; ends_sha256, a digest
    of the conversations that end here.

    Turns are ordered by ``turn``, nulls first, ties by a digest of their role
    and text, which are empty if null. Repeated rows are further turns. Rows
    without a conv_id are in no conversation. ``conversations`` (conv_id) may
    add some without turns. Without any conversation the result is empty. Texts
    may have any length; a conversation's digests fit in a task. Other columns
    are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).cast("bigint").alias("size"))
    listed = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    ordered = listed.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    ordered = ordered.select("conv_id", F.expr("transform(turns, t -> struct(t.digest, t.size))").alias("turns"))
    paths = keep(ordered.mapInArrow(_paths, "conv_id bigint, path array<binary>, sizes array<bigint>"), "paths")

    found = paths.mapInArrow(_tries, "node binary, parent binary, depth bigint, size bigint, conv_id bigint, n_convs bigint, ends bigint")
    nodes = keep(
        found.groupBy("node").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"),
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("ends").alias("ends"),
        ),
        "nodes",
    )
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(_subtree_sums(paths, nodes), "node").join(children, "node", "left").join(_end_digests(paths), "node", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )

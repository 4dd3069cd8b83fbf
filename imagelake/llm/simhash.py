"""Near duplicates by SimHash: fingerprints a few bits apart, found with BK-trees and grouped.

A fingerprint has 64 bits; a bit is set if more than half of the text's word
shingles have it set in their hash. Only distinct fingerprints are compared:

* The bits form six blocks. Fingerprints that differ in at most four bits agree
  in two blocks or more, so each enters one shard for every two blocks, and any
  two that link share a shard.
* In each shard all fingerprints are first compared with one pivot, which joins
  most members of a large group of near copies without listing pairs.
* A shard that still has several components is dealt into BK-trees of bounded
  size. The children of a node are keyed by their distance to it, so a search
  follows only the edges within the radius of the distance found. Every member
  outside the shard's largest component searches all of the shard's trees;
  each tree is repeated for every block of searches.

The trees of a task form one forest, built and searched a level at a time.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.llm.components import connected_components
from imagelake.llm.tables import keep, read_documents

#: Fingerprints that link differ in this many bits or fewer.
RADIUS = 4
#: Bits of each block. There are two blocks more than differing bits, so two stay equal.
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Members of one tree, and searches sent to one copy of a tree.
TREE = 1 << 13
#: Bytes of a text, shingles, and frontier entries handled at one time.
PIECE, SOME, FRONTIER = 1 << 20, 1 << 16, 1 << 18

_WHITE = re.compile(rb"[\x20\x09-\x0D]")


def _pieces(data: bytes) -> Iterator[bytes]:
    """Parts of about ``PIECE`` bytes, cut at white space."""
    at = 0
    while len(data) - at > PIECE and (end := _WHITE.search(data, at + PIECE)):
        yield data[at : end.start()]
        at = end.end()
    yield data[at:]


def fingerprint(data: bytes, width: int = 4) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number; 0 if it has no words."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for piece in _pieces(data):
        words = words[len(words) - width + 1 :] if len(words) >= width else words
        words += piece.lower().split()  # bytes: A-Z only, and the six white-space characters
        text = b" ".join(words)
        ends = list(itertools.accumulate((len(w) + 1 for w in words), initial=0))
        for at in range(0, len(words) - width + 1, SOME):
            cuts = zip(ends[at : at + SOME], ends[at + width : at + width + SOME])
            hashes = np.array([xxhash.xxh64_intdigest(text[start : end - 1], 42) for start, end in cuts], np.uint64)
            total += len(hashes)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    if not total:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), 42)).view(np.int64)) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", width) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return run


class Forest:
    """BK-trees over unsigned fingerprints; ``tree`` numbers the tree of each.

    A level holds its nodes and the edges that lead to them. An edge is named
    by the place of its parent and the distance between the two nodes.
    """

    def __init__(self, tree: np.ndarray, values: np.ndarray) -> None:
        self.values = values
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        members, edge = np.arange(len(values)), tree
        while len(members):
            edges, first, place = np.unique(edge, return_index=True, return_inverse=True)
            nodes = members[first]
            self.levels.append((edges, nodes))
            below = nodes[place] != members
            members, place = members[below], place[below]
            edge = place * 65 + np.bitwise_count(values[members] ^ values[nodes[place]])

    def search(self, tree: np.ndarray, wanted: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (search, member) within the radius; ``tree`` numbers the tree that each search enters."""
        if self.levels:
            roots, _ = self.levels[0]
            place = np.minimum(np.searchsorted(roots, tree), len(roots) - 1)
            enters = np.flatnonzero(roots[place] == tree)
            yield from self._follow(0, enters, place[enters], wanted, radius)

    def _follow(self, level: int, query: np.ndarray, place: np.ndarray, wanted: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nodes = self.levels[level][1][place]
        distance = np.bitwise_count(wanted[query] ^ self.values[nodes]).astype(np.int64)
        near = distance <= radius
        if near.any():
            yield query[near], nodes[near]
        if level + 1 == len(self.levels):
            return
        edges, _ = self.levels[level + 1]
        first = np.searchsorted(edges, place * 65 + np.maximum(distance - radius, 0))
        count = np.searchsorted(edges, place * 65 + np.minimum(distance + radius, 64), side="right") - first
        going = np.flatnonzero(count)
        for some in np.array_split(going, -(-int(count.sum()) // FRONTIER) or 1):
            if len(some):
                ends = np.cumsum(count[some])
                step = np.arange(ends[-1]) - np.repeat(ends - count[some], count[some])
                yield from self._follow(level + 1, np.repeat(query[some], count[some]), np.repeat(first[some], count[some]) + step, wanted, radius)


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1)[a != b], axis=0)
    return pairs[:, 0], pairs[:, 1]


def _search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components (a, b) joined by a link; the members of each tree come before its searches."""
    names = ("tree", "searches", "fingerprint", "component")
    held = [np.zeros(0, np.int64) for _ in names]
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            new = [batch.column(n).cast(pa.int64()).to_numpy() for n in names]
            held = [np.concatenate(pair) for pair in zip(held, new, strict=True)]
            if len(held[0]) < TREE:
                continue
        tree, searches, values, component = held
        member, values = searches == 0, values.view(np.uint64)
        forest = Forest(tree[member], values[member])
        for query, node in forest.search(tree[~member], values[~member], RADIUS):
            a, b = _distinct(component[~member][query], component[member][node])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
        last = member & (tree == tree[-1]) if len(tree) else member  # its searches may go on in the next batch
        held = [column[last] for column in held]


def _shards(classes: DataFrame) -> DataFrame:
    """``classes`` with one row for each two blocks of the fingerprint; equal blocks have an equal ``shard``."""
    starts = itertools.accumulate(BLOCKS, initial=0)
    masks = [((1 << bits) - 1) << start for start, bits in zip(starts, BLOCKS)]
    pairs = [int(np.uint64(a | b).view(np.int64)) for a, b in itertools.combinations(masks, 2)]
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint"))) for i, mask in enumerate(pairs)]
    return classes.select("fingerprint", "class_id", F.explode(F.array(*keys)).alias("shard"))


def _open_trees(members: DataFrame) -> DataFrame:
    """Tree members and searches of the shards that hold several components.

    ``members`` has shard, fingerprint, class_id and component. A shard of n
    members has n / TREE trees. Each is repeated for every TREE searches.
    """
    sizes = members.groupBy("shard", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("shard").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"))
    sizes = sizes.where("largest.n < n").select(
        "shard", F.col("largest.component").alias("largest"), F.expr(f"n DIV {TREE}").alias("trees"), F.expr(f"(n - largest.n) DIV {TREE}").alias("blocks")
    )
    rows = members.join(sizes, "shard")
    place = lambda last: F.expr(f"pmod(xxhash64(fingerprint, 7), {last} + 1)")
    every = lambda last: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(last)))
    held = rows.withColumn("part", place("trees")).withColumn("block", every("blocks")).withColumn("searches", F.lit(0))
    sent = rows.where("component <> largest").withColumn("block", place("blocks")).withColumn("part", every("trees")).withColumn("searches", F.lit(1))
    columns = (F.xxhash64("shard", "part", "block").alias("tree"), "searches", "fingerprint", "component")
    return held.select(*columns).union(sent.select(*columns))


def fingerprint_components(classes: DataFrame) -> DataFrame:
    """``(id, component)`` for the class_ids of distinct fingerprints that link with others; smallest id each."""
    sharded = _shards(classes)
    pivots = sharded.groupBy("shard").agg(F.count("*").alias("held"), F.min(F.struct("fingerprint", "class_id")).alias("pivot")).where("held > 1")
    shards = keep(sharded.join(pivots, "shard"), "shards")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("pivot.fingerprint"))) <= RADIUS
    stars = shards.where(near & (F.col("class_id") != F.col("pivot.class_id"))).select(F.col("pivot.class_id").alias("a"), F.col("class_id").alias("b"))
    stars = keep(connected_components(stars), "stars")

    members = shards.where("held > 2").join(stars, F.col("class_id") == F.col("id"), "left")
    members = keep(members.select("shard", "fingerprint", F.coalesce("component", "class_id").alias("component")), "members")
    trees = _open_trees(members).repartition("tree").sortWithinPartitions("tree", "searches")
    found = keep(trees.mapInArrow(_search_trees, "a bigint, b bigint").distinct(), "found")
    joined = connected_components(found)

    ids = stars.select("id", "component").union(joined.select("id", F.col("id").alias("component")).join(stars.select("id"), "id", "left_anti"))
    top = joined.select(F.col("id").alias("component"), F.col("component").alias("top"))
    return ids.join(top, "component", "left").select("id", F.coalesce("top", "component").alias("component"))


def near_duplicates(docs: DataFrame, width: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (doc_id, text).

    The fingerprint has 16 hexadecimal digits. Texts link at four differing
    bits or fewer; component_id is the smallest doc_id reachable. A text with
    fewer than ``width`` words is one shingle. A null text, or one without
    words, has fingerprint zero, which links like any other. Rows sharing a
    doc_id are one document with all their links; a null doc_id names no
    component. An empty table gives an empty result; texts may have any length;
    other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = keep(texts.mapInArrow(_fingerprints(width), "doc_id bigint, fingerprint bigint"), "fingerprints")
    classes = keep(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id")), "classes")
    rows = rows.join(classes, "fingerprint")
    parts = fingerprint_components(classes.where("class_id IS NOT NULL"))
    labelled = rows.join(parts, F.col("class_id") == F.col("id"), "left").select("doc_id", "fingerprint", F.coalesce("component", "class_id").alias("component"))
    labelled = keep(labelled, "labelled")

    shared = labelled.groupBy("doc_id").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    bridges = labelled.join(shared.select("doc_id", "low"), "doc_id").select(F.col("low").alias("a"), F.col("component").alias("b"))
    bridged = connected_components(bridges).withColumnRenamed("component", "top")
    return labelled.join(bridged, F.col("component") == F.col("id"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.coalesce("top", "component").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint over four-word shingles and its component."""
    return near_duplicates(read_documents(spark, tables_dir))

"""Documents whose word shingles overlap, by a size-aware heavy-light set join.

Each document is the set of its distinct word shingles. Two documents link
when the Jaccard similarity of their sets reaches a threshold; the result
names each document's component of linked documents. The join is exact:

* Sets are ordered by how common their shingles are, rarest first. Two linked
  sets of size ``n`` or more share their first ``k`` common shingles within
  the first ``n - ceil(threshold * n) + k`` of either set.
* Small (light) sets enumerate the two-element subsets of that beginning, so
  only sets that share a whole subset meet. Large (heavy) sets are entered in
  one inverted list per shingle instead. The boundary is the size up to which
  the subsets cost less than the lists; sets near it are in both.
* Within a list, every set is first compared with one pivot set. This joins
  large groups of near copies with few comparisons. Only then are the sets of
  one list that are still in different components compared pair by pair.
* Sizes, positions and parity bits rule out most pairs; the shingles of the
  others are compared exactly. Before that, the pairs of the last step are
  checked with more parity bits, as many as their sets need, because texts are
  far larger than bits.

Equal sets are one class and are never paired with each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.llm.components import connected_components
from imagelake.llm.sums import sum_arrays
from imagelake.llm.tables import keep, read_documents
from imagelake.llm.words import hash_texts, mix, shingles

#: Counters of the table of shingle frequencies, and slices it is summed in.
CELLS, SLICES = 1 << 17, 16
#: 64-bit words of a set's parity bits. Each shingle flips one bit, so two sets differ in at least as many shingles as bits.
PARITY = 8
#: Bits of the table by which the texts to compare are picked out; its size is fixed, so it may pass more.
PICKED = 1 << 23
#: Parity bits for each shingle of a set in the second check.
FINE_BITS = 4
#: First keys by which two sets of several common lists settle on one of them.
FIRST_KEYS = 8
#: Cost of scanning an inverted list entry, in enumerated subsets.
SCAN_COST = 3.0


def spare(n: int, percent: int) -> int:
    """How many shingles a set of ``n`` may lack in a set that it links with."""
    return n - -(-percent * n // 100)


def light_boundary(percent: int, scan_cost: float = SCAN_COST) -> int:
    """Largest set size for which enumerating subsets costs no more than scanning lists."""
    n = 1
    while math.comb(spare(n + 1, percent) + 2, 2) <= scan_cost * (spare(n + 1, percent) + 1):
        n += 1
    return n


def parity_bits(found: np.ndarray) -> np.ndarray:
    """Which of the ``64 * PARITY`` bits an odd number of the set's shingles falls on."""
    odd = np.bincount((found >> np.uint64(40)).astype(np.int64) % (64 * PARITY), minlength=64 * PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fine_parity(found: np.ndarray) -> np.ndarray:
    """Parity bits of a set: a power of two, at least ``FINE_BITS`` for each shingle."""
    bits = 1 << max(9, (FINE_BITS * len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def least_difference(a: str, b: str) -> str:
    """SQL for the number of shingles in which two sets differ at least, from their fine parity bits.

    The upper half of the longer bits folds onto the lower one, which gives the
    bits of half the number. Sets that may link are near enough in size for that.
    """
    fold = lambda x, y: f"IF(size({x}) > size({y}), zip_with(slice({x}, 1, size({y})), slice({x}, size({y}) + 1, size({y})), (p, q) -> p ^ q), {x})"
    return f"aggregate(zip_with({fold(a, b)}, {fold(b, a)}, (p, q) -> bit_count(p ^ q)), 0L, (total, n) -> total + n)"


def _fine_parities(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fine_parity(shingles(words, width)) for words, _ in hash_texts(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.list_(pa.int64()))], names=["doc_id", "fine"])

    return run


def _still_near(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b, n_a, n_b) that their fine parity bits do not rule out."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    fine = _picked(texts, ids).mapInArrow(_fine_parities(width), "doc_id bigint, fine array<bigint>")
    fine = keep(fine.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "parities")
    for side in ("a", "b"):
        pairs = pairs.join(fine.select(F.col("doc_id").alias(side), F.col("fine").alias(f"fine_{side}")), side)
    near = f"{100 + percent} * {least_difference('fine_a', 'fine_b')} <= {100 - percent} * (n_a + n_b)"
    return pairs.where(near).select("a", "b")


def _signatures(width: int):
    """Size, digest and parity bits of each document's set, and the task's shingle counts in slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            sizes, digests, bits = [], [], [np.zeros(0, np.int64)]
            for words, _ in hash_texts(batch.column("text").to_pylist()):
                found = shingles(words, width)
                sizes.append(len(found))
                digests.append(hashlib.md5(found.tobytes()).digest() if len(found) else None)
                bits.append(parity_bits(found))
                np.add.at(cells, (found & np.uint64(CELLS - 1)).astype(np.int64), 1)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * PARITY), pa.array(np.concatenate(bits))),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "bits", "slice", "counts"],
            )
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(SLICES, pa.int64()), pa.nulls(SLICES, pa.int64()), pa.nulls(SLICES, pa.binary()), pa.nulls(SLICES, pa.list_(pa.int64())),
             pa.array(range(SLICES), pa.int32()), pa.array([part.tobytes() for part in np.split(cells, SLICES)], pa.binary())],
            names=["doc_id", "n_shingles", "digest", "bits", "slice", "counts"],
        )

    return run


def _commonness(rows: DataFrame) -> np.ndarray:
    """One level (a quarter of a doubling) per counter: how common the shingles counted there are.

    The table has a fixed size whatever the input; it only steers the order
    of the shingles, so two shingles sharing a counter change no result.
    """
    levels = np.zeros(CELLS, np.uint8)
    for part, counts in sum_arrays(rows, np.int64).items():
        levels[part * len(counts) : (part + 1) * len(counts)] = np.round(4 * np.log2(counts + 1)).astype(np.uint8)
    return levels


def join_keys(found: np.ndarray, levels: np.ndarray, percent: int, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a set meets every set that it may link with.

    The second array tells for each key how many shingles of this set another
    set lacks if the key is made of the first shingles that they share.
    """
    n = len(found)
    lacking = spare(n, percent)
    level = levels[(found & np.uint64(CELLS - 1)).astype(np.int64)].astype(np.uint64)
    first = found[np.argsort((level << np.uint64(56)) | (found >> np.uint64(8)), kind="stable")[: lacking + 2]]
    keys, before = [], []
    if n <= boundary:
        i, j = np.triu_indices(len(first), 1)
        keys.append(mix(mix(first[i]) + first[j]))
        before.append(j - 1)
    if 100 * n > percent * boundary:
        keys.append(first[: lacking + 1])
        before.append(np.arange(len(keys[-1])))
    return np.concatenate(keys), np.concatenate(before).astype(np.int32)


def _entries(width: int, percent: int, boundary: int, levels):
    """List entries (key, doc_id, n, lacks) of each distinct set of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            keys, ids, sizes = [(np.zeros(0, np.uint64), np.zeros(0, np.int32))], [], []
            for doc_id, (words, _) in zip(batch.column("doc_id").to_pylist(), hash_texts(batch.column("text").to_pylist()), strict=True):
                found = shingles(words, width)
                digest = hashlib.md5(found.tobytes()).digest()
                if digest in seen:
                    continue
                seen.add(digest)
                keys.append(join_keys(found, levels.value, percent, boundary))
                ids.append(doc_id)
                sizes.append(len(found))
            lengths = [len(k) for k, _ in keys[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([k for k, _ in keys]).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), lengths)),
                 pa.array(np.repeat(np.array(sizes, np.int32), lengths)), pa.array(np.concatenate([b for _, b in keys]))],
                names=["key", "doc_id", "n", "lacks"],
            )

    return run


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the lists that hold several sets, each with its list's first entry, the pivot.

    Entries come ordered by key; ``place`` counts them from the pivot. The first
    two entries of a list with three or more are there once more, at place 0. A
    list may go on over any number of batches: only its first two are remembered.
    """
    names = ("key", "doc_id", "n", "lacks")
    begun, seen = [np.zeros(0, np.int64)] * 4, 0
    for batch in batches:
        rows = [np.concatenate([old, batch.column(name).to_numpy().astype(np.int64)]) for old, name in zip(begun, names, strict=True)]
        old, at = len(begun[0]), np.arange(len(rows[0]))
        starts = np.concatenate(([True], rows[0][1:] != rows[0][:-1]))[: len(at)]
        first = np.maximum.accumulate(np.where(starts, at, 0))
        place = at - first
        place[(first == 0) & (at >= old)] += seen - old
        new = np.flatnonzero((at != first) & (at >= old))
        third = first[new[place[new] == 2]]
        out = np.concatenate([third, third + 1, new])
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows[0][out]), *[pa.array(c[out]) for c in rows[1:]], *[pa.array(c[first[out]]) for c in rows[1:]],
             pa.array(np.concatenate([np.zeros(2 * len(third), np.int64), place[new]]))],
            names=["key", "b", "n_b", "lacks_b", "a", "n_a", "lacks_a", "place"],
        )
        if len(at):
            seen = int(place[-1]) + 1
            begun = [c[first[-1] : first[-1] + min(seen, 2)] for c in rows]


def _linked(width: int, percent: int):
    """Pairs of texts whose sets link, compared exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, None)
        for batch in batches:
            good = []
            left, right = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            other = hash_texts(batch.column("text_b").to_pylist())
            for a, b, text, (words, _) in zip(left, right, batch.column("text_a").to_pylist(), other, strict=True):
                if last[0] != a:
                    last = (a, shingles(next(hash_texts([text]))[0], width))
                found = shingles(words, width)
                both = len(np.intersect1d(last[1], found, assume_unique=True))
                if both and 100 * both >= percent * (len(last[1]) + len(found) - both):
                    good.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([g[0] for g in good], pa.int64()), pa.array([g[1] for g in good], pa.int64())], names=["a", "b"]
            )

    return run


def _picked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of ``ids``, without sending all texts over the network.

    One bit for each remainder of the ids goes to every task, a table of fixed
    size, and drops most other rows where they are read. Some others may stay.
    """
    place = F.expr(f"pmod(doc_id, {PICKED})")
    wanted = ids.select(place.alias("at")).groupBy(F.expr("bitmap_bucket_number(at)").alias("bucket"))
    wanted = wanted.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(at))").alias("wanted"))  # at most PICKED bits
    placed = texts.withColumn("bucket", F.bitmap_bucket_number(place)).withColumn("at", F.bitmap_bit_position(place))
    octet = "CAST(conv(hex(substring(wanted, CAST(at DIV 8 AS int) + 1, 1)), 16, 10) AS bigint)"
    return placed.join(F.broadcast(wanted), "bucket").where(f"getbit({octet}, CAST(at % 8 AS int)) = 1").select(texts.columns)


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that link; each pair's texts meet in one row."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    involved = _picked(texts, ids)
    right = pairs.join(involved.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = right.join(involved.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_linked(width, percent), "a bigint, b bigint")


def _few_bits_differ(percent: int):
    """False where the parity bits of the sets ``a`` and ``b`` show that they differ in too many shingles."""
    differing = " + ".join(f"bit_count(bits_a[{i}] ^ bits_b[{i}])" for i in range(PARITY))
    return F.expr(f"{100 + percent} * ({differing}) <= {100 - percent} * (n_a + n_b)")


def _may_link(percent: int):
    """False where the sizes, or the shingles known to be missing, rule out a link of the sets ``a`` and ``b``."""
    needed = F.expr(f"{percent} * (n_a + n_b)")  # of 100 + percent times the shared shingles
    return (F.expr(f"{100 + percent} * (n_a - lacks_a)") >= needed) & (F.expr(f"{100 + percent} * (n_b - lacks_b)") >= needed)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (doc_id, text).

    Documents link when their shingles of ``width`` words have a Jaccard
    similarity of ``percent`` hundredths or more; component_id is the smallest
    doc_id reachable by links. A text with fewer words is one shingle; a null
    text or one without words has none, links with nothing and is its own
    component. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    first = keep(
        texts.mapInArrow(_signatures(width), "doc_id bigint, n_shingles bigint, digest binary, bits array<bigint>, slice int, counts binary"), "signatures"
    )
    rows = first.where("slice IS NULL").select("doc_id", "n_shingles", "digest")
    classes = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    copies = rows.join(classes, "digest").where("doc_id <> class_id").select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))

    levels = spark.sparkContext.broadcast(_commonness(first))
    entries = texts.mapInArrow(_entries(width, percent, light_boundary(percent), levels), "key bigint, doc_id bigint, n int, lacks int")
    ordered = entries.repartition("key").sortWithinPartitions("key", "lacks", F.xxhash64("doc_id"), "doc_id")
    columns = "key bigint, b bigint, n_b bigint, lacks_b bigint, a bigint, n_a bigint, lacks_a bigint, place bigint"
    lists = keep(ordered.mapInArrow(_lists, columns), "lists")
    bits = first.where("digest IS NOT NULL").select("doc_id", "bits").dropDuplicates(["doc_id"])
    stars = lists.where("place > 0").where(_may_link(percent)).select("a", "b", "n_a", "n_b").distinct()
    for x in ("a", "b"):
        stars = stars.join(bits.select(F.col("doc_id").alias(x), F.col("bits").alias(f"bits_{x}")), x)
    stars = stars.where(_few_bits_differ(percent)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    stars = keep(stars.distinct(), "pairs")
    links = keep(copies.union(_verified(stars, texts, width, percent)), "found")

    part = connected_components(links)
    still = (
        lists.where("place <> 1").select("key", F.col("b").alias("id"), F.col("n_b").alias("n"), F.col("lacks_b").alias("lacks"))
        .join(part, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    mixed = still.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    still = keep(still.join(mixed.select("key"), "key"), "open")
    ordered = F.sort_array(F.collect_list(F.struct("lacks", "key"))).getField("key")
    first_keys = still.groupBy("id").agg(F.slice(ordered, 1, FIRST_KEYS).alias("first"))
    still = still.join(bits.withColumnRenamed("doc_id", "id").join(first_keys, "id"), "id")
    side = lambda x: still.select("key", F.col("id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n", "lacks", "component", "bits", "first")])
    # Positions tell what is lacking only at the first key that two sets share, so that list is the one to pair them in.
    once = F.expr("coalesce(get(array_intersect(first_a, first_b), 0), key) = key")
    rest = side("a").join(side("b"), "key").where("a < b AND component_a <> component_b").where(_may_link(percent) & _few_bits_differ(percent) & once)
    rest = keep(rest.select("a", "b", "n_a", "n_b").distinct().join(stars, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        rest = keep(_still_near(rest, texts, width, percent), "near")
        links = keep(links.union(_verified(rest, texts, width, percent)), "found")
        part = connected_components(links)
    return (
        rows.join(part, rows.doc_id == part.id, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component at four-word shingles and a similarity of 0.85."""
    return similar_documents(read_documents(spark, tables_dir), width=4, percent=85)

"""Groups of 64-bit image hashes that lie within a few bits of each other.

Two hashes are within ``2 * radius`` bits of each other exactly when they
share a neighbour: a value reached from each by flipping at most ``radius``
bits. Every distinct hash is expanded to its neighbour keys (65 of them for
radius 1), keys held by a single hash are dropped, and the groups are the
connected components of the hash-key graph, found by minimum-label
propagation with pointer jumping. No pairs of hashes are formed: a key is
held by at most as many hashes as it has neighbours, so every shuffle group
is bounded however the hashes are distributed, and files sharing one hash
are collapsed to that hash before any of this starts.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imagelake.sources.locations import ensure_checkpoint_dir


def _signed64(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def flip_masks(radius: int) -> list[int]:
    """XOR masks of every way to flip at most ``radius`` of 64 bits, as signed longs."""
    if radius < 0:
        raise ValueError("radius must be at least 0")
    masks = [0]
    for count in range(1, radius + 1):
        for bits in itertools.combinations(range(64), count):
            masks.append(_signed64(sum(1 << b for b in bits)))
    return masks


def hash_components(hashes: DataFrame, hash_col: str, radius: int = 1) -> DataFrame:
    """``(hash_col, group_hash)`` for each distinct hash with a neighbour within ``2 * radius`` bits.

    ``group_hash`` is the smallest hash of the hash's connected component
    (hashes linked through chains of near matches). Hashes with no such
    neighbour and null hashes are left out. The label table is checkpointed
    to the session's shared folder on every step, so the lineage stays one
    step long and a lost executor recomputes at most one step.
    """
    ensure_checkpoint_dir(hashes.sparkSession)
    masks = F.array(*[F.lit(m).cast("long") for m in flip_masks(radius)])
    distinct = hashes.select(F.col(hash_col).cast("long").alias("h")).where(F.col("h").isNotNull()).distinct()
    keyed = distinct.select("h", F.explode(masks).alias("m")).select("h", F.col("h").bitwiseXOR(F.col("m")).alias("k"))
    edges = (
        keyed.withColumn("holders", F.count("*").over(Window.partitionBy("k")))
        .where(F.col("holders") > 1)
        .select("h", "k")
        .checkpoint()
    )
    labels = edges.select("h").distinct().withColumn("label", F.col("h")).checkpoint()
    while True:
        key_label = edges.join(labels, "h").groupBy("k").agg(F.min("label").alias("label"))
        spread = edges.join(key_label, "k").groupBy("h").agg(F.min("label").alias("label"))
        ahead = spread.select(F.col("h").alias("label"), F.col("label").alias("ahead"))
        jumped = (
            spread.join(ahead, "label", "left")
            .select("h", F.least("label", F.coalesce("ahead", "label")).alias("label"))
            .checkpoint()
        )
        changed = jumped.alias("n").join(labels.alias("o"), "h").where(F.col("n.label") < F.col("o.label")).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("h").alias(hash_col), F.col("label").alias("group_hash"))


def near_duplicate_groups(keyed: DataFrame, hash_col: str, label_col: str = "label_str",
                          radius: int = 1) -> DataFrame:
    """One row per near-duplicate group and class, with counts for the class and the group.

    ``keyed`` holds one row per file with its hash and class; rows with a
    null hash or no class are left out. A group is a connected component of
    at least two distinct hashes, each within ``2 * radius`` bits of another
    member; files whose hashes are all equal are exact matches and not a
    group here. Columns: ``group_hash`` (smallest member hash), the class,
    ``files`` of that class in the group, ``hashes`` (distinct member
    hashes), ``group_files`` and ``classes`` (distinct classes in the group).
    The (hash, class) counts are checkpointed once, so the hashes are
    computed a single time for both the grouping and the counts.
    """
    per_hash = (
        keyed.where(F.col(hash_col).isNotNull() & (F.col(label_col) != ""))
        .groupBy(hash_col, label_col)
        .agg(F.count("*").cast("bigint").alias("files"))
    )
    ensure_checkpoint_dir(keyed.sparkSession)
    per_hash = per_hash.checkpoint()
    groups = hash_components(per_hash, hash_col, radius)
    sizes = groups.groupBy("group_hash").agg(F.count("*").cast("bigint").alias("hashes"))
    per_class = (
        per_hash.join(groups, hash_col)
        .groupBy("group_hash", label_col)
        .agg(F.sum("files").cast("bigint").alias("files"))
    )
    group = Window.partitionBy("group_hash")
    return (
        per_class.join(sizes, "group_hash")
        .select(
            "group_hash", label_col, "files", "hashes",
            F.sum("files").over(group).cast("bigint").alias("group_files"),
            F.count("*").over(group).cast("bigint").alias("classes"),
        )
    )

"""Upsert of arriving file versions into a feature table keyed by path.

Each micro-batch produces the next version of the table from the one before
it: per path the batch's best candidate (later time, then a complete copy,
then the content hash, as in the batch file set) replaces the stored row only
when it ranks higher, and only those winners are decoded. The table is kept in
parts, of which a batch rewrites only those that it changes. Version ``k`` is a
function of version ``k-1`` and batch ``k`` alone, so a replayed batch
rebuilds the same rows, and a committed one is skipped.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imagelake.operators import files as fs
from imagelake.operators import images as im
from imagelake.operators import labels as lb
from imagelake.operators.caching import cached
from imagelake.operators.history import log_version
from imagelake.sources import parts, versioned

RANK = "_rank"

UPSERT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("label_str", T.StringType()),
        T.StructField("image_array", T.ArrayType(T.FloatType())),
        T.StructField(RANK, fs.VERSION_RANK_TYPE),
    ]
)

FEATURE_COLUMNS = ["path", "modificationTime", "length", "label_str", "image_array"]


def newer_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The best arrived row of each path, where it ranks above the stored one."""
    ranked = arrived.withColumn(RANK, fs.version_rank())
    best = ranked.groupBy("path").agg(
        F.max_by(F.struct("modificationTime", "length", "content", RANK), F.col(RANK)).alias("_b")
    ).select("path", "_b.*")
    known = stored.select("path", F.col(RANK).alias("_stored"))
    return best.join(known, "path", "left").where(F.col("_stored").isNull() | (F.col(RANK) > F.col("_stored"))).drop("_stored")


def _parts_with(rows: DataFrame) -> set[int]:
    return {r["part"] for r in rows.select(parts.part_of("path").alias("part")).distinct().collect()}


def merge_batch(batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Publish the table as it is after ``batch``, writing only the parts that hold a newer file."""
    spark = batch.sparkSession
    held = parts.folders(spark, table_root, before=batch_id)
    arrived = fs.listed_files(batch.select(*fs.FILE_COLUMNS))
    stored = parts.read(spark, held, UPSERT_TABLE_SCHEMA, only=_parts_with(arrived))
    with cached(newer_versions(stored, arrived)) as winners:
        changed = _parts_with(winners)
        kept = parts.read(spark, held, UPSERT_TABLE_SCHEMA, only=changed).join(winners.select("path"), "path", "left_anti")
        rebuilt = im.preprocess(lb.with_path_labels(winners)).select(*FEATURE_COLUMNS, RANK)
        parts.write(kept.unionByName(rebuilt), table_root, batch_id, changed, held)


def upsert_each_batch(table_root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that publishes the upserted table as version ``batch_id`` and logs it in ``<table_root>-log``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not versioned.is_published(spark, table_root, batch_id):
            merge_batch(batch, batch_id, table_root)
        before, now = parts.folders(spark, table_root, before=batch_id), parts.folders(spark, table_root, before=batch_id + 1)
        changed = {part for part, folder in now.items() if before.get(part) != folder}
        rows = parts.read(spark, now, UPSERT_TABLE_SCHEMA, only=changed)
        log_version(rows, f"{table_root}-log", batch_id, "streaming_feature_upsert", features="image_array",
                    unchanged=None if not before else ~parts.part_of("path").isin(changed))

    return write


def read_upserted(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest version of an upserted feature table, without its ranking column."""
    return parts.read(spark, parts.folders(spark, table_root), UPSERT_TABLE_SCHEMA).select(*FEATURE_COLUMNS)

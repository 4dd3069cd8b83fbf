"""The current file set of an image listing.

A listing can hold several rows per path: whole-row repeats, overwritten
versions with later times, and incomplete copies. ``current_file_set`` keeps
one row per path -- the latest version, preferring a complete copy among rows
of the same time -- and drops rows that are not files of the set (zero
length, hidden or temporary names).

At scale this is one aggregation keyed by path. It runs as a partial
aggregate before the shuffle, so repeated landings of a hot path collapse
map-side and one path never floods a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imagelake.functions.columns import is_complete, is_listed_file

FILE_COLUMNS = ["path", "modificationTime", "length", "content"]

# Type of ``version_rank()``, for tables that store a row's rank.
VERSION_RANK_TYPE = T.StructType(
    [
        T.StructField("t", T.TimestampType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("h", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def listed_files(files: DataFrame) -> DataFrame:
    """Rows that belong to a file set: non-empty, names not starting with '_' or '.'."""
    return files.where(is_listed_file("path", "length"))


def version_rank():
    """Ordering of candidate rows of one path: later time, then a complete copy.

    The content hash and then the listed size only make the choice among
    otherwise equal candidates deterministic, so every job derived from the
    file set, and every retried task, agrees on it.
    """
    return F.struct(
        F.col("modificationTime").alias("t"),
        is_complete("content", "length").alias("complete"),
        F.coalesce(F.xxhash64("content"), F.lit(0)).alias("h"),
        F.col("length").alias("n"),
    )


def latest_per_path(files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per path: the greatest ``version_rank``; keeps the given columns."""
    cols = [c for c in (columns or files.columns) if c != "path"]
    best = F.max_by(F.struct(*cols), version_rank()).alias("_best")
    return files.groupBy("path").agg(best).select("path", *[F.col(f"_best.{c}").alias(c) for c in cols])


def current_file_set(files: DataFrame) -> DataFrame:
    """The file set: listed rows, latest complete-preferring version per path."""
    return latest_per_path(listed_files(files).select(*FILE_COLUMNS), FILE_COLUMNS)


def with_address(files: DataFrame) -> DataFrame:
    """Rows of a listing read from Parquet, with the input file and position that each comes from."""
    return files.select(*FILE_COLUMNS, F.struct("_metadata.file_path", "_metadata.row_index").alias("at"))


def current_rows(files: DataFrame) -> DataFrame:
    """``current_file_set`` of a listing read from Parquet, without moving its file bytes.

    Versions are ranked where they are read. Only their addresses are
    shuffled, to find the superseded rows, which are usually few; the second
    read leaves those out.
    """
    ranked = with_address(listed_files(files)).select("path", F.struct(version_rank(), "at").alias("rank"))
    best = ranked.groupBy("path").agg(F.max("rank").alias("best"), F.count("*").alias("rows")).where("rows > 1")
    superseded = ranked.join(best, "path").where("rank < best").select("rank.at")
    return with_address(listed_files(files)).join(superseded, "at", "left_anti").select(*FILE_COLUMNS)


def image_count(file_set: DataFrame) -> DataFrame:
    """Number of files of a file set, corrupt ones included."""
    return file_set.agg(F.count("*").cast("bigint").alias("image_count"))


def file_set_paths(files: DataFrame) -> DataFrame:
    """Distinct paths of the file set, computed without reading file content."""
    return listed_files(files.select("path", "length")).select("path").distinct()


def file_set_times(files: DataFrame) -> DataFrame:
    """Each file-set path with its current modification time, without reading content.

    The current version of a path is its latest listed time, so the
    content-aware tie-break of ``current_file_set`` is not needed here.
    """
    listed = listed_files(files.select("path", "length", "modificationTime"))
    return listed.groupBy("path").agg(F.max("modificationTime").alias("modificationTime"))


def file_set_meta(files: DataFrame) -> DataFrame:
    """The file set's path, modificationTime and length, with the exact version choice.

    Content is read only to rank candidates map-side (completeness and hash);
    the bytes never enter the shuffle.
    """
    listed = listed_files(files.select(*FILE_COLUMNS)).select(
        "path", "modificationTime", "length", version_rank().alias("_rank")
    )
    best = F.max_by(F.struct("modificationTime", "length"), F.col("_rank")).alias("_best")
    return listed.groupBy("path").agg(best).select("path", "_best.modificationTime", "_best.length")


def file_set_digests(files: DataFrame) -> DataFrame:
    """Each file-set path with the SHA-256 (hex) of its current version's bytes.

    Only 64-character digests, never the bytes, enter the shuffle.
    Unreadable content gives a null digest.
    """
    return file_set_values(files, F.sha2(F.col("content"), 256), "content_sha256")


def file_set_values(files: DataFrame, value: Column, name: str) -> DataFrame:
    """Each file-set path with ``value`` computed on its current version.

    ``value`` may read any column of the listing, content included; it is
    evaluated map-side on every listed row and only its result is carried
    through the shuffle on ``path``, with the same version choice as
    ``current_file_set``.
    """
    listed = listed_files(files.select(*FILE_COLUMNS)).select(
        "path", value.alias(name), version_rank().alias("_rank")
    )
    return listed.groupBy("path").agg(F.max_by(name, "_rank").alias(name))

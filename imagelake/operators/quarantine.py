"""Validation of landed file rows, with one reason for every rejected row.

Checks, first failing reason wins: ``repeat`` (a copy of an earlier
identical row), ``empty``, ``unreadable`` (no content), ``truncated`` (content
shorter or longer than the listed size), ``undecodable``, ``superseded`` (a
later version of the path exists) and ``unlabelled`` (no class folder).

Identical rows are grouped by path, time, length and a SHA-256 digest of the
content, so the bytes themselves never cross a shuffle; the image check runs
map-side before the grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.functions.columns import path_label
from imagelake.functions.udfs import probe_image_udf
from imagelake.operators.files import with_address

# Largest number of repeat rows one output row expands into.
REPEAT_CHUNK = 10_000

REASONS = ["repeat", "empty", "unreadable", "truncated", "undecodable", "superseded", "unlabelled"]


def file_checks(files: DataFrame) -> DataFrame:
    """Distinct landed rows with ``copies``, the first copy's address and the first failing non-repeat reason (or null)."""
    probed = with_address(files).select(
        "at", "path", "modificationTime", "length",
        F.sha2(F.col("content"), 256).alias("digest"),
        F.col("content").isNull().alias("unreadable"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        probe_image_udf(F.col("content"))["decode_ok"].alias("decode_ok"),
    )
    grouped = probed.groupBy("path", "modificationTime", "length", "digest").agg(
        F.count("*").cast("bigint").alias("copies"),
        F.min("at").alias("first_at"),
        F.first("unreadable").alias("unreadable"),
        F.first("n_bytes").alias("n_bytes"),
        F.first("decode_ok").alias("decode_ok"),
    )
    latest = files.groupBy("path").agg(F.max("modificationTime").alias("_latest"))
    j = grouped.join(latest, on="path")
    reason = (
        F.when(F.col("length") == 0, "empty")
        .when(F.col("unreadable"), "unreadable")
        .when(F.col("n_bytes") != F.col("length"), "truncated")
        .when(~F.col("decode_ok"), "undecodable")
        .when(F.col("modificationTime") < F.col("_latest"), "superseded")
        .when(path_label("path") == "", "unlabelled")
    )
    return j.select("path", "modificationTime", "length", "digest", "copies", "first_at", reason.alias("reason"))


def quarantined_rows(checks: DataFrame, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """One row per rejected landed row: ``copies - 1`` repeats plus the first copy's reason.

    Repeats are emitted in chunks of at most ``chunk`` rows; the chunks are
    spread over tasks before they expand, so a row landed millions of times
    neither builds one huge array nor loads a single task.
    """
    extra = (F.col("copies") - 1).cast("bigint")
    chunks = checks.where(F.col("copies") > 1).select(
        "path", "modificationTime", extra.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((extra - 1) / chunk).cast("bigint"))).alias("_chunk"),
    )
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_chunk") * chunk).cast("int")
    repeats = chunks.repartition("path", "modificationTime", "_chunk").select(
        "path", "modificationTime", F.explode(F.array_repeat(F.lit("repeat"), size)).alias("reason"),
    )
    failed = checks.where(F.col("reason").isNotNull()).select("path", "modificationTime", "reason")
    return repeats.unionByName(failed)


def clean_files(files: DataFrame, checks: DataFrame) -> DataFrame:
    """The landed rows that pass every check, unchanged, one copy each.

    The addresses of the other rows, usually few, are left out of a second
    read, so the file bytes stay where they are.
    """
    passed = checks.where(F.col("reason").isNull()).select(F.col("first_at").alias("at"))
    rejected = with_address(files).select("at").join(passed, "at", "left_anti")
    return with_address(files).join(rejected, "at", "left_anti").drop("at")

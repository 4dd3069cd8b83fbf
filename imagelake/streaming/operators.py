"""Stream transformations: each takes a streaming DataFrame and returns one.

Every operator keeps its exactness in the streaming state: repeats are
removed by a stateful de-duplication without a watermark, because a repeat or
a late file may land at any time and must still count once. The state lives
in the query's checkpoint (use the RocksDB state store for large key sets),
so a restarted query continues from where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.functions.columns import path_label, utc_day
from imagelake.operators import files as fs


def class_distribution(files: DataFrame) -> DataFrame:
    """Running number of distinct listed paths per class label."""
    paths = fs.listed_files(files.select("path", "length")).select("path").dropDuplicates(["path"])
    return paths.groupBy(path_label("path").alias("label_str")).agg(F.count("*").cast("bigint").alias("files"))


def daily_file_counts(files: DataFrame) -> DataFrame:
    """Running versions and bytes per UTC day of modification and class label.

    No watermark: a file landing months late still counts in its own day.
    The aggregate's state is one row per day and class.
    """
    versions = fs.listed_files(files.select("path", "modificationTime", "length")).dropDuplicates(
        ["path", "modificationTime"]
    )
    return versions.groupBy(utc_day("modificationTime").alias("day"), path_label("path").alias("label_str")).agg(
        F.count("*").cast("bigint").alias("versions"), F.sum("length").cast("bigint").alias("total_bytes")
    )


def scored_copies(files: DataFrame, model) -> DataFrame:
    """A named prediction for each distinct copy of each file version, with the copy's rank.

    Repeats are removed after scoring, so that neither the shuffle nor the
    state holds file bytes. An incomplete copy may land before the complete
    one of the same time; ``best_copies`` picks between them.
    """
    listed = fs.listed_files(files.select(*fs.FILE_COLUMNS)).withColumn("rank", fs.version_rank())
    scored = model.transform(listed).select("path", "modificationTime", "prediction", "predicted_label", "rank")
    return scored.dropDuplicates(["path", "rank"])


def best_copies(scored: DataFrame) -> DataFrame:
    """One prediction per path and modification time: that of the highest-ranked copy."""
    best = F.max_by(F.struct("prediction", "predicted_label"), "rank").alias("best")
    return scored.groupBy("path", "modificationTime").agg(best).select("path", "modificationTime", "best.*")


def confusion_counts(scores: DataFrame) -> DataFrame:
    """Running confusion counts per run over distinct scored rows with label and prediction.

    The state holds a digest of each row's probabilities instead of the array.
    """
    digest = F.md5(F.col("probability").cast("string").cast("binary")).alias("probabilities")
    named = scores.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    rows = named.select("run_id", "path", "label", "prediction", "scored_at", digest).dropDuplicates()
    return rows.groupBy("run_id", "label", "prediction").agg(F.count("*").cast("bigint").alias("count"))

"""Class labels from paths, the label vocabulary and label indexing.

The vocabulary ranks distinct labels by file count descending, ties by the
label in code-point order, and the rank (from 0) is the label index -- the
order of MLlib's frequency-ordered ``StringIndexer``. It is computed with
Spark aggregates, so it is exact however many files there are; only the
class-sized result is collected when a model needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imagelake.functions.columns import path_label


def with_path_labels(df: DataFrame, path_col: str = "path", out_col: str = "label_str") -> DataFrame:
    """Add the class label derived from each path."""
    return df.withColumn(out_col, path_label(path_col))


def path_labels(file_set: DataFrame) -> DataFrame:
    """One row per distinct path with its label."""
    return with_path_labels(file_set.select("path").distinct())


def class_distribution(labelled: DataFrame, label_col: str = "label_str") -> DataFrame:
    """Files per label, ordered by label."""
    return (
        labelled.groupBy(label_col)
        .agg(F.count("*").cast("bigint").alias("count"))
        .orderBy(label_col)
    )


def vocabulary(labelled: DataFrame, label_col: str = "label_str") -> DataFrame:
    """Vocabulary ``(label, label_str, n_files)`` ranked by count, then label.

    The ranking window sees one row per class, never one per file.
    """
    counts = (
        labelled.where(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("label_str"))
        .agg(F.count("*").cast("bigint").alias("n_files"))
    )
    order = Window.orderBy(F.desc("n_files"), F.asc("label_str"))
    return counts.select(
        (F.row_number().over(order) - 1).cast("double").alias("label"), "label_str", "n_files"
    )


def index_labels(labelled: DataFrame, vocab: DataFrame, how: str = "inner", label_col: str = "label_str") -> DataFrame:
    """Attach each row's label index from ``vocab``.

    ``inner`` drops rows whose label is null or unseen (MLlib's ``skip``);
    ``left`` keeps them with a null index. The planner broadcasts the
    vocabulary when it is small.
    """
    small = vocab.select(F.col("label_str").alias(label_col), "label")
    return labelled.join(small, on=label_col, how=how)


def collect_labels(vocab: DataFrame) -> list[str]:
    """Class names in index order, for model stages that carry the vocabulary."""
    return [r["label_str"] for r in vocab.orderBy("label").collect()]


def shared_across_classes(keyed: DataFrame, key_col: str, label_col: str = "label_str") -> DataFrame:
    """Keys that occur under two or more classes, one row per key and class.

    ``keyed`` holds one row per file with a key (a content digest, an image
    hash) and its class; rows with a null key or no class are left out. The
    (key, class) counts are partial aggregates, so a key shared by a huge
    number of files collapses map-side; the window then sees at most one row
    per class and key, and no pairs of files are formed.
    """
    per_class = (
        keyed.where(F.col(key_col).isNotNull() & (F.col(label_col) != ""))
        .groupBy(key_col, label_col)
        .agg(F.count("*").cast("bigint").alias("files"))
    )
    shared = per_class.withColumn("classes", F.count("*").over(Window.partitionBy(key_col)))
    return shared.where(F.col("classes") > 1).select(key_col, label_col, "files", "classes")

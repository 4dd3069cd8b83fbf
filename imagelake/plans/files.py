"""Jobs over the landed image-file listing: file set, labels, counts, checks.

Each job takes the session and the folder holding the tables, and returns a
DataFrame. The ``*_SQL`` constants state the same result in plain SQL over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.functions.columns import path_label
from imagelake.operators import files as fs
from imagelake.operators import labels as lb
from imagelake.operators import quarantine as qr
from imagelake.sources import locations
from imagelake.sources.tables import read_feature_store, read_image_files

# Rank accuracy of approximate percentiles: 1/10,000 of the rows.
PERCENTILE_ACCURACY = 10_000
# Distinct-count sketches keep about two to this power hashes.
SKETCH_BITS = 15

FILE_SET_SQL = """
WITH listed AS (
  SELECT *, coalesce(octet_length(content) = length, false) AS complete
  FROM image_files
  WHERE length <> 0
    AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_')
    AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC, complete DESC) AS rn
  FROM listed
)
SELECT path, modificationTime, length, content FROM ranked WHERE rn = 1
"""

LABEL_SQL = """CASE WHEN (ends_with(path, '.jpg') OR ends_with(path, '.jpeg')) AND contains(path, '/')
  THEN split_part(path, '/', -2) WHEN path IS NOT NULL THEN '' END"""

FILE_SCAN_SQL = FILE_SET_SQL

PATH_LABELS_SQL = f"""
SELECT DISTINCT path, {LABEL_SQL} AS label_str FROM image_files
"""

IMAGE_COUNT_SQL = f"SELECT count(*)::BIGINT AS image_count FROM ({FILE_SET_SQL})"

CLASS_DISTRIBUTION_SQL = f"""
SELECT {LABEL_SQL} AS label_str, count(*)::BIGINT AS count
FROM ({FILE_SET_SQL}) GROUP BY 1 ORDER BY 1
"""

VOCABULARY_SQL = f"""
SELECT (row_number() OVER (ORDER BY n_files DESC, label_str) - 1)::DOUBLE AS label, label_str, n_files
FROM (SELECT {LABEL_SQL} AS label_str, count(*)::BIGINT AS n_files FROM ({FILE_SET_SQL}) GROUP BY 1)
"""

LABEL_VOCABULARY_SQL = VOCABULARY_SQL

LABEL_INDEX_SQL = f"""
SELECT f.path, f.label_str, v.label
FROM (SELECT path, {LABEL_SQL} AS label_str FROM ({FILE_SET_SQL})) f
JOIN ({VOCABULARY_SQL}) v USING (label_str)
"""

LABEL_SKIP_UNSEEN_SQL = f"""
WITH vocab AS (
  SELECT label_str, (row_number() OVER (ORDER BY n DESC, label_str) - 1)::DOUBLE AS label
  FROM (SELECT label_str, count(*) AS n FROM feature_store WHERE label_str IS NOT NULL GROUP BY 1)
)
SELECT f.path, f.label_str, v.label
FROM (SELECT path, {LABEL_SQL} AS label_str FROM ({FILE_SET_SQL})) f
JOIN vocab v USING (label_str)
"""

APPROX_FILE_SIZE_QUANTILES_SQL = f"""
SELECT {LABEL_SQL} AS label_str, count(*)::BIGINT AS n_files,
       quantile_disc(length, 0.5)::BIGINT AS p50, quantile_disc(length, 0.99)::BIGINT AS p99,
       max(length)::BIGINT AS max_length
FROM ({FILE_SET_SQL}) GROUP BY 1
"""

APPROX_FILES_PER_CLASS_SQL = f"""
SELECT {LABEL_SQL} AS label_str, count(DISTINCT path)::BIGINT AS approx_paths
FROM image_files GROUP BY 1
"""

FEATURE_STORE_STALENESS_SQL = f"""
WITH listed AS (
  SELECT path, max(modificationTime) AS listed_time FROM image_files
  WHERE length <> 0
    AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_')
    AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')
  GROUP BY path
)
SELECT s.path, s.modificationTime AS stored_time, l.listed_time,
       CASE WHEN l.listed_time IS NULL THEN 'orphan'
            WHEN l.listed_time = s.modificationTime THEN 'fresh'
            WHEN l.listed_time > s.modificationTime THEN 'stale'
            ELSE 'ahead' END AS status
FROM feature_store s LEFT JOIN listed l USING (path)
"""


def file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current file set: one row per listed path, latest version, complete copy preferred."""
    return fs.current_rows(read_image_files(spark, tables_dir))


def path_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class label of every distinct landed path."""
    files = read_image_files(spark, tables_dir).select("path")
    return lb.path_labels(files)


def image_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of files in the file set, corrupt ones included."""
    return fs.image_count(fs.file_set_paths(read_image_files(spark, tables_dir)))


def _labelled_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.with_path_labels(fs.file_set_paths(read_image_files(spark, tables_dir)))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per class label, before any decoding, ordered by label."""
    return lb.class_distribution(_labelled_paths(spark, tables_dir))


def label_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label index with its class name and file count."""
    return lb.vocabulary(_labelled_paths(spark, tables_dir))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the file set with its label and frequency-ranked index."""
    labelled = _labelled_paths(spark, tables_dir)
    vocab = lb.vocabulary(labelled)
    return lb.index_labels(labelled, vocab).select("path", "label_str", "label")


def label_skip_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files indexed with the saved feature table's vocabulary; unseen labels dropped."""
    vocab = lb.vocabulary(read_feature_store(spark, tables_dir).select("label_str"))
    return lb.index_labels(_labelled_paths(spark, tables_dir), vocab).select("path", "label_str", "label")


def approx_files_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paths per label over all landed rows.

    One theta sketch per label, combined map-side: exact up to thousands of
    paths and within about 1% beyond.
    """
    rows = read_image_files(spark, tables_dir).select("path", path_label("path").alias("label_str"))
    sketches = rows.groupBy("label_str").agg(F.expr(f"theta_sketch_agg(path, {SKETCH_BITS})").alias("paths"))
    return sketches.select("label_str", F.expr("theta_sketch_estimate(paths)").cast("bigint").alias("approx_paths"))


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of file size per label, exact count and max."""
    labelled = lb.with_path_labels(fs.file_set_meta(read_image_files(spark, tables_dir)))
    q = F.percentile_approx("length", [0.5, 0.99], PERCENTILE_ACCURACY)
    agg = labelled.groupBy("label_str").agg(
        F.count("*").cast("bigint").alias("n_files"), q.alias("_q"), F.max("length").cast("bigint").alias("max_length")
    )
    return agg.select("label_str", "n_files", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p99"), "max_length")


def feature_store_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved feature row as fresh, stale, ahead or orphan against the file set."""
    stored = read_feature_store(spark, tables_dir).select("path", F.col("modificationTime").alias("stored_time"))
    listed = fs.file_set_times(read_image_files(spark, tables_dir)).withColumnRenamed("modificationTime", "listed_time")
    j = stored.join(listed, on="path", how="left")
    status = (
        F.when(F.col("listed_time").isNull(), "orphan")
        .when(F.col("listed_time") == F.col("stored_time"), "fresh")
        .when(F.col("listed_time") > F.col("stored_time"), "stale")
        .otherwise("ahead")
    )
    return j.select("path", "stored_time", "listed_time", status.alias("status"))


CROSS_CLASS_DUPLICATES_SQL = f"""
WITH per_class AS (
  SELECT sha256(content) AS content_sha256, {LABEL_SQL} AS label_str, count(*)::BIGINT AS files
  FROM ({FILE_SET_SQL})
  WHERE content IS NOT NULL AND {LABEL_SQL} <> ''
  GROUP BY 1, 2
), shared AS (
  SELECT *, (count(*) OVER (PARTITION BY content_sha256))::BIGINT AS classes FROM per_class
)
SELECT content_sha256, label_str, files, classes FROM shared WHERE classes > 1
"""


def cross_class_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical file bytes filed under more than one class: copies that are likely mislabelled.

    One row per (content digest, class) for every digest that occurs under
    at least two classes of the file set, with the number of files of that
    class holding the bytes and the number of classes sharing them. Files
    without a class folder are left out.
    """
    digests = fs.file_set_digests(read_image_files(spark, tables_dir))
    return lb.shared_across_classes(digests.select("content_sha256", path_label("path").alias("label_str")),
                                    "content_sha256")


def quarantine_files(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Split a listing read from Parquet into (rejected rows with their reason, clean rows).

    Both are written below ``folder``, as ``rejected`` and ``clean``; the
    checks run once and are kept in ``checks``.
    """
    spark = files.sparkSession
    qr.file_checks(files).write.parquet(f"{folder}/checks")
    checks = spark.read.parquet(f"{folder}/checks")
    qr.quarantined_rows(checks).write.parquet(f"{folder}/rejected")
    qr.clean_files(files, checks).write.parquet(f"{folder}/clean")
    return spark.read.parquet(f"{folder}/rejected"), spark.read.parquet(f"{folder}/clean")


def file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row that fails validation, with its first failing reason."""
    out = locations.fresh_dir(spark, "file_quarantine")
    rejected, _clean = quarantine_files(read_image_files(spark, tables_dir), out)
    return rejected

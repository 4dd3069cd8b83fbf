"""Jobs that build, check, split, sample and reduce feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imagelake.operators import features as ft
from imagelake.operators import files as fs
from imagelake.operators import images as im
from imagelake.operators import labels as lb
from imagelake.operators.history import log_version
from imagelake.plans.images import preprocessed_listing
from imagelake.sources import locations, versioned
from imagelake.sources.tables import read_feature_store, read_image_files, read_model_runs, read_run_vocab

FEATURE_COLUMNS = ["path", "modificationTime", "length", "label_str", "features", "label"]

KEY_HASH_SQL = "('0x' || substr(md5('{seed}:' || path), 1, 15))::BIGINT"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT path, label, CASE WHEN {KEY_HASH_SQL.format(seed=123)} < CAST(0.8::DOUBLE * 1152921504606846976 AS BIGINT) THEN 'train' ELSE 'test' END AS part
FROM feature_store
"""

FRACTION_SAMPLE_SQL = f"""
SELECT path, label, f.fraction
FROM feature_store, (VALUES (0.1), (0.5), (1.0)) f(fraction)
WHERE {KEY_HASH_SQL.format(seed=42)} < CAST(f.fraction::DOUBLE * 1152921504606846976 AS BIGINT)
"""

CLASS_SUPPORT_BY_SPLIT_SQL = f"""
SELECT label, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {KEY_HASH_SQL.format(seed=123)} < CAST(0.8::DOUBLE * 1152921504606846976 AS BIGINT))::BIGINT AS n_train,
       count(*) FILTER (WHERE {KEY_HASH_SQL.format(seed=123)} >= CAST(0.8::DOUBLE * 1152921504606846976 AS BIGINT))::BIGINT AS n_test,
       (count(*) FILTER (WHERE {KEY_HASH_SQL.format(seed=123)} < CAST(0.8::DOUBLE * 1152921504606846976 AS BIGINT)) = 0
        OR count(*) FILTER (WHERE {KEY_HASH_SQL.format(seed=123)} >= CAST(0.8::DOUBLE * 1152921504606846976 AS BIGINT)) = 0) AS missing
FROM feature_store GROUP BY label
"""

FEATURE_STORE_CHECK_SQL = """
SELECT path, coalesce(len(features), 0)::INTEGER AS n_values,
  CASE WHEN features IS NULL OR len(features) <> 4096 THEN 'wrong_length'
       WHEN list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)) THEN 'out_of_range'
       WHEN list_bool_and(list_transform(features, lambda x: x = 0)) THEN 'all_zero'
       WHEN label IS NULL OR isnan(label) OR label < 0 OR label <> floor(label) THEN 'bad_label'
       ELSE 'ok' END AS status
FROM feature_store
"""


# ---------------------------------------------------------------- saved rows


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feature_store(spark, tables_dir)


def check_features(stored: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rows that are not 'ok' (whole, with status) to ``quarantine_path``; return statuses."""
    status = ft.feature_status(stored)
    status.where(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine_path)
    return status.select("path", "n_values", "status")


def feature_store_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every saved feature row; failing rows go to a quarantine table."""
    return check_features(_stored(spark, tables_dir), locations.fresh_dir(spark, "feature_quarantine"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved row in the 'train' (about 80%) or 'test' part, by a hash of its path."""
    return ft.with_part(_stored(spark, tables_dir).select("path", "label"))


SAMPLE_FRACTIONS = (0.1, 0.5, 1.0)


def fraction_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible samples of the saved rows at fractions 0.1, 0.5 and 1.0."""
    rows = _stored(spark, tables_dir).select("path", "label")
    parts = [ft.sample(rows, f).withColumn("fraction", F.lit(f).cast("double")) for f in SAMPLE_FRACTIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_support_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each stored label in the training and holdout parts."""
    parts = ft.with_part(_stored(spark, tables_dir).select("path", "label"))
    agg = parts.groupBy("label").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("part") == "train", 1)).cast("bigint").alias("n_train"),
        F.count(F.when(F.col("part") == "test", 1)).cast("bigint").alias("n_test"),
    )
    return agg.withColumn("missing", (F.col("n_train") == 0) | (F.col("n_test") == 0))


def pca_fit(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Top ``k`` principal components of the saved 4,096-value feature vectors."""
    fit = ft.fit_pca(ft.with_width(_stored(spark, tables_dir)), k)
    return ft.components_frame(spark, fit)


def pca_project(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Saved feature vectors projected on the top ``k`` components, without centring."""
    rows = ft.with_width(_stored(spark, tables_dir))
    fit = ft.fit_pca(rows, k)
    return ft.project(rows.select("path", "label", "features"), fit).select("path", "label", "projected")


# ---------------------------------------------------------------- building tables


def feature_rows(files: DataFrame) -> DataFrame:
    """Labelled 4,096-value double feature rows for every file of a landed listing's file set.

    The label index is fitted on the same file set, so no row is skipped.
    Pixels are computed before the version choice, so no file bytes are shuffled.
    """
    pre = preprocessed_listing(files)
    vocab = lb.vocabulary(lb.with_path_labels(fs.file_set_paths(files)))
    indexed = lb.index_labels(pre, vocab)
    return indexed.select(
        "path", "modificationTime", "length", "label_str",
        F.col("image_array").cast(T.ArrayType(T.DoubleType())).alias("features"), "label",
    )


def export_features(files: DataFrame, folder: str) -> DataFrame:
    """Write the feature rows of a listing's file set as Parquet, replacing the folder; read them back."""
    feature_rows(files).write.mode("overwrite").parquet(folder)
    return files.sparkSession.read.parquet(folder)


def feature_table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file as a labelled 4,096-value gray feature row, written as a Parquet table."""
    return export_features(read_image_files(spark, tables_dir), locations.fresh_dir(spark, "feature_table"))


def feature_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows written twice over the same folder and read back once."""
    folder = locations.fresh_dir(spark, "feature_roundtrip")
    rows = feature_rows(read_image_files(spark, tables_dir))
    rows.write.mode("overwrite").parquet(folder)
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def reduce_features(table: DataFrame, k: int = 50) -> DataFrame:
    """A feature table with its vectors replaced by ``k`` principal-component products."""
    fit = ft.fit_pca(ft.with_width(table), k)
    out = ft.project(table, fit, col="features", out_col="_pca")
    return out.select("path", "modificationTime", "length", "label_str", "label", F.col("_pca").alias("features"))


def feature_table_pca(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The exported feature table reduced to 50 principal components."""
    table = feature_table_export(spark, tables_dir)
    return reduce_features(table, k)


# ---------------------------------------------------------------- incremental upkeep


def latest_run_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary ``(label, label_str)`` of the run started last (ties: larger run_id)."""
    runs = read_model_runs(spark, tables_dir).orderBy(F.desc("started_at"), F.desc("run_id")).limit(1)
    return read_run_vocab(spark, tables_dir).join(runs.select("run_id"), "run_id").select("label", "label_str")


def upsert_features(files: DataFrame, target: DataFrame, vocab: DataFrame, table_root: str) -> DataFrame:
    """Bring ``target`` up to date with the file set of ``files``; publish as a new version.

    The version is logged beside the table, in ``<table_root>-log``.
    Only new or changed files are decoded: the file set is resolved on
    paths and times, the changed keys (usually few) select their content rows
    map-side, and unchanged rows are carried over as stored.
    """
    spark = files.sparkSession
    meta = lb.with_path_labels(fs.file_set_times(files))
    names = vocab.select("label_str", F.col("label").alias("_vocab_label"))
    wanted = meta.join(names, "label_str")
    stored = target.select(
        "path", F.col("modificationTime").alias("_stored_time"), "length", "label_str",
        F.col("features").cast(T.ArrayType(T.DoubleType())).alias("features"), "label",
    )
    classified = wanted.join(stored.select("path", "_stored_time"), "path", "left")
    kept_keys = classified.where(F.col("_stored_time") == F.col("modificationTime")).select("path")
    kept = stored.join(kept_keys, "path", "left_semi").select(
        "path", F.col("_stored_time").alias("modificationTime"), "length", "label_str", "features", "label",
        F.lit("kept").alias("origin"),
    )
    changed = classified.where(
        F.col("_stored_time").isNull() | (F.col("_stored_time") != F.col("modificationTime"))
    ).select("path", "modificationTime", "_vocab_label")
    listed = fs.listed_files(files.select(*fs.FILE_COLUMNS))
    candidates = listed.join(changed, ["path", "modificationTime"], "inner")
    chosen = fs.latest_per_path(candidates, [*fs.FILE_COLUMNS, "_vocab_label"])
    rebuilt = im.preprocess(lb.with_path_labels(chosen)).select(
        "path", "modificationTime", "length", "label_str",
        F.col("image_array").cast(T.ArrayType(T.DoubleType())).alias("features"),
        F.col("_vocab_label").alias("label"), F.lit("recomputed").alias("origin"),
    )
    versioned.publish(kept.unionByName(rebuilt), table_root)
    published = versioned.read_latest(spark, table_root)
    log_version(published, f"{table_root}-log", versioned.latest_version(spark, table_root), "incremental_feature_upsert")
    return published


def incremental_feature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved feature table brought up to date with the current image files."""
    files = read_image_files(spark, tables_dir)
    root = locations.fresh_dir(spark, "feature_upsert")
    return upsert_features(files, _stored(spark, tables_dir), latest_run_vocabulary(spark, tables_dir), root)

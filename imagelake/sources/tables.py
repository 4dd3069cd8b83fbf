"""Readers for the tables this library works on, each with its fixed schema.

Every table is read with an explicit schema, so nothing is inferred from the
data and a reader never scans files just to learn their columns. Reading a
table also makes this package importable by the session's Python workers
(once per application), since the jobs built on it run the package's UDFs. It
also lowers the session's Parquet batch size, for rows of thousands of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from imagelake.deploy import ship_package

IMAGE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FEATURE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("label_str", T.StringType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
        T.StructField("label", T.DoubleType()),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("feature_variant", T.StringType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("sample_fraction", T.DoubleType()),
        T.StructField("split_seed", T.IntegerType()),
        T.StructField("num_classes", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

RUN_VOCAB_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("label_str", T.StringType()),
    ]
)

FEATURE_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("version_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("label_str", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("features_md5", T.StringType()),
    ]
)

FEATURE_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("version_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("job", T.StringType()),
    ]
)

SCHEMAS = {
    "image_files": IMAGE_FILES_SCHEMA,
    "feature_store": FEATURE_STORE_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "run_vocab": RUN_VOCAB_SCHEMA,
    "feature_versions": FEATURE_VERSIONS_SCHEMA,
    "feature_commits": FEATURE_COMMITS_SCHEMA,
}


#: Rows that a Parquet scan decodes together. Spark's default of 4,096 takes hundreds of MB in each task when a row holds 4,096 features.
BATCH_SIZE, WIDE_ROWS = "spark.sql.parquet.columnarReaderBatchSize", 256
#: Bytes that a task hands to Python together. Spark's default is 64 MB, of which each task holds several copies.
PYTHON_BATCH, PYTHON_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def hand_over_few_bytes(spark: SparkSession) -> None:
    """Limit what the session's tasks hand to Python together to ``PYTHON_BYTES``; a smaller setting stays."""
    if int(spark.conf.get(PYTHON_BATCH).removesuffix("b")) > PYTHON_BYTES:
        spark.conf.set(PYTHON_BATCH, PYTHON_BYTES)


def read_few_rows_together(spark: SparkSession) -> None:
    """Limit the session's Parquet batches to ``WIDE_ROWS`` rows and those for Python to ``PYTHON_BYTES``; smaller settings stay."""
    hand_over_few_bytes(spark)
    if int(spark.conf.get(BATCH_SIZE)) > WIDE_ROWS:
        spark.conf.set(BATCH_SIZE, WIDE_ROWS)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` datasets."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema."""
    ship_package(spark)
    read_few_rows_together(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed image-file listing: path, modificationTime, length, content."""
    return read_table(spark, tables_dir, "image_files")


def read_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A saved feature table: file columns, label_str, features and label."""
    return read_table(spark, tables_dir, "feature_store")


def read_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored holdout rows of past runs."""
    return read_table(spark, tables_dir, "model_scores")


def read_model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run registry: one configuration row per training run."""
    return read_table(spark, tables_dir, "model_runs")


def read_run_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label vocabulary of every run, with repeated copies removed."""
    return read_table(spark, tables_dir, "run_vocab").dropDuplicates(["run_id", "label"])


def read_feature_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every saved feature-table version, repeated copies removed."""
    return read_table(spark, tables_dir, "feature_versions").dropDuplicates(["version_id", "path"])


def read_feature_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published feature-table versions, repeated copies removed."""
    return read_table(spark, tables_dir, "feature_commits").dropDuplicates(["version_id"])

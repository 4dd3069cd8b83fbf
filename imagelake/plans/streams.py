"""Streaming jobs over landed image files and scored rows.

Each job is a Structured Streaming query with its own checkpoint. The
``(spark, tables_dir)`` entry points stream the table folder with an
``availableNow`` trigger: every landed file is processed in micro-batches,
the query stops, and the job returns the table the query maintains. The
``maintain_*`` functions take any streaming DataFrame, output location,
checkpoint and trigger, for a long-running deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from imagelake.operators import evaluation as ev
from imagelake.operators import models as md
from imagelake.operators.files import VERSION_RANK_TYPE
from imagelake.plans.training import batch_model
from imagelake.sources import locations, versioned
from imagelake.sources.tables import IMAGE_FILES_SCHEMA, MODEL_SCORES_SCHEMA
from imagelake.streaming import operators as so
from imagelake.streaming import sinks
from imagelake.streaming.sources import stream_table
from imagelake.streaming.upsert import read_upserted, upsert_each_batch

AVAILABLE_NOW = {"availableNow": True}

# Keeps state on the executors' disks; the default store holds all of it in memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CLASS_DISTRIBUTION_SCHEMA = "label_str STRING, files BIGINT"
DAILY_COUNTS_SCHEMA = "day DATE, label_str STRING, versions BIGINT, total_bytes BIGINT"
RUN_METRICS_SCHEMA = (
    "run_id BIGINT, n_rows BIGINT, accuracy DOUBLE, f1_score DOUBLE, precision DOUBLE, recall DOUBLE"
)
PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("predicted_label", T.StringType()),
        T.StructField("rank", VERSION_RANK_TYPE),
    ]
)


def run_stream(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: dict | None, name: str) -> None:
    """Run a query until its trigger ends it, with its state on the executors' disks; raise its error."""
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).queryName(name)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        handle = query.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    handle.awaitTermination()
    if handle.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {handle.exception()}")


def _latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    if versioned.latest_version(spark, root) is None:
        return spark.createDataFrame([], schema)
    return versioned.read_latest(spark, root, schema)


def _complete_mode(result: DataFrame, table_root: str, checkpoint: str, trigger: dict | None, name: str) -> None:
    writer = result.writeStream.outputMode("complete").foreachBatch(sinks.publish_each_batch(table_root))
    run_stream(result.sparkSession, writer, checkpoint, trigger, name)


def _files_stream(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, tables_dir, "image_files", IMAGE_FILES_SCHEMA, max_files)


def _locations(spark: SparkSession, name: str) -> tuple[str, str]:
    root = locations.fresh_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


# ---------------------------------------------------------------- class counts


def maintain_class_distribution(files: DataFrame, table_root: str, checkpoint: str,
                                trigger: dict | None = None) -> DataFrame:
    """Run the distinct-path count per class over a file stream; return the newest counts."""
    _complete_mode(so.class_distribution(files), table_root, checkpoint, trigger, "class_distribution")
    return _latest(files.sparkSession, table_root, CLASS_DISTRIBUTION_SCHEMA)


def streaming_class_distribution(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Distinct image paths per class label, kept up to date as files land."""
    table, checkpoint = _locations(spark, "streaming_class_distribution")
    return maintain_class_distribution(_files_stream(spark, tables_dir, max_files), table, checkpoint)


# ---------------------------------------------------------------- daily counts


def maintain_daily_file_counts(files: DataFrame, table_root: str, checkpoint: str,
                               trigger: dict | None = None) -> DataFrame:
    """Run the per-day, per-class version counts over a file stream; return the newest counts."""
    _complete_mode(so.daily_file_counts(files), table_root, checkpoint, trigger, "daily_file_counts")
    return _latest(files.sparkSession, table_root, DAILY_COUNTS_SCHEMA)


def streaming_daily_file_counts(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """File versions and bytes per UTC day and class; late files count in their own day."""
    table, checkpoint = _locations(spark, "streaming_daily_file_counts")
    return maintain_daily_file_counts(_files_stream(spark, tables_dir, max_files), table, checkpoint)


# ---------------------------------------------------------------- run metrics


def _publish_metrics(table_root: str):
    def write(counts: DataFrame, batch_id: int) -> None:
        versioned.write_version(ev.metrics_from_counts(counts), table_root, batch_id)

    return write


def maintain_run_metrics(scores: DataFrame, table_root: str, checkpoint: str,
                         trigger: dict | None = None) -> DataFrame:
    """Keep confusion counts in the stream's state and publish each run's metrics per batch."""
    writer = so.confusion_counts(scores).writeStream.outputMode("complete").foreachBatch(_publish_metrics(table_root))
    run_stream(scores.sparkSession, writer, checkpoint, trigger, "run_metrics")
    return _latest(scores.sparkSession, table_root, RUN_METRICS_SCHEMA)


def streaming_run_metrics(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Holdout metrics per run, maintained while scored rows stream in."""
    table, checkpoint = _locations(spark, "streaming_run_metrics")
    scores = stream_table(spark, tables_dir, "model_scores", MODEL_SCORES_SCHEMA, max_files)
    return maintain_run_metrics(scores, table, checkpoint)


# ---------------------------------------------------------------- feature upsert


def maintain_feature_upsert(files: DataFrame, table_root: str, checkpoint: str,
                            trigger: dict | None = None) -> DataFrame:
    """Upsert each arriving file version into the feature table under ``table_root``."""
    writer = files.select("path", "modificationTime", "length", "content").writeStream.foreachBatch(
        upsert_each_batch(table_root)
    )
    run_stream(files.sparkSession, writer, checkpoint, trigger, "feature_upsert")
    return read_upserted(files.sparkSession, table_root)


def streaming_feature_upsert(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """One preprocessed row per path, upserted as image files arrive."""
    table, checkpoint = _locations(spark, "streaming_feature_upsert")
    return maintain_feature_upsert(_files_stream(spark, tables_dir, max_files), table, checkpoint)


# ---------------------------------------------------------------- scoring


def maintain_predictions(files: DataFrame, model_folder: str, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> DataFrame:
    """Score new file versions with the saved model of ``model_folder``; return one prediction for each.

    Every distinct copy is appended with its rank, and the best copy of a
    version counts, in whatever order they land. The file sink's commit log
    makes the table exactly-once: readers see only files of committed batches.
    """
    model = md.load_model(model_folder)
    spark = files.sparkSession
    writer = so.scored_copies(files, model).writeStream.format("parquet").option("path", out_path).outputMode("append")
    run_stream(spark, writer, checkpoint, trigger, "batch_score")
    return so.best_copies(spark.read.schema(PREDICTIONS_SCHEMA).parquet(out_path))


def streaming_batch_score(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Predictions for every new image file version, from a model saved once and loaded."""
    root = locations.fresh_dir(spark, "streaming_batch_score")
    folder = f"{root}/model"
    md.save_model(batch_model(spark, tables_dir), folder)
    return maintain_predictions(_files_stream(spark, tables_dir, max_files), folder, f"{root}/predictions",
                                f"{root}/checkpoint")

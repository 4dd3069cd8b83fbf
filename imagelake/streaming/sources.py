"""Streaming readers over landed table folders.

A table that keeps receiving files is read with Spark's file stream source:
each micro-batch takes the files that landed since the last one, in order of
their modification time, and the source records in its checkpoint which files
it has taken, so a restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from imagelake.deploy import ship_package


def stream_parquet(spark: SparkSession, folder: str, schema: T.StructType, name_glob: str | None = None,
                   max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the Parquet files of ``folder`` with a fixed schema.

    ``name_glob`` keeps only matching file names (for a folder that holds
    several tables); the trigger limits bound the size of one micro-batch.
    """
    ship_package(spark)
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the table ``name``, stored as ``<name>.parquet`` (a file or a folder of parts)."""
    root = tables_dir.rstrip("/")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return stream_parquet(spark, f"{root}/{name}.parquet", schema, "*.parquet", max_files_per_trigger)
    return stream_parquet(spark, root, schema, f"{name}.parquet", max_files_per_trigger)

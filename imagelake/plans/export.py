"""Feature export that can be stopped after any unit of work and restarted.

The work folder holds everything a restart needs:

* ``plan`` -- per path of the file set, the chosen version and the input
  file that holds it, partitioned by unit; with ``vocab`` (the label
  vocabulary of the whole file set) and ``unit_files`` (input file -> unit).
  Written once, before any unit, so every later run follows the same plan.
* ``units/unit=<u>`` -- the feature rows of unit ``u``. A unit is a group of
  input files of the image table; it reads only those files and keeps only
  the rows the plan chose from them, so each path lands in exactly one unit.
  Spark's committer writes ``_SUCCESS`` last, which is the durable record
  that the unit is done; a restart skips such units and redoes any other.
* ``_PUBLISHED`` -- written after the last unit; readers refuse the table
  before it exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imagelake.deploy import ship_package
from imagelake.operators import files as fs
from imagelake.operators import images as im
from imagelake.operators import labels as lb
from imagelake.sources import locations
from imagelake.sources.tables import IMAGE_FILES_SCHEMA, read_few_rows_together, table_path

FEATURE_COLUMNS = ["path", "modificationTime", "length", "label_str", "features", "label"]
FEATURE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, label_str STRING, features ARRAY<DOUBLE>, label DOUBLE"
PUBLISHED = "_PUBLISHED"

# Input bytes per unit of work, whose rows are committed together: enough to keep a large cluster busy.
UNIT_BYTES = 256 << 30


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fsys, p = _hadoop_path(spark, path)
    return bool(fsys.exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    fsys, p = _hadoop_path(spark, path)
    fsys.create(p, True).close()


def _with_source(df: DataFrame) -> DataFrame:
    return df.select(*fs.FILE_COLUMNS, F.col("_metadata.file_path").alias("source"))


def _read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(IMAGE_FILES_SCHEMA).parquet(*paths)


def export_plan(files: DataFrame, unit_files: DataFrame) -> DataFrame:
    """Per file-set path: chosen version time, the input file holding it, and its unit.

    The choice is the file set's (later time, complete copy, content hash);
    the input file name breaks ties between identical copies. Content is only
    hashed map-side; it never enters the shuffle.
    """
    listed = fs.listed_files(_with_source(files))
    ranked = listed.select(
        "path", "modificationTime", "source", F.struct(fs.version_rank().alias("r"), F.col("source")).alias("_k")
    )
    best = ranked.groupBy("path").agg(F.max_by(F.struct("modificationTime", "source"), F.col("_k")).alias("_b"))
    plan = best.select("path", "_b.modificationTime", "_b.source")
    return plan.join(unit_files, "source")


def _plan(spark: SparkSession, files_path: str, work: str, unit_bytes: int) -> None:
    """Write the plan, unit map and vocabulary unless a previous run did."""
    if _exists(spark, f"{work}/vocab/_SUCCESS"):
        return
    files = spark.read.schema(IMAGE_FILES_SCHEMA).parquet(files_path)
    # Input files as the scan names them (one value per file, so the list is
    # bounded by the table's file count), which is how rows name their source.
    inputs = files.select("_metadata.file_path", "_metadata.file_size").distinct().collect()
    rows, unit, held = [], 0, 0
    for source, size in sorted(inputs):
        if held and held + size > unit_bytes:
            unit, held = unit + 1, 0
        rows.append((source, unit))
        held += size
    unit_files = spark.createDataFrame(rows, "source STRING, unit INT")
    unit_files.write.mode("overwrite").parquet(f"{work}/unit_files")
    unit_files = spark.read.parquet(f"{work}/unit_files")
    export_plan(files, unit_files).write.mode("overwrite").partitionBy("unit").parquet(f"{work}/plan")
    plan = spark.read.parquet(f"{work}/plan")
    lb.vocabulary(lb.with_path_labels(plan.select("path"))).write.mode("overwrite").parquet(f"{work}/vocab")


def export_unit(spark: SparkSession, work: str, unit: int, sources: list[str]) -> DataFrame:
    """Feature rows of one unit: the plan's chosen rows among the unit's input files."""
    plan = spark.read.parquet(f"{work}/plan").where(F.col("unit") == unit).select("path", "modificationTime", "source")
    rows = fs.listed_files(_with_source(_read_files(spark, sources)))
    chosen = rows.join(plan, ["path", "modificationTime", "source"], "left_semi")
    one = fs.latest_per_path(chosen.select(*fs.FILE_COLUMNS), fs.FILE_COLUMNS)
    vocab = spark.read.parquet(f"{work}/vocab")
    pre = im.preprocess(lb.with_path_labels(one))
    indexed = lb.index_labels(pre, vocab)
    return indexed.select(
        "path", "modificationTime", "length", "label_str",
        F.col("image_array").cast(T.ArrayType(T.DoubleType())).alias("features"), "label",
    )


def unit_done(spark: SparkSession, work: str, unit: int) -> bool:
    return _exists(spark, f"{work}/units/unit={unit}/_SUCCESS")


def read_export(spark: SparkSession, work: str) -> DataFrame:
    """The finished feature table of a work folder; fails before it is published."""
    if not _exists(spark, f"{work}/{PUBLISHED}"):
        raise FileNotFoundError(f"feature export in {work} is not complete")
    return spark.read.parquet(f"{work}/units").select(*FEATURE_COLUMNS)


def resumable_export(spark: SparkSession, files_path: str, work: str, unit_bytes: int = UNIT_BYTES,
                     max_units: int | None = None) -> DataFrame | None:
    """Run or resume the export of ``files_path`` into ``work``.

    ``max_units`` bounds how many units this call computes (a planned stop);
    the call returns None while units remain, and the finished table once
    the last unit is committed.
    """
    ship_package(spark)
    read_few_rows_together(spark)
    _plan(spark, files_path, work, unit_bytes)
    unit_files = spark.read.parquet(f"{work}/unit_files").collect()
    by_unit: dict[int, list[str]] = {}
    for r in unit_files:
        by_unit.setdefault(int(r["unit"]), []).append(r["source"])
    done = 0
    for unit in sorted(by_unit):
        if unit_done(spark, work, unit):
            continue
        if max_units is not None and done >= max_units:
            return None
        export_unit(spark, work, unit, sorted(by_unit[unit])).write.mode("overwrite").parquet(
            f"{work}/units/unit={unit}"
        )
        done += 1
    if not _exists(spark, f"{work}/{PUBLISHED}"):
        _touch(spark, f"{work}/{PUBLISHED}")
    return read_export(spark, work)


def feature_export_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table export, run in resumable units under a fresh work folder."""
    work = locations.fresh_dir(spark, "feature_export")
    return resumable_export(spark, table_path(tables_dir, "image_files"), work)

"""Folders of image files, listed and read in place.

A file's key is its class folder and name, ``<class>/<name>``, so a folder may
move or be copied without its files looking new. Names are kept as they are:
case, blanks, ``+`` and accents count, and nothing is percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from itertools import islice

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from imagelake.deploy import ship_package
from imagelake.functions.columns import path_label

#: A stream passes over files whose time is this much older than the newest one's: a copied file may keep an old time.
OLDEST = "36500d"
#: Files that one job reads by name; their names pass through Spark's driver, a batch at a time.
BATCH = 10_000
#: Most tasks in which Spark looks up files named one by one; its default is a task for each file.
LOOK_UP = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def load_files(spark: SparkSession, reader: DataFrameReader | DataStreamReader, pattern: str, path: str) -> DataFrame:
    """Load the files that a location pattern matches; ``path`` is the reader's column with their location.

    Spark looks up every file that a pattern names by itself, in a task for
    each. For ``<folders>/*.<ending>``, it is given the folders and lists them;
    files above or below these folders are left out.
    """
    parts = re.fullmatch(r"([^{]*[^/{])/+(\*\.[^/]+)", pattern)
    if parts is None:
        return reader.load(pattern)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    depth = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).depth()
    files = reader.option("pathGlobFilter", parts[2]).option("recursiveFileLookup", True).load(parts[1])
    return files.where(F.size(F.split(F.regexp_replace(path, "^[^/]*:(//[^/]*)?", ""), "/")) == depth + 1)


def relative_path(path: str | Column = "path") -> Column:
    """The class folder and name of a file."""
    return F.substring_index(path, "/", -2)


def list_files(spark: SparkSession, pattern: str, modified_from: datetime | None = None, modified_before: datetime | None = None,
               min_length: int | None = None, max_length: int | None = None) -> DataFrame:
    """``path, relative_path, label_str, modificationTime, length`` of the files that a location pattern matches.

    Files can be limited to a period (its end excluded) and to a range of
    sizes in bytes (both ends included). The limits reach the scan, and no
    file is opened.
    """
    files = binary_files(spark, pattern).drop("content")
    limits = [
        (modified_from, lambda v: F.col("modificationTime") >= F.lit(v)), (modified_before, lambda v: F.col("modificationTime") < F.lit(v)),
        (min_length, lambda v: F.col("length") >= F.lit(v).cast("bigint")), (max_length, lambda v: F.col("length") <= F.lit(v).cast("bigint")),
    ]
    for value, condition in limits:
        if value is not None:
            files = files.where(condition(value))
    return files.select("path", relative_path().alias("relative_path"), path_label().alias("label_str"), "modificationTime", "length")


def binary_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``path, modificationTime, length, content`` of the matched files."""
    return load_files(spark, spark.read.format("binaryFile"), pattern, "path")


def pictures(images: DataFrame) -> DataFrame:
    """``path, label_str, image`` from rows of Spark's image source, which percent-encodes paths."""
    path = F.url_decode(F.replace("image.origin", F.lit("+"), F.lit("%2B")))
    return images.select(path.alias("path"), "image").select("path", path_label().alias("label_str"), "image")


def read_pictures(spark: SparkSession, pattern: str) -> DataFrame:
    """``path``, ``label_str`` and decoded ``image`` of every file that a location pattern matches.

    The class is the folder that holds the file. Files that do not decode keep their row.
    """
    ship_package(spark)
    return pictures(load_files(spark, spark.read.format("image").option("dropInvalid", "false"), pattern, "image.origin"))


def read_named_pictures(paths: DataFrame, batch: int = BATCH) -> Iterator[DataFrame]:
    """Pictures of the files named in ``paths`` (path), a batch at a time; no other file is read or decoded."""
    spark = paths.sparkSession
    ship_package(spark)
    names = (re.sub(r"([\\*?\[\]{}])", r"\\\1", row["path"]) for row in paths.select("path").toLocalIterator())
    while some := list(islice(names, batch)):
        before = spark.conf.get(LOOK_UP)
        spark.conf.set(LOOK_UP, min(int(before), 4 * spark.sparkContext.defaultParallelism))
        try:
            found = spark.read.format("image").option("dropInvalid", "false").load(some)
        finally:
            spark.conf.set(LOOK_UP, before)
        yield pictures(found)


def stream_pictures(spark: SparkSession, pattern: str, max_files: int | None = None) -> DataFrame:
    """Pictures of the files that a location pattern matches, each read once as it appears."""
    ship_package(spark)
    image = "image STRUCT<origin: STRING, height: INT, width: INT, nChannels: INT, mode: INT, data: BINARY>"
    reader = spark.readStream.format("image").schema(image).option("dropInvalid", "false").option("maxFileAge", OLDEST)
    return pictures(load_files(spark, reader.option("maxFilesPerTrigger", max_files) if max_files else reader, pattern, "image.origin"))

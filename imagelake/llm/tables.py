"""Readers for the text tables and helpers that keep results between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imagelake.deploy import ship_package
from imagelake.sources.locations import fresh_dir
from imagelake.sources.tables import table_path

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents: doc_id, text, lang, source, n_chars."""
    ship_package(spark)
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(tables_dir, "documents"))


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawled pages: page_id, url, html."""
    ship_package(spark)
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(tables_dir, "pages"))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage, so a lost executor recomputes nothing before this
    point, and it gives the planner the real size of the rows, by which it
    chooses between a broadcast and a shuffle join.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def falls_in(doc_id: str, parts: int, part: int):
    """True where the CRC-32 of the id's decimal text, modulo ``parts``, is ``part``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part

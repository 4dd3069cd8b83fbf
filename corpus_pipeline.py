"""From raw documents to token ids: identify languages, drop near copies, redact secrets, mix sources, encode.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one returns token ids. Rows sharing a doc_id are
one document and stay or go together. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.deploy import ship_package
from imagelake.llm.byte_pairs import encode_documents, read_ranks, vocabulary_path
from imagelake.llm.credentials import redact
from imagelake.llm.jaccard_join import similar_documents
from imagelake.llm.languages import fit_languages, with_language
from imagelake.llm.mixing import mixed_documents
from imagelake.llm.tables import keep, read_documents
from imagelake.sources.tables import hand_over_few_bytes


def _prepare_python(spark: SparkSession) -> None:
    """Ship the package to the Python workers, and hand them few texts at a time: they keep the memory for later stages."""
    ship_package(spark)
    hand_over_few_bytes(spark)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the predicted language into ``lang``; documents without text or letters go."""
    _prepare_python(spark)
    return with_language(docs, fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group at five-word shingles and a similarity of 0.8."""
    _prepare_python(spark)
    copies = similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(keep(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; all documents stay."""
    _prepare_python(spark)
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its target number of words."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit), their number, and a digest of the decoded text."""
    _prepare_python(spark)
    return encode_documents(docs, read_ranks(vocabulary_path())).select(
        "doc_id", F.expr("CAST(length(ids) DIV 4 AS bigint)").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("identify languages", identify_languages),
    ("drop near copies", drop_near_copies),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written as Parquet and read again by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

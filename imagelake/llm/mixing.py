"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. All documents of a source have
the same expected number of copies, target over source size. Walking through
the source's documents by size, the expected copies are summed, one offset is
added, and documents are emitted once for each whole number that the sum
crosses. Documents of one size count the same, so they share out their part's
numbers in the order of a hash. The words taken so differ from the target by
no more than about one large document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imagelake.llm.tables import keep, read_documents

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MOST_COPIES = 3
#: Documents of one source and size that are numbered in one task.
NUMBERED = 50_000


def word_count(text: str) -> Column:
    """Words of a text: runs without spaces and the control characters 9 to 13 (null text: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    The targets share out the sum of all sizes by weight. A target stops at
    ``most`` times its source's size, and the others share what is left, so
    each is the smaller of that limit and ``weight * level`` for one level,
    which is found from the running sums of the sources that stop first.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    weighted = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights)))
    stops_first = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    stopped = stops_first.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(stopped), F.lit(0))
    sharing = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(stopped), F.lit(0))
    levels = weighted.withColumn("level", left / sharing).withColumn("stops", F.expr(f"{most} * source_size <= weight * level"))
    level = F.max(F.when(~F.col("stops"), F.col("level"))).over(whole)  # from there on, the levels only fall
    return levels.select(
        "source", "source_size",
        F.when(F.col("stops"), most * F.col("source_size")).otherwise(F.col("weight") * level).cast("double").alias("target"),
    )


def _hashed() -> Column:
    """Order of the documents of one source and size: a hash of the id, from 0 up."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 1)


def copy_rules(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the documents of each source and size are taken, for rows (doc_id, source, size).

    Each of them is taken ``least`` times, and those whose hash is not above
    ``last`` once more. So a text can be told its copies where it is read.
    """
    same = ["source", "size"]
    documents = sized.groupBy("doc_id", *same).agg(F.count("*").alias("rows"))
    groups = documents.groupBy(*same).agg(F.count("*").alias("held"), F.sum("rows").alias("rows"))
    totals = groups.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(totals, weights).withColumnRenamed("source", "of")
    before = F.coalesce(F.sum("held").over(Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # An offset in 1024ths adds to whole numbers without rounding.
    offset = F.expr(f"pmod(xxhash64(source, {int(seed)}L), 1024) / 1024D")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = groups.withColumn("before", before).join(targets, F.col("source").eqNullSafe(F.col("of")))
    crossed = F.floor(each * (F.col("before") + F.col("held")) + offset) - F.floor(each * F.col("before") + offset)
    # Large groups of one size are numbered in several parts, so the hot source is never in one task.
    rules = placed.withColumn("crossed", crossed.cast("bigint")).select(
        "of", F.col("size").alias("words"), "source_size", "target", F.expr("crossed DIV held").alias("least"),
        F.expr("crossed % held").alias("more"), F.ceil(F.col("held") / NUMBERED).alias("parts"),
    )
    rules = keep(rules, "groups")
    alike = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("words"))
    split = documents.join(rules.where("more > 0"), alike).select("of", "words", "more", _hashed().alias("last"), "parts")
    split = split.withColumn("part", F.expr("shiftright(shiftright(last, 32) * parts, 31)"))
    key = ["of", "words", "part"]
    earlier = Window.partitionBy("of", "words").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy(*key).agg(F.count("*").alias("held"), F.first("more").alias("more"))
    starts = starts.withColumn("number", F.col("more") - F.coalesce(F.sum("held").over(earlier), F.lit(0))).where("number BETWEEN 1 AND held")
    numbered = split.select(*key, "last", F.row_number().over(Window.partitionBy(*key).orderBy("last")).alias("number"))
    same_place = [numbered[c].eqNullSafe(starts[c]) for c in (*key, "number")]
    last = numbered.join(starts, same_place, "left_semi").select(F.col("of").alias("source"), F.col("words").alias("size"), "last")
    return keep(rules.join(last, alike, "left").select("of", "words", "source_size", "target", "least", F.coalesce("last", F.lit(-1)).alias("last")), "copies")


def _with_copies(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with doc_id, source and size."""
    found = rows.join(rules, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("words")))
    copies = F.col("least") + (_hashed() <= F.col("last")).cast("bigint")
    return found.select(*rows.columns, "source_size", "target", copies.alias("copies"))


def _sizes(docs: DataFrame) -> DataFrame:
    return keep(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")


def systematic_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for every row of ``docs`` (doc_id, text, source).

    A null source is a source of its own, after the others. Empty and null
    texts have size 0. Ties in size go by a hash of the id, repeated rows get
    the same copies, other columns are ignored, and an empty table gives
    an empty result. The same table and seed always give the same copies.
    """
    sized = _sizes(docs)
    return _with_copies(sized, copy_rules(sized, weights, seed))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as ``systematic_copies`` takes it; rows that share a doc_id all as often as the one taken most.

    Texts are not sent over the network: what tells their copies is a small table.
    """
    sized = _sizes(docs)
    rules = copy_rules(sized, weights, seed)
    shared = _with_copies(sized, rules).groupBy("doc_id").agg(F.min("copies").alias("fewest"), F.max("copies").alias("most"))
    shared = keep(shared.where("fewest < most").select(F.col("doc_id").alias("shared_id"), "most"), "shared")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size"))
    taken = _with_copies(rows, rules).join(shared, F.col("doc_id") == F.col("shared_id"), "left")
    times = F.coalesce("most", "copies").cast("int")
    return taken.where(times > 0).select("row", F.explode(F.array_repeat(F.lit(True), times))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its words, its source's words and target, and the words that the mix takes of it."""
    copies = systematic_copies(read_documents(spark, tables_dir))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")

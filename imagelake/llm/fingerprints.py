"""Document fingerprints by winnowing.

Every run of ``GRAM`` units of a text is hashed, and of every ``WINDOW`` runs
in a row the smallest hash is kept with its position, the rightmost one on a
tie. Any passage of ``GRAM + WINDOW - 1`` units that two texts share therefore
gives both at least one common hash. A unit is a word, or a piece of 16
characters of a longer one. In scripts written without spaces every character is
a unit, so that a passage has the same units wherever it stands.

All of it is SQL over arrays and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imagelake.llm.expressions import let
from imagelake.llm.tables import read_documents

GRAM = 5
#: Runs that share one kept hash; a power of two.
WINDOW = 8

#: Scripts written without spaces between words, as a part of a character class.
UNSPACED = "".join(rf"\\p{{Is{script}}}" for script in "Han Hiragana Katakana Thai Lao Khmer Myanmar Tibetan".split())
#: Units of a text.
UNIT = rf"[^\\x20\\x09-\\x0D{UNSPACED}]{{1,16}}|[{UNSPACED}]"

#: A kept hash and its position share one number: the hash above, the position counted down below,
#: so that the least number is the smallest hash and the rightmost of equal ones.
_LAST = (1 << 31) - 1

#: Documents of neighbouring ids that are put in order by one task, and the most such ranges.
RANGE, MOST_RANGES = 2_000, 65_536


def winnow(text: str) -> Column:
    """Kept hashes of a text column, in order; null and empty texts have none.

    A text of fewer than ``GRAM`` units is one run.
    """
    gram = ", ".join(f"get(u, i + {k})" for k in range(GRAM))
    runs = f"transform(sequence(0, greatest(size(u) - {GRAM}, 0)), i -> (xxhash64({gram}) & 4294967295L) * {_LAST + 1}L + {_LAST} - i)"
    least, width = "r", 1
    steps = []
    while width < WINDOW:
        steps.append((f"m{width}", f"zip_with({least}, slice({least}, {width + 1}, size({least})), (a, b) -> least(a, b))"))
        least, width = f"m{width}", 2 * width
    body = f"array_distinct(slice({least}, 1, greatest(size({least}) - {WINDOW - 1}, 1)))"
    for name, value in reversed(steps):
        body = let(name, value, body)
    body = f"if(size(u) = 0, array(), {let('r', runs, body)})"
    units = f"transform(regexp_extract_all(lower(coalesce({text}, '')), '{UNIT}', 0), w -> xxhash64(w))"
    return F.expr(let("u", units, body))


def hashes_and_positions(kept: str) -> Column:
    """The kept numbers as an array of (hash, position)."""
    return F.expr(f"transform({kept}, k -> named_struct('hash', shiftright(k, 31), 'position', {_LAST} - (k & {_LAST}L)))")


def printed(kept: str) -> Column:
    """The fingerprint as text: ``hash:position`` for each kept hash, hashes in hexadecimal."""
    return F.expr(f"array_join(transform({kept}, k -> concat(hex(shiftright(k, 31)), ':', {_LAST} - (k & {_LAST}L))), ' ')")


def likeness(one: str, other: str) -> Column:
    """Share of the hashes of two fingerprints that both have; equal fingerprints, empty ones too, are 1."""
    hashes = "array_distinct(transform({}, k -> shiftright(k, 31)))"
    shared = "size(array_intersect(a, b))"
    share = f"if(size(a) + size(b) = 0, 1D, {shared} / (size(a) + size(b) - {shared}))"
    return F.expr(let("a", hashes.format(one), let("b", hashes.format(other), share)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the document of the next smaller id; the last takes the first's.

    The ids are cut into ranges of about equal size, each put in order by one
    task. The first document of each range is also sent to the range before
    it, as its end.
    """
    count = docs.count()
    ranges = max(1, min(MOST_RANGES, count // RANGE))
    outer = max(1, int(ranges**0.5))
    shares = ", ".join(str(i / (outer * outer)) for i in range(1, outer * outer)) or "1.0"
    cuts = docs.selectExpr(f"percentile_approx(doc_id, array({shares}), {10 * outer * outer + 1000})").first()[0] or []
    blocks = [cuts[i : i + outer] for i in range(0, len(cuts), outer)]
    array = lambda values: f"array({', '.join(f'{v}L' for v in values)})"
    block = f"size(filter({array(b[0] for b in blocks)}, c -> c <= doc_id))"
    within = f"size(filter(get(array({', '.join(map(array, blocks))}), {block} - 1), c -> c <= doc_id))"
    placed = docs.withColumn("range", F.expr(f"{block} * {outer + 1} + greatest({within}, 0)") if blocks else F.lit(0))
    # One row a range, so at most MOST_RANGES rows.
    heads = placed.groupBy("range").agg(F.max("doc_id").alias("first_id"))
    order = Window.orderBy("range")
    heads = heads.select("first_id", F.coalesce(F.lead("range").over(order), F.min("range").over(Window.partitionBy())).alias("also"))
    sent = placed.join(F.broadcast(heads), placed.doc_id == heads.first_id, "left")
    sent = sent.select("doc_id", *columns, F.explode(F.expr(
        "if(also IS NULL, array(struct(range AS range, false AS extra)), array(struct(range AS range, false AS extra), struct(also AS range, true AS extra)))"
    )).alias("to")).select("doc_id", *columns, "to.*")
    down = Window.partitionBy("range").orderBy("extra", F.col("doc_id").desc())
    return sent.select("doc_id", *columns, "extra", *[F.lead(c).over(down).alias(f"next_{c}") for c in columns]).where("NOT extra").drop("extra")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited copy of it, and their likeness.

    The edit replaces the last third of a text by the start of the next
    document's. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. A null text counts as
    empty, other columns are ignored, and an empty table gives an empty result.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("kept", winnow("text"))
    pairs = with_next(own, ["text", "kept"])
    cut = "CAST(length(text) DIV 3 AS int)"
    edited = pairs.withColumn("edited", F.expr(f"concat(substring(text, 1, length(text) - {cut}), substring(next_text, 1, {cut}))"))
    edited = edited.withColumn("edited_kept", winnow("edited"))
    return edited.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        printed("kept").alias("fingerprint"), printed("edited_kept").alias("edited_fingerprint"),
        likeness("kept", "edited_kept").alias("near_edited"), likeness("kept", "next_kept").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_fingerprints(read_documents(spark, tables_dir))

"""Text quality by counts, and by how far a text's histograms are from those of its language.

Plain rules reject texts that are very short or repeat themselves. The others
are compared with reference histograms, one pair for each language, which are
summed over all documents of that language that pass the plain rules: shares of
kinds of characters, and of the words that are most frequent in the corpus. The
Jensen-Shannon distance tells texts made of symbols, capitals or lists from
prose; words that no language knows give it away too. Very short texts are not
judged by it, and the distance that chance gives a text of few words is allowed for.

All of it is SQL over arrays and runs inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imagelake.llm.expressions import WORD, let
from imagelake.llm.tables import keep, read_documents

#: Most frequent words of each language that get a bin of their own in the word histogram.
COMMON_WORDS = 25
#: Histogram of characters: capitals, digits, marks and symbols; other letters are the rest.
CLASSES = (r"\\p{Lu}", r"\\p{Nd}", r"[^\\p{L}\\p{M}\\p{Nd}\\s]")

MIN_WORDS = 50
#: Characters in words below which the distance is not used.
MIN_CHARS = 200
#: Largest distance (0 to 1) of either histogram from the nearest language.
FARTHEST = 0.25
#: Divergence of the word histogram that chance alone gives a text of one word; it shrinks with the number of words.
CHANCE = COMMON_WORDS / (8 * math.log(2))

_REPEATED = (
    # Positions of 3-word windows that occur again, by sorting their hashes.
    "filter(transform(s, (x, i) -> if(x.h = get(s, i - 1).h OR x.h = get(s, i + 1).h, x.i, -1)), i -> i >= 0)"
)


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> list[str]:
    """The ``most`` frequent words of each language of ``docs`` (text, lang), in one sorted list.

    Words are lower-cased and have letters only. They are counted over all
    texts with a language; each task passes on only its own most frequent ones.
    """
    words = docs.where("lang IS NOT NULL").select("lang", F.explode(F.expr(f"regexp_extract_all(lower(text), '{WORD}', 0)")).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n")).where(r"word RLIKE '^\\p{L}+$'")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    frequent = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    return sorted(row.word for row in frequent.select("word").distinct().collect())


def text_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``docs`` (doc_id, text, lang) reduced to counts: the plain rules' and both histograms'.

    Columns: doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, classes (array of counts) and common (array of word and n,
    for the words of ``vocabulary`` in the text). Null texts count as empty.
    """
    words = docs.select(
        "doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"),
        F.expr(f"regexp_extract_all(coalesce(text, ''), '{WORD}', 0)").alias("words"),
    )
    windows = "transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2]))"
    in_order = "sort_array(transform(t, (h, i) -> named_struct('h', h, 'i', i)))"
    covered = f"size(array_distinct(flatten(transform({let('s', in_order, _REPEATED)}, i -> array(i, i + 1, i + 2)))))"
    repeated = f"if(size(words) < 4, 0, {let('t', windows, f'if(size(array_distinct(t)) = size(t), 0, {covered})')})"
    lines = let("l", f"filter(split(text, '\\n'), x -> x RLIKE '{WORD}')", "size(l) - size(array_distinct(l))")
    listed = ", ".join(f"'{word}'" for word in vocabulary) or "''"
    first = "filter(transform(s, (w, i) -> if(i > 0 AND w = get(s, i - 1), -1, i)), i -> i >= 0)"
    runs = "transform(f, (i, k) -> named_struct('word', s[i], 'n', coalesce(get(f, k + 1), size(s)) - i))"
    common = let("s", f"sort_array(filter(transform(words, w -> lower(w)), w -> w IN ({listed})))", let("f", first, runs))
    counted = ", ".join(f"regexp_count(text, '{kind}')" for kind in CLASSES)
    return words.selectExpr(
        "doc_id", "lang", "CAST(size(words) AS bigint) AS n_words",
        "aggregate(words, 0L, (n, w) -> n + length(w)) AS word_chars",
        "CAST(regexp_count(text, '[#*$%&|<>]') AS bigint) AS n_symbols",
        f"CAST({lines} AS bigint) AS n_dup_lines", f"CAST({repeated} AS bigint) AS n_repeat_words",
        f"array({counted}) AS classes", f"{common} AS common",
    ).withColumn("classes", F.expr("concat(classes, array(greatest(CAST(word_chars AS int) - aggregate(classes, 0, (a, b) -> a + b), 0)))"))


def divergence(one: str, other: str) -> str:
    """SQL for what one bin with these two shares adds to the Jensen-Shannon divergence (0 to 1)."""
    part = "if({0} > 0, {0} * log2(2 * {0} / ({1} + {2})), 0D)"
    return f"({part.format(one, one, other)} + {part.format(other, one, other)}) / 2"


def _class_divergence(language: str) -> str:
    """Divergence of the shares ``classes`` from those of a language."""
    bins = f"zip_with(classes, {language}.classes, (p, q) -> {divergence('p', 'q')})"
    return f"greatest(aggregate({bins}, 0D, (a, b) -> a + b), 0D)"


def _word_divergence(language: str) -> str:
    """Divergence of the shares ``common`` from those of a language; all words without a bin share one.

    A bin that the text leaves empty adds half its share in the language, so
    only the text's own words are looked up.
    """
    share = let("q", f"coalesce({language}.common[x.word], 0D)", f"named_struct('p', x.p, 'q', q, 'd', {divergence('x.p', 'q')})")
    sums = "aggregate(b, named_struct('p', 0D, 'q', 0D, 'd', 0D), (a, x) -> named_struct('p', a.p + x.p, 'q', a.q + x.q, 'd', a.d + x.d))"
    rest = let("o", f"named_struct('p', greatest(1 - t.p, 0D), 'q', greatest(1 - {language}.listed, 0D))", divergence("o.p", "o.q"))
    whole = let("t", sums, f"greatest(t.d + ({language}.listed - t.q) / 2 + {rest}, 0D)")
    return let("b", f"transform(common, x -> {share})", whole)


def _references(counts: DataFrame) -> DataFrame:
    """One row: for each language its shares of ``classes`` and ``common``, over all rows of ``counts``."""
    n = len(CLASSES) + 1
    chars = counts.groupBy("lang").agg(F.sum("n_words").alias("total"), *[F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(n)])
    words = counts.select("lang", F.explode("common").alias("x")).groupBy("lang", "x.word").agg(F.sum("x.n").alias("n"))
    words = words.groupBy("lang").agg(F.collect_list(F.struct("word", "n")).alias("words"))  # no more than the vocabulary
    of_all = " + ".join(f"c{i}" for i in range(n))
    shares = chars.join(words, "lang", "left").select(F.struct(
        F.array(*[F.expr(f"c{i} / greatest({of_all}, 1)") for i in range(n)]).alias("classes"),
        F.expr("map_from_entries(transform(coalesce(words, array()), x -> struct(x.word, x.n / total)))").alias("common"),
        F.expr("aggregate(coalesce(words, array()), 0L, (a, x) -> a + x.n) / total").alias("listed"),
    ).alias("of"))
    return shares.agg(F.collect_list("of").alias("languages"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang).

    ``base_failed`` is the plain rules' verdict. ``class_distance`` and
    ``word_distance`` are the distances from the language that is nearest by
    both histograms together (null where no language has a reference), and
    ``kept`` tells whether a text passes all. Null and empty texts fail.
    Repeated rows are judged each, other columns are ignored, and an empty
    table gives an empty result.
    """
    counts = keep(text_counts(docs, common_words(docs)), "counts")
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words")
    shares = counts.withColumns({
        "classes": F.expr("transform(classes, c -> c / greatest(aggregate(classes, 0, (a, b) -> a + b), 1))"),
        "common": F.expr("transform(common, x -> named_struct('word', x.word, 'p', x.n / n_words))"),
    })
    each = let("c", _class_divergence("l"), let("w", _word_divergence("l"), "named_struct('both', c + w, 'c', c, 'w', w)"))
    references = _references(counts.where(~failed & F.col("lang").isNotNull()))
    judged = shares.crossJoin(F.broadcast(references)).withColumn("nearest", F.expr(f"array_min(transform(languages, l -> {each}))"))
    far = F.expr(f"sqrt(nearest.c) > {FARTHEST} OR nearest.w - {CHANCE} / n_words > {FARTHEST**2}")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~((F.col("word_chars") >= MIN_CHARS) & F.coalesce(far, F.lit(False)))).alias("kept"),
        F.expr("sqrt(nearest.c)").alias("class_distance"), F.expr("sqrt(nearest.w)").alias("word_distance"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_documents(spark, tables_dir))

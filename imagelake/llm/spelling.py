"""Group spelling variants: find words one edit apart through a reduced alphabet.

Every letter stands for one of a few symbols, so a word has a reduced word. If
two words differ by one inserted, deleted or replaced letter, their reduced
words are equal or differ by one such edit too. So the full one-edit
neighbourhood of each reduced word is listed, which takes few symbols to do,
and joined with the reduced vocabulary. Only the pairs that meet there are
compared letter by letter.

A reduced word travels as a 64-bit code, from which the codes of its
neighbours follow without writing them out. Two reduced words with one code
cost a comparison and change no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.llm.tables import keep

#: A run of letters: A-Z, a-z and the characters U+00C0 to U+00FF.
RUN = "[A-Za-zÀ-ÿ]+"
#: Symbols of the reduced alphabet: more of them make longer neighbourhoods, but let fewer words meet.
SYMBOLS = 8
#: Neighbours listed at one time.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def reduced(words: list[str]) -> np.ndarray:
    """Symbols of words of one length, a row for each word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return ((letters * np.uint32(0x9E3779B1)) >> np.uint32(16)) % SYMBOLS


def codes(symbols: np.ndarray) -> np.ndarray:
    """The code of each row of symbols."""
    return (_VALUES[symbols] * _powers(_BASE, symbols.shape[1] + 1)[:-1]).sum(axis=1, dtype=np.uint64)


def neighbourhood(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(row, code)`` of every distinct sequence that is equal to a row of symbols or one edit away from it.

    Equal neighbours are listed once: of a run of one symbol only the first is
    deleted, and a symbol is inserted only behind its own run.
    """
    rows, length = symbols.shape
    up, back = _powers(_BASE, length + 2), np.uint64(_INVERSE)
    terms = np.concatenate([_VALUES[symbols] * up[:length], np.zeros((rows, 1), np.uint64)], axis=1)
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms  # code of what lies before each place
    whole = before[:, -1]
    padded = np.concatenate([np.full((rows, 1), SYMBOLS), symbols, np.full((rows, 1), SYMBOLS)], axis=1)
    yield np.arange(rows), whole
    step = max(1, BLOCK // rows)
    for start in range(0, length + 1, step):
        places = slice(start, min(start + step, length + 1))
        head, own, here = before[:, places], terms[:, places], padded[:, 1:][:, places]
        tail = whole[:, None] - head
        row = np.broadcast_to(np.arange(rows)[:, None], head.shape)
        inside = here < SYMBOLS
        once = inside & (here != padded[:, places])
        yield row[once], (head + (tail - own) * back)[once]
        for symbol in range(SYMBOLS):
            value, other = _VALUES[symbol] * up[places], here != symbol
            yield row[inside & other], (whole[:, None] - own + value)[inside & other]
            yield row[other], (head + value + tail * np.uint64(_BASE))[other]


def _listed(edits: bool):
    """Rows (id, code) of the words' reduced forms, or of their whole neighbourhoods."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            ids = batch.column("id").to_numpy()
            lengths = np.array([len(w) for w in words], np.int64)
            for length in np.unique(lengths):
                group = np.flatnonzero(lengths == length)
                for some in np.array_split(group, -(-len(group) * int(length) // BLOCK)):
                    symbols = reduced([words[i] for i in some])
                    for row, code in neighbourhood(symbols) if edits else [(np.arange(len(some)), codes(symbols))]:
                        yield pa.RecordBatch.from_arrays([pa.array(ids[some][row]), pa.array(code.view(np.int64))], names=["id", "code"])

    return run


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: every distinct run of letters in the texts, A-Z lower-cased, and how often it occurs."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return runs.groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``(id, other)`` for every two of ``words`` (id, word) exactly one edit apart, in both directions."""
    neighbours = words.select("id", "word").mapInArrow(_listed(True), "id bigint, code bigint")
    own = words.select("id", "word").mapInArrow(_listed(False), "other bigint, code bigint")
    met = neighbours.join(own, "code").where("id <> other").select("id", "other")
    left, right = words.select("id", "word"), words.select(F.col("id").alias("other"), F.col("word").alias("other_word"))
    pairs = met.join(right, "other").join(left, "id").where(F.levenshtein("word", "other_word", 1) == 1)
    return pairs.select("id", "other").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` where ``forms`` (word, form) ends when followed; each step doubles the distance covered."""
    roots = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        step = keep(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), "ahead"), "roots")
        roots = step.select("word", "root")
        if step.where("ahead IS NOT NULL").isEmpty():
            return roots


def spelling_forms(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of ``docs`` (text).

    Words have ``least_length`` letters and ``least_count`` occurrences or more.
    A word's form is its most frequent near word (ties: the first in code-point
    order) if that is ``ratio`` times as frequent; else null. The root follows
    the forms to the last one. n_near counts the near words. A null or empty
    text has no words; repeated rows count again; an empty table gives an empty
    result; words may have any length; other columns are ignored.
    """
    counted = count_words(docs.select("text")).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = keep(counted.withColumn("id", F.monotonically_increasing_id()), "words")
    known = words.select(F.col("id").alias("other"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    best = F.min(F.struct(-F.col("form_n"), "form", "form_n")).alias("best")
    near = near_words(words).join(known, "other").groupBy("id").agg(F.count("*").alias("n_near"), best)
    near = near.select("id", "n_near", "best.form", "best.form_n")
    accepted = F.col("form_n") >= ratio * F.col("n")
    found = keep(
        words.join(near, "id", "left").select(
            "word", F.when(accepted, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(accepted, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

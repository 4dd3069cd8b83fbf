"""A hidden Markov model of word sequences, and the exact probability it gives to each text.

Latent states emit symbols: the most frequent words are symbols of their own,
the other words share one symbol for each ending. Within such a symbol a word
has its own share, by absolute discounting of the word counts; what the
discount frees goes to unseen words, which together count as one word. A text
is its words and an end, so the probabilities of all texts add up to one.

Baum-Welch training sums the expected counts of all training texts over the
partitions. A text's probability is that of the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.llm.sums import sum_arrays
from imagelake.llm.tables import falls_in, keep, read_documents
from imagelake.llm.words import hash_texts

STATES = 8
#: Words with a symbol of their own; words whose counts every task has at hand; kinds of endings.
SYMBOLS, AT_HAND, ENDINGS = 8_192, 262_144, 256
END = SYMBOLS + ENDINGS
#: Training starts by taking in all texts once, in this many parts, so the passes over all of them start from a formed model.
PARTS = 16
#: Passes over all training texts after that.
ROUNDS = 2
#: Words (padded) whose states are computed together.
TOGETHER = 500_000


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the task's words, added up over about four million words at a time."""

    def counted(parts: list) -> pa.RecordBatch:
        words, first, n = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
        endings = np.concatenate([p[1] for p in parts])[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n.astype(np.int64))], names=["word", "ending", "n"]
        )

    parts, size = [], 0
    for batch in batches:
        for words, endings in hash_texts(batch.column("text").to_pylist()):
            parts.append((words, endings))
            size += len(words)
            if size > 4_000_000:
                yield counted(parts)
                parts, size = [], 0
    if parts:
        yield counted(parts)


class Vocabulary:
    """Counts of the frequent words, and what the others sum to by ending."""

    def __init__(self, counts: DataFrame, texts: int) -> None:
        by_count = sorted((r.n, r.words) for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect())
        self.tokens = sum(n * words for n, words in by_count) + texts
        self.kinds = sum(words for _, words in by_count) + (texts > 0)
        self.texts = texts
        held, least = 0, 1 << 62
        for n, words in reversed(by_count):
            if held + words > AT_HAND:
                break
            held, least = held + words, n
        once, twice = (dict(by_count).get(n, 0) for n in (1, 2))
        self.discount = once / (once + 2 * twice) if once and twice else 0.5
        table = counts.where(F.col("n") >= least).toArrow()
        words, endings, n = (table.column(c).to_numpy() for c in ("word", "ending", "n"))
        order = np.argsort(words.view(np.uint64))
        self.words, self.counts, endings = words.view(np.uint64)[order], n[order], endings[order]
        own = np.lexsort((self.words, -self.counts))[:SYMBOLS]
        self.symbols = np.full(len(self.words), -1, np.int32)
        self.symbols[own] = np.arange(len(own))
        # Of the words without a symbol of their own, by ending:
        self.totals, self.members = np.zeros(ENDINGS), np.zeros(ENDINGS)
        for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
            self.totals[row.ending], self.members[row.ending] = row.n, row.words
        np.subtract.at(self.totals, endings[own], self.counts[own])
        np.subtract.at(self.members, endings[own], 1)
        self.shares = np.concatenate((np.zeros(SYMBOLS), self.totals, [texts])) + 0.5
        self.shares[: len(own)] += self.counts[own]
        self.shares /= self.shares.sum()

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """Place of each word among the frequent ones, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def encode(self, places: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Symbols of a text, with its end."""
        own = np.where(places >= 0, self.symbols[places], -1) if len(self.words) else places
        return np.append(np.where(own >= 0, own, SYMBOLS + endings), END).astype(np.uint16)


class Model:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> None:
        self.start, self.moves, self.emits = start, moves, emits

    @staticmethod
    def first(shares: np.ndarray) -> Model:
        rng = np.random.default_rng(7)
        emits = shares * rng.uniform(0.5, 1.5, (STATES, len(shares)))
        moves = np.full((STATES, STATES), 0.1 / (STATES - 1))
        np.fill_diagonal(moves, 0.9)
        return Model(np.full(STATES, 1 / STATES), moves, emits / emits.sum(1, keepdims=True))

    @staticmethod
    def fitted(counts: np.ndarray, shares: np.ndarray) -> Model:
        """The most likely model for expected counts (a row for each state: start, moves, emissions).

        A little of the overall shares keeps every symbol possible in every state.
        """
        start, moves, emits = counts[:, 0] + 0.1, counts[:, 1 : STATES + 1] + 0.1, counts[:, STATES + 1 :] + 10 * shares
        return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True))


def _together(texts: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts of like length as padded columns, longest first: their places, symbols, and how many go on at each step."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    at = 0
    while at < len(order):
        longest = len(texts[order[at]])
        places = order[at : at + max(1, TOGETHER // longest)]
        lengths = np.array([len(texts[i]) for i in places])
        symbols = np.zeros((longest, len(places)), np.int64)
        for column, i in enumerate(places):
            symbols[: lengths[column], column] = texts[i]
        yield places, symbols, np.searchsorted(-lengths, -np.arange(longest), side="left")
        at += len(places)


def forward(model: Model, symbols: np.ndarray, going: np.ndarray, states: np.ndarray | None = None, scales: np.ndarray | None = None) -> np.ndarray:
    """Natural logarithm of each text's probability; fills the scaled forward states and scales if given."""
    logs = np.zeros(symbols.shape[1])
    emits = model.emits.T
    now = np.broadcast_to(model.start, (symbols.shape[1], STATES))
    for t, n in enumerate(going):
        now = (now[:n] if t == 0 else now[:n] @ model.moves) * emits[symbols[t, :n]]
        scale = now.sum(1)
        now = now / scale[:, None]
        logs[:n] += np.log(scale)
        if states is not None:
            states[t, :n], scales[t, :n] = now, scale
    return logs


def expected_counts(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Baum-Welch counts of some texts, a row for each state: start, moves, emissions."""
    counts = np.zeros((STATES, 1 + STATES + END + 1))
    emits = model.emits.T
    for _, symbols, going in _together(texts):
        steps, n = symbols.shape
        states, scales = np.zeros((steps, n, STATES)), np.ones((steps, n))
        forward(model, symbols, going, states, scales)
        after = np.ones((n, STATES))
        for t in range(steps - 1, -1, -1):
            on = going[t + 1] if t + 1 < steps else 0
            if on:
                ahead = emits[symbols[t + 1, :on]] * after[:on] / scales[t + 1, :on, None]
                counts[:, 1 : STATES + 1] += (states[t, :on].T @ ahead) * model.moves
                after[:on] = ahead @ model.moves.T
            states[t, : going[t]] *= after[: going[t]]
        counts[:, 0] += states[0].sum(0)
        flat, weights = symbols.ravel(), states.reshape(-1, STATES)  # padding has no weight
        for state in range(STATES):
            counts[state, STATES + 1 :] += np.bincount(flat, weights[:, state], END + 1)
    return counts


def _encoded(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            symbols = [known.encode(known.look_up(w), e).tobytes() for w, e in hash_texts(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(symbols, pa.binary())], names=["doc_id", "symbols"])

    return run


def _expected(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((STATES, 1 + STATES + END + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, 8_000):
                texts = batch.column("symbols").slice(at, 8_000).to_pylist()
                counts += expected_counts(model.value, [np.frombuffer(t, np.uint16) for t in texts])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(STATES), pa.int32()), pa.array([row.tobytes() for row in counts], pa.binary())], names=["slice", "counts"]
        )

    return run


def _all_counts(encoded: DataFrame, model: Model) -> np.ndarray | None:
    """Baum-Welch counts of all ``encoded`` texts; None without any."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    sums = sum_arrays(encoded.mapInArrow(_expected(shared), "slice int, counts binary"), np.float64)
    return np.stack([sums[state] for state in range(STATES)]) if sums else None


def train(texts: DataFrame, vocabulary: Vocabulary, shared) -> Model:
    """Fit the states on all ``texts`` (doc_id, text).

    The first sweep is stepwise: each part of the texts moves the counts of
    those before it, less and less, and the model with them.
    """
    encoded = keep(texts.mapInArrow(_encoded(shared), "doc_id bigint, symbols binary"), "symbols")
    model, counts = Model.first(vocabulary.shares), None
    for part in range(PARTS):
        found = _all_counts(encoded.where(F.expr(f"pmod(xxhash64(doc_id), {PARTS}) = {part}")), model)
        if found is not None and found.any():
            found *= vocabulary.texts / found[:, 0].sum()  # as if all texts were like these
            weight = (part + 2) ** -0.7
            counts = found if counts is None else (1 - weight) * counts + weight * found
            model = Model.fitted(counts, vocabulary.shares)
    for _ in range(ROUNDS):
        counts = _all_counts(encoded, model)
        if counts is not None:
            model = Model.fitted(counts, vocabulary.shares)
    return model


def _scored(vocabulary, model):
    """Scores without the words that are not at hand, which are listed for a join with all counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Vocabulary = vocabulary.value
        row = TaskContext.get().partitionId() << 40
        per_word = np.log10(known.tokens + 0.5 * (known.kinds + 1))
        in_ending = np.log10(np.maximum(known.totals, 1))
        unseen = np.log10(np.where(known.members > 0, known.discount * known.members, 1))
        for whole in batches:
            for at in range(0, whole.num_rows, 4_000):
                batch = whole.slice(at, 4_000)
                texts, tokens, found, base, score, lists = [], [], [], [], [], []
                for words, endings in hash_texts(batch.column("text").to_pylist()):
                    places = known.look_up(words)
                    counts = known.counts[places[places >= 0]]
                    shared = places[places >= 0][known.symbols[places[places >= 0]] < 0]
                    symbols = known.encode(places, endings)
                    own = symbols[:-1] < SYMBOLS
                    texts.append(symbols)
                    tokens.append(len(symbols))
                    found.append(len(counts) + (known.texts > 0))
                    base.append(np.log10(counts + 0.5).sum() + np.log10(known.texts + 0.5) - len(symbols) * per_word)
                    score.append(np.log10(known.counts[shared] - known.discount).sum() - in_ending[endings[~own]].sum())
                    rare, first, n = np.unique(words[places < 0], return_index=True, return_counts=True)
                    lists.append((rare, endings[places < 0][first], n))
                for places, symbols, going in _together(texts):
                    for place, log in zip(places, forward(model.value, symbols, going), strict=True):
                        score[place] += log / np.log(10)
                flat = [np.concatenate([part[i] for part in lists]) for i in range(3)]
                rare = pa.StructArray.from_arrays(
                    [pa.array(flat[0].view(np.int64)), pa.array(unseen[flat[1]]), pa.array(flat[2].astype(np.int64))], names=["word", "unseen", "n"]
                )
                offsets = pa.array(np.cumsum([0] + [len(part[0]) for part in lists]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts))), batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(found, pa.int64()),
                     pa.array(base, pa.float64()), pa.array(score, pa.float64()), pa.ListArray.from_arrays(offsets, rare)],
                    names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
                )
                row += len(texts)

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) that are not ``held_out`` and score all rows.

    Columns: doc_id, n_tokens (words and the end), n_known (those seen in
    training), train_tokens, base_score (a smoothed count of single words) and
    score, both as log10 of the text's probability. A null text counts as
    empty: only its end is scored. Repeated rows are scored each, other
    columns are ignored, an empty table gives an empty result, and without any
    training text every word is unseen.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"), held_out.alias("held_out"))
    training = texts.where("NOT held_out").select("doc_id", "text")
    counts = training.mapInArrow(_word_counts, "word bigint, ending int, n bigint").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
    counts = keep(counts, "counts")
    vocabulary = Vocabulary(counts, training.count())
    shared = context.broadcast(vocabulary)
    model = context.broadcast(train(training, vocabulary, shared))
    scored = keep(texts.select("doc_id", "text").mapInArrow(
        _scored(shared, model),
        "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
        "rare array<struct<word: bigint, unseen: double, n: bigint>>",
    ), "scores")
    rare = scored.select("row", F.inline("rare").alias("word", "unseen", "times")).join(counts.select("word", "n"), "word", "left")
    more = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("base"),
        F.sum(F.col("times") * F.coalesce(F.log10(F.col("n") - vocabulary.discount), "unseen")).alias("own"),
    )
    plus = lambda column, add: (F.col(column) + F.coalesce(add, F.lit(0))).alias(column)
    return scored.drop("rare").join(more, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "known"), F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        plus("base_score", "base"), plus("score", "own"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; a fifth of the documents is held out of the training."""
    held_out = falls_in("doc_id", 5, 1)
    return score_texts(read_documents(spark, tables_dir), held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

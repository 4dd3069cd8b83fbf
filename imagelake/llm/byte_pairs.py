"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

A text is split into words by the vocabulary's pattern. Each distinct word a
task meets is encoded once: its bytes are folded by always merging the
adjacent pair of lowest rank. Decoding looks up the bytes of every id and
concatenates them.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from imagelake.llm.tables import read_documents

#: How the vocabulary's authors split a text into words, as published with it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded words that a Python worker remembers; beyond it, it starts afresh.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the pair of lowest rank, leftmost first, is merged until none is left.

    The pairs wait in a heap, so even a word of millions of bytes takes
    little more than linear time.
    """
    if word in ranks:
        return [ranks[word]]
    if len(word) < 64:
        rank, none = ranks.get, len(ranks)
        parts = [word[i : i + 1] for i in range(len(word))]
        pairs = [rank(word[i : i + 2], none) for i in range(len(word) - 1)] + [none]
        while (best := min(pairs)) < none:
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at + 1 < len(parts):
                pairs[at] = rank(parts[at] + parts[at + 1], none)
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], none)
        return [ranks[part] for part in parts]
    ends = list(range(1, len(word) + 1))  # of the part that starts here; 0 once it is merged into another
    before = list(range(-1, len(word) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < len(word):
            end = ends[middle]
            if end - start <= longest and (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    longest = max(map(len, ranks))
    for start in range(len(word) - 1):
        offer(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or middle >= len(word) or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
        offer(start)
        offer(before[start])
    ids, start = [], 0
    while start < len(word):
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


class BytePairs:
    """Encoder and decoder for one vocabulary, remembering the words it has encoded."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks = ranks
        self.split = regex.compile(split)
        self.pieces = np.empty(max(ranks.values()) + 1, object)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        words = self.split.findall(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set(words).difference(self.known)
        for word in new:
            ids = merge_word(word.encode(), self.ranks)
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
        for word in new:
            if len(word) > 64:
                del self.known[word]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The text's bytes: the pieces of all ids, one after the other."""
        return b"".join(self.pieces[ids].tolist())


def _encoder(ranks, split: str) -> BytePairs:
    """One encoder a worker, so that later tasks reuse the words it knows."""
    if _encoders.get("for") != (ranks_id := (len(ranks.value), split)):
        _encoders.clear()
        _encoders.update({"for": ranks_id, "is": BytePairs(ranks.value, split)})
    return _encoders["is"]


_encoders: dict = {}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], split: str = SPLIT) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row: the token ids as bytes and the text decoded from them.

    ``ids`` holds little-endian unsigned 32-bit integers. Special tokens in a
    text are ordinary text. A null or empty text has no ids; repeated rows are
    encoded each; other columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _encoder(shared, split)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [pairs.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(map(pairs.decode, ids), pa.binary())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for every row of ``docs``."""
    return encode_documents(docs, ranks).selectExpr(
        "doc_id", "CAST(length(ids) DIV 4 AS bigint) AS n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def vocabulary_path() -> str:
    """The 50,256-token byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of every document's tokens and decoded text."""
    return token_digests(read_documents(spark, tables_dir), read_ranks(vocabulary_path()))

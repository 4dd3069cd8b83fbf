"""Credentials in texts: three plain patterns, and strings that do not compress.

A password or key is random, so a compressor that has already seen the text
around it, and common identifiers, still needs almost a full byte for every
few characters. Ordinary names and words near the word "password" cost far
less. Each candidate near a sensitive word is therefore compressed after its
surroundings, and the bytes it adds decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.llm.tables import read_documents

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Words that tell that a credential may stand near.
_SENSITIVE = re.compile(
    r"(?i:passw(?:or)?d|passphrase|secret|token|api[ _-]?key|private[ _-]?key|access[ _-]?key|credential|bearer|authorization|auth[ _-]?key)", re.ASCII
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(r"[0-9]")

#: Characters before and after a candidate that count as its surroundings.
NEAR = 80
#: Least added bytes for each character of a reported string. Random letters and digits add 0.8 to 1, identifiers up to 0.7.
NOVELTY = 0.72

#: Identifiers and settings that are common in code and configuration.
IDENTIFIERS = (
    "password passwd passphrase secret token api_key apikey access_key private_key credential bearer authorization "
    "username user_name user_id client_id client_secret session_id request_id environment configuration settings default "
    "localhost development production staging database connection connection_string hostname port timeout retry "
    "function return import export class public private static const string integer boolean float double object array "
    "null true false undefined none self this value values name names key keys index count length size type types "
    "get_ set_ is_ has_ create_ update_ delete_ read_ write_ open_ close_ load_ save_ parse_ format_ encode_ decode_ "
    "getValue setValue toString fromString createElement addEventListener onClick handleRequest handleResponse "
    "https://www.example.com/index.html application/json text/plain utf-8 ABCDEFGHIJKLMNOPQRSTUVWXYZ "
    "abcdefghijklmnopqrstuvwxyz 0123456789 xxxxxxxxxxxxxxxx ---------------- ================ ________________"
)


#: Ordinary words and names. After them a compressor needs few bits for common letters, so long words cost less than random letters.
ORDINARY = (
    "information available development international government understanding relationship responsibility management application "
    "Gesellschaft Entwicklung Verantwortung Geschichte zwischen Möglichkeit Wissenschaft Verfassung Bundesrepublik Versicherung Arbeitsplatz "
    "développement gouvernement administration connaissance établissement particulièrement environnement "
    "desarrollo conocimiento administración establecimiento responsabilidad especialmente universidad "
    "which would there their about other these people through before should because against another between without themselves "
    "nicht werden haben einer durch sondern schon immer wieder können müssen diese welche "
    "dans pour avec sont cette mais comme tout plus elle leur nous vous fait "
    "para como pero todos este cuando porque desde hasta entre sobre también "
    "getValue setName userSession defaultConnection RequestHandler ServiceProvider ConfigurationManager file_path max_length source_code"
)


class Novelty:
    """Bytes that a string adds to its compressed surroundings.

    A string without digits may be a long word or name. It is compressed after
    ordinary words too, and in lower case if it is all capitals.
    """

    def __init__(self, identifiers: str = IDENTIFIERS) -> None:
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(
            level=9, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False
        ).compress

    def __call__(self, around: str, candidate: str) -> int:
        if not _DIGIT.search(candidate):
            around = ORDINARY + around
            candidate = candidate.lower() if candidate.isupper() else candidate
        surroundings = around.encode()
        return len(self._compress(surroundings + candidate.encode())) - len(self._compress(surroundings))


def find_secrets(text: str, novelty: Novelty) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret in order; ends are exclusive, in code points.

    Spans of the plain patterns always stay. A string that does not compress
    is reported as ``novel`` where none of them overlaps it.
    """
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if _SENSITIVE.search(lowered):
        spans += _novel_spans(text, novelty, spans)
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


def _novel_spans(text: str, novelty: Novelty, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    covered = sorted((start, end) for start, _, end in taken)
    found, at = [], 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        if at < len(covered) and covered[at][0] < end:
            continue
        if not _SENSITIVE.search(text, max(0, start - NEAR), start) and not _SENSITIVE.search(text, end, end + NEAR):
            continue
        around = text[max(0, start - NEAR) : start] + text[end : end + NEAR]
        if novelty(around, m[0]) >= NOVELTY * len(m[0]):
            found.append((start, 3, end))
    return found


def secret_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``; spans is an array of (kind, start, end), in order.

    Null and empty texts have no spans; repeated rows are scanned each; other
    columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [
                [{"kind": kind, "start": start, "end": end} for start, kind, end in find_secrets(text or "", novelty)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        run, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by plain pattern, a digest of those spans, and all spans."""
    found = secret_spans(read_documents(spark, tables_dir))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS bigint) AS n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts[:3], F.sha2(_listed("filter(spans, s -> s.kind <> 'novel')"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"), counts[3],
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; rows and other columns stay.

    ``n_chars``, where there is such a column, follows the new text; a null text stays null.
    """
    text = docs.columns.index("text")
    counted = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in batches:
            columns = list(batch.columns)
            texts = columns[text].to_pylist()
            clean = [None if t is None else _without(t, find_secrets(t, novelty)) for t in texts]
            changed = [a != b for a, b in zip(texts, clean, strict=True)]
            if counted is not None:
                old = columns[counted].to_pylist()
                columns[counted] = pa.array([len(t) if c else n for t, c, n in zip(clean, changed, old, strict=True)], columns[counted].type)
            columns[text] = pa.array(clean, columns[text].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def _without(text: str, spans: list[tuple[int, str, int]]) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])

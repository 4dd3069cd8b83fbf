"""Words of UTF-8 texts as 64-bit hashes, computed with NumPy over whole byte arrays.

A word is a run of bytes other than the space and the control characters 9 to
13, with A-Z taken as a-z. Those bytes never occur inside a multi-byte
character, so cutting the bytes is the same as cutting the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Odd multiplier of the polynomial hash, and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = (np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)

#: Bytes hashed at one time; a longer text is cut at white space.
CHUNK = 1 << 20

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_chunk(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = _LOWER[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    last = raw[ends - 1].astype(np.int64) if len(ends) else np.zeros(0, np.int64)
    before = np.where(ends - starts > 1, raw[np.maximum(ends - 2, 0)], 0) if len(ends) else last
    return hashes, starts, (last * 31 + before.astype(np.int64)) & 255


def _cut(data: bytes) -> Iterator[bytes]:
    """Pieces of about ``CHUNK`` bytes that end at white space; one word is never cut."""
    at = 0
    while len(data) - at > CHUNK:
        piece = data[at : at + CHUNK]
        end = max(piece.rfind(b) for b in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
        if end < 0:
            later = [p for b in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c") if (p := data.find(b, at + CHUNK)) >= 0]
            if not later:
                break
            end = min(later) - at
        yield data[at : at + end + 1]
        at += end + 1
    yield data[at:]


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, endings)`` of the words of one text; endings are 0 to 255, from the last two bytes."""
    if len(data) <= CHUNK:
        hashes, _, endings = _hash_chunk(data)
        return hashes, endings
    parts = [_hash_chunk(piece) for piece in _cut(data)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[2] for p in parts])


def hash_texts(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``hash_words`` of each text (null: as empty), with short texts hashed many at a time."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        text = text or b""
        if group and size + len(text) > CHUNK // 2:
            yield from _hash_group(group)
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield from _hash_group(group)


def _hash_group(group: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if len(group) == 1:
        yield hash_words(group[0])
        return
    hashes, starts, endings = _hash_chunk(b"\n".join(group))
    ends = np.cumsum([len(t) + 1 for t in group])
    cuts = np.searchsorted(starts, ends)
    at = 0
    for cut in cuts:
        yield hashes[at:cut], endings[at:cut]
        at = cut


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct runs of ``width`` words as sorted 64-bit hashes.

    Fewer words count as one shingle; no words give none.
    """
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i : len(hashes) - width + 1 + i]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]

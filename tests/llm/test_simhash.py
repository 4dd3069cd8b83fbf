"""SimHash groups on texts made up for these tests, compared with a search of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from imagelake.llm import simhash

SCHEMA = "doc_id bigint, text string, fingerprint string, component string, id int"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    leader = {n: n for n in nodes}

    def find(n):
        while leader[n] != n:
            n = leader[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        leader[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def close_pairs(values):
    """Places of the fingerprints that link."""
    held = np.array(values, np.uint64)
    for i, value in enumerate(held):
        yield from ((i, int(j)) for j in np.flatnonzero(np.bitwise_count(held[i + 1 :] ^ value) <= 4) + i + 1)


def test_documents_equal_all_pairs(spark):
    rng = random.Random(8)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "One"), (6, "é 漢字 !?"), (7, "a" * 5000), (-7, "b c " * 3000)]
    for group in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([6, 80, 400]))]
        for copy in range(9):
            text = list(base)
            for _ in range(copy // 2):
                text[rng.randrange(len(text))] = f"new{rng.randrange(999)}"
            rows.append((100 * group + 50 - copy, " ".join(text)))
    rows += [(50, rows[-1][1]), (1150, "another text under a number used before")]
    got = simhash.near_duplicates(spark.createDataFrame([(*r, "x", "y", 3) for r in rows], SCHEMA)).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    assert sorted((r.doc_id, r.fingerprint) for r in got) == sorted((i, f"{p:016x}") for (i, _), p in zip(rows, prints))
    want = components({i for i, _ in rows}, [(rows[a][0], rows[b][0]) for a, b in close_pairs(prints)])
    assert {(r.doc_id, r.component_id) for r in got} == set(want.items())
    assert 20 < len(set(want.values())) < len(want) - 20
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.component_id for r in simhash.near_duplicates(spark.createDataFrame([(None, "x", "", "", 1)], SCHEMA)).collect()] == [None]


def test_large_group_of_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE", 64)  # many trees and copies of trees for one group
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(300)}
    for centre in rng.sample(sorted(values), 3):
        values |= {centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(3, 9))) for _ in range(700)}
    values = sorted(values)
    signed = [(int(np.uint64(v).view(np.int64)), i) for i, v in enumerate(values)]
    got = simhash.fingerprint_components(spark.createDataFrame(signed, "fingerprint bigint, class_id bigint")).collect()
    want = components(range(len(values)), close_pairs(values))
    alone = {i: i for i in range(len(values))}
    assert len(got) == len({r.id for r in got}) and alone | {r.id: r.component for r in got} == want


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_long_texts_are_read_in_pieces(monkeypatch, piece):
    monkeypatch.setattr(simhash, "PIECE", piece)
    for text in ("", "x", "A b c", "Aa bb  cc\ndd ee\tff gg", "word" * 50 + " a b c d e " * 9):
        assert simhash.fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_forest_finds_what_a_scan_finds():
    rng = np.random.default_rng(6)
    values = rng.integers(0, 1 << 12, 3000, dtype=np.uint64)
    tree, searched = rng.integers(0, 5, 3000), rng.integers(0, 7, 200)
    wanted = rng.integers(0, 1 << 12, 200, dtype=np.uint64)
    got = [pair for a, b in simhash.Forest(tree, values).search(searched, wanted, 2) for pair in zip(a.tolist(), b.tolist())]
    want = (searched[:, None] == tree) & (np.bitwise_count(wanted[:, None] ^ values) <= 2)
    assert sorted(got) == [tuple(pair) for pair in np.argwhere(want).tolist()]


def test_two_linked_fingerprints_share_a_shard(spark):
    value, rng = 0x0123456789ABCDEF, random.Random(1)
    changed = [value ^ sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(300)]
    rows = [(int(np.uint64(v).view(np.int64)), i) for i, v in enumerate([value, *changed])]
    shards = simhash._shards(spark.createDataFrame(rows, "fingerprint bigint, class_id bigint"))
    own = shards.where("class_id = 0").select("shard")
    assert shards.join(own, "shard").select(F.countDistinct("class_id")).first()[0] == 301

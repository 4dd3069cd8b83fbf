"""Conversation prefixes on turns made up for these tests, compared with a walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from imagelake.llm import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, node string, depth int"


def expected(conversations):
    """All columns, from the conversations' turns by id."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        joined = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(joined.encode()).hexdigest()))
    return rows


def order(rows):
    return sorted(rows, key=lambda r: [(x is None, x or 0) if not isinstance(x, str) else (False, x) for x in r])


def found(spark, conversations, extra=()):
    rows = [(c, i, role, text, "n", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    turns = spark.createDataFrame([*rows, *extra], TURNS).repartition(5)
    return [tuple(r) for r in prefix_trie.conversation_prefixes(turns, ids).collect()]


@pytest.mark.parametrize("turns", [1 << 18, 3])
def test_prefixes_equal_a_walk_over_all(spark, monkeypatch, turns):
    monkeypatch.setattr(prefix_trie, "TURNS", turns)
    monkeypatch.setattr(prefix_trie, "RANGE", 10)
    rng = random.Random(turns)
    conversations = {100 + i: tuple((rng.choice("ua"), rng.choice(["", "é", "yes", "no"])) for _ in range(rng.choice([0, 1, 3, 9]))) for i in range(90)}
    line = tuple(("u", f"turn {i}") for i in range(40))
    conversations |= {i: line[: 40 - i % 33] for i in range(60)} | {-5: (), 7000: line + (("a", "漢字"),)}
    assert order(found(spark, conversations)) == order(expected(conversations))


def test_nulls_ties_repeats_and_empty_tables(spark):
    # Row by row: null turn first, null role and text as empty, a repeated row is a further turn, no conversation.
    rows = [(1, 3, "u", "b", "", 0), (1, None, None, None, "", 0), (1, 3, "u", "b", "", 0), (None, 1, "u", "lost", "", 0)]
    want = expected({1: (("", ""), ("u", "b"), ("u", "b")), 2: ()})
    assert order(found(spark, {2: ()}, rows)) == order(want)
    assert found(spark, {}) == []
    tied = [(1, 1, "u", "a", "", 0), (1, 1, "u", "b", "", 0), (2, 1, "u", "b", "", 0), (2, 1, "u", "a", "", 0)]
    assert {r[3] for r in found(spark, {}, tied)} == {2}


def test_trie_holds_compacted_nodes_under_their_handles():
    assert [prefix_trie.two_fattest(a, b) for a, b in [(0, 1), (0, 7), (4, 7), (4, 8), (9, 11), (12, 15)]] == [1, 4, 6, 8, 10, 14]
    rng = random.Random(9)
    trie = prefix_trie.ZFastTrie()
    paths = set()
    for conv_id in range(400):
        word = "".join(rng.choice("ab") for _ in range(rng.randrange(12)))
        path = [word[:i].encode() for i in range(len(word) + 1)]
        paths.add(word)
        trie.insert(conv_id, path, [0] * len(path))
        node = trie.exit_node(path)
        assert node.path[node.bottom] == path[-1] and node.ends
    branching = {p[:i] for p in paths for i in range(len(p)) if {p[:i] + "a", p[:i] + "b"} <= {q[: i + 1] for q in paths}}
    assert len(trie.nodes) == len(paths | branching | {""})
    assert all(trie.handles[n.path[prefix_trie.two_fattest(n.top, n.bottom)]] is n for n in trie.nodes[1:])

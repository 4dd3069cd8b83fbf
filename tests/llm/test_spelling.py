"""Spelling variants on words made up for these tests, compared with a search of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from imagelake.llm import spelling

SCHEMA = "text string, word string, n int, id string, form string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(texts, least_length, least_count, ratio):
    counts = Counter(run.translate({c: c + 32 for c in range(65, 91)}) for t in texts if t for run in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= ratio * words[w] else None
    rows = {}
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (forms[w], root, n, len(near[w]), words.get(forms[w]))
    return rows


def found(spark, texts, **limits):
    rows = spelling.spelling_forms(spark.createDataFrame([(t, "x", 1, "y", "z") for t in texts], SCHEMA), **limits).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(got) == len(rows)
    return got


def test_forms_equal_those_from_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " 12 !", "Größe GRÖSSE größe × ÷", "Äpfel äpfel " * 9]
    for _ in range(60):
        stem = "".join(rng.choice("aabcdeéöß") for _ in range(rng.randrange(5, 11)))
        times = 400
        while times >= 3:
            texts.append(f"{stem.capitalize() if rng.random() < 0.3 else stem}, " * times)
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "a", "xé"]) + stem[at + rng.randrange(2) :]
            times //= rng.choice([2, 5, 7])
    got = found(spark, texts)
    assert got == expected(texts, 6, 5, 5)
    assert any(r[1] not in (r[0], w) for w, r in got.items())  # a root two forms away


def test_ties_long_words_and_empty_tables(spark):
    long = "abcdefgh" * 700
    texts = ["reader " * 5, "leader " * 50, "header " * 50, f"{long} " * 5, f"{long[:3000]}{long[3001:]} " * 30]
    got = found(spark, texts)
    assert got["reader"] == ("header", "header", 5, 2, 50) and got["header"][0] is None
    assert got[long][0] == long[:3000] + long[3001:]
    assert found(spark, []) == {} and found(spark, [None, "ab cd"]) == {}


@pytest.mark.parametrize("word", ["a", "aab", "abcabba", "éèzz"])
def test_neighbourhood_lists_every_sequence_once(word):
    symbols = spelling.reduced([word, word[::-1]])
    pairs = [(int(r), int(c)) for rows, codes in spelling.neighbourhood(symbols) for r, c in zip(rows, codes)]
    for row in range(2):
        own, near = symbols[row].tolist(), set()
        for at in range(len(own) + 1):
            near |= {tuple(own[:at] + [s] + own[at:]) for s in range(spelling.SYMBOLS)}
            near |= {tuple(own[:at] + own[at + 1 :])} | {tuple(own[:at] + [s] + own[at + 1 :]) for s in range(spelling.SYMBOLS) if at < len(own)}
        want = [int(spelling.codes(np.array([n], np.int64).reshape(1, -1))[0]) for n in near]
        assert sorted(c for r, c in pairs if r == row) == sorted(want)

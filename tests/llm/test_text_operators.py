"""Text operators on small rows made up for these tests, compared with brute force, round trips or planted cases."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from imagelake.llm import byte_pairs, credentials, fingerprints, hidden_markov, jaccard_join, languages, mixing, page_text, quality, url_rules

DOCUMENT = "doc_id bigint, text string, lang string, source string, score double, row string, ids string, size int"


def documents(spark, rows):
    """Rows (doc_id, text[, lang[, source]]) with further columns whose names clash with results."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), 0.5, "x", "y", 7) for r in rows], DOCUMENT)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "é 漢字 !?"), (6, "a" * 5000), (-7, "b c " * 3000)]


WORDS = {
    "en": "the of and to in is that it for was with on as are by this be at from or".split(),
    "de": "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch".split(),
    "fr": "le la les de des du et en un une que qui dans pour par sur est pas au avec".split(),
    "es": "el los las del y por con para se no es su al lo como más o pero sus fue".split(),
}


def words_of(text):
    return (text or "").encode().lower().split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["stone", "river", "green", "walks", "under", "seven", "cloud", "paper"]) + str(rng.randrange(60)) for _ in range(n))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_set_join_equals_all_pairs(spark, width, percent):
    rng = random.Random(5)
    rows = list(ODD[:5]) + [(10, "one"), (11, "two words"), (12, "TWO words")]
    for group, length in enumerate([8, 12, 20, 30, 45, 60, 150, 400]):
        base = prose(group, length).split()
        for copy in range(14):
            text = list(base)
            for _ in range(rng.randrange(1 + length // 12)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
            rows.append((1000 * group + 100 + copy, " ".join(text)))
    for length in (8, 9):  # 4 of 5 shingles of five words, and 6 of 7 of four words
        rows += [(9000 + length, prose(length, length)), (9100 + length, prose(length, length) + " more")]
    got = {r.doc_id: r for r in jaccard_join.similar_documents(documents(spark, rows), width, percent).collect()}
    sets = {}
    for doc_id, text in rows:
        w = words_of(text)
        sets[doc_id] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    leader = {i: i for i in sets}

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            leader[max(x, y)] = min(x, y)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), find(i)) for i, s in sets.items()}
    assert len({find(i) for i in sets}) < len(sets)


def test_fine_parity_never_overstates_a_difference(spark):
    rng = np.random.default_rng(2)
    rows = []
    for size in (1, 90, 127, 700, 5000):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for gone, new in ((0, 0), (size // 9, size // 8), (size // 5, size // 5)):
            other = np.concatenate([base[gone:], rng.integers(0, 1 << 63, new, dtype=np.uint64)])
            rows.append((gone + new, jaccard_join.fine_parity(base).tolist(), jaccard_join.fine_parity(other).tolist()))
    pairs = spark.createDataFrame(rows, "true int, a array<bigint>, b array<bigint>")
    for true, found in pairs.select("true", F.expr(jaccard_join.least_difference("a", "b"))).collect():
        assert 0.6 * true <= found <= true and (true - found) % 2 == 0


@pytest.mark.parametrize("size", [1, 2, 3, 50])
def test_lists_of_entries_in_batches(size):
    keys = [1, 2, 2, 3, 4, 4, 4, 4, 4, 4, 5, 6, 6, 6]
    table = pa.table({"key": keys, "doc_id": range(14), "n": [9] * 14, "lacks": range(14)})
    got = sorted((r["key"], r["b"], r["a"], r["place"]) for out in jaccard_join._lists(iter(table.to_batches(size))) for r in out.to_pylist())
    first = keys.index
    want = [(k, i, first(k), i - first(k)) for i, k in enumerate(keys) if i > first(k)]
    assert got == sorted(want + [(k, first(k) + i, first(k), 0) for k in set(keys) if keys.count(k) > 2 for i in (0, 1)])


def test_tokens_equal_the_library_and_decode_back(spark):
    ranks = byte_pairs.read_ranks(byte_pairs.vocabulary_path())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = ODD + [(20, "It's <|endoftext|> 1234  done.\n\n x"), (21, "thing" * 900 + "ß" * 300)]
    got = byte_pairs.encode_documents(documents(spark, rows), ranks).collect()
    want = Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    assert Counter((r.doc_id, tuple(memoryview(bytes(r.ids)).cast("I")), bytes(r.decoded)) for r in got) == want


def test_secrets_are_found_and_redacted(spark):
    # All credentials here are made up.
    key, code = "q8Zt3LmX0vB7nKc5RwYeUj2HsD9fGaTi", "0123456789abcdef0123456789abcdef"
    text = f'é PASSWORD = "hunter2hunter2" then AKIAABCDEFGHIJKL {code} the secret one is {key} user_session_timeout_value_number_30'
    rows = ODD + [(30, text), (31, "token: short, secret: token: abcdefghij")]
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in credentials.secret_spans(documents(spark, rows)).collect()}
    assert [k for k, _ in found[30]] == ["assign", "access", "hex", "novel"] and found[30][3][1] == key
    assert found[31] == [] and not any(found[i] for i in (1, 2, 3, 4, 5, -7))
    assert [k for k, _ in found[6]] == ["hex"]  # a run of one hexadecimal digit
    clean = {r.doc_id: r for r in credentials.redact(documents(spark, rows)).collect()}
    assert clean[1].text is None and clean[30].row == "x"
    assert clean[30].text == "é [secret]\" then [secret] [secret] the secret one is [secret] user_session_timeout_value_number_30"


@pytest.mark.parametrize("text,key", [
    # All keys here are made up.
    ("Authorization: Bearer {} was sent with the request", "qZtLmXvBnKcRwYeUjHsDfGaTiPoNbVx"),
    ("so the access key is {} until next week", "RkqWzXvTbNjLmHgY"),
    ("type {} as the password for the archive", "x7Lq9Zt3Vb8Nk2Wd5Rm"),
    ("the token of the Bundesverfassungsgericht, the secret getUserAuthenticationProvider and DEFAULT_MAXIMUM_CONNECTION_POOL_SIZE", None),
])
def test_keys_of_letters_and_keys_before_the_sensitive_word(text, key):
    found = credentials.find_secrets(text.format(key), credentials.Novelty())
    assert [text.format(key)[start:end] for start, _, end in found] == ([key] if key else [])


def test_mix_meets_targets_in_order_of_weight(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randrange(40)), None, rng.choice(["a", "b", "c", "d", "", None])) for i in range(3000)] + [(9999, "w " * 5, None, "tiny")]
    docs = documents(spark, rows)
    got = mixing.systematic_copies(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, left, stopped = dict(zip(names, itertools.cycle((5, 2, 1)))), sum(sizes.values()), set()
    while over := [s for s in names if s not in stopped and left * weights[s] / sum(weights[x] for x in names if x not in stopped) > 3 * sizes[s]]:
        left -= sum(3 * sizes[s] for s in over)
        stopped |= set(over)
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in stopped)
    for s in names:
        want = 3 * sizes[s] if s in stopped else left * weights[s] / sum(weights[x] for x in names if x not in stopped)
        assert target[s] == pytest.approx(want) and abs(taken[s] - want) <= 80
    again = {r.doc_id: r.copies for r in mixing.systematic_copies(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in got}


def test_mixed_documents_repeat_rows_without_moving_texts(spark):
    rows = [(i, " ".join(["w"] * (i % 7)), None, "ab"[i % 3 == 0]) for i in range(4000)]
    rows += [(5000, "w w", None, "a"), (5000, "w w", None, "a"), (5001, "w", None, "a"), (5001, "w w w", None, "b")]
    docs = documents(spark, rows)
    copies = {}
    for r in mixing.systematic_copies(docs).collect():
        copies[r.doc_id] = max(copies.get(r.doc_id, 0), r.copies)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 8000)  # less than one number for each document
    try:
        mixed = mixing.mixed_documents(docs)
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        got = Counter((r.doc_id, r.text, r.row) for r in mixed.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    want = Counter()
    for i, text, *_ in rows:
        want[i, text, "x"] += copies[i]
    assert got == +want and len(set(copies.values())) > 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_languages_are_told_apart_on_texts_held_out(spark):
    rng = random.Random(2)
    rows = []
    for i in range(240):
        lang = ("en", "de", "fr", "es")[i % 4]
        rows.append((i, " ".join(rng.choice(WORDS[lang]) for _ in range(30)), lang))
    model = languages.fit_languages(documents(spark, rows[:160] + [(500, None, "en"), (501, "x", None)]))
    got = {r.doc_id: r for r in languages.predict_languages(documents(spark, rows[160:] + [(900, None), (901, "12 !"), (902, "")]), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[160:]) >= 76
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"} and all(0 <= r.score <= 1 for r in got.values())
    assert languages.fit_languages(documents(spark, [])).predict("text") == ("und", 0.0)
    assert languages.fit_languages(documents(spark, [(1, "text", "en")])).predict("text")[0] == "en"


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "some text"), (2, "12 !"), (3, None), (4, ""), (5, "漢字")]
    got = languages.with_language(documents(spark, rows), languages.fit_languages(documents(spark, rows))).collect()
    assert {(r.doc_id, r.lang) for r in got} == {(1, None), (5, None)}


def test_single_word_scores_and_probabilities_add_up(spark):
    rows = [(i, prose(i, 40)) for i in range(60)] + [(100, None), (101, "unseen words only"), (102, "stone1"), (102, "stone1")]
    got = hidden_markov.score_texts(documents(spark, rows), F.col("doc_id") >= 50).collect()
    counts = Counter(w for i, t in rows if i < 50 for w in [*words_of(t), None])
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        w = [*words_of(texts[r.doc_id]), None]
        want = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (kinds + 1))) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert r.base_score == pytest.approx(want) and r.score < 0
    assert hidden_markov.score_texts(documents(spark, []), F.lit(False)).count() == 0


def test_training_takes_in_every_text_before_the_last_passes(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "ROUNDS", 0)
    texts = documents(spark, [(1, "b c " * 3000)]).selectExpr("doc_id", "cast(text as binary) AS text")
    counts = texts.mapInArrow(hidden_markov._word_counts, "word bigint, ending int, n bigint")
    vocabulary = hidden_markov.Vocabulary(counts, 1)
    model = hidden_markov.train(texts, vocabulary, spark.sparkContext.broadcast(vocabulary))
    assert np.abs(model.emits - hidden_markov.Model.first(vocabulary.shares).emits).max() > 0.01


def test_forward_recursion_equals_the_sum_over_all_paths():
    model = hidden_markov.Model.first(np.full(hidden_markov.END + 1, 1 / (hidden_markov.END + 1)))
    text = np.array([3, 9, hidden_markov.END], np.uint16)
    places, symbols, going = next(hidden_markov._together([text, text[2:]]))
    logs = dict(zip(places, hidden_markov.forward(model, symbols, going), strict=True))
    paths = sum(
        model.start[a] * model.emits[a, 3] * model.moves[a, b] * model.emits[b, 9] * model.moves[b, c] * model.emits[c, text[2]]
        for a, b, c in itertools.product(range(hidden_markov.STATES), repeat=3)
    )
    assert logs[0] == pytest.approx(math.log(paths)) and logs[1] == pytest.approx(math.log(model.start @ model.emits[:, text[2]]))


def test_winnowing_keeps_its_guarantee(spark):
    passage = prose(77, fingerprints.GRAM + fingerprints.WINDOW - 1)
    rows = [(1, prose(1, 50) + " " + passage + " " + prose(2, 60)), (2, prose(3, 31) + " " + passage), (3, None), (4, ""), (5, "one"), (9, prose(1, 50))]
    docs = documents(spark, rows)
    kept = {r.doc_id: {h.hash: h.position for h in r.kept} for r in docs.withColumn("k", fingerprints.winnow("text")).select("doc_id", fingerprints.hashes_and_positions("k").alias("kept")).collect()}
    shared = kept[1].keys() & kept[2].keys()
    assert shared and all(kept[1][h] - 50 == kept[2][h] - 31 for h in shared)
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    order = sorted(got, reverse=True)
    for doc_id, following in zip(order, order[1:] + order[:1], strict=True):
        own, other = dict(rows)[doc_id] or "", dict(rows)[following] or ""
        cut = len(own) // 3
        edited = own[: len(own) - cut] + other[:cut]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[doc_id].n_chars == len(own)
    assert fingerprints.edited_fingerprints(documents(spark, [])).count() == 0


def test_shifted_copies_without_spaces_share_fingerprints(spark):
    rng = random.Random(5)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(3000))  # made-up characters in a row
    rows = documents(spark, [(1, text), (2, "新" + text), (3, text[::-1])])
    kept = {r.doc_id: r.kept for r in rows.select("doc_id", fingerprints.winnow("text").alias("kept")).collect()}
    hashes = {i: {k >> 31 for k in numbers} for i, numbers in kept.items()}
    assert len(hashes[1] & hashes[2]) >= 0.99 * len(hashes[1]) > 500 and not hashes[1] & hashes[3]


def test_quality_counts_equal_brute_force(spark):
    rows = ODD + [(40, "a b c a b c\nx y\nx y\n \n" + prose(4, 80)), (41, "go go go go " * 30), (42, "## $$ " * 60 + prose(5, 80)), (43, " ".join(WORDS["en"] * 4), "en")]
    for r in quality.judge_quality(documents(spark, rows)).collect():
        text = dict((i, t) for i, t, *_ in rows)[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def shannon_distance(p, q):
    """Jensen-Shannon distance of two lists of counts, by its definition."""
    p, q = np.array(p) / sum(p), np.array(q) / sum(q)
    middle = (p + q) / 2
    return math.sqrt(max(sum(np.sum(x[x > 0] * np.log2(x[x > 0] / middle[x > 0])) for x in (p, q)) / 2, 0))


def test_quality_distances_equal_their_definition_and_reject_garbage(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(WORDS[lang] + ["Haus", "7", "tree,"]) for _ in range(150)), lang) for i, lang in enumerate(["en", "de", "fr"] * 10)]
    rows += [(100 + i, " ".join("".join(rng.choices("bcdfgklmprst", k=6)) for _ in range(150)), None) for i in range(5)]  # made-up garbage
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert all(got[i].kept == (i < 100) for i in got) and not any(r.base_failed for r in got.values())

    top = {lang: Counter(w for _, t, l in rows if l == lang for w in t.lower().split()) for lang in ("en", "de", "fr")}
    bins = quality.common_words(docs, 5)
    assert set(bins) == {w for c in top.values() for w, _ in sorted(((w, n) for w, n in c.items() if w.isalpha()), key=lambda x: (-x[1], x[0]))[:5]}
    bins = quality.common_words(docs)

    def histograms(texts):
        words, text = Counter(w for t in texts for w in t.lower().split()), "".join("".join(t.split()) for t in texts)
        kinds = [sum(map(str.isupper, text)), sum(map(str.isdigit, text)), sum(not c.isalnum() for c in text)]
        return kinds + [len(text) - sum(kinds)], [words[w] for w in bins] + [sum(n for w, n in words.items() if w not in bins)]

    languages_of = [histograms([t for _, t, l in rows if l == lang]) for lang in top]
    for i, text, _ in rows:
        own = histograms([text])
        nearest = min(([shannon_distance(a, b) for a, b in zip(own, other)] for other in languages_of), key=lambda d: d[0] ** 2 + d[1] ** 2)
        assert (got[i].class_distance, got[i].word_distance) == pytest.approx(nearest, abs=1e-6)
    assert quality.judge_quality(documents(spark, [])).count() == 0


def test_url_rules_match_by_host_and_path(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("example.com", "/en/ab", "allow"), ("net", "", "block")]
    urls = ["http://EXAMPLE.com/en/x?q", "https://a.example.com/en/abc", "http://badexample.com/en/", "http://x.net", "http://x.org/", "nothing", None, "http://example.com", "ftp://u.net?x/y"]
    pages = spark.createDataFrame([(i, u, "r", "v") for i, u in enumerate([*urls, urls[0]])], "page_id int, url string, rule string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()}
    assert got == {0: ("example.com/en/", "block"), 1: ("example.com/en/ab", "allow"), 2: ("com/", "allow"), 3: ("net", "block"), 4: (None, "allow"),
                   5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: ("net", "block"), 9: ("example.com/en/", "block")}


def test_page_text_without_the_site_template(spark):
    def page(i, body):
        return (i, f"http://site.example.com/{i}", f'<html><head><title>t</title><style>p{{}}</style></head><body><div><p>Same box</p></div>{body}<div class="comments"><p>me too</p></div></body>', "x")

    rows = [page(i, f"<div><h1>Title {i}</h1><p>Text&nbsp;of\n {i} &amp; more<br>line</p></div>") for i in range(8)]
    rows += [(20, None, None, "x"), (21, "http://other.example.com/", "<nav>menu</nav><article><p>A <b>b<br><p>c</p><form>f</form></article><footer>&copy;</footer>", "x"), (22, "", "plain < text", "x")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()}
    assert all(got[i] == f"Title {i}\n\nText of {i} & more line" for i in range(8))
    assert got[20] == "" and got[21] == "A b\n\nc" and got[22] == "plain < text"


@pytest.mark.parametrize("html,text", [
    ('<div class="content has-sidebar"><article class="post comments-open"><p>A</p></article></div>', "A"),
    ('<article><header class="entry-header"><h1>T</h1></header><h2 id="how-to-share-files">H</h2><h2 id="search">S</h2><p>A</p></article>', "T\n\nH\n\nS\n\nA"),
    ('<div class="sidebar"><main><p>A</p></main></div><div class="menu">M</div>', "A"),
    ('<div class="widget"><article><p>A</p></article></div>', "A"),
    ('<article><p>A</p></article><div id="comments"><article class="comment"><p>C</p></article></div><div class="sidebar"><article>S</article></div>', "A"),
    ('<div>A <span class="share">S</span>b</div><div role="navigation">N</div>', "A b"),
    ('<p>Open the <span class="menu">File</span> menu and <b class="search">search</b> it</p>', "Open the File menu and search it"),
])
def test_names_of_page_parts_drop_no_article(html, text):
    assert page_text.read_page(html)[0] == text


@pytest.mark.parametrize("html,text", [
    ("<article><p>First part</p></article><article><p>Second</p></article><footer>F</footer>", "First part\n\nSecond"),
    ("<main><p>Before</p><article><p>Article</p></article><p>After</p></main>", "Before\n\nArticle\n\nAfter"),
    ("<p>Lead</p><article><p>Article</p></article>", "Lead\n\nArticle"),
])
def test_all_parts_of_a_page_are_joined_in_order(html, text):
    assert page_text.read_page(html)[0] == text


def test_template_of_one_section_of_a_large_site(spark):
    notice = "<div><p>Readers of this section can order the printed edition at the desk.</p></div>"
    rows = [(i, f"http://large.example.com/{i}", f"{notice if i < 10 else ''}<div><p>Title {i}</p><p>Yes.</p><p>Text of page {i}</p></div>") for i in range(100)]
    rows += [(200 + i, f"http://large.example.com/copy/{i}", f"<p>Link {i}</p><div><p>One article</p><p>at several addresses</p></div>") for i in range(9)]
    rows += [(300 + i, f"http://large.example.com/yes/{i}", f"<article><p>Question {i}</p><div>Yes.</div></article>") for i in range(9)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(got[i].split("\n\n")[0] == f"Title {i}" and got[i].endswith(f"Text of page {i}") for i in range(100))
    assert all(got[200 + i] == f"Link {i}\n\nOne article\n\nat several addresses" for i in range(9))
    assert all(got[300 + i] == f"Question {i}\n\nYes." for i in range(9))


def test_recurring_elements_equal_a_count_of_articles(spark):
    advert = '<div class="ad"><p>Advert {}</p></div>'
    rows = [(f"h{i % 2}", i, f"<div><p>Article number {i // 4}</p></div>{advert.format(i % 3)}<section>Order the printed edition of this paper at our desk today, or by letter.</section>") for i in range(48)]
    pages = spark.createDataFrame(rows, "host string, page bigint, html string")
    articles = {}
    for host, _, html in rows:
        _, elements, article = page_text.read_page(html)
        for element in elements:
            articles.setdefault((host, element), set()).add(article)
    expected = {(host, page): {e for e in page_text.read_page(html)[1] if len(articles[host, e]) >= 5} for host, page, html in rows}
    assert {(r.host, r.page): set(r.template) for r in page_text.page_templates(pages).collect()} == {k: v for k, v in expected.items() if v}
    assert all(len(v) == 2 for v in expected.values())  # the advert, though its class names it, and the notice
    assert page_text.extract_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_deeply_nested_page_keeps_its_text():
    assert page_text.read_page("<div>a " * 3000 + "word " * 150_000 + "</div>" * 3000)[0].count("word") == 150_000


def test_pipeline_stages_return_documents_until_the_last(spark):
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(i, prose(i // 2, 60), "en" if i % 3 else None, "s" if i % 2 else None, 5) for i in range(40)] + [(90, None, "en", "s", 0), (91, "", None, "s", 0)]
    for table in (rows, []):
        docs = spark.createDataFrame(table, columns)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0) == bool(table)

"""Lexical search and licence scan against plain versions, on small invented rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from gridcast.llm import lexical_search, license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def terms(text):
    return WORD.findall(lower(text))


def ranking(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            n = c.total()
            m = 75 + (25 * n * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10 ** 9 * c[t]) // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def searched(spark, docs, items, k=20):
    d = spark.createDataFrame([(*r, 1, "clash") for r in docs], "doc_id long, text string, score int, item_id string")
    q = spark.createDataFrame([(*r, 7) for r in items], "item_id int, text string, rank int")
    return sorted(map(tuple, lexical_search.search(d, q, k).collect()), key=str)


def invented(seed, n):
    rng = random.Random(seed)
    words = ["Foo", "bar-baz", "ñandú", "the", "THE", "a1", "x_y", " ", "Ünder", "日本", "end.", "k"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(n)]
    return texts + [None, "", " \n", "the " * 3000, texts[0], texts[0], texts[0]]


def test_search_matches_a_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TILE_ITEMS", 3)
    monkeypatch.setattr(lexical_search, "TILE_CELLS", 20)
    docs = list(enumerate(invented(1, 60)))
    docs += [(3, docs[5][1]), (None, docs[5][1])]
    items = list(enumerate(invented(2, 8) + ["nowhere found"]))
    for k in (1, 4, 20):
        assert searched(spark, docs, items, k) == ranking(docs, items, k)


def test_search_with_nothing_to_find(spark):
    assert searched(spark, [], [(1, "a")]) == []
    assert searched(spark, [(1, "a")], []) == []
    assert searched(spark, [(1, None)], [(1, "a"), (2, None)]) == []


def test_items_in_several_portions(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PORTION_CHARS", 60)
    docs, items = list(enumerate(invented(3, 20))), list(enumerate(invented(4, 6)[:7]))
    assert searched(spark, docs, items, 5) == ranking(docs, items, 5)


def test_sums_stay_exact_when_slices_are_needed(monkeypatch):
    rng = np.random.default_rng(0)
    vocabulary = np.arange(50, dtype=np.uint64)
    items = [rng.integers(0, 50, 400).astype(np.uint64)]
    weights = rng.integers(1, 27_000, 50)
    monkeypatch.setattr(lexical_search, "EXACT", 2 ** 38)
    tile, = lexical_search.make_tiles(items, vocabulary, weights)
    assert len(tile.slices) > 1
    values = rng.integers(0, 10 ** 6, 50)
    got = lexical_search._scores(tile, np.zeros(50, np.int64), np.arange(50), values, 1)
    assert got[0, 0] == sum(int(weights[t]) * int(values[t]) for t in items[0].astype(int))


def plain_scan(text):
    words = terms(text)
    places = [(i, label) for i in range(len(words)) for p, label in license_scan.PHRASES.items() if words[i:i + len(p.split())] == p.split()]
    labels, score = set(), 0.0
    for block in re.split(r"\n[^\n\S]*\n", text or ""):
        own = terms(block)
        pairs = set(zip(own, own[1:]))
        shares = defaultdict(float)
        for label, texts in license_scan.TEMPLATES.items():
            for t in texts:
                wanted = set(zip(terms(t), terms(t)[1:]))
                share = len(wanted & pairs) / len(wanted)
                if share >= 0.75:
                    shares[label] = max(share, shares[label])
        best = max(shares.values(), default=0)
        labels |= {x for x, s in shares.items() if s == best}
        score = max(score, best)
    starts = [i for i, _ in places]
    base = {x for _, x in places}
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), sorted(base), sorted(base | labels), 1.0 if base else score)


def test_scan_matches_a_plain_comparison(spark):
    rng = random.Random(7)
    notices = [t for texts in license_scan.TEMPLATES.values() for t in texts]
    texts = [None, "", "license", "MIT\nLicense", "the mit  license, MIT-LICENSE", "mit", "Released under the\n \nMIT License."]
    for notice in notices * 8:
        own = notice.split(" ")
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            own[rng.randrange(len(own))] = rng.choice(["other", "license", "mit", "\n\n", "\n"])
        texts.append(rng.choice(["", "intro ñ\n", "mit\n\n"]) + rng.choice([" ", "\n"]).join(own) + rng.choice(["", " end", "\n\nMIT license", "\n" + rng.choice(notices)]))
    texts.append("word " * 50_000 + notices[0])
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    found = license_scan.scan(docs).drop("notices")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((i // 2, *plain_scan(t)) for i, t in enumerate(texts)), key=str)


def test_scan_tells_where_a_notice_stands(spark):
    docs = spark.createDataFrame([(1, "One two\n\nThis is licensed under CC BY-NC 4.0.\n\nend")], "doc_id long, text string")
    notice, = license_scan.scan(docs).first()["notices"]
    assert notice.asDict() == {"label": "cc-by-nc", "first_word": 2, "end_word": 11, "score": 1.0}
    assert license_scan.scan(docs.limit(0)).collect() == []

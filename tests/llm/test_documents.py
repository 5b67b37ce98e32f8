"""Document operators against plain Python versions, on small rows with odd cases."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridcast.llm import exact_dedup, jaccard_join, line_dedup, source_mix, substring_dedup

SCHEMA = "doc_id long, text string, source string, component_id string, keep_id int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def least_reachable(ids, links):
    label = {i: i for i in ids}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for a, b in links:
        a, b = root(a), root(b)
        label[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, repeated lines, and null,
    empty, blank, very short and very long ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(45))
    texts = [None, "", " \n\t", "one", "One", "two words", "a b c d e", "A  b c\td e", "x " * 60, "word" * 20_000]
    for _ in range(25):
        own = [word() for _ in range(rng.randint(10, 150))]
        texts.append("\n".join(" ".join(own[k:k + 12]) for k in range(0, len(own), 12)))
        if rng.random() < 0.5:
            edited = own[:]
            for _ in range(rng.randint(0, 6)):
                edited[rng.randrange(len(own))] = word()
            texts.append(" ".join(edited))
        if rng.random() < 0.4:
            texts.append(" ".join(own[:9]) + " " + passage + "\n" + word())
        if rng.random() < 0.3:
            texts.append(" ".join(own) + "  ")
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, t, rng.choice(["a", "b", "c", "ä", None]), "clash", 1) for i, t in zip(order, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_exact_duplicates(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    found = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found) and len(found) == len(rows)


def test_texts_with_equal_digests_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "c"), (None, "c")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(docs, digest=lambda t: exact_dedup.F.substring(exact_dedup.sha256(t), 1, 0))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found.collect()} == {1: (1, 2), 2: (1, 2), 3: (3, 2), None: (3, 2)}


@pytest.fixture
def loads(spark, tmp_path):
    """Two tables of made-up documents as Parquet files, the second with copies of texts in the first."""
    tables = [[(1, "a b"), (2, "c"), (3, "only here"), (None, None)], [(11, "ab"), (12, " c  "), (13, "new"), (14, "n e w"), (15, "")]]
    for k, rows in enumerate(tables):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / f"load {k}"))
    return [spark.read.parquet(str(tmp_path / f"load {k}")) for k in (0, 1)]


def test_later_loads_meet_earlier_documents(loads, tmp_path):
    def decisions(k):
        found = exact_dedup.exact_duplicates(loads[k], store=str(tmp_path / "store"), load=f"load-{k}").collect()
        return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found}

    assert decisions(0) == {1: (1, 1, True), 2: (2, 1, True), 3: (3, 1, True), None: (None, 1, True)}
    second = {11: (1, 2, False), 12: (12, 2, True), 13: (14, 2, False), 14: (14, 2, True), 15: (15, 2, True)}
    assert decisions(1) == second
    assert decisions(1) == second, "a repeated load changes nothing"


def test_texts_of_earlier_loads_are_fetched_and_compared(loads, tmp_path):
    def one_key(text):
        return exact_dedup.F.substring(exact_dedup.sha256(text), 1, 0)

    first = loads[0].where("doc_id = 1")
    exact_dedup.exact_duplicates(first, digest=one_key, store=str(tmp_path / "store")).collect()
    found = exact_dedup.exact_duplicates(loads[1], digest=one_key, store=str(tmp_path / "store")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {11: (1, 2), 12: (12, 1), 13: (14, 2), 14: (14, 2), 15: (15, 1)}


def test_similar_groups(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = least_reachable(sets, links)
    found = jaccard_join.similar_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert links


def test_shared_sequences_of_a_very_long_text_are_counted():
    hashes, n = np.arange(70_000, dtype=np.uint32), 70_000
    posted = pa.table({"chunk": [1, 2], "hashes": [hashes.tobytes()] * 2, "rows": [np.zeros(n, np.uint16).tobytes()] * 2})
    counted = jaccard_join._count_shared((pa.scalar(0),), posted).slice(0, 1)
    about = pa.table({"chunk": [1], "hashes": [np.array([n, n]).tobytes()], "rows": [np.array([7]).tobytes() + b"\1"]})
    found = jaccard_join._sum_shared(75)(pa.concat_tables([counted, about]))
    assert found.to_pylist() == [{"doc_id": 7, "n_shingles": n, "candidate": True}]


def test_sets_of_different_batches_are_not_grouped(spark):
    sets = spark.range(3000).selectExpr("id", "cast('8 bytes.' as binary) as hashes").coalesce(1)
    posted = sets.mapInArrow(jaccard_join._post_sets(4), "bucket long, chunk long, hashes binary, about binary")
    carried = [len(r.hashes) for r in posted.where("bucket < 0").collect()]
    assert len(carried) > 1 and posted.where("bucket < 0").select("bucket").distinct().count() == len(carried)


def test_repeated_passages(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        w = words(text)
        gone = set()
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                gone |= set(range(k, k + 20))
            seen.add(tuple(w[k:k + 20]))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = substring_dedup.kept_digests(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == want
    assert any(v[1] for v in want.values())


def test_mix_reaches_targets(docs, rows):
    mixed, pieces = source_mix.mix_sources(docs)
    found = mixed.collect()
    assert {r.doc_id: r["size"] for r in found} == {r[0]: len(words(r[1])) for r in rows}
    total, taken, target = sum(r["size"] for r in found), Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 0.02 * total for s in target)
    assert pieces.agg({"words": "sum"}).first()[0] == sum(taken.values())


def test_mix_takes_from_every_source_however_many(spark):
    docs = spark.createDataFrame([(i, "word " * 60, f"source {i}") for i in range(300)], "doc_id long, text string, source string")
    found = source_mix.mix_sources(docs, bits=6)[0].collect()
    assert all(abs(r.taken - r.target) <= 5 for r in found)
    assert abs(sum(r.taken for r in found) - 300 * 60) <= 20


def test_repeated_lines(spark):
    block = "a line that is long enough to matter\nand the one that follows it"
    docs = spark.createDataFrame([(1, f"first\n{block}\nend"), (2, f"other\n{block}\nrest"), (3, "first"), (4, None), (5, "")],
                                 "doc_id long, text string")
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {1: (4, 0, f"first\n{block}\nend"), 2: (4, 2, "other\nrest"), 3: (1, 0, "first"), 4: (0, 0, None), 5: (0, 0, "")}


def test_repeated_lines_equal_plain_comparison(spark):
    """Against all common runs of lines, found by comparing every two documents."""
    rng = random.Random(8)
    lines = ["", "", "x", "short", "a line of twenty chars", "another of twenty char", "one line that has enough characters by itself", "b" * 41]
    long = ["first paragraph, which is long enough alone", "second paragraph, which is long enough alone"]
    texts = [long, long[::-1], long[::-1]] + [[rng.choice(lines) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    expected = {}
    for i, later in enumerate(texts):
        gone = set()
        for earlier in texts[:i]:
            for a in range(len(later)):
                for b in range(len(earlier)):
                    n = 0
                    while a + n < len(later) and b + n < len(earlier) and later[a + n] == earlier[b + n]:
                        n += 1
                    if sum(map(len, later[a:a + n])) >= 40:
                        gone.update(range(a, a + n))
        expected[i] = (len(gone), "\n".join(x for k, x in enumerate(later) if k not in gone))
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: (r.n_removed, r.text) for r in line_dedup.without_repeated_lines(docs).collect()} == expected


def test_passage_that_stands_twice_beside_a_common_line(spark):
    title, passage = "a title that both documents have in common", "the first line of a passage\nand the second line of it"
    docs = spark.createDataFrame([(1, f"{title}\n\nown\n{passage}"), (2, f"{title}\n{passage}\n\nother\n{passage}")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {1: f"{title}\n\nown\n{passage}", 2: "\nother"}


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, jaccard_join.similar_groups, substring_dedup.kept_digests,
                                      line_dedup.without_repeated_lines, lambda d: source_mix.mix_sources(d)[0]])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_windows_with_colliding_word_hashes_are_told_apart(spark):
    """The words 'nr186483' and 'nr248533' agree in the upper half of their hashes; these made-up documents differ in them alone."""
    same = " ".join(f"w{k}" for k in range(19))
    hashes = next(substring_dedup.WordHasher().of(pa.array(["nr186483 nr248533"]))).hashes >> np.uint64(32)
    assert hashes[0] == hashes[1]
    docs = spark.createDataFrame([(k, f"{same} {word}") for k, word in enumerate(["nr186483", "nr248533", "nr248533"])], "doc_id long, text string")
    found = substring_dedup.kept_digests(docs.repartition(3)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 0, 1: 0, 2: 20}

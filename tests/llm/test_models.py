"""Scorers, taggers, vectors and tokens. All texts and personal data are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest

from gridcast.llm import byte_bpe, personal_data, quality, toxicity, vector_dedup


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 20))
    vectors = [(base[k % 12] + rng.normal(size=20) * rng.choice([0.0, 0.05, 0.3])).tolist() for k in range(150)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 20, 1), (202, vectors[0], None), (203, [float("nan")] * 20, 0), (204, [1.0, None], 0), (205, [], 0)]
    found = {r.vec_id: r for r in vector_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (np.arange(150)[:, None] % 2 == np.arange(150) % 2)
    assert [found[k].n_links for k in range(150)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[k].component_id == found[int(np.flatnonzero(linked[k])[0])].component_id <= k for k in range(150))
    assert all((found[k].n_links, found[k].component_id) == (0, k) for k in range(200, 206))


def test_toxicity_learns_an_interaction(spark):
    rng = random.Random(3)
    filler = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(300)]
    rows = []
    for k in range(1500):
        marks = [w for w in ("insulting", "groupname") if rng.random() < 0.5]
        rows.append((k, " ".join(rng.sample(filler, 15) + marks), int(len(marks) == 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.learn_from_tables(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scored = toxicity.score(docs, machine).join(docs, "doc_id").where(toxicity.held_out(toxicity.F.col("doc_id"))).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95
    odd = spark.createDataFrame([(1, None, "x"), (None, "", "y")], "doc_id long, text string, score string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score(odd, machine).collect())
    assert toxicity.keep_clean(odd, machine).collect() == odd.collect()


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    machine = toxicity.learn_from_tables(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, machine).first().score < 0.5


KIND_PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                 r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def test_patterns_equal_plain_regular_expressions():
    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in text.split("."))
                or kind == 2 and 12 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15)

    rng = random.Random(2)
    parts = ["1", "22", "255", "4111111111111111", " ", "-", ".", "+", "(", ")", "@", "a", "b.c", "é", "\n", "4"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(KIND_PATTERNS) for m in re.finditer(p, text) if holds(k, m[0]))
        assert personal_data.patterns(text) == want


def test_tagger_adds_other_spellings(spark):
    text = "please call (555) 777-1212 today or in 1999"
    rows = [(1, text), (2, None), (3, ""), (4, "a@b.example and " + "9" * 50_000)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in found[1].added] == [("phone", "(555) 777-1212")]
    assert [(s.kind, s.start, s.end) for s in found[4].base] == [("email", 0, 11)]
    assert not any(found[k].base or found[k].added for k in (2, 3))


def test_tagger_finds_spelled_out_addresses():
    """All names and hosts are made up."""
    tagger = personal_data.train()

    def added(text):
        return [text[a:b] for a, kind, b in personal_data.tagged([text], [personal_data.patterns(text)], tagger)[0] if kind == 0]

    assert added("please write to peter at garden dot org or not") == ["peter at garden dot org"]
    assert added("reach bob (at) site (dot) net.") == ["bob (at) site (dot) net"]
    assert added("Lisa at verein dot de, or peter dot pan at sky dot com") == ["Lisa at verein dot de", "peter dot pan at sky dot com"]
    for text in ("look at the dot in the corner", "we met at the dot factory", "the dot product of two vectors", "dot dot dot", "a dot"):
        assert added(text) == []


def test_marked_words_come_once_and_in_order():
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choice(["dot", "at", "a", "7", " ", " ", " ", "\n", "(dot)", "@", "é"]) for _ in range(rng.randint(0, 25)))
        words = list(personal_data.marked_words(text))
        assert all(a[1] <= b[0] for a, b in zip(words, words[1:]))
        whole = [m.span() for m in re.finditer(r"[^\x20\x09-\x0d]+", text)]
        assert set(words) <= set(whole)
        assert {w for w in whole if re.search(r"[0-9@]|^\(?dot\)?$", text[slice(*w)])} <= set(words)


def test_quality_separates_noise(spark):
    rng = random.Random(8)
    common = ["the", "and", "of", "river", "house", "light", "was", "old", "walked", "slowly"]
    rows = []
    for k in range(600):
        text = " ".join(rng.choice(common) + rng.choice("abcdefghij") * rng.randint(0, 3) for _ in range(60)) + "."
        rows.append((k, text if k % 5 else " ".join(w.upper() + "!!##" for w in text.split())))
    found = {r.doc_id: r for r in quality.quality_scores(spark.createDataFrame([*rows, (900, None), (901, " ")], "doc_id long, text string")).collect()}
    assert np.mean([found[k].kept == bool(k % 5) for k in range(600)]) > 0.97
    assert found[900].score == found[901].score == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_chunked_encoding_equals_whole_text(spark):
    ranks = byte_bpe.read_ranks()
    whole, rng = byte_bpe.encoding(ranks), random.Random(1)
    parts = ["a", "b", " ", "  ", "'ll", "'", "re", "1", "22", "!", "\n", "é", "x" * 9, "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 200))) for _ in range(500)]
    for text in texts:
        cut = list(byte_bpe.pieces(text, chunk=20, overlap=3))
        assert "".join(cut) == text
        assert [t for piece in cut for t in whole.encode_ordinary(piece)] == whole.encode_ordinary(text)
    docs = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    decoded = {r.doc_id: bytes(r.text).decode() for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    assert decoded == {**dict(enumerate(texts)), 900: ""}


def test_vectors_of_extreme_length(spark):
    """Cosines do not depend on the vectors' lengths, tiny and huge ones included."""
    close, apart = [1.0, 0.1], [1.0, 0.35]  # cosines with [1, 0]: 0.995 and 0.944
    rows = [(10 * k + i, [x * size for x in v], str(k)) for k, size in enumerate([1e-170, 1e-310, 1.0, 1e170, 1e308])
            for i, v in enumerate([[1.0, 0.0], close, [-x for x in apart], [0.0, 1.0]])]
    found = vector_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert {r.vec_id: r.n_links for r in found} == {i: int(i % 10 < 2) for i, *_ in rows}


def test_encoded_texts_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BATCH_TOKENS", 10)
    ranks = byte_bpe.read_ranks()
    texts = [None, "", "one", "Two words, ñandú! " * 9, "", "x" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    own = byte_bpe.encoding(ranks)
    assert {r.doc_id: r.ids for r in byte_bpe.encode(docs, ranks).collect()} == {i: own.encode_ordinary(t or "") for i, t in enumerate(texts)}

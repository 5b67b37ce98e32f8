"""Models and shares against brute force, and the jobs on whole folders. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
from fractions import Fraction

import numpy as np
import pytest

import corpus_pipeline
from gridcast.llm import byte_bpe, personal_data, queries, source_mix, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_machine_adds_up_all_pairs():
    rng = np.random.default_rng(1)
    machine = toxicity.Machine(np.arange(6, dtype=np.uint64), 0.3, rng.normal(size=6), rng.normal(size=(6, 4)))
    for present in itertools.product([0.0, 1.0], repeat=6):
        terms = [k for k, x in enumerate(present) if x]
        pairs = sum(machine.vectors[a] @ machine.vectors[b] for a, b in itertools.combinations(terms, 2))
        assert machine.logits(np.array([present]))[0] == pytest.approx(0.3 + machine.weights[terms].sum() + pairs)


def test_best_tags_of_all_sequences():
    rng = np.random.default_rng(2)
    n = len(personal_data.TAGS)
    names = {f"f{k}": k for k in range(5)}
    tagger = personal_data.Tagger(names, rng.normal(size=(5, n)), rng.normal(size=(n + 1, n)))
    runs = [[[f"f{rng.integers(7)}", f"f{rng.integers(5)}"] for _ in range(length)] for length in (1, 4, 2, 3, 1, 3)]
    for run, tags in zip(runs, tagger.decode(runs)):
        emit = [sum((tagger.emit[names[f]] for f in word if f in names), np.zeros(n)) for word in run]

        def worth(path):
            return tagger.move[-1, path[0]] + sum(e[t] for e, t in zip(emit, path)) + sum(tagger.move[a, b] for a, b in zip(path, path[1:]))
        assert tuple(tags) == max(itertools.product(range(n), repeat=len(run)), key=worth)


def plain_targets(sizes):
    """All words by weight; what exceeds a limit is shared anew until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left, open_weight = total - sum(3 * sizes[s] for s in full), sum(weight[s] for s in order if s not in full)
        share = {s: Fraction(left * weight[s], open_weight) for s in order if s not in full}
        above = {s for s in share if share[s] > 3 * sizes[s]}
        if not above:
            return {s: float(share.get(s, 3 * sizes[s])) for s in order}
        full |= above


def test_targets_equal_sharing_step_by_step(spark):
    rng = random.Random(6)
    for names in (["a"], ["b", None], ["é", "z", "Z", "", None, "aa", "ab", "b", "c", "d"]):
        sizes = {s: rng.choice([0, 1, 7, 100, 5000, 90_000]) + (s == names[0]) for s in names}
        rows = [(s, part) for s, size in sizes.items() for part in (size // 3, size - size // 3)]
        found = source_mix.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()
        assert {r.source: r.target for r in found} == pytest.approx(plain_targets(sizes))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents and labels; the texts with 'vile' are marked as toxic."""
    rng = random.Random(9)
    filler = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(200)]
    texts = [" ".join(rng.sample(filler, 20) + ["vile"] * (k % 4 == 0)) for k in range(1600)]
    texts += [texts[1], texts[2] + " end", None, "", "mail a.b@c.example, from 10.0.0.1 or (555) 777-1212", "é 4111 1111 1111 1111 and +44 20 7946 0018"]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(1500)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, texts


def test_personal_data_job(spark, folder):
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder[0]).collect()}
    assert len(found) == len(folder[1])
    mail, card = found[1604], found[1605]
    assert (mail.n_email, mail.n_ip, mail.n_card, mail.n_phone) == (1, 1, 0, 0)
    assert mail.base_sha256 == hashlib.sha256(b"email:5:18,ip:25:33").hexdigest()
    assert mail.spans == "email:5:18,ip:25:33,phone:37:51"
    assert card.base_sha256 == hashlib.sha256(b"card:2:21,phone:26:42").hexdigest()
    assert found[1602].base_sha256 == found[1603].base_sha256 == hashlib.sha256(b"").hexdigest() and found[1602].spans == ""


def test_toxicity_job(spark, folder):
    found = queries.toxicity_scores(spark, folder[0]).toPandas()
    assert len(found) == len(folder[1]) and found["held_out"].mean() == pytest.approx(0.2, abs=0.06)
    assert (found["predicted"] == (found["score"] >= 0.5)).all()
    toxic = found["doc_id"].map(lambda k: "vile" in (folder[1][k] or ""))
    assert ((found["predicted"] == 1) == toxic)[found["held_out"]].mean() > 0.95


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_digests_and_whole_pipeline(spark, folder):
    path, texts = folder
    own = byte_bpe.encoding(byte_bpe.read_ranks())
    for r in queries.token_digests(spark, path).collect():
        ids = own.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    kept = {own.decode(r.ids) for r in corpus_pipeline.run(spark, path).select("ids").collect()}
    toxic = {texts[r.doc_id] for r in queries.toxicity_scores(spark, path).where("predicted = 1").collect()}
    assert kept and toxic and kept <= {t for t in texts if t} - toxic - {texts[2] + " end"}


def test_jobs_on_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS), ("labels", "doc_id long, quality int, toxic int"),
                         ("embeddings", "vec_id long, embedding array<double>, label int")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (queries.toxicity_scores, queries.personal_data_spans, queries.quality_scores, queries.similar_vectors, queries.repeated_passages):
        assert job(spark, str(tmp_path)).count() == 0

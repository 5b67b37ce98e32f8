"""The Merkle manifest against a plain construction of the same trees."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from gridcast.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests, and the siblings of each on the way up."""
    siblings, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = at // 3 * 3
            siblings[i] += [nodes[k] for k in range(run, min(run + 3, len(nodes))) if k != at]
        nodes = [h(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        where = [at // 3 for at in where]
    return nodes[0], siblings


def expected(rows):
    groups = defaultdict(list)
    for source, i, digest in rows:
        groups[source].append((i is not None, i, digest))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subs = {s: tree([d for *_, d in sorted(groups[s])]) for s in order}
    root, above = tree([subs[s][0] for s in order])
    out = []
    for s, upper in zip(order, above):
        for (_, i, digest), own in zip(sorted(groups[s]), subs[s][1]):
            out.append((i, digest, subs[s][0], root, h(*own, *upper), root))
    return sorted(out, key=str)


def found(spark, rows):
    df = spark.createDataFrame([(*r, "clash", 0) for r in rows], "source string, doc_id long, leaf string, tree string, position int")
    m = merkle.manifest(df, carry=["position"])
    m = m.select("doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")), merkle.fold(F.col("leaf"), F.col("path")))
    return sorted(map(tuple, m.collect()), key=str)


def test_roots_and_paths_of_trees_of_many_sizes(spark):
    rng = random.Random(3)
    sizes = {"": 1, "a": 2, "b": 3, "ä": 4, "Z": 10, None: 28, "two blocks": 3 ** merkle.LEVELS + 1, "large": 3 ** merkle.LEVELS * 3 + 5}
    rows = [(s, i, h(str(s), str(i))) for s, n in sizes.items() for i in rng.sample(range(10 ** 6), n)]
    rng.shuffle(rows)
    assert found(spark, rows) == expected(rows)


def test_equal_ids_null_ids_and_a_single_row(spark):
    rows = [("a", 5, h("x")), ("a", 5, h("y")), ("a", 5, h("y")), ("a", None, h("z")), ("a", 7, h("w"))]
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows[:1]) == [(5, h("x"), h("x"), h("x"), h(""), h("x"))]
    assert found(spark, []) == []


def test_rounds_above_the_first_block(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 1)
    rows = [(s, i, h(s, str(i))) for s, n in {"a": 30, "b": 1, "c": 9, "d": 82}.items() for i in range(n)]
    assert found(spark, rows) == expected(rows)


def test_row_digest_tells_values_and_nulls_apart(spark):
    df = spark.createDataFrame([(1, "é\n"), (None, None), (12, "")], "doc_id long, text string")
    got = [r[0] for r in df.select(merkle.row_digest([F.col("doc_id"), F.col("text")])).collect()]
    assert got == [h("1:1", "3:é\n"), h("-", "-"), h("2:12", "0:")]


def test_a_changed_row_misses_the_root(spark):
    df = spark.createDataFrame([("s", i, h(str(i)), h(str(i) if i else "changed")) for i in range(5)], "source string, doc_id long, leaf string, now string")
    m = merkle.manifest(df, carry=["now"])
    same = m.select("doc_id", merkle.fold(F.col("now"), F.col("path")) == F.col("root")).collect()
    assert {r[0] for r in same if not r[1]} == {0}

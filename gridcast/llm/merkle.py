"""A Merkle manifest of a table: proof that a row belongs to a published root.

Rows are the leaves of one tree per source, in the order of their ids. On every
level up to ``ARITY`` consecutive nodes become one parent, the SHA-256 of their
hexadecimal digests joined; the source roots, ordered by source, form one more
tree. A row's ``path`` lists, from the leaf to the root, what stands to the left
and to the right of it in its run, so its root can be computed again from the row
and the path alone.

A tree is built in aligned blocks of ``ARITY ** LEVELS`` nodes. A block holds each
of its levels as one string of joined digests: parents are hashes of fixed-width
substrings, siblings the substrings beside a node. The roots of the blocks are the
leaves of the next round, so no task holds more than one block, however many rows a
source has. Only digests are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import prepare, run_folder, written

ARITY = 3
LEVELS = 6
WIDTH = 64  # characters of a digest
PATH = "array<struct<before:binary,after:binary>>"


def sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value, null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf.cast("binary"), lambda node, step: sha256(F.concat(step["before"], node, step["after"])).cast("binary")).cast("string")


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, in order; of nothing for a row without siblings."""
    return sha256(F.aggregate(path, F.lit("").cast("binary"), lambda sofar, step: F.concat(sofar, step["before"], step["after"])))


def _numbered(nodes: DataFrame, order: Sequence[str], run: str, name: str) -> DataFrame:
    """Adds ``position``, from 0 within each tree by ``order``, and ``depth``, the levels above the
    leaves of the tree. The rows are sorted in ranges, so a large tree is spread over many tasks;
    rows of a tree before a range are counted from the ranges' sizes."""
    by = ["tree", *order]
    ranged = nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    ranged = written(ranged, run, name).withColumn("range", F.shiftright("at", 33))
    sizes = ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    powers = F.array(*[F.lit(ARITY ** k).cast("long") for k in range(39)])
    depth = F.size(F.filter(powers, lambda p: p < F.col("total")))
    sizes = sizes.withColumns({"earlier": earlier, "total": F.sum("n").over(tree)}).select(
        "tree", "range", (F.col("earlier") - F.col("first")).alias("shift"), depth.alias("depth"))
    return ranged.join(sizes, ["tree", "range"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _piece(level: Column, start: Column, nodes: Column) -> Column:
    return F.substring(level, start * WIDTH + 1, nodes * WIDTH)


def _parents(level: Column) -> Column:
    """The level above: a digest of every run of ``ARITY`` nodes."""
    last = F.floor((F.octet_length(level) - 1) / (WIDTH * ARITY)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: sha256(_piece(level, i * ARITY, F.lit(ARITY)))), "").cast("binary")


def _blocks(nodes: DataFrame, extra: Sequence[str]) -> DataFrame:
    """One row per block of (tree, position, digest, depth): its nodes, its levels and its root."""
    width = ARITY ** LEVELS
    grouped = nodes.groupBy("tree", F.floor(F.col("position") / width).alias("block")).agg(
        F.max("depth").alias("depth"),
        F.sort_array(F.collect_list(F.struct(F.pmod("position", F.lit(width)).cast("int").alias("place"), "digest", *extra))).alias("nodes"))
    leaves = F.array_join(F.col("nodes.digest"), "").cast("binary")
    steps = F.slice(F.sequence(F.lit(0), F.lit(LEVELS)), 2, F.least("depth", F.lit(LEVELS)))
    levels = F.aggregate(steps, F.array(leaves), lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))))
    return grouped.withColumn("levels", levels).withColumn("digest", F.element_at("levels", -1).cast("string"))


def _steps(levels: Column, place: Column) -> Column:
    """The siblings of a block's leaf on each level below the block's root."""
    def step(level, k):
        at = F.floor(place / F.element_at(F.array(*[F.lit(ARITY ** j) for j in range(LEVELS)]), k + 1)).cast("int")
        within = F.pmod(at, F.lit(ARITY))
        return F.struct(_piece(level, at - within, within).alias("before"),
                        _piece(level, at + 1, ARITY - 1 - within).alias("after"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _grow(nodes: DataFrame, extra: Sequence[str], run: str, name: str) -> list[DataFrame]:
    """The blocks of all trees, round by round: the blocks' roots are the nodes of the next round."""
    rounds = []
    while True:
        blocks = written(_blocks(nodes, [] if rounds else extra), run, f"{name}-{len(rounds)}")
        rounds.append(blocks)
        nodes = blocks.where(F.col("depth") > LEVELS).select(
            "tree", F.col("block").alias("position"), "digest", (F.col("depth") - LEVELS).alias("depth"))
        if nodes.isEmpty():
            return rounds


def _tree_roots(rounds: list[DataFrame]) -> DataFrame:
    """The last block of every tree: (round, tree, block, digest)."""
    return reduce(DataFrame.unionAll, [blocks.where(F.col("depth") <= LEVELS).select(F.lit(k).alias("round"), "tree", "block", "digest")
                                       for k, blocks in enumerate(rounds)])


def _descend(rounds: list[DataFrame], extra: Sequence[str], tops: DataFrame) -> DataFrame:
    """(digest, extra, subroot, root, path) of every node of the first round.

    ``tops`` has (round, tree, block, subroot, root, path) of every tree's last block.
    """
    for k in reversed(range(len(rounds))):
        heads = tops.where(F.col("round") == k).drop("round").withColumnRenamed("path", "upper")
        blocks = rounds[k].drop("digest").join(heads, ["tree", "block"])
        # The siblings are cut out before the nodes become rows, so that no row carries the whole block.
        located = F.transform("nodes", lambda n: F.struct(n.alias("node"), _steps(F.col("levels"), n["place"]).alias("own")))
        node = F.col("at.node")
        nodes = blocks.select("tree", "block", "subroot", "root", "upper", F.explode(located).alias("at")).select(
            "tree", (F.col("block") * ARITY ** LEVELS + node["place"]).alias("block"), node["digest"].alias("digest"),
            *[node[c].alias(c) for c in ([] if k else extra)], "subroot", "root", F.concat("at.own", "upper").alias("path"))
        tops = tops.unionByName(nodes.drop("digest").withColumn("round", F.lit(k - 1))) if k else nodes
    return tops


def manifest(rows: DataFrame, tree_col: str = "source", id_col: str = "doc_id", digest_col: str = "leaf", carry: Sequence[str] = ()) -> DataFrame:
    """Roots and paths of all rows: ``id_col``, ``digest_col``, the columns ``carry``, ``subroot`` (of the
    row's source), ``root`` and ``path``.

    ``rows`` has a hexadecimal SHA-256 in ``digest_col``, for example from ``row_digest``. Rows without a
    source form a tree of their own, ahead of all others. Rows with equal ids stand in the order of their
    digests, rows without an id first. Columns that are not named are not read. An empty table gives no rows.
    """
    prepare(rows.sparkSession)
    run = run_folder(rows.sparkSession, "merkle")
    extra = ["id", *[f"carried_{k}" for k in range(len(carry))]]
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))  # puts null first
    leaves = written(rows.select(tree.alias("tree"), F.col(digest_col).alias("digest"),
                                 *[F.col(c).alias(name) for c, name in zip([id_col, *carry], extra)]), run, "leaves")
    rounds = _grow(_numbered(leaves, ["id", "digest"], run, "sorted"), extra, run, "blocks")
    subroots = _tree_roots(rounds)

    sources = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("round").alias("own_round"), "digest"), ["source"], run, "sources")
    above = _grow(sources, ["source", "own_round"], run, "source-blocks")
    top = _tree_roots(above).select("round", "tree", "block", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    tops = _descend(above, ["source", "own_round"], top)
    tops = written(tops.select(F.col("own_round").alias("round"), F.col("source").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "root", "path"), run, "tops")
    return _descend(rounds, extra, tops).select(
        F.col("id").alias(id_col), F.col("digest").alias(digest_col), *[F.col(name).alias(c) for c, name in zip(carry, extra[1:])], "subroot", "root", "path")

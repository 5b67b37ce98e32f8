"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import written

SALTS = 16  # tasks that share the neighbours of one node


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node reachable from each of the nodes 0 to n - 1 by links a-b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(before, label):
            break
    return label


def forest(ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with at most one link per node: (node, smallest node)."""
    nodes, where = np.unique(np.concatenate([ids_a, ids_b]), return_inverse=True)
    label = roots(where[: len(ids_a)], where[len(ids_a):], len(nodes))
    keep = label != np.arange(len(nodes))
    return nodes[keep], nodes[label[keep]]


def _shrink(batches):
    """Replace the links of each batch by a spanning forest."""
    for batch in batches:
        a, b = forest(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _upwards(both: DataFrame) -> DataFrame:
    """Hangs the greater neighbours of every node to its smallest one, or to the node itself.

    A root may be the neighbour of a large part of all nodes, so its neighbours are dealt to
    ``SALTS`` tasks; only nodes with greater neighbours are repeated for that.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.max("b").alias("most")).where("most > a")
    least = least.select("a", F.least("a", "m").alias("m"), salts.alias("salt"))
    dealt = both.where("b > a").withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int"))
    return dealt.join(least, ["a", "salt"]).select(F.col("b").alias("a"), F.col("m").alias("b"))


def connected_components(links: DataFrame, run: str, name: str = "components") -> DataFrame:
    """``(id, component_id)`` for every node that has a link, where component_id is
    the smallest reachable id.

    ``links`` has two columns of ids without nulls. Alternating star contraction:
    every neighbour of a node is hung to the node's smallest neighbour, first
    upwards, then downwards, until all nodes hang directly from their root.
    Each round aggregates before it shuffles and is written to ``run``, so no
    component meets in one task. No links give an empty table.
    """
    a, b = links.columns
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    edges = edges.mapInArrow(_shrink, "a long, b long")
    seen = None
    for turn in count():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = _upwards(both).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.a", "e.b")
        edges = written(down.where("a != b").distinct(), run, f"{name}-{turn}")
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))

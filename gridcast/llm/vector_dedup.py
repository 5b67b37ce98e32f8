"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random (three times: random signs, then a fast Hadamard
transform); its hash is the axis it then lies closest to. Close vectors share
that axis with high probability. Each table joins two such hashes, and a vector
also enters the buckets of its second-best axes, so a few tables find nearly all
close pairs. Every pair that shares a bucket is verified by its exact cosine.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.blocks import in_blocks
from gridcast.llm.components import connected_components, forest
from gridcast.llm.jaccard_join import split_by
from gridcast.llm.storage import prepare, run_folder, written
from gridcast.llm.words import STEP, mix

TABLES, PROBES, ROTATIONS, SEED = 4, 3, 3, 20240501
BLOCK_ROWS = 4096  # vectors of one bucket compared in one task
STRIPE = 512  # rows of the matrix of cosines held at once


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x


def closest_axes(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The closest and second-closest signed axis of each rotated row."""
    for s in signs:
        x = hadamard(x * s)
    axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
    return 2 * axes + (np.take_along_axis(x, axes, axis=1) < 0)


def bucket_codes(x: np.ndarray, tables: int) -> np.ndarray:
    """For each row the codes of its buckets: PROBES columns for each table."""
    width = max(2, 1 << (x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), width))
    padded[:, : x.shape[1]] = x / np.abs(x).max(axis=1, keepdims=True)
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, 2, ROTATIONS, width))
    codes = []
    for t in range(tables):
        one, two = (closest_axes(padded, signs[t, k]) for k in (0, 1))
        codes += [(t * 2 * width + a) * 2 * width + b for a, b in
                  ((one[:, 0], two[:, 0]), (one[:, 1], two[:, 0]), (one[:, 0], two[:, 1]))]
    return np.stack(codes, axis=1)


def _hash(tables: int):
    """Digest, packed vector and bucket codes; null for vectors that can't be compared."""
    def run(batches):
        for batch in batches:
            digests, packed, codes = ([None] * len(batch) for _ in range(3))
            by_length: dict[int, list[int]] = {}
            labels = batch.column(2).to_pylist()
            for k, (id_, vector, label) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), labels)):
                if id_ is not None and vector and label is not None and None not in vector:
                    x = np.array(vector, np.float64)
                    if np.isfinite(x).all() and x.any():
                        # By a power of two, which changes no cosine and keeps squares in range.
                        x = np.ldexp(x, -np.frexp(np.abs(x).max())[1])
                        packed[k] = (x + 0.0).tobytes()
                        digests[k] = hashlib.sha256(str(label).encode() + b":" + packed[k]).digest()
                        by_length.setdefault(len(x), []).append(k)
            for length, rows in by_length.items():
                found = bucket_codes(np.stack([np.frombuffer(packed[k]) for k in rows]), tables).astype(np.uint64)
                kinds = [int.from_bytes(hashlib.sha256(f"{length}:{labels[k]}".encode()).digest()[:8], "little") for k in rows]
                found = mix(found * STEP + np.array(kinds, np.uint64)[:, None]).view(np.int64)
                for k, row in zip(rows, found):
                    codes[k] = row.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(packed, pa.binary()),
                 pa.array(codes, pa.list_(pa.int64()))], names=["id", "digest", "vector", "codes"])
    return run


def _first_common(codes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows the least code that both have: the bucket where the pair counts."""
    first = np.full(len(a), np.iinfo(np.int64).max)
    for table in range(0, codes.shape[1], PROBES):
        for i in range(table, table + PROBES):
            for j in range(table, table + PROBES):
                same = codes[a, i] == codes[b, j]
                first[same] = np.minimum(first[same], codes[a[same], i])
    return first


def _verify(least: float):
    """Cosines of all pairs that share a bucket. Gives link counts (b is null), and links
    that connect the same vectors as all links do (n is 0)."""
    def run(table: pa.Table) -> pa.Table:
        ids, weights = table["id"].to_numpy(), table["weight"].to_numpy()
        groups, parts = table["group_id"].to_numpy(), table["part"].to_numpy()
        cross = table["part_a"][0].as_py() != table["part_b"][0].as_py()
        vectors, codes = table["vector"].to_pylist(), np.array(table["codes"].to_pylist())
        counts, links = [], [np.zeros((2, 0), np.int64)]
        for bucket, rows in split_by(groups):
            x = np.stack([np.frombuffer(vectors[r]) for r in rows])
            norms = np.sqrt((x * x).sum(axis=1))
            total = np.zeros(len(rows), np.int64)
            for top in range(0, len(rows), STRIPE):
                a, b = np.nonzero(x[top: top + STRIPE] @ x.T >= least * norms[top: top + STRIPE, None] * norms)
                a = a + top
                new = (a != b) & ((parts[rows[a]] != parts[rows[b]]) == cross)
                a, b = a[new], b[new]
                here = _first_common(codes, rows[a], rows[b]) == bucket
                np.add.at(total, a[here], weights[rows[b[here]]])
                links.append(np.stack(forest(ids[rows[a]], ids[rows[b]])))
            counts.append(np.stack([rows[total > 0], total[total > 0]]))
        (rows, n), (low, high) = np.concatenate(counts, axis=1), np.concatenate(links, axis=1)
        digests = table["digest"].combine_chunks().take(pa.array(rows))
        return pa.table({"digest": pa.concat_arrays([digests, pa.nulls(len(low), pa.binary())]), "a": np.append(ids[rows], low),
                         "b": pa.concat_arrays([pa.nulls(len(rows), pa.int64()), pa.array(high)]),
                         "n": np.append(n, np.zeros(len(low), np.int64))})
    return run


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    least: float = 0.98, tables: int = TABLES) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``least``. component_id is the smallest id reachable by
    links, and the vector with that id is kept. Vectors that are null, empty or
    zero or hold a null or non-finite component, and those with a null label or
    id, link with nothing. Vectors of different lengths never link. Rows that
    repeat an id count as further vectors, with a common component. Equal vectors are compared once.
    Other columns are not read.
    """
    spark = prepare(vectors.sparkSession)
    run = run_folder(spark, "vector-dedup")
    rows = written(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col), F.col(label_col))
                   .mapInArrow(_hash(tables), "id long, digest binary, vector binary, codes array<long>"), run, "hashed")
    known = rows.where("digest is not null")
    first = written(known.groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("weight")), run, "first")
    distinct = written(known.join(first.select("digest", F.col("first").alias("id"), "weight"), ["digest", "id"])
                       .dropDuplicates(["digest"]), run, "distinct")
    members = distinct.select(F.col("digest").alias("id"), F.explode("codes").alias("group_id"), F.lit(1).alias("size"))
    bins = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = written(in_blocks(members, BLOCK_ROWS, bins).withColumnRenamed("id", "digest").join(distinct, "digest")
                    .groupBy("block", "part_a", "part_b").applyInArrow(_verify(least), "digest binary, a long, b long, n long"), run, "found")
    links = found.where("b is not null").select("a", "b").unionByName(
        known.join(first.where("weight > 1"), "digest").select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = connected_components(links, run)
    counts = first.join(found.where("b is null").groupBy("digest").agg(F.sum("n").alias("n")), "digest", "left")
    counts = counts.select("digest", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return (rows.select("id", "digest").join(counts, "digest", "left").join(groups, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

"""Links between documents whose sets of word n-grams overlap, as connected groups.

Two documents link when their sets have a Jaccard similarity of at least a
threshold t. Then the larger set has at most a share 1 - t of n-grams that the
other lacks, which gives two exact filters before any pair is looked at:

1. Documents stay in the race only if enough of their n-grams (of half of the
   hash range) occur in some other document.
2. Of two linked documents, the rarest 1 - t of the n-grams share at least one.
   Documents joined through such n-grams form candidate groups.

Within a candidate group, a T-occurrence search finds the links: the short
inverted lists of a document's n-grams are merged, the long ones are only probed
for documents that can still reach the required overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.blocks import in_blocks
from gridcast.llm.components import connected_components, roots
from gridcast.llm.storage import bucket_count, prepare, run_folder, written
from gridcast.llm.words import WordHasher, mix, sequences

HALF = np.uint64(1 << 63)
LOW_BITS = np.uint64(0xFFFFFFFF)
BLOCK_SHINGLES = 1_000_000  # n-grams compared in one task


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its n-word sequences, A-Z lower-cased.

    A text of fewer words has one sequence of them all; one without words has none.
    """
    for words in WordHasher(lower=True).of(texts):
        runs = sequences(words.hashes, n)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            if b - a >= n:
                found = np.sort(runs[a: b - n + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                yield mix(sequences(words.hashes[a:b], b - a) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def split_by(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the places where it stands."""
    order = np.argsort(keys, kind="stable")
    values, starts = np.unique(keys[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, starts[1:]))


def _post(n: int, buckets: int):
    """Packs the n-grams of each batch of documents by bucket; a negative bucket, one for each batch, lists them."""
    def run(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            sets = list(shingle_sets(batch.column(1), n))
            low = [s[: np.searchsorted(s, HALF)] for s in sets]
            hashes = np.concatenate(low) if low else np.zeros(0, np.uint64)
            rows = np.repeat(np.arange(len(low), dtype=np.uint16), [len(s) for s in low])
            chunk, out = (task << 32) + number, []
            for bucket, places in split_by(bucket_of(hashes, buckets)):
                out.append((bucket, (hashes[places] & LOW_BITS).astype(np.uint32).tobytes(), rows[places].tobytes()))
            ids = batch.column(0)
            out.append((-1 - chunk, np.array([[len(a), len(b)] for a, b in zip(sets, low)], np.int64).tobytes(),
                        ids.fill_null(0).to_numpy().tobytes() + ids.is_valid().to_numpy(False).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.int64()), pa.array([chunk] * len(out), pa.int64()),
                 pa.array([x[1] for x in out], pa.binary()), pa.array([x[2] for x in out], pa.binary())],
                names=["bucket", "chunk", "hashes", "rows"])
    return run


def _count_shared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Of one bucket: for each batch of documents, how many n-grams of each document
    occur in another one."""
    if key[0].as_py() < 0:
        return table.select(["chunk", "hashes", "rows"])
    hashes = [np.frombuffer(x, np.uint32) for x in table["hashes"].to_pylist()]
    rows = [np.frombuffer(x, np.uint16) for x in table["rows"].to_pylist()]
    values, counts = np.unique(np.concatenate(hashes), return_counts=True)
    shared = values[counts > 1]
    out = []
    for chunk, h, r in zip(table["chunk"].to_pylist(), hashes, rows):
        at = np.minimum(np.searchsorted(shared, h), max(len(shared) - 1, 0))
        hit = r[shared[at] == h] if len(shared) else r[:0]
        out.append(np.bincount(hit).astype(np.uint32).tobytes())
    return pa.table({"chunk": table["chunk"], "hashes": pa.nulls(len(out), pa.binary()), "rows": pa.array(out, pa.binary())})


def _sum_shared(percent: int):
    """Of one batch of documents: id, set size, and whether enough n-grams are shared."""
    def run(table: pa.Table) -> pa.Table:
        shared, sizes, ids, valid = None, None, None, None
        for h, r in zip(table["hashes"].to_pylist(), table["rows"].to_pylist()):
            if h is not None:
                sizes = np.frombuffer(h, np.int64).reshape(-1, 2)
                ids, valid = np.frombuffer(r[: 8 * len(sizes)], np.int64), np.frombuffer(r[8 * len(sizes):], bool)
        shared = np.zeros(len(sizes), np.int64)
        for h, r in zip(table["hashes"].to_pylist(), table["rows"].to_pylist()):
            if h is None:
                counts = np.frombuffer(r, np.uint32)
                shared[: len(counts)] += counts
        lacking = sizes[:, 0] * (100 - percent) // 100
        return pa.table({"doc_id": pa.array(ids, mask=~valid), "n_shingles": pa.array(sizes[:, 0]),
                         "candidate": pa.array(valid & (sizes[:, 0] > 0) & (shared >= sizes[:, 1] - lacking))})
    return run


def _sets(n: int):
    """Packed sets and their digests."""
    def run(batches):
        for batch in batches:
            packed = [s.tobytes() for s in shingle_sets(batch.column(1), n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 8 for x in packed], pa.int64()),
                 pa.array([hashlib.sha256(x).digest() for x in packed], pa.binary()), pa.array(packed, pa.binary())],
                names=["id", "size", "digest", "hashes"])
    return run


def _post_sets(buckets: int):
    """Packs the n-grams of each batch of sets by bucket; a negative bucket, one for each batch, carries the sets."""
    def run(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            packed = batch.column(1).to_pylist()
            hashes = np.frombuffer(b"".join(packed), np.uint64)
            out = [(b, (hashes[p] & LOW_BITS).astype(np.uint32).tobytes(), None)
                   for b, p in split_by(bucket_of(hashes, buckets))]
            chunk = (task << 32) + number
            about = np.stack([batch.column(0).to_numpy(), np.array([len(x) // 8 for x in packed], np.int64)])
            out.append((-1 - chunk, hashes.tobytes(), about.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.int64()), pa.array([chunk] * len(out), pa.int64()),
                 pa.array([x[1] for x in out], pa.binary()), pa.array([x[2] for x in out], pa.binary())],
                names=["bucket", "chunk", "hashes", "about"])
    return run


def _count_sets(table: pa.Table) -> pa.Table:
    """Puts, in place of each n-gram of a bucket, the number of sets that hold it."""
    if table["bucket"][0].as_py() < 0:
        return table
    hashes = [np.frombuffer(x, np.uint32) for x in table["hashes"].to_pylist()]
    _, where, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    each = np.split(counts[where].astype(np.uint32), np.cumsum([len(h) for h in hashes])[:-1])
    return table.set_column(2, "hashes", pa.array([x.tobytes() for x in each], pa.binary()))


def _rarest(percent: int, buckets: int):
    """Of one batch of sets, the n-grams of which two linked sets share at least one:
    the first ones in the order number of sets, hash. Packed by bucket."""
    def run(table: pa.Table) -> pa.Table:
        rows = dict(zip(table["bucket"].to_pylist(), zip(table["hashes"].to_pylist(), table["about"].to_pylist())))
        packed, about = rows[min(rows)]
        hashes, (ids, sizes) = np.frombuffer(packed, np.uint64), np.frombuffer(about, np.int64).reshape(2, -1)
        counts = np.zeros(len(hashes), np.uint32)
        for bucket, places in split_by(bucket_of(hashes, buckets)):
            counts[places] = np.frombuffer(rows[bucket][0], np.uint32)
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((hashes, counts, owner))
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        chosen = order[(place <= sizes[owner] * (100 - percent) // 100) & (counts[order] > 1)]
        hashes, ids = hashes[chosen], ids[owner[chosen]]
        out = [(b, hashes[p].tobytes(), ids[p].tobytes()) for b, p in split_by(bucket_of(hashes, buckets))]
        return pa.table({"bucket": pa.array([x[0] for x in out], pa.int32()), "hashes": pa.array([x[1] for x in out], pa.binary()),
                         "ids": pa.array([x[2] for x in out], pa.binary())})
    return run


def _meet(table: pa.Table) -> pa.Table:
    """Hangs all documents that share an n-gram of the bucket to the first of them."""
    hashes = np.concatenate([np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()])
    ids = np.concatenate([np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()])
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    first = ids[np.flatnonzero(new)[np.cumsum(new) - 1]]
    pairs = np.unique(np.stack([ids[first != ids], first[first != ids]]), axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


class OverlapSearch:
    """Inverted lists over sets of hashes, searched for sets with a required overlap."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent, self.n = sets, percent, len(sets)
        self.sizes = np.array([len(s) for s in sets], np.int64)
        values, where = np.unique(np.concatenate(sets), return_inverse=True)
        self.terms = np.split(where, np.cumsum(self.sizes)[:-1])  # list numbers of each set
        self.entries = np.sort(where * self.n + np.repeat(np.arange(self.n), self.sizes))  # by list, then set
        self.starts = np.searchsorted(self.entries, np.arange(len(values) + 1) * self.n)
        self.lengths = np.diff(self.starts)

    def linked(self, k: int) -> np.ndarray:
        """Numbers of the sets that link with set ``k``, itself included."""
        size = self.sizes[k]
        required = -(-self.percent * size // 100)  # the union is no smaller than this set
        terms = self.terms[k][np.argsort(self.lengths[self.terms[k]], kind="stable")]
        n_long = min(int(np.count_nonzero(self.lengths[terms] > max(8, self.n // 8))), int(required) - 1)
        short, long = terms[: len(terms) - n_long], terms[len(terms) - n_long:]
        # Merge the short lists: a set missing here can't reach the overlap through the long ones alone.
        lengths = self.lengths[short]
        places = np.repeat(self.starts[short] - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        found, overlap = np.unique(self.entries[places] % self.n, return_counts=True)
        able = overlap >= required - n_long
        found, overlap = found[able], overlap[able]
        if n_long and len(found):
            wanted = long[:, None] * self.n + found[None, :]
            at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            overlap = overlap + (self.entries[at] == wanted).sum(axis=0)
        return found[100 * overlap >= self.percent * (size + self.sizes[found] - overlap)]


def groups_of(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set that is reachable by links.

    The set with the longest lists is searched first: whatever links with it is
    connected already, so only the others need a search of their own.
    """
    search = OverlapSearch(sets, percent)
    centre = int(np.argmax([search.lengths[t].sum() / len(t) for t in search.terms]))
    near = search.linked(centre)
    a, b = [np.full(len(near), centre)], [near]
    for k in np.setdiff1d(np.arange(len(sets)), near):
        b.append(search.linked(k))
        a.append(np.full(len(b[-1]), k))
    return roots(np.concatenate(a), np.concatenate(b), len(sets))


def _search(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, groups = table["id"].to_numpy(), table["group_id"].to_numpy()
        packed, a, b = table["hashes"].to_pylist(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, places in split_by(groups):
            if len(places) > 1:
                places = places[np.argsort(ids[places], kind="stable")]
                label = groups_of([np.frombuffer(packed[p], np.uint64) for p in places], percent)
                keep = label != np.arange(len(places))
                a.append(ids[places[keep]])
                b.append(ids[places[label[keep]]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A document's set holds its distinct ``words``-word sequences (A-Z
    lower-cased); a shorter text is one sequence; a null text or one without
    words has an empty set and links with nothing. Documents link when 100 times
    the intersection is at least ``percent`` times the union. component_id is the
    smallest id that is reachable by links, the document's own included. A null
    id gets a null component. Rows that repeat an id are returned each. ``docs``
    must give the same rows in the same order when it is read again, as a table
    does. Other columns are not read.
    """
    spark = prepare(docs.sparkSession)
    run = run_folder(spark, "jaccard-join")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    buckets = bucket_count(docs, F.octet_length("text"), 24e6)

    posted = docs.mapInArrow(_post(words, buckets), "bucket long, chunk long, hashes binary, rows binary")
    counted = posted.groupBy("bucket").applyInArrow(_count_shared, "chunk long, hashes binary, rows binary")
    sizes = written(counted.groupBy("chunk")
                    .applyInArrow(_sum_shared(percent), "doc_id long, n_shingles long, candidate boolean"), run, "sizes")

    racing = sizes.where("candidate and n_shingles > 0").select(F.col("doc_id").alias("id"))
    sets = written(docs.join(racing, "id", "left_semi").mapInArrow(_sets(words), "id long, size long, digest binary, hashes binary"), run, "sets")
    first = written(sets.groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("n")), run, "first")
    copies = sets.select("id", "digest").join(first.where("n > 1"), "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    distinct_sets = written(sets.join(first.select(F.col("first").alias("id"), "digest"), ["id", "digest"])
                            .dropDuplicates(["id"]).select("id", "size", "hashes"), run, "distinct")

    packed = "bucket long, chunk long, hashes binary, about binary"
    rare = (distinct_sets.select("id", "hashes").mapInArrow(_post_sets(buckets), packed)
            .groupBy("bucket").applyInArrow(_count_sets, packed)
            .groupBy("chunk").applyInArrow(_rarest(percent, buckets), "bucket int, hashes binary, ids binary"))
    met = connected_components(rare.groupBy("bucket").applyInArrow(_meet, "a long, b long"), run, "candidates")
    members = met.select("id", F.col("component_id").alias("group_id")).unionByName(
        met.select(F.col("component_id").alias("id"), F.col("component_id").alias("group_id")).distinct())
    dealt = in_blocks(members.join(distinct_sets.select("id", "size"), "id"), BLOCK_SHINGLES, buckets)
    links = (dealt.join(distinct_sets.select("id", "hashes"), "id").groupBy("block", "part_a", "part_b")
             .applyInArrow(_search(percent), "a long, b long"))
    groups = connected_components(links.unionByName(copies), run)
    return (sizes.join(groups, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))

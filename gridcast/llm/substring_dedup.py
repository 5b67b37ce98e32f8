"""Removal of passages that stand somewhere earlier in the corpus.

A window is a number of consecutive words of one document. Every window has a
minimiser: the least hash among its five-word sequences. Neighbouring windows
mostly share it, so they travel together, as one packed string of words, to the
bucket of their minimiser. Equal windows have equal minimisers and meet there,
where sorting finds the first place of each. The string holds 16 bits of each word
and, to tell windows apart whose words agree in these, 48 other bits of each window. Windows that repeat within a batch
of documents are settled before anything travels, so a passage that stands in a
third of all documents reaches its bucket once per batch.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.jaccard_join import bucket_of, split_by
from gridcast.llm.storage import bucket_count, prepare, run_folder, written
from gridcast.llm.words import WordHasher, mix, sequences

SEED = 5  # words in the sequences whose hashes serve as minimisers


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of words the least hash of its sequences of SEED words."""
    least, span, wanted = sequences(hashes, SEED), 1, window - SEED + 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[: len(least) - span], least[span:]), 2 * span
    rest = wanted - span
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def spans(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in order of id and start, joined to (id, first start, last start)."""
    if not len(ids):
        return ids, starts, starts
    cut = np.flatnonzero((ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
    first, last = np.append(0, cut), np.append(cut, len(ids)) - 1
    return ids[first], starts[first], starts[last]


def repeated(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Numbers of the windows whose key also stands at an earlier place."""
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.lexsort((starts, ids, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = (ids[order] != ids[first]) | (starts[order] != starts[first])
    return np.sort(order[later])


def candidates(keys: np.ndarray) -> np.ndarray:
    """Numbers of the windows whose key occurs more than once."""
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    return np.sort(order[np.append(same, False) | np.append(False, same)])


def joined(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The ranges of ``n`` numbers from ``first`` on, one after another."""
    return np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())


def _post(window: int, buckets: int):
    """Packs runs of windows by bucket; a negative bucket carries what is settled already."""
    def run(batches):
        from pyspark import TaskContext

        task, hasher = TaskContext.get().partitionId(), WordHasher()
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(0)))
            batch = batch.take(pc.sort_indices(batch.column(0)))
            for words in hasher.of(batch.column(1)):
                counts = np.diff(words.bounds)
                if len(words.hashes) < window:
                    continue
                ids = np.repeat(batch.column(0).to_numpy()[words.first: words.last], counts)
                starts = np.arange(len(ids)) - np.repeat(words.bounds[:-1], counts)
                places = np.flatnonzero((starts + window <= np.repeat(counts, counts))[: len(ids) - window + 1])
                whole = sequences(words.hashes, window)
                keys = whole[places]
                twice = candidates(keys)
                known = places[twice[repeated(keys[twice], ids[places[twice]], starts[places[twice]])]]
                out = [(-1 - task % 64, *(x.tobytes() for x in spans(ids[known], starts[known])), None, None)]
                places = np.setdiff1d(places, known, assume_unique=True)
                least = minimisers(words.hashes, window)[places]
                cut = np.flatnonzero((least[1:] != least[:-1]) | (places[1:] != places[:-1] + 1)) + 1
                first, last = np.append(0, cut)[: len(places)], np.append(cut, len(places))[: len(places)] - 1
                short, check = (words.hashes >> np.uint64(48)).astype(np.uint16), whole.view(np.uint8).reshape(-1, 8)[:, :6]
                for bucket, runs in split_by(bucket_of(mix(least[first]), buckets)):
                    a, n = places[first[runs]], last[runs] - first[runs] + window
                    out.append((bucket, ids[a].tobytes(), starts[a].tobytes(), n.tobytes(),
                                short[joined(a, n)].tobytes(), check[joined(a, n - window + 1)].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in out], pa.int32())] + [pa.array([x[k] for x in out], pa.binary()) for k in range(1, 6)],
                    names=["bucket", "ids", "starts", "lengths", "words", "checks"])
    return run


def _first_places(window: int):
    """Of one bucket, the places of windows that also stand earlier."""
    def run(table: pa.Table) -> pa.Table:
        ids, starts, lengths = (np.concatenate([np.frombuffer(x, np.int64) for x in table[c].to_pylist()])
                                for c in ("ids", "starts", "lengths"))
        if table["bucket"][0].as_py() >= 0:
            words = np.concatenate([np.frombuffer(x, np.uint16) for x in table["words"].to_pylist()]).astype(np.uint64)
            within = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            places = np.flatnonzero(within + window <= np.repeat(lengths, lengths))
            owner = np.repeat(np.arange(len(lengths)), lengths)[places]
            keys, checks = sequences(words, window)[places], np.zeros((len(places), 8), np.uint8)
            checks[:, :6] = np.concatenate([np.frombuffer(x, np.uint8) for x in table["checks"].to_pylist()]).reshape(-1, 6)
            checks = checks.view(np.uint64).reshape(-1)
            twice = candidates(keys)
            places, owner = places[twice], owner[twice]
            both = np.stack([keys[twice], checks[twice]], axis=1)
            _, keys = np.unique(both, axis=0, return_inverse=True)
            own_ids, own_starts = ids[owner], starts[owner] + within[places]
            found = repeated(keys.reshape(-1), own_ids, own_starts)
            found = found[np.lexsort((own_starts[found], own_ids[found]))]
            ids, starts, lengths = spans(own_ids[found], own_starts[found])
        return pa.table({"doc_id": ids, "first": starts, "last": lengths})
    return run


def _cut_out(window: int):
    """Removes the words under the marked windows."""
    def run(batches):
        for batch in batches:
            out = []
            for text, marks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                for mark in marks or []:
                    if mark["last"] + window <= len(words):
                        gone[mark["first"]] += 1
                        gone[mark["last"] + window] -= 1
                kept = b" ".join([w for w, g in zip(words, np.cumsum(gone).tolist()) if not g] if marks else words)
                out.append((len(words), int(np.count_nonzero(np.cumsum(gone)[:-1])), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64()),
                 pa.array([x[2].decode() for x in out], pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])
    return run


def _digests(batches):
    for batch in batches:
        words = [(text or "").encode().split() for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(w) for w in words], pa.int64()),
             pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words])], names=["doc_id", "n_words", "sha256"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """``(doc_id, marks)`` for documents with repeated passages: marks are ranges
    (first, last) of window starts, counted in words from 0, whose windows stand
    earlier too, in a document with a smaller id or further up in the same one.

    Words are separated by white space and compared unchanged. Null, empty and
    short texts have no windows. A text with a null id is neither marked nor
    counted as an earlier place. Rows that repeat an id are one document.
    """
    spark = prepare(docs.sparkSession)
    run = run_folder(spark, "passages")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    buckets = bucket_count(docs, F.octet_length("text"), 16e6)
    found = (docs.mapInArrow(_post(window, buckets), "bucket int, ids binary, starts binary, lengths binary, words binary, checks binary")
             .groupBy("bucket").applyInArrow(_first_places(window), "doc_id long, first long, last long"))
    return written(found.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("marks")), run, "marks")


def without_repeats(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Of the marked documents: doc_id, n_words, n_removed and the kept words joined by one space."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return (docs.join(marks.where(F.size("marks") > 0), "doc_id").select("doc_id", "text", "marks")
            .mapInArrow(_cut_out(window), "doc_id long, n_words long, n_removed long, kept string"))


def kept_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and the SHA-256 of the words
    that stay, joined by one space."""
    marks = repeated_passages(docs, id_col, text_col, window)
    cut = (without_repeats(docs, marks, id_col, text_col, window).dropDuplicates(["doc_id"])
           .select("doc_id", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("cut_sha256")))
    whole = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _digests, "doc_id long, n_words long, sha256 string")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))

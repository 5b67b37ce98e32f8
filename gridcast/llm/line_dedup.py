"""Removal of blocks of lines that a document shares with an earlier one.

A block is a run of neighbouring lines with enough characters. Its shortest runs
that still have enough, one from each first line and one to each last line, cover
it completely. So a line belongs to a shared block exactly if one of these short
runs over it stands in an earlier document too. The runs of all documents meet by
their hashes: every run finds its own first holder, whatever stands around it, and
no two documents are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import prepare, run_folder, written
from gridcast.llm.words import BASE, INVERSE, powers

LEAST_CHARS = 40  # length of a block worth removing


def short_runs(hashes: np.ndarray, sizes: np.ndarray, counts: np.ndarray, least_chars: int) -> tuple[np.ndarray, ...]:
    """The shortest runs of at least ``least_chars`` characters from each first and to each last line.

    ``hashes`` and ``sizes`` hold the lines of several documents with ``counts`` lines
    each. Gives for each run: number of its document, first line and end within it, hash.
    """
    bounds, chars = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(sizes, dtype=np.int64))
    owner, lines = np.repeat(np.arange(len(counts)), counts), np.arange(len(hashes))
    end = np.searchsorted(chars, chars[:-1] + least_chars)
    first = np.searchsorted(chars, chars[1:] - least_chars, "right") - 1
    ahead = end <= bounds[owner + 1]
    back = (first >= bounds[owner]) & (end[first] != lines + 1)  # the others are listed from their first line
    first, end = np.append(lines[ahead], first[back]), np.append(end[ahead], lines[back] + 1)
    sums = np.append(np.uint64(0), np.cumsum(hashes.astype(np.uint64) * powers(INVERSE, len(hashes))))
    owner = owner[first]
    return owner, first - bounds[owner], end - bounds[owner], (sums[end] - sums[first]) * powers(BASE, len(hashes))[first]


def _runs(least_chars: int):
    def run(batches):
        for batch in batches:
            hashes, sizes = (batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in (2, 3))
            counts = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            owner, first, end, value = short_runs(hashes, sizes, counts, max(1, least_chars))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)), pa.array(first, pa.int32()),
                 pa.array(end, pa.int32()), pa.array(value.view(np.int64))], names=["doc_id", "text_hash", "first", "end", "run"])
    return run


def _covered(batches):
    """Numbers of the lines that the runs of each document cover."""
    for batch in batches:
        found = []
        for first, end in zip(*(batch.column(k).to_pylist() for k in (2, 3))):
            open_runs = np.cumsum(np.bincount(first, minlength=max(end) + 1) - np.bincount(end))
            found.append(np.flatnonzero(open_runs))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))],
                                         names=["doc_id", "text_hash", "lines"])


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, text_hash, lines)`` for documents that share blocks with earlier ones: the
    numbers, from 0, of the lines to remove. text_hash is the xxhash64 of the text.

    Earlier means a smaller id. Blocks shorter than ``least_chars`` characters stay.
    Null and empty texts, and texts with a null id, share nothing. Rows that repeat an
    id share nothing with each other.
    """
    spark = prepare(docs.sparkSession)
    folder = run_folder(spark, "line-dedup")
    lines = F.split(F.col(text_col), "\n")
    texts = docs.where(F.col(id_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("hashes"), F.transform(lines, lambda x: F.char_length(x)).alias("sizes"))
    runs = written(texts.mapInArrow(_runs(least_chars), "doc_id long, text_hash long, first int, end int, run long"), folder, "runs")
    shared = written(runs.groupBy("run").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
                     .where("holder < last").drop("last"), folder, "shared")
    found = runs.join(shared, "run").where("doc_id > holder").groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("first", "end")).alias("found")).select("doc_id", "text_hash", "found.first", "found.end")
    return written(found.mapInArrow(_covered, "doc_id long, text_hash long, lines array<int>"), folder, "removed")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed and the text that stays. A null
    text stays null, with no lines. Other columns are not read."""
    removed = repeated_lines(docs, id_col, text_col, least_chars).select(F.col("doc_id").alias("id"), "text_hash", "lines")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda x, k: ~F.array_contains("lines", k)), "\n")
    return docs.join(removed.hint("merge"), (F.col("doc_id") == F.col("id")) & (F.xxhash64("text") == F.col("text_hash")), "left").select(
        "doc_id", F.when(F.length("text") > 0, F.size(lines)).otherwise(0).cast("long").alias("n_lines"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_removed"),
        F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept).alias("text"))

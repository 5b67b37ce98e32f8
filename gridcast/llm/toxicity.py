"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for each term, the machine has a short vector for each, and the
product of two terms' vectors is the weight of both occurring together. So an
insult can weigh more beside the mention of a group than the two add up to.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import prepare, run_folder, written
from gridcast.llm.terms import Vocabulary, document_terms

MAX_ROWS = 20_000  # labelled documents used for learning
MAX_TERMS = 1024
LEAST_DOCS = 3  # labelled documents that a term must occur in
FACTORS, STEPS, BATCH, RATE, DECAY = 8, 600, 1000, 0.05, 1e-4


class Machine(NamedTuple):
    """score = bias + weights of the terms present + products of their vectors, as a logit."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, present: np.ndarray) -> np.ndarray:
        """``present`` has a row for each document and a column for each term, 0 or 1."""
        summed = present @ self.vectors
        return self.bias + present @ self.weights + 0.5 * ((summed ** 2).sum(axis=1) - present @ (self.vectors ** 2).sum(axis=1))


def fit_machine(terms: np.ndarray, present: np.ndarray, labels: np.ndarray, seed: int = 7) -> Machine:
    """Logistic loss, minimised by Adam over random batches; both labels weigh alike."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    values = [np.array([-2.0]), np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), FACTORS))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1 if len(labels) and len(terms) else 1):
        rows = rng.integers(0, len(labels), min(BATCH, len(labels)))
        x = present[rows].astype(np.float64)
        model = Machine(terms, values[0][0], values[1], values[2])
        error = importance[rows] * (1 / (1 + np.exp(-np.clip(model.logits(x), -30, 30))) - labels[rows]) / len(rows)
        summed = x @ values[2]
        slopes = [np.array([error.sum()]), x.T @ error + DECAY * values[1],
                  x.T @ (error[:, None] * summed) - (x.T @ error)[:, None] * values[2] + DECAY * values[2]]
        for v, g, m, s in zip(values, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return Machine(terms, float(values[0][0]), values[1], values[2])


def _count_terms(batches):
    for batch in batches:
        labels = batch.column(1).to_numpy()
        sets = [np.unique(t) for t in document_terms(batch.column(0))]
        terms, where = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
        marks = np.repeat(labels, [len(s) for s in sets])
        docs, positive = np.bincount(where, minlength=len(terms)), np.bincount(where, weights=marks, minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(docs.astype(np.int64)), pa.array(positive.astype(np.int64))],
                                         names=["term", "docs", "positive"])


def learn(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, max_terms: int = MAX_TERMS) -> Machine:
    """Fits a machine to documents (doc_id, text) with labels (doc_id, label) of 0 and 1.

    At most ``max_rows`` labelled documents are used, chosen by a hash of the id; of
    equal texts one counts. Terms are those whose share among the two labels
    differs most clearly. Rows with a null label are left out; without any row every
    score is the same low value.
    """
    spark = prepare(documents.sparkSession)
    run = run_folder(spark, "toxicity")
    chosen = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = documents.join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("double").alias("label"))
    sample = written(sample.groupBy("text").agg(F.max("label").alias("label")), run, "sample")
    n, positive = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = positive / n if n else 0.0
    counts = (sample.mapInArrow(_count_terms, "term long, docs long, positive long")
              .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("positive").alias("positive")).where(F.col("docs") >= LEAST_DOCS))
    surprise = F.abs(F.col("positive") - F.col("docs") * share) / F.sqrt(F.col("docs") * max(share * (1 - share), 1e-9))
    terms = np.array([r[0] for r in counts.orderBy(surprise.desc(), "term").limit(max_terms).select("term").collect()], np.int64).view(np.uint64)
    vocabulary = Vocabulary(terms)

    def find(batches):
        for batch in batches:
            found = [vocabulary.numbers(t).tolist() for t in document_terms(batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))], names=["label", "terms"])

    rows = sample.mapInArrow(find, "label double, terms array<int>").toArrow()
    present = np.zeros((len(rows), len(terms)), bool)
    for k, found in enumerate(rows["terms"].to_pylist()):
        present[k, found] = True
    return fit_machine(vocabulary.terms, present, rows["label"].to_numpy())


def scores_of(texts: pa.Array, machine: Machine, vocabulary: Vocabulary) -> np.ndarray:
    present = np.zeros((len(texts), len(machine.terms)))
    for k, found in enumerate(document_terms(texts)):
        present[k, vocabulary.numbers(found)] = 1
    return 1 / (1 + np.exp(-np.clip(machine.logits(present), -30, 30)))


def score(docs: DataFrame, machine: Machine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score from 0 to 1. Null and empty texts get the
    score of a text without known terms. Only the text decides."""
    def run(batches):
        vocabulary = Vocabulary(machine.terms)
        for batch in batches:
            scores = scores_of(batch.column(1), machine, vocabulary)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    prepare(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, score double")


def keep_clean(docs: DataFrame, machine: Machine, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``.
    Null and empty texts stay unless a text without known terms scores that high."""
    place = docs.columns.index(text_col)

    def run(batches):
        vocabulary = Vocabulary(machine.terms)
        for batch in batches:
            yield batch.filter(pa.array(scores_of(batch.column(place), machine, vocabulary) < threshold))

    prepare(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the id: never used for learning. A null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def learn_from_tables(documents: DataFrame, labels: DataFrame) -> Machine:
    """Learns ``labels.toxic`` from the documents that are not held out. Of repeated
    labels of a document the greatest counts."""
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    marks = marks.where(~held_out(F.col("doc_id")))
    return learn(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), marks)

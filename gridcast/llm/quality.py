"""Text quality without hand-made labels.

Several rough rules vote good, bad or nothing on every document. Expectation
maximisation estimates from their agreement how often each is right, and turns
the votes into the probability that a text is good. A linear scorer over hashed
word features then learns these probabilities, and can also judge texts on which
the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import prepare, run_folder, written
from gridcast.llm.words import WordHasher, Words

# Rule: (bad from this value on, good up to this value); between them it has no vote.
RULES = {
    "symbols": (0.30, 0.10),  # marks other than . , ; : ' " - ( ) per word
    "capitals": (0.50, 0.20),  # share of ASCII letters that are capitals
    "repeats": (0.20, 0.03),  # share of words equal to the one before
    "sameness": (0.85, 0.60),  # share of words that stood in the text before
    "bars": (0.10, 0.01),  # table bars per word
    "digits": (0.30, 0.10),  # share of characters that are digits
    "endings": (0.30, 0.05),  # share of words that end in such a mark
    "odd_words": (0.40, 0.15),  # share of words with more than one mark or digit
    "long_words": (0.10, 0.02),  # share of words of more than 40 bytes
}
FEATURES, MAX_ROWS, STEPS, RATE = 1024, 20_000, 500, 0.05
KINDS = np.zeros(256, np.uint8)  # of bytes: 0 other letters, then a-z, A-Z, 0-9, plain marks, other marks
KINDS[33:128] = 5
KINDS[97:123], KINDS[65:91], KINDS[48:58] = 1, 2, 3
KINDS[list(b".,;:'\"-()")] = 4


def signals(words: Words) -> np.ndarray:
    """The values of the rules for each text."""
    kinds, bounds = KINDS[words.data], words.bounds
    n = np.maximum(np.diff(bounds), 1)
    first = np.where(np.diff(bounds) > 0, words.starts[np.minimum(bounds[:-1], max(len(words.starts) - 1, 0))] if len(words.starts) else 0, 0)
    last = np.where(np.diff(bounds) > 0, words.ends[bounds[1:] - 1] if len(words.ends) else 0, 0)

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(mask))
        return sums[last] - sums[first]

    def count_words(mask: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(mask))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    same = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(words.hashes)]
    same[bounds[:-1][bounds[:-1] < len(same)]] = False
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    letters = np.maximum(count(kinds == 1) + count(kinds == 2), 1)
    marks = np.append(0, np.cumsum(kinds >= 3))
    return np.stack([
        count(kinds == 5) / n, count(kinds == 2) / letters, count_words(same) / n, 1 - np.maximum(distinct, 1) / n,
        count(words.data == ord("|")) / n, count(kinds == 3) / np.maximum(last - first, 1),
        count_words(kinds[np.maximum(words.ends - 1, 0)] == 5) / n, count_words(marks[words.ends] - marks[words.starts] > 1) / n,
        count_words(words.ends - words.starts > 40) / n], axis=1)


def votes(values: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, 2 for no vote."""
    bad, good = np.array(list(RULES.values())).T
    return np.where(values >= bad, 0, np.where(values <= good, 1, 2)).astype(np.uint8)


def word_features(words: Words, hasher: WordHasher) -> Iterator[np.ndarray]:
    """For each text the frequencies of its hashed words, of their first and last
    characters by kind, and of repetitions."""
    kinds = KINDS[words.data].astype(np.int64)
    last = np.maximum(words.ends - 1, 0)
    shape = kinds[words.starts] * 36 + kinds[np.maximum(last - 1, words.starts)] * 6 + kinds[last]
    same = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(words.hashes)]
    hashed = 256 + (words.hashes % np.uint64(FEATURES - 256)).astype(np.int64)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        counts = np.bincount(shape[a:b], minlength=FEATURES) + np.bincount(hashed[a:b], minlength=FEATURES)
        counts[255] = np.count_nonzero(same[a + 1:b])
        yield np.sqrt(counts / max(b - a, 1)).astype(np.float32)


class Accuracies(NamedTuple):
    """Share of good texts, and for each rule and truth the chance of each vote."""

    good: float
    chances: np.ndarray  # rule, truth, vote

    def probability(self, found: np.ndarray) -> np.ndarray:
        """Chance that texts with these votes are good."""
        logs = np.log([1 - self.good, self.good]) + sum(np.log(self.chances[k][:, found[:, k]]).T for k in range(found.shape[1]))
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))


def estimate(found: np.ndarray, counts: np.ndarray, rounds: int = 200) -> Accuracies:
    """Expectation maximisation over vote patterns and their numbers of texts. Starts from
    the guess that a text is bad where any rule says so: rules look for different
    faults, so most of them find a bad text good."""
    belief = np.where((found == 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([(1 - belief) * counts, belief * counts])
        chances = np.stack([np.stack([(weight * (found[:, k] == v)).sum(axis=1) for v in range(3)], axis=1) for k in range(found.shape[1])]) + 0.5
        model = Accuracies(float(np.clip(weight[1].sum() / max(counts.sum(), 1), 1e-3, 1 - 1e-3)), chances / chances.sum(axis=2, keepdims=True))
        belief = model.probability(found)
    return model


class Scorer(NamedTuple):
    """A linear scorer over hashed word features."""

    bias: float
    weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights, -30, 30)))


def fit_scorer(x: np.ndarray, target: np.ndarray, seed: int = 3) -> Scorer:
    """Logistic regression on probabilities, by Adam over random batches."""
    rng, value = np.random.default_rng(seed), np.zeros(FEATURES + 1)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, STEPS + 1 if len(x) else 1):
        rows = rng.integers(0, len(x), min(1000, len(x)))
        error = (Scorer(value[-1], value[:-1]).score(x[rows]) - target[rows]) / len(rows)
        slope = np.append(x[rows].T @ error + 1e-5 * value[:-1], error.sum())
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope ** 2 - square)
        value -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Scorer(float(value[-1]), value[:-1])


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = MAX_ROWS) -> DataFrame:
    """One row per document: doc_id, weak_label (the chance that the text is good by
    the rules' votes), score (the same by the learnt scorer) and kept (score of 0.5 or more).

    Votes are counted over all documents; the scorer learns from at most ``max_rows``
    of them, chosen by a hash of the id. Null texts and texts without words are bad:
    weak_label and score are 0. Other columns are not read.
    """
    spark = prepare(docs.sparkSession)
    run = run_folder(spark, "quality")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def vote(batches):
        for batch in batches:
            found = []
            for words in WordHasher().of(batch.column(1)):
                digits = votes(signals(words)) + ord("0")
                found += [row.tobytes().decode() if b > a else None for row, a, b in zip(digits, words.bounds[:-1], words.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["doc_id", "votes"])

    voted = written(docs.mapInArrow(vote, "doc_id long, votes string"), run, "votes")
    # At most 3 patterns for each rule multiplied: a bounded number of rows.
    counted = voted.where("votes is not null").groupBy("votes").count().orderBy("votes").toArrow()
    patterns = np.array([[int(c) for c in p] for p in counted["votes"].to_pylist()], np.int64).reshape(-1, len(RULES))
    model = estimate(patterns, counted["count"].to_numpy().astype(float))
    labels = dict(zip(counted["votes"].to_pylist(), model.probability(patterns).tolist()))

    def featurise(batches):
        hasher = WordHasher(lower=True)
        for batch in batches:
            rows = [x.tobytes() for words in hasher.of(batch.column(0)) for x in word_features(words, hasher)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["x", "votes"])

    chosen = voted.where("votes is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", "votes").mapInArrow(featurise, "x binary, votes string").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
    scorer = fit_scorer(x, np.array([labels[v] for v in rows["votes"].to_pylist()]))

    def judge(batches):
        hasher = WordHasher(lower=True)
        for batch in batches:
            scores, weak = [], []
            for words in hasher.of(batch.column(1)):
                some = np.diff(words.bounds) > 0
                scores.append(np.where(some, scorer.score(np.stack(list(word_features(words, hasher)))), 0.0))
            for words in WordHasher().of(batch.column(1)):
                some = np.diff(words.bounds) > 0
                weak.append(np.where(some, model.probability(votes(signals(words)).astype(np.int64)), 0.0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(weak)), pa.array(np.concatenate(scores))],
                                             names=["doc_id", "weak_label", "score"])

    return docs.mapInArrow(judge, "doc_id long, weak_label double, score double").withColumn("kept", F.col("score") >= 0.5)

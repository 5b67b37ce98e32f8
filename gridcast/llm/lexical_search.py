"""Ranked lexical search: the best documents for every item of a query table.

A document's score for an item is a sum over the item's terms, an integer weight of
the term times an integer impact of the term in the document, so scores are exact and
the same on any number of machines.

The items are cut into tiles. A tile has a compact vocabulary of its own terms and a
dense matrix of their weights; a batch of documents becomes a dense matrix of impacts
over that vocabulary, and one BLAS product gives all scores of the tile. The products
run in float64, over slices of the vocabulary whose sums stay below 2**53, where
float64 is exact. Each task keeps only its best documents of every item.

A term is a run of letters, digits and characters beyond ASCII, with A-Z lower-cased.
Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import prepare
from gridcast.llm.terms import NOT_IN_WORDS
from gridcast.llm.words import WordHasher

PORTION_CHARS = 8_000_000  # characters of the items that are searched for in one pass over the documents
TILE_ITEMS = 32
TILE_CELLS = 1 << 21  # cells of a dense matrix of documents by terms
MOST_IMPACT = 1_000_000  # no impact reaches this
EXACT = 2 ** 53
NO_ID = np.iinfo(np.int64).max  # stands for a missing id, so that it comes last among ties
RESULT = "item long, doc_id long, score long"


class Tile(NamedTuple):
    """Some items, with the weights of their terms by item and column."""

    items: np.ndarray
    column: np.ndarray  # of each term of the whole vocabulary, -1 for terms of other tiles
    weights: np.ndarray
    slices: list[slice]  # of the columns, each with exact sums


def _hash_terms(texts: list[str | None]) -> list[np.ndarray]:
    found = []
    for words in WordHasher(lower=True, cut=NOT_IN_WORDS).of(pa.array(texts, pa.string())):
        found += [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    return found


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all of them, and documents that hold each term of the vocabulary."""
    def count(batches):
        hasher = WordHasher(lower=True, cut=NOT_IN_WORDS)
        holders, n_docs, n_terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for words in hasher.of(batch.column(0)):
                lengths = np.diff(words.bounds)
                n_docs, n_terms = n_docs + int((lengths > 0).sum()), n_terms + int(lengths.sum())
                holders += np.bincount(known_terms(words, vocabulary)[1], minlength=len(vocabulary))
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-2, -1])), pa.array(np.append(holders[held], [n_docs, n_terms]))], names=["term", "n"])

    sums = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = {r.term: r.n for r in sums}
    holders = np.array([totals.get(k, 0) for k in range(len(vocabulary))], np.int64)
    return totals.get(-2, 0), totals.get(-1, 0), holders


def known_terms(words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row (from 0), number and count of every term of each document that is in the sorted vocabulary."""
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    where = np.flatnonzero(vocabulary[at] == words.hashes)
    rows = np.searchsorted(words.bounds, where, "right") - 1
    pairs, counts = np.unique(rows * len(vocabulary) + at[where], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts


def term_weight(n_docs: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))


def make_tiles(items: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray) -> list[Tile]:
    tiles = []
    for first in range(0, len(items), TILE_ITEMS):
        chosen = items[first: first + TILE_ITEMS]
        terms = np.unique(np.searchsorted(vocabulary, np.concatenate(chosen)))
        column = np.full(len(vocabulary), -1)
        column[terms] = np.arange(len(terms))
        matrix = np.zeros((len(chosen), len(terms)), np.int64)
        for row, found in zip(matrix, chosen):
            np.add.at(row, column[np.searchsorted(vocabulary, found)], 1)
        matrix *= weights[terms]
        slices, start = [], 0
        most = matrix.max(axis=0, initial=0) * MOST_IMPACT
        while start < len(terms):
            end = start + max(1, int(np.searchsorted(np.cumsum(most[start:], dtype=np.float64), EXACT)))
            slices.append(slice(start, end))
            start = end
        tiles.append(Tile(np.arange(first, first + len(chosen)), column, matrix.astype(np.float64), slices))
    return tiles


def impacts(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Impact of terms that stand ``counts`` times in documents of ``lengths`` terms."""
    norm = 75 + (25 * lengths * n_docs) // max(n_terms, 1)
    return (1_000_000_000 * counts) // (1000 * counts + 12 * norm)


def _scores(tile: Tile, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Scores of the tile's items (rows) for ``n_rows`` documents (columns), given the impacts of their terms."""
    column = tile.column[terms]
    own = column >= 0
    dense = np.zeros((n_rows, tile.weights.shape[1]))
    dense[rows[own], column[own]] = values[own]
    total = np.zeros((len(tile.items), n_rows), np.int64)
    for s in tile.slices:
        total += (tile.weights[:, s] @ dense[:, s].T).astype(np.int64)
    return total


class Best:
    """The ``k`` best documents of an item so far; of equal scores, the smallest ids."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort([ids, -scores])[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = self.scores[-1]  # an equal score still enters with a smaller id


def _search(docs: DataFrame, vocabulary: np.ndarray, tiles: list[Tile], n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents that each task found for each item."""
    step = max(1, TILE_CELLS // max(tile.weights.shape[1] for tile in tiles))

    def run(batches):
        hasher = WordHasher(lower=True, cut=NOT_IN_WORDS)
        best = {item: Best(k) for tile in tiles for item in tile.items}
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for words in hasher.of(batch.column(1)):
                rows, terms, counts = known_terms(words, vocabulary)
                values = impacts(counts, np.diff(words.bounds)[rows], n_docs, n_terms)
                own_ids = ids[words.first: words.last]
                for first in range(0, len(own_ids), step):
                    some = own_ids[first: first + step]
                    part = slice(*np.searchsorted(rows, [first, first + len(some)]))
                    for tile in tiles:
                        for item, scores in zip(tile.items, _scores(tile, rows[part] - first, terms[part], values[part], len(some))):
                            good = np.flatnonzero(scores >= best[item].least)
                            if len(good):
                                best[item].add(some[good], scores[good])
        for item, top in best.items():
            if len(top.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top.ids), item)), pa.array(top.ids), pa.array(top.scores)], names=["item", "doc_id", "score"])

    return docs.mapInArrow(run, RESULT)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each item, first within parts of its rows, then over all."""
    order = [F.col("score").desc(), F.col("doc_id")]
    for by in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)
    return found


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank (from 1), doc_id and score.

    Only documents with a score above 0 are listed, equal scores by ascending id, a missing id last. Rows
    of ``items`` with the same id count as one text. Null and empty texts have no terms. Other columns are
    not read. The items are read in portions of about ``PORTION_CHARS`` characters, each searched for in
    two passes over the documents: one counts, one scores.
    """
    spark = prepare(docs.sparkSession)
    texts = docs.select(F.col(text_col).cast("string"))
    both = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    size = items.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    portions = size // PORTION_CHARS + 1
    wanted = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    kind = wanted.schema["item_id"].dataType.simpleString()
    found = None
    for portion in range(portions):
        mine = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion).collect()
        terms: dict = {}
        for row, hashes in zip(mine, _hash_terms([r.text for r in mine])):
            terms[row.item_id] = np.append(terms.get(row.item_id, np.zeros(0, np.uint64)), hashes)
        terms = {item: hashes for item, hashes in terms.items() if len(hashes)}
        if not terms:
            continue
        vocabulary = np.unique(np.concatenate(list(terms.values())))
        n_docs, n_terms, holders = _statistics(texts, vocabulary)
        weight = {n: term_weight(n_docs, n) for n in set(holders.tolist())}
        tiles = make_tiles(list(terms.values()), vocabulary, np.array([weight[n] for n in holders.tolist()], np.int64))
        names = spark.createDataFrame([(k, item) for k, item in enumerate(terms)], f"item long, item_id {kind}")
        ranked = _ranked(_search(both, vocabulary, tiles, n_docs, n_terms, k), k).join(names, "item").select(
            "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
        found = ranked if found is None else found.unionAll(ranked)
    return found if found is not None else spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")

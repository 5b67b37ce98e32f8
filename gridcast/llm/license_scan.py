"""Licence notices in texts, by an exact set-similarity join with notice templates.

A template and a block of text (a paragraph) are compared as sets of word pairs: every
two neighbouring words. A block holds a notice when it has at least ``THRESHOLD`` of
the template's pairs. The join finds every such block without comparing all blocks
with all templates:

* all pairs are ordered by the number of documents that hold them, rarest first;
* prefix filter: a block that has c of a template's n pairs has one of its n - c + 1
  rarest, so only these are looked up;
* length filter: a block with fewer than c known pairs is left out;
* positional filter: a first common pair too far back in either order leaves too few
  pairs to reach c.

What remains is counted exactly. Of the templates that a block reaches, those with the
largest share give it their labels: a notice of one licence is often most of another's.

Beside the templates, plain names of licences are found wherever their words stand
one after another.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import prepare
from gridcast.llm.terms import NOT_IN_WORDS
from gridcast.llm.words import WordHasher, sequences

THRESHOLD = 0.75

# Names of licences and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual notices of licences, by label.
TEMPLATES = {
    "mit": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met",),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
    "cc-by": ("Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-nd": ("Licensed under CC BY-ND 4.0.", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
}

FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
         "score double, notices array<struct<label:string,first_word:long,end_word:long,score:double>>")


def _hasher() -> WordHasher:
    return WordHasher(lower=True, cut=NOT_IN_WORDS)


def hash_words(text: str) -> np.ndarray:
    return next(_hasher().of(pa.array([text]))).hashes


def inner_pairs(words) -> np.ndarray:
    """Hashes of all neighbouring words; 0 for a word that ends its text."""
    pairs = np.append(sequences(words.hashes, 2), np.zeros(min(1, len(words.hashes)), np.uint64))
    ends = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    pairs[ends] = 0
    return pairs


def _rarest_first(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """The sorted hashes ``known``, ordered by how many documents hold each."""
    def count(batches):
        holders = np.zeros(len(known), np.int64)
        for batch in batches:
            for words in _hasher().of(batch.column(0)):
                pairs = inner_pairs(words)
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                where = np.flatnonzero(known[at] == pairs)
                row = np.searchsorted(words.bounds, where, "right") - 1
                holders += np.bincount(np.unique(row * len(known) + at[where]) % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(holders)], names=["pair", "n"])

    rows = docs.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    n = dict(map(tuple, rows))
    return known[np.lexsort([known, [n.get(k, 0) for k in range(len(known))]])]


class Templates:
    """The notices as sets of ranks, 0 for the rarest pair, with an index of their prefixes."""

    def __init__(self, sets: list[tuple[str, np.ndarray]], ordered: np.ndarray, threshold: float):
        rank = {int(h): k for k, h in enumerate(ordered)}
        self.labels = [label for label, _ in sets]
        self.ranks = [sorted(rank[int(h)] for h in pairs) for _, pairs in sets]
        self.need = [math.ceil(threshold * len(r) - 1e-9) for r in self.ranks]
        self.least = min(self.need, default=1)
        self.index = defaultdict(list)  # rank -> (template, place in it)
        for t, (ranks, need) in enumerate(zip(self.ranks, self.need)):
            for place, r in enumerate(ranks[: len(ranks) - need + 1]):
                self.index[r].append((t, place))
        self.sorted, self.rank_of = np.sort(ordered), np.argsort(ordered)

    def of_block(self, ranks: list[int]) -> list[tuple[int, float]]:
        """Templates that a block reaches, with the share of their pairs; ``ranks`` ascend."""
        candidates, own = {}, None
        for place, r in enumerate(ranks):
            for t, at in self.index.get(r, ()):
                if t not in candidates:
                    candidates[t] = min(len(ranks) - place, len(self.ranks[t]) - at) >= self.need[t]
        found = []
        for t in (t for t, possible in candidates.items() if possible):
            own = own or set(ranks)
            common = len(own.intersection(self.ranks[t]))
            if common >= self.need[t]:
                found.append((t, common / len(self.ranks[t])))
        return found


def paragraph_starts(words) -> np.ndarray:
    """Whether each word begins a paragraph: texts are cut at lines without a visible character."""
    new = np.zeros(len(words.starts), bool)
    new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    lines = np.flatnonzero(words.data == 10)
    visible = np.concatenate([[0], np.cumsum(words.data > 32)])
    empty = np.flatnonzero(visible[lines[1:]] == visible[lines[:-1] + 1])
    next_word = np.searchsorted(words.starts, lines[1:][empty])
    new[next_word[next_word < len(new)]] = True
    return new


def scan(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
         threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words; n_base, first_word, last_word and base_labels of the
    places where a phrase stands (words count from 0; null and empty without any); ``notices``, the
    blocks that hold a template's notice, with their words from first_word to before end_word and the
    share of the notice; labels, of both kinds; and score, 1 with a phrase, else the largest share of a
    notice found, 0 without one.

    A word is a run of letters, digits and characters beyond ASCII, with A-Z lower-cased. Null and empty
    texts have no words. Repeated ids give a row each. Other columns are not read. Templates of fewer than
    two words are never found.
    """
    prepare(docs.sparkSession)
    sets = [(label, np.unique(sequences(hash_words(text), 2))) for label, texts in templates.items() for text in texts]
    sets = [(label, pairs) for label, pairs in sets if len(pairs)]
    known = np.unique(np.concatenate([pairs for _, pairs in sets] or [np.zeros(1, np.uint64)]))
    index = Templates(sets, _rarest_first(docs.select(F.col(text_col).cast("string")), known), threshold)
    names = [(hash_words(phrase), label) for phrase, label in phrases.items()]

    def run(batches):
        hasher = _hasher()
        for batch in batches:
            for words in hasher.of(batch.column(1)):
                ids = batch.column(0).slice(words.first, words.last - words.first)
                yield _rows(ids, words, names, _notices(words, index))

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, FOUND)


def _notices(words, index: Templates) -> dict[int, list[dict]]:
    """By row, the blocks that hold a notice."""
    pairs = inner_pairs(words)
    block = np.cumsum(paragraph_starts(words)) - 1
    at = np.minimum(np.searchsorted(index.sorted, pairs), len(index.sorted) - 1)
    where = np.flatnonzero(index.sorted[at] == pairs)
    where = where[(where + 1 < len(block))]
    where = where[block[where] == block[where + 1]]  # both words in one paragraph
    found = defaultdict(list)
    if not len(where):
        return found
    ranks, blocks = index.rank_of[at[where]], block[where]
    cuts = np.flatnonzero(np.diff(blocks, prepend=-1, append=len(words.starts) + 1))
    many = np.flatnonzero(np.diff(cuts) >= index.least)  # length filter
    for a, b in zip(cuts[many], cuts[many + 1]):
        reached = index.of_block(np.unique(ranks[a:b]).tolist())
        best = max((share for _, share in reached), default=0)
        row = int(np.searchsorted(words.bounds, where[a], "right")) - 1
        first, end = np.searchsorted(block, [blocks[a], blocks[a] + 1]) - words.bounds[row]
        found[row] += [{"label": label, "first_word": int(first), "end_word": int(end), "score": best}
                       for label in sorted({index.labels[t] for t, share in reached if share == best})]
    return found


def _rows(ids: pa.Array, words, names: list[tuple[np.ndarray, str]], notices: dict[int, list[dict]]) -> pa.RecordBatch:
    n_rows = len(ids)
    places, kinds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for kind, (phrase, _) in enumerate(names):
        at = np.flatnonzero(words.hashes[: max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
        for k in range(1, len(phrase)):
            at = at[words.hashes[at + k] == phrase[k]]
        inside = np.searchsorted(words.bounds, at, "right") == np.searchsorted(words.bounds, at + len(phrase) - 1, "right")
        places.append(at[inside])
        kinds.append(np.full(int(inside.sum()), kind))
    places, kinds = np.concatenate(places), np.concatenate(kinds)
    rows = np.searchsorted(words.bounds, places, "right") - 1
    starts = places - words.bounds[rows]
    n_base = np.bincount(rows, minlength=n_rows)
    first, last = np.full(n_rows, np.iinfo(np.int64).max), np.full(n_rows, -1)
    np.minimum.at(first, rows, starts)
    np.maximum.at(last, rows, starts)
    base = defaultdict(set)
    for row, kind in set(zip(rows.tolist(), kinds.tolist())):
        base[row].add(names[kind][1])
    labels = [sorted(base.get(r, set()) | {x["label"] for x in notices.get(r, ())}) for r in range(n_rows)]
    score = [1.0 if r in base else max((x["score"] for x in notices.get(r, ())), default=0.0) for r in range(n_rows)]
    columns = [ids, np.diff(words.bounds), n_base, pa.array(first, mask=n_base == 0), pa.array(last, mask=n_base == 0),
               [sorted(base.get(r, ())) for r in range(n_rows)], labels, score, [notices.get(r, []) for r in range(n_rows)]]
    types = [pa.int64()] * 5 + [pa.list_(pa.string())] * 2 + [pa.float64(), pa.list_(pa.struct(
        [("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())]))]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)]
    return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"])

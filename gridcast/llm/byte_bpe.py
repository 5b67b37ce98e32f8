"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut into overlapping chunks. Each chunk is split by the
tokenizer's pattern on its own; neighbours are stitched at the first place in
their overlap where both splits have a boundary, because from a common boundary
on the pattern splits both alike. The stitched pieces are encoded one by one and
give the same ids as the whole text would. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import prepare

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK, OVERLAP = 1 << 16, 256
BATCH_TOKENS = 1 << 19  # a batch of encoded texts is handed on beyond these many


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Where the pattern begins a match in text[start:end]. The last two characters
    are left out unless the text ends there: what follows could still change them."""
    found = [start + m.start() for m in regex.compile(PATTERN).finditer(text[start:end])]
    return found if end == len(text) else [x for x in found if x <= end - 2]


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[str]:
    """The text cut at boundaries of its split, into pieces of about ``chunk`` characters."""
    start = 0
    while len(text) - start > chunk:
        cut, shared = start + chunk, overlap
        common = None
        while common is None:
            end = min(len(text), cut + shared)
            common = min(set(boundaries(text, start, end)) & set(boundaries(text, cut, end)), default=None)
            if common is None and end == len(text):
                common = end
            shared *= 2
        yield text[start:common]
        start = common
    yield text[start:]


def encoding(ranks: bytes):
    """The encoder of a rank file's content."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def read_ranks(tokenizer_dir: str | None = None, name: str = RANKS) -> bytes:
    """A rank file of the tokenizer folder (by default the one TOKENIZER_DIR names),
    read once and sent to the tasks: its size is fixed."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and its token ids. Null and empty texts have none.
    Strings of special tokens are ordinary text. Other columns are not read."""
    def run(batches):
        own = encoding(ranks)
        for batch in batches:
            first, found, ends = 0, [np.zeros(0, np.int32)], [0]
            for row, text in enumerate(batch.column(1)):
                # Straight to an array: a list of numbers takes ten times the memory.
                ids = [own.encode_to_numpy(piece).astype(np.int32) for piece in pieces(text.as_py() or "")]
                found += ids
                ends.append(ends[-1] + sum(map(len, ids)))
                if ends[-1] > BATCH_TOKENS or row == len(batch) - 1:
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, row + 1 - first), lists], names=["doc_id", "ids"])
                    first, found, ends = row + 1, [np.zeros(0, np.int32)], [0]

    prepare(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """The text bytes of ``(doc_id, ids)``. Null ids give no bytes."""
    def run(batches):
        own = encoding(ranks)
        for batch in batches:
            texts = [own.decode_bytes(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "text"])

    prepare(tokens.sparkSession)
    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text binary")


def round_trip_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, and the SHA-256 of the ids (decimal,
    joined by commas) and of the bytes they decode to, without moving the ids out of
    the task that made them."""
    def run(batches):
        own = encoding(ranks)
        names = [str(k) for k in range(own.n_vocab)]
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                n, ids_digest, text_digest = 0, hashlib.sha256(), hashlib.sha256()
                for piece in pieces(text or ""):
                    ids = own.encode_ordinary(piece)
                    if ids:
                        ids_digest.update(((b"," if n else b"") + ",".join([names[t] for t in ids]).encode()))
                        text_digest.update(own.decode_bytes(ids))
                        n += len(ids)
                out.append((n, ids_digest.hexdigest(), text_digest.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.string()),
                 pa.array([x[2] for x in out], pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    prepare(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

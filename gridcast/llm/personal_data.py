"""Personal data in texts: exact patterns, and a linear-chain CRF for other spellings.

The patterns find e-mail and IP addresses, card and phone numbers in their
standard forms. What they leave is tagged by a conditional random field over
word shapes, learnt from a small labelled table and decoded by Viterbi for many
texts at once. It looks at words with a digit or an @ and at those around a spelled-out
dot, as in "name at host dot org"; all others end a sequence, so sequences are short
whatever the text's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.labelled_spans import EXAMPLES
from gridcast.llm.storage import prepare

KINDS = ("email", "ip", "card", "phone")
TAGS = ["O"] + [f"{part}-{kind}" for kind in KINDS for part in "BI"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starts inside a run of digits can't match where the run's start doesn't.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^ \t-\r]*")
# A digit, an @, or the word "dot", which may stand in brackets.
MARK = re.compile(r"[0-9@]|(?<![^ \t-\r(\[{<])(?:dot|Dot|DOT)(?![^ \t-\r)\]}>])")
BRACKETS = "()[]{}<>"
JOINTS = ("at", "dot")  # words that stand for a sign
WHITE_SPACE = " \t\n\x0b\x0c\r"
Span = tuple[int, int, int]  # start, number of the kind, end


def emails(text: str) -> list[Span]:
    """Leftmost addresses: every match ends a run of local characters with its @."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, 0, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    return found


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def patterns(text: str) -> list[Span]:
    """All spans in standard form, by start and kind."""
    found = emails(text)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def marked_words(text: str) -> Iterator[tuple[int, int]]:
    """In order, the words with a digit or an @, and each spelled-out dot with the three words before and the one after."""
    done = 0  # end of the last word that was given
    for m in MARK.finditer(text):
        if m.start() < done:
            continue
        start, spelled = m.start(), m[0].lower() == "dot"
        while start > done and text[start - 1] not in WHITE_SPACE:
            start -= 1
        words = [(start, WORD.match(text, start).end())]
        for _ in range(3 if spelled else 0):
            end = words[-1][0] - 1
            if end <= done or text[end] != " " or text[end - 1] in WHITE_SPACE:
                break
            start = end
            while start > done and text[start - 1] not in WHITE_SPACE:
                start -= 1
            words.append((start, end))
        yield from reversed(words)
        done = words[0][1]
        if spelled and text[done: done + 1] == " " and (after := WORD.match(text, done + 1)).end() > done + 1:
            yield after.span()
            done = after.end()


def sequences(text: str, known: list[Span]) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring marked words that touch no known span."""
    runs, last = [], -2
    taken = iter([*known, (len(text) + 1, 0, len(text) + 1)])
    span = next(taken)
    for start, end in marked_words(text):
        while span[2] <= start:
            span = next(taken)
        if span[0] < end:
            last = -2
            continue
        if runs and last >= 0 and text[last:start] == " ":
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
        last = end
    return runs


def features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    """Word shapes of a run: digits by number, letters, marks, neighbours and the word before.
    Beside a spelled-out dot, words without digits count too, and what follows the last dot."""
    before = text[max(0, run[0][0] - 24): run[0][0]].split()[-1:] or [""]
    shapes, plain = [], []
    for start, end in run:
        word = text[start: min(end, start + 64)].strip(".,;:!?*#$%&\"'")
        plain.append(word.strip(BRACKETS).lower())
        shapes.append(f"<{plain[-1]}>" if plain[-1] in JOINTS else "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in word))
    dots = [k for k, word in enumerate(plain) if word == "dot"]
    out = []
    for k, shape in enumerate(shapes):
        short = re.sub(r"(.)\1+", r"\1", shape)
        out.append([f"shape={shape}", f"short={short}", f"digits={shape.count('9')}", f"letters={'a' in shape}", f"at={'@' in shape[1:]}",
                    f"before={before[0].strip('.:').lower() if k == 0 else '-'}", f"left={shapes[k - 1] if k else ''}",
                    f"right={shapes[k + 1] if k + 1 < len(shapes) else ''}", f"words={min(len(run), 6)}",
                    f"sum={sum(s.count('9') for s in shapes)}", "any"])
        if dots:
            joint = [shapes[i] if 0 <= i < len(shapes) and plain[i] in JOINTS else "-" for i in (k - 1, k, k + 1)]
            top = plain[dots[-1] + 1] if dots[-1] + 1 < len(plain) else ""
            out[-1] += [f"word={plain[k]}", f"joints={joint}", f"joints={joint},top={top}", f"after={k > dots[-1] + 1}"]
    return out


class Tagger(NamedTuple):
    """Weights of features by tag, and of neighbouring tags; the last row starts a run."""

    names: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, runs: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Tag scores, padded to the longest run, and the runs' lengths."""
        lengths = np.array([len(r) for r in runs])
        out = np.zeros((len(runs), lengths.max(), len(TAGS)))
        for i, run in enumerate(runs):
            for k, names in enumerate(run):
                out[i, k] = self.emit[[self.names[n] for n in names if n in self.names]].sum(axis=0)
        return out, lengths

    def decode(self, runs: list[list[list[str]]]) -> list[np.ndarray]:
        """The best tags of each run (Viterbi); runs of like length are decoded together."""
        tags: list[np.ndarray] = [np.zeros(0, np.int64)] * len(runs)
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        for top in range(0, len(order), 256):
            part = order[top: top + 256]
            emit, lengths = self.scores([runs[i] for i in part])
            best, back = emit[:, 0] + self.move[-1], np.zeros(emit.shape, np.int64)
            for k in range(1, emit.shape[1]):
                paths = best[:, :, None] + self.move[:-1]
                back[:, k] = paths.argmax(axis=1)
                best = np.where((k < lengths)[:, None], paths.max(axis=1) + emit[:, k], best)
            for row, i in enumerate(part):
                path = [int(best[row].argmax())]
                for k in range(lengths[row] - 1, 0, -1):
                    path.append(int(back[row, k, path[-1]]))
                tags[i] = np.array(path[::-1])
        return tags


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(examples: str = EXAMPLES, steps: int = 400, rate: float = 0.05, decay: float = 0.01) -> Tagger:
    """Maximum likelihood with a quadratic penalty, by gradient steps (Adam)."""
    runs, gold = [], []
    for line in examples.splitlines():
        text, spans = "", []
        for part in re.split(r"(\[\w+:[^\]]*\])", line):
            kind, _, inner = part[1:-1].partition(":")
            if part.startswith("[") and kind in KINDS:
                spans.append((len(text), KINDS.index(kind), len(text) + len(inner)))
                part = inner
            text += part
        for run in sequences(text, []):
            hit = [next((s for s in spans if s[0] < end and start < s[2]), None) for start, end in run]
            runs.append(features(text, run))
            gold.append([0 if s is None else 1 + 2 * s[1] + (k > 0 and hit[k - 1] == s) for k, s in enumerate(hit)])
    names = {n: k for k, n in enumerate(sorted({n for r in runs for f in r for n in f}))}
    n_tags = len(TAGS)
    values = [np.zeros((len(names), n_tags)), np.zeros((n_tags + 1, n_tags))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        slopes = [decay * v for v in values]
        emits, lengths = Tagger(names, *values).scores(runs)
        for run, tags, emit, n in zip(runs, gold, emits, lengths):
            ahead, behind = np.zeros((n, n_tags)), np.zeros((n, n_tags))
            ahead[0] = emit[0] + values[1][-1]
            for k in range(1, n):
                ahead[k] = log_sum(ahead[k - 1][:, None] + values[1][:-1], 0) + emit[k]
            for k in range(n - 2, -1, -1):
                behind[k] = log_sum(values[1][:-1] + emit[k + 1] + behind[k + 1], 1)
            total = log_sum(ahead[-1], 0)
            for k in range(n):
                error = np.exp(ahead[k] + behind[k] - total)
                error[tags[k]] -= 1
                slopes[0][[names[f] for f in run[k]]] += error / len(runs)
                if k:
                    pairs = np.exp(ahead[k - 1][:, None] + values[1][:-1] + emit[k] + behind[k] - total)
                    pairs[tags[k - 1], tags[k]] -= 1
                    slopes[1][:-1] += pairs / len(runs)
                else:
                    slopes[1][-1] += error / len(runs)
        for v, g, m, s in zip(values, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return Tagger(names, *values)


def tagged(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """For each text the spans that the tagger adds to the known ones."""
    places, runs = [], []
    for i, text in enumerate(texts):
        for run in sequences(text, known[i]):
            places.append((i, run))
            runs.append(features(text, run))
    found: list[list[Span]] = [[] for _ in texts]
    for (i, run), tags in zip(places, tagger.decode(runs) if runs else []):
        for (start, end), tag in zip(run, tags.tolist()):
            if tag:
                end = start + len(texts[i][start:end].rstrip(".,;:!?*#$%&\"'"))
                if tag % 2 == 0 and found[i] and found[i][-1][1] == (tag - 1) // 2 and found[i][-1][2] >= start - 1:
                    found[i][-1] = (found[i][-1][0], (tag - 1) // 2, end)
                else:
                    found[i].append((start, (tag - 1) // 2, end))
    return found


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, base and added.

    Both are arrays of (kind, start, end) in code points, end exclusive, by start and
    kind: base from the exact patterns, added from the tagger, which never touches a
    base span. A null text counts as empty and has none. Other columns are not read.
    """
    tagger = tagger or train()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [patterns(t) for t in texts]
            columns = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found] for found in side], spans)
                       for side in (base, tagged(texts, base, tagger))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "base", "added"])

    prepare(docs.sparkSession)
    kind = "array<struct<kind:string,start:int,end:int>>"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, f"doc_id long, base {kind}, added {kind}")

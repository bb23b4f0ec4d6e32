"""Toxicity of texts whose writers hide words: a noisy channel restores them before they are scored."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rosterflow.llm.common import in_task, sample_rows
from rosterflow.llm.words import HashSet, split_words

#: Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SIGN = "[0134578@$!|+]"
#: Letters or signs written apart.
APART = rf"(?:[A-Za-z]|{SIGN})(?:[ .*_-](?:[A-Za-z]|{SIGN}))+"
#: Words with signs beside letters or at the end, with a letter three times or more, and letters written apart.
DISGUISED = re.compile(
    rf"(?<=[A-Za-z]){SIGN}++(?=[A-Za-z])|[@$013457](?=[A-Za-z]{{2}})|([A-Za-z])\1\1+|(?<=[A-Za-z])[0134578@$|+]++(?![A-Za-z0-9])"
    rf"|(?P<apart>(?<![A-Za-z0-9])(?:[A-Za-z]|{SIGN})(?:[ .*_-](?:[A-Za-z]|{SIGN}))+[ .*_-][A-Za-z0134578@$|+](?![A-Za-z0-9]))"
)
WORD = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0134578@$!|+")
#: Longer words are decoded anew each time, to bound the memory of the cache.
LONGEST_CACHED = 40
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: The language model's symbols: 1 to 26 for a to z, 0 for all else.
SYMBOL = np.zeros(256, np.int64)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all runs of three symbols in all texts, as a 27 x 27 x 27 array."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for b in batches:
            data = np.frombuffer(b["text"].buffers()[2] or b"", np.uint8)
            for first in range(0, len(data), 1 << 20):
                s = SYMBOL[data[first : first + (1 << 20) + 2]]
                total += np.bincount(s[:-2] * 729 + s[1:-1] * 27 + s[2:], minlength=27**3) if len(s) > 2 else 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["run", "n"])

    counts = np.zeros(27**3)
    for r in docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).collect():
        counts[r.run] = r.n
    return counts.reshape(27, 27, 27)


class Restorer:
    """The likeliest plain spelling of disguised words under a model of letter runs."""

    def __init__(self, counts: np.ndarray):
        self.cost = -np.log((counts + 0.1) / (counts + 0.1).sum(axis=2, keepdims=True))
        self.cached = lru_cache(maxsize=100_000)(self._decode)

    def decode(self, word: str) -> str:
        return self.cached(word) if len(word) <= LONGEST_CACHED else self._decode(word)

    def _decode(self, word: str) -> str:
        """Viterbi search over a lattice with one slot for each run of a sign; the state is the last two letters."""
        word = word.lower()
        slots: list[list[tuple[str, float]]] = []
        apart = re.fullmatch(APART, word)
        for m in re.finditer(r"(.)\1*", word):
            sign, n = m[1], len(m[0])
            if sign in SIGNS:
                # two signs mostly stand for two letters
                slots.append([(x * k, 5.0 if k < n == 2 else 1.0) for x in SIGNS[sign] for k in ((1, 2) if n > 1 else (1,))])
            elif sign.isalpha():
                slots.append([(sign * k, 0.0) for k in ((1, 2) if n > 2 else (n,))])
            elif apart:  # the sign between letters written apart is dropped, or ends a word
                slots.append([("", 0.0), (" ", 2.0)])
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # cost, and the parts from the last to the first
        for slot in [*slots, [(" ", 0.0)]]:
            new: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, parts) in best.items():
                for part, price in slot:
                    x, y, total = a, b, cost + price
                    for c in part:
                        k = int(SYMBOL[ord(c)])
                        total += self.cost[x, y, k]
                        x, y = y, k
                    if (x, y) not in new or total < new[x, y][0]:
                        new[x, y] = (total, (part, parts))
            best = new
        parts, text = min(best.values(), key=lambda b: b[0])[1], []
        while parts:
            part, parts = parts
            text.append(part)
        return "".join(reversed(text)).strip()

    def readings(self, word: str) -> str:
        """The plain spelling; signs at the end may also be a number or a mark, so the word without them stands before it."""
        word = word.rstrip("!")
        bare = word.rstrip("0134578@$!|+")
        return self.decode(word) if bare == word or not bare else f"{self.decode(bare)} {self.decode(word)}"

    def restore(self, text: str) -> str:
        """The text with every disguised word in its likeliest spelling."""
        parts, at = [], 0
        for m in DISGUISED.finditer(text):
            start, end = m.span()
            if start < at:
                continue
            if m["apart"]:
                if sum(c.isalpha() for c in m["apart"]) < 2:  # numbers in a row
                    continue
                plain = self.decode(m["apart"])
            else:
                while start > at and text[start - 1] in WORD:
                    start -= 1
                while end < len(text) and text[end] in WORD:
                    end += 1
                plain = self.readings(text[start:end])
            parts += [text[at:start], plain]
            at = end
        return text if not parts else "".join(parts) + text[at:]


@dataclass
class ToxicityModel:
    restorer_counts: np.ndarray
    words: np.ndarray  # hashes, sorted
    weights: np.ndarray
    bias: float


def word_hits(texts: pa.Array, restorer: Restorer, known: HashSet | None) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every different word of each restored text; with ``known``, of those in it."""
    plain = pa.array([restorer.restore(t or "") for t in texts.to_pylist()], pa.string())
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for w in split_words(plain, NOT_LETTERS):
        at = known.find(w.hash) if known else slice(None)
        pairs = np.unique(np.rec.fromarrays([w.row[at], w.hash[at]]))
        found.append((pairs["f0"], pairs["f1"]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def regression(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, width: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression over present words (pairs of row and column), with a small ridge."""
    weights, bias = np.zeros(width), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    speed = 4.0 / max(np.bincount(rows, minlength=1).max(), 1) if len(rows) else 0.0
    for _ in range(steps):
        z = np.bincount(rows, weights[columns], minlength=len(labels)) + bias
        error = labels - 1 / (1 + np.exp(-z))
        share = np.maximum(np.bincount(columns, minlength=width), 1)
        weights += speed * (np.bincount(columns, error[rows], minlength=width) / share - 0.001 * weights) * 5
        bias += 0.5 * error.mean()
    return weights, bias


def fit(docs: DataFrame, labelled: DataFrame, rows: int = 20_000, words: int = 2000) -> ToxicityModel:
    """Learns letter runs from all ``docs`` and word weights from about ``rows`` rows of ``labelled``.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored). The
    ``words`` words whose presence differs most between the labels get a weight.
    """
    spark, counts = docs.sparkSession, letter_counts(docs)
    sample = sample_rows(labelled.where("toxic is not null").select("doc_id", "toxic"), "doc_id", rows)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # a bounded number of ids

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(counts)
        for b in batches:
            row, word = word_hits(b["text"], restorer, None)
            toxic = b["toxic"].to_numpy().astype(np.int64)[row]
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(toxic), pa.array(1 - toxic)], names=["word", "toxic", "clean"])

    totals = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    n1, n0 = max(totals[0], 1), max(totals[1] - totals[0], 1)
    both = (F.col("toxic") + F.col("clean")) / (n1 + n0)
    z = (F.col("toxic") / n1 - F.col("clean") / n0) / F.sqrt(both * (1 - both + 1e-9) * (1 / n1 + 1 / n0))
    by_word = known.mapInArrow(seen, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = by_word.where("toxic + clean >= 3").select("word", F.abs(z).alias("z")).where("z > 4").orderBy(F.desc("z"), "word").limit(words).collect()
    hashes = np.sort(np.array([r.word for r in strong], np.int64).view(np.uint64))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, wanted = Restorer(counts), HashSet(hashes)
        for b in batches:
            row, word = word_hits(b["text"], restorer, wanted)
            ends = np.searchsorted(row, np.arange(b.num_rows + 1)).astype(np.int32)
            columns = pa.ListArray.from_arrays(ends, pa.array(np.searchsorted(hashes, word)))
            yield pa.RecordBatch.from_arrays([b["toxic"].cast(pa.int64()), columns], names=["toxic", "columns"])

    found = known.mapInArrow(present, "toxic long, columns array<long>").collect()
    row = np.repeat(np.arange(len(found)), [len(r["columns"]) for r in found])
    column = np.array([c for r in found for c in r["columns"]], np.int64)
    labels = np.array([r.toxic for r in found], np.float64)
    weights, bias = in_task(spark, regression, row, column, labels, len(hashes)) if len(found) else (np.zeros(len(hashes)), 0.0)
    return ToxicityModel(counts, hashes, weights, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; a null or empty text gets the score of no known word.

    Whole texts are restored and scored. Repeated rows stay repeated; other columns are ignored.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, wanted = Restorer(model.restorer_counts), HashSet(model.words)
        for b in batches:
            row, word = word_hits(b["text"], restorer, wanted)
            z = model.bias + np.bincount(row, model.weights[np.searchsorted(model.words, word)], minlength=b.num_rows)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(1 / (1 + np.exp(-z)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(of, StructType([docs.schema["doc_id"], StructField("score", DoubleType())]))

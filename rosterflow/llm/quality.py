"""Document quality by co-training: one classifier reads the text, the other its metadata."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rosterflow.llm.common import in_task, sample_rows

GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!#$%&*|<>{}=", b" \n\t"]
SOURCES, LANGUAGES = 64, 8
#: Chance from which a classifier's label for an unlabelled document is passed to the other one.
CONFIDENT = 0.97


def text_view(text: str | None) -> list[float]:
    """Shares of kinds of characters, repetition of words and lines, and lengths."""
    text = text or ""
    raw, words, lines = text.encode("utf-8", "replace"), text.split(), text.split("\n")
    kinds = [1 - len(raw.translate(None, g)) / max(len(raw), 1) for g in GROUPS]
    different = len(set(words))
    base = [*kinds, different / max(len(words), 1), len(set(lines)) / len(lines), math.log1p(len(text) / max(len(words), 1)), math.log1p(len(words)), math.log1p(different)]
    return base + [a * b for i, a in enumerate(base) for b in base[i:]]


def metadata_view(source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
    """The declared length, and the source and language as hashed categories."""
    view = [0.0] * (SOURCES + LANGUAGES)
    view[zlib.crc32((source or "").encode()) % SOURCES] = 1.0
    view[SOURCES + zlib.crc32((lang or "").encode()) % LANGUAGES] = 1.0
    size = math.log1p(max(n_chars or 0, 0))
    return [*view, size, size * size]


@dataclass
class Logistic:
    """Logistic regression over standardized features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.column_stack([(x - self.mean) / self.spread, np.ones(len(x))]) @ self.weights, -30, 30)


def chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
    """Fits by Newton's method."""
    model = Logistic(x.mean(axis=0), x.std(axis=0) + 1e-6, np.zeros(x.shape[1] + 1))
    z = np.column_stack([(x - model.mean) / model.spread, np.ones(len(x))])
    for _ in range(15):
        p = chance(np.clip(z @ model.weights, -30, 30))
        slope = z.T @ (y - p) - ridge * model.weights
        model.weights += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(z.shape[1]), slope)
    return model


@dataclass
class QualityModel:
    text: Logistic
    metadata: Logistic
    both: Logistic  # calibrates and combines the two


def co_train(text: np.ndarray, metadata: np.ndarray, labels: np.ndarray, rounds: int = 5) -> QualityModel:
    """``labels`` are 0, 1 or -1 (unknown). Each round, what one view is confident of becomes a label for the other."""
    known = np.flatnonzero(labels >= 0)
    held, train = known[::5], np.setdiff1d(known, known[::5]) if len(known) > 5 else known
    views, own = (text, metadata), [labels.copy(), labels.copy()]
    for k in (0, 1):
        own[k][np.setdiff1d(held, train)] = -2  # kept for calibration
    for _ in range(rounds):
        models = [logistic(v[l >= 0], l[l >= 0].astype(float)) for v, l in zip(views, own)]
        new = 0
        for k in (0, 1):
            p = chance(models[k].logit(views[k]))
            sure = (own[1 - k] == -1) & ((p >= CONFIDENT) | (p <= 1 - CONFIDENT))
            own[1 - k][sure] = p[sure] >= 0.5
            new += sure.sum()
        if not new:
            break
    logits = np.column_stack([m.logit(v[held]) for m, v in zip(models, views)])
    return QualityModel(*models, logistic(logits, labels[held].astype(float)))


def views(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text = np.array([text_view(t) for t in b["text"].to_pylist()], float).reshape(b.num_rows, -1)
    return text, np.array([metadata_view(*r) for r in zip(*(b[c].to_pylist() for c in ("source", "lang", "n_chars")))], float).reshape(b.num_rows, -1)


def fit(docs: DataFrame, labelled: DataFrame, rows: int = 8000) -> QualityModel | None:
    """Learns from about ``rows`` labelled documents and as many others.

    ``labelled`` has ``doc_id`` and ``quality`` (0 or 1; null rows are ignored). None if no document has a label.
    """
    known = sample_rows(labelled.where("quality is not null").select("doc_id", "quality"), "doc_id", rows)
    sample = docs.join(F.broadcast(known), "doc_id").select("text", "source", "lang", "n_chars", "quality")  # a bounded number of ids
    others = sample_rows(docs, "doc_id", rows).select("text", "source", "lang", "n_chars", F.lit(-1).alias("quality"))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = [pa.array(list(v), pa.list_(pa.float64())) for v in views(b)]
            yield pa.RecordBatch.from_arrays([*columns, b["quality"].cast(pa.int64())], names=["text", "metadata", "quality"])

    found = sample.union(others).mapInArrow(seen, "text array<double>, metadata array<double>, quality long").collect()
    if not any(r.quality >= 0 for r in found):
        return None
    return in_task(docs.sparkSession, co_train, *(np.array([r[k] for r in found]) for k in range(3)))


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``score`` (chance of good quality), ``text_score`` and ``metadata_score`` of every row of ``docs``.

    Nulls count as empty, 0 or a category of their own. Repeated rows stay repeated; other columns are ignored.
    Without a model all scores are 0.5.
    """
    if model is None:
        return docs.select("doc_id", *[F.lit(0.5).alias(n) for n in ("score", "text_score", "metadata_score")])
    schema = StructType([docs.schema["doc_id"]] + [StructField(n, DoubleType()) for n in ("score", "text_score", "metadata_score")])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text, metadata = (m.logit(v) for m, v in zip((model.text, model.metadata), views(b)))
            both = model.both.logit(np.column_stack([text, metadata]))
            yield pa.RecordBatch.from_arrays([b["doc_id"], *(pa.array(chance(z)) for z in (both, text, metadata))], names=schema.names)

    return docs.select("doc_id", "text", "source", "lang", "n_chars").mapInArrow(of, schema)
